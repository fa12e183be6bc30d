"""Incremental secret scanning. A ledger ensures that no content is scanned twice by the same rule version.

Each file version is content-addressed by the SHA-256 of its text, its **blob**. The ledger is an append-only Parquet
directory. Each row records which rule versions have scanned a blob and what they found; it stores offsets, never the
secrets themselves. Rows are self-contained, so a run that fails partway loses only unfinished work.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    flatten,
    get,
    inline,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from pricelake.functions.evaluation import let
from pricelake.llm.frames import wrap_rows, null_to_empty, record, unwrap_rows
from pricelake.operators.skew import join_summary
from pricelake.sources.files import Folder
from pricelake.sources.scratch import materialize, materialize_observing

_FINDINGS_TYPE = "array<struct<rule: string, start: bigint, end: bigint>>"
LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_TYPE}"


@dataclass(frozen=True)
class Rule:
    """A Java regex whose leftmost, non-overlapping matches are findings. It must not match the empty string.

    A match whose capture `group` has fewer than `min_length` characters is dropped, but still consumes its text.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = f"{self.group} {self.min_length} {self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


# Match credential assignments, cloud access key ids, and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus well-known credential formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,31}-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"Bearer [A-Za-z0-9+/_.~-]{20,}=*"),
    Rule("url_password", r"://[^\s:/@]{1,128}:[^\s/@]{3,256}@"),
    Rule("service_token", r"(?:gh[opsur]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"),
)


def scan_secrets(
    versions: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = RULES,
    path_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Run the scans missing from the ledger, append their results to it, and return the findings for every row.

    `path_cols` identify a text's location, such as a repository, commit and path. The result has these columns,
    `blob`, and `findings`: an array of `kind`, `start` and exclusive `end`, in zero-based code point offsets,
    sorted by start and then by rule order. Findings from rule versions not in `rules` are excluded.

    Texts are scanned in full, and a null text is treated as empty. Paths may be null or duplicated: each input row
    produces one output row, and empty input produces empty output. Other columns are ignored, regardless of name.
    """
    spark = versions.sparkSession
    text = null_to_empty(text_col)
    join_keys = {"blob": unhex(sha2(text, 256)), "place": xxhash64(*path_cols)}
    paths = materialize(
        versions.select(
            struct(*path_cols).alias("row"), record(**join_keys).alias("at")
        )
    )
    paths = paths.select("row", "at.*")

    pending, metrics = materialize_observing(
        _find_unscanned_blobs(paths, read_ledger(spark, ledger_path), rules),
        blobs=count("*"),
    )
    if metrics["blobs"]:
        # Join on one representative location per blob, so a heavily duplicated blob does not become a hot key.
        unscanned = wrap_rows(versions, **join_keys, text=text).join(
            pending, list(join_keys)
        )
        unscanned.select(
            "blob", "rules", _scan(col("text"), col("rules"), rules)
        ).write.mode("append").parquet(ledger_path)

    joined = join_summary(
        paths,
        _findings_by_blob(read_ledger(spark, ledger_path), rules),
        ["blob"],
        "left",
    )
    return unwrap_rows(joined, blob=col("blob"), findings=coalesce("findings", array()))


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger, or return an empty DataFrame if it does not exist yet."""
    if Folder(spark, ledger_path).exists():
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    return spark.read.schema(LEDGER_SCHEMA).parquet()


def _find_unscanned_blobs(
    paths: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each blob that needs scanning, with its missing rule versions and one representative location."""
    scanned = ledger.groupBy("blob").agg(flatten(collect_set("rules")).alias("done"))
    missing = array_except(
        lit([rule.version for rule in rules]), coalesce("done", array())
    )
    blobs = paths.groupBy("blob").agg(F.min("place").alias("place"))
    return (
        blobs.join(scanned, "blob", "left")
        .select("blob", "place", missing.alias("rules"))
        .filter(size("rules") > 0)
    )


def _findings_by_blob(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rank = array_position(lit([rule.version for rule in rules]), col("rule"))
    kinds = lit([rule.kind for rule in rules])

    def format_finding(finding: Column) -> Column:
        return record(
            kind=element_at(kinds, finding["rank"]),
            start=finding["start"],
            end=finding["end"],
        )

    current = (
        ledger.select("blob", inline("findings"))
        .withColumn("rank", rank.cast("int"))
        .filter("rank > 0")
    )
    sorted_findings = sort_array(collect_set(struct("start", "rank", "end")))
    return current.groupBy("blob").agg(
        transform(sorted_findings, format_finding).alias("findings")
    )


def _scan(text: Column, pending_rules: Column, rules: Sequence[Rule]) -> Column:
    def apply_rule(rule: Rule) -> Column:
        return when(
            array_contains(pending_rules, rule.version) & text.rlike(rule.pattern),
            _find_matches(text, rule),
        )

    return (
        flatten(array_compact(array(*map(apply_rule, rules))))
        .cast(_FINDINGS_TYPE)
        .alias("findings")
    )


def _find_matches(text: Column, rule: Rule) -> Column:
    """Find a rule's matches. Spark does not expose match offsets, so they are derived from match and gap lengths."""

    def get_lengths(parts: Column) -> Column:
        return transform(parts, lambda part: F.length(part).cast("long"))

    def build_findings(lengths: Column) -> Column:
        ends = _prefix_sums(
            transform(lengths["matches"], lambda length, i: lengths["gaps"][i] + length)
        )
        findings = transform(
            ends,
            lambda end, i: record(
                rule=lit(rule.version), start=end - lengths["matches"][i], end=end
            ),
        )
        return F.filter(findings, lambda _, i: lengths["groups"][i] >= rule.min_length)

    lengths = record(
        matches=get_lengths(regexp_extract_all(text, lit(rule.pattern), 0)),
        groups=get_lengths(regexp_extract_all(text, lit(rule.pattern), rule.group)),
        gaps=get_lengths(split(text, rule.pattern)),
    )
    return let(lengths, build_findings)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling. Appending one sum at a time would copy the array per element."""

    def add_shifted(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc, lambda total, i: total + coalesce(get(acc, i - stride), lit(0))
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), ceil(log2(size(arr)))), arr, add_shifted
        ),
    )

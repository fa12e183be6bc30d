"""Exact and near-duplicate line removal across a corpus.

Lines are normalised by lower-casing, collapsing each run of ASCII punctuation, control characters and whitespace into
one space, and trimming. Two lines are candidates if the SimHash fingerprints of their distinct words are close, or if
they share many character n-grams (`gram_search`). Candidates are linked if their edit similarity is high. Only the
first occurrence in each connected component is kept.

Exact duplicates are co-located in one shuffle, so each distinct line is hashed once. After that, the search shuffles
only hashes and positions, and text is fetched only for lines that have a candidate.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    inline,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pricelake.functions.evaluation import let
from pricelake.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    split_batches_by_bytes,
    sliding_word_view,
)
from pricelake.llm.edit_distance import are_similar
from pricelake.llm.frames import (
    wrap_rows,
    corpus_order,
    null_to_empty,
    stored_result,
    unwrap_rows,
)
from pricelake.llm.gram_search import (
    BUNDLE_SCHEMA,
    MAX_SKETCH_DISTANCE,
    SKETCH_COLUMNS,
    bucket_members,
    bundle_signatures,
    signatures,
)
from pricelake.llm.graph import components
from pricelake.llm.line_tiles import links_across_groups
from pricelake.llm.pigeonhole import BUCKET_SIZE, near_members, near_pairs
from pricelake.operators.skew import join_summary
from pricelake.sources.scratch import ScratchFolder, materialize, materialize_observing

_DOCUMENT_KEY = ["doc", "tag"]
_POSITION_KEY = [*_DOCUMENT_KEY, "number"]
_POSITION_SCHEMA = "doc long, tag long, number int"
_SEPARATORS_AS_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# Chinese and Japanese are written without spaces, so each such character's UTF-8 lead byte acts as a word separator.
_IDEOGRAPH_LEAD_BYTES_AS_SPACES = bytes(
    ord(" ") if 0xE3 <= byte <= 0xE9 else byte for byte in range(256)
)
_VOTE_MULTIPLIERS = [
    np.uint32(xxhash.xxh32_intdigest(b"", bit) | 1) for bit in range(64)
]
# Maps any 32 bits to a finite float of either sign, with all orders of magnitude from 2 ** -127 to 2 equally likely.
_FINITE_FLOAT_MASK = np.uint32(0xBFFFFFFF)
_FINGERPRINT_BATCH_BYTES = 2**19
_VERIFY_BATCH_BYTES = 2**23


@dataclass(frozen=True)
class LineMatchConfig:
    """Settings for matching normalised lines. `max_distance` applies to the SimHash search, not the n-gram search."""

    max_distance: int = 4
    min_similarity: float = 0.8
    bucket_size: int = BUCKET_SIZE


def dedup_lines(
    docs: DataFrame,
    match: LineMatchConfig = LineMatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove exact and near-duplicate lines from the documents, keeping the first occurrence of each group.

    Lines are split on line feeds and ordered by `corpus_order`, then by line number. Adds `n_lines` (the original
    count) and `n_dropped`. Lines that normalise to an empty string, such as blank lines and horizontal rules, are
    always kept. A null text stays null and has no lines; a text that loses every line becomes empty. Every row is
    kept, and rows with the same ID and text get the same result. Empty input gives empty output. Output columns
    replace input columns of the same name.
    """
    order = corpus_order(id_col, text_col)
    duplicates = _find_duplicate_lines(
        wrap_rows(docs, **order, text=null_to_empty(text_col)).drop("row"), match
    )
    text = col("row")[text_col]

    def concat_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return concat_ws(
            "\n", transform(line_numbers, lambda line_number: lines[line_number])
        )

    return unwrap_rows(
        wrap_rows(docs, **order).join(duplicates, _DOCUMENT_KEY, "left"),
        **{
            text_col: when(col("dropped").isNull(), text).otherwise(
                let(split(text, "\n"), concat_remaining_lines)
            )
        },
        n_lines=coalesce(array_size(split(text, "\n")), lit(0)).cast("long"),
        n_dropped=coalesce(array_size("dropped"), lit(0)).cast("long"),
    )


def normalise(lines: pa.Array) -> list[bytes]:
    """Return the normalised lines as UTF-8 bytes."""
    return _normalise_lines(lines).to_numpy(zero_copy_only=False).tolist()


def _normalise_lines(lines: pa.Array) -> pa.Array:
    data, offsets = to_bytes_and_offsets(pc.utf8_lower(lines))
    translated = np.frombuffer(
        data.tobytes().translate(_SEPARATORS_AS_SPACES), np.uint8
    )
    is_space = translated == ord(" ")
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
    collapsed = to_binary_array(
        np.delete(translated, extra_spaces),
        offsets - np.searchsorted(extra_spaces, offsets),
    )
    return pc.ascii_trim(collapsed.view(pa.string()), " ").view(pa.binary())


def line_fingerprints(lines: list[bytes]) -> np.ndarray:
    """Compute each normalised line's SimHash. A bit is set if its distinct words' signed votes have a positive sum.

    A word's hash determines both the sign and the weight of each vote, and the weights are heavy-tailed (Li, "Sign
    Stable Random Projections for Large-Scale Learning", 2015). With equal weights, bit flips would grow with the square
    root of the fraction of differing words, separating even near-duplicates of short lines. With these weights, they
    grow linearly with that fraction.
    """
    hashes, starts = _hash_distinct_words(lines)
    fingerprints = np.zeros(len(lines), np.int64)
    for bit, multiplier in enumerate(_VOTE_MULTIPLIERS):
        votes = (hashes * multiplier & _FINITE_FLOAT_MASK).view(np.float32)
        fingerprints |= (np.add.reduceat(votes, starts) > 0).astype(np.int64) << bit
    return fingerprints


def _hash_distinct_words(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 32-bit hashes of each line's distinct words, and each line's start offset.

    The line index and word hash are packed into 64 bits, so a single sort deduplicates the words of every line.
    """
    data = np.frombuffer(
        b" ".join([*lines, b""]).translate(_IDEOGRAPH_LEAD_BYTES_AS_SPACES), np.uint8
    )
    offsets = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    word_counts = np.diff(
        np.searchsorted(offsets, lengths_to_offsets([len(line) + 1 for line in lines]))
    )
    line_keys = np.arange(len(lines), dtype=np.uint64) << 32
    keys = np.sort(
        np.repeat(line_keys, word_counts) | _hash_segments(data, offsets) >> 32
    )
    keys = keys[is_run_start(keys)]
    return keys.astype(np.uint32), np.searchsorted(keys, line_keys)


def _hash_segments(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash the bytes between consecutive offsets by summing position-dependent hashes of their 8-byte chunks."""
    chunk_counts = (np.diff(offsets) + 7) >> 3
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    starts = np.repeat(offsets[:-1], chunk_counts) + 8 * chunk_indices
    excess_bits = 64 - 8 * np.diff(starts, append=len(data))
    chunks = sliding_word_view(data)[starts] << excess_bits.view(np.uint64)
    return np.add.reduceat(
        _fmix64(_fmix64(chunks) + chunk_indices.view(np.uint64)),
        lengths_to_offsets(chunk_counts)[:-1],
    )


def _fmix64(values: np.ndarray) -> np.ndarray:
    """Apply the 64-bit MurmurHash3 finalizer."""
    values = (values ^ (values >> 33)) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> 33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> 33)


def _split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the position and `form` of each non-empty normalised line, blanking duplicates within a batch."""
    for batch in split_batches_by_bytes(batches, "text", _FINGERPRINT_BATCH_BYTES):
        doc_lines = pc.split_pattern(batch["text"], "\n")
        normalised, line_counts = (
            _normalise_lines(doc_lines.flatten()),
            doc_lines.value_lengths().to_numpy(),
        )
        positions = [
            np.repeat(batch[name].to_numpy(), line_counts) for name in _DOCUMENT_KEY
        ]
        positions.append(
            concat_ranges(np.zeros_like(line_counts), line_counts).astype(np.int32)
        )
        lines = pa.record_batch(
            [*positions, normalised], [*_POSITION_KEY, "form"]
        ).filter(_is_non_empty(normalised))
        yield from _blank_exact_duplicates(
            [lines.sort_by([(name, "ascending") for name in ("form", *_POSITION_KEY)])]
        )


def _is_non_empty(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy() > 0


def _blank_exact_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Blank `form` in all but the first of identical lines, and emit each position once.

    The input must be sorted by `form` and position.
    """
    last_row = None
    for batch in filter(len, batches):
        rows = batch if last_row is None else pa.concat_batches([last_row, batch])
        normalised = rows["form"]
        last_row = batch.slice(len(batch) - 1)
        is_first = np.append(
            True,
            pc.not_equal(normalised[1:], normalised[:-1]).to_numpy(
                zero_copy_only=False
            ),
        )[-len(batch) :]
        is_new_position = is_run_start(
            *(rows[name].to_numpy() for name in _POSITION_KEY)
        )[-len(batch) :]
        blanked = batch.drop_columns("form").append_column(
            "form", pc.if_else(is_first, batch["form"], b"")
        )
        yield blanked.filter(is_first | is_new_position)


def _describe_lines(
    batches: Iterator[pa.RecordBatch], min_similarity: float
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch: its `distinct` lines, their signatures, and exact duplicate positions (`repeats`)."""

    def to_list_array(rows: pa.RecordBatch) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(rows)], rows.to_struct_array())

    for batch in split_batches_by_bytes(
        _blank_exact_duplicates(batches), "form", _FINGERPRINT_BATCH_BYTES
    ):
        is_first = _is_non_empty(batch["form"])
        first_rows, duplicates = batch.filter(is_first), batch.select(
            _POSITION_KEY
        ).filter(~is_first)
        normalised = first_rows["form"].to_numpy(zero_copy_only=False).tolist()
        families = signatures([line.decode() for line in normalised], min_similarity)
        bundle = bundle_signatures(
            [
                pa.record_batch({"line": first_rows["line"].take(indices), **columns})
                for indices, columns in families
            ]
        )
        fingerprints = pa.array(
            line_fingerprints(normalised) if normalised else [], pa.int64()
        )
        distinct = first_rows.drop_columns("form").append_column(
            "fingerprint", fingerprints
        )
        yield bundle.append_column("distinct", to_list_array(distinct)).append_column(
            "repeats", to_list_array(duplicates)
        )


def _describe_corpus(texts: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Apply `_describe_lines` to a corpus.

    Known duplicates are partitioned by position so that frequent lines do not cause skew.
    """
    valid_texts = texts.select(*_DOCUMENT_KEY, make_valid_utf8("text").alias("text"))
    lines = valid_texts.mapInArrow(_split_lines, f"{_POSITION_SCHEMA}, form binary")
    partition_key = when(length("form") > 0, xxhash64("form")).otherwise(
        xxhash64(*_POSITION_KEY)
    )
    partitioned = (
        lines.withColumn("route", partition_key)
        .repartition("route")
        .sortWithinPartitions("route", "form", *_POSITION_KEY)
    )
    distinct_field = (
        f"distinct array<struct<{_POSITION_SCHEMA}, line long, fingerprint long>>"
    )
    return partitioned.select(
        *_POSITION_KEY, monotonically_increasing_id().alias("line"), "form"
    ).mapInArrow(
        partial(_describe_lines, min_similarity=match.min_similarity),
        f"{BUNDLE_SCHEMA}, {distinct_field}, repeats array<struct<{_POSITION_SCHEMA}>>",
    )


@stored_result
def _find_duplicate_lines(texts: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the line numbers to remove, as `dropped`, for each document that has any."""
    features = _describe_corpus(texts, match)
    scratch_folder = ScratchFolder(texts.sparkSession)
    # Hashes do not benefit from compression or dictionary encoding.
    features.write.option("parquet.enable.dictionary", False).parquet(
        scratch_folder.path, "append", compression="none"
    )
    features = texts.sparkSession.read.schema(features.schema).parquet(
        scratch_folder.path
    )
    members = bucket_members(features, match.min_similarity, match.bucket_size)
    lines = materialize(features.select(inline("distinct")))
    lines = lines.select("line", "fingerprint", struct(*_POSITION_KEY).alias("first"))
    exact_duplicates = materialize(features.select(inline("repeats")))
    scratch_folder.discard()

    grouped = _group_lines(lines, members, texts, match)
    first_occurrences = grouped.groupBy("component").agg(F.min("first").alias("first"))
    near_duplicates = grouped.join(first_occurrences, "first", "left_anti").select(
        "first.*"
    )
    return (
        exact_duplicates.union(near_duplicates)
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_set("number").alias("dropped"))
    )


def _group_lines(
    lines: DataFrame, members: DataFrame, texts: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Return the distinct lines that have a candidate, labelled with their `component`.

    Edges within a component are redundant, so only a spanning forest of the candidate pairs is verified at first: a
    group of n near-duplicates costs O(n) comparisons. `line_tiles` then verifies the pairs that span components.
    """
    fingerprint_counts = materialize(lines.groupBy("fingerprint").count())
    forest = near_pairs(
        fingerprint_counts.select("fingerprint"),
        match.max_distance,
        True,
        match.bucket_size,
    )
    matched = (
        fingerprint_counts.filter("count > 1")
        .select("fingerprint")
        .union(forest.selectExpr("explode(array(node, other))"))
    )
    by_words = lines.join(matched, "fingerprint", "left_semi")
    by_grams = lines.join(members, "line", "left_semi")
    candidates = materialize(
        _with_text(by_words.unionByName(by_grams).distinct(), texts)
    )

    representatives = materialize(
        candidates.groupBy("fingerprint").agg(F.min("line").alias("line"))
    )
    same_hash_pairs = candidates.join(
        representatives.toDF("fingerprint", "other"), "fingerprint"
    ).selectExpr("line as node", "other")
    near_hash_pairs = _lookup_pair_values(forest, representatives)
    pairs = (
        same_hash_pairs.union(near_hash_pairs)
        .union(members.select("line", "other"))
        .filter("node != other")
    )
    links = materialize(
        _verified(_deduplicate_pairs(pairs), candidates, match)
        .filter("similar")
        .drop("similar")
    )
    grouped = _with_components(candidates, links)
    unresolved = members.filter("bucket is not null")
    buckets = unresolved.select(
        "bucket",
        "line",
        *SKETCH_COLUMNS,
        lit(MAX_SKETCH_DISTANCE).alias("max_differing"),
    )
    buckets = buckets.withColumn("by_grams", lit(True)).unionByName(
        _word_buckets(grouped, match)
    )
    cross_links = links_across_groups(
        buckets, grouped, candidates, normalise, match.min_similarity, match.bucket_size
    )
    new_links, metrics = materialize_observing(cross_links, links=count("*"))
    return (
        _with_components(candidates, links.union(new_links))
        if metrics["links"]
        else grouped
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "greatest(node, other) as node", "least(node, other) as other"
    ).distinct()


def _with_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    def attach_text(all_lines: Column) -> Column:
        return transform(
            "wanted",
            lambda line: line.withField("text", all_lines[line["first"]["number"]]),
        )

    lines_by_doc = lines.groupBy("first.doc", "first.tag").agg(
        collect_list(struct(*lines.columns)).alias("wanted")
    )
    split_text = split(make_valid_utf8("text"), "\n")
    return (
        join_summary(texts, lines_by_doc, _DOCUMENT_KEY)
        .select(inline(let(split_text, attach_text)))
        .dropDuplicates(["line"])
    )


def _with_components(suspects: DataFrame, links: DataFrame) -> DataFrame:
    labelled = suspects.join(
        components(links).withColumnRenamed("node", "line"), "line", "left"
    )
    return materialize(
        labelled.selectExpr(
            "line", "fingerprint", "first", "coalesce(component, line) as component"
        )
    )


def _word_buckets(grouped: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Bucket lines so that any two with close fingerprints in different components share a bucket.

    The fingerprint is used as the sketch.
    """
    is_single_component = F.min("component") == F.max("component")
    labels = grouped.groupBy("fingerprint").agg(
        when(is_single_component, F.min("component")).alias("component")
    )
    labels = materialize(
        labels.withColumn("label", coalesce("component", xxhash64("fingerprint")))
    )
    near_hash_buckets = near_members(
        labels.select("fingerprint", "label"), match.max_distance, match.bucket_size
    )
    same_hash_buckets = labels.filter("component is null").select(
        xxhash64("fingerprint"), "fingerprint"
    )
    return grouped.join(
        near_hash_buckets.union(same_hash_buckets), "fingerprint"
    ).selectExpr(
        "bucket",
        "line",
        f"fingerprint as {SKETCH_COLUMNS[0]}",
        *(f"0L as {name}" for name in SKETCH_COLUMNS[1:]),
        f"{match.max_distance} as max_differing",
        "false as by_grams",
    )


def _lookup_pair_values(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Replace both keys of each pair with their values from a (key, value) lookup table."""
    joined = pairs.join(table.toDF("node", "left"), "node").join(
        table.toDF("other", "right"), "other"
    )
    return joined.select(col("left").alias("node"), col("right").alias("other"))


def _verified(
    pairs: DataFrame, suspects: DataFrame, match: LineMatchConfig
) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "both", _VERIFY_BATCH_BYTES):
            lines = [
                line.decode()
                for line in normalise(pc.split_pattern(batch["both"], "\n").flatten())
            ]
            is_similar = are_similar(lines[::2], lines[1::2], match.min_similarity)
            yield batch.drop_columns("both").append_column(
                "similar", pa.array(is_similar)
            )

    with_texts = _lookup_pair_values(
        pairs, suspects.select("line", struct("line", "text"))
    )
    text_pairs = with_texts.selectExpr(
        "node.line as node",
        "other.line as other",
        "node.text || '\\n' || other.text as both",
    )
    return text_pairs.mapInArrow(verify, "node long, other long, similar boolean")

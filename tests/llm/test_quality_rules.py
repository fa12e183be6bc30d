import random
import re
from collections import Counter

from pricelake.llm import queries
from pricelake.llm.quality_rules import Threshold, apply_quality_rules
from tests.llm.corpora import (
    documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def plain_counts(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + offset
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_edge_case_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "𝔘",
        "#",
        "\x0b",
        "\x00",
    ]
    texts = [
        None,
        "",
        " \n\t\n \n",
        "x " * 8,
        "x " * 9,
        "a\na\r\na\n",
        generate_text(30_000, 1) + " " + generate_text(40, 1),
    ]
    texts += ["w" * 300_000] + [
        "".join(rng.choices(fragments, k=rng.randint(1, 300))) for _ in range(100)
    ]
    texts += [" ".join(rng.choices("ab", k=40)) for _ in range(50)]
    results = (
        apply_quality_rules(documents(spark, enumerate(texts)))
        .select("doc_id", *COUNT_COLUMNS)
        .collect()
    )
    assert {row[0]: tuple(row[1:]) for row in results} == dict(
        enumerate(map(plain_counts, texts))
    )


def test_each_threshold_flags_only_its_own_violation(spark):
    clean_text = generate_text(120, 2)
    # Synthetic low-quality texts, each built to violate one rule.
    low_quality_texts = {
        "n_words": generate_text(19, 2),
        "mean_word_length": " ".join(
            word * 4 if len(word) > 4 else word for word in clean_text.split()
        ),
        "symbol_ratio": clean_text.replace(" the ", " ## the ## ").replace(
            " of ", " | of | "
        ),
        "capital_ratio": clean_text.upper(),
        "stop_word_ratio": " ".join(clean_text.split()[::3]),
        "repeat_word_ratio": f"{clean_text} {generate_text(30, 2)}",
        "dup_line_ratio": clean_text + "\nhome" * 4,
        "bullet_line_ratio": "\n".join(
            f"- {generate_text(12, seed)}" for seed in range(9)
        ),
        "ellipsis_line_ratio": "\n".join(
            f"{generate_text(12, seed)}...\r" for seed in range(9)
        ),
    }
    results = (
        apply_quality_rules(
            documents(spark, enumerate([clean_text, *low_quality_texts.values()]))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.kept, row.broken) for row in results] == [
        (True, []),
        *((False, [signal]) for signal in low_quality_texts),
    ]


def test_thresholds_are_inclusive(spark):
    repeated = generate_text(15, 3)
    texts = [
        generate_text(20, 3),
        f"{repeated} {generate_text(70, 4)} {repeated}",
        f"{repeated} {generate_text(69, 4)} {repeated}",
    ]
    results = (
        apply_quality_rules(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_repeat_words, row.kept) for row in results] == [
        (0, True),
        (30, True),
        (30, False),
    ]


def test_stop_word_rule_is_skipped_for_unsupported_languages(spark):
    text = " ".join(generate_text(120, 5).split()[::3])
    results = apply_quality_rules(
        documents(
            spark, [(1, text, "fi"), (2, text, None), (3, generate_text(50, 5), "de")]
        )
    )
    assert [row.kept for row in results.orderBy("doc_id").collect()] == [
        True,
        False,
        True,
    ]


def test_preserves_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, "a b", None, None), (1, "a"), (1, "a")])
    )
    results = apply_quality_rules(docs, [Threshold("n_words", low=2)]).collect()
    assert Counter(
        (row.doc_id, row.kept, row.counts, row["a.b"]) for row in results
    ) == {
        (None, True, "extra", "extra"): 1,
        (1, False, "extra", "extra"): 2,
    }
    assert apply_quality_rules(docs.limit(0)).count() == 0


def test_filter_splits_words_once_without_python_udf_or_shuffle(spark, sample_tables):
    filtered = apply_quality_rules(queries.read_documents(spark, sample_tables)).filter(
        "kept"
    )
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert (
        not uses_python_udf(filtered)
        and "Exchange" not in plan
        and plan.count("Generate") == 1
    )


def test_quality_verdicts_query_matches_reference_counts_and_labels(
    spark, sample_tables
):
    docs = queries.read_documents(spark, sample_tables)
    labels = spark.read.parquet(f"{sample_tables}/labels.parquet")
    rows = (
        queries.quality_verdicts(spark, sample_tables)
        .join(docs, "doc_id")
        .join(labels, "doc_id", "left")
        .collect()
    )
    for row in rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == plain_counts(row.text)
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labelled = [row for row in rows if row.quality is not None and row.n_words >= 20]
    assert sum(row.kept == bool(row.quality) for row in labelled) >= 0.98 * len(
        labelled
    )

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from pricelake.llm import queries
from pricelake.llm.frames import word_count
from pricelake.llm.mixing import cycled_weights, mix_sources, repeat_copies
from tests.llm.corpora import documents, with_conflicting_columns

DOCS_SCHEMA = "doc_id long, source string, size long"


def reference_targets(sizes: dict, weights: dict, total: float) -> dict:
    capped = {}
    while len(capped) < len(sizes):
        uncapped = [source for source in sizes if source not in capped]
        scale = (total - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped
    return capped


def make_weights_df(spark, weights: dict):
    return spark.createDataFrame(list(weights.items()), "source string, weight long")


def test_each_budget_selects_hash_order_prefix_closest_to_target(spark):
    rng = random.Random(1)
    counts = {"hot": 20_000, "mid": 4000, "rare": 30, None: 2400}
    weights = {"hot": 1, "mid": 2, "rare": 5, None: 2}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = spark.createDataFrame(
        [
            (doc_id, source, rng.randint(1, 200))
            for doc_id, source in enumerate(sources)
        ],
        DOCS_SCHEMA,
    )
    mix = mix_sources(docs, make_weights_df(spark, weights), budgets=[0.1, 1.0, 5.0])
    rows = mix.orderBy(
        shiftrightunsigned(xxhash64(lit(0), "doc_id"), 4), "budget"
    ).collect()

    groups = defaultdict(list)
    copies_by_doc = defaultdict(list)
    for row in rows:
        groups[row.budget, row.source].append(row)
        copies_by_doc[row.doc_id].append(row.copies)
    sizes = {source: sum(row.size for row in groups[1.0, source]) for source in counts}
    for (budget, source), group in groups.items():
        target = reference_targets(sizes, weights, budget * sum(sizes.values()))[source]
        assert (group[0].target, group[0].source_size) == (
            pytest.approx(target),
            sizes[source],
        )
        expected, remaining = Counter(), int(target + 0.5)
        for row in group * 3:
            if 2 * remaining < row.size:
                break
            expected[row.doc_id] += 1
            remaining -= row.size
        assert all(row.copies == expected[row.doc_id] for row in group)
    assert all(
        copies == sorted(copies) and copies[-1] == 3
        for copies in copies_by_doc.values()
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    names = ["B", "a", "é", "\uffff", "𝔘", None]
    weights = cycled_weights(
        spark.createDataFrame([(name,) for name in names * 2], "source string"),
        [5, 2, 1],
    )
    assert dict(weights.collect()) == dict(zip(names, [5, 2, 1, 5, 2, 1]))


def test_copy_counts_for_edge_case_rows(spark):
    rows = [
        (1, "a b", "en", "x"),
        (1, "a b", "en", "x"),
        (None, "a " * 100_000, None, "unweighted"),
    ]
    rows += [(2, None, "en", "silent"), (3, "", "en", "silent")]
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "size", word_count("text")
    )
    mix = mix_sources(docs, make_weights_df(spark, {"x": 1, "silent": 1, "absent": 1}))
    assert Counter(
        (row.doc_id, row.target, row.copies, row.draw) for row in mix.collect()
    ) == {
        (1, 12.0, 3, "extra"): 2,
        (None, 0.0, 0, "extra"): 1,
        (2, 0.0, 0, "extra"): 1,
        (3, 0.0, 0, "extra"): 1,
    }
    assert sorted(row["copy"] for row in repeat_copies(mix).collect()) == [
        0,
        0,
        1,
        1,
        2,
        2,
    ]


def test_empty_input_returns_no_rows(spark):
    docs = spark.createDataFrame([], DOCS_SCHEMA)
    assert mix_sources(docs, cycled_weights(docs, [1])).count() == 0


def test_source_mix_query_meets_targets_within_tolerance(spark, sample_tables):
    mix = queries.source_mix(spark, sample_tables).join(
        queries.read_documents(spark, sample_tables), "doc_id"
    )
    groups = defaultdict(list)
    for row in mix.collect():
        assert (
            row.size == len(row.text.encode().split())
            and 0 <= row.taken <= 3 * row.size
        )
        groups[row.source].append(row)
    sizes = {source: sum(row.size for row in group) for source, group in groups.items()}
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(groups))
    }
    for source, target in reference_targets(
        sizes, weights, sum(sizes.values())
    ).items():
        group = groups[source]
        assert group[0].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in group) - target)
            <= (max(row.size for row in group) + 1) / 2
        )

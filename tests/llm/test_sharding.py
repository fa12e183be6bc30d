import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, explode, lit, sequence, transform

from pricelake.llm import queries
from pricelake.llm.sharding import (
    fisher_yates,
    shuffle_into_shards,
    swap_target,
    write_shards,
)
from tests.llm.corpora import documents, uses_python_udf, with_conflicting_columns


def assert_shards_balanced_and_contiguous(rows, n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1


def get_ordered_doc_ids(sharded) -> list:
    return [
        row.doc_id
        for row in sorted(sharded.collect(), key=lambda row: (row.shard, row.slot))
    ]


def test_fisher_yates_matches_in_place_shuffle(spark):
    size, seed = col("size"), col("id")
    cases = spark.range(5).withColumn(
        "size", explode(lit([1, 2, 3, 4, 7, 64, 65, 5000]))
    )
    targets = transform(
        sequence(lit(0), size - 1), lambda step: swap_target(step, seed)
    )
    for actual, swaps in cases.select(fisher_yates(size, seed), targets).collect():
        expected = list(range(len(swaps)))
        for step, target in reversed(list(enumerate(swaps))):
            expected[step], expected[target] = expected[target], expected[step]
        assert actual == expected


def test_permutations_are_uniformly_distributed(spark):
    counts = [
        row[1]
        for row in spark.range(24_000)
        .groupBy(fisher_yates(lit(4), col("id")))
        .count()
        .collect()
    ]
    assert (
        len(counts) == 24 and sum((count - 1000) ** 2 / 1000 for count in counts) < 50
    )


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, [(doc_id, "x" * (doc_id % 50)) for doc_id in range(1003)])
    sharded = shuffle_into_shards(docs, 7, bucket_bytes=20_000)
    assert_shards_balanced_and_contiguous(sharded.collect(), 7)
    assert not uses_python_udf(sharded)
    order = get_ordered_doc_ids(sharded)
    assert sorted(order) == list(range(1003))
    assert (
        450 < sum(prev_id < next_id for prev_id, next_id in zip(order, order[1:])) < 550
    )
    assert (
        get_ordered_doc_ids(
            shuffle_into_shards(docs.repartition(5), 7, bucket_bytes=20_000)
        )
        == order
    )
    assert (
        get_ordered_doc_ids(shuffle_into_shards(docs, 7, seed=1, bucket_bytes=20_000))
        != order
    )


def test_duplicate_rows_and_null_ids_are_preserved_and_spread_across_shards(spark):
    rows = [(1, "hot")] * 3000 + [(None, f"text {i}", None, None) for i in range(1000)]
    rows += [(2, None), (3, ""), (4, "long " * 100_000)]
    sharded = shuffle_into_shards(
        with_conflicting_columns(documents(spark, rows)), 4, bucket_bytes=200_000
    ).collect()
    assert_shards_balanced_and_contiguous(sharded, 4)
    assert Counter((row.doc_id, row.text, row.bucket) for row in sharded) == Counter(
        (*row[:2], "extra") for row in rows
    )
    assert all(
        680 < count < 820
        for count in Counter(row.shard for row in sharded if row.doc_id == 1).values()
    )


@pytest.mark.parametrize("count", [0, 3])
def test_write_shards_handles_fewer_rows_than_shards_and_rejects_overwrite(
    spark, tmp_path, count
):
    docs = documents(spark, [(doc_id, "text") for doc_id in range(count)])
    written = write_shards(docs, str(tmp_path / "shards"), 5).collect()
    assert len(written) == count
    assert_shards_balanced_and_contiguous(written, 5)
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs, str(tmp_path / "shards"), 5)


def test_shard_layout_query_round_trips_every_document(spark, sample_tables):
    layout = queries.shard_layout(spark, sample_tables).collect()
    assert_shards_balanced_and_contiguous(layout, 24)
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.read_documents(spark, sample_tables).collect()
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in layout) == sorted(
        expected
    )

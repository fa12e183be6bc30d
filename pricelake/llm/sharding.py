"""Two-pass random shuffle of a corpus into shards, using only built-in Spark functions.

Rows are partitioned by a seeded hash into buckets that each fit in a task's memory, and each bucket is then permuted
with a Fisher-Yates shuffle. Concatenating the buckets gives a uniform random permutation of all rows (Sanders, "Random
Permutations on Distributed, External and Hierarchical Memory", 1998), which is split into equal-sized shards.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    get,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, NumericType

from pricelake.functions.evaluation import let
from pricelake.llm.frames import wrap_rows, record, unwrap_rows
from pricelake.operators.ordered import KeyOrder
from pricelake.sources.scratch import materialize

BUCKET_BYTES = 16 * 2**20

_MIN_BUCKETS = 8
_ROW_OVERHEAD = 128
_FIELD_OVERHEAD = 16
_REPEATS_PER_ROW = 1024


def shuffle_into_shards(
    rows: DataFrame,
    shards: int,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Add a random zero-based `shard` and a consecutive `slot` within it. Shard sizes differ by at most one row.

    The order depends only on the rows, the seed and `bucket_bytes`, not on the input partitioning.
    Every row is kept, regardless of nulls or size. Duplicate rows and rows with duplicate keys are
    distributed independently, at the cost of an extra shuffle. With fewer rows than shards, some shards are
    empty. Output columns replace input columns of the same name.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = wrap_rows(
        rows, draw=xxhash64(lit(seed), *key), size=_estimate_row_bytes(rows)
    )
    num_rows, num_distinct, total_bytes = keyed.agg(
        count("*"), count_distinct("draw"), F.sum("size")
    ).first()
    if num_distinct < num_rows:
        keyed = _salt_duplicate_rows(keyed)
    num_buckets = max(math.ceil((total_bytes or 0) / bucket_bytes), _MIN_BUCKETS)
    bucketed = keyed.select(
        "row", "draw", pmod("draw", lit(num_buckets)).cast("int").alias("bucket")
    )

    counts = bucketed.groupBy("bucket").count()
    bucket_ends = materialize(
        KeyOrder([], "bucket", block_size=2**12).with_running_total(
            counts, "count", "end"
        )
    )
    grouped = (
        bucketed.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(collect_list(struct("draw", "row")).alias("members"))
        .join(
            bucket_ends.repartitionById(num_buckets, "bucket").hint("shuffle_hash"),
            "bucket",
        )
    )
    shuffled = grouped.select(
        (col("end") - col("count")).alias("first"),
        posexplode(
            _shuffle_bucket(col("members"), xxhash64(lit(seed), "bucket"))
        ).alias("place", "row"),
    )
    num_rows = max(num_rows, 1)
    sharded = shuffled.withColumn(
        "shard", expr(f"(first + place) * {shards} div {num_rows}")
    )
    slot = expr(f"first + place - (shard * {num_rows} + {shards - 1}) div {shards}")
    return unwrap_rows(sharded, shard=col("shard").cast("int"), slot=slot)


def write_shards(rows: DataFrame, path: str, shards: int, **options) -> DataFrame:
    """Write the result of `shuffle_into_shards` to a new directory, partitioned by shard, and read it back.

    Each bucket is shuffled and written by its own task. Every file in a shard is sorted by `slot`.
    """
    sharded = shuffle_into_shards(rows, shards, **options)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return rows.sparkSession.read.schema(sharded.schema).parquet(path)


def swap_target(step: Column, seed: Column) -> Column:
    """Return the index, from 0 to `step` inclusive, that a Fisher-Yates shuffle swaps with index `step`."""
    return pmod(xxhash64(seed, step), step + 1).cast("int")


def fisher_yates(size: Column, seed: Column) -> Column:
    """Return the permutation of `range(size)` given by swapping each index, last to first, with its `swap_target`.

    Spark arrays are immutable, and copying on every swap would take quadratic time. Instead, each value is traced
    back through the swaps (Shun et al., 2015), which gives the same permutation in O(n log n). A step reads the value
    written by the most recent swap with the same target, which is the value that swap read from its own index.
    """
    steps = sequence(lit(0), size - 1)
    swaps = transform(
        steps,
        lambda step: record(place=swap_target(step, seed), step=step, own=lit(False)),
    )
    own_indices = transform(
        steps, lambda step: record(place=step, step=step, own=lit(True))
    )

    def with_writers(reads: Column) -> Column:
        def with_writer(read: Column, i: Column) -> Column:
            prior_read = get(reads, i + 1)
            writer = when(prior_read["place"] == read["place"], prior_read["step"])
            return record(
                step=read["step"], own=read["own"], place=read["place"], writer=writer
            )

        return sort_array(transform(reads, with_writer))

    def resolve_permutation(reads: Column) -> Column:
        own_reads = F.filter(reads, lambda read: read["own"])
        swap_reads = F.filter(reads, lambda read: ~read["own"])
        parents = transform(
            own_reads, lambda read: coalesce(read["writer"], read["step"])
        )
        doubling_rounds = sequence(lit(0), ceil(log2(size)))
        roots = aggregate(
            doubling_rounds,
            parents,
            lambda acc, _: transform(acc, lambda step: acc[step]),
        )
        return let(
            roots,
            lambda root: transform(
                swap_reads, lambda read: coalesce(root[read["writer"]], read["place"])
            ),
        )

    return let(
        let(sort_array(concat(swaps, own_indices)), with_writers), resolve_permutation
    )


def _shuffle_bucket(members: Column, seed: Column) -> Column:
    """Shuffle a bucket's rows, sorting them by hash first because `collect_list` order is nondeterministic."""
    sorted_indices = sort_array(
        transform(members, lambda member, i: record(draw=member["draw"], at=i))
    )["at"]
    permutation = fisher_yates(F.size(members), seed)
    return let(
        sorted_indices,
        lambda indices: transform(
            permutation, lambda rank: members[indices[rank]]["row"]
        ),
    )


def _salt_duplicate_rows(keyed: DataFrame) -> DataFrame:
    """Salt each row's hash with its content and occurrence number, so that duplicates spread across buckets."""
    counts = keyed.groupBy("row", "draw").count()
    batches = counts.withColumn(
        "first", explode(sequence(lit(1), "count", lit(_REPEATS_PER_ROW)))
    )
    batches = materialize(batches.repartition("draw", "first", F.hash(to_json("row"))))
    salts = sequence("first", least(col("first") + (_REPEATS_PER_ROW - 1), "count"))
    salted = batches.select(
        "row", xxhash64("draw", to_json("row")).alias("draw"), explode(salts)
    )
    return salted.select("row", xxhash64("draw", "col").alias("draw"))


def _estimate_row_bytes(rows: DataFrame) -> Column:
    size = lit(_ROW_OVERHEAD + _FIELD_OVERHEAD * len(rows.columns)).cast("long")
    for field in rows.schema:
        if not isinstance(field.dataType, NumericType):
            value = col("`" + field.name.replace("`", "``") + "`")
            content = (
                value
                if isinstance(field.dataType, BinaryType)
                else value.cast("string")
            )
            size += coalesce(octet_length(content), lit(0))
    return size

"""Exact Hamming-distance self-join of fingerprints using pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

When the bits are split into `max_distance + 1` blocks, two fingerprints within that distance match on at least one
block and therefore share its bucket. Oversized buckets are split recursively in the same way, using the bits that
vary within them. This bounds bucket size regardless of scale or skew, without missing any pairs.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    transform,
    xxhash64,
)

from pricelake.llm.arrays import coalesce_batches, find_runs, rebatch_by_key
from pricelake.llm.frames import stored_result
from pricelake.llm.graph import link_batch, spanning_links
from pricelake.llm.packs import (
    PACK_SCHEMA,
    RECORDS_PER_PART,
    partition_by_key,
    pack_records,
    plan_partitions,
    unpack_records,
)
from pricelake.sources.scratch import materialize_observing

BUCKET_SIZE = 2**11

_BUCKET_KEY = ["mask", "bits"]
_SINGLE_BITS = [*(1 << bit for bit in range(63)), -(1 << 63)]


@stored_result
def near_pairs(
    prints: DataFrame,
    max_distance: int,
    spanning: bool = False,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return the fingerprint pairs within Hamming distance `max_distance`, as `node` and `other`.

    `fingerprint` values must be unique. If a `label` column is present, pairs with the same label are excluded. With
    `spanning`, only enough pairs are returned to preserve the connected components.
    """

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = _pairs_in_buckets(batch, max_distance)
            yield from map(link_batch, [spanning_links(pairs)] if spanning else pairs)

    return _map_buckets(
        prints, max_distance, bucket_size, find_pairs, "node long, other long"
    ).distinct()


@stored_result
def near_members(
    prints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return each `fingerprint` that appears in `near_pairs`, once per `bucket` in which it has a match."""

    def filter_matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_match = np.zeros(len(batch), bool)
            for row_pairs in _find_close_row_pairs(batch, max_distance):
                has_match[row_pairs] = True
            yield batch.select(["bucket", "fingerprint"]).filter(has_match)

    return _map_buckets(
        prints,
        max_distance,
        bucket_size,
        filter_matched,
        "bucket long, fingerprint long",
    )


def _map_buckets(
    prints: DataFrame, max_distance: int, bucket_size: int, func: Callable, schema: str
) -> DataFrame:
    """Apply `func` to batches of complete buckets. Fingerprint-only input is shuffled in packs, other input by row."""
    buckets, row_count = _assign_buckets(prints, max_distance + 1, bucket_size)
    buckets = buckets.select(xxhash64(*_BUCKET_KEY).alias("bucket"), *prints.columns)
    if prints.columns != ["fingerprint"]:
        partitioned = buckets.repartition("bucket").sortWithinPartitions("bucket")
        return partitioned.mapInArrow(
            lambda batches: func(rebatch_by_key(batches, "bucket")), schema
        )
    num_tasks, num_partitions = plan_partitions(prints.sparkSession, row_count)
    packs = buckets.mapInArrow(
        partial(_pack_bucket_members, parts=num_partitions), PACK_SCHEMA
    ).repartitionById(num_tasks, "part")
    return packs.mapInArrow(
        lambda batches: func(_unpack_bucket_members(batches)), schema
    )


def _pack_bucket_members(
    batches: Iterator[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, RECORDS_PER_PART):
        order, sizes = partition_by_key(batch["bucket"].to_numpy(), parts)
        yield pack_records(
            np.column_stack([column.to_numpy()[order] for column in batch.columns]),
            sizes,
        )


def _unpack_bucket_members(packs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    column_names = ["bucket", "fingerprint"]
    for members in unpack_records(packs, len(column_names)):
        order = np.argsort(members[:, 0])
        yield pa.record_batch([column[order] for column in members.T], column_names)


def _assign_buckets(
    prints: DataFrame, num_blocks: int, bucket_size: int
) -> tuple[DataFrame, int]:
    """Replicate each row once per bucket it belongs to, and return the result with its row count."""

    def add_bucket_keys(df: DataFrame, masks: Column) -> DataFrame:
        exploded = df.select(*prints.columns, explode(masks).alias("mask"))
        return exploded.withColumn("bits", expr("fingerprint & mask"))

    bucketed = add_bucket_keys(
        prints,
        lit([sum(_SINGLE_BITS[block::num_blocks]) for block in range(num_blocks)]),
    )
    finalized = []
    row_count = prints.count() * num_blocks
    while True:
        varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint) as varying")
        bucket_stats = bucketed.groupBy(*_BUCKET_KEY).agg(
            varying_bits, count("*").alias("size")
        )
        oversized = bucket_stats.filter(
            (col("size") > bucket_size) & (bit_count("varying") >= num_blocks)
        )
        extended_masks = _extend_masks(col("mask"), col("varying"), num_blocks).alias(
            "wider"
        )
        oversized, oversized_metrics = materialize_observing(
            oversized.select(*_BUCKET_KEY, "size", extended_masks), count=F.sum("size")
        )
        if not oversized_metrics["count"]:
            return reduce(DataFrame.union, finalized, bucketed), row_count
        finalized.append(
            bucketed.join(oversized, _BUCKET_KEY, "left_anti").select(bucketed.columns)
        )
        bucketed = add_bucket_keys(
            bucketed.join(oversized.drop("size"), _BUCKET_KEY), col("wider")
        ).distinct()
        bucketed, rebucketed_metrics = materialize_observing(bucketed, count=count("*"))
        row_count += rebucketed_metrics["count"] - oversized_metrics["count"]


def _extend_masks(mask: Column, varying_bits: Column, num_blocks: int) -> Column:
    bits = F.filter(lit(_SINGLE_BITS), lambda bit: bit.bitwiseAND(varying_bits) != 0)

    def extend_mask(block: Column) -> Column:
        block_bits = F.filter(bits, lambda _, i: i % num_blocks == block)
        return aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(num_blocks - 1)), extend_mask)


def _pairs_in_buckets(batch: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    fingerprints = batch["fingerprint"].to_numpy()
    return (
        fingerprints[row_pairs]
        for row_pairs in _find_close_row_pairs(batch, max_distance)
    )


def _find_close_row_pairs(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    fingerprints = batch["fingerprint"].to_numpy()
    labels = (
        batch["label"].to_numpy() if "label" in batch.column_names else fingerprints
    )
    for start, size in np.column_stack(find_runs(batch["bucket"].to_numpy())).tolist():
        if size > 1:
            members = fingerprints[start : start + size].view(np.uint64)
            # Circular shifts up to size // 2 cover every pair. Pairs exactly half the bucket apart appear twice.
            shifted = np.ndarray(
                (size // 2, size),
                np.uint64,
                np.concatenate([members[1:], members]),
                strides=(8, 8),
            )
            matches = np.flatnonzero(
                np.bitwise_count(shifted ^ members) <= max_distance
            )
            if len(matches):
                shift_idx, member_idx = np.divmod(
                    matches[matches < size * (size - 1) // 2], size
                )
                pairs = start + np.column_stack(
                    [member_idx, (member_idx + shift_idx + 1) % size]
                )
                pairs = np.concatenate([pairs, pairs[:, ::-1]])
                yield pairs[labels[pairs[:, 0]] > labels[pairs[:, 1]]]

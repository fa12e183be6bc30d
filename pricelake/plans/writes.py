"""Table write operations: upsert and insert-if-absent.

Upsert cost scales with the data changed. New keys are appended, and only partitions with an updated key are rewritten.
Within those partitions, existing rows that cannot match the batch are copied to the new files without a shuffle.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from pricelake.operators import sizing
from pricelake.operators.key_filters import bloom_split, prefilter_matches
from pricelake.operators.merge import MergeRule, filter_new_keys
from pricelake.sources.lakehouse import MAX_UNSORTED_PARTITIONS, Table, WriteResult
from pricelake.sources.scratch import materialize_observing

SMALL_BATCH_DAYS = 16
MIN_DAY_BYTES = 2**20

_ROW_BYTES = 16
_MAX_WRITE_AMPLIFICATION = 4
_MONTH_REWRITE_THRESHOLD_DAYS = 16
_SMALL_BATCH_ROWS = 2**16
_SORTED_ROWS_PER_TASK = 2**19


@dataclass(frozen=True)
class Batch:
    """Rows staged for a write and cheap to re-read, with an upper bound on their `count` and their partitions."""

    rows: DataFrame
    count: int
    partitions: Collection[str]

    def possible_matches(self, existing_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the existing rows that may share a key with the batch."""
        return prefilter_matches(existing_df, self.rows, self.count, key)

    def grouped_by(self, key: Sequence[str]) -> DataFrame:
        """Repartition the rows by key into enough partitions for each task to sort in memory.

        Otherwise Spark sorts a whole file split before the shuffle and emits each key's first and last version.
        Most keys occur only once, so that partial aggregation widens the rows while barely reducing their number.
        """
        if self.count < _SMALL_BATCH_ROWS:
            return self.rows
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        return self.rows.repartition(
            max(self.count // _SORTED_ROWS_PER_TASK + 1, parallelism), *key
        )


def stage_batch(table: Table, df: DataFrame) -> Batch:
    """Materialize a DataFrame, collecting its row count and target partitions in the same pass."""
    staged_df, metrics = materialize_observing(
        df, count=F.count("*"), partitions=table.partitions_of()
    )
    return Batch(staged_df, **metrics)


def should_write_daily_files(
    table: Table, days: Collection[str], new_row_count: int
) -> bool:
    """Return True unless writing these days separately would produce many small files."""
    if len(days) <= SMALL_BATCH_DAYS:
        return True
    existing_bytes = sizing.estimated_bytes(
        table.read(table.holding(days, by_day=False))
    )
    return existing_bytes + new_row_count * _ROW_BYTES >= len(days) * MIN_DAY_BYTES


def merge_into(
    table: Table,
    batch: Batch,
    rule: MergeRule,
    *order_by: Column,
    tag: str | None = None
) -> WriteResult:
    """Upsert a batch. With `order_by` (see `MergeRule.collapse`), the batch may contain multiple versions of a key."""
    if not batch.partitions:
        return WriteResult()
    changes = (
        rule.collapse(batch.grouped_by(rule.key), *order_by) if order_by else batch.rows
    )
    by_day = should_write_daily_files(table, batch.partitions, batch.count)
    updates = _find_update_candidates(table, batch, rule.key, by_day)
    # A task writing to too many daily partitions sorts all its rows, so keep months whole or split them one at a time.
    too_many_days = (
        by_day and len(table.undivided(updates.partitions)) > MAX_UNSORTED_PARTITIONS
    )
    if too_many_days and _covers_most_of_months(table, updates.partitions):
        by_day = False
    partitions_to_rewrite = table.holding(updates.partitions, by_day)
    candidates_df, unchanged_df = (
        table.read(partitions_to_rewrite, months_apart=too_many_days),
        None,
    )
    should_split = sizing.estimated_bytes(candidates_df) >= sizing.NEGLIGIBLE_BYTES
    if should_split and sizing.can_broadcast_keys(table.spark, updates.count):
        hashes_df, join_condition = broadcast(
            updates.rows.select("key_hash")
        ), xxhash64(*rule.key) == col("key_hash")
        candidates_df, unchanged_df = (
            candidates_df.join(hashes_df, join_condition, how)
            for how in ("left_semi", "left_anti")
        )
    elif should_split:
        hashes_df = updates.rows.select("key_hash")
        candidates_df, unchanged_df = bloom_split(
            candidates_df, xxhash64(*rule.key), hashes_df, updates.count
        )
    return table.replace(
        rule.upsert(candidates_df, changes) if partitions_to_rewrite else changes,
        unchanged_df,
        partitions_to_rewrite,
        tag,
        by_day,
    )


def resume_merge(
    table: Table,
    batch: Batch,
    rule: MergeRule,
    order_by: Column,
    prior_attempt_filter: Column,
) -> WriteResult:
    """Resume an interrupted upsert without rewriting the rows that were already merged.

    Only existing rows matching `prior_attempt_filter` are compared, so Parquet statistics can prune the rest.
    """
    merged_df = table.read(batch.partitions).filter(prior_attempt_filter)
    if merged_df.isEmpty():
        return merge_into(table, batch, rule, order_by)
    remaining_batch = stage_batch(
        table,
        rule.outstanding(
            merged_df, rule.collapse(batch.grouped_by(rule.key), order_by)
        ),
    )
    return merge_into(table, remaining_batch, rule, col("first_rank"), col("last_rank"))


def _covers_most_of_months(table: Table, days: Collection[str]) -> bool:
    """Return whether the days cover most of their months, in which case rewriting only those days saves little."""
    return len(days) >= _MONTH_REWRITE_THRESHOLD_DAYS * len(
        table.holding(days, by_day=False)
    )


def _find_update_candidates(
    table: Table, batch: Batch, key: Sequence[str], by_day: bool
) -> Batch:
    """Return the `key_hash` of each existing row the batch may update. Hash collisions only add false positives.

    The lookup is skipped if the batch spans many days and is large relative to the table, since most of the table
    would be rewritten anyway.
    """
    key_hash = xxhash64(*key).alias("key_hash")
    incoming_hashes_df = batch.rows.select(key_hash)
    existing_df = table.read(table.holding(batch.partitions, by_day))
    if (
        not by_day
        and sizing.estimated_bytes(existing_df)
        <= _MAX_WRITE_AMPLIFICATION * batch.count * _ROW_BYTES
    ):
        return replace(batch, rows=incoming_hashes_df)
    existing_hashes_df = existing_df.select(
        key_hash, *(name for name in key if name in table.spec.partition_by.sql)
    )
    if not sizing.can_broadcast_keys(table.spark, batch.count):
        existing_hashes_df, _ = bloom_split(
            existing_hashes_df, col("key_hash"), incoming_hashes_df, batch.count
        )
    return stage_batch(
        table,
        existing_hashes_df.join(
            sizing.broadcast_if_small(incoming_hashes_df, batch.count),
            "key_hash",
            "left_semi",
        ),
    )


def append_absent(table: Table, df: DataFrame) -> WriteResult:
    """Append the rows whose key is not already in the table."""
    return table.append(filter_new_keys(df, table.read(), table.spec.key))

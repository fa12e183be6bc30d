"""Reconcile a star schema that has drifted from bronze.

A regular load only inserts facts and applies newer batches. A repair treats bronze as the source of truth,
regardless of which side is newer.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from pricelake.functions.dates import now
from pricelake.plans.dimensions import load_dimensions, read_dimensions
from pricelake.plans.fact import FACT_REJECTS, apply_changes, to_fact_rows
from pricelake.schema import (
    BRONZE,
    DIMENSIONS,
    FACT,
    FACT_GRAIN,
    PRICE_KEY,
    PRICE_COLUMNS,
    TableSpec,
)
from pricelake.sources.lakehouse import Lakehouse
from pricelake.sources.scratch import materialize

FACT_BACKUP = TableSpec(
    "fact_backup",
    f"{FACT.ddl}, finding string not null, repaired_at timestamp not null",
    key=("arrival_id", "repaired_at"),
)

_VALUE_COLUMNS = (*PRICE_COLUMNS, "source_batch_id")


def repair_star(lake: Lakehouse) -> DataFrame:
    """Load missing dimension members and reconcile the facts one-to-one with the bronze rows that have known codes.

    Returns one row per change, with the price key, an `action`, and the `old` and `new` fact. Facts with unresolved
    dimension keys (`orphan`) or no bronze row (`surplus`) are deleted. Facts that differ from bronze are `restored`
    and keep their id, and missing facts are `inserted`. Affected facts are copied to `fact_backup` before any change.
    """
    lake.create_missing(*DIMENSIONS, FACT, FACT_REJECTS, FACT_BACKUP)
    bronze = lake.read(BRONZE)
    fact_table = lake.table(FACT)
    backup_table = lake.table(FACT_BACKUP)
    load_dimensions(bronze, lake, counts={})
    mismatches_df = materialize(_find_fact_mismatches(bronze, fact_table.read(), lake))

    backup_tag = f"of-fact-{fact_table.version()}"
    if backup_table.read_tagged(backup_tag) is None:
        backup_df = mismatches_df.filter("old is not null").select(
            "old.*", "finding", lit(now()).alias("repaired_at")
        )
        backup_table.append(backup_df, backup_tag)
    changes = mismatches_df.selectExpr(
        *(f"coalesce(old.{name}, wanted.{name}) as {name}" for name in FACT_GRAIN),
        *(f"wanted.{name}" for name in (*_VALUE_COLUMNS, "rejected")),
        "old.arrival_id as stored_id",
        "wanted is null as removes",
    )
    result = apply_changes(changes, lake)

    upserted_df = read_dimensions(lake).describe(
        fact_table.read_actions(result).filter("action != 'kept'")
    )
    after_df = upserted_df.select(
        *PRICE_KEY, "action", struct(*FACT.columns).alias("new")
    )
    before_df = mismatches_df.filter("finding not in ('rejected', 'inserted')")
    change_log_df = before_df.join(
        after_df.filter("action = 'updated'"), list(PRICE_KEY), "left"
    )
    change_log_df = change_log_df.selectExpr(
        *PRICE_KEY, "finding as action", "old", "if(wanted is null, null, new) as new"
    )
    return change_log_df.unionByName(
        after_df.filter("action = 'inserted'"), allowMissingColumns=True
    )


def _find_fact_mismatches(
    bronze: DataFrame, fact_df: DataFrame, lake: Lakehouse
) -> DataFrame:
    """Return the mismatches between the existing facts (`old`) and the facts expected from bronze (`wanted`).

    If a duplicate dimension member results in several facts for one price key, all but the oldest are `surplus`.
    """
    dimensions = read_dimensions(lake)
    expected_df = to_fact_rows(dimensions.attach_keys(bronze), *PRICE_KEY).select(
        *PRICE_KEY, struct(*FACT_GRAIN, *_VALUE_COLUMNS, "rejected").alias("wanted")
    )
    old_fact = struct(*FACT.columns).alias("old")
    resolved_df = dimensions.describe(fact_df)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*PRICE_KEY).orderBy("arrival_id"))
        .alias("nth")
    )
    values_match_sql = " and ".join(
        f"old.{name} <=> wanted.{name}" for name in _VALUE_COLUMNS
    )
    finding_sql = f"""case when wanted is null then 'surplus' when wanted.rejected is not null then 'rejected'
        when old is null then 'inserted' when not ({values_match_sql}) then 'restored' end"""
    # Keeping `nth` out of the join keys reuses the window's partitioning and avoids shuffling the facts again.
    join_condition = expr(
        " and ".join(
            ["nth = 1", *(f"stored.{name} = due.{name}" for name in PRICE_KEY)]
        )
    )
    joined_df = (
        resolved_df.select(*PRICE_KEY, row_number, old_fact)
        .alias("stored")
        .join(expected_df.alias("due"), join_condition, "full")
    )
    key_exprs = (f"coalesce(stored.{name}, due.{name}) as {name}" for name in PRICE_KEY)
    comparison_df = joined_df.selectExpr(*key_exprs, "old", "wanted")
    orphans_df = fact_df.join(resolved_df, "arrival_id", "left_anti").select(
        old_fact, lit("orphan").alias("finding")
    )
    mismatches_df = comparison_df.withColumn("finding", expr(finding_sql)).filter(
        "finding is not null"
    )
    return mismatches_df.unionByName(orphans_df, allowMissingColumns=True)

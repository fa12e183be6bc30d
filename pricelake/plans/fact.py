"""Load the price fact table from bronze.

Rows are upserted on the fact grain. An existing fact keeps its id, and only a newer batch updates its prices.
Rows that fail a dimension lookup overwrite `fact_rejects`.
"""

from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    xxhash64,
)

from pricelake.functions.dates import now
from pricelake.operators import sizing
from pricelake.operators.key_filters import bloom_split, prefilter_matches
from pricelake.operators.numbering import highest, materialize_numbered, number_rows
from pricelake.operators.records import first_per_key
from pricelake.operators.star import Dimensions
from pricelake.plans.dimensions import read_dimensions
from pricelake.plans.id_marks import (
    ID_COLUMNS,
    read_high_water_marks,
    save_high_water_marks,
)
from pricelake.plans.writes import should_write_daily_files
from pricelake.schema import (
    BRONZE,
    FACT,
    FACT_GRAIN,
    PRICE_KEY,
    PRICE_COLUMNS,
    SERIES,
    TableSpec,
)
from pricelake.session import run_concurrently
from pricelake.sources.lakehouse import Lakehouse, WriteResult
from pricelake.sources.scratch import materialize_observing, scratch_scope

FACT_REJECTS = TableSpec(
    "fact_rejects", f"{BRONZE.ddl}, missing_dimensions string not null", key=PRICE_KEY
)

_MISSING_DIMENSIONS_SQL = """concat_ws(',', if(date_id is null, 'dim_date', null),
    if(market_sk is null, 'dim_market', null), if(commodity_sk is null, 'dim_commodity', null),
    if(variety_sk is null, 'dim_variety', null))"""


def load_fact(
    bronze: DataFrame, lake: Lakehouse, fact_ids: DataFrame | None = None
) -> WriteResult:
    """Merge all of bronze into the fact table in a single pass, looking up keys in the existing dimensions."""
    keyed_df = read_dimensions(lake).attach_keys(
        sizing.repartition_if_small(bronze, "arrival_date")
    )
    return apply_changes(
        _filter_newer_facts(to_fact_rows(keyed_df), lake.read(FACT)),
        lake,
        fact_ids=fact_ids,
    )


@scratch_scope()
def load_fact_increment(
    rows: DataFrame, partitions: Collection[str], lake: Lakehouse
) -> WriteResult:
    """Merge bronze rows, keeping the latest batch for each price key. All rows must fall within `partitions`."""
    incoming_df, metrics = materialize_observing(
        to_fact_rows(read_dimensions(lake).attach_keys(rows)), count=count("*")
    )
    changes = _filter_newer_facts(
        incoming_df,
        prefilter_matches(
            lake.table(FACT).read(partitions), incoming_df, metrics["count"], FACT_GRAIN
        ),
    )
    dedup_key = [*FACT_GRAIN, *(f"rejected.{name}" for name in PRICE_KEY)]
    return apply_changes(
        first_per_key(changes, dedup_key, desc("source_batch_id")),
        lake,
        retries_rejects=True,
    )


def to_fact_rows(keyed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project keyed bronze rows onto the fact columns. `rejected` holds the full row if a dimension lookup failed."""
    rejected_sql = f"if(resolved, null, struct({', '.join(BRONZE.columns)}, {_MISSING_DIMENSIONS_SQL} as missing_dimensions))"
    return keyed_df.selectExpr(
        *FACT_GRAIN,
        *PRICE_COLUMNS,
        "batch_id as source_batch_id",
        f"{rejected_sql} as rejected",
        *extra_columns,
    )


def _filter_newer_facts(incoming_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    existing_df = fact_df.selectExpr(
        *FACT_GRAIN, "arrival_id as stored_id", "source_batch_id as stored_batch_id"
    )
    joined_df = incoming_df.join(existing_df, list(FACT_GRAIN), "left")
    changes = joined_df.filter("stored_id is null or source_batch_id > stored_batch_id")
    return changes.drop("stored_batch_id").withColumn("removes", lit(False))


@scratch_scope()
def apply_changes(
    changes: DataFrame,
    lake: Lakehouse,
    retries_rejects: bool = False,
    fact_ids: DataFrame | None = None,
) -> WriteResult:
    """Apply rows from `to_fact_rows`: insert if `stored_id` is null, otherwise update or (with `removes`) delete.

    Changes are staged first, so only partitions with an updated or deleted fact are rewritten. When retrying earlier
    rejects, `fact_rejects` is overwritten last, so a retried row reaches the fact table before its reject is removed.
    """
    metric_exprs = {
        "days": lake.table(FACT).partitions_of("rejected is null"),
        "edited_days": lake.table(FACT).partitions_of("stored_id is not null"),
        "edits": count("stored_id"),
        "count": count("*"),
        **{name: F.max(name) for name in ID_COLUMNS if name in FACT_GRAIN},
    }
    (staged_df, metrics), high_water_marks = run_concurrently(
        lake.spark,
        lambda: materialize_numbered(changes, "number", **metric_exprs),
        lambda: read_high_water_marks(lake, fact_ids),
    )
    steps = (
        lambda: (
            _write_facts(staged_df, metrics, high_water_marks, lake)
            if metrics["days"]
            else WriteResult()
        ),
        lambda: lake.table(FACT_REJECTS).replace(
            staged_df.filter("rejected is not null").select("rejected.*")
        ),
    )
    result, _ = (
        [step() for step in steps]
        if retries_rejects
        else run_concurrently(lake.spark, *steps)
    )
    return result


def _write_facts(
    staged_df: DataFrame,
    metrics: dict[str, Any],
    high_water_marks: dict[str, int],
    lake: Lakehouse,
) -> WriteResult:
    fact_table = lake.table(FACT)
    max_ids = metrics | {
        "arrival_id": high_water_marks["arrival_id"] + metrics["count"]
    }
    save_high_water_marks(
        lake,
        {name: max(mark, max_ids[name]) for name, mark in high_water_marks.items()},
    )
    upserts_df = staged_df.filter("rejected is null and not removes").withColumns(
        {
            "arrival_id": coalesce(
                "stored_id", col("number") + high_water_marks["arrival_id"]
            ),
            "loaded_at": lit(now()),
            "action": expr("if(stored_id is null, 'inserted', 'updated')"),
        }
    )
    by_day = should_write_daily_files(fact_table, metrics["days"], metrics["count"])
    partitions_to_rewrite = fact_table.holding(metrics["edited_days"], by_day)
    changed_ids_df = staged_df.filter("stored_id is not null").selectExpr(
        "stored_id as arrival_id"
    )
    existing_df = fact_table.read(partitions_to_rewrite)
    if sizing.can_broadcast_keys(lake.spark, metrics["edits"]):
        retained_df = existing_df.join(
            broadcast(changed_ids_df), "arrival_id", "left_anti"
        )
        return fact_table.replace(
            upserts_df, retained_df, partitions_to_rewrite, by_day=by_day
        )
    candidates_df, unchanged_df = bloom_split(
        existing_df,
        xxhash64("arrival_id"),
        changed_ids_df.select(xxhash64("*")),
        metrics["edits"],
    )
    retained_df = candidates_df.join(changed_ids_df, "arrival_id", "left_anti")
    shuffled_df = upserts_df.select(*retained_df.columns, "action").union(
        retained_df.withColumn("action", lit("kept"))
    )
    return fact_table.replace(
        shuffled_df, unchanged_df, partitions_to_rewrite, by_day=by_day
    )


def assign_arrival_ids(
    bronze: DataFrame, fact_df: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Assign each bronze price key its existing `arrival_id`, or the next sequential id in date and series order.

    This requires a sort that `load_fact` avoids, and is intended for consumers that need gapless ids.
    """
    existing_df = dimensions.describe(fact_df).select(*PRICE_KEY, "arrival_id")
    combined_df = bronze.selectExpr(*PRICE_KEY, "true as in_bronze").unionByName(
        existing_df, allowMissingColumns=True
    )
    keys_df = combined_df.groupBy(*PRICE_KEY).agg(
        F.min("arrival_id").alias("stored_id"), F.max("in_bronze").alias("wanted")
    )
    keys_df = keys_df.filter("wanted").withColumn("is_new", isnull("stored_id"))
    # Sort new keys first. Spark sorts fastest when the leading sort column alone distinguishes most rows.
    new_first_by_date = expr(
        "if(is_new, 0, shiftleft(1L, 32)) + unix_date(arrival_date)"
    )
    numbered_df = number_rows(
        keys_df,
        [new_first_by_date, *SERIES],
        "new_id",
        after=highest(fact_df, "arrival_id"),
    )
    return numbered_df.selectExpr(
        *PRICE_KEY, "coalesce(stored_id, new_id) as arrival_id", "is_new"
    )

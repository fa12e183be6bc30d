"""Retire the lenient table by migrating the rows that exist only there into strict bronze."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, when

from pricelake.operators.skew import join_summary
from pricelake.plans.record_load import append_as_batch
from pricelake.plans.writes import append_absent, stage_batch
from pricelake.schema import (
    AUDIT,
    BRONZE,
    BRONZE_LENIENT,
    DIM_COMMODITY,
    NAME_KEY,
    PRICE_KEY,
    TableSpec,
)
from pricelake.sources.lakehouse import Lakehouse
from pricelake.sources.scratch import materialize

MIGRATION_FEED = "lenient-migration"

UNMIGRATED_ROWS = TableSpec(
    "unmigrated_rows", f"{BRONZE_LENIENT.ddl}, outcome string not null", key=NAME_KEY
)


def migrate_lenient(lake: Lakehouse) -> DataFrame:
    """Append lenient rows with new price keys to bronze, and return every lenient row with its `outcome`.

    A missing commodity code is filled in if the name maps to exactly one code across the tables; otherwise the row is
    `no_code`. Rows whose price key exists in bronze are `already_stored`. For every other key, the latest row (ties
    broken by name) is `migrated` and the rest are `superseded`. Unmigrated rows are written to `unmigrated_rows` before
    bronze changes, so a failed run is safe to retry. The migration is idempotent.
    """
    lake.create_missing(BRONZE, AUDIT, UNMIGRATED_ROWS)
    bronze_table = lake.table(BRONZE)
    with_codes_df = join_summary(
        lake.read(BRONZE_LENIENT), _get_unambiguous_codes(lake), ["commodity"], "left"
    )
    batch = stage_batch(
        bronze_table,
        with_codes_df.withColumn(
            "commodity_code", coalesce("commodity_code", "sole_code")
        ),
    )
    existing_df = batch.possible_matches(
        bronze_table.read(batch.partitions), PRICE_KEY
    ).selectExpr(*PRICE_KEY, "true as stored")
    precedence = row_number().over(
        Window.partitionBy(*PRICE_KEY).orderBy(desc("ingested_at"), "commodity")
    )
    outcome = (
        when(col("commodity_code").isNull(), "no_code")
        .when(col("stored"), "already_stored")
        .when(precedence == 1, "migrated")
        .otherwise("superseded")
    )
    classified_df = batch.rows.join(existing_df, list(PRICE_KEY), "left").select(
        *BRONZE_LENIENT.columns, outcome.alias("outcome")
    )
    classified_df = materialize(classified_df)
    append_absent(
        lake.table(UNMIGRATED_ROWS),
        classified_df.filter("outcome in ('no_code', 'superseded')"),
    )
    append_as_batch(
        classified_df.filter("outcome = 'migrated'"),
        lake,
        MIGRATION_FEED,
        offset=lit(0),
    )
    return classified_df


def _get_unambiguous_codes(lake: Lakehouse) -> DataFrame:
    """Return each commodity name with its `sole_code`, which is null unless the name maps to exactly one code."""
    name_columns = {
        BRONZE: "commodity",
        BRONZE_LENIENT: "commodity",
        DIM_COMMODITY: "commodity_name",
    }
    pairs_df = reduce(
        DataFrame.union,
        (
            lake.read(spec).select(name, "commodity_code")
            for spec, name in name_columns.items()
        ),
    )
    unique_code = when(
        F.min("commodity_code") == F.max("commodity_code"), F.min("commodity_code")
    )
    return pairs_df.groupBy("commodity").agg(unique_code.alias("sole_code"))

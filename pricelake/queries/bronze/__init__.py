"""Jobs that write to bronze, each returning the resulting table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricelake.operators.numbering import highest
from pricelake.operators.records import validate_records
from pricelake.operators.sizing import repartition_if_small
from pricelake.plans.bootstrap import bootstrap, collect_table_stats
from pricelake.plans.migration import migrate_lenient
from pricelake.plans.repair import recover_quarantined
from pricelake.schema import (
    AUDIT,
    BRONZE,
    BRONZE_LENIENT,
    CURSOR,
    FEED_PAGES,
    FEED_RECORDS,
    NAME_KEY,
    PAGE_KEY,
    PRICE_KEY,
    PRICE_COLUMNS,
    RECORD_COLUMNS,
)
from pricelake.sources.lakehouse import Lakehouse, read_table

_LENIENT_RECORD_COLUMNS = (*NAME_KEY, "commodity_code", "grade", *PRICE_COLUMNS)


def lenient_table_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the lenient table and return each row's outcome with the resulting bronze row for its price key.

    Rows are re-keyed from commodity name to code. Only missing keys are inserted, so strict prices are unchanged.
    """
    lake = Lakehouse.temporary(spark, folder)
    outcomes = migrate_lenient(lake).select(*NAME_KEY, "commodity_code", "outcome")
    bronze = lake.read(BRONZE).withColumnRenamed("commodity", "bronze_commodity")
    return outcomes.join(bronze, list(PRICE_KEY), "left").select(
        *outcomes.columns, "bronze_commodity", "grade", *PRICE_COLUMNS, "batch_id"
    )


def table_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Run bootstrap twice on a lakehouse that has only its control tables, and return statistics per table.

    Bootstrap is idempotent and safe to run on every deployment: the second run creates no tables and loses no data.
    """
    lake = Lakehouse.temporary(spark)
    bootstrap(lake, folder, [AUDIT, CURSOR])
    created_first = bootstrap(lake, folder)
    created_second = bootstrap(lake, folder)
    table_name = col("table_name")
    return collect_table_stats(lake).select(
        table_name,
        table_name.isin(created_first).alias("created_first"),
        table_name.isin(created_second).alias("created_second"),
        "column_count",
        "row_count",
        "null_cells",
    )

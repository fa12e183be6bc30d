"""Star schema load queries: the individual steps and the end-to-end jobs."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricelake.operators import star
from pricelake.plans import dimensions, silver
from pricelake.plans.fact import load_fact, assign_arrival_ids
from pricelake.plans.run_log import logged_run
from pricelake.plans.star_repair import repair_star
from pricelake.schema import (
    AUDIT,
    BRONZE,
    DIM_COMMODITY,
    DIM_DATE,
    DIM_MARKET,
    DIM_VARIETY,
    DIMENSIONS,
    FACT,
    FEED_PAGES,
    FEED_RECORDS,
    FACT_GRAIN,
    MARKET_KEY,
    PRICE_KEY,
    PRICE_COLUMNS,
    SILVER_RUNS,
    TableSpec,
)
from pricelake.session import run_concurrently
from pricelake.sources.lakehouse import Lakehouse, WriteResult, read_table
from pricelake.sources.record_files import write_record_files


class InjectedFailure(RuntimeError):
    """Raised deliberately to test failure recovery."""


def not_null_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bronze rows with no nulls in the columns required by the dimensions."""
    return star.filter_complete_rows(
        read_table(spark, folder, BRONZE), [*PRICE_KEY, "commodity"]
    )


def distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct markets and distinct commodity (code, name) pairs in bronze."""
    bronze_df = read_table(spark, folder, BRONZE)
    markets_df = star.distinct_members(bronze_df, MARKET_KEY).selectExpr(
        "'market' as dimension", "*"
    )
    commodities_df = star.distinct_members(bronze_df, ["commodity_code", "commodity"])
    return markets_df.unionByName(
        commodities_df.withColumn("dimension", lit("commodity")),
        allowMissingColumns=True,
    )


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum and maximum arrival dates in bronze."""
    return star.get_date_bounds(read_table(spark, folder, BRONZE))


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per day from the minimum to the maximum arrival date in bronze."""
    return star.date_spine(date_bounds(spark, folder))


def calendar_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date dimension attributes for every day in the bronze date range."""
    return star.build_date_members(read_table(spark, folder, BRONZE)).select(
        *DIM_DATE.columns
    )


def lookup_commodity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bronze price key with its commodity surrogate key (null if the code is unknown)."""
    df = star.with_commodity_sk(
        read_table(spark, folder, BRONZE), read_table(spark, folder, DIM_COMMODITY)
    )
    return df.select(*PRICE_KEY, "commodity_sk")


def lookup_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bronze price key with its date key (null if the date is not in the dimension)."""
    df = star.with_date_id(
        read_table(spark, folder, BRONZE), read_table(spark, folder, DIM_DATE)
    )
    return df.select(*PRICE_KEY, "date_id")


def lookup_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bronze price key with its market surrogate key (null if the market is unknown)."""
    df = star.with_market_sk(
        read_table(spark, folder, BRONZE), read_table(spark, folder, DIM_MARKET)
    )
    return df.select(*PRICE_KEY, "market_sk")


def lookup_variety(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bronze price key with its variety surrogate key (null if the commodity or variety is unknown)."""
    df = star.with_variety_sk(
        lookup_commodity(spark, folder), read_table(spark, folder, DIM_VARIETY)
    )
    return df.select(*PRICE_KEY, "commodity_sk", "variety_sk")


def _read_members(
    lake: Lakehouse, spec: TableSpec, write_result: WriteResult, *columns: str
) -> DataFrame:
    return (
        lake.table(spec)
        .read_actions(write_result)
        .selectExpr(*spec.key, *columns, "action != 'kept' as is_new")
    )


def dim_commodity_load(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new commodity codes from bronze and return the commodity dimension.

    A new code uses its earliest name. Existing members are never updated because facts reference them.
    """
    lake = Lakehouse.temporary(spark, folder)
    write_result = dimensions.load_commodities(lake.read(BRONZE), lake)
    return _read_members(
        lake, DIM_COMMODITY, write_result, "commodity_name", "commodity_sk"
    )


def dim_market_load(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new markets from bronze and return the market dimension.

    Markets with the same name in different districts are distinct. Existing members keep their surrogate keys.
    """
    lake = Lakehouse.temporary(spark, folder)
    return _read_members(
        lake, DIM_MARKET, dimensions.load_markets(lake.read(BRONZE), lake), "market_sk"
    )


def dim_variety_load(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new varieties of known commodities from bronze and return the variety dimension.

    Varieties with no match in the commodity dimension are reported in `unplaced_varieties`.
    """
    lake = Lakehouse.temporary(spark, folder)
    bronze_df = lake.read(BRONZE)
    write_result, _ = run_concurrently(
        spark,
        lambda: dimensions.load_varieties(bronze_df, lake),
        lambda: dimensions.report_unplaced_varieties(bronze_df, lake),
    )
    return _read_members(lake, DIM_VARIETY, write_result, "variety_sk")


def dim_date_load(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the date dimension to cover the bronze date range and return the inserted rows.

    Dates without prices are included so reports can distinguish a day with no activity from a missing date.
    """
    lake = Lakehouse.temporary(spark, folder)
    write_result = dimensions.load_dates(lake.read(BRONZE), lake)
    return (
        lake.table(DIM_DATE)
        .read_actions(write_result)
        .filter("action = 'inserted'")
        .drop("action")
    )


def fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert bronze into the fact table using the existing dimensions and return each fact with its merge action.

    Prices are updated only from a newer batch. Rows that fail a dimension lookup go to `fact_rejects`.
    """
    lake = Lakehouse.temporary(spark, folder)
    facts_df = lake.table(FACT).read_actions(load_fact(lake.read(BRONZE), lake))
    return facts_df.select(
        *FACT_GRAIN,
        *PRICE_COLUMNS,
        "source_batch_id",
        "action",
        "arrival_id",
        "loaded_at",
    )


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full star schema load from bronze and return each fact with its merge action.

    Dimensions are loaded first, so a row is rejected only if its commodity code has never had a name.
    """
    lake = Lakehouse.temporary(spark, folder)
    write_result = silver.build_star(lake)
    facts_df = dimensions.read_dimensions(lake).describe(
        lake.table(FACT).read_actions(write_result)
    )
    return facts_df.select(
        *PRICE_KEY,
        "commodity_name",
        *PRICE_COLUMNS,
        "source_batch_id",
        "action",
        "arrival_id",
    )


def star_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the star schema and return the old and new values of each removed, restored or inserted fact.

    Regular loads never delete a fact or revert to an older batch, so edits and orphaned rows persist until a repair.
    """
    return repair_star(Lakehouse.temporary(spark, folder)).selectExpr(
        "old.arrival_id as stored_arrival_id",
        *PRICE_KEY,
        "action",
        "old.modal_price as old_modal_price",
        "old.source_batch_id as old_batch_id",
        *(f"new.{name}" for name in ("arrival_id", *PRICE_COLUMNS, "source_batch_id")),
    )


def silver_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a failure before the fact load, a restart and a no-op rerun, and return their run log entries.

    The row counts show that the restart does only the remaining work and that the rerun loads nothing.
    """
    lake = Lakehouse.temporary(spark, folder)
    previous_runs_df = lake.read(SILVER_RUNS)
    with suppress(InjectedFailure), logged_run(lake) as counts:
        dimensions.load_dimensions(lake.read(BRONZE), lake, counts)
        raise InjectedFailure("stopped between the dimensions and the fact")

    reopened_lake = Lakehouse(spark, lake.root, folder)
    silver.build_star(reopened_lake)
    silver.build_star(reopened_lake)
    new_runs_df = reopened_lake.read(SILVER_RUNS).join(
        previous_runs_df, "run_id", "left_anti"
    )
    count_columns = [f"rows_{spec.name}" for spec in (*DIMENSIONS, FACT)]
    return new_runs_df.select(
        "run_id",
        "status",
        *count_columns,
        "error_message",
        "run_started_at",
        "run_finished_at",
    )


def feed_to_star_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily pipeline end to end and return the average price per state, commodity and month.

    Landed pages are loaded into bronze and then into the star schema, from which the report is read.
    """
    return silver.refresh_and_report(
        read_table(spark, folder, FEED_PAGES), Lakehouse.temporary(spark, folder)
    )


def first_load_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial star schema load from raw JSON record files and return each price with its source page.

    This bootstraps a new lakehouse from an export, creating every table during the load.
    """
    lake = Lakehouse.temporary(spark)
    landing_path = f"{lake.root}/record_files"
    write_record_files(read_table(spark, folder, FEED_RECORDS), landing_path)
    silver.load_record_files(landing_path, lake)
    pages_df = lake.read(AUDIT).selectExpr(
        "batch_id as source_batch_id", "offset_start"
    )
    facts_df = silver.read_star(lake).join(pages_df, "source_batch_id")
    return facts_df.select(
        *PRICE_KEY,
        "commodity_name",
        "date_id",
        *PRICE_COLUMNS,
        "offset_start",
        "arrival_id",
    )

"""Star schema loads and end-to-end jobs from raw input to the star schema."""

import logging

from pyspark.sql import DataFrame

from pricelake.analytics.star_reports import monthly_state_prices
from pricelake.operators.numbering import highest
from pricelake.plans.dimensions import load_dimensions, read_dimensions
from pricelake.plans.fact import FACT_REJECTS, load_fact, load_fact_increment
from pricelake.plans.id_marks import get_max_fact_ids
from pricelake.plans.record_load import DEFAULT_FEED, upsert_records
from pricelake.plans.run_log import logged_run
from pricelake.plans.strict_ingest import ingest_strict
from pricelake.schema import (
    BRONZE,
    DIMENSIONS,
    FACT,
    SILVER_RUNS,
    STORED_TABLES,
    TableSpec,
)
from pricelake.sources.lakehouse import Lakehouse, WriteResult
from pricelake.sources.record_files import read_record_files
from pricelake.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

STAR_PROGRESS = TableSpec("star_progress", "bronze_version bigint not null", key=())


def build_star(lake: Lakehouse) -> WriteResult:
    """Load the dimensions and then the fact table from all of bronze, and log the run.

    Bronze is read twice: once for all the dimensions and once for the fact table.
    Every step is idempotent, so a failed load is safe to retry.
    """
    lake.create_missing(*DIMENSIONS, FACT, FACT_REJECTS, SILVER_RUNS)
    with logged_run(lake) as counts:
        bronze = lake.read(BRONZE)
        fact_ids = get_max_fact_ids(lake)
        load_dimensions(bronze, lake, counts, fact_ids=fact_ids)
        result = load_fact(bronze, lake, fact_ids)
        counts[FACT.name] = result.affected
    log.info("star load wrote %s", counts)
    return result


def load_increment(
    bronze_rows: DataFrame, lake: Lakehouse, counts: dict[str, int]
) -> WriteResult:
    """Incrementally load bronze rows into the star schema, comparing only against the affected daily fact partitions.

    Rows whose commodity has no name yet remain in `fact_rejects` and are retried with every increment.
    The date dimension is extended from its existing range, so out-of-order rows leave no gaps.
    """
    incoming_df = bronze_rows.select(*BRONZE.columns).union(
        lake.read(FACT_REJECTS).select(*BRONZE.columns)
    )
    days = load_dimensions(incoming_df, lake, counts, gapless=True)
    result = load_fact_increment(incoming_df, days, lake)
    counts[FACT.name] = result.affected
    return result


def catch_up_star(lake: Lakehouse) -> WriteResult:
    """Like `build_star`, but load only the bronze rows that may have changed since the last catch-up.

    The last processed bronze version is checkpointed in `star_progress`. The checkpoint is written last, so the
    changes from a failed run are reprocessed.
    """
    bronze_table = lake.table(BRONZE)
    checkpoint_table = lake.table(STAR_PROGRESS)
    version = bronze_table.version()
    if checkpoint_table.version():
        changed_df = bronze_table.read_changed(
            highest(checkpoint_table.read(), "bronze_version")
        )
        with logged_run(lake) as counts:
            result = load_increment(changed_df, lake, counts)
        log.info("star catch-up wrote %s", counts)
    else:
        result = build_star(lake)
    checkpoint_table.replace(
        lake.spark.range(version, version + 1, numPartitions=1).toDF("bronze_version")
    )
    return result


def read_star(lake: Lakehouse) -> DataFrame:
    """Return the facts joined to their dimension attributes, excluding facts with unresolved keys."""
    return read_dimensions(lake).describe(lake.read(FACT))


def refresh_and_report(fetches: DataFrame, lake: Lakehouse) -> DataFrame:
    """Ingest landed pages, load the star schema, and return average prices by state, commodity and month."""
    with scratch_scope():
        ingest_strict(fetches, lake)
    catch_up_star(lake)
    return monthly_state_prices(read_star(lake))


def load_record_files(
    folder: str, lake: Lakehouse, feed_name: str = DEFAULT_FEED
) -> None:
    """Create any missing tables, then load a folder of JSON record files into bronze and the star schema."""
    lake.create_missing(*STORED_TABLES)
    upsert_records(read_record_files(lake.spark, folder), lake, feed_name)
    build_star(lake)

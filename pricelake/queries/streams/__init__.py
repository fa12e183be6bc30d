"""Streaming jobs. Each replays a stored table as several micro-batches, restarting between them."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.plans.silver import read_star
from pricelake.schema import (
    BRONZE,
    FEED_PAGES,
    FEED_RECORDS,
    PRICE_KEY,
    PRICE_COLUMNS,
    RECORD_COLUMNS,
)
from pricelake.sources.lakehouse import Lakehouse
from pricelake.streaming import anomalies, pages, records, silver
from pricelake.streaming.runner import replay


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly request counts by feed and outcome.

    This surfaces timeouts and throttling before they show up as missing prices.
    """
    lake = Lakehouse.temporary(spark, folder)
    replay(FEED_PAGES, "fetch_id", pages.watch_fetch_health, lake)
    return lake.read(pages.FETCH_HEALTH)


def stream_record_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the streamed records and return the current prices with the first and last page for each key.

    Records are ranked by feed position rather than arrival time, so a late-arriving page never overwrites a newer one.
    """
    lake = Lakehouse.temporary(spark, folder)
    replay(FEED_RECORDS, "received_at", records.keep_current_prices, lake)
    current_df = lake.read(records.CURRENT_PRICES)
    return current_df.selectExpr(
        *RECORD_COLUMNS, "first_rank.page as first_page", "last_rank.page as last_page"
    )


def stream_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily price aggregates per commodity with all corrections applied.

    Superseded prices are excluded from every aggregate, including the daily minimum and maximum.
    """
    lake = Lakehouse.temporary(spark, folder)
    replay(FEED_RECORDS, "received_at", records.keep_daily_prices, lake)
    return lake.read(records.DAILY_PRICES)


def stream_revision_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for pages that changed an existing modal price by more than 20%.

    The upsert applies these changes silently, although they are often errors or corrections of errors.
    """
    lake = Lakehouse.temporary(spark, folder)
    replay(FEED_RECORDS, "offset_start", records.alert_on_revisions, lake)
    return lake.read(records.REVISION_ALERTS)


def stream_silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Stream bronze rows into the star schema in date order and return the resulting facts.

    Each micro-batch is loaded incrementally, keeping the star schema current without a full scan of bronze.
    """
    lake = Lakehouse.temporary(spark, folder)
    replay(BRONZE, "arrival_date", silver.refresh_star, lake)
    return read_star(lake).select(
        *PRICE_KEY, *PRICE_COLUMNS, "source_batch_id", "arrival_id"
    )


def stream_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return an anomaly score for each incoming price, using forest models trained on bronze.

    The models are saved up front and not retrained, so scores do not depend on when a record arrives.
    """
    lake = Lakehouse.temporary(spark, folder)
    anomalies.train_models(lake.read(BRONZE), lake)
    replay(FEED_RECORDS, "received_at", anomalies.score_records, lake)
    return lake.read(anomalies.ANOMALY_SCORES)

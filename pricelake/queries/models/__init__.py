"""Statistical tests and machine learning models on bronze data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pricelake.analytics import anomalies, cointegration, estimates, markets
from pricelake.schema import BRONZE
from pricelake.sources.lakehouse import read_table

log = logging.getLogger(__name__)


def unit_root_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Test each price series for stationarity with the Dickey-Fuller test.

    Run this first, since cointegration tests are only meaningful for non-stationary series.
    """
    return cointegration.unit_roots(read_table(spark, folder, BRONZE))


def market_cointegration(spark: SparkSession, folder: str) -> DataFrame:
    """Test market pairs within a district for price cointegration, per variety.

    Uses the Engle-Granger test on log prices, for pairs with at least 30 days in common.
    """
    return cointegration.pair_tests(read_table(spark, folder, BRONZE))


def cointegration_pvalues(spark: SparkSession, folder: str) -> DataFrame:
    """Run the augmented test on each market pair in both directions, adjusting p-values for multiple testing.

    With thousands of pairs, an uncorrected test would give false positives for 5% of the unrelated ones.
    """
    return cointegration.augmented_pair_tests(read_table(spark, folder, BRONZE))


def national_cointegration(spark: SparkSession, folder: str) -> DataFrame:
    """Test each series for cointegration with its commodity's price across all other markets.

    This identifies isolated markets with one test per series instead of one per pair.
    """
    return cointegration.national_tests(read_table(spark, folder, BRONZE))


def price_error_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the speed of adjustment of each market in a pair when their prices diverge.

    The market that barely adjusts is the price leader. `persistence` is the fraction of a gap left after one step.
    """
    return cointegration.adjustment_speeds(read_table(spark, folder, BRONZE))


def market_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate lead-lag relationships between neighbouring markets.

    Daily changes are cross-correlated at lags of up to three days; a positive lag means `market_a` leads.
    """
    return cointegration.lead_lag(read_table(spark, folder, BRONZE))


def cointegrated_market_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the cointegrated markets within each district.

    A singleton group is a market that is not cointegrated with any other.
    """
    return cointegration.market_groups(read_table(spark, folder, BRONZE))


def price_anomaly_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute price ratio features for anomaly detection.

    The ratios are unitless, so one rule or model works across commodities at any price level.
    """
    return anomalies.price_features(read_table(spark, folder, BRONZE)).drop(
        "modal_price"
    )


def isolation_forest_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each price and flag the top 1% per commodity.

    One isolation forest per commodity scores a price against its own series and its same-day peers.
    """
    return anomalies.flag_anomalies(read_table(spark, folder, BRONZE))


def market_price_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each market's price level, controlling for product mix and month.

    A simple mean would overstate it for markets that trade expensive goods or trade in high-price months.
    """
    return markets.price_effects(read_table(spark, folder, BRONZE))


def market_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster markets by size, product range and price level.

    The clusters give each market a peer group for comparison.
    """
    return markets.segments(read_table(spark, folder, BRONZE))


def next_price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a one-step-ahead forecast for each price in the last four weeks.

    Logs the model error alongside that of a naive baseline that repeats the last price.
    """
    result = estimates.forecast_next_prices(read_table(spark, folder, BRONZE))
    log.info(
        "forecast error %s, against %s for the last price",
        result.model_error,
        result.baseline_error,
    )
    return result.rows


def modal_price_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing modal prices and predict a holdout set for validation.

    Logs the holdout error alongside that of a baseline that uses the midpoint of the quoted range.
    """
    result = estimates.impute_modal_prices(read_table(spark, folder, BRONZE))
    log.info(
        "holdout error %s, against %s for the midpoint",
        result.model_error,
        result.baseline_error,
    )
    return result.rows

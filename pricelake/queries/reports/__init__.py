"""Price reports built on the stored star schema and bronze."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.analytics import series, star_reports, summaries, trends
from pricelake.schema import BRONZE, DIM_DATE, FACT
from pricelake.sources.lakehouse import Lakehouse, read_table


def weekly_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly open, high, low and close (OHLC) prices per market and variety.

    Weeks start on Monday and are not split at year boundaries.
    """
    return star_reports.weekly_bars(
        read_table(spark, folder, FACT), read_table(spark, folder, DIM_DATE)
    )


def daily_market_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily spread between the lowest- and highest-priced markets per state and variety.

    A spread that persistently exceeds transport costs suggests poor market integration.
    """
    return trends.daily_spread(read_table(spark, folder, BRONZE))


def monthly_price_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly mean prices per state and commodity, with month-over-month and year-over-year ratios.

    A ratio is null if the comparison month has no prices; there is no fallback to an earlier month.
    """
    return trends.monthly_trends(read_table(spark, folder, BRONZE))


def chained_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a monthly chained price index per commodity.

    Consecutive months are compared only on series present in both, so coverage changes do not affect the index.
    """
    return trends.chained_index(read_table(spark, folder, BRONZE))


def seasonal_price_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the seasonality of each commodity's report volume and prices by calendar month.

    Prices are normalized within each series, so markets with different price levels can be pooled.
    """
    return trends.seasonal_profile(read_table(spark, folder, BRONZE))


def latest_price_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest price of each series, its age and earlier prices for comparison.

    The age reveals stale quotes from markets that have stopped reporting.
    """
    return series.latest_prices(read_table(spark, folder, BRONZE))


def daily_price_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each series to daily frequency, forward-filling prices for at most a week.

    Most time-series methods need regular intervals. Values are never filled from a later day.
    """
    return series.daily_panel(read_table(spark, folder, BRONZE))


def rolling_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each price with its trailing averages and range.

    The windows span 7 and 30 calendar days, regardless of how many reports they contain.
    """
    return series.rolling_stats(read_table(spark, folder, BRONZE))


def price_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the volatility of price changes between reports, per state, commodity and month.

    Changes between reports more than a week apart are excluded, since a long gap would look like a price jump.
    """
    return series.volatility(read_table(spark, folder, BRONZE))


def market_reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find reporting gaps of a week or more for each market.

    An ongoing gap means that the market has dropped out of the feed.
    """
    return series.reporting_gaps(read_table(spark, folder, BRONZE))


def stale_price_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of ten or more consecutive reports with the same modal price.

    Real prices rarely stay constant that long, so these were likely copied from day to day.
    """
    return series.stale_runs(read_table(spark, folder, BRONZE))


def robust_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find prices that are outliers relative to those on nearby dates.

    Uses the median and median absolute deviation within 15 days, both of which are robust to outliers.
    """
    return series.robust_outliers(read_table(spark, folder, BRONZE))


def unit_slip_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers explained by a misplaced decimal point and suggest corrected prices.

    The corrections are for review only; bronze is not modified.
    """
    return series.detect_unit_errors(read_table(spark, folder, BRONZE))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate price quantiles per commodity, by month and overall.

    A bounded-size sketch avoids sorting a commodity's rows, which may make up much of the table.
    """
    return summaries.price_quantiles(read_table(spark, folder, BRONZE))


def approx_market_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of reporting markets and series by merging stored monthly sketches.

    Monthly distinct counts are not additive, but their sketches can be merged without reading bronze.
    """
    sketches = Lakehouse.temporary(spark).table(summaries.COVERAGE_SKETCHES)
    sketches.replace(summaries.coverage_sketches(read_table(spark, folder, BRONZE)))
    return summaries.market_coverage(sketches.read())


def commodity_stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible, weighted stratified sample of twenty rows per commodity and month.

    A simple random sample would include few, if any, rows for rare commodities.
    """
    return summaries.stratified_sample(read_table(spark, folder, BRONZE))

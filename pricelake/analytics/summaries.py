"""Approximate summaries of the bronze table: quantile sketches, distinct-count sketches and a stratified sample."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    xxhash64,
)

from pricelake.analytics.prices import filter_valid_prices
from pricelake.functions.dates import month_start
from pricelake.functions.values import cents
from pricelake.schema import MARKET_KEY, PRICE_KEY, PRICE_TYPE, TableSpec

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
SKETCH_BITS = 14  # 2^14 registers give a standard error of 0.8%

COVERAGE_SKETCHES = TableSpec(
    "coverage_sketches",
    """commodity_code bigint not null, month_start date not null, price_rows bigint not null,
    markets binary not null, series binary not null""",
    key=("commodity_code", "month_start"),
)


def _explode_periods(*formats: str) -> Column:
    """Explode `month_start` into one `period` row per date format, plus one for `all`."""
    labels = (date_format("month_start", pattern) for pattern in formats)
    return explode(array(*labels, lit("all"))).alias("period")


def price_quantiles(bronze: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the p05, p50 and p95 modal prices per commodity, by month and overall, to within `rank_error`."""
    prices = filter_valid_prices(bronze).select(
        "commodity_code", month_start(), cents("modal_price").alias("cents")
    )
    grouping_sets = [["commodity_code", "month_start"], ["commodity_code"]]
    percentiles = prices.groupingSets(
        grouping_sets, "commodity_code", "month_start"
    ).agg(
        count("*").alias("price_rows"),
        percentile_approx("cents", list(QUANTILES.values()), int(1 / rank_error)).alias(
            "bands"
        ),
    )
    return percentiles.selectExpr(
        "commodity_code",
        "coalesce(date_format(month_start, 'yyyy-MM'), 'all') as period",
        "price_rows",
        *(
            f"cast(bands[{i}] * 0.01 as {PRICE_TYPE}) as {name}"
            for i, name in enumerate(QUANTILES)
        ),
    )


def coverage_sketches(bronze: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the distinct markets and series per commodity and month."""
    series_counts = bronze.groupBy(
        "commodity_code", month_start(), *MARKET_KEY, "variety"
    ).count()
    return series_counts.groupBy("commodity_code", "month_start").agg(
        F.sum("count").alias("price_rows"),
        hll_sketch_agg(xxhash64(*MARKET_KEY), SKETCH_BITS).alias("markets"),
        hll_sketch_agg(xxhash64(*MARKET_KEY, "variety"), SKETCH_BITS).alias("series"),
    )


def market_coverage(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct markets and series per commodity by month, by year and overall."""
    return (
        sketches.select("*", _explode_periods("yyyy-MM", "yyyy"))
        .groupBy("commodity_code", "period")
        .agg(
            F.sum("price_rows").alias("price_rows"),
            hll_sketch_estimate(hll_union_agg("markets")).alias("markets"),
            hll_sketch_estimate(hll_union_agg("series")).alias("series_count"),
        )
    )


def stratified_sample(bronze: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample up to `size` rows per commodity and month, with weights that sum to the table's row count.

    Rows with the lowest key hashes are selected, so the result is independent of row order and each task
    shuffles only its local top N.
    """
    strata_cols = ["commodity_code", "month_start"]
    hashed = bronze.select(
        *PRICE_KEY,
        "modal_price",
        month_start(),
        xxhash64(lit(seed), *PRICE_KEY).alias("lot"),
    )
    hash_rank = row_number().over(Window.partitionBy(*strata_cols).orderBy("lot"))
    sampled = hashed.withColumn("draw", hash_rank).filter(col("draw") <= size)
    stratum_sizes = hashed.groupBy(*strata_cols).agg(count("*").alias("stratum_rows"))
    return sampled.join(stratum_sizes, strata_cols).selectExpr(
        *strata_cols,
        "stratum_rows",
        f"stratum_rows / least(stratum_rows, {size}) as weight",
        *MARKET_KEY,
        "variety",
        "arrival_date",
        "modal_price",
    )

"""Price anomaly detection using one isolation forest per commodity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    expr,
    lag,
    log,
    median,
    percentile,
    percentile_approx,
    xxhash64,
)

from pricelake.analytics.forest import train_forests, with_anomaly_score
from pricelake.analytics.prices import series_date_window, price, filter_valid_prices
from pricelake.functions.values import cents
from pricelake.operators.medians import exact_median
from pricelake.operators.numbering import number_rows
from pricelake.operators.skew import join_summary
from pricelake.schema import PRICE_KEY, SERIES
from pricelake.sources.scratch import materialize


def price_features(bronze: DataFrame) -> DataFrame:
    """Compute each price's ratio to the previous price, the series median and the commodity's daily median.

    `range_ratio` is the quoted range divided by the price. The other ratios use integer cents, so
    proportional prices produce exactly equal ratios.
    """
    daily_key = ["commodity_code", "arrival_date"]
    prices = filter_valid_prices(bronze).withColumn("cents", cents("modal_price"))
    full_series_window = series_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    peer_medians = materialize(exact_median(prices, daily_key, "cents", "peer_cents"))
    return prices.join(peer_medians, daily_key).select(
        *PRICE_KEY,
        "modal_price",
        (col("cents") / lag("cents").over(series_date_window())).alias("jump_ratio"),
        datediff("arrival_date", lag("arrival_date").over(series_date_window())).alias(
            "gap_days"
        ),
        (col("cents") / percentile("cents", 0.5).over(full_series_window)).alias(
            "series_ratio"
        ),
        expr("cents / peer_cents as peer_ratio"),
        (expr("double(max_price - min_price)") / price()).alias("range_ratio"),
    )


def series_medians(bronze: DataFrame) -> DataFrame:
    """Return the exact median modal price of each series in cents, as `median_cents`."""
    return (
        filter_valid_prices(bronze)
        .groupBy(*SERIES)
        .agg(median(cents("modal_price")).alias("median_cents"))
    )


def flag_anomalies(bronze: DataFrame, one_in: int = 100) -> DataFrame:
    """Score every price on its log series and peer ratios, and flag the highest scores per commodity."""
    columns = [*PRICE_KEY, "modal_price", "series_ratio", "peer_ratio"]
    features = {"log_series": log("series_ratio"), "log_peer": log("peer_ratio")}
    feature_df = materialize(price_features(bronze).select(*columns)).withColumns(
        features
    )
    forests = materialize(train_forests(feature_df, list(features), PRICE_KEY))
    scored = materialize(
        with_anomaly_score(
            feature_df, forests, list(features), PRICE_KEY, sizes=forests
        ).drop(*features)
    )
    return _with_top_flag(scored, one_in)


def _with_top_flag(scored: DataFrame, one_in: int) -> DataFrame:
    """Add `is_anomaly`, true for exactly the `count // one_in` highest-scoring rows of each commodity.

    A quantile sketch with a bounded rank error prunes most rows. The remaining candidates are ranked
    exactly with a global row number, which distributes even the largest commodity across many tasks.
    """
    cutoffs = scored.groupBy("commodity_code").agg(
        expr(f"count(*) div {one_in} as wanted"),
        percentile_approx("anomaly_score", max(1 - 3 / one_in, 0.0), 2 * one_in).alias(
            "floor"
        ),
    )
    with_cutoffs = scored.join(materialize(cutoffs), "commodity_code")
    candidate_filter = "wanted > 0 and anomaly_score >= floor"
    sort_order = ["commodity_code", desc("anomaly_score"), xxhash64(*PRICE_KEY)]
    ranked = number_rows(with_cutoffs.filter(candidate_filter), sort_order, "place")
    min_ranks = ranked.groupBy("commodity_code").agg(F.min("place").alias("best"))
    ranked = join_summary(ranked, min_ranks, ["commodity_code"])
    non_candidates = with_cutoffs.filter(f"not ({candidate_filter})").selectExpr(
        *scored.columns, "false as is_anomaly"
    )
    return ranked.selectExpr(
        *scored.columns, "place < best + wanted as is_anomaly"
    ).union(non_candidates)

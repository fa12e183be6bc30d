"""Market profiling: relative price levels and segmentation into similar markets."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    exp,
    expr,
    lit,
    log,
    stddev_pop,
)

from pricelake.analytics.prices import filter_valid_prices
from pricelake.functions.dates import month_start
from pricelake.operators.skew import join_summary
from pricelake.schema import MARKET_KEY
from pricelake.sources.scratch import materialize, materialize_observing

_MARKETS_PER_TASK = 50_000
_CONSTANT_FEATURE_TOLERANCE = 1e-9


def _log_price_sums(bronze: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate the row count `n` and the sum of log prices `logs` by market, `group_columns` and month."""
    grouped = filter_valid_prices(bronze).groupBy(
        *MARKET_KEY, *group_columns, month_start()
    )
    return grouped.agg(count("*").alias("n"), F.sum(log("modal_price")).alias("logs"))


def price_effects(bronze: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each market's price factor, controlling for variety and month; above 1 is relatively expensive.

    Log prices are modelled as a market fixed effect plus a variety-month fixed effect, fitted by alternating
    least squares. Both steps need only sums per market, variety and month, so bronze is read once.
    """
    group_key = ["commodity_code", "variety", "month_start"]
    sums = materialize(_log_price_sums(bronze, "commodity_code", "variety"))
    with_effects = sums.withColumn("effect", lit(0.0))
    for _ in range(iterations):
        levels = with_effects.groupBy(*group_key).agg(
            expr("sum(logs - n * effect) / sum(n) as level")
        )
        effects = (
            join_summary(sums, levels, group_key)
            .groupBy(*MARKET_KEY)
            .agg(
                F.sum("n").alias("price_rows"),
                expr("sum(logs - n * level) / sum(n) as effect"),
            )
        )
        effects = materialize(effects)
        with_effects = sums.join(effects, list(MARKET_KEY))
    return effects.select(
        *MARKET_KEY, "price_rows", exp("effect").alias("price_factor")
    )


def market_profiles(bronze: DataFrame) -> DataFrame:
    """Return each market's price and commodity counts, and its price level relative to monthly commodity means."""
    group_key = ["commodity_code", "month_start"]
    sums = _log_price_sums(bronze, "commodity_code")
    levels = sums.groupBy(*group_key).agg(expr("sum(logs) / sum(n) as level"))
    return (
        join_summary(sums, levels, group_key)
        .groupBy(*MARKET_KEY)
        .agg(
            F.sum("n").alias("price_rows"),
            count_distinct("commodity_code").alias("commodities"),
            expr("exp(sum(logs - n * level) / sum(n)) as price_level"),
        )
    )


def segments(bronze: DataFrame, clusters: int = 5, seed: int = 0) -> DataFrame:
    """Return market profiles with a k-means `segment`, fitted on the standardised logs of the three features."""
    features = ("price_rows", "commodities", "price_level")
    profiles, metrics = materialize_observing(
        market_profiles(bronze),
        markets=count("*"),
        **{f"mean_{name}": avg(log(name)) for name in features},
        **{f"spread_{name}": stddev_pop(log(name)) for name in features},
    )
    varying_features = [
        name
        for name in features
        if (metrics[f"spread_{name}"] or 0) > _CONSTANT_FEATURE_TOLERANCE
    ]
    if not varying_features:
        return profiles.withColumn("segment", lit(0))
    scaled_features = (
        (log(name) - metrics[f"mean_{name}"]) / metrics[f"spread_{name}"]
        for name in varying_features
    )
    feature_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # Initial centroids are sampled per partition, so reproducibility requires deterministic partitioning and row order.
    training_df = feature_df.repartition(
        1 + metrics["markets"] // _MARKETS_PER_TASK, *MARKET_KEY
    ).sortWithinPartitions(*MARKET_KEY)
    model = KMeans(
        k=clusters, seed=seed, maxIter=100, tol=1e-2, predictionCol="segment"
    ).fit(training_df)
    return model.transform(feature_df).drop("features")

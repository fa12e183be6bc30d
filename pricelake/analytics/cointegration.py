"""Market co-movement analysis: unit roots, Engle-Granger tests, adjustment speeds and lead-lag correlations.

All analyses use log modal prices in date order. Only the lead-lag analysis accounts for calendar gaps.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    desc,
    expr,
    lag,
    least,
    log,
    regr_slope,
    try_divide,
    xxhash64,
)

from pricelake.analytics import regressions
from pricelake.analytics.pairs import (
    NEIGHBOURHOOD_KEY,
    fit_pairs,
    log_price_series,
    market_pairs,
    pack_series,
)
from pricelake.analytics.prices import (
    series_date_window,
    filter_valid_prices,
    snap_to_zero,
)
from pricelake.functions.values import cents
from pricelake.operators.components import connected_components
from pricelake.operators.numbering import number_rows
from pricelake.operators.ordered import BLOCK_SIZE
from pricelake.schema import MARKET_KEY, SERIES
from pricelake.sources.scratch import materialize

MIN_OBSERVATIONS = 30

# Asymptotic 5% critical values with a constant: for a single series, and for two-series regression residuals.
DICKEY_FULLER_CRITICAL = -2.86
ENGLE_GRANGER_CRITICAL = -3.34

_ENGLE_GRANGER = "alpha double, beta double, gamma double, df_stat double"


def _snap_doubles_to_zero(results: DataFrame) -> DataFrame:
    return results.withColumns(
        {
            name: snap_to_zero(name)
            for name, dtype in results.dtypes
            if dtype == "double"
        }
    )


def _with_cointegration_flag(tests: DataFrame) -> DataFrame:
    return _snap_doubles_to_zero(tests).withColumn(
        "cointegrated", col("df_stat") < ENGLE_GRANGER_CRITICAL
    )


def _fit_pairs(
    series: DataFrame,
    fit_fn: Callable[[regressions.PairBatch], regressions.Fit],
    result_ddl: str,
) -> DataFrame:
    pairs = market_pairs(series, MIN_OBSERVATIONS)
    return fit_pairs(pairs, fit_fn, result_ddl, MIN_OBSERVATIONS).drop(
        "lag_days", "exchanged"
    )


def _build_series(bronze: DataFrame) -> DataFrame:
    return log_price_series(filter_valid_prices(bronze), MIN_OBSERVATIONS)


def _test_pairs(series: DataFrame) -> DataFrame:
    return _with_cointegration_flag(
        _fit_pairs(
            series, regressions.engle_granger, f"shared_days int, {_ENGLE_GRANGER}"
        )
    )


def unit_roots(bronze: DataFrame) -> DataFrame:
    """Run the Dickey-Fuller test on each series, with a constant and no lagged differences."""
    diffs = (
        filter_valid_prices(bronze)
        .withColumn("level", lag(log("modal_price")).over(series_date_window()))
        .withColumn("change", log("modal_price") - col("level"))
    )
    sums = diffs.groupBy(*SERIES).agg(
        expr("int(count(*)) as observations"),
        expr("min(level) < max(level) as moves"),
        *(
            expr(f"regr_{name}(change, level) as {name}")
            for name in ("sxx", "sxy", "syy")
        ),
    )
    fits = sums.withColumn("gamma", try_divide("sxy", "sxx")).withColumn(
        "squares", expr("syy - gamma * sxy")
    )
    tests = fits.filter(
        f"observations >= {MIN_OBSERVATIONS} and moves and squares >= {regressions.PERFECT_FIT_TOLERANCE} * (observations - 1)"
    ).selectExpr(
        *SERIES,
        "observations",
        "gamma",
        "gamma / sqrt(squares / (observations - 3) / sxx) as df_stat",
    )
    return _snap_doubles_to_zero(tests).withColumn(
        "stationary", col("df_stat") < DICKEY_FULLER_CRITICAL
    )


def pair_tests(bronze: DataFrame) -> DataFrame:
    """Run the Engle-Granger test on every pair of markets selling the same variety in the same district."""
    return _test_pairs(_build_series(bronze))


def augmented_pair_tests(
    bronze: DataFrame, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Run augmented Engle-Granger tests on market pairs, once with each market as the dependent variable.

    `q_value` is the p-value adjusted for multiple testing, and determines `cointegrated`.
    """
    pairs = market_pairs(_build_series(bronze), MIN_OBSERVATIONS)
    result_ddl = (
        "shared_days int, beta double, lags int, adf_stat double, p_value double"
    )
    tests = fit_pairs(
        pairs,
        regressions.augmented_engle_granger,
        result_ddl,
        MIN_OBSERVATIONS,
        both_ways=True,
    ).selectExpr(
        *NEIGHBOURHOOD_KEY,
        "if(exchanged, market_b, market_a) as dependent_market",
        "if(exchanged, market_a, market_b) as other_market",
        "shared_days",
        "beta",
        "lags",
        "adf_stat",
        "p_value",
    )
    return add_q_values(tests).withColumn(
        "cointegrated", col("q_value") <= false_discovery_rate
    )


def add_q_values(tests: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add the Benjamini-Hochberg `q_value` of each `p_value`.

    The q-value is the minimum of p * test count / rank over the test's own rank and all higher ranks.
    This running minimum is computed within blocks of ranks and then across blocks.
    """
    tests = materialize(tests)
    ranked = number_rows(
        tests, ["p_value", xxhash64(*tests.columns)], "rank"
    ).withColumns(
        {
            "bound": col("p_value") * tests.count() / col("rank"),
            "block": expr(f"rank div {block_size}"),
        }
    )
    block_mins = ranked.groupBy("block").agg(F.min("bound").alias("lowest"))
    later_blocks_window = Window.orderBy(desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_block_mins = block_mins.select(
        "block", F.min("lowest").over(later_blocks_window).alias("beyond")
    )
    within_block_min = F.min("bound").over(
        Window.partitionBy("block").orderBy(desc("rank"))
    )
    adjusted = ranked.withColumn("within", within_block_min).join(
        later_block_mins, "block"
    )
    return adjusted.select(*tests.columns, least("within", "beyond").alias("q_value"))


def national_tests(bronze: DataFrame) -> DataFrame:
    """Run the Engle-Granger test on each series against its commodity's mean log price in all other markets.

    The leave-one-out mean subtracts the market's contribution from the daily national totals, avoiding a pairwise join.
    """
    daily_key = ["commodity_code", "arrival_date"]
    log_prices = filter_valid_prices(bronze).withColumn("a", log("modal_price"))
    national_totals = materialize(
        log_prices.groupBy(*daily_key).agg(
            F.sum("a").alias("total"), count("*").alias("quotes")
        )
    )
    market_window = Window.partitionBy(*daily_key, *MARKET_KEY)
    peer_mean = try_divide(
        col("total") - F.sum("a").over(market_window),
        col("quotes") - count("*").over(market_window),
    )
    with_peer_mean = (
        log_prices.join(national_totals, daily_key)
        .withColumn("b", peer_mean)
        .filter("b is not null")
    )

    full_series_window = series_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    long_run_aggs = {
        "mean_a": avg("a"),
        "mean_b": avg("b"),
        "beta": regr_slope("a", "b"),
    }
    diffs = (
        with_peer_mean.withColumns(
            {name: agg.over(full_series_window) for name, agg in long_run_aggs.items()}
        )
        .withColumn("residual", expr("a - mean_a - beta * (b - mean_b)"))
        .withColumn("level", lag("residual").over(series_date_window()))
        .withColumn("change", expr("residual - level"))
    )
    sums = diffs.groupBy(*SERIES).agg(
        expr("int(count(*)) as observations"),
        expr("max(mean_a - beta * mean_b) as alpha"),
        expr("max(beta) as beta"),
        expr(
            "least(var_pop(a), var_pop(b), avg(residual * residual)) as least_variance"
        ),
        expr("sum(level * level) as sxx"),
        expr("sum(level * change) as sxy"),
        expr("sum(change * change) as syy"),
    )
    fits = sums.withColumn("gamma", try_divide("sxy", "sxx")).withColumn(
        "squares", expr("syy - gamma * sxy")
    )
    tests = fits.filter(
        f"""observations >= {MIN_OBSERVATIONS} and least_variance >= {regressions.PERFECT_FIT_TOLERANCE}
        and squares >= {regressions.PERFECT_FIT_TOLERANCE} * (observations - 1)"""
    )
    statistic_sql = "gamma / sqrt(squares / (observations - 2) / sxx) as df_stat"
    return _with_cointegration_flag(
        tests.selectExpr(*SERIES, "observations", "alpha", "beta", statistic_sql)
    )


def adjustment_speeds(bronze: DataFrame) -> DataFrame:
    """Estimate each side's speed of adjustment to the long-run equilibrium for every market pair."""
    result_ddl = "shared_days int, beta double, speed_a double, speed_b double, persistence double"
    return _snap_doubles_to_zero(
        _fit_pairs(_build_series(bronze), regressions.error_correction, result_ddl)
    )


def lead_lag(bronze: DataFrame, max_lag: int = 3, min_matches: int = 20) -> DataFrame:
    """Cross-correlate each pair's daily log returns at each lag; a positive lag means `market_a` leads."""
    previous_date = lag("arrival_date").over(series_date_window())
    log_return = log(
        cents("modal_price") / lag(cents("modal_price")).over(series_date_window())
    )
    returns = filter_valid_prices(bronze).withColumns(
        {"gap": datediff("arrival_date", previous_date), "change": log_return}
    )
    series = materialize(
        pack_series(returns.filter("gap = 1"), min_matches, values=col("change"))
    )

    pairs = market_pairs(series, min_matches - max_lag)
    lags = range(-max_lag, max_lag + 1)
    correlations = fit_pairs(
        pairs,
        regressions.correlation,
        "matched_days int, correlation double",
        min_matches,
        lags,
    )
    return _snap_doubles_to_zero(correlations.drop("exchanged"))


def market_groups(bronze: DataFrame) -> DataFrame:
    """Assign each series with enough observations to a connected component of cointegrated neighbouring markets."""
    series = _build_series(bronze)
    cointegrated_pairs = _test_pairs(series).filter("cointegrated")
    edges = materialize(
        cointegrated_pairs.selectExpr(
            *NEIGHBOURHOOD_KEY, "market_a as node", "market_b as other"
        )
    )
    node_key = [*NEIGHBOURHOOD_KEY, "node"]
    degrees = (
        edges.selectExpr(*NEIGHBOURHOOD_KEY, "explode(array(node, other)) as node")
        .groupBy(*node_key)
        .count()
    )
    components = connected_components(edges, NEIGHBOURHOOD_KEY)
    component_sizes = components.groupBy(*NEIGHBOURHOOD_KEY, "component").agg(
        count("*").alias("size")
    )
    connected_nodes = components.join(
        component_sizes, [*NEIGHBOURHOOD_KEY, "component"]
    ).join(degrees, node_key)
    return series.join(
        connected_nodes.withColumnRenamed("node", "market"), list(SERIES), "left"
    ).selectExpr(
        *SERIES,
        "coalesce(component, market) as group_market",
        "int(coalesce(size, 1)) as group_size",
        "int(coalesce(count, 0)) as links",
    )

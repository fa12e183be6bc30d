"""Modal price models: one-step-ahead forecasting, and imputation of missing prices from the quoted range."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    expr,
    lag,
    log,
    sort_array,
)

from pricelake.analytics.prices import series_date_window, filter_valid_prices
from pricelake.operators.medians import exact_median, twice_median_sql
from pricelake.operators.skew import join_summary
from pricelake.schema import MARKET_KEY, PRICE_KEY, PRICE_TYPE, PRICE_COLUMNS, SERIES
from pricelake.sources.scratch import materialize, materialize_observing

RECENT_REPORTS = 5
SHRINKAGE_WEIGHTS = (0, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.6, 0.8, 0.9, 1)
MIN_EXAMPLES = 20
HOLDOUT_DAYS = (10, 20, 30)


@dataclass(frozen=True)
class Estimates:
    """Predictions, with holdout errors for the model and a naive baseline (None if the holdout set is empty)."""

    rows: DataFrame
    model_error: float | None
    baseline_error: float | None


def forecast_next_prices(bronze: DataFrame, test_days: int = 28) -> Estimates:
    """Backtest one-step forecasts on the last `test_days`; errors are mean absolute log ratios.

    The forecast shrinks the last price toward the median of the series' recent reports. A unit error
    needs full shrinkage, noise a little and a stale price none, so the shrinkage weight is learned
    separately by distance from the median and by whether the last price was a repeat. Training is a
    single aggregation over the earlier rows that sums the error of each candidate weight. The baseline
    is the last price.
    """
    prices = filter_valid_prices(bronze)
    latest_date = prices.agg(F.max("arrival_date")).scalar()
    recent_log_prices = collect_list("actual").over(
        series_date_window().rowsBetween(-RECENT_REPORTS, -1)
    )
    history = prices.withColumn("actual", log("modal_price")).withColumns(
        {
            "last_price": lag("modal_price").over(series_date_window()),
            "before_last": lag("modal_price", 2).over(series_date_window()),
            "recent": sort_array(recent_log_prices),
        }
    )
    examples = materialize(
        history.filter("last_price is not null").select(
            *PRICE_KEY,
            col("modal_price").alias("actual_price"),
            "last_price",
            expr(f"{twice_median_sql('recent')} / 2 - ln(last_price) as gap"),
            expr("last_price <=> before_last as repeated"),
            (datediff(latest_date, "arrival_date") < test_days).alias("is_test"),
        )
    ).withColumn("gap_size", expr("coalesce(floor(log2(abs(gap))), -99)"))

    group_key = ["gap_size", "repeated"]
    errors_sql = ", ".join(
        f"struct(round(sum(abs(move - {weight} * gap)), 6) as error, {weight}d as pull)"
        for weight in SHRINKAGE_WEIGHTS
    )
    model = (
        examples.filter("not is_test")
        .withColumn("move", expr("ln(actual_price) - ln(last_price)"))
        .groupBy(*group_key)
        .agg(
            expr(f"if(count(*) >= {MIN_EXAMPLES}, least({errors_sql}).pull, 0) as pull")
        )
    )
    forecasts = join_summary(
        examples.filter("is_test"), model, group_key, "left"
    ).selectExpr(
        *PRICE_KEY,
        "actual_price",
        "last_price",
        "last_price * exp(coalesce(pull, 0) * gap) as predicted_price",
    )
    forecasts, metrics = materialize_observing(
        forecasts,
        model_error=expr("avg(abs(ln(predicted_price) - ln(actual_price)))"),
        baseline_error=expr("avg(abs(ln(last_price) - ln(actual_price)))"),
    )
    return Estimates(forecasts, **metrics)


def impute_modal_prices(bronze: DataFrame) -> Estimates:
    """Impute missing and held-out modal prices; errors are median relative errors on the holdout set.

    Markets tend to report a variety's modal price at the same relative position in the quoted range.
    The estimate uses the series' median position, falling back to the median over the market's other
    series and then to the midpoint, which is also the baseline.
    """
    row_kind_sql = f"""case when (modal_price > 0) is not true then 'missing'
        when day(arrival_date) in {HOLDOUT_DAYS} then 'holdout' end"""
    prices = bronze.filter("min_price > 0 and max_price >= min_price").withColumn(
        "row_kind", expr(row_kind_sql)
    )
    position_sql = "double(modal_price - min_price) / double(max_price - min_price)"
    series_positions = (
        prices.filter("row_kind is null and max_price > min_price")
        .groupBy(*SERIES)
        .agg(
            expr(
                f"round(greatest(0, least(1, median({position_sql}))), 4) as series_place"
            )
        )
    )
    series_positions = materialize(series_positions)
    market_positions = exact_median(
        series_positions, MARKET_KEY, "series_place", "market_place"
    )
    estimate_sql = "min_price + (max_price - min_price) * coalesce(series_place, market_place, 0.5d)"
    to_impute = prices.filter("row_kind is not null").join(
        series_positions, list(SERIES), "left"
    )
    estimates = join_summary(
        to_impute, market_positions, MARKET_KEY, "left"
    ).selectExpr(
        *PRICE_KEY,
        *PRICE_COLUMNS,
        "row_kind",
        f"cast({estimate_sql} as {PRICE_TYPE}) as estimated_price",
    )

    def holdout_error_sql(prediction_sql: str) -> str:
        return f"percentile_approx(if(row_kind = 'holdout', abs(double({prediction_sql}) / modal_price - 1), null), 0.5)"

    estimates, metrics = materialize_observing(
        estimates,
        model_error=expr(holdout_error_sql("estimated_price")),
        baseline_error=expr(holdout_error_sql("(min_price + max_price) / 2")),
    )
    return Estimates(estimates, **metrics)

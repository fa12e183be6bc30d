"""Time-series analytics over each price series, ordered by date."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    expr,
    lag,
    lead,
    lit,
    log,
    sort_array,
    unix_date,
)

from pricelake.analytics.prices import (
    series_date_window,
    price,
    filter_valid_prices,
    snap_to_zero,
)
from pricelake.functions.dates import month_start
from pricelake.functions.evaluation import evaluate_once
from pricelake.functions.values import cents
from pricelake.operators.medians import twice_median_sql
from pricelake.operators.sizing import repartition_for_sort
from pricelake.schema import MARKET_KEY, PRICE_KEY, PRICE_TYPE, SERIES


def _day_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-series range window from `start` to `end` calendar days relative to the current row."""
    return Window.partitionBy(*SERIES).orderBy("day").rangeBetween(start, end)


def _with_epoch_day(bronze: DataFrame) -> DataFrame:
    return filter_valid_prices(bronze).withColumn("day", unix_date("arrival_date"))


def latest_prices(bronze: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Return each series' latest price and its age, the previous price, and the price as of `lookback_days` earlier."""
    valid_prices = filter_valid_prices(bronze)
    max_date = valid_prices.agg(F.max("arrival_date")).scalar()
    with_latest = valid_prices.withColumn(
        "latest_date", F.max("arrival_date").over(Window.partitionBy(*SERIES))
    )
    snapshot = with_latest.groupBy(*SERIES, "latest_date").agg(
        *(
            expr(
                f"max_by(modal_price, if(arrival_date <= latest_date - {days}, arrival_date, null)) as {name}"
            )
            for name, days in (
                ("latest_price", 0),
                ("previous_price", 1),
                ("month_ago_price", lookback_days),
            )
        )
    )
    return snapshot.select(
        *SERIES,
        "latest_date",
        "latest_price",
        datediff(max_date, "latest_date").alias("age_days"),
        "previous_price",
        "month_ago_price",
        expr("double(latest_price) / double(month_ago_price) as month_ratio"),
    )


def daily_panel(bronze: DataFrame, max_fill_days: int = 7) -> DataFrame:
    """Resample each series to one row per calendar day, forward-filling prices for at most `max_fill_days`."""
    days_to_next = coalesce(
        datediff(lead("arrival_date").over(series_date_window()), "arrival_date"),
        lit(1),
    )
    daily = (
        filter_valid_prices(bronze)
        .withColumn("held", days_to_next)
        .withColumn("age", expr("explode(sequence(0, held - 1))"))
    )
    return daily.selectExpr(
        *SERIES,
        "arrival_date + age as price_date",
        "arrival_date as source_date",
        f"if(age <= {max_fill_days}, modal_price, null) as modal_price",
        f"case when age = 0 then 'observed' when age <= {max_fill_days} then 'carried' else 'missing' end as fill_kind",
    )


def rolling_stats(bronze: DataFrame) -> DataFrame:
    """Return each price with its trailing 7-day and 30-day means and its 30-day count, minimum and maximum."""
    window_7d = _day_range_window(-6, 0)
    window_30d = _day_range_window(-29, 0)
    return (
        _with_epoch_day(bronze)
        .withColumn("price", price())
        .select(
            *PRICE_KEY,
            "modal_price",
            avg("price").over(window_7d).alias("avg_7d"),
            avg("price").over(window_30d).alias("avg_30d"),
            count("*").over(window_30d).cast("int").alias("rows_30d"),
            F.min("modal_price").over(window_30d).alias("low_30d"),
            F.max("modal_price").over(window_30d).alias("high_30d"),
        )
    )


def volatility(bronze: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Compute the standard deviation of log returns between consecutive reports, per state, commodity and month."""
    log_returns = filter_valid_prices(bronze).withColumns(
        {
            "gap": datediff(
                "arrival_date", lag("arrival_date").over(series_date_window())
            ),
            "move": log(price() / lag(price()).over(series_date_window())),
        }
    )
    monthly = (
        log_returns.filter(col("gap") <= max_gap_days)
        .groupBy("state", "commodity_code", month_start())
        .agg(
            expr("count(*) as moves"),
            expr("count_if(move > 0) as rises"),
            expr("count_if(move < 0) as falls"),
            expr("stddev_samp(move) as volatility"),
            expr("max(abs(move)) as largest_move"),
        )
    )
    return monthly.filter("moves > 1").withColumn(
        "volatility", snap_to_zero("volatility")
    )


def reporting_gaps(bronze: DataFrame, min_days: int = 7) -> DataFrame:
    """Find date ranges in which a market has no reports. A gap is `ongoing` if it reaches the table's latest date."""
    max_date = bronze.agg(F.max("arrival_date")).scalar()
    reports = bronze.select(*MARKET_KEY, "arrival_date").distinct()
    next_date = lead("arrival_date").over(
        Window.partitionBy(*MARKET_KEY).orderBy("arrival_date")
    )
    gaps = reports.withColumn("resumes", next_date).withColumn(
        "gap_end", coalesce(date_sub("resumes", 1), max_date)
    )
    return gaps.selectExpr(
        *MARKET_KEY,
        "arrival_date + 1 as gap_start",
        "gap_end",
        "datediff(gap_end, arrival_date) as gap_days",
        "resumes is null as ongoing",
    ).filter(col("gap_days") >= min_days)


def stale_runs(bronze: DataFrame, min_reports: int = 10) -> DataFrame:
    """Find runs of at least `min_reports` consecutive reports in which a series' modal price is unchanged."""
    price_changed = ~col("modal_price").eqNullSafe(
        lag("modal_price").over(series_date_window())
    )
    reports = repartition_for_sort(filter_valid_prices(bronze), *SERIES).withColumn(
        "changed", price_changed.cast("int")
    )
    reports = reports.withColumn("run", F.sum("changed").over(series_date_window()))
    runs = reports.groupBy(*SERIES, "run").agg(
        F.min("arrival_date").alias("first_date"),
        F.max("arrival_date").alias("last_date"),
        F.min("modal_price").alias("modal_price"),
        count("*").cast("int").alias("report_count"),
    )
    return runs.filter(col("report_count") >= min_reports).drop("run")


def robust_outliers(
    bronze: DataFrame, radius_days: int = 15, min_neighbours: int = 7, num_mads: int = 5
) -> DataFrame:
    """Find prices more than both `num_mads` median absolute deviations (MADs) and 10% from the rolling median.

    This is a Hampel filter. To avoid rounding errors, comparisons use integer cents, twice the
    median and four times the MAD.
    """
    window_prices = sort_array(
        collect_list("cents").over(_day_range_window(-radius_days, radius_days))
    )
    candidates = (
        _with_epoch_day(bronze)
        .withColumn("cents", cents("modal_price"))
        .withColumn("around", window_prices)
        .withColumn("around", evaluate_once(col("around")))
        .withColumn("median2", expr(twice_median_sql("around")))
        .filter(
            f"size(around) >= {min_neighbours} and 10 * abs(2 * cents - median2) > median2"
        )
    )
    abs_deviations = expr(
        "sort_array(transform(around, other -> abs(2 * other - median2)))"
    )
    outliers = (
        candidates.withColumn("distances", evaluate_once(abs_deviations))
        .withColumn("mad4", expr(twice_median_sql("distances")))
        .filter(f"2 * abs(2 * cents - median2) > {num_mads} * mad4")
    )
    return outliers.selectExpr(
        *PRICE_KEY,
        "modal_price",
        "size(around) as neighbours",
        "median2 / 200 as local_median",
        "mad4 / 400 as local_mad",
        "if(2 * cents > median2, 'high', 'low') as direction",
    )


def detect_unit_errors(bronze: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """Find outliers that fall within `tolerance` of their local median when rescaled by a power of ten.

    A price per kilogram among prices per quintal is the usual cause. `digits_off` is the power of ten by
    which the price is too high.
    """
    # In cents the median is a multiple of 0.5, which a double represents exactly.
    median_cents = F.round(col("local_median") * 200) / 2
    outliers = robust_outliers(bronze).withColumns(
        {"cents": cents("modal_price"), "median": median_cents}
    )
    return (
        outliers.withColumn("digits_off", expr("int(round(log10(cents / median)))"))
        .withColumn("corrected", expr("cents / pow(10, digits_off)"))
        .filter(f"digits_off != 0 and abs(corrected - median) <= {tolerance} * median")
        .withColumn(
            "corrected_price", expr(f"try_cast(round(corrected) / 100 as {PRICE_TYPE})")
        )
        .select(
            *PRICE_KEY, "modal_price", "local_median", "digits_off", "corrected_price"
        )
    )

"""Price spreads and trends across markets and months, from bronze rows with a valid modal price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, expr, lead, log, month, when

from pricelake.analytics.prices import mean_price, filter_valid_prices
from pricelake.functions.dates import month_start
from pricelake.schema import PRICE_TYPE, SERIES

_MONTH_NUMBER = "year(month_start) * 12 + month(month_start)"


def daily_spread(bronze: DataFrame) -> DataFrame:
    """Return the lowest- and highest-priced market per state, variety and day, where at least two markets report."""
    daily = (
        filter_valid_prices(bronze)
        .groupBy("state", "commodity_code", "variety", "arrival_date")
        .agg(
            count("*").alias("markets"),
            expr("min(struct(modal_price as price, district, market)) as low"),
            expr(
                "min(struct(-modal_price as rank, district, market, modal_price as price)) as high"
            ),
        )
    )
    return daily.filter("markets > 1").selectExpr(
        "* except (low, high)",
        *(
            f"{side}.{field} as {side}_{field}"
            for side in ("low", "high")
            for field in ("district", "market", "price")
        ),
        f"cast(high.price - low.price as {PRICE_TYPE}) as spread",
        "double(high.price) / double(low.price) as spread_ratio",
    )


def monthly_trends(bronze: DataFrame) -> DataFrame:
    """Compute the mean price per state, commodity and month, with month-over-month and year-over-year ratios."""
    monthly = (
        filter_valid_prices(bronze)
        .groupBy("state", "commodity_code", month_start())
        .agg(count("*").alias("price_rows"), mean_price().alias("avg_modal_price"))
    )
    month_window = Window.partitionBy("state", "commodity_code").orderBy(
        expr(_MONTH_NUMBER)
    )
    return monthly.withColumns(
        {
            name: col("avg_modal_price")
            / F.max("avg_modal_price").over(month_window.rangeBetween(-lag, -lag))
            for name, lag in (("month_ratio", 1), ("year_ratio", 12))
        }
    )


def chained_index(bronze: DataFrame) -> DataFrame:
    """Compute a monthly chained Jevons index per commodity, with base 100.

    Each link compares only series priced in both months, so markets that enter or leave do not affect it.
    """
    monthly = (
        filter_valid_prices(bronze)
        .groupBy(*SERIES, month_start())
        .agg(mean_price().alias("price"))
    )
    series_window = Window.partitionBy(*SERIES).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(series_window) == add_months(
        "month_start", -1
    )
    log_change = when(
        is_consecutive, log(col("price") / F.lag("price").over(series_window))
    )
    links = (
        monthly.withColumn("change", log_change)
        .groupBy("commodity_code", "month_start")
        .agg(count("change").alias("matched"), expr("coalesce(avg(change), 0) as link"))
    )
    month_window = Window.partitionBy("commodity_code").orderBy("month_start")
    chained = links.withColumns(
        {
            "level": F.sum("link").over(month_window),
            "next": lead("month_start").over(month_window),
        }
    )
    # Forward-fill the index through months with no data.
    month_range = "sequence(month_start, coalesce(add_months(next, -1), month_start), interval 1 month)"
    return chained.selectExpr(
        "* except (month_start)", f"posexplode({month_range}) as (idle, month_start)"
    ).selectExpr(
        "commodity_code",
        "month_start",
        "if(idle = 0, matched, 0) as matched_series",
        "if(idle = 0, exp(link), 1) as link_ratio",
        "100 * exp(level) as price_index",
    )


def seasonal_profile(bronze: DataFrame) -> DataFrame:
    """Compute the share of reports and the seasonal factor per commodity and month of the year.

    The factor measures prices relative to each series' own geometric mean.
    """
    monthly = (
        filter_valid_prices(bronze)
        .groupBy(*SERIES, month("arrival_date").alias("month_num"))
        .agg(count("*").alias("n"), F.sum(log("modal_price")).alias("logs"))
    )
    series_window = Window.partitionBy(*SERIES)
    factors = (
        monthly.withColumn(
            "level", F.sum("logs").over(series_window) / F.sum("n").over(series_window)
        )
        .groupBy("commodity_code", "month_num")
        .agg(
            F.sum("n").alias("price_rows"),
            expr("exp(sum(logs - n * level) / sum(n)) as seasonal_factor"),
        )
    )
    share = col("price_rows") / F.sum("price_rows").over(
        Window.partitionBy("commodity_code")
    )
    return factors.select(
        "commodity_code",
        "month_num",
        "price_rows",
        share.alias("report_share"),
        "seasonal_factor",
    )

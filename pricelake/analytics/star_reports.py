"""Star schema reports. `facts` are fact rows joined with their dimension attributes (`Dimensions.describe`)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    max_by,
    median,
    min_by,
    row_number,
    try_divide,
)

from pricelake.analytics.prices import filter_valid_prices
from pricelake.functions.dates import month_start
from pricelake.functions.values import cents
from pricelake.schema import MARKET_KEY


def monthly_state_prices(facts: DataFrame) -> DataFrame:
    """Average all non-null modal prices per state, commodity and month."""
    market_stats = facts.groupBy(
        *MARKET_KEY, "commodity_code", "commodity_name", month_start()
    ).agg(
        count("*").alias("facts"),
        count("modal_price").alias("prices"),
        F.sum("modal_price").alias("total"),
    )
    return market_stats.groupBy(
        "state", "commodity_code", "month_start", "commodity_name"
    ).agg(
        F.sum("facts").alias("fact_rows"),
        count("*").alias("markets"),
        F.sum("prices").alias("priced_rows"),
        try_divide(F.sum("total").cast("double"), F.sum("prices")).alias(
            "avg_modal_price"
        ),
    )


def regional_rollup(facts: DataFrame) -> DataFrame:
    """Roll up modal prices per commodity and quarter at market, district, state and national level.

    Facts are pre-aggregated by market, so the four grouping sets expand only the aggregated rows.
    """
    group_cols = ["commodity_code", "commodity_name", "year_num", "quarter_num"]
    market_stats = (
        filter_valid_prices(facts)
        .groupBy(*group_cols, *MARKET_KEY)
        .agg(
            count("*").alias("facts"),
            F.sum("modal_price").alias("total"),
            F.min("modal_price").alias("low"),
            F.max("modal_price").alias("high"),
        )
    )
    grouping_sets = [
        [*group_cols, *MARKET_KEY[:depth]] for depth in range(len(MARKET_KEY) + 1)
    ]
    rolled_up = market_stats.groupingSets(grouping_sets, *group_cols, *MARKET_KEY).agg(
        F.sum("facts").alias("fact_rows"),
        count("*").alias("markets"),
        (F.sum("total").cast("double") / F.sum("facts")).alias("avg_modal_price"),
        F.min("low").alias("low_modal_price"),
        F.max("high").alias("high_modal_price"),
    )
    return rolled_up.selectExpr(
        "commodity_code",
        "year_num",
        "quarter_num",
        """case when state is null then 'nation' when district is null then 'state'
        when market is null then 'district' else 'market' end as geo_level""",
        "state",
        "district",
        "market as market_name",
        "commodity_name",
        "fact_rows",
        "markets",
        "avg_modal_price",
        "low_modal_price",
        "high_modal_price",
    )


def weekly_bars(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compute open, high, low and close (OHLC) modal prices per market, variety and week (Monday to Sunday)."""
    dates = dim_date.selectExpr(
        "date_id", "full_date", "is_weekend", "trunc(full_date, 'week') as week_start"
    )
    return (
        filter_valid_prices(fact)
        .join(dates, "date_id")
        .groupBy("market_sk", "commodity_sk", "variety_sk", "week_start")
        .agg(
            min_by("modal_price", "full_date").alias("open_price"),
            F.max("modal_price").alias("high_price"),
            F.min("modal_price").alias("low_price"),
            max_by("modal_price", "full_date").alias("close_price"),
            count("*").cast("int").alias("trading_days"),
            count_if("is_weekend").cast("int").alias("weekend_days"),
        )
    )


def variety_premium(facts: DataFrame) -> DataFrame:
    """Compute each variety's price premium over the commodity's other varieties in the same market and day.

    `price_ratio` is the geometric mean of the ratio of its price to the other varieties' mean price.
    """
    peer_window = Window.partitionBy("date_id", "market_sk", "commodity_sk")
    with_peers = (
        filter_valid_prices(facts)
        .withColumn("cents", cents("modal_price"))
        .withColumns(
            {
                "offers": count("*").over(peer_window),
                "total": F.sum("cents").over(peer_window),
            }
        )
        .filter("offers > 1")
    )
    return with_peers.groupBy(
        "commodity_code", col("variety").alias("variety_name"), "commodity_name"
    ).agg(
        count("*").alias("compared_facts"),
        count_distinct("market_sk").alias("markets"),
        expr("exp(avg(ln(cents * (offers - 1) / (total - cents)))) as price_ratio"),
    )


def cheapest_markets(facts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` markets with the lowest median modal price for each commodity and month.

    Each median covers a single market and month, and each task keeps only its local top N before the final shuffle.
    """
    medians = (
        filter_valid_prices(facts)
        .groupBy("commodity_code", month_start(), *MARKET_KEY)
        .agg(
            median(cents("modal_price")).alias("median_cents"),
            count("*").alias("fact_rows"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("commodity_code", "month_start").orderBy(
            "median_cents", *MARKET_KEY
        )
    )
    cheapest = medians.withColumn("price_rank", rank).filter(col("price_rank") <= top_n)
    return cheapest.selectExpr(
        "commodity_code",
        "month_start",
        "price_rank",
        "state",
        "district",
        "market as market_name",
        "cast(median_cents / 100 as decimal(13,3)) as median_price",
        "fact_rows",
    )

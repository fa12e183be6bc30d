"""Derive star schema dimension members from bronze, and map between natural and surrogate keys.

No join here forces a broadcast. The market dimension grows with the data, so Spark picks the join strategy
from each dimension's runtime size, and splits skewed partitions when it has to shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence

from pricelake.functions.dates import calendar_attributes
from pricelake.operators.skew import join_summary
from pricelake.schema import MARKET_KEY


def distinct_members(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `attributes` that contain no nulls."""
    return filter_complete_rows(df, attributes).select(*attributes).distinct()


def filter_complete_rows(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `attributes`, using a predicate that is pushed down to the Parquet scan."""
    return df.filter(" and ".join(f"{name} is not null" for name in attributes))


def extract_dimension_attributes(bronze: DataFrame) -> DataFrame:
    """Extract the markets, products and dates needed by the four dimensions in a single scan of bronze.

    Each row belongs to one grouping set, with nulls in the other sets' columns. `arrival_date` is its first-seen date.
    """
    product_cols = ["commodity_code", "commodity", "variety"]
    df = bronze.withColumn("day", col("arrival_date"))
    members = df.groupingSets(
        [MARKET_KEY, product_cols, ["day"]], *MARKET_KEY, *product_cols, "day"
    )
    return members.agg(F.min("arrival_date").alias("arrival_date")).drop("day")


def build_commodity_members(bronze: DataFrame) -> DataFrame:
    """Return the earliest non-null name for each commodity code, breaking ties lexicographically."""
    names = (
        filter_complete_rows(bronze, ["commodity_code", "commodity"])
        .groupBy("commodity_code", "commodity")
        .agg(F.min("arrival_date").alias("first_seen"))
    )
    return names.groupBy("commodity_code").agg(
        expr("min(struct(first_seen, commodity)).commodity as commodity_name")
    )


def build_market_members(bronze: DataFrame) -> DataFrame:
    """Return one row per state, district and market name."""
    return distinct_members(bronze, MARKET_KEY).withColumnRenamed(
        "market", "market_name"
    )


def build_variety_members(bronze: DataFrame, dim_commodity: DataFrame) -> DataFrame:
    """Return one row per commodity code and variety name. `commodity_sk` is null for an unknown code."""
    varieties = distinct_members(bronze, ["commodity_code", "variety"])
    return with_commodity_sk(varieties, dim_commodity).withColumnRenamed(
        "variety", "variety_name"
    )


def get_date_bounds(bronze: DataFrame) -> DataFrame:
    """Return the arrival date range as `first_date` and `last_date`. Both are null for an empty table."""
    return bronze.agg(
        F.min("arrival_date").alias("first_date"),
        F.max("arrival_date").alias("last_date"),
    )


def date_spine(bounds: DataFrame) -> DataFrame:
    """Generate one `full_date` row per day from `first_date` to `last_date`, inclusive."""
    return bounds.select(
        explode(sequence("first_date", "last_date")).alias("full_date")
    )


def build_date_members(bronze: DataFrame) -> DataFrame:
    """Build a calendar row for every day in the arrival date range, including days without prices."""
    return date_spine(get_date_bounds(bronze)).withColumns(
        calendar_attributes("full_date")
    )


def _lookup_surrogate_key(
    df: DataFrame, dimension: DataFrame, natural_key: Sequence[str], sk_col: str
) -> DataFrame:
    """Left join a surrogate key, deduplicating the dimension first because Parquet does not enforce uniqueness."""
    key_lookup = dimension.groupBy(*natural_key).agg(F.min(sk_col).alias(sk_col))
    return join_summary(df, key_lookup, natural_key, "left")


def with_date_id(df: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Add the `date_id` for `arrival_date`, or null if unmatched."""
    return _lookup_surrogate_key(
        df,
        dim_date.withColumnRenamed("full_date", "arrival_date"),
        ["arrival_date"],
        "date_id",
    )


def with_market_sk(df: DataFrame, dim_market: DataFrame) -> DataFrame:
    """Add `market_sk`, or null if unmatched. Market names are not unique, so state and district must also match."""
    return _lookup_surrogate_key(
        df,
        dim_market.withColumnRenamed("market_name", "market"),
        MARKET_KEY,
        "market_sk",
    )


def with_commodity_sk(df: DataFrame, dim_commodity: DataFrame) -> DataFrame:
    """Add the `commodity_sk` for `commodity_code`, or null if unmatched."""
    return _lookup_surrogate_key(df, dim_commodity, ["commodity_code"], "commodity_sk")


def with_variety_sk(df: DataFrame, dim_variety: DataFrame) -> DataFrame:
    """Add the `variety_sk` for `commodity_sk` and `variety`, or null if unmatched."""
    varieties = dim_variety.withColumnRenamed("variety_name", "variety")
    return _lookup_surrogate_key(
        df, varieties, ["commodity_sk", "variety"], "variety_sk"
    )


@dataclass(frozen=True)
class Dimensions:
    """The four dimension tables, in the order of `schema.DIMENSIONS`."""

    commodity: DataFrame
    market: DataFrame
    variety: DataFrame
    date: DataFrame

    def attach_keys(self, bronze: DataFrame) -> DataFrame:
        """Add the four dimension keys to bronze rows, plus a `resolved` flag that is true if all lookups matched."""
        df = with_market_sk(with_date_id(bronze, self.date), self.market)
        df = with_variety_sk(with_commodity_sk(df, self.commodity), self.variety)
        is_resolved = (
            "date_id is not null and market_sk is not null and variety_sk is not null"
        )
        return df.withColumn("resolved", expr(is_resolved))

    def describe(self, fact: DataFrame) -> DataFrame:
        """Denormalize fact rows by adding the price key, `commodity_name`, `year_num` and `quarter_num`.

        A row is kept only if all four keys exist in their dimensions and its variety belongs to its commodity.
        """
        dates = self.date.selectExpr(
            "date_id", "full_date as arrival_date", "year_num", "quarter_num"
        )
        return (
            fact.join(dates, "date_id")
            .join(
                self.variety.withColumnRenamed("variety_name", "variety"),
                ["variety_sk", "commodity_sk"],
            )
            .join(self.commodity, "commodity_sk")
            .join(self.market.withColumnRenamed("market_name", "market"), "market_sk")
        )

"""Entity resolution for markets with multiple spellings and commodity names with multiple codes."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, regexp_replace, translate, trim

from pricelake.operators.components import connected_components
from pricelake.operators.skew import join_summary
from pricelake.schema import MARKET_KEY
from pricelake.sources.scratch import materialize

_DISTRICT_KEY = ["state", "district"]


def group_commodity_aliases(names: DataFrame) -> DataFrame:
    """Group commodity codes transitively linked by shared names, given `commodity_code` and `name` rows."""
    names = materialize(names.select("commodity_code", "name").dropna().distinct())
    min_codes = names.groupBy("name").agg(F.min("commodity_code").alias("other"))
    edges = join_summary(names, min_codes, ["name"]).withColumnRenamed(
        "commodity_code", "node"
    )
    # Attribute each name to its smallest code so that it is counted only once per group.
    codes = edges.groupBy("node").agg(
        count("*").alias("name_count"), expr("count_if(node = other) as owned")
    )
    codes = codes.join(
        connected_components(edges.filter("node != other")), "node", "left"
    )
    codes = codes.withColumn("group_code", coalesce("component", "node"))
    groups = codes.groupBy("group_code").agg(
        count("*").alias("group_codes"), F.sum("owned").alias("group_names")
    )
    return join_summary(codes, groups, ["group_code"]).selectExpr(
        "node as commodity_code",
        "name_count",
        "group_code",
        "group_codes",
        "group_names",
    )


def normalize_name(column: str) -> Column:
    """Lowercase ASCII letters, trim surrounding spaces and collapse repeated spaces."""
    lowered = translate(column, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_replace(trim(lowered), " +", " ")


def group_market_spellings(bronze: DataFrame) -> DataFrame:
    """Group a district's markets whose normalized names are transitively linked by an edit distance of one.

    The spelling with the most price rows is canonical. To avoid pairwise comparisons, each name generates
    blocking keys at every position, with and without deleting the character there. Two distinct names are
    one edit apart if and only if they share a blocking key.
    """
    markets = bronze.groupBy(*MARKET_KEY).agg(count("*").alias("price_rows"))
    markets = materialize(markets.withColumn("node", normalize_name("market")))
    blocking_keys = (
        markets.select(*_DISTRICT_KEY, "node")
        .distinct()
        .selectExpr("*", "explode(sequence(0, length(node))) as place")
        .selectExpr(
            "*",
            "explode(array(node, left(node, place) || substr(node, place + 2))) as rest",
        )
    )
    # Names that share a blocking key differ by one character, so the alphabet size bounds each window partition.
    edges = blocking_keys.withColumn(
        "other", F.min("node").over(Window.partitionBy(*_DISTRICT_KEY, "place", "rest"))
    )
    components = connected_components(edges.filter("node != other"), _DISTRICT_KEY)
    members = markets.join(components, [*_DISTRICT_KEY, "node"], "left")
    members = members.withColumn("component", coalesce("component", "node"))
    groups = members.groupBy(*_DISTRICT_KEY, "component").agg(
        expr("min_by(market, struct(-price_rows, market)) as canonical_market"),
        expr("int(count(*)) as group_size"),
    )
    resolved_markets = join_summary(members, groups, [*_DISTRICT_KEY, "component"])
    return resolved_markets.select(
        *MARKET_KEY, "price_rows", "canonical_market", "group_size"
    )

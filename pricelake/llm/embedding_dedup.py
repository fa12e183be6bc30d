"""Embedding deduplication using connected components of a cosine similarity graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    size,
    xxhash64,
)

from pricelake.llm.frames import record, stored_result
from pricelake.llm.graph import components
from pricelake.llm.nn_descent import NNDescentConfig, find_similarity_links
from pricelake.operators.skew import join_summary
from pricelake.sources.scratch import materialize

_POINT_KEY = ["hash", "point"]


@stored_result
def embedding_groups(
    vectors: DataFrame,
    settings: NNDescentConfig = NNDescentConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link and group vectors with the same label whose double-precision cosine similarity meets the threshold.

    Returns the id, `n_links` (number of directly linked vectors), `component_id` (minimum id in the connected
    component), `kept` (whether the id equals `component_id`) and `audit_recall`. The search has no false positives
    but may miss links; `audit_recall` estimates its recall, or is null if the audit sample has too few links. Exact
    duplicates are collapsed for the search but counted individually.

    A vector has no links if it or its label is null, or if it is empty, all zeros or contains a null or non-finite
    value. Vectors of different dimensions are never linked. Rows with the same id are deduplicated to one row with
    the minimum vector. Rows with a null id have no links and are kept, with a null `component_id`. Empty input
    yields empty output. Other columns are ignored.
    """
    point = record(label=col(label_col), vector=col(vector_col))
    points_df = vectors.select(
        col(id_col).cast("long").alias("id"), point.alias("point")
    )
    keyed_df = materialize(
        points_df.filter("id is not null")
        .groupBy("id")
        .agg(F.min("point").alias("point"))
    )
    # Sort and join on the hash first, so full vectors are only compared when their hashes match.
    keyed_df = keyed_df.withColumn("hash", xxhash64("point"))
    is_valid = (
        col("point.label").isNotNull()
        & forall("point.vector", lambda value: F.abs(value) < float("inf"))
        & exists("point.vector", lambda value: value != 0)
    )
    distinct_df = (
        keyed_df.filter(is_valid)
        .groupBy(*_POINT_KEY)
        .agg(F.min("id").alias("node"), count("*").alias("copies"))
    )
    distinct_df = materialize(distinct_df)
    links_df, recall = find_similarity_links(
        materialize(_assign_vector_spaces(distinct_df)), settings
    )

    result_df = join_summary(
        keyed_df, _with_duplicate_groups(distinct_df, links_df), _POINT_KEY, "left"
    )
    return result_df.unionByName(
        points_df.filter("id is null"), allowMissingColumns=True
    ).select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("least", "id").alias("component_id"),
        coalesce("least", "id").eqNullSafe(col("id")).alias("kept"),
        lit(recall).cast("double").alias("audit_recall"),
    )


def _assign_vector_spaces(distinct_df: DataFrame) -> DataFrame:
    points_df = distinct_df.select(
        "node", "point.*", size("point.vector").alias("length")
    )
    spaces_df = points_df.groupBy("label", "length").agg(
        F.min("node").alias("space"), count("*").alias("population")
    )
    return join_summary(points_df, spaces_df, ["label", "length"]).select(
        "node", "vector", "space", "population"
    )


def _with_duplicate_groups(distinct_df: DataFrame, links_df: DataFrame) -> DataFrame:
    symmetric_links_df = links_df.union(links_df.select("other", "node"))
    weighted_links_df = symmetric_links_df.join(
        distinct_df.selectExpr("node as other", "copies"), "other"
    )
    degrees_df = weighted_links_df.groupBy("node").agg(
        F.sum("copies").alias("partners")
    )
    components_df = components(links_df)
    components_df = join_summary(
        components_df,
        components_df.groupBy("component").agg(F.min("node").alias("least")),
        ["component"],
    )
    return distinct_df.join(
        degrees_df.join(components_df, "node"), "node", "left"
    ).selectExpr(
        *_POINT_KEY,
        "copies - 1 + coalesce(partners, 0) as n_links",
        "coalesce(least, node) as least"
    )

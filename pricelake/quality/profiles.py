"""Data profiling for raw feeds and ingested records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    map_keys,
    map_values,
    transform,
    when,
)

from pricelake.functions.dates import month_start, utc_date
from pricelake.functions.json_text import json_type, json_value
from pricelake.functions.values import is_blank, prices_differ
from pricelake.operators.key_filters import find_duplicate_candidates
from pricelake.operators.medians import median_of_counts
from pricelake.operators.pages import (
    ALL_FIELDS_TYPE,
    get_successful_pages,
    explode_pages,
)
from pricelake.operators.records import first_per_key
from pricelake.operators.skew import join_summary
from pricelake.schema import FIELDS, MARKET_KEY, PRICE_KEY, PRICE_COLUMNS, SOURCE_FIELDS
from pricelake.sources.scratch import materialize

LATE_AFTER_DAYS = 7

# Predicates that flag implausible stored prices. Ingestion deliberately rejects none of these.
PRICE_FAULTS = {
    "incomplete_rows": "min_price is null or max_price is null or modal_price is null",
    "nonpositive_rows": "least(min_price, max_price, modal_price) <= 0",
    "inverted_rows": "min_price > max_price",
    "modal_outside_rows": "modal_price < min_price or modal_price > max_price",
}


def profile_schema_drift(fetches: DataFrame) -> DataFrame:
    """Count records per feed, field and JSON type, including records that omit an expected field."""
    expected_fields = lit(list(SOURCE_FIELDS))
    records = explode_pages(get_successful_pages(fetches, ALL_FIELDS_TYPE)).filter(
        "record is not null"
    )
    # Nearly all records share a few schemas, so aggregate by schema before exploding the fields.
    schema_counts = records.groupBy(
        "feed_name",
        map_keys("record").alias("names"),
        transform(map_values("record"), json_type).alias("types"),
    ).agg(count("*").alias("records"), F.min("offset_start").alias("first_page"))
    is_last_occurrence = "(field, i) -> not array_contains(slice(names, i + 2, size(names)), field.names)"
    fields_expr = f"""inline(concat(
        filter(arrays_zip(names, types), {is_last_occurrence}),
        transform(absent, name -> struct(name as names, 'absent' as types)))) as (field_name, json_type)"""
    return (
        schema_counts.withColumn("absent", array_except(expected_fields, "names"))
        .selectExpr("feed_name", "records", "first_page", fields_expr)
        .withColumn("field_name", json_value("field_name"))
        .groupBy(
            "feed_name",
            "field_name",
            "json_type",
            col("field_name").isin(*SOURCE_FIELDS).alias("expected"),
        )
        .agg(
            F.sum("records").alias("record_count"),
            F.min("first_page").alias("first_page"),
        )
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute null and blank counts, exact cardinality, maximum length and most frequent value per raw field."""
    values = records.select(*FIELDS).unpivot([], None, "column_name", "value")
    counts = values.groupBy("column_name", "value").agg(count("*").alias("n"))
    # Add a zero count per field so that all eleven appear in the result even when the input is empty.
    zeros = records.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(FIELDS))), lit(None), lit(0)
    )
    return (
        counts.union(zeros)
        .groupBy("column_name")
        .agg(
            expr("sum(n) as record_count"),
            expr("sum(if(value is null, n, 0)) as null_count"),
            F.sum(when(is_blank(col("value")), col("n")).otherwise(0)).alias(
                "blank_count"
            ),
            expr("count(value) as distinct_count"),
            expr("max(length(value)) as max_length"),
            expr(
                "min_by(value, if(value is null, null, struct(-n, value))) as top_value"
            ),
            expr("max(if(value is null, 0, n)) as top_count"),
        )
    )


def find_dropped_duplicates(valid_records: DataFrame) -> DataFrame:
    """Return records dropped by in-page deduplication, flagging grade and price differences from the retained record.

    The first record per page and price key is retained. `valid_records` must contain each record
    only once, since redelivered copies do not count as duplicates.
    """
    dedup_key = ["offset_start", *PRICE_KEY]
    records = materialize(
        valid_records.select(*dedup_key, "src_offset", "grade", *PRICE_COLUMNS)
    )
    candidates = find_duplicate_candidates(records, dedup_key)
    first_records = first_per_key(candidates, dedup_key, "src_offset")
    pairs = join_summary(
        candidates.alias("lost"), first_records.alias("kept"), dedup_key
    )
    return pairs.filter("lost.src_offset > kept.src_offset").select(
        "lost.src_offset",
        "offset_start",
        col("kept.src_offset").alias("kept_offset"),
        *PRICE_KEY,
        expr("not lost.grade <=> kept.grade as grade_differs"),
        prices_differ("lost", "kept").alias("prices_differ"),
    )


def profile_late_arrivals(valid_records: DataFrame, bronze: DataFrame) -> DataFrame:
    """Summarize delays in days and count records whose price key is in bronze, per state and arrival month."""
    stored_keys = bronze.selectExpr(*PRICE_KEY, "true as is_stored")
    delay = datediff(utc_date("received_at"), "arrival_date").alias("delay")
    delay_counts = (
        valid_records.join(stored_keys, list(PRICE_KEY), "left")
        .groupBy("state", month_start(), delay)
        .agg(count("*").alias("occurrences"), count("is_stored").alias("stored"))
    )
    profile = median_of_counts(
        delay_counts,
        ["state", "month_start"],
        "delay",
        "median_delay",
        expr("sum(occurrences) as record_count"),
        expr(f"sum(if(delay > {LATE_AFTER_DAYS}, occurrences, 0)) as late_records"),
        expr("sum(stored) as stored_key_records"),
        expr("max(delay) as max_delay"),
    )
    return profile.select(
        "state",
        "month_start",
        "record_count",
        "late_records",
        "stored_key_records",
        "median_delay",
        "max_delay",
    )


def check_price_sanity(bronze: DataFrame) -> DataFrame:
    """Count the rows per market that fail each price sanity check, and those that pass all of them."""
    any_violation = " or ".join(PRICE_FAULTS.values())
    return bronze.groupBy(*MARKET_KEY).agg(
        count("*").alias("price_rows"),
        *(
            expr(f"count_if({predicate}) as {name}")
            for name, predicate in PRICE_FAULTS.items()
        ),
        expr(f"count_if(({any_violation}) is not true) as clean_rows"),
    )

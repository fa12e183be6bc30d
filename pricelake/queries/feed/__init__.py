"""Transformations from landed responses and raw records to typed, deduplicated records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricelake.functions.dates import now
from pricelake.operators import pages, records
from pricelake.schema import (
    AUDIT,
    FEED_PAGES,
    FEED_RECORDS,
    FIELDS,
    PAGE_KEY,
    PRICE_COLUMNS,
    RECORD_COLUMNS,
)
from pricelake.sources.lakehouse import Lakehouse, read_table


def _read_page_elements(spark: SparkSession, folder: str) -> DataFrame:
    return pages.explode_pages(
        pages.get_successful_pages(read_table(spark, folder, FEED_PAGES))
    )


def page_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each landed response, with its total and record count or its error message.

    This separates outages, rejected requests and malformed bodies from valid pages before records are processed.
    """
    fetches = pages.classify_fetches(read_table(spark, folder, FEED_PAGES))
    return fetches.select(
        "fetch_id", *PAGE_KEY, "outcome", "total", "record_count", "message"
    )


def page_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each page into records of raw strings with their feed offsets.

    Nothing is cast, trimmed or dropped, so the output shows exactly what the source sent.
    """
    return pages.extract_raw_fields(_read_page_elements(spark, folder)).select(
        *PAGE_KEY, "src_offset", "fetch_id", *FIELDS
    )


def normalize_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each page record into typed columns and list its strict rule violations.

    Use `problems` (for example, `grade:absent,modal_price:invalid`) to diagnose a failing page.
    """
    return pages.parse_records_strict(_read_page_elements(spark, folder)).select(
        *PAGE_KEY, "src_offset", *RECORD_COLUMNS, "problems"
    )


def normalize_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Parse page records leniently, drop those with an invalid field, and add the source and ingestion time.

    Missing fields, empty prices and unquoted zero prices become null instead of failing validation.
    """
    typed_records = records.cast_fields(
        pages.extract_raw_fields(
            _read_page_elements(spark, folder), zero_is_missing=True
        )
    )
    is_invalid = " or ".join(
        records.invalid_sql(field, lenient=True) for field in FIELDS
    )
    return records.with_provenance(
        typed_records.filter(f"not ({is_invalid})").select(
            *PAGE_KEY, "src_offset", *RECORD_COLUMNS
        ),
        now(),
    )


def parse_record_values(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the date, commodity code and three prices of each raw record, and count its invalid values.

    Unparseable values become null, so a single malformed value cannot fail the job.
    """
    return records.parse_fields(
        read_table(spark, folder, FEED_RECORDS),
        ["arrival_date", "commodity_code", *PRICE_COLUMNS],
    )


def parse_arrival_date(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the arrival date of each raw record in day-first format."""
    return records.parse_fields(
        read_table(spark, folder, FEED_RECORDS), ["arrival_date"]
    )


def parse_commodity_code(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the commodity code of each raw record as a number."""
    return records.parse_fields(
        read_table(spark, folder, FEED_RECORDS), ["commodity_code"]
    )


def parse_price(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the three prices of each raw record as decimals."""
    return records.parse_fields(read_table(spark, folder, FEED_RECORDS), PRICE_COLUMNS)


def stamp_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid raw records with provenance columns for their source and the time they were received."""
    valid_records = records.get_distinct_valid_records(
        read_table(spark, folder, FEED_RECORDS)
    )
    enriched_records = records.with_provenance(valid_records, col("received_at"))
    return enriched_records.select(
        "src_offset", *RECORD_COLUMNS, "source_api", "ingested_at"
    )

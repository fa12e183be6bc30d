"""Data quality checks, profiles and reconciliations."""

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators.records import (
    get_distinct_valid_records,
    deduplicate_within_pages,
    get_valid_records,
    drop_redelivered_records,
)
from pricelake.operators.revisions import build_revision_history
from pricelake.quality import (
    audit_trail,
    constraints,
    landing,
    names,
    profiles,
    reconcile,
)
from pricelake.schema import (
    AUDIT,
    BRONZE,
    BRONZE_LENIENT,
    CURSOR,
    DIM_COMMODITY,
    FEED_PAGES,
    FEED_RECORDS,
)
from pricelake.sources.lakehouse import Lakehouse, read_table


def _read_valid_records(spark: SparkSession, folder: str) -> DataFrame:
    return get_distinct_valid_records(read_table(spark, folder, FEED_RECORDS))


def column_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw records that violate each of bronze's not-null, length and type rules.

    Parquet enforces none of these, so they are checked up front. Failing records are written to `rule_violations`.
    """
    return constraints.check_columns(
        read_table(spark, folder, FEED_RECORDS), Lakehouse.temporary(spark)
    )


def unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate price keys in the raw records.

    The counts distinguish redelivered copies, additional grades and corrections on later pages.
    """
    return constraints.find_duplicate_price_keys(
        read_table(spark, folder, FEED_RECORDS)
    )


def stored_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows for each primary and unique key of the stored tables.

    A nonzero count means that a writer bypassed the merge.
    """
    return constraints.check_unique_keys(Lakehouse.temporary(spark, folder))


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphan rows for each foreign key in bronze and the star schema.

    Inner joins silently drop these rows, so they are written to `orphan_rows` for inspection.
    """
    return constraints.check_foreign_keys(Lakehouse.temporary(spark, folder))


def audit_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the offset ranges of each feed that ingestion skipped or read more than once.

    A skipped range means data loss; a reread range suggests a crash or a rewound cursor.
    """
    return audit_trail.find_offset_gaps(read_table(spark, folder, AUDIT))


def batch_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each batch with the bronze rows that still reference it.

    The finding flags batches that are unaudited, unclosed, replayed or overwritten.
    """
    return audit_trail.build_batch_lineage(
        read_table(spark, folder, AUDIT), read_table(spark, folder, BRONZE)
    )


def cursor_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Report how far each feed's strict cursor lags its source and whether it matches the audit table.

    Already landed data is reported alongside the backlog to distinguish a slow download from stalled ingestion.
    """
    return audit_trail.compute_cursor_backlog(
        *(read_table(spark, folder, spec) for spec in (CURSOR, AUDIT, FEED_PAGES))
    )


def refetch_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Check that refetched pages contain the same records, which resuming by offset relies on.

    A `changed` or `shrunk` page means that the source modifies historical records and the feed needs a full reload.
    """
    return landing.detect_refetch_changes(read_table(spark, folder, FEED_PAGES))


def strict_lenient_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Find the lenient rows that would be lost or changed if strict bronze replaced the lenient table.

    Rows are matched by commodity code because strict bronze is keyed by code.
    """
    lenient = read_table(spark, folder, BRONZE_LENIENT)
    return reconcile.reconcile_lenient_with_strict(
        lenient, read_table(spark, folder, BRONZE)
    )


def price_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the revision history of each price corrected by the raw records.

    Bronze keeps only the latest version; this shows the range of pages over which each version was current.
    """
    deduplicated = deduplicate_within_pages(
        get_valid_records(read_table(spark, folder, FEED_RECORDS))
    )
    return build_revision_history(deduplicated, read_table(spark, folder, BRONZE))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the records dropped by in-page deduplication.

    Grade is not part of the price key, so a dropped record may contain valid prices for another grade.
    """
    return profiles.find_dropped_duplicates(_read_valid_records(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile arrival delays and count records that match a stored price key, per state and month.

    This shows how long a month's figures keep changing and which partitions an upsert rewrites.
    """
    return profiles.profile_late_arrivals(
        _read_valid_records(spark, folder), read_table(spark, folder, BRONZE)
    )


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields and JSON types observed in each feed.

    Ingestion ignores unknown fields, so renamed or added fields show up only here.
    """
    return profiles.profile_schema_drift(read_table(spark, folder, FEED_PAGES))


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each of the eleven raw fields.

    Null, blank and distinct counts, maximum length and the most frequent value give an overview of a new feed.
    """
    return profiles.profile_columns(
        drop_redelivered_records(read_table(spark, folder, FEED_RECORDS))
    )


def price_sanity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count implausible prices per market.

    Ingestion loads null, non-positive and inverted prices as is; this identifies the markets that send them.
    """
    return profiles.check_price_sanity(read_table(spark, folder, BRONZE))


def commodity_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group commodity codes linked by shared names across both bronze tables and the commodity dimension.

    Within such a group, the table keyed by code and the table keyed by name count prices differently.
    """
    strict, lenient, dimension = (
        read_table(spark, folder, spec)
        for spec in (BRONZE, BRONZE_LENIENT, DIM_COMMODITY)
    )
    return names.group_commodity_aliases(
        dimension.selectExpr("commodity_code", "commodity_name as name")
        .union(strict.select("commodity_code", "commodity"))
        .union(lenient.select("commodity_code", "commodity"))
    )


def market_spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a canonical name for markets whose names differ only by case, spacing or a typo.

    Keys are matched exactly, so spelling variants split a market's history. The most frequent spelling is suggested.
    """
    return names.group_market_spellings(read_table(spark, folder, BRONZE))

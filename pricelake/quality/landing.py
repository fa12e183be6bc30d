"""Consistency and completeness checks for landed feed pages.

Resuming by offset is only safe if record offsets are stable and no offset range is skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    max_by,
    md5,
    struct,
    to_json,
    when,
)

from pricelake.operators.key_filters import find_duplicate_candidates
from pricelake.operators.pages import good_fetches, explode_pages, extract_raw_fields
from pricelake.operators.records import first_per_key
from pricelake.operators.skew import join_summary
from pricelake.quality.audit_trail import summarize_landed_offsets, find_offset_gaps
from pricelake.schema import FIELDS, PAGE_KEY
from pricelake.sources.scratch import materialize


def detect_refetch_changes(fetches: DataFrame) -> DataFrame:
    """Compare each successful refetch of a page with its first successful fetch, record by record.

    `changed_records` counts the offsets present in both where any of the eleven fields differs.
    The `finding` is `changed` if there are any, otherwise `grown`, `shrunk` or `same`. Only growth
    of a feed's last page is harmless; ingestion never picks up the other differences.
    """
    refetched = good_fetches(
        find_duplicate_candidates(fetches.filter("http_status < 400"), PAGE_KEY)
    )
    records = extract_raw_fields(explode_pages(refetched, keep_empty=True))
    digest = when(
        col("src_offset").isNotNull(), md5(to_json(struct("src_offset", *FIELDS)))
    )
    # Each collected list is bounded by the size of a single response.
    versions = materialize(
        records.groupBy(*PAGE_KEY, "fetch_id").agg(
            collect_list(digest).alias("digests")
        )
    )
    first_versions = first_per_key(versions, PAGE_KEY, "fetch_id").toDF(
        *PAGE_KEY, "page_fetch_id", "page_digests"
    )
    compared = (
        join_summary(versions, first_versions, PAGE_KEY)
        .filter("fetch_id > page_fetch_id")
        .selectExpr(
            "fetch_id",
            *PAGE_KEY,
            "page_fetch_id",
            "size(page_digests) as page_records",
            "size(digests) as refetched_records",
            "least(size(digests), size(page_digests)) - size(array_intersect(digests, page_digests)) as changed",
        )
    )
    finding = """case when changed > 0 then 'changed' when refetched_records > page_records then 'grown'
        when refetched_records < page_records then 'shrunk' else 'same' end"""
    return compared.withColumn("finding", expr(finding)).withColumnRenamed(
        "changed", "changed_records"
    )


def find_missing_offset_ranges(fetches: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the offset ranges still to be downloaded for each feed that has landed data or a cursor.

    These are ranges not covered by any page, from the cursor (`last_offset`, default 0) to the greater of the last
    landed record and the feed total. The latest reported total is used, falling back to the cursor's `total_records`.
    """
    offsets = materialize(summarize_landed_offsets(fetches))
    landed = offsets.groupBy("feed_name").agg(
        max_by("total", "total_fetch").alias("total"),
        expr("max(offset_start + nullif(record_count, 0)) as landed_end"),
    )
    feeds = landed.join(cursors, "feed_name", "full")
    # Two sentinel pages bound the search: one covers everything before the cursor, the other one record past the end.
    start_sentinel = feeds.selectExpr(
        "feed_name", "-1L", "coalesce(last_offset, 0) + 1"
    )
    end_sentinel = feeds.selectExpr(
        "feed_name", "greatest(coalesce(total, total_records), landed_end, -1L)", "1L"
    )
    covered = (
        offsets.selectExpr(*PAGE_KEY, "record_count as raw_records")
        .union(start_sentinel)
        .union(end_sentinel)
    )
    return (
        find_offset_gaps(covered).filter("kind = 'skipped'").drop("kind", "max_reads")
    )

"""Consistency checks for ingestion metadata: audit rows and cursors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from pricelake.operators.ordered import BLOCK_SIZE, KeyOrder
from pricelake.operators.pages import SUCCESSFUL_FETCH_SQL, classify_fetches
from pricelake.operators.skew import join_summary
from pricelake.schema import PAGE_KEY


def find_offset_gaps(audit: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return each feed's offset ranges that are covered by no audited page (`skipped`) or by several (`reread`).

    Uses a sweep line over page start and end offsets, without enumerating the offsets in between.
    """
    boundaries_sql = (
        "stack(2, offset_start, 1, offset_start + raw_records, -1) as (place, step)"
    )
    deltas_df = (
        audit.filter("raw_records > 0")
        .selectExpr("feed_name", boundaries_sql)
        .groupBy("feed_name", "place")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    offset_order = KeyOrder(["feed_name"], "place", block_size=block_size)
    coverage_df = offset_order.with_running_total(deltas_df, "step", "reads")
    coverage_df = coverage_df.withColumn(
        "turns", expr("least(reads, 2) != least(reads - step, 2)")
    )
    runs_df = offset_order.with_running_total(coverage_df, "int(turns)", "run")
    # Each change in coverage status (`turns`) starts a new run and ends the previous one.
    bounds_df = runs_df.selectExpr(
        "feed_name",
        "place",
        "stack(2, run, reads, run - int(turns), 0L) as (run, reads)",
    )
    return (
        bounds_df.groupBy("feed_name", "run")
        .agg(
            F.min("place").alias("first_offset"),
            F.max("place").alias("end"),
            F.max("reads").alias("max_reads"),
        )
        .filter("max_reads != 1 and end > first_offset")
        .selectExpr(
            "feed_name",
            "first_offset",
            "end - 1 as last_offset",
            "if(max_reads = 0, 'skipped', 'reread') as kind",
            "end - first_offset as record_count",
            "max_reads",
        )
    )


def build_batch_lineage(audit: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each batch with its current bronze row count and a `finding` that reconciles it with the audit row."""
    batch_stats_df = bronze.groupBy("batch_id").agg(
        count("*").alias("live_rows"),
        F.min("arrival_date").alias("first_date"),
        F.max("arrival_date").alias("last_date"),
    )
    latest_batch_df = audit.groupBy(*PAGE_KEY).agg(
        F.max("batch_id").alias("newest_of_page")
    )
    batches_df = (
        join_summary(audit, latest_batch_df, PAGE_KEY)
        .join(batch_stats_df, "batch_id", "full")
        .fillna(0, ["live_rows"])
    )
    return batches_df.selectExpr(
        "batch_id",
        *PAGE_KEY,
        "ingested_records",
        "live_rows",
        "first_date",
        "last_date",
        """case when feed_name is null then 'unaudited'
        when raw_records != duplicate_records + ingested_records then 'unbalanced'
        when batch_id < newest_of_page then 'replayed'
        when live_rows > ingested_records then 'excess'
        when live_rows < ingested_records then 'overwritten'
        else 'intact' end as finding""",
    )


def summarize_landed_offsets(fetches: DataFrame) -> DataFrame:
    """Return each requested offset's `record_count`, latest positive `total`, and that fetch's id (`total_fetch`)."""
    return (
        classify_fetches(fetches)
        .groupBy(*PAGE_KEY)
        .agg(
            expr(
                f"min_by(record_count, if({SUCCESSFUL_FETCH_SQL}, fetch_id, null)) as record_count"
            ),
            expr("max_by(total, if(total > 0, fetch_id, null)) as total"),
            expr("max(if(total > 0, fetch_id, null)) as total_fetch"),
        )
    )


def compute_cursor_backlog(
    cursors: DataFrame, audit: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Compare each feed's strict cursor with its latest audit row, the source total and the landed pages."""
    strict_offset = expr(
        "max(if(ingest_mode = 'strict', last_offset, null)) as last_offset"
    )
    cursor_offsets_df = cursors.groupBy("feed_name").agg(strict_offset)
    audited_offsets_df = audit.groupBy("feed_name").agg(
        expr("max_by(offset_start + raw_records, batch_id) as audited_offset")
    )
    landed_df = (
        join_summary(
            summarize_landed_offsets(fetches), cursor_offsets_df, ["feed_name"], "left"
        )
        .groupBy("feed_name")
        .agg(
            expr("max_by(total, total_fetch) as source_total"),
            expr(
                "sum(if(offset_start >= coalesce(last_offset, 0), record_count, 0)) as landed_records"
            ),
        )
    )
    feeds_df = landed_df.join(cursor_offsets_df, "feed_name", "full").join(
        audited_offsets_df, "feed_name", "full"
    )
    feeds_df = feeds_df.fillna(0, ["last_offset", "audited_offset", "landed_records"])
    return feeds_df.selectExpr(
        "feed_name",
        "last_offset",
        "audited_offset",
        """case when last_offset < audited_offset then 'behind' when last_offset > audited_offset then 'ahead'
        else 'level' end as cursor_check""",
        "source_total",
        "source_total - least(last_offset, source_total) as backlog",
        "landed_records",
    )

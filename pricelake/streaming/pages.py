"""Streaming jobs that process landed API responses."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators.merge import MergeRule
from pricelake.operators.pages import SUCCESSFUL_FETCH_SQL, classify_fetches
from pricelake.partitioning import ByValue
from pricelake.plans.cursors import STRICT, read_cursors, unread, with_start
from pricelake.plans.strict_ingest import RANKED_BRONZE, StrictRun
from pricelake.plans.writes import merge_into, stage_batch
from pricelake.schema import FEED_PAGES, TableSpec
from pricelake.sources.lakehouse import Lakehouse
from pricelake.sources.scratch import materialize
from pricelake.streaming.runner import StreamOptions, for_each_batch

WAITING_PAGES = replace(FEED_PAGES, name="waiting_pages")

_HEALTH_COUNTS = {
    "requests": "count(*)",
    "unanswered": "count_if(http_status is null)",
    "throttled": "count_if(http_status = 429)",
    "http_errors": "count_if(http_status >= 400 and http_status != 429)",
    "good_fetches": f"count_if({SUCCESSFUL_FETCH_SQL})",
    "bad_bodies": "count_if(outcome in ('bad_json', 'api_error'))",
    "record_count": "sum(coalesce(record_count, 0))",
}

FETCH_HEALTH = TableSpec(
    "fetch_health",
    "feed_name string not null, hour_start timestamp not null, "
    + ", ".join(f"{name} bigint not null" for name in _HEALTH_COUNTS),
    key=("feed_name", "hour_start"),
    partition_by=ByValue("unix_seconds(hour_start) div (30 * 86400)"),
)


def ingest_pages(
    fetches: DataFrame, options: StreamOptions, lake: Lakehouse
) -> StreamingQuery:
    """Run strict ingestion on incoming responses, producing the same prices as the batch job.

    Responses that cannot be applied yet are buffered in `waiting_pages`. A feed's new and buffered responses are
    parsed only when the page at its cursor arrives, so after moving a cursor manually, run the batch job
    once on the stream's input.
    """
    pending_table = lake.table(WAITING_PAGES)

    def get_ready_responses(responses_df: DataFrame) -> DataFrame:
        at_cursor_df = with_start(responses_df, read_cursors(lake, STRICT)).filter(
            "offset_start = start_offset"
        )
        candidates_df = responses_df.unionByName(pending_table.read())
        return candidates_df.join(
            materialize(at_cursor_df.select("feed_name")), "feed_name", "left_semi"
        )

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        responses_df = materialize(
            batch_df.filter("http_status < 400").select(*FEED_PAGES.columns)
        )
        StrictRun(get_ready_responses(responses_df), lake).publish(RANKED_BRONZE)
        if pending_table.read_tagged(batch_tag) is None:
            pending_table.append(
                unread(responses_df, read_cursors(lake, STRICT)), batch_tag
            )

    return for_each_batch(fetches, process_batch, options)


def watch_fetch_health(
    fetches: DataFrame, options: StreamOptions, lake: Lakehouse
) -> StreamingQuery:
    """Maintain request counts by outcome for each feed and UTC hour in `fetch_health`.

    Each micro-batch's counts are added to the stored totals in one tagged write, so replays are idempotent and no
    state accumulates in Spark, regardless of how late responses arrive.
    """
    health_table = lake.table(FETCH_HEALTH)
    rule = MergeRule.replacing_all(FETCH_HEALTH)

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        if health_table.read_tagged(batch_tag) is not None:
            return
        by_hour = classify_fetches(batch_df).groupBy(
            "feed_name", window("fetched_at", "1 hour").start.alias("hour_start")
        )
        staged = stage_batch(
            health_table,
            by_hour.agg(
                *(expr(sql).alias(name) for name, sql in _HEALTH_COUNTS.items())
            ),
        )
        existing_df = health_table.read(staged.partitions).join(
            staged.rows, list(rule.key), "left_semi"
        )
        totals_df = (
            staged.rows.unionByName(existing_df)
            .groupBy(*rule.key)
            .sum(*_HEALTH_COUNTS)
            .toDF(*FETCH_HEALTH.columns)
        )
        merge_into(
            health_table,
            replace(staged, rows=materialize(totals_df)),
            rule,
            tag=batch_tag,
        )

    return for_each_batch(fetches, process_batch, options)

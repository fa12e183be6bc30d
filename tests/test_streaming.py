from pathlib import Path

import pytest
from pricelake.plans.fact import FACT_REJECTS
from pricelake.plans.silver import read_star
from pricelake.schema import AUDIT, BRONZE, CURSOR, DIM_DATE, FEED_PAGES, FEED_RECORDS
from pricelake.streaming import pages, records, runner, silver
from pricelake.streaming.runner import StreamOptions, read_stream
from tests.builders import (
    bronze,
    make_bronze_row,
    make_fetch_rows,
    make_df,
    page,
    make_raw_row,
    record,
    collect_sorted,
)


class StreamingJobHarness:
    """Appends rows to a streaming job's source and restarts the job from its checkpoint after each write."""

    def __init__(self, lake, spec, job):
        self.lake, self.spec, self.job = lake, spec, job
        self.path = str(Path(lake.root).with_name("inbox"))

    def deliver(self, rows):
        make_df(self.lake.spark, self.spec, rows).write.mode("append").parquet(
            self.path
        )
        self.run()

    def run(self):
        stream_df = read_stream(self.lake.spark, self.path, self.spec)
        self.job(
            stream_df, StreamOptions(f"{self.path}-checkpoint"), self.lake
        ).awaitTermination()


def deliver_with_crash(harness, module, rows):
    """Fail the micro-batch after its writes but before the checkpoint commit, then restart the job to replay it."""

    def failing_for_each_batch(stream_df, process_batch, options):
        def process_and_fail(batch_df, tag):
            process_batch(batch_df, tag)
            raise OSError("crash")

        return runner.for_each_batch(stream_df, process_and_fail, options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="OSError: crash"
    ):
        patch.setattr(module, "for_each_batch", failing_for_each_batch)
        harness.deliver(rows)
    harness.run()


def test_out_of_order_pages_are_buffered_and_feeds_merge_in_name_order(lake):
    harness = StreamingJobHarness(lake, FEED_PAGES, pages.ingest_pages)
    harness.deliver(
        make_fetch_rows(
            [
                page(0, [record(Grade="b0")], "b"),
                page(2, [record(Modal_Price="3")], "b"),
            ]
        )
    )
    assert collect_sorted(lake.read(BRONZE), "grade", "modal_price") == [("b0", 1200)]

    deliver_with_crash(
        harness,
        pages,
        make_fetch_rows(
            [page(1, [record()], "b"), page(2, [record()], "b")], first_id=10
        ),
    )
    harness.deliver(
        make_fetch_rows(
            [page(0, [record(Grade="a0", Modal_Price="9")], "a")], first_id=20
        )
    )

    assert collect_sorted(lake.read(BRONZE), "grade", "modal_price", "batch_id") == [
        ("a0", 3, 3)
    ]
    assert collect_sorted(lake.read(AUDIT), "feed_name", "offset_start") == [
        ("a", 0),
        ("b", 0),
        ("b", 1),
        ("b", 2),
    ]
    assert collect_sorted(lake.read(CURSOR), "feed_name", "last_offset") == [
        ("a", 1),
        ("b", 3),
    ]


def test_fetch_counts_accumulate_across_batches_and_replay_is_idempotent(lake):
    harness = StreamingJobHarness(lake, FEED_PAGES, pages.watch_fetch_health)
    harness.deliver(make_fetch_rows([page(0, [record()])]))
    deliver_with_crash(
        harness, pages, make_fetch_rows([page(1, [record()] * 2)], first_id=10)
    )
    assert collect_sorted(
        lake.read(pages.FETCH_HEALTH), "requests", "record_count"
    ) == [(2, 3)]


def test_daily_summary_excludes_superseded_prices(lake):
    harness = StreamingJobHarness(lake, FEED_RECORDS, records.keep_daily_prices)
    harness.deliver(
        [
            make_raw_row(0, Modal_Price="9000"),
            make_raw_row(1, Market="East", Modal_Price="10"),
        ]
    )
    harness.deliver([make_raw_row(4, Modal_Price="20")])
    summary_columns = (
        "price_keys",
        "avg_modal_price",
        "low_modal_price",
        "high_modal_price",
    )
    assert collect_sorted(lake.read(records.DAILY_PRICES), *summary_columns) == [
        (2, 15.0, 10, 20)
    ]


def test_batch_replay_does_not_duplicate_alerts(spark, lake):
    lake.table(BRONZE).append(bronze(spark, [make_bronze_row(0, 100)]))
    harness = StreamingJobHarness(lake, FEED_RECORDS, records.alert_on_revisions)
    prices = ["120", "300", None, "1"]
    corrections = [
        make_raw_row(4 * n, Arrival_Date="1/1/2024", Modal_Price=price)
        for n, price in enumerate(prices)
    ]
    deliver_with_crash(harness, records, corrections[:3])
    harness.deliver(corrections[3:])
    assert collect_sorted(
        lake.read(records.REVISION_ALERTS), "old_price", "new_price"
    ) == [(120, 300)]


def test_late_commodity_name_resolves_rejects_and_date_dimension_has_no_gaps(lake):
    harness = StreamingJobHarness(lake, BRONZE, silver.refresh_star)
    harness.deliver([make_bronze_row(50, 1, commodity=None)])
    assert (lake.read(FACT_REJECTS).count(), read_star(lake).count()) == (1, 0)

    deliver_with_crash(
        harness, silver, [make_bronze_row(0, 2), make_bronze_row(0, 3, batch_id=2)]
    )
    assert collect_sorted(read_star(lake), "commodity_name", "modal_price") == [
        ("Onion", 1),
        ("Onion", 3),
    ]
    assert (lake.read(FACT_REJECTS).count(), lake.read(DIM_DATE).count()) == (0, 51)


def test_out_of_order_page_is_parsed_only_when_feed_cursor_can_advance(
    lake, monkeypatch
):
    original_strict_run = pages.StrictRun
    parsed_pages = []

    def strict_run_spy(ready_pages_df, lakehouse):
        parsed_pages.append(collect_sorted(ready_pages_df, "feed_name", "offset_start"))
        return original_strict_run(ready_pages_df, lakehouse)

    monkeypatch.setattr(pages, "StrictRun", strict_run_spy)
    harness = StreamingJobHarness(lake, FEED_PAGES, pages.ingest_pages)
    harness.deliver(
        make_fetch_rows(
            [page(0, [record()], "a"), page(1, [record(Modal_Price="7")], "b")]
        )
    )
    harness.deliver(make_fetch_rows([page(0, [record()], "b")], first_id=10))
    assert parsed_pages == [[("a", 0)], [("b", 0), ("b", 1)]]
    assert collect_sorted(lake.read(BRONZE), "modal_price") == [(7,)]

"""Test data quality checks on small synthetic inputs, including the violating rows written alongside the counts."""

import json

from pricelake.quality import constraints, landing
from pricelake.schema import BRONZE
from tests.builders import (
    bronze,
    make_bronze_row,
    fetches,
    page,
    raw_records,
    make_raw_row,
    record,
    make_response,
    collect_sorted,
    table,
)


def test_refetches_are_compared_with_first_successful_fetch(spark):
    first, second = record(), record(Market="East")
    fetches_df = fetches(
        spark,
        make_response("cut off"),
        page(0, [first, second]),
        page(0, [record(Modal_Price=1200, Remark="ignored"), second]),
        page(0, [second, first]),
        page(0, [first, second, first]),
        page(0, []),
        page(2, [first]),
    )
    assert collect_sorted(
        landing.detect_refetch_changes(fetches_df),
        "fetch_id",
        "page_fetch_id",
        "changed_records",
        "finding",
    ) == [
        (3, 2, 0, "same"),
        (4, 2, 2, "changed"),
        (5, 2, 0, "grown"),
        (6, 2, 0, "shrunk"),
    ]


def test_missing_offset_ranges_are_bounded_by_cursor_and_total(spark):
    fetches_df = fetches(
        spark, *(page(offset, [record()] * 2, total=20) for offset in (0, 8, 9, 14))
    )
    cursors_df = table(
        spark,
        "feed_name string, last_offset bigint, total_records bigint",
        [("main", 5, 99)],
    )
    missing_df = landing.find_missing_offset_ranges(fetches_df, cursors_df)
    assert collect_sorted(missing_df, "first_offset", "last_offset") == [
        (5, 7),
        (11, 13),
        (16, 19),
    ]


def test_invalid_records_are_written_once_with_all_violated_rules(spark, lake):
    invalid_row = make_raw_row(1, State=None, Min_Price="NR")
    constraints.check_columns(
        raw_records(spark, make_raw_row(0, Min_Price="-1"), invalid_row, invalid_row),
        lake,
    )
    assert collect_sorted(
        lake.read(constraints.RULE_VIOLATIONS),
        "src_offset",
        "min_price",
        "broken_rules",
    ) == [(1, "NR", ["state:not_null", "min_price:valid_type"])]


def test_orphan_rows_are_written_with_violated_foreign_key(spark, lake):
    lake.table(BRONZE).append(bronze(spark, [make_bronze_row(batch_id=7)]))
    constraints.check_foreign_keys(lake)
    ((*violated_key, row_json),) = collect_sorted(lake.read(constraints.ORPHAN_ROWS))
    assert (
        violated_key == ["bronze_prices", "batch_id", 7]
        and json.loads(row_json)["market"] == "Central"
    )

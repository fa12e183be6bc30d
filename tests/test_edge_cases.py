"""Test queries against hand-calculated results for edge cases: ties, nulls and boundary values."""

import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pytest import approx

from pricelake import schema
from pricelake.queries import bronze, models, quality, reports
from tests.builders import (
    START_DATE,
    FIXED_TIMESTAMP,
    make_arrow_table,
    make_bronze_row,
    make_fetch_rows,
    page,
    make_raw_row,
    record,
    collect_sorted,
    make_series_rows,
)
from tests.compare import INPUT_TABLES

JANUARY = 0
FEBRUARY = 31
MARCH = 60
APRIL = 91
NEXT_JANUARY = 366
FIRST_DAY_FIELDS = {"Arrival_Date": "1/1/2024"}
LENIENT_METADATA = {"ingested_at": FIXED_TIMESTAMP + timedelta(1), "source_api": "old"}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given table rows and return the selected columns. Omitted tables are empty."""

    def run_query(query, columns: str, **tables: list[dict]) -> list[tuple]:
        for spec in INPUT_TABLES:
            pq.write_table(
                make_arrow_table(spec, tables.get(spec.name, [])),
                tmp_path / f"{spec.name}.parquet",
            )
        return collect_sorted(query(spark, str(tmp_path)), *columns.split(", "))

    return run_query


def day(day_offset: int) -> date:
    return START_DATE + timedelta(day_offset)


def prices(price_by_day: dict[int, float | None], **overrides) -> list[dict]:
    return [
        make_bronze_row(day_offset, price, **overrides)
        for day_offset, price in price_by_day.items()
    ]


def make_star_tables(rows: list[dict]) -> dict[str, list[dict]]:
    """Build star schema tables from the bronze rows of one commodity, with fact IDs 10, 20 and so on."""
    markets, varieties = (
        sorted({row[name] for row in rows}) for name in ("market", "variety")
    )

    def make_date_row(full_date: date) -> dict:
        date_parts = {
            "year_num": full_date.year,
            "quarter_num": (full_date.month + 2) // 3,
            "is_weekend": full_date.weekday() >= 5,
        }
        return {
            "date_id": int(f"{full_date:%Y%m%d}"),
            "full_date": full_date,
            **date_parts,
        }

    def make_fact_row(row_number: int, row: dict) -> dict:
        keys = {
            "market_sk": markets.index(row["market"]),
            "variety_sk": varieties.index(row["variety"]),
        }
        ids = {
            "arrival_id": 10 * row_number,
            "commodity_sk": 1,
            "source_batch_id": row["batch_id"],
        }
        return row | keys | ids | make_date_row(row["arrival_date"])

    return {
        schema.DIM_COMMODITY.name: [
            {"commodity_sk": 1, "commodity_name": "Onion", "commodity_code": 23}
        ],
        schema.DIM_MARKET.name: [
            make_bronze_row(market_sk=key, market_name=name)
            for key, name in enumerate(markets)
        ],
        schema.DIM_VARIETY.name: [
            {"variety_sk": key, "variety_name": name, "commodity_sk": 1}
            for key, name in enumerate(varieties)
        ],
        schema.DIM_DATE.name: [
            make_date_row(full_date)
            for full_date in {row["arrival_date"] for row in rows}
        ],
        schema.FACT.name: [
            make_fact_row(row_number, row) for row_number, row in enumerate(rows, 1)
        ],
    }


def make_audit_row(
    batch_id: int, offset: int, raw_count: int, ingested_count: int, feed: str = "main"
) -> dict:
    counts = {
        "raw_records": raw_count,
        "duplicate_records": 0,
        "ingested_records": ingested_count,
    }
    return {"batch_id": batch_id, "feed_name": feed, "offset_start": offset, **counts}


def make_cursor_row(
    feed: str, offset: int, total: int | None = None, mode: str = "strict"
) -> dict:
    return {
        "feed_name": feed,
        "ingest_mode": mode,
        "last_offset": offset,
        "total_records": total,
    }


def test_unique_key_check_compares_parsed_values_and_counts_duplicates(run):
    duplicates = [
        make_raw_row(0),
        make_raw_row(0),
        make_raw_row(5, Commodity_Code="023", Grade=None),
    ]
    records = [
        *duplicates,
        make_raw_row(6, Variety="red"),
        make_raw_row(7, Modal_Price="NR"),
    ]
    columns = (
        "row_count, record_count, page_count, grade_count, first_offset, last_offset"
    )
    assert run(quality.unique_key_check, columns, feed_records=records) == [
        (3, 2, 2, 1, 0, 5)
    ]


def test_duplicates_are_reported_within_a_page_only(run):
    records = [
        make_raw_row(0),
        make_raw_row(0),
        make_raw_row(1, Modal_Price="12e2", Grade=None),
    ]
    records += [make_raw_row(2, Max_Price=None), make_raw_row(4)]
    actual = run(
        quality.duplicate_report,
        "src_offset, kept_offset, grade_differs, prices_differ",
        feed_records=records,
    )
    assert actual == [(1, 0, True, False), (2, 0, False, True)]


def test_batch_lineage_reports_first_matching_finding(run):
    batches = [(1, 0, 2, 0), (2, 0, 2, 2), (3, 0, 1, 1), (4, 5, 2, 2), (5, 9, 1, 1)]
    rows = [
        make_bronze_row(day_offset, batch_id=batch_id)
        for day_offset, batch_id in enumerate([3, 3, 4, 5, 6])
    ]
    audit_rows = [make_audit_row(*batch) for batch in batches]
    actual = run(
        quality.batch_lineage,
        "batch_id, finding",
        ingest_audit=audit_rows,
        bronze_prices=rows,
    )
    assert actual == list(
        enumerate(
            ["unbalanced", "replayed", "excess", "overwritten", "intact", "unaudited"],
            1,
        )
    )


def test_cursor_backlog_uses_last_positive_total_and_first_fetch_per_page(run):
    landed_pages = [
        page(4, [record()], total=9),
        page(5, [record()] * 2, total=3),
        page(5, [record()] * 4),
    ]
    tables = {
        "feed_pages": make_fetch_rows(landed_pages),
        "ingest_cursor": [
            make_cursor_row("main", 5),
            make_cursor_row("old", 8, mode="lenient"),
        ],
        "ingest_audit": [
            make_audit_row(1, 9, 1, 1),
            make_audit_row(2, 0, 4, 4),
            make_audit_row(3, 0, 1, 1, "old"),
        ],
    }
    assert run(quality.cursor_backlog, "*", **tables) == [
        ("main", 5, 4, "ahead", 3, 0, 2),
        ("old", 0, 1, "behind", None, None, 0),
    ]


def test_revision_history_drops_consecutive_duplicates_but_keeps_nulls_and_reverts(run):
    price_by_offset = {0: "100", 4: None, 5: "7", 8: None, 12: "100"}
    records = [
        make_raw_row(
            offset,
            **FIRST_DAY_FIELDS,
            Min_Price="100",
            Max_Price="100",
            Modal_Price=price_by_offset[offset],
        )
        for offset in price_by_offset
    ]
    columns = "version_no, modal_price, from_offset, to_offset"
    records.append(make_raw_row(1))
    actual = run(
        quality.price_revision_history,
        columns,
        feed_records=records,
        bronze_prices=[make_bronze_row()],
    )
    assert actual == [(1, 100, None, 4), (2, None, 4, 12), (3, 100, 12, None)]


def test_lenient_rows_join_on_commodity_code_not_name(run):
    lenient_rows = [make_bronze_row(0, None, commodity="Allium"), make_bronze_row(0, 0)]
    lenient_rows += [make_bronze_row(1), make_bronze_row(2, commodity_code=None)]
    tables = {
        "bronze_prices": prices({0: None}),
        "bronze_prices_lenient": [row | LENIENT_METADATA for row in lenient_rows],
    }
    actual = run(
        quality.strict_lenient_diff,
        "arrival_date, finding, lenient_modal_price",
        **tables,
    )
    assert actual == [
        (day(0), "prices_differ", 0),
        (day(1), "not_in_strict", 100),
        (day(2), "no_code", 100),
    ]


def test_monthly_trend_ratio_is_null_when_comparison_month_is_missing(run):
    rows = prices(
        {
            JANUARY: 10,
            JANUARY + 1: 30,
            JANUARY + 2: 0,
            FEBRUARY: 30,
            APRIL: 50,
            NEXT_JANUARY: 10,
        }
    )
    columns = "month_start, avg_modal_price, month_ratio, year_ratio"
    actual = run(reports.monthly_price_trends, columns, bronze_prices=rows)
    assert [row[1:] for row in actual] == [
        (20, None, None),
        (30, 1.5, None),
        (50, None, None),
        (10, None, 0.5),
    ]


def test_price_index_ignores_new_series_and_forward_fills_empty_months(run):
    rows = prices({JANUARY: 10, FEBRUARY: 20, APRIL: 99}) + prices(
        {JANUARY: 1, FEBRUARY: 8}, market="B"
    )
    rows += prices({FEBRUARY: 5000}, market="C")
    actual = run(
        reports.chained_price_index,
        "month_start, matched_series, price_index",
        bronze_prices=rows,
    )
    assert [row[1:] for row in actual] == [
        (0, 100),
        (2, approx(400)),
        (0, approx(400)),
        (0, approx(400)),
    ]


def test_seasonal_profile_aggregates_across_years(run):
    rows = prices({JANUARY: 1, FEBRUARY: 8, NEXT_JANUARY: 1})
    actual = run(
        reports.seasonal_price_profile,
        "month_num, report_share, seasonal_factor",
        bronze_prices=rows,
    )
    assert actual == [approx((1, 2 / 3, 0.5)), approx((2, 1 / 3, 4))]


def test_price_board_month_ratio_requires_thirty_day_lookback(run):
    rows = prices({0: 10, 1: 15, 30: 20, 40: None}) + prices(
        {4: 1, 33: 2}, market="East"
    )
    actual = run(
        reports.latest_price_board,
        "market, age_days, previous_price, month_ratio",
        bronze_prices=rows,
    )
    assert actual == [("Central", 3, 15, 2), ("East", 0, 1, None)]


def test_price_panel_forward_fills_at_most_seven_days(run):
    rows = prices({0: 1, 3: 0, 9: 2})
    actual = run(
        reports.daily_price_panel,
        "price_date, modal_price, fill_kind",
        bronze_prices=rows,
    )
    assert [row[1:] for row in actual] == [
        (1, "observed"),
        *[(1, "carried")] * 7,
        (None, "missing"),
        (2, "observed"),
    ]


def test_rolling_windows_include_six_and_twenty_nine_preceding_days(run):
    rows = prices({0: 10, 6: 20, 7: 40, 29: 50, 30: 70})
    actual = run(
        reports.rolling_price_stats,
        "modal_price, avg_7d, rows_30d, low_30d",
        bronze_prices=rows,
    )
    assert actual == [
        (10, 10, 1, 10),
        (20, 15, 2, 10),
        (40, 30, 3, 10),
        (50, 50, 4, 10),
        (70, 60, 4, 20),
    ]


def test_volatility_excludes_price_changes_spanning_more_than_seven_days(run):
    rows = prices({0: 10, 7: 20, 15: 80, 16: 80, FEBRUARY: 1, FEBRUARY + 1: 2})
    actual = run(
        reports.price_volatility,
        "moves, rises, falls, volatility, largest_move",
        bronze_prices=rows,
    )
    assert actual == [approx((2, 1, 0, math.log(2) / math.sqrt(2), math.log(2)))]


def test_reporting_gap_requires_seven_days_and_null_price_counts_as_report(run):
    rows = prices({0: 1, 7: None, 15: 1}) + prices({22: 1}, market="East")
    actual = run(
        reports.market_reporting_gaps,
        "gap_start, gap_days, ongoing",
        bronze_prices=rows,
    )
    assert actual == [(day(8), 7, False), (day(16), 7, True)]


def test_stale_run_requires_ten_reports_and_skips_invalid_prices(run):
    rows = make_series_rows([5] * 9 + [6] + [5] * 5 + [None, 0] + [5] * 5)
    actual = run(
        reports.stale_price_runs,
        "first_date, last_date, report_count",
        bronze_prices=rows,
    )
    assert actual == [(day(10), day(21), 10)]


def test_outlier_requires_seven_neighbours_and_deviation_above_ten_percent(run):
    rows = []
    for market, day_offset, price in [
        ("At the limit", 15, 110),
        ("Beyond", 15, 89.99),
        ("Too late", 16, 500),
    ]:
        rows += [
            *make_series_rows([100] * 6, market=market),
            make_bronze_row(day_offset, price, market=market),
        ]
    actual = run(
        reports.robust_price_outliers,
        "market, neighbours, local_median, direction",
        bronze_prices=rows,
    )
    assert actual == [("Beyond", 7, 100, "low")]


def test_spread_reports_same_low_and_high_market_on_tied_prices(run):
    rows = prices({0: 5, 1: 2, 2: 9}, market="a") + prices(
        {0: 5, 1: 3, 2: 0}, market="Z"
    )
    actual = run(
        reports.daily_market_spread,
        "spread_ratio, low_market, high_market",
        bronze_prices=rows,
    )
    assert actual == [(1, "Z", "Z"), (1.5, "a", "Z")]


def test_weekly_bars_do_not_split_at_year_boundary(run):
    tables = make_star_tables(prices({364: 5, 366: 9, 370: 3, 371: 4}))
    actual = run(
        reports.weekly_price_bars,
        "week_start, open_price, high_price, close_price, weekend_days",
        **tables,
    )
    assert actual == [(date(2024, 12, 30), 5, 9, 3, 1), (date(2025, 1, 6), 4, 4, 4, 0)]


@pytest.mark.parametrize(
    "query, columns, expected",
    [
        (models.unit_root_screen, "market, observations", [("A", 30), ("B", 30)]),
        (models.national_cointegration, "market, observations", [("A", 30), ("B", 30)]),
        (
            models.market_cointegration,
            "market_a, market_b, shared_days",
            [("A", "B", 30)],
        ),
    ],
)
def test_statistical_tests_require_thirty_observations(run, query, columns, expected):
    rows = []
    for market, count, period in [("A", 30, 7), ("B", 30, 11), ("C", 29, 13)]:
        rows += make_series_rows(
            [100 + day_offset**2 % period for day_offset in range(count)], market=market
        )
    assert run(query, columns, bronze_prices=rows) == expected

"""End-to-end tests from API to report, using eight synthetic records on two pages and hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from pricelake.plans.fact import FACT_REJECTS
from pricelake.plans.silver import read_star, refresh_and_report
from pricelake.schema import (
    AUDIT,
    BRONZE,
    CURSOR,
    DIM_COMMODITY,
    DIM_DATE,
    DIMENSIONS,
    FACT,
    SILVER_RUNS,
    SOURCE_FIELDS,
)
from pricelake.sources.lakehouse import Lakehouse
from tests.builders import fetches, page, collect_sorted

RECORDS = [
    (
        "A",
        "Hill",
        "Central",
        "Onion",
        "Red",
        "Fair",
        "28/12/2024",
        "1000",
        "1400",
        "1200",
        "23",
    ),
    # Same key as the first record after type casting, so it is a duplicate although its grade differs.
    (
        "A",
        "Hill",
        "Central",
        "Onion",
        "Red",
        "Medium",
        " 28/12/2024 ",
        "900",
        "1100",
        "1000",
        "023",
    ),
    (
        "A",
        "Vale",
        "Central",
        "Onion",
        "Other",
        "Fair",
        "29/12/2024",
        "800",
        "1000",
        "900",
        "23",
    ),
    (
        "B",
        "Lake",
        "North",
        "Potato",
        "Other",
        "Fair",
        "30/12/2024",
        "500",
        "700",
        "600",
        "24",
    ),
    # The second page updates the first record; the next row repeats the key and is dropped as a duplicate.
    (
        "A",
        "Hill",
        "Central",
        "Onion Big",
        "Red",
        "Large",
        "28/12/2024",
        "1100",
        None,
        "1300",
        "23",
    ),
    (
        "A",
        "Hill",
        "Central",
        "Onion",
        "Red",
        "Small",
        "28/12/2024",
        "1",
        "3",
        "2",
        "23",
    ),
    (
        "B",
        "Lake",
        "North",
        "Spud",
        "Other",
        "Fair",
        "2/1/2025",
        "550",
        "750",
        "650.005",
        "24",
    ),
    # No record provides a commodity name for this code.
    ("B", "Lake", "North", None, "Local", "Fair", "02/01/2025", "10", "30", "20", "99"),
]


@pytest.fixture(scope="module")
def loaded(spark) -> tuple[Lakehouse, list[tuple]]:
    records = [dict(zip(SOURCE_FIELDS, values)) for values in RECORDS]
    lake = Lakehouse.temporary(spark)
    report_df = refresh_and_report(
        fetches(spark, page(0, records[:4], total=8), page(4, records[4:], total=8)),
        lake,
    )
    return lake, collect_sorted(report_df)


def test_audits_each_page_and_advances_cursor_to_total(loaded):
    lake, _ = loaded
    audit_columns = ("batch_id", "raw_records", "duplicate_records", "ingested_records")
    assert collect_sorted(lake.read(AUDIT), *audit_columns) == [
        (1, 4, 1, 3),
        (2, 4, 1, 3),
    ]
    assert collect_sorted(lake.read(CURSOR), "last_offset", "total_records") == [(8, 8)]


def test_bronze_upsert_preserves_labels_and_updates_prices(loaded):
    lake, _ = loaded
    assert collect_sorted(
        lake.read(BRONZE),
        "arrival_date",
        "commodity",
        "grade",
        "max_price",
        "modal_price",
        "batch_id",
    ) == [
        (date(2024, 12, 28), "Onion", "Fair", None, 1300, 2),
        (date(2024, 12, 29), "Onion", "Fair", 1000, 900, 1),
        (date(2024, 12, 30), "Potato", "Fair", 700, 600, 1),
        (date(2025, 1, 2), None, "Fair", 30, 20, 2),
        (date(2025, 1, 2), "Spud", "Fair", 750, Decimal("650.01"), 2),
    ]


def test_star_schema_loads_all_rows_except_unnamed_commodity(loaded):
    lake, _ = loaded
    assert collect_sorted(lake.read(DIM_COMMODITY)) == [
        (1, "Onion", 23),
        (2, "Potato", 24),
    ]
    assert (
        collect_sorted(lake.read(DIM_DATE), "week_of_year", "is_weekend")
        == [(1, False)] * 4 + [(52, True)] * 2
    )
    assert collect_sorted(
        read_star(lake),
        "date_id",
        "market_sk",
        "commodity_name",
        "variety",
        "source_batch_id",
    ) == [
        (20241228, 1, "Onion", "Red", 2),
        (20241229, 2, "Onion", "Other", 1),
        (20241230, 3, "Potato", "Other", 1),
        (20250102, 3, "Potato", "Other", 2),
    ]
    assert collect_sorted(lake.read(FACT_REJECTS), "commodity_code") == [(99,)]
    run_log = collect_sorted(
        lake.read(SILVER_RUNS),
        "status",
        *(f"rows_{spec.name}" for spec in (*DIMENSIONS, FACT)),
    )
    assert run_log == [("SUCCESS", 2, 3, 3, 6, 4)]


def test_report_averages_prices_by_state_commodity_and_month(loaded):
    _, report_rows = loaded
    assert report_rows == [
        ("A", 23, date(2024, 12, 1), "Onion", 2, 2, 2, 1100.0),
        ("B", 24, date(2024, 12, 1), "Potato", 1, 1, 1, 600.0),
        ("B", 24, date(2025, 1, 1), "Potato", 1, 1, 1, 650.01),
    ]

from datetime import date, timedelta

import pytest
from pricelake.plans.migration import UNMIGRATED_ROWS, migrate_lenient
from pricelake.schema import AUDIT, BRONZE, BRONZE_LENIENT, CURSOR
from tests.builders import (
    FIXED_TIMESTAMP,
    bronze,
    make_bronze_row,
    fetches,
    make_df,
    page,
    record,
    collect_sorted,
)

POTATO = {"Commodity": "Potato", "Commodity_Code": "24"}
TWO_PAGES = (
    page(
        0,
        [
            record(),
            record(Commodity_Code="023", Grade="Medium", Modal_Price="NR"),
            record(**POTATO),
        ],
        total=6,
    ),
    page(
        3,
        [
            record(
                Commodity="Onion Big", Grade="Large", Max_Price=None, Modal_Price="1300"
            ),
            record(Modal_Price="2"),
            record(**POTATO, Arrival_Date="2/1/2025", Modal_Price="650.005"),
        ],
        total=7,
    ),
)


def get_ingest_state(lake) -> list:
    """Return the rows of the strict ingest tables (bronze, audit and cursor), excluding timestamps."""
    return [
        collect_sorted(lake.read(spec).drop("ingested_at", "last_run_at"))
        for spec in (BRONZE, AUDIT, CURSOR)
    ]


def get_table_versions(lake, *specs) -> list[int]:
    return [lake.table(spec).version() for spec in specs]


def test_migration_classifies_every_lenient_row_and_is_idempotent(spark, lake):
    leek_rows = [
        make_bronze_row(9, commodity="Leek", commodity_code=code, batch_id=7)
        for code in (1, 2)
    ]
    lake.table(BRONZE).append(bronze(spark, [make_bronze_row(0, None), *leek_rows]))
    rows = [
        make_bronze_row(0, 1),
        make_bronze_row(1, 2, commodity_code=None),
        make_bronze_row(1, 3, commodity="onion"),
        make_bronze_row(
            1, 4, commodity="Allium", ingested_at=FIXED_TIMESTAMP - timedelta(1)
        ),
        make_bronze_row(1, 5, commodity="Leek", commodity_code=None),
    ]
    ingest_metadata = {"ingested_at": FIXED_TIMESTAMP, "source_api": "old"}
    lake.table(BRONZE_LENIENT).append(
        make_df(spark, BRONZE_LENIENT, [ingest_metadata | row for row in rows])
    )
    outcomes = [
        outcome
        for _, outcome in collect_sorted(
            migrate_lenient(lake), "modal_price", "outcome"
        )
    ]
    assert outcomes == [
        "already_stored",
        "migrated",
        "superseded",
        "superseded",
        "no_code",
    ]

    migrate_lenient(lake)
    assert collect_sorted(
        lake.read(BRONZE).filter("commodity_code = 23"), "modal_price", "batch_id"
    ) == [(None, 1), (2, 8)]
    assert collect_sorted(lake.read(AUDIT), "batch_id", "ingested_records") == [(8, 1)]
    assert collect_sorted(lake.read(UNMIGRATED_ROWS), "modal_price") == [
        (3,),
        (4,),
        (5,),
    ]

from pathlib import Path

import pytest

from pricelake.operators.star import with_commodity_sk
from pricelake.plans.dimensions import load_markets
from pricelake.plans.fact import FACT_REJECTS
from pricelake.plans.run_log import logged_run
from pricelake.plans.silver import (
    build_star,
    catch_up_star,
    load_record_files,
    read_star,
)
from pricelake.plans.star_repair import FACT_BACKUP, repair_star
from pricelake.quality.constraints import check_foreign_keys, check_unique_keys
from pricelake.schema import (
    BRONZE,
    DIM_COMMODITY,
    DIM_MARKET,
    DIM_VARIETY,
    DIMENSIONS,
    FACT,
    FEED_RECORDS,
    SILVER_RUNS,
)
from pricelake.sources.lakehouse import Lakehouse, read_table
from pricelake.sources.record_files import read_record_files, write_record_files
from tests.builders import bronze, make_bronze_row, collect_sorted, table

ROW_COUNT_KEYS = [f"rows_{spec.name}" for spec in (*DIMENSIONS, FACT)]
SURROGATE_KEYS = {
    DIM_COMMODITY: "commodity_sk",
    DIM_MARKET: "market_sk",
    DIM_VARIETY: "variety_sk",
    FACT: "arrival_id",
}


def test_build_star_inserts_then_updates_and_is_idempotent(spark, lake):
    unnamed_row = make_bronze_row(4, commodity_code=99, commodity=None)
    lake.table(BRONZE).replace(
        bronze(
            spark,
            [
                make_bronze_row(0, 1),
                make_bronze_row(1, 2, commodity="Allium"),
                unnamed_row,
            ],
        )
    )
    build_star(lake)
    ids = collect_sorted(lake.read(FACT), "date_id", "arrival_id")
    rejects = collect_sorted(
        lake.read(FACT_REJECTS), "commodity_code", "missing_dimensions"
    )
    assert rejects == [(99, "dim_commodity,dim_variety")]

    newer_batch_row = make_bronze_row(0, None, batch_id=2, commodity="Allium")
    same_batch_row = make_bronze_row(1, 7)
    lake.table(BRONZE).replace(
        bronze(spark, [newer_batch_row, same_batch_row, unnamed_row])
    )
    build_star(lake)
    assert build_star(lake).version is None

    assert collect_sorted(read_star(lake), "commodity_name", "modal_price") == [
        ("Onion", None),
        ("Onion", 2),
    ]
    assert collect_sorted(lake.read(FACT), "date_id", "arrival_id") == ids
    assert collect_sorted(
        lake.read(SILVER_RUNS), "run_id", "status", *ROW_COUNT_KEYS
    ) == [
        (1, "SUCCESS", 1, 1, 1, 5, 2),
        (2, "SUCCESS", 0, 0, 0, 0, 1),
        (3, "SUCCESS", 0, 0, 0, 0, 0),
    ]


def test_surrogate_keys_are_stable_unique_and_increasing(spark, odd_tables):
    lake = Lakehouse.temporary(spark, odd_tables)
    build_star(lake)
    for spec, column in SURROGATE_KEYS.items():
        before = collect_sorted(read_table(spark, odd_tables, spec), column, *spec.key)
        after = collect_sorted(lake.read(spec), column, *spec.key)
        assert after[: len(before)] == before
        assert len({row[0] for row in after}) == len(after) > len(before)


def test_run_status_changes_from_running_to_failed_on_error(lake):
    with pytest.raises(OSError), logged_run(lake) as counts:
        assert collect_sorted(lake.read(SILVER_RUNS), "status", "run_finished_at") == [
            ("RUNNING", None)
        ]
        counts["dim_market"] = 3
        raise OSError("disk full " * 1_000)
    run = lake.read(SILVER_RUNS).first()
    assert (run.status, run.rows_dim_market, run.rows_fact_prices) == (
        "FAILED",
        3,
        None,
    )
    assert run.error_message == "OSError: " + "disk full " * 1_000
    assert run.run_finished_at >= run.run_started_at


def test_initial_load_from_files_satisfies_key_constraints(
    spark, lake, odd_tables, tmp_path
):
    records_df = read_table(spark, odd_tables, FEED_RECORDS)
    records_dir = str(tmp_path / "files")
    write_record_files(records_df, records_dir)
    assert collect_sorted(read_record_files(spark, records_dir)) == collect_sorted(
        records_df
    )

    load_record_files(records_dir, lake)
    assert (
        lake.read(BRONZE).count()
        == lake.read(FACT).count() + lake.read(FACT_REJECTS).count()
    )
    assert check_foreign_keys(lake).filter("orphan_rows > 0").isEmpty()
    assert check_unique_keys(lake).filter("surplus_rows > 0").isEmpty()


def test_duplicate_dimension_member_is_reported_without_join_fanout(spark, lake):
    lake.table(DIM_COMMODITY).append(
        table(spark, DIM_COMMODITY.ddl, [(8, "Onion", 23), (4, "Allium", 23)])
    )
    assert collect_sorted(
        with_commodity_sk(bronze(spark, [make_bronze_row()]), lake.read(DIM_COMMODITY)),
        "commodity_sk",
    ) == [(4,)]
    assert collect_sorted(check_unique_keys(lake).filter("surplus_rows > 0")) == [
        ("dim_commodity", "commodity_code", 2, 1)
    ]


def test_surrogate_key_of_deleted_dimension_member_is_not_reused(spark, lake):
    lake.table(BRONZE).replace(bronze(spark, [make_bronze_row()]))
    build_star(lake)
    lake.table(DIM_MARKET).replace(lake.read(DIM_MARKET).limit(0))
    load_markets(bronze(spark, [make_bronze_row(market="East")]), lake)
    assert (
        collect_sorted(lake.read(DIM_MARKET), "market_sk") == [(2,)]
        and read_star(lake).isEmpty()
    )


def test_incremental_load_reads_only_changed_months_and_retries_rejects(spark, lake):
    bronze_table = lake.table(BRONZE)
    bronze_table.replace(
        bronze(
            spark,
            [
                make_bronze_row(0, 1),
                make_bronze_row(1, 2, commodity_code=99, commodity=None),
            ],
        )
    )
    catch_up_star(lake)

    # Corrupt January's files so that the test fails if they are read again.
    for file in bronze_table.read().inputFiles():
        Path(file.removeprefix("file://")).write_bytes(b"unreadable")
    bronze_table.replace(
        bronze(spark, [make_bronze_row(70, 3, commodity_code=99, commodity="Leek")])
    )
    assert catch_up_star(lake).inserted == 2
    assert catch_up_star(lake).version is None
    assert collect_sorted(read_star(lake), "commodity_name", "modal_price") == [
        ("Leek", 2),
        ("Leek", 3),
        ("Onion", 1),
    ]
    assert collect_sorted(lake.read(SILVER_RUNS), "run_id", "rows_dim_date") == [
        (1, 2),
        (2, 69),
        (3, 0),
    ]


def test_repair_reconciles_with_bronze_regardless_of_batch_order_and_backs_up_changed_rows(
    spark, lake
):
    initial_rows = [
        make_bronze_row(0, 1),
        make_bronze_row(1, 2, batch_id=9),
        make_bronze_row(2, 3),
        make_bronze_row(3, 4, market="Lost"),
    ]
    lake.table(BRONZE).replace(bronze(spark, initial_rows))
    build_star(lake)
    ids_by_price = dict(collect_sorted(lake.read(FACT), "modal_price", "arrival_id"))
    lake.table(DIM_MARKET).replace(
        lake.read(DIM_MARKET).filter("market_name != 'Lost'")
    )
    corrected_rows = [
        initial_rows[0],
        make_bronze_row(1, None),
        make_bronze_row(4, 5),
        make_bronze_row(4, commodity_code=99, commodity=None),
    ]
    lake.table(BRONZE).replace(bronze(spark, corrected_rows))

    changes_df = repair_star(lake)
    assert collect_sorted(
        changes_df, "action", "day(arrival_date)", "old.modal_price", "new.modal_price"
    ) == [
        ("inserted", 5, None, 5),
        ("orphan", None, 4, None),
        ("restored", 2, 2, None),
        ("surplus", 3, 3, None),
    ]
    facts = collect_sorted(lake.read(FACT), "date_id", "modal_price", "arrival_id")
    assert facts[:2] == [
        (20240101, 1, ids_by_price[1]),
        (20240102, None, ids_by_price[2]),
    ]
    assert len(facts) == 3 and facts[2][2] > max(ids_by_price.values())
    assert collect_sorted(lake.read(FACT_BACKUP), "modal_price", "finding") == [
        (2, "restored"),
        (3, "surplus"),
        (4, "orphan"),
    ]
    assert collect_sorted(lake.read(FACT_REJECTS), "commodity_code") == [(99,)]
    assert repair_star(lake).isEmpty() and lake.table(FACT).version() == 2

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from pricelake.plans.bootstrap import bootstrap
from pricelake.schema import BRONZE, DIM_COMMODITY, STORED_TABLES
from pricelake.sources.lakehouse import Lakehouse, SchemaMismatch, read_table
from pricelake.sources.scratch import checkpoint_root, materialize, scratch_scope
from tests.builders import bronze, make_bronze_row, collect_sorted

JANUARY, FEBRUARY = 0, 40


@pytest.fixture
def prices(spark, tmp_path):
    """Return a bronze table seeded with a price of 1 in January and 2 in February."""
    bronze(
        spark, [make_bronze_row(JANUARY, 1), make_bronze_row(FEBRUARY, 2)]
    ).write.parquet(f"{tmp_path}/bronze_prices.parquet")
    return Lakehouse(spark, str(tmp_path / "lake"), seed=str(tmp_path)).table(BRONZE)


def test_only_missing_tables_are_created(lake):
    assert lake.create_missing(BRONZE) == ["bronze_prices"]
    assert lake.create_missing(BRONZE, DIM_COMMODITY) == ["dim_commodity"]
    lake.register_views(BRONZE, prefix="new_")
    assert lake.spark.table("new_bronze_prices").columns == BRONZE.columns


def test_replace_overwrites_only_affected_partitions(spark, prices):
    before_df = prices.read()
    prices.append(bronze(spark, [make_bronze_row(FEBRUARY + 1, 3)]))
    write_result = prices.replace(
        bronze(spark, [make_bronze_row(FEBRUARY, 4)]).withColumn(
            "action", lit("updated")
        )
    )

    assert (write_result.inserted, write_result.updated) == (0, 1)
    assert collect_sorted(
        prices.read_actions(write_result), "modal_price", "action"
    ) == [(1, "kept"), (4, "updated")]
    assert collect_sorted(before_df, "modal_price") == [(1,), (2,)]
    assert [Path(path).name for path in prices.superseded_paths()] == [
        "write=000001.append"
    ]
    assert all(
        "000002.replace" in path for path in prices.read(["202402"]).inputFiles()
    )


def test_day_and_month_partitions_supersede_each_other_and_days_can_be_truncated(
    spark, prices
):
    prices.append(
        bronze(spark, [make_bronze_row(day, 3) for day in (1, 2, FEBRUARY + 1)])
    )
    prices.replace(
        bronze(spark, [make_bronze_row(1, 4), make_bronze_row(3, 5)]),
        only=["202401-01", "202401-02"],
        by_day=True,
    )
    assert collect_sorted(
        prices.read(["202401"]), "day(arrival_date)", "modal_price"
    ) == [(2, 4), (3, 3), (4, 5)]
    assert collect_sorted(prices.read(["202401-03", "202402-10"]), "modal_price") == [
        (2,),
        (3,),
    ]
    prices.replace(bronze(spark, [make_bronze_row(9, 6)]))
    assert collect_sorted(prices.read(), "modal_price") == [(2,), (3,), (6,)]


def test_direct_parquet_read_returns_full_write_history(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "the lake"))
    for price in (1, 2):
        lake.table(BRONZE).replace(bronze(spark, [make_bronze_row(JANUARY, price)]))
    history_df = spark.read.parquet(f"{lake.root}/bronze_prices")
    assert collect_sorted(history_df, "write", "modal_price") == [
        ("000001.replace", 1),
        ("000002.replace", 2),
    ]
    assert collect_sorted(Lakehouse(spark, lake.root).read(BRONZE), "modal_price") == [
        (2,)
    ]


def test_failed_write_leaves_table_unchanged(spark, prices):
    with pytest.raises(SparkRuntimeException, match="state must not be null"):
        prices.replace(
            bronze(
                spark,
                [make_bronze_row(JANUARY, 5), make_bronze_row(FEBRUARY, 5, state=None)],
            ).repartition(2)
        )
    prices.append(bronze(spark, [make_bronze_row(JANUARY + 1, 6)]))
    assert collect_sorted(prices.read(), "modal_price") == [(1,), (2,), (6,)]


def test_uncommitted_write_is_ignored_and_its_version_skipped(spark, lake):
    uncommitted_path = (
        f"{lake.root}/bronze_prices/write=000007.replace/part=202401/rewritten=true"
    )
    bronze(spark, [make_bronze_row(JANUARY, 1)]).write.parquet(uncommitted_path)
    assert (
        lake.table(BRONZE).append(bronze(spark, [make_bronze_row(JANUARY, 2)])).version
        == 8
    )
    assert collect_sorted(lake.read(BRONZE), "modal_price") == [(2,)]


def test_read_raises_on_unexpected_directory_layout(spark, lake):
    bronze(spark, [make_bronze_row()]).write.parquet(
        f"{lake.root}/bronze_prices/000001.replace/part=202401"
    )
    with pytest.raises(ValueError, match="holds 000001.replace"):
        lake.read(BRONZE)


def test_append_rejects_schema_mismatch(spark, prices):
    valid_df = bronze(spark, [make_bronze_row()])
    for invalid_df in (
        valid_df.drop("grade"),
        valid_df.withColumn("modal_price", lit(1.5)),
    ):
        with pytest.raises(SchemaMismatch):
            prices.append(invalid_df)


def test_bootstrap_round_trips_every_table(spark, lake, odd_tables):
    assert bootstrap(lake, odd_tables) == [spec.name for spec in STORED_TABLES]
    assert bootstrap(lake, odd_tables) == []
    for spec in STORED_TABLES:
        assert collect_sorted(lake.read(spec)) == collect_sorted(
            read_table(spark, odd_tables, spec)
        )


def test_failed_bootstrap_can_be_retried(spark, lake, tmp_path, odd_tables):
    bronze(spark, [make_bronze_row(state=None)]).write.parquet(
        f"{tmp_path}/bronze_prices.parquet"
    )
    with pytest.raises(SparkRuntimeException):
        bootstrap(lake, str(tmp_path), [BRONZE])
    assert bootstrap(lake, odd_tables, [BRONZE]) == ["bronze_prices"]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_file = (
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert Path(scratch_file).exists() and scratch_file.startswith(
            checkpoint_root(spark).removeprefix("file:")
        )
    assert not Path(scratch_file).exists() and outer_scope_df.count() == 3


def test_lakehouse_persists_seed_path_and_rejects_different_seed(
    spark, prices, tmp_path
):
    root = str(tmp_path / "lake")
    assert Lakehouse(spark, root).read(BRONZE).count() == 2
    with pytest.raises(ValueError, match="was started from"):
        Lakehouse(spark, root, seed=f"{tmp_path}/other")


def test_lakehouse_with_existing_tables_rejects_seed(spark, lake, odd_tables):
    lake.create_missing(BRONZE)
    with pytest.raises(ValueError, match="in use already"):
        Lakehouse(spark, lake.root, seed=odd_tables)

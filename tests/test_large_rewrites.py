"""Test how writes to a large table handle unchanged rows."""

import pytest

from pricelake.operators import sizing
from pricelake.partitioning import ByValue
from pricelake.schema import BRONZE, TableSpec
from pricelake.sources.lakehouse import Table
from tests.builders import bronze, make_bronze_row, collect_sorted

QUARTER_DAYS = range(91)


def get_last_physical_plan(spark) -> str:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )


def test_replace_copies_unchanged_rows_without_sort_and_preserves_session_config(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(sizing, "estimated_bytes", lambda df: 2**40)
    table = lake.table(
        TableSpec("values", "id bigint not null, value int", ("id",), ByValue("id % 3"))
    )
    table.append(spark.range(90).selectExpr("id", "0 as value"))
    updates_df = spark.range(3).selectExpr("id", "1 as value", "'updated' as action")
    original_conf = spark.conf.getAll
    write_result = table.replace(updates_df, table.read().filter("id >= 3"))
    assert "WriteFiles" in get_last_physical_plan(
        spark
    ) and "Sort" not in get_last_physical_plan(spark)
    assert write_result.updated == 3 and spark.conf.getAll == original_conf
    assert collect_sorted(
        table.read(), "count(*)", "count(distinct id)", "sum(value)"
    ) == [(90, 90, 3)]


@pytest.fixture
def large_table(spark, monkeypatch):
    """Mock a large size estimate for every table and configure Spark to read many files per task."""
    monkeypatch.setattr(sizing, "estimated_bytes", lambda df: 2**40)
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


def make_quarter_prices(spark, corrected_days=()):
    """Build a quarter of daily bronze rows: one price for market `a` and a duplicated null price for market `b`."""
    prices = [
        make_bronze_row(day, 7 if day in corrected_days else 100, market="a")
        for day in QUARTER_DAYS
    ]
    return bronze(
        spark,
        prices
        + 2
        * [make_bronze_row(day, None, market="b", grade=None) for day in QUARTER_DAYS],
    )

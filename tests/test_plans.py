"""Regression tests for the physical plan properties that queries need to scale."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from pricelake.operators.skew import join_summary
from pricelake.queries import feed, models, quality, reports
from pricelake.schema import ARRIVAL_DAY, BRONZE
from pricelake.sources.lakehouse import Lakehouse
from tests.builders import collect_sorted


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    def explain(query) -> str:
        query(spark, sample_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        feed.normalize_strict,
        feed.parse_record_values,
        reports.rolling_price_stats,
        reports.stale_price_runs,
        reports.robust_price_outliers,
    ],
)
def test_plan_has_one_shuffle_and_no_python_udfs(plan_of, query):
    operators = extract_operators(plan_of(query))
    assert operators.count("Exchange") == 1
    assert not [
        operator for operator in operators if re.search("Python|Arrow|Pandas", operator)
    ]


def test_national_cointegration_uses_no_python_udfs(plan_of):
    assert not re.search("Python|Arrow|Pandas", plan_of(models.national_cointegration))


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(reports.monthly_price_trends)
    assert "GreaterThan(modal_price,0.00)" in plan
    assert (
        "ReadSchema: struct<state:string,arrival_date:date,modal_price:decimal(12,2),commodity_code:bigint>"
        in plan
    )


@pytest.mark.parametrize("query", [reports.commodity_stratified_sample])
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


@pytest.mark.parametrize(
    "query", [quality.audit_offset_gaps, quality.price_revision_history]
)
def test_ordered_calculations_avoid_single_partition_and_cross_joins(plan_of, query):
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan_of(query))


def test_join_summary_splits_skewed_key(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, -1, id) as key", "md5(string(id)) as text"
    )
    joined_df = join_summary(df, df.groupBy("key").count(), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    rows_per_partition = Counter(joined_df.toArrow()["task"].to_pylist())
    assert (
        rows_per_partition.total() == 90_000
        and max(rows_per_partition.values()) < 45_000
    )


def test_seed_month_filters_are_pushed_down_as_date_ranges(
    spark, sample_tables, capsys, setting
):
    setting("spark.sql.maxMetadataStringLength", 1_000)
    df = (
        Lakehouse.temporary(spark, sample_tables)
        .table(BRONZE)
        .read(["202312", "202401", "202403"])
    )
    df.explain("formatted")
    assert (
        "GreaterThanOrEqual(arrival_date,2023-12-01),LessThan(arrival_date,2024-02-01)"
        in capsys.readouterr().out
    )
    assert collect_sorted(df.selectExpr(ARRIVAL_DAY.coarse_sql).distinct()) == [
        (202312,),
        (202401,),
        (202403,),
    ]

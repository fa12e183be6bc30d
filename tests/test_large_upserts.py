"""Test upserts of batches too large to sort in a single task."""

from pricelake.operators.merge import MergeRule
from pricelake.partitioning import ByValue
from pricelake.plans.writes import Batch, merge_into
from pricelake.schema import TableSpec
from tests.builders import collect_sorted


def test_large_batch_is_repartitioned_before_sorting(spark, lake, monkeypatch):
    original_collapse = MergeRule.collapse
    deduplicated_dfs = []

    def spy_collapse(rule, *args):
        deduplicated_dfs.append(original_collapse(rule, *args))
        return deduplicated_dfs[-1]

    monkeypatch.setattr(MergeRule, "collapse", spy_collapse)
    table = lake.table(
        TableSpec(
            "values",
            "id long not null, label long, value long",
            ("id",),
            ByValue("id % 2"),
        )
    )
    versions_df = spark.range(6).selectExpr(
        "id % 2 as id", "id as label", "id as value"
    )
    batch = Batch(versions_df, 10_000_000, ["0", "1"])
    merge_into(
        table,
        batch,
        MergeRule(("id",), update=("value",), keep=("label",)),
        versions_df["value"],
    )

    plan = deduplicated_dfs[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan.partition("Exchange")[2]
    assert deduplicated_dfs[0].rdd.getNumPartitions() >= 20
    assert collect_sorted(table.read()) == [(0, 0, 4), (1, 1, 5)]

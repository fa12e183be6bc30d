"""Test that looking up the maximum IDs in use scans a large table at most once."""

import pytest

from pricelake.plans.silver import build_star
from pricelake.schema import AUDIT, BRONZE, DIM_COMMODITY, DIM_MARKET, DIM_VARIETY, FACT
from pricelake.sources.lakehouse import Lakehouse
from tests.builders import make_bronze_row, make_df, collect_sorted


def make_seeded_lakehouse(spark, folder, tables) -> Lakehouse:
    for spec, rows in tables.items():
        make_df(spark, spec, rows).write.parquet(f"{folder}/{spec.name}.parquet")
    return Lakehouse(spark, f"{folder}/lake", str(folder))


def test_build_star_reads_seeded_fact_once_for_max_ids_and_once_for_comparison(
    spark, tmp_path, monkeypatch
):
    orphan_fact = {
        "arrival_id": 9,
        "market_sk": 5,
        "commodity_sk": None,
        "variety_sk": -4,
    }
    unknown_commodity = {
        "commodity_sk": -1,
        "commodity_name": "Unknown",
        "commodity_code": 0,
    }
    lake = make_seeded_lakehouse(
        spark,
        tmp_path,
        {
            BRONZE: [make_bronze_row()],
            FACT: [orphan_fact, orphan_fact],
            DIM_COMMODITY: [unknown_commodity],
        },
    )
    original_read, read_specs = lake.read, []

    def spy_read(spec):
        read_specs.append(spec)
        return original_read(spec)

    monkeypatch.setattr(lake, "read", spy_read)
    build_star(lake)
    loaded_df = original_read(FACT).filter("date_id is not null")
    assert collect_sorted(
        loaded_df, "arrival_id", "market_sk", "commodity_sk", "variety_sk"
    ) == [(10, 6, 0, -3)]
    assert collect_sorted(original_read(DIM_VARIETY), "variety_sk") == [(-3,)]
    assert read_specs.count(FACT) == 2

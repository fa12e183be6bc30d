import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from pricelake.llm.pigeonhole import near_pairs


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Provide a function that returns the physical plans captured from Parquet writes."""
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda: capsys.readouterr().out


def test_shuffles_fingerprints_into_buckets_without_spark_sort(spark, written_plans):
    pairs_df = near_pairs(
        spark.createDataFrame(pa.table({"fingerprint": [0, 3, -1, -2, 2**40 - 1]})), 2
    )
    assert sorted(map(sorted, pairs_df.collect())) == [[-2, -1], [0, 3]]
    plans = written_plans()
    assert "Exchange" in plans and "Sort [" not in plans

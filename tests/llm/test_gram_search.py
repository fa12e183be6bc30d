import pyarrow as pa

from pricelake.llm.gram_search import bucket_members, signatures
from pricelake.sources import scratch
from tests.llm.corpora import generate_text


def test_bucket_members_deletes_temporary_signature_files(spark, tmp_path, monkeypatch):
    lines = [generate_text(15, 1), f"{generate_text(15, 1)}s", generate_text(15, 2)]
    signature_table = pa.concat_tables(
        pa.table({"line": indices, **columns})
        for indices, columns in signatures(lines, 0.8)
    )
    monkeypatch.setattr(scratch, "checkpoint_root", lambda session: str(tmp_path))
    members_df = bucket_members(spark.createDataFrame(signature_table), 0.8, 16)
    assert len(list(tmp_path.iterdir())) == 1
    assert {(row.line, row.other) for row in members_df.collect()} == {
        (0, None),
        (1, 0),
    }


def test_deduplicates_pairs_across_bands(spark):
    lines = [generate_text(15, 1), f"{generate_text(15, 1)}s", generate_text(15, 2)]
    signature_table = pa.concat_tables(
        pa.table({"line": indices, **columns})
        for indices, columns in signatures(lines, 0.8)
    )
    members_df = bucket_members(
        spark.createDataFrame(signature_table), 0.8, 16
    ).orderBy("line")
    assert [(row.line, row.other, row.bucket) for row in members_df.collect()] == [
        (0, None, None),
        (1, 0, None),
    ]


def test_bucket_members_includes_smallest_line_id(spark):
    batches = signatures([generate_text(15, 1)] * 3, 0.8)
    signature_table = pa.concat_tables(
        pa.table({"line": indices, **columns}) for indices, columns in batches
    )
    assert {
        row.line
        for row in bucket_members(
            spark.createDataFrame(signature_table), 0.8, 16
        ).collect()
    } == {0, 1, 2}

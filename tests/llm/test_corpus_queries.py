import zlib
from importlib.resources import files

import duckdb
import pytest

from pricelake.llm import queries
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.quality_verdicts, "quality_counts.sql"),
        (queries.secret_findings, "secret_counts.sql"),
    ],
)
def test_counts_match_reference_sql_on_sample_corpus(
    spark, sample_tables, query, statement
):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_tables}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(
        files("pricelake.llm").joinpath(statement).read_text()
    ).to_arrow_table()
    assert_same_rows(query(spark, sample_tables).toArrow(), expected)


def test_shards_are_balanced_and_preserve_all_documents(spark, sample_tables):
    texts = {
        row.doc_id: (row.text or "").encode()
        for row in queries.read_documents(spark, sample_tables).collect()
    }
    layout = queries.shard_layout(spark, sample_tables).collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in layout) == sorted(
        expected
    )
    slots = [
        sorted(row.slot for row in layout if row.shard == shard)
        for shard in range(queries.NUM_SHARDS)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(texts)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )

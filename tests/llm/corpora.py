"""Small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ré mö".split()
)
_COMMON_WORDS = "the of and to in is that for with".split()

# Intermediate and output column names used by the operators.
_CONFLICTING_COLUMNS = """row doc tag draw count size bucket counts kept broken shard slot fingerprint component component_id node
    copies budget target findings blob spans removed dropped start content first place col""".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate a line of synthetic words with no long repeated passages."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_COMMON_WORDS)
            if i % 3 == 1
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for i in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of ID, text and, optionally, language and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a map column, plus columns whose names need quoting or collide with the operators' internal columns."""
    extra_columns = {
        name: lit("extra")
        for name in (*_CONFLICTING_COLUMNS, "a.b")
        if name not in df.columns
    }
    return df.withColumns(extra_columns).withColumn(
        "attributes", create_map(lit("k"), lit(1))
    )


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("EvalPython", "InPandas", "InArrow"))

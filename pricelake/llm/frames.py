"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, xxhash64

from pricelake.operators.sizing import estimated_bytes
from pricelake.sources.scratch import ScratchFolder, scratch_scope

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALL_TABLE_BYTES = 32 * 2**20
_MAX_ID = 2**63 - 1


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def record(**fields: Column) -> Column:
    """Build a struct column from named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def corpus_order(id_col: str, text_col: str) -> dict[str, Column]:
    """Return `doc` and `tag` key columns that identify and order documents, even with duplicate or null ids.

    Documents are ordered by id (nulls last), then by text hash. Rows that match on both count as one document.
    """
    return {
        "doc": coalesce(col(id_col).cast("long"), lit(_MAX_ID)),
        "tag": xxhash64(null_to_empty(text_col)),
    }


def wrap_rows(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct so that `temp_cols` can be added without name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items())
    )


def unwrap_rows(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by `wrap_rows` and add `result_cols`, replacing any with the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns
            | {name.lower(): value.alias(name) for name, value in result_cols.items()}
        ).values()
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small table that has too few input files to use all cores; return other tables unchanged."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        estimated_bytes(rows) <= _SMALL_TABLE_BYTES
        and len(rows.inputFiles()) < parallelism
    )
    return rows.repartition(parallelism) if needs_repartition else rows


def stored_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to materialize its result in a scratch table and clean up intermediate files.

    Intermediate scratch tables are deleted on return, and shuffle files as soon as the job that reads them finishes.
    """

    @wraps(build)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = ScratchFolder(spark).path
        with scratch_scope(), _shuffle_cleanup(spark):
            result_df = build(rows, *args, **kwargs)
            result_df.write.mode("append").parquet(path)
        return spark.read.schema(result_df.schema).parquet(path)

    return wrapper


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

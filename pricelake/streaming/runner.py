"""Helpers for starting streaming queries and replaying stored tables through them.

These streams do not use watermarks. Corrections can apply to prices of any age, so late data must never be
dropped. All state is therefore stored in partitioned tables rather than in Spark's state store.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from pricelake.schema import TableSpec
from pricelake.sources.lakehouse import Lakehouse
from pricelake.sources.scratch import ScratchFolder, scratch_scope


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location and trigger interval for a streaming query.

    Without an `interval`, such as "1 minute", the query processes all available input and stops.
    """

    checkpoint: str
    interval: str | None = None


StreamJob = Callable[[DataFrame, StreamOptions, Lakehouse], StreamingQuery]


def read_stream(
    spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files under `path` as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(spec.schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and a tag that is stable across replays."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            process_batch(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option("checkpointLocation", options.checkpoint)
    return writer.trigger(**trigger).foreachBatch(run_batch).start()


def replay(
    spec: TableSpec,
    order_by: str,
    job: StreamJob,
    lake: Lakehouse,
    num_batches: int = 3,
) -> None:
    """Replay a table through a streaming job in `num_batches` batches of roughly equal size.

    Batches are ascending ranges of the `order_by` column, so rows with equal values stay together. For each batch,
    the job resumes from its checkpoint, processes the rows as one micro-batch, and stops.
    """
    spark, df = lake.spark, lake.read(spec)
    order_col = col(order_by)
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(percentile_approx(order_col, quantiles, 1_000)).first()[0] or []
    )
    with scratch_scope():
        input_path = ScratchFolder(spark).path
        options = StreamOptions(ScratchFolder(spark).path)
        for lower, upper in pairwise([None, *sorted(set(upper_bounds[:-1])), None]):
            batch_df = df if lower is None else df.filter(order_col > lower)
            batch_df = (
                batch_df if upper is None else batch_df.filter(order_col <= upper)
            )
            batch_df.write.mode("append").parquet(input_path)
            job(read_stream(spark, input_path, spec), options, lake).awaitTermination()

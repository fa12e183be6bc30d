"""Incremental star schema loading from a stream of bronze rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pricelake.plans.fact import FACT_REJECTS
from pricelake.plans.silver import load_increment
from pricelake.schema import DIMENSIONS, FACT
from pricelake.sources.lakehouse import Lakehouse
from pricelake.streaming.runner import StreamOptions, for_each_batch


def refresh_star(
    bronze: DataFrame, options: StreamOptions, lake: Lakehouse
) -> StreamingQuery:
    """Load each micro-batch into the dimensions and then the fact table, comparing only the affected days.

    Rows may arrive in any order. Each step inserts only missing rows, so replays are idempotent.
    """
    lake.create_missing(*DIMENSIONS, FACT, FACT_REJECTS)

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        load_increment(batch_df, lake, counts={})

    return for_each_batch(bronze, process_batch, options)

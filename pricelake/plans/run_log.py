"""Run log for star schema loads."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql.functions import lit

from pricelake.functions.dates import now
from pricelake.operators.numbering import highest
from pricelake.schema import SILVER_RUNS
from pricelake.sources.lakehouse import Lakehouse


@contextmanager
def logged_run(lake: Lakehouse) -> Iterator[dict[str, int]]:
    """Log the block as a run: RUNNING, then either SUCCESS or FAILED with the full error. Errors are re-raised.

    Yields a dictionary in which the caller records the number of rows written to each table. Tables
    without an entry are logged as null.
    """
    table = lake.table(SILVER_RUNS)
    previous_runs_df = table.read()
    run = {"run_id": highest(previous_runs_df, "run_id") + 1, "run_started_at": now()}
    counts: dict[str, int] = {}

    def write_run_state(**state: object) -> None:
        values = run | state | {f"rows_{name}": count for name, count in counts.items()}
        columns = [
            lit(values.get(field.name)).cast(field.dataType).alias(field.name)
            for field in SILVER_RUNS.schema
        ]
        table.replace(
            previous_runs_df.union(
                lake.spark.range(1, numPartitions=1).select(*columns)
            )
        )

    write_run_state(status="RUNNING")
    try:
        yield counts
    except Exception as error:
        write_run_state(
            status="FAILED",
            run_finished_at=now(),
            error_message=f"{type(error).__name__}: {error}",
        )
        raise
    write_run_state(status="SUCCESS", run_finished_at=now())

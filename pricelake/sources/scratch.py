"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, tolerates executor loss, and gives the optimizer accurate size
statistics for choosing join strategies.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pricelake.sources.files import Folder

_scope: ContextVar[list["ScratchFolder"] | None] = ContextVar(
    "scratch_scope", default=None
)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local sessions default to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricelake-"))
    return sc.getCheckpointDir()


class ScratchFolder(Folder):
    """A unique temporary directory, deleted when its `scratch_scope` exits or, if unscoped, on application exit."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{checkpoint_root(spark)}/pricelake-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(self._path)
        scope = _scope.get()
        if scope is None:
            self._fs.deleteOnExit(self._path)
        else:
            scope.append(self)

    def discard(self) -> None:
        """Delete this directory and its contents."""
        self._fs.delete(self._path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so long-running streams do not accumulate them."""
    folders: list[ScratchFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch Parquet table and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    path = ScratchFolder(spark).path
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_observing(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get

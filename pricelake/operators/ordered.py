"""Ordered window calculations for keys that may have too many rows for one task.

A regular window shuffles all rows of a key to one task. These operators split each key into blocks of
consecutive positions, compute within each block, and exchange only one or two rows per block.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, when

BLOCK_SIZE = 2**20


@dataclass(frozen=True)
class KeyOrder:
    """A window partitioned by `key` and ordered by `position`, an integer expression that is unique within a key.

    Uniqueness limits each block to `block_size` rows. `longest` is an optional upper bound on the row count
    per key. If it fits in one block, a regular window is used, which needs fewer shuffles.
    """

    key: Sequence[str]
    position: str
    longest: int | None = None
    block_size: int = BLOCK_SIZE

    def with_previous(self, df: DataFrame, column: str, alias: str) -> DataFrame:
        """Add the previous row's `column` as `alias` (lag). It is null for the first row of each key."""
        if self._fits_one_block:
            return df.withColumn(alias, lag(column).over(self._window()))
        block_window = self._window("_block")
        boundary_window = self._window(expr("if(_opens or _closes, null, _block)"))
        return (
            self._in_blocks(df)
            .withColumns(
                {
                    "_opens": lag("_block").over(block_window).isNull(),
                    "_closes": lead("_block").over(block_window).isNull(),
                    "_inner": lag(column).over(block_window),
                }
            )
            .withColumn(
                alias,
                when(col("_opens"), lag(column).over(boundary_window)).otherwise(
                    col("_inner")
                ),
            )
            .drop("_block", "_opens", "_closes", "_inner")
        )

    def with_next(self, df: DataFrame, column: str, alias: str) -> DataFrame:
        """Add the next row's `column` as `alias` (lead). It is null for the last row of each key."""
        return replace(self, position=f"-({self.position})").with_previous(
            df, column, alias
        )

    def with_running_total(
        self, df: DataFrame, value_expr: str, alias: str
    ) -> DataFrame:
        """Add the cumulative sum of `value_expr` per key, including the current row, as `alias`."""
        total = F.sum(expr(value_expr))
        if self._fits_one_block:
            return df.withColumn(alias, total.over(self._window()))
        block_key = [*self.key, "_block"]
        df = self._in_blocks(df)
        block_totals = df.groupBy(*block_key).agg(total.alias("_total"))
        preceding_total = F.sum("_total").over(
            Window.partitionBy(*self.key).orderBy("_block")
        ) - col("_total")
        return (
            df.withColumn(alias, total.over(self._window("_block")))
            .join(
                block_totals.select(*block_key, preceding_total.alias("_carried")),
                block_key,
            )
            .withColumn(alias, col(alias) + col("_carried"))
            .drop("_block", "_carried")
        )

    @property
    def _fits_one_block(self) -> bool:
        return self.longest is not None and self.longest <= self.block_size

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_block", expr(f"({self.position}) div {self.block_size}"))

    def _window(self, *extra_partition_cols: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.key, *extra_partition_cols).orderBy(
            expr(self.position)
        )

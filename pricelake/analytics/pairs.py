"""Pairs of markets that sell the same variety in the same district.

Each series is first packed into one row, so the join produces one row per pair instead of one per day.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    log,
    pmod,
    size,
    sort_array,
    struct,
    unix_date,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake.analytics.regressions import Fit, PairBatch
from pricelake.operators.skew import join_summary
from pricelake.schema import SERIES
from pricelake.sources.scratch import materialize

NEIGHBOURHOOD_KEY = ("state", "district", "commodity_code", "variety")
PAIR_KEY = (*NEIGHBOURHOOD_KEY, "market_a", "market_b")
TILE_SIZE = 32

_PAIRS_PER_BATCH = 256


def pack_series(df: DataFrame, min_rows: int, **values: Column) -> DataFrame:
    """Collect each series with at least `min_rows` rows into one row of date-ordered arrays: `days` and each value."""
    observation = struct(
        unix_date("arrival_date").alias("days"),
        *(value.alias(name) for name, value in values.items()),
    )
    packed = df.groupBy(*SERIES).agg(
        sort_array(collect_list(observation)).alias("points")
    )
    return packed.where(size("points") >= min_rows).select(
        *SERIES, *(f"points.{name}" for name in ("days", *values))
    )


def market_pairs(
    series: DataFrame, min_overlap: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Self-join packed series within a neighbourhood where date ranges overlap by at least `min_overlap` days.

    Columns get the suffixes `_a` and `_b`, with `market_a` < `market_b`. To limit skew, a large neighbourhood
    is hashed into tiles of about `tile_size` markets. Each pair of tiles is a separate join key, which
    distributes the work across the cluster without dropping any pairs.
    """
    market_counts = series.groupBy(*NEIGHBOURHOOD_KEY).count().where("count > 1")
    tiled = join_summary(series, market_counts, NEIGHBOURHOOD_KEY).withColumn(
        "tiles", ceil(col("count") / tile_size)
    )
    tiled = tiled.withColumn("tile", pmod(xxhash64("market"), "tiles"))
    payload_columns = [name for name in series.columns if name not in NEIGHBOURHOOD_KEY]

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return tiled.selectExpr(
            *NEIGHBOURHOOD_KEY,
            f"tile as tile_{suffix}",
            f"explode(sequence(0, tiles - 1)) as tile_{other_suffix}",
            *(f"{name} as {name}_{suffix}" for name in payload_columns),
        )

    overlap_sql = "least(element_at(days_a, -1), element_at(days_b, -1)) - greatest(days_a[0], days_b[0]) + 1"
    # Force a sort-merge join: a broadcast join would leave all of a tile's pairs in the task that read it.
    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"),
        [*NEIGHBOURHOOD_KEY, "tile_a", "tile_b"],
    )
    return pairs.where(f"market_a < market_b and {overlap_sql} >= {min_overlap}").drop(
        "tile_a", "tile_b"
    )


def log_price_series(prices: DataFrame, min_rows: int) -> DataFrame:
    """Pack each series' log modal prices as `values`, materialized once for both sides of the self-join."""
    return materialize(pack_series(prices, min_rows, values=log("modal_price")))


def fit_pairs(
    pairs: DataFrame,
    fit_fn: Callable[[PairBatch], Fit],
    result_ddl: str,
    min_days: int,
    lags: Sequence[int] = (0,),
    both_ways: bool = False,
) -> DataFrame:
    """Apply `fit_fn` in batches to the date-aligned values of pairs that share at least `min_days` days.

    The fit runs once per lag in `lags`, shifting side a later by that many days, and again with the sides swapped
    if `both_ways` is set. Each valid fit yields the pair key, `lag_days`, `exchanged` and the `result_ddl` columns.
    """
    result_schema = StructType.fromDDL(f"lag_days int, exchanged boolean, {result_ddl}")
    schema = StructType([*pairs.select(*PAIR_KEY).schema, *result_schema])
    arrow_schema = to_arrow_schema(schema)

    def fit_batch(batch: pa.RecordBatch, lag: int) -> Iterator[pa.RecordBatch]:
        row_indices, (a, b, counts) = _align_on_shared_days(batch, lag, min_days)
        if not len(row_indices):
            return
        for swapped in (False, True) if both_ways else (False,):
            with np.errstate(divide="ignore", invalid="ignore"):
                is_valid, values = fit_fn(
                    PairBatch(b, a, counts) if swapped else PairBatch(a, b, counts)
                )
            values = [
                np.full(len(row_indices), lag),
                np.full(len(row_indices), swapped),
                *values,
            ]
            result_arrays = [
                pa.array(column[is_valid], from_pandas=True) for column in values
            ]
            yield pa.record_batch(
                [
                    *batch.select(PAIR_KEY).take(row_indices[is_valid]).columns,
                    *result_arrays,
                ],
                schema=arrow_schema,
            )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAIRS_PER_BATCH):
                for lag in lags:
                    yield from fit_batch(batch.slice(start, _PAIRS_PER_BATCH), lag)

    return pairs.mapInArrow(fit_partition, schema)


def _align_on_shared_days(
    pairs: pa.RecordBatch, lag: int, min_days: int
) -> tuple[np.ndarray, PairBatch]:
    """Return the row indices of pairs sharing at least `min_days` days, and their values on those days."""

    def flatten_side(
        side: str, shift: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        days = pairs[f"days_{side}"]
        pair_ids = np.repeat(np.arange(len(pairs)), days.value_lengths().to_numpy())
        return (
            pair_ids,
            (pair_ids << 32) + days.flatten().to_numpy() + shift,
            pairs[f"values_{side}"].flatten().to_numpy(),
        )

    (pair_ids, keys_a, a), (_, keys_b, b) = flatten_side("a", lag), flatten_side("b", 0)
    indices_b = np.searchsorted(keys_b, keys_a).clip(max=len(keys_b) - 1)
    is_matched = keys_b[indices_b] == keys_a
    counts = np.bincount(pair_ids[is_matched], minlength=len(pairs))
    is_matched &= counts[pair_ids] >= min_days
    row_indices = np.flatnonzero(counts >= min_days)
    aligned = PairBatch(
        *np.zeros((2, len(row_indices), counts.max())), counts[row_indices]
    )
    aligned.a[aligned.filled()], aligned.b[aligned.filled()] = (
        a[is_matched],
        b[indices_b[is_matched]],
    )
    return row_indices, aligned

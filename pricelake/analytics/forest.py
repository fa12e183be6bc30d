"""Isolation forests (Liu, Ting and Zhou, 2008), one per commodity, trained and applied on executors.

A forest is stored as three flat arrays of complete binary trees in level order, so a single NumPy
operation advances one level in every tree. A node that does not split routes all rows to its left child.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, lit, pmod, xxhash64

from pricelake.operators.numbering import number_rows
from pricelake.schema import TableSpec
from pricelake.sources.scratch import materialize

NUM_TREES = 100
SAMPLES_PER_TREE = 256
SHARD_ROWS = 20_000
_ROWS_PER_BATCH = 512

FORESTS = TableSpec(
    "anomaly_forests",
    """commodity_code bigint not null, population bigint not null, tree_rows bigint not null,
    features binary not null, thresholds binary not null, path_lengths binary not null""",
    key=("commodity_code",),
)


def train_forests(
    df: DataFrame,
    features: Sequence[str],
    key: Sequence[str],
    min_rows: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Train one forest per commodity with at least `min_rows` rows, recording its row count as `population`.

    Each tree samples up to SAMPLES_PER_TREE rows from the whole commodity. Rows are numbered in order of a hash
    of `key` and joined to the trees' seeded sample indices, so only sampled rows reach the training task.
    """
    hashed = df.select(
        "commodity_code", *features, xxhash64(lit(seed), *key).alias("lot")
    )
    numbered = number_rows(hashed, ["commodity_code", "lot"], "number")
    sizes = numbered.groupBy("commodity_code").agg(
        count("*").alias("population"), F.min("number").alias("first")
    )

    def sample_row_numbers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, commodity in enumerate(batch.to_pylist()):
                indices = np.unique(
                    _draw_sample_indices(
                        commodity["commodity_code"], commodity["population"], seed
                    )[0]
                )
                row_numbers = pa.array(commodity["first"] + indices)
                yield batch.take(np.full_like(indices, row_index)).append_column(
                    "number", row_numbers
                )

    def train_forest(group: pa.Table) -> pa.Table:
        code, population, offset = (
            group[name][0].as_py() for name in ("commodity_code", "population", "first")
        )
        indices, rng = _draw_sample_indices(code, population, seed)
        group = group.sort_by("number")
        samples = _to_feature_matrix(group, features)[
            np.searchsorted(group["number"].to_numpy(), offset + indices)
        ]
        return pa.Table.from_pylist(
            [
                {
                    "commodity_code": code,
                    "population": population,
                    **_build_forest(samples, rng),
                }
            ]
        )

    sample_keys = sizes.filter(col("population") >= min_rows).mapInArrow(
        sample_row_numbers, f"{sizes.schema.toDDL()}, number bigint"
    )
    sampled = sample_keys.join(numbered.drop("commodity_code", "lot"), "number")
    return sampled.groupBy("commodity_code").applyInArrow(train_forest, FORESTS.ddl)


def with_anomaly_score(
    df: DataFrame,
    forests: DataFrame,
    features: Sequence[str],
    key: Sequence[str],
    shard_rows: int = SHARD_ROWS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add an `anomaly_score` in (0, 1] to each row, or null if a feature or the commodity's forest is missing.

    Forests are not broadcast because their number is unbounded. Each commodity is hash-partitioned by `key`
    into shards of about `shard_rows` rows, and its forest is replicated to every shard. This requires
    counting the rows, unless `sizes` provides the `population` of every commodity in `df`.
    """
    if sizes is None:
        sizes = materialize(
            df.groupBy("commodity_code").agg(count("*").alias("population"))
        )
    shard_counts = sizes.select(
        "commodity_code", ceil(col("population") / shard_rows).alias("shards")
    )
    sharded = df.join(shard_counts, "commodity_code").select(
        *df.columns, pmod(xxhash64(*key), "shards").alias("shard")
    )
    replicas = forests.join(shard_counts, "commodity_code").withColumn(
        "shard", expr("explode(sequence(0, shards - 1))")
    )

    def score_shard(shard: pa.Table, forest: pa.Table) -> pa.Table:
        feature_matrix = _to_feature_matrix(shard, features)
        is_scorable = ~np.isnan(feature_matrix).any(axis=1) & (len(forest) > 0)
        scores = np.zeros(len(shard))
        if is_scorable.any():
            scores[is_scorable] = _compute_anomaly_scores(
                feature_matrix[is_scorable], forest.to_pylist()[0]
            )
        return shard.drop_columns("shard").append_column(
            "anomaly_score", pa.array(scores, mask=~is_scorable)
        )

    schema = df.withColumn("anomaly_score", lit(None).cast("double")).schema
    cogrouped = sharded.groupBy("commodity_code", "shard").cogroup(
        replicas.groupBy("commodity_code", "shard")
    )
    return cogrouped.applyInArrow(score_shard, schema)


def _to_feature_matrix(table: pa.Table, features: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in features]).astype(
        np.float32
    )


def _max_tree_depth(sample_size: int) -> int:
    return max(sample_size - 1, 1).bit_length()


def _average_path_length(sample_size: np.ndarray | int) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of `sample_size` rows."""
    clamped_size = np.maximum(sample_size, 3)
    return np.where(
        sample_size > 2,
        2
        * (
            np.log(clamped_size - 1)
            + np.euler_gamma
            - (clamped_size - 1) / clamped_size
        ),
        sample_size == 2,
    )


def _draw_sample_indices(
    commodity_code: int, population: int, seed: int
) -> tuple[np.ndarray, np.random.Generator]:
    """Return each tree's sampled row indices within a commodity, and the generator for subsequent draws."""
    rng = np.random.default_rng([seed, commodity_code % 2**64])
    sample_size = min(SAMPLES_PER_TREE, population)
    return (
        np.array(
            [
                rng.choice(population, sample_size, replace=False)
                for _ in range(NUM_TREES)
            ]
        ),
        rng,
    )


def _build_forest(tree_samples: np.ndarray, rng: np.random.Generator) -> dict:
    sample_size = tree_samples.shape[1]
    samples = np.concatenate(tree_samples)
    node_ids = np.repeat(np.arange(NUM_TREES), sample_size)
    ancestor_splits = np.zeros(NUM_TREES)
    features, thresholds = [], []
    for level in range(_max_tree_depth(sample_size)):
        shape = (samples.shape[1], NUM_TREES << level)
        low, high = np.full(shape, np.inf, np.float32), np.full(
            shape, -np.inf, np.float32
        )
        for column, values in enumerate(samples.T):
            np.minimum.at(low[column], node_ids, values)
            np.maximum.at(high[column], node_ids, values)
        feature = np.argmax((high > low) * (1 + rng.random(shape)), axis=0)
        low, high = (np.choose(feature, bound) for bound in (low, high))
        can_split = high > low
        threshold = np.full(shape[1], np.inf, np.float32)
        threshold[can_split] = rng.uniform(low[can_split], high[can_split])
        node_ids = 2 * node_ids + (
            samples[np.arange(len(samples)), feature[node_ids]] > threshold[node_ids]
        )
        ancestor_splits = np.repeat(ancestor_splits + can_split, 2)
        features.append(feature)
        thresholds.append(threshold)
    path_lengths = ancestor_splits + _average_path_length(
        np.bincount(node_ids, minlength=len(ancestor_splits))
    )
    return {
        "tree_rows": sample_size,
        "features": np.concatenate(features).astype(np.uint8).tobytes(),
        "thresholds": np.concatenate(thresholds).tobytes(),
        "path_lengths": path_lengths.astype(np.float32).tobytes(),
    }


def _compute_anomaly_scores(feature_matrix: np.ndarray, forest: dict) -> np.ndarray:
    if forest["tree_rows"] == 1:
        return np.full(len(feature_matrix), 0.5)
    features = np.frombuffer(forest["features"], np.uint8)
    thresholds = np.frombuffer(forest["thresholds"], np.float32)
    path_lengths = np.frombuffer(forest["path_lengths"], np.float32)
    mean_path_lengths = []
    for start in range(0, len(feature_matrix), _ROWS_PER_BATCH):
        batch = feature_matrix[start : start + _ROWS_PER_BATCH]
        row_offsets = np.arange(len(batch))[:, None] * batch.shape[1]
        node_ids = np.tile(np.arange(NUM_TREES), (len(batch), 1))
        for _ in range(_max_tree_depth(forest["tree_rows"])):
            node_ids = (
                2 * node_ids
                + NUM_TREES
                + (
                    batch.take(row_offsets + features.take(node_ids))
                    > thresholds.take(node_ids)
                )
            )
        mean_path_lengths.append(
            path_lengths.take(node_ids - len(thresholds)).mean(axis=1, dtype=np.float64)
        )
    return 2 ** (
        -np.concatenate(mean_path_lengths) / _average_path_length(forest["tree_rows"])
    )

"""Tiled comparison of lines that share a bucket but not yet a component, without creating a row per pair.

Each bucket is split into blocks, and each pair of blocks forms a tile of bounded size. A tile's task receives every
line once, verifies all its candidate pairs, and returns only the edges that merge components. A bucket that fits in
one tile shuffles each line once; only larger buckets replicate a line once for every other block.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from pricelake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    split_batches_by_bytes,
    split_spans_by_size,
    rebatch_by_key,
)
from pricelake.llm.edit_distance import are_similar
from pricelake.llm.gram_search import SKETCH_COLUMNS, sketch_distance, earlier_buckets
from pricelake.llm.graph import find_connected_components, link_batch
from pricelake.operators.skew import join_summary
from pricelake.sources.scratch import materialize, materialize_observing

_TILE_KEY = ["bucket", "first_block", "second_block"]
_BYTES_PER_BLOCK = 2**22
_LINES_PER_TASK = 2**16
_PAIRS_PER_BATCH = 2**19
_BYTES_PER_BATCH = 2**23


def links_across_groups(
    members: DataFrame,
    groups: DataFrame,
    texts: DataFrame,
    normalise: Callable[[pa.Array], list[bytes]],
    min_similarity: float,
    bucket_size: int,
) -> DataFrame:
    """Return (`node`, `other`) edges connecting all components that have a similar candidate pair between them.

    `members` assigns each `line` to a `bucket`. Two lines in a bucket are candidates if their `SKETCH_COLUMNS` differ
    in at most `max_differing` positions. `groups` maps each line to its `component`, and `texts` to its `text`.
    """

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(
            split_batches_by_bytes(batches, "text", _BYTES_PER_BATCH), *_TILE_KEY
        ):
            yield from map(
                link_batch, _find_links_in_tiles(batch, normalise, min_similarity)
            )

    with_sizes = groups.join(
        texts.selectExpr("line", "octet_length(text) as bytes"), "line"
    )
    blocks = _in_blocks(members, with_sizes, bucket_size)
    blocks, metrics = materialize_observing(
        blocks, visits=coalesce(F.sum("visits"), lit(0))
    )
    num_partitions = max(
        blocks.sparkSession.sparkContext.defaultParallelism,
        math.ceil(metrics["visits"] / _LINES_PER_TASK),
    )
    lines = blocks.groupBy("line", "component", "max_differing", *SKETCH_COLUMNS).agg(
        collect_list(struct("bucket", "block", "visits")).alias("places"),
        collect_list(when(col("by_grams"), col("bucket"))).alias("buckets"),
    )
    tiles = (
        lines.join(texts.select("line", "text"), "line")
        .select("*", inline("places"))
        .withColumn("visit", expr("explode(sequence(0, visits - 1))"))
        .withColumn("met", expr("if(visit < block, visit, visit + 1)"))
        .withColumn("meets_own", expr("visit = visits - 1 and block < met"))
        .withColumns(
            {
                "first_block": least("block", "met"),
                "second_block": greatest("block", "met"),
            }
        )
        .drop("places", "visits", "visit", "met")
    )
    partitioned = tiles.repartition(num_partitions, *_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "block"
    )
    return partitioned.mapInArrow(find_links, "node long, other long")


def _in_blocks(members: DataFrame, groups: DataFrame, block_size: int) -> DataFrame:
    """Return the members of multi-component buckets with their `block` and how many blocks it pairs with (`visits`).

    Blocks are sized by both line count and bytes. The last blocks of a bucket are reserved for its largest component
    and are not paired with each other. Every other block compares its own lines in its last tile.
    """

    def count_blocks(num_lines: Column, num_bytes: Column) -> Column:
        return ceil(greatest(num_lines / block_size, num_bytes / _BYTES_PER_BLOCK))

    members = materialize(
        members.join(groups.select("line", "component", "bytes"), "line")
    )
    component_sizes = members.groupBy("bucket", "component").agg(
        count("*").alias("lines"), F.sum("bytes").alias("bytes")
    )
    largest = F.max(struct("lines", "component", "bytes"))
    bucket_stats = component_sizes.groupBy("bucket").agg(
        largest["component"].alias("largest"),
        count_blocks(largest["lines"], largest["bytes"]).alias("inside"),
        count_blocks(
            F.sum("lines") - largest["lines"], F.sum("bytes") - largest["bytes"]
        ).alias("outside"),
    )
    return join_summary(
        members, bucket_stats.filter("outside > 0"), ["bucket"]
    ).selectExpr(
        *members.columns,
        "if(component = largest, outside + pmod(xxhash64(line), inside), pmod(xxhash64(line), outside)) as block",
        "if(component = largest, outside, outside + inside - 1) as visits",
    )


def _find_links_in_tiles(
    batch: pa.RecordBatch,
    normalise: Callable[[pa.Array], list[bytes]],
    min_similarity: float,
) -> Iterator[np.ndarray]:
    line_ids = batch["line"].to_numpy()
    component_ids, labels = np.unique(
        batch["component"].to_numpy(), return_inverse=True
    )
    for pairs in _find_candidate_pairs(batch):
        pairs = pairs[labels[pairs[:, 0]] != labels[pairs[:, 1]]]
        if len(pairs):
            rows, endpoints = np.unique(pairs, return_inverse=True)
            normalised = np.array(
                [line.decode() for line in normalise(batch["text"].take(rows))], object
            )
            links = pairs[
                are_similar(
                    normalised[endpoints[:, 0]],
                    normalised[endpoints[:, 1]],
                    min_similarity,
                )
            ]
            roots, in_forest = find_connected_components(
                labels[links], len(component_ids)
            )
            labels = roots[labels]
            yield line_ids[links[in_forest]]


def _find_candidate_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield each tile's row index pairs with close sketches, skipping pairs that also share an earlier bucket."""
    bucket, first_block, second_block, block, max_distance = (
        batch[name].to_numpy() for name in (*_TILE_KEY, "block", "max_differing")
    )
    sketch = [batch[name].to_numpy() for name in SKETCH_COLUMNS]
    earlier = earlier_buckets(batch["buckets"], bucket)
    tile_starts, block_starts = (
        np.repeat(*find_runs(bucket, first_block, second_block, *extra_keys))
        for extra_keys in ([], [block])
    )
    compare_within_block = batch["meets_own"].to_numpy(zero_copy_only=False)
    pair_counts = (
        np.where(compare_within_block, np.arange(len(batch)), block_starts)
        - tile_starts
    )
    for start, stop in split_spans_by_size(
        lengths_to_offsets(pair_counts), _PAIRS_PER_BATCH
    ):
        left = np.repeat(np.arange(start, stop), pair_counts[start:stop])
        right = concat_ranges(tile_starts[start:stop], pair_counts[start:stop])
        keep_mask = sketch_distance(sketch, left, right) <= max_distance[left]
        for band in earlier:
            left, right = left[keep_mask], right[keep_mask]
            keep_mask = band[left] != band[right]
        yield np.column_stack([left[keep_mask], right[keep_mask]])

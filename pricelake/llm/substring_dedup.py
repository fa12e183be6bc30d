"""Exact substring deduplication (Lee et al., 2022), using run-length indexes over shards of the corpus.

An index of the whole corpus would not fit in one task, so texts are split into passages, keyed so that identical
windows are co-located (see `anchors`). A passage whose key occurs once has no duplicates and is never shuffled. The
rest are grouped into small, highly repetitive blocks, and each block is indexed to mark duplicates (see `run_index`).

A hot key is salted across several blocks. Windows left unmarked in those blocks are split again with longer anchors
and compared in the next pass, until no hot keys remain. Hashes are used only for partitioning; matching is on bytes.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    lit,
    make_valid_utf8,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from pricelake.functions.evaluation import let
from pricelake.llm.anchors import MIN_ANCHOR_BYTES, find_passages
from pricelake.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    split_batches_by_bytes,
    split_spans_by_size,
    rebatch_by_key,
)
from pricelake.llm.frames import (
    wrap_rows,
    corpus_order,
    null_to_empty,
    record,
    stored_result,
    unwrap_rows,
)
from pricelake.llm.run_index import MAX_BLOCK_BYTES, bytes_remaining, repeated_windows
from pricelake.sources.scratch import materialize

WINDOW_BYTES = 100
GROUP_BYTES = MAX_BLOCK_BYTES // 2

_CHUNK_KEY = ["doc", "tag", "origin"]
_WINDOWS_PER_CHUNK = 2**19
_HASHED_BYTES_PER_STEP = 2**15
_BLOCK_BYTES = 2**16 - 1
_MIN_GROUP_PASSAGES = 8


def dedup_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    group_bytes: int = GROUP_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every byte of UTF-8 text covered by a `window`-byte substring that also occurs earlier in the corpus.

    Occurrences are ordered by `corpus_order`, then by position. Matches never cross documents, may overlap, and are
    computed on the original input. Adds `removed`, the maximal removed spans as `start` and exclusive `end`;
    `kept_bytes`, the remaining bytes; and `kept_text`, the same as text, with U+FFFD for any partly removed character.

    A null text is treated as empty, and a text shorter than the window is unchanged. Every row is kept, and rows with
    the same id and text get the same result. Empty input produces empty output. Output columns replace input columns
    of the same name. `group_bytes` limits the bytes per key sent to one index and does not affect the result.
    """
    if (
        not MIN_ANCHOR_BYTES
        <= window
        <= min(group_bytes, GROUP_BYTES) // (2 * _MIN_GROUP_PASSAGES)
    ):
        raise ValueError(
            f"the window must have at least {MIN_ANCHOR_BYTES} bytes, and be small beside a group"
        )
    order = corpus_order(id_col, text_col)
    texts = wrap_rows(
        docs, **order, content=null_to_empty(text_col).cast("binary")
    ).drop("row")
    spans = _find_duplicate_spans(
        texts, window, min(group_bytes, GROUP_BYTES) // (2 * window)
    )
    joined = (
        wrap_rows(docs, **order)
        .join(spans, list(order), "left")
        .withColumn("removed", coalesce("removed", array()))
    )
    joined = joined.withColumn(
        "kept", _remove_spans(null_to_empty(col("row")[text_col]), col("removed"))
    )
    deduped = col("kept")
    return unwrap_rows(
        joined,
        removed=col("removed"),
        kept_bytes=deduped.cast("binary"),
        kept_text=make_valid_utf8(deduped),
    )


@stored_result
def _find_duplicate_spans(
    texts: DataFrame, window: int, group_passages: int
) -> DataFrame:
    chunk_starts = sequence(
        lit(0), F.length("content") - window, lit(_WINDOWS_PER_CHUNK)
    )
    chunks = texts.withColumn(
        "origin", explode(when(F.length("content") >= window, chunk_starts))
    ).withColumn(
        "content",
        substring("content", col("origin") + 1, _WINDOWS_PER_CHUNK + window - 1),
    )
    span_dfs = []
    for anchor_bytes in chain([window // 3 // 8 * 8, window * 4 // 5], repeat(window)):
        candidates = _find_candidate_passages(
            chunks, window, max(anchor_bytes, MIN_ANCHOR_BYTES), group_passages
        )
        marked = materialize(
            _mark_duplicate_windows(_attach_passage_content(candidates, chunks), window)
        )
        span_dfs.append(
            marked.filter("content is null").selectExpr(
                "doc", "tag", "origin as start", "end"
            )
        )
        chunks = marked.filter("content is not null").drop("end")
        if chunks.isEmpty():
            break
    spans = sort_array(collect_list(struct("start", "end")))
    return (
        reduce(DataFrame.union, span_dfs)
        .groupBy("doc", "tag")
        .agg(let(spans, _merge_spans).alias("removed"))
    )


@stored_result
def _find_candidate_passages(
    stretches: DataFrame, window: int, anchor_bytes: int, group_passages: int
) -> DataFrame:
    """Return each text chunk's passages whose anchor occurs more than once, with the anchor's number of salt groups."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for sub_batch in split_batches_by_bytes(
                [batch], "content", _HASHED_BYTES_PER_STEP
            ):
                text_idx, start, length, *key = find_passages(
                    *to_bytes_and_offsets(sub_batch["content"]), window, anchor_bytes
                )
                columns = [
                    *sub_batch.select(_CHUNK_KEY).take(text_idx).columns,
                    start.astype(np.int32),
                    length.astype(np.int32),
                ]
                results.append(
                    pa.record_batch(
                        [*columns, *key],
                        [*_CHUNK_KEY, "start", "length", "anchor", "recurs"],
                    )
                )
            yield pa.concat_batches(results)

    schema = "doc long, tag long, origin int, start int, length int, anchor long, recurs boolean"
    passages = materialize(stretches.mapInArrow(extract_passages, schema))
    counts = (
        passages.groupBy("anchor")
        .agg(expr("sum(if(recurs, 2, 1)) as count"))
        .filter("count > 1")
    )
    repeated_anchors = materialize(
        counts.select("anchor", ceil(col("count") / group_passages).alias("groups"))
    )
    candidates = collect_set(struct("start", "length", "anchor", "groups")).alias(
        "wanted"
    )
    return (
        passages.join(repeated_anchors, "anchor").groupBy(*_CHUNK_KEY).agg(candidates)
    )


def _attach_passage_content(candidates: DataFrame, stretches: DataFrame) -> DataFrame:
    def slice_passages(content: Column) -> Column:
        return transform(
            "wanted",
            lambda span: span.withField(
                "content", substring(content, span["start"] + 1, span["length"])
            ),
        )

    joined = stretches.dropDuplicates(_CHUNK_KEY).join(candidates, _CHUNK_KEY)
    return joined.select(
        *_CHUNK_KEY, inline(let(col("content"), slice_passages))
    ).selectExpr(
        "xxhash64(anchor, pmod(xxhash64(doc, tag, origin + start, groups), groups)) as group",
        "groups > 1 as crowded",
        "doc",
        "tag",
        "origin + start as origin",
        "content",
    )


def _mark_duplicate_windows(passages: DataFrame, window: int) -> DataFrame:
    """Return duplicate spans with null content, and unresolved spans of hot keys with content for the next pass."""

    def mark_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "group"):
            bounds = np.append(find_runs(batch["group"].to_numpy())[0], len(batch))
            blocks = split_spans_by_size(
                to_bytes_and_offsets(batch["content"])[1][bounds], _BLOCK_BYTES
            )
            yield pa.concat_batches(
                [
                    _mark_duplicates_in_block(batch[bounds[i] : bounds[j]], window)
                    for i, j in blocks
                ]
            )

    grouped = passages.repartition("group").sortWithinPartitions("group")
    return grouped.mapInArrow(
        mark_partition, "doc long, tag long, origin int, end int, content binary"
    )


def _mark_duplicates_in_block(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    block = block.sort_by([(name, "ascending") for name in _CHUNK_KEY])
    data, offsets = to_bytes_and_offsets(block["content"])
    is_duplicate = repeated_windows(data, offsets, window)
    is_hot_key = np.repeat(
        block["crowded"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    is_unresolved = is_hot_key & ~is_duplicate & (bytes_remaining(offsets) >= window)

    starts, window_counts = find_runs(is_duplicate, is_unresolved)
    output_mask = is_duplicate[starts] | is_unresolved[starts]
    starts = starts[output_mask]
    lengths = window_counts[output_mask] + window - 1
    passage_idx = np.searchsorted(offsets, starts, "right") - 1
    doc_offsets = (
        block["origin"].to_numpy()[passage_idx] + starts - offsets[passage_idx]
    )
    content_lengths = lengths * is_unresolved[starts]
    contents = to_binary_array(
        data[concat_ranges(starts, content_lengths)],
        lengths_to_offsets(content_lengths),
    )
    return pa.record_batch(
        {
            "doc": block["doc"].take(passage_idx),
            "tag": block["tag"].take(passage_idx),
            "origin": doc_offsets.astype(np.int32),
            "end": (doc_offsets + lengths).astype(np.int32),
            "content": pc.if_else(is_unresolved[starts], contents, None),
        }
    )


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or are adjacent. No window is in two spans, so their ends are also sorted."""
    first_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["start"] > get(spans, i - 1)["end"], lit(True)),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: coalesce(get(spans, i + 1)["start"] > span["end"], lit(True)),
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda first, last: record(start=first["start"], end=last["end"]),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_gaps(content: Column) -> Column:
        def extract_gap(i: Column) -> Column:
            start = coalesce(get(spans, i - 1)["end"], lit(0))
            end = coalesce(get(spans, i)["start"], F.length(content))
            return substring(content, start + 1, end - start).cast("string")

        return concat_ws("", transform(sequence(lit(0), size(spans)), extract_gap))

    return let(text.cast("binary"), concat_gaps)

"""Pack documents into training sequences, splitting only those longer than a sequence (Ding et al., 2024).

`tokenize_and_split` produces the pieces, and `pack_pieces` assigns them to sequences using only their lengths.
`pack_documents` runs both steps, and `assemble_sequences` aggregates its output into one row per sequence.
"""

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    flatten,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from pricelake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
)
from pricelake.llm.bins import best_fit_decreasing, improve_packing
from pricelake.llm.frames import wrap_rows, null_to_empty, stored_result, unwrap_rows
from pricelake.llm.tokens import broadcast_tokenizer, encode_texts, load_tokenizer
from pricelake.operators.numbering import number_rows
from pricelake.operators.sizing import repartition_if_small
from pricelake.sources.scratch import materialize, materialize_observing

CAPACITY = 1024
END_ID = 2
PIECES_PER_GROUP = 2**15

_TEXT_BYTES_PER_BATCH = 40 * 2**20


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    eos_token_id: int = END_ID,
    with_ids: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split it into pieces if it exceeds `capacity` tokens.

    The first piece holds the remainder and all later pieces are full. Returns `id_col`, `piece` (zero-based), `start`
    (token offset in the document), `length`, `ids_crc32` (checksum of the token ids as little-endian 32-bit integers)
    and, if `with_ids` is set, `ids`. Null or empty text yields only the EOS token. Rows are processed independently,
    so document ids may be null or duplicated, as in a source mix. Empty input returns an empty DataFrame, and other
    columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_broadcast)
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            ids, offsets = encode_texts(tokenizer, batch["text"])
            ids, doc_lengths = (
                np.insert(ids, offsets[1:], eos_token_id),
                np.diff(offsets) + 1,
            )
            counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), counts)
            piece_idx = concat_ranges(np.zeros_like(counts), counts)
            ends = doc_lengths[doc_idx] - (counts[doc_idx] - 1 - piece_idx) * capacity
            lengths = np.minimum(ends, capacity)
            piece_offsets = lengths_to_offsets(lengths)
            columns = {
                "id": batch["id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids_crc32": [
                    zlib.crc32(piece) for piece in np.split(ids, piece_offsets[1:-1])
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    piece_offsets.astype(np.int32), ids.view(np.int32)
                )
            yield pa.record_batch(columns)

    texts = repartition_if_small(
        docs.select(col(id_col).alias("id"), null_to_empty(text_col).alias("text"))
    )
    schema = (
        f"id {texts.dtypes[0][1]}, piece int, start long, length long, ids_crc32 long"
    )
    return texts.mapInArrow(
        tokenize_batches, schema + (", ids array<int>" if with_ids else "")
    ).withColumnRenamed("id", id_col)


@stored_result
def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    key: Sequence[str] = ("doc_id", "piece", "ids_crc32"),
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a `sequence_id` and a contiguous `offset`, heuristically minimizing the number of sequences.

    Pieces shorter than `capacity` are sorted by length and distributed round-robin into groups of bounded size. Each
    group therefore has the length distribution of the corpus, and packing groups independently costs about one extra
    sequence per group. Each is packed with best-fit decreasing and refined by swaps. Drop `ids` before calling:
    every input column is shuffled twice.

    Every `length` must be between 1 and `capacity`. Ties are broken by `key` for deterministic results, and duplicate
    rows are all packed. Empty input returns an empty DataFrame. Output columns replace input columns of the same name.
    """
    length = col("length")
    materialized, metrics = materialize_observing(
        wrap_rows(pieces, length=length.cast("long"), tie=xxhash64(*key)),
        partial=count_if(length < capacity),
        unfit=count_if(length.isNull() | ~length.between(1, capacity)),
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces do not have a length from 1 to {capacity}"
        )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("number")
        bins = improve_packing(
            best_fit_decreasing(group["length"].to_numpy().tolist(), capacity), capacity
        )
        lengths = np.concatenate(bins)
        bin_sizes = [len(items) for items in bins]
        first_idx = np.repeat(lengths_to_offsets(bin_sizes)[:-1], bin_sizes)
        starts = lengths_to_offsets(lengths)[:-1]
        # The group is sorted by length, so the rank of each packed length is the index of a piece with that length.
        packed = group.take(np.argsort(np.argsort(lengths, kind="stable")))
        row_numbers = packed["number"]
        return pa.table(
            {
                "row": packed["row"],
                "sequence_id": row_numbers.take(first_idx),
                "offset": starts - starts[first_idx],
            }
        )

    numbered = number_rows(materialized, ["length", "tie"], "number")
    full_pieces = numbered.filter(length == capacity).selectExpr(
        "row", "number as sequence_id", "0L as offset"
    )
    num_groups = math.ceil((metrics["partial"] or 1) / pieces_per_group)
    partial_pieces = numbered.filter(length < capacity).withColumn(
        "group", col("number") % num_groups
    )
    packed = (
        partial_pieces.repartition(num_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, full_pieces.schema.toNullable())
    )
    return unwrap_rows(
        packed.union(full_pieces), sequence_id=col("sequence_id"), offset=col("offset")
    )


def pack_documents(
    docs: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id", **tokenize_kwargs
) -> DataFrame:
    """Run `tokenize_and_split` and `pack_pieces`. Token ids are joined back afterwards so they are shuffled once."""
    pieces = tokenize_and_split(
        docs, capacity=capacity, id_col=id_col, **tokenize_kwargs
    )
    pieces = materialize(pieces.withColumn("serial", monotonically_increasing_id()))
    packed = pack_pieces(
        pieces.drop("ids"), capacity, key=(id_col, "piece", "ids_crc32")
    )
    return packed.join(pieces.select("serial", "ids"), "serial").drop("serial")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output by sequence into unpadded `ids` and piece `lengths` for attention masks."""
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    lengths = transform("parts.ids", lambda ids: size(ids))
    return grouped.select(
        "sequence_id", flatten("parts.ids").alias("ids"), lengths.alias("lengths")
    )

"""Near-duplicate detection with SimHash (Charikar, 2002): documents are grouped by fingerprint Hamming distance."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct

from pricelake.llm.arrays import (
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    split_spans_by_size,
)
from pricelake.llm.frames import (
    wrap_rows,
    corpus_order,
    null_to_empty,
    stored_result,
    unwrap_rows,
)
from pricelake.llm.graph import components
from pricelake.llm.vantage_tree import SHARD_SIZE, near_pairs
from pricelake.operators.skew import join_summary
from pricelake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_TEXT_BYTES_PER_BATCH = 2**19
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_BYTE_MAX = 255


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are connected if they differ in at most `max_distance` bits, and the search is exact. Texts without
    words, including nulls, have fingerprint 0 and are matched like any other. Duplicate rows are preserved. A row
    with a null id joins its group but never supplies the `component_id`, which is null only if all ids in the group
    are null. Empty input produces empty output, and other columns are ignored.
    """
    groups = _find_duplicate_groups(
        docs, shingle_words, max_distance, shard_size, id_col, text_col
    )
    return groups.select(col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row from each `simhash_groups` group: the first in `corpus_order`."""
    canonical = _find_duplicate_groups(
        docs, shingle_words, max_distance, shard_size, id_col, text_col
    ).filter("kept")
    order = corpus_order(id_col, text_col)
    return unwrap_rows(
        wrap_rows(docs, **order)
        .dropDuplicates(list(order))
        .join(canonical, list(order), "left_semi")
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a full text. A bit is 1 if it is set in the XXH64 of more than half the shingles.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A shingle is `shingle_words` consecutive
    words, or all of them if there are fewer, joined by spaces. Every occurrence of a shingle is counted.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [np.empty(0, np.int64)]
        for start, stop in split_spans_by_size(
            to_bytes_and_offsets(texts)[1], _TEXT_BYTES_PER_BATCH
        ):
            hashes = [
                _hash_shingles(content, shingle_words)
                for content in texts[start:stop].to_pylist()
            ]
            fingerprints.append(
                compute_majority_bits(
                    np.concatenate(hashes), np.array([len(h) for h in hashes])
                )
            )
        return pa.array(np.concatenate(fingerprints))

    return simhash(null_to_empty(text).cast("binary"))


def compute_majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the strict bitwise majority of each consecutive group of unsigned hashes, with group sizes `counts`.

    Each addition updates eight one-byte counters at once, so hashes are summed in chunks of 255 to avoid overflow.
    """
    fingerprints = np.zeros((len(counts), 8), np.uint8)
    num_chunks = -(-counts // _BYTE_MAX)
    non_empty = counts > 0
    chunk_starts = np.repeat(
        lengths_to_offsets(counts)[:-1], num_chunks
    ) + _BYTE_MAX * concat_ranges(np.zeros_like(num_chunks), num_chunks)
    first_chunks = lengths_to_offsets(num_chunks)[:-1][non_empty]
    for bit in range(8):
        chunk_sums = np.add.reduceat(
            (hashes >> bit) & _LOW_BIT_OF_EACH_BYTE, chunk_starts
        )
        bit_counts = np.add.reduceat(
            chunk_sums.view(np.uint8).reshape(-1, 8), first_chunks, dtype=np.int64
        )
        fingerprints[non_empty] |= (2 * bit_counts > counts[non_empty, None]).view(
            np.uint8
        ) << bit
    return fingerprints.view(np.int64).ravel()


def _hash_shingles(content: bytes, shingle_words: int) -> np.ndarray:
    words = content.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )


@stored_result
def _find_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    shard_size: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    order = corpus_order(id_col, text_col)
    columns = {
        "id": col(id_col),
        **order,
        "fingerprint": fingerprint(text_col, shingle_words),
    }
    fingerprints = materialize(wrap_rows(docs, **columns).drop("row"))
    component_labels = components(
        near_pairs(fingerprints, max_distance, spanning=True, shard_size=shard_size)
    )
    labelled = fingerprints.join(
        component_labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "fingerprint"))
    sort_key = struct(*order)
    canonical = labelled.groupBy("component").agg(
        F.min("id").alias("component_id"), F.min(sort_key).alias("first")
    )
    return join_summary(labelled, canonical, ["component"]).select(
        *columns, "component_id", (sort_key == col("first")).alias("kept")
    )

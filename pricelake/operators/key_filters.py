"""Cheap prefilters on key hashes, so that only candidate rows are shuffled in full.

Hash collisions can cause false positives but never false negatives, so downstream exact matching stays correct.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from pricelake.operators import sizing
from pricelake.sources.scratch import materialize

_WORDS_PER_BLOCK = 16
_KEYS_PER_BLOCK = 80
# Cap the Bloom filter at 32 MiB. Beyond about 20 million keys, only the false positive rate grows.
_MAX_BLOCKS = 2**18


def possible_matches(
    stored: DataFrame, incoming: DataFrame, row_count: int, key_cols: Sequence[str]
) -> DataFrame:
    """Prefilter `stored` for a lookup, keeping the rows whose key may appear in `incoming`.

    Uses a broadcast semi join on the incoming key hashes. Returns `stored` unfiltered if the incoming `row_count`
    is too large to broadcast, or if `stored` is too small to benefit.
    """
    if sizing.estimated_bytes(stored) < sizing.NEGLIGIBLE_BYTES:
        return stored
    if not sizing.can_broadcast_keys(stored.sparkSession, row_count):
        return stored
    hashes = broadcast(incoming.select(xxhash64(*key_cols).alias("key_hash")))
    return stored.join(hashes, xxhash64(*key_cols) == col("key_hash"), "left_semi")


def prefilter_matches(
    stored: DataFrame, incoming: DataFrame, row_count: int, key_cols: Sequence[str]
) -> DataFrame:
    """Like `possible_matches`, but fall back to a Bloom filter when there are too many hashes to broadcast."""
    can_broadcast = sizing.can_broadcast_keys(stored.sparkSession, row_count)
    if can_broadcast or sizing.estimated_bytes(stored) < sizing.NEGLIGIBLE_BYTES:
        return possible_matches(stored, incoming, row_count, key_cols)
    return bloom_split(
        stored, xxhash64(*key_cols), incoming.select(xxhash64(*key_cols)), row_count
    )[0]


def bloom_split(
    df: DataFrame, row_hash: Column, hashes: DataFrame, count: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df`, without shuffling it, into possible matches and definite non-matches for at most `count` hashes.

    Each hash sets three bits in one word of a size-capped Bloom filter, and only the filter is broadcast.
    If broadcasting is disabled, all rows are possible matches and the second element is None.
    """
    if not sizing.can_broadcast_keys(df.sparkSession, 1):
        return df, None
    num_blocks = min(count // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)

    def locate_bits(value: Column) -> tuple[Column, Column, Column]:
        one = lit(1).cast("long")
        bits = (
            call_function("shiftleft", one, shiftright(value, shift).bitwiseAND(63))
            for shift in (0, 6, 12)
        )
        word_index = shiftright(value, 18).bitwiseAND(_WORDS_PER_BLOCK - 1).cast("int")
        return (
            shiftrightunsigned(value, 24) % num_blocks,
            word_index,
            reduce(Column.bitwiseOR, bits),
        )

    words_sql = ", ".join(
        f"bit_or(if(word = {word_index}, bits, 0L))"
        for word_index in range(_WORDS_PER_BLOCK)
    )
    bit_positions = hashes.select(*locate_bits(hashes[0])).toDF(
        "_block", "word", "bits"
    )
    bloom_filter = materialize(
        bit_positions.groupBy("_block").agg(expr(f"array({words_sql}) as _words"))
    )
    block_index, word_index, bitmask = locate_bits(row_hash)
    probed = df.join(broadcast(bloom_filter), block_index == col("_block"), "left")
    may_match = get("_words", word_index).bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(may_match).drop(*bloom_filter.columns), probed.filter(
        ~may_match
    ).drop(*bloom_filter.columns)


def find_duplicate_candidates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key may be duplicated. `df` is scanned twice, so it must be cheap to read."""
    hash_counts = df.groupBy(xxhash64(*key_cols).alias("key_hash")).count()
    duplicate_hashes = materialize(hash_counts.filter("count > 1").select("key_hash"))
    return df.join(
        duplicate_hashes, xxhash64(*key_cols) == col("key_hash"), "left_semi"
    )

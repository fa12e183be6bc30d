"""Candidate search for lines with many shared character n-grams, using MinHash LSH banding (Broder, 1997).

An edit changes only the few n-grams that overlap it, however short the line or its words are. Two lines are candidates
if they match on a whole signature band and on enough other MinHash values, and have similar lengths. Short lines use
short n-grams and several signatures, since each edit matters more; long lines use n-grams too long to match by chance.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    is_run_start,
    find_runs,
    split_batches_by_bytes,
    split_spans_by_size,
)
from pricelake.llm.frames import stored_result
from pricelake.sources.scratch import materialize

SKETCH_COLUMNS = ["low0", "low1", "high0", "high1"]
# A sketch keeps two bits of each MinHash value. This is the expected distance at a Jaccard similarity of 1/3.
MAX_SKETCH_DISTANCE = 64

# (maximum line length, n-gram size, number of independent signatures)
_SCALES = [(16, 2, 3), (48, 3, 3), (160, 4, 1), (2000, 5, 1), (math.inf, 7, 1)]
_NUM_MINHASHES = 128
_NUM_BANDS = 32
_MEMBERS_PER_PART = 2**18
_MEMBERS_PER_TASK = 2**20
_MAX_PASSES = 8
_SIGNATURES_PER_PASS = 2**18
_GRAMS_PER_BATCH = 2**16
_HEAD_BYTES_PER_BATCH = 2**22
_ROUNDING_TOLERANCE = 1e-6
# A bucket member is a key, a line ID and a sketch, in 64-bit words. The key packs the bucket above the line length.
_MEMBER_WORDS = 2 + len(SKETCH_COLUMNS)
_LENGTH_BITS = 22
# Lengths are capped at this value, so the length filter never rejects a pair of longer lines.
_MAX_LENGTH = 2**_LENGTH_BITS - 1
_BAND_COLUMNS = [f"bands{i}" for i in range(_MAX_PASSES)]
_BANDS_PER_COLUMN = _NUM_BANDS // _MAX_PASSES

BUNDLE_SCHEMA = ", ".join(
    ["signatures long", *(f"{name} binary" for name in ("heads", *_BAND_COLUMNS))]
)


def signatures(
    lines: list[str], min_similarity: float
) -> Iterator[tuple[np.ndarray, dict[str, pa.Array]]]:
    """Yield the line indices and signature columns for each MinHash family.

    The columns are `family`, `bands`, `length` and `SKETCH_COLUMNS`. A line gets signatures at its own scale and at
    the scale of every longer line it could be similar to. Empty lines are skipped.
    """
    lengths = np.fromiter(map(len, lines), np.int32, len(lines))
    first_family = prev_max_length = 0
    for max_length, ngram_size, num_families in _SCALES:
        indices = np.flatnonzero(
            (lengths > prev_max_length * min_similarity) & (lengths <= max_length)
        )
        if len(indices):
            hashes = _gram_hashes([lines[i] for i in indices], ngram_size)
            offsets = lengths_to_offsets(lengths[indices] + ngram_size - 1)
            for family in range(first_family, first_family + num_families):
                yield indices, _build_signatures(
                    hashes, offsets, lengths[indices], family
                )
        first_family = first_family + num_families
        prev_max_length = max_length


def bundle_signatures(signed: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Pack batches of `signatures` output, each with a `line` column, into a single `BUNDLE_SCHEMA` row.

    Spark then only has to move a few byte strings. `heads` holds the bucket members without their band. Bands are
    split across several columns so that each pass reads only the ones it needs.
    """
    heads = [np.empty((0, _MEMBER_WORDS), np.int64)]
    bands = [np.empty(0, np.int32)]
    for batch in signed:
        buckets = batch["family"].to_numpy().astype(np.int64) * _NUM_BANDS << 32
        keys = buckets << _LENGTH_BITS | np.minimum(
            batch["length"].to_numpy(), _MAX_LENGTH
        )
        heads.append(
            np.column_stack(
                [keys, *(batch[name].to_numpy() for name in ("line", *SKETCH_COLUMNS))]
            )
        )
        bands.append(batch["bands"].flatten().to_numpy())
    band_columns = np.hsplit(
        np.concatenate(bands).reshape(-1, _NUM_BANDS), len(_BAND_COLUMNS)
    )
    return pa.record_batch(
        {
            "signatures": [sum(map(len, signed))],
            "heads": [np.concatenate(heads).tobytes()],
            **{
                name: [values.tobytes()]
                for name, values in zip(_BAND_COLUMNS, band_columns)
            },
        }
    )


@stored_result
def bucket_members(
    signed: DataFrame, min_similarity: float, bucket_size: int
) -> DataFrame:
    """Return each `line` that may have a candidate in an LSH bucket, with a lower-ID candidate as `other` if found.

    `signed` is either a materialized table of `bundle_signatures` rows or has one row per signature. The result has
    at most one row per member, rather than per pair. Only lines in pairs that are not listed explicitly carry their
    `bucket` and `SKETCH_COLUMNS`, for later comparison within the bucket. Bands are processed in passes, so only some
    are on disk at a time. Buckets are hash-partitioned, and each partition's members are shuffled as packed binary
    values, since most of them are alone in their bucket.
    """

    def prune_partition(partition: pa.Table) -> pa.Table:
        members = np.concatenate(
            [to_bytes_and_offsets(chunk)[0] for chunk in partition["members"].chunks]
        )
        return _prune_bucket_members(
            members.view(np.int64).reshape(-1, _MEMBER_WORDS),
            min_similarity,
            bucket_size,
        )

    if "heads" not in signed.columns:
        signed = materialize(
            signed.mapInArrow(
                lambda batches: (bundle_signatures([batch]) for batch in batches),
                BUNDLE_SCHEMA,
            )
        )
    num_signatures = signed.agg(F.sum("signatures")).first()[0] or 0
    num_passes = min(num_signatures // _SIGNATURES_PER_PASS + 1, _MAX_PASSES)
    pass_results = []
    parallelism = signed.sparkSession.sparkContext.defaultParallelism
    schema = ", ".join(
        f"{name} long" for name in ("line", "other", "bucket", *SKETCH_COLUMNS)
    )
    for pass_index in range(num_passes):
        band_columns = _BAND_COLUMNS[pass_index::num_passes]
        num_members = num_signatures * len(band_columns) * _BANDS_PER_COLUMN
        bundles = signed.select("heads", *band_columns).coalesce(
            max(parallelism, num_members // _MEMBERS_PER_TASK)
        )
        pack_members = partial(
            _pack_band_members, parts=max(parallelism, num_members // _MEMBERS_PER_PART)
        )
        packed = bundles.mapInArrow(pack_members, "part long, members binary")
        pass_results.append(
            materialize(packed.groupBy("part").applyInArrow(prune_partition, schema))
        )
    members = reduce(DataFrame.union, pass_results)
    pairs = members.filter("other is not null").select("line", "other").distinct()
    resolved = pairs.selectExpr("stack(2, line, other, other, null) as (line, other)")
    return members.filter("bucket is not null").unionByName(
        resolved, allowMissingColumns=True
    )


def _pack_band_members(
    batches: Iterator[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    """Expand bundles into members for the bands present, packed by partition. A bucket is (family, band, value)."""
    for batch in split_batches_by_bytes(batches, "heads", _HEAD_BYTES_PER_BATCH):
        heads, *band_columns = (
            to_bytes_and_offsets(column)[0] for column in batch.columns
        )
        heads = heads.view(np.int64).reshape(-1, _MEMBER_WORDS)
        band_values = np.hstack(
            [
                column.view(np.uint32).reshape(-1, _BANDS_PER_COLUMN)
                for column in band_columns
            ]
        )
        band_ids = np.flatnonzero(
            np.repeat(np.isin(_BAND_COLUMNS, batch.column_names), _BANDS_PER_COLUMN)
        )
        keys = (heads[:, :1] | (band_ids << 32 | band_values) << _LENGTH_BITS).ravel()
        partition_ids = ((keys >> _LENGTH_BITS) % parts).astype(
            np.min_scalar_type(parts)
        )
        order = np.argsort(partition_ids, kind="stable")
        members = heads.take(order // len(band_ids), axis=0)
        members[:, 0] = keys[order]
        starts, sizes = find_runs(partition_ids[order])
        packed = to_binary_array(
            members.ravel().view(np.uint8),
            lengths_to_offsets(sizes) * _MEMBER_WORDS * members.itemsize,
        )
        yield pa.record_batch(
            {"part": partition_ids[order[starts]].astype(np.int64), "members": packed}
        )


def sketch_distance(
    sketch: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the two-bit values in `SKETCH_COLUMNS` that differ for each pair of row indices."""
    return sum(
        np.bitwise_count(
            ((low[left] ^ low[right]) | (high[left] ^ high[right])).view(np.uint64)
        )
        for low, high in zip(sketch[:2], sketch[2:])
    )


def earlier_buckets(buckets: pa.ListArray, current: np.ndarray) -> np.ndarray:
    """Return a band-by-row matrix of each row's buckets before `current`, padded with a value unique to the row."""
    flat = buckets.flatten().to_numpy()
    rows = np.repeat(np.arange(len(current)), buckets.value_lengths().to_numpy())
    is_earlier = flat < current[rows]
    matrix = np.tile(~np.arange(len(current)), (_NUM_BANDS, 1))
    matrix[(flat[is_earlier] >> 32) % _NUM_BANDS, rows[is_earlier]] = flat[is_earlier]
    return matrix


def _gram_hashes(lines: list[str], ngram_size: int) -> np.ndarray:
    """Return the lines' concatenated n-gram hashes. Lines are padded so every character is in equally many n-grams."""
    code_points = np.frombuffer(
        ("\n" * (ngram_size - 1)).join(["", *lines, ""]).encode("utf-32-le"), np.uint32
    )
    hashes = np.zeros(len(code_points) - ngram_size + 1, np.uint32)
    for start in range(0, len(hashes), _GRAMS_PER_BATCH):
        chunk = hashes[start : start + _GRAMS_PER_BATCH]
        for offset in range(start, start + ngram_size):
            chunk += code_points[offset : offset + len(chunk)]
            chunk *= np.uint32(0x9E3779B1)
        chunk[:] = _fmix32(chunk)
    return hashes


def _fmix32(values: np.ndarray) -> np.ndarray:
    """Apply the 32-bit MurmurHash3 finalizer."""
    values = (values ^ (values >> 16)) * np.uint32(0x85EBCA6B)
    values = (values ^ (values >> 13)) * np.uint32(0xC2B2AE35)
    return values ^ (values >> 16)


def _compute_minhashes(
    hashes: np.ndarray, offsets: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return the minimum of hash * multiplier for each line and multiplier, in chunks that fit the CPU cache."""
    minhashes = np.empty((len(multipliers), len(offsets) - 1), np.uint32)
    for start, stop in split_spans_by_size(offsets, _GRAMS_PER_BATCH):
        chunk = hashes[offsets[start] : offsets[stop]]
        starts = offsets[start:stop] - offsets[start]
        products = np.empty_like(chunk)
        for multiplier, row in zip(multipliers, minhashes[:, start:stop]):
            np.minimum.reduceat(
                np.multiply(chunk, multiplier, out=products), starts, out=row
            )
    return np.ascontiguousarray(minhashes.T)


def _build_signatures(
    hashes: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, family: int
) -> dict[str, pa.Array]:
    """Build the signature columns for one MinHash family.

    A band takes one byte from each of four MinHash values; the sketch takes two further bits from every value.
    """
    multipliers = _fmix32(
        np.arange(_NUM_MINHASHES, dtype=np.uint32)
        + np.uint32(family * _NUM_MINHASHES + 1)
    ) | np.uint32(1)
    minhashes = _fmix32(_compute_minhashes(hashes, offsets, multipliers))
    bands = minhashes.astype(np.uint8).view(np.int32).ravel()
    sketch = np.hstack(
        [
            np.packbits((minhashes & bit) != 0, axis=1).view(np.int64)
            for bit in (1 << 8, 1 << 9)
        ]
    )
    return {
        "family": pa.array(np.full(len(lengths), family, np.int32)),
        "bands": pa.ListArray.from_arrays(
            np.arange(len(lengths) + 1, dtype=np.int32) * _NUM_BANDS, bands
        ),
        "length": pa.array(lengths),
        **dict(zip(SKETCH_COLUMNS, map(pa.array, sketch.T))),
    }


def _argsort_by_bucket(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of the keys by bucket, with a fast path when the indices fit in the length bits."""
    if len(keys) > _MAX_LENGTH:
        return np.argsort(keys >> _LENGTH_BITS, kind="stable")
    return np.sort(keys & ~_MAX_LENGTH | np.arange(len(keys))) & _MAX_LENGTH


def _prune_bucket_members(
    members: np.ndarray, min_similarity: float, bucket_size: int
) -> pa.Table:
    """Drop members that were compared with their entire bucket and have no candidate. Expects complete buckets.

    Oversized buckets only compare adjacent members, so they keep every row. A member is resolved if all its pairs are
    listed as (`line`, `other`): its bucket and sketch are null, and it has a row only if it lists an `other` itself.
    """
    keys = np.ascontiguousarray(members[:, 0])
    order = _argsort_by_bucket(keys)
    is_bucket_start = is_run_start(keys[order] >> _LENGTH_BITS)
    order = order[~(is_bucket_start & np.roll(is_bucket_start, -1))]
    order = order[np.argsort(members[order, 1])]
    order = order[_argsort_by_bucket(keys[order])]
    keys, line_ids, *sketch = np.ascontiguousarray(members.take(order, axis=0).T)
    buckets = keys >> _LENGTH_BITS
    lengths = keys & _MAX_LENGTH
    starts, sizes = find_runs(buckets)
    unresolved = np.repeat(sizes > bucket_size, sizes)
    max_lag = np.minimum(
        np.arange(len(line_ids)) - np.repeat(starts, sizes),
        np.where(unresolved, 1, bucket_size),
    )
    match_indices = np.full(len(line_ids), -1)
    active = np.arange(len(line_ids))
    for lag in range(1, max_lag.max(initial=0) + 1):
        active = active[max_lag[active] >= lag]
        left_len = lengths[active]
        right_len = lengths[active - lag]
        eligible = active[
            np.minimum(left_len, right_len) + _ROUNDING_TOLERANCE
            >= min_similarity * np.maximum(left_len, right_len)
        ]
        matched = eligible[
            sketch_distance(sketch, eligible, eligible - lag) <= MAX_SKETCH_DISTANCE
        ]
        already_matched = matched[match_indices[matched] >= 0]
        unresolved[already_matched] = unresolved[match_indices[already_matched]] = True
        match_indices[matched] = matched - lag
    keep_mask = unresolved | (match_indices >= 0)
    other_ids = pa.array(
        line_ids[match_indices[keep_mask]], mask=match_indices[keep_mask] < 0
    )
    bucket_columns = (
        pa.array(values[keep_mask], mask=~unresolved[keep_mask])
        for values in (buckets, *sketch)
    )
    return pa.table(
        [line_ids[keep_mask], other_ids, *bucket_columns],
        ["line", "other", "bucket", *SKETCH_COLUMNS],
    )

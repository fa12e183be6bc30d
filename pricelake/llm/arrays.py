"""NumPy helpers for vectorized processing of Arrow text batches."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

_WORD_BYTES = 8
_WORDS_PER_COMPARISON = 2**16


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the n + 1 offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_bytes_and_offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs in which all columns are constant."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def split_spans_by_size(
    offsets: np.ndarray, max_size: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) spans of items totaling at most `max_size`. An oversized item gets its own span."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield start, stop
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that a text column holds at most `max_bytes` per batch, counting one extra byte per row."""
    for batch in batches:
        _, offsets = to_bytes_and_offsets(batch[column])
        for start, stop in split_spans_by_size(
            offsets + np.arange(len(offsets)), max_bytes
        ):
            yield batch.slice(start, stop - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that all but the last have at least `min_rows` rows."""
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += len(batch)
        if num_rows >= min_rows:
            yield pa.concat_batches(pending)
            pending, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(pending)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *key_cols: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key_cols` so that all rows with the same key are in the same batch."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_run_start = find_runs(*(batch[name].to_numpy() for name in key_cols))[0][
            -1
        ]
        if last_run_start:
            yield batch.slice(0, last_run_start)
        pending = batch.slice(last_run_start)
    if pending is not None:
        yield pending


def sliding_word_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return a zero-padded view of the little-endian word at each byte offset, including `len(data)`."""
    padded = np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=1)


def common_prefix_lengths(
    words: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of `sliding_word_view` offsets, capped at `limits`."""
    matched = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limits > 0)
    width = 1
    while len(active):
        offsets = np.minimum(
            matched[active, None] + np.arange(width) * _WORD_BYTES, limits[active, None]
        )
        diffs = (
            words[left[active, None] + offsets] ^ words[right[active, None] + offsets]
        )
        equal_words = (diffs != 0).argmax(axis=1)
        first_diff = diffs[np.arange(len(active)), equal_words]
        equal_bytes = np.bitwise_count(~first_diff & (first_diff - np.uint64(1))) // 8
        matched[active] += np.where(
            first_diff == 0,
            width * _WORD_BYTES,
            equal_words * _WORD_BYTES + equal_bytes,
        )
        active = active[(first_diff == 0) & (matched[active] < limits[active])]
        width = max(1, min(2 * width, _WORDS_PER_COMPARISON // (len(active) + 1)))
    return np.minimum(matched, np.maximum(limits, 0))

"""Split text into passages so that identical windows always fall into passages with the same key.

A window's **anchor** is its minimizer (Roberts et al., 2004): the minimum hash of its fixed-length substrings.
It depends only on the window's content. Adjacent windows usually share an anchor and together form a **passage**.
"""

from typing import NamedTuple

import numpy as np

from pricelake.llm.arrays import is_run_start, concat_ranges, sliding_word_view

MIN_ANCHOR_BYTES = 8

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Passages(NamedTuple):
    """Parallel arrays of each passage's text index, start offset, length, anchor and whether the anchor recurs."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_passages(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Passages:
    """Assign each window of the texts delimited by `offsets` to exactly one passage, shorter than two windows.

    Each text must be at least one window long. A passage can contain duplicate windows only if `recurs` is set.
    """
    hashes = _substring_hashes(data, anchor_bytes)
    anchors = _sliding_minimum(hashes, window_bytes - anchor_bytes + 1)
    window_ends = offsets[1:] - window_bytes + 1
    is_start = is_run_start(anchors)
    is_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_start)
    text_ids = np.searchsorted(offsets, run_starts, "right") - 1
    run_ends = np.minimum(
        np.append(run_starts[1:], len(anchors)), window_ends[text_ids]
    )

    # If the anchor is unchanged after its substring slides out of the window, it must occur again.
    recurrence_positions = np.flatnonzero(
        (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_start[1:]
    )
    recurs = np.zeros(len(run_starts), bool)
    recurs[np.searchsorted(run_starts, recurrence_positions, "right") - 1] = True

    passages_per_run = -(-np.maximum(run_ends - run_starts, 0) // window_bytes)
    run_ids = np.repeat(np.arange(len(run_starts)), passages_per_run)
    starts = run_starts[run_ids] + window_bytes * concat_ranges(
        np.zeros_like(passages_per_run), passages_per_run
    )
    lengths = np.minimum(run_ends[run_ids] - starts, window_bytes) + window_bytes - 1
    return Passages(
        text_ids[run_ids],
        starts - offsets[text_ids[run_ids]],
        lengths,
        anchors[starts].view(np.int64),
        recurs[run_ids],
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = (
        sliding_word_view(data)[: len(data) - MIN_ANCHOR_BYTES + 1] * _ODD_MULTIPLIER
    )
    hashes ^= hashes >> 32
    hashed_bytes = MIN_ANCHOR_BYTES
    while hashed_bytes < length:
        step = min(hashed_bytes, length - hashed_bytes)
        rotation = hashed_bytes % 61 + 1
        hashes = (
            hashes[:-step] << rotation | hashes[:-step] >> (64 - rotation)
        ) + hashes[step:]
        hashed_bytes += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values

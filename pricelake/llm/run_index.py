"""Run-length BWT index (r-index) over a bounded block of passages (Gagie, Navarro and Prezza, 2020).

The Burrows-Wheeler transform (BWT) of repetitive text has few runs of equal symbols. The index stores those runs and
samples the suffix array only at run boundaries. That is enough to recover each position's lexicographic predecessor
and longest common prefix (LCP) with it: the text's matching statistics against its own smaller suffixes.
"""

from dataclasses import dataclass

import numpy as np

from pricelake.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    common_prefix_lengths,
    is_run_start,
    concat_ranges,
    find_runs,
    sliding_word_view,
)

MAX_BLOCK_BYTES = 2**21 - 1


def suffix_array(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the suffix array. Suffixes stop at passage boundaries, and ties are broken by position.

    Duplicate passages have identical suffixes, so only the distinct passages are ranked.
    """
    passages = to_binary_array(data, offsets).dictionary_encode()
    distinct, bounds = to_bytes_and_offsets(passages.dictionary)
    ranks = _suffix_ranks(distinct, bytes_remaining(bounds)).astype(
        np.min_scalar_type(len(distinct))
    )
    return np.argsort(
        ranks[concat_ranges(bounds[passages.indices.to_numpy()], np.diff(offsets))],
        kind="stable",
    )


def _suffix_ranks(data: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Rank suffixes by growing prefixes. Each round sorts 64-bit keys that pack adjacent ranks and the position."""
    size = len(data)
    if size > MAX_BLOCK_BYTES:
        raise ValueError(
            f"a block may have {MAX_BLOCK_BYTES} bytes of distinct passages, not {size}"
        )
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = np.cumsum(np.bincount(data) > 0, dtype=np.uint32)[data]
    prefix_length, max_length = 1, remaining.max()
    while prefix_length < max_length:
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.astype(np.uint64)
        for offset in range(
            prefix_length, min(ranks_per_key * prefix_length, max_length), prefix_length
        ):
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:] * (remaining[:-offset] > offset)
        keys = np.sort(keys << position_bits | positions)
        order = (keys & ((1 << position_bits) - 1)).view(np.int64)
        ranks[order] = np.cumsum(is_run_start(keys >> position_bits), dtype=np.uint32)
        prefix_length *= ranks_per_key
    return ranks


@dataclass(frozen=True)
class RunIndex:
    """Run-length encoded BWT of a block: each run's symbol, length, and first and last suffix array samples.

    Each passage is preceded by a unique negative sentinel, so runs and matches never cross a passage boundary.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray) -> "RunIndex":
        """Index the non-empty passages delimited by `offsets`."""
        order = suffix_array(data, offsets)
        preceding = np.roll(data, 1).astype(np.int32)
        preceding[offsets[:-1]] = ~np.arange(len(offsets) - 1)
        bwt = preceding[order]
        starts, lengths = find_runs(bwt)
        return cls(bwt[starts], lengths, order[starts], order[starts + lengths - 1])

    def matching_statistics(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each position's longest match among lexicographically smaller suffixes.

        The text is compared only once per run, between its first sample and the previous run's last sample. Between
        samples, advancing one position moves the match start forward by one byte and shortens the match by one.
        """
        remaining = bytes_remaining(offsets)
        samples = self.first_samples
        predecessors = np.roll(self.last_samples, 1)
        limits = np.minimum(remaining[samples], remaining[predecessors])
        limits[0] = 0
        lcp_lengths = common_prefix_lengths(
            sliding_word_view(data), samples, predecessors, limits
        )

        run_by_position = np.full(len(data), -1, np.int32)
        run_by_position[samples] = np.arange(len(samples))
        sorted_samples = np.flatnonzero(run_by_position >= 0)
        run_order = run_by_position[sorted_samples]
        sample_gaps = np.diff(sorted_samples, append=len(data))
        positions = np.arange(len(data))
        starts = positions + np.repeat((predecessors - samples)[run_order], sample_gaps)
        return (
            starts,
            np.repeat((samples + lcp_lengths)[run_order], sample_gaps) - positions,
        )


def bytes_remaining(offsets: np.ndarray) -> np.ndarray:
    """Return the number of bytes from each position to the end of its passage."""
    return np.repeat(offsets[1:].astype(np.int32), np.diff(offsets)) - np.arange(
        offsets[-1], dtype=np.int32
    )


def repeated_windows(data: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of positions whose next `window` bytes fit in one passage and also occur at an earlier position.

    Matches of at least `window` bytes link identical windows into a chain. All but the earliest are duplicates.
    """
    match_starts, match_lengths = RunIndex.build(data, offsets).matching_statistics(
        data, offsets
    )
    matched_positions = np.flatnonzero(match_lengths >= window)
    parent = np.arange(len(data))
    parent[matched_positions] = match_starts[matched_positions]
    active = matched_positions
    while len(active := active[parent[parent[active]] != parent[active]]):
        parent[active] = parent[parent[active]]

    roots = parent[matched_positions]
    first_occurrence = np.arange(len(data))
    np.minimum.at(first_occurrence, roots, matched_positions)
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[matched_positions] = is_duplicate[roots] = True
    is_duplicate[first_occurrence[roots]] = False
    return is_duplicate

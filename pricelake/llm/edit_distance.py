"""Vectorized edit similarity checks for batches of string pairs."""

from collections.abc import Sequence

import numpy as np

from pricelake.llm.arrays import (
    common_prefix_lengths,
    lengths_to_offsets,
    split_spans_by_size,
    sliding_word_view,
)

_CHARACTER_BYTES = 4
_UNREACHED = -(2**40)
_ROUNDING_TOLERANCE = 1e-9
_RESYNC_WORDS = 2
# A seven-byte limb can be read from any bit offset with a single load, and leaves room for a carry.
_LIMB_BITS = 56
_LIMB_MASK = np.uint64(2**_LIMB_BITS - 1)
_MAX_LIMBS = 64
_PAIR_COUNT_THRESHOLD = 128
_EDIT_COUNT_THRESHOLD = 128
_COLUMNS_PER_WINDOW = 1024
_LIMBS_PER_BATCH = 2**13
_SYMBOLS_PER_BATCH = 2**22
_COLUMNS_PER_CHECK = 32


def are_similar(
    left: Sequence[str], right: Sequence[str], min_similarity: float
) -> np.ndarray:
    """Return whether 1 - Levenshtein distance / max length, in code points, reaches `min_similarity` for each pair.

    Common prefixes and suffixes do not affect the distance and are stripped. Pairs of similar length are batched
    through a bit-parallel algorithm. When the pairs are too few or too long to benefit from batching, a fast
    word-level alignment runs first and confirms most near-duplicates. The result is exact in both cases.
    """
    left, right = np.array(left, object), np.array(right, object)
    left_lens, right_lens = (
        np.fromiter(map(len, texts), np.int64, len(texts)) for texts in (left, right)
    )
    allowed = np.floor(
        (1 - min_similarity) * np.maximum(left_lens, right_lens) + _ROUNDING_TOLERANCE
    ).astype(np.int64)
    prefix_lens, suffix_lens = _common_affix_lengths(left, right, left_lens, right_lens)
    similar = np.maximum(left_lens, right_lens) - prefix_lens - suffix_lens <= allowed
    undecided = ~similar & (np.abs(left_lens - right_lens) <= allowed)
    for texts, stops in (
        (left, left_lens - suffix_lens),
        (right, right_lens - suffix_lens),
    ):
        spans = zip(
            texts[undecided], prefix_lens[undecided].tolist(), stops[undecided].tolist()
        )
        texts[undecided] = np.array(
            [text[start:stop] for text, start, stop in spans], object
        )
    widths = 2 ** np.ceil(np.log2(np.maximum(allowed, 0) // _LIMB_BITS + 1))
    for width in np.unique(widths[undecided]):
        pairs = np.flatnonzero(undecided & (widths == width))
        if len(pairs) < _PAIR_COUNT_THRESHOLD or width > _MAX_LIMBS:
            similar[pairs] = [
                *map(_is_within, left[pairs], right[pairs], allowed[pairs].tolist())
            ]
            continue
        for start, stop in split_spans_by_size(
            lengths_to_offsets(allowed[pairs] // _LIMB_BITS + 1), _LIMBS_PER_BATCH
        ):
            batch = pairs[start:stop]
            similar[batch] = within_band(left[batch], right[batch], allowed[batch])
    return similar


def _common_affix_lengths(
    left: np.ndarray, right: np.ndarray, left_lens: np.ndarray, right_lens: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the lengths of each pair's common prefix and non-overlapping common suffix, in characters."""

    def count_matching_chars(
        code_points: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        words = sliding_word_view(np.ascontiguousarray(code_points).view(np.uint8))
        itemsize = code_points.itemsize
        return (
            common_prefix_lengths(
                words, *(starts[text_ids] * itemsize).reshape(2, -1), limits * itemsize
            )
            // itemsize
        )

    if not len(left):
        return left_lens, right_lens
    text_ids, lengths, code_points = _dictionary_encode([*left, *right])
    code_points, offsets = code_points.astype(
        np.min_scalar_type(code_points.max(initial=0))
    ), lengths_to_offsets(lengths)
    prefix_lens = count_matching_chars(
        code_points, offsets[:-1], np.minimum(left_lens, right_lens)
    )
    return prefix_lens, count_matching_chars(
        code_points[::-1],
        offsets[-1] - offsets[1:],
        np.minimum(left_lens, right_lens) - prefix_lens,
    )


def _is_within(left: str, right: str, allowed: int) -> bool:
    if edits_at_most(left, right) <= allowed:
        return True
    if (
        allowed > _MAX_LIMBS * _LIMB_BITS
        and within_edits([left], [right], np.array([_EDIT_COUNT_THRESHOLD]))[0]
    ):
        return True
    return within_wide_band(left, right, allowed)


def within_wide_band(left: str, right: str, allowed: int) -> bool:
    """Run the `within_band` check on a single pair, storing the whole band in one Python integer."""
    code_points = np.frombuffer(left.encode("utf-32-le"), np.uint32)
    length_diff = len(left) - len(right)
    upper_width = (allowed - length_diff) // 2
    band_mask = (2 << allowed) - 1
    match_vectors = {
        symbol: int.from_bytes(
            np.packbits(code_points == ord(symbol), bitorder="little").tobytes(),
            "little",
        )
        << upper_width
        for symbol in set(right)
    }
    vn = (1 << upper_width) - 1
    score_mask = 1 << upper_width + length_diff
    edits = abs(length_diff)
    vp = band_mask ^ vn
    window_mask = (2 << allowed + _COLUMNS_PER_WINDOW) - 1
    for start in range(0, len(right), _COLUMNS_PER_WINDOW):
        symbols = right[start : start + _COLUMNS_PER_WINDOW]
        window_vectors = {
            symbol: match_vectors[symbol] >> start & window_mask
            for symbol in set(symbols)
        }
        for column, symbol in enumerate(symbols):
            matches = window_vectors[symbol] >> column
            d0 = ((matches & vp) + vp ^ vp | matches | vn) & band_mask
            hp = vn | (d0 | vp) ^ band_mask
            d0_shifted = d0 >> 1
            vp = d0 & vp | (d0_shifted | hp) ^ band_mask
            vn = d0_shifted & hp
            edits += not d0 & score_mask
            if edits > allowed:
                return False
    return True


def within_band(
    left: Sequence[str], right: Sequence[str], allowed: np.ndarray
) -> np.ndarray:
    """Return the same result as `within_edits`, for non-empty strings whose lengths differ by at most `allowed`.

    All pairs are processed together, one edit matrix column at a time. The band of diagonals reachable within the
    edit limit is stored as a multi-limb bit vector (Myers, 1999; Hyyrö, 2003). The distance never decreases along
    the final cell's diagonal, so a pair is rejected as soon as it exceeds the limit there.
    """
    (left_ids, left_lens, left_chars), (right_ids, right_lens, right_chars) = map(
        _dictionary_encode, (left, right)
    )
    in_alphabet = np.zeros(max(left_chars.max(), right_chars.max()) + 1, bool)
    in_alphabet[left_chars] = True
    codes = np.cumsum(in_alphabet, dtype=np.int32) * in_alphabet
    num_symbols = np.count_nonzero(in_alphabet) + 1
    if len(left_lens) * num_symbols > _SYMBOLS_PER_BATCH:
        halves = slice(len(left) // 2), slice(len(left) // 2, None)
        return np.concatenate(
            [within_band(left[half], right[half], allowed[half]) for half in halves]
        )
    limb_starts = np.arange(allowed.max() // _LIMB_BITS + 1)[:, None] * _LIMB_BITS
    padding = (
        (len(limb_starts) + 1) * _LIMB_BITS + right_lens.max() + _COLUMNS_PER_CHECK
    )
    table, vector_offsets = _build_match_vectors(
        codes[left_chars], left_lens, num_symbols, padding
    )
    right_codes = np.append(codes[right_chars], np.zeros(_COLUMNS_PER_CHECK, np.int32))

    length_diff = left_lens[left_ids] - right_lens[right_ids]
    upper_width = (allowed - length_diff) // 2
    vn = ((1 << np.clip(upper_width - limb_starts, 0, _LIMB_BITS)) - 1).view(np.uint64)
    vp = vn ^ _LIMB_MASK
    edits = np.abs(length_diff)
    similar = np.zeros(len(left), bool)
    starts = lengths_to_offsets(right_lens)[right_ids]
    num_cols = right_lens[right_ids]
    active, next_col = np.arange(len(left)), 0
    while len(active):
        cols = np.arange(
            next_col, min(next_col + _COLUMNS_PER_CHECK, num_cols[active].max())
        )[:, None]
        bit_offsets = (
            vector_offsets[
                left_ids[active] * num_symbols + right_codes[starts[active] + cols]
            ]
            + cols
            - upper_width[active]
        )
        limb, bit = np.divmod(upper_width[active] + length_diff[active], _LIMB_BITS)
        score_indices = limb * len(active) + np.arange(len(active))
        score_limbs = np.empty(bit_offsets.shape, np.uint64)
        for step, (byte, shift) in enumerate(
            zip(bit_offsets >> 3, (bit_offsets & 7).view(np.uint64))
        ):
            d0, vp, vn = _next_column(table[byte + limb_starts // 8] >> shift, vp, vn)
            score_limbs[step] = d0.take(score_indices)
        edits[active] += (
            ~score_limbs.view(np.int64) >> bit & (cols < num_cols[active])
        ).sum(axis=0)
        next_col += len(cols)
        similar[active] = edits[active] <= allowed[active]
        remaining = np.flatnonzero(similar[active] & (num_cols[active] > next_col))
        active = active[remaining]
        vp = vp.take(remaining, axis=1)
        vn = vn.take(remaining, axis=1)
    return similar


def _dictionary_encode(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's dictionary id, plus the lengths and concatenated code points of the distinct texts."""
    id_by_text = {}
    text_ids = np.array(
        [id_by_text.setdefault(text, len(id_by_text)) for text in texts]
    )
    return (
        text_ids,
        np.array([*map(len, id_by_text)]),
        np.frombuffer("".join(id_by_text).encode("utf-32-le"), np.uint32),
    )


def _build_match_vectors(
    codes: np.ndarray, lengths: np.ndarray, num_symbols: int, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed table of symbol match vectors and the bit offset of each (string, symbol) vector.

    Symbols absent from a string share one all-zero vector. Reads may overrun by `padding` bits in either direction.
    """
    slots = np.repeat(np.arange(len(lengths)) * num_symbols, lengths) + codes
    present = np.zeros(len(lengths) * num_symbols, bool)
    present[slots] = True
    offsets = (
        padding
        + lengths.max()
        + lengths_to_offsets(np.repeat(lengths, num_symbols) * present)
    )
    starts = np.where(present, offsets[:-1], padding)
    bit_offsets = (starts - np.repeat(lengths_to_offsets(lengths)[:-1], num_symbols))[
        slots
    ] + np.arange(len(codes))
    table = np.zeros((offsets[-1] + padding) // 8 + 1, np.uint8)
    np.add.at(
        table, bit_offsets >> 3, np.uint8(1) << (bit_offsets.astype(np.uint8) & 7)
    )
    return sliding_word_view(table), starts


def _next_column(
    matches: np.ndarray, vp: np.ndarray, vn: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the next column's delta vectors: diagonal zero (D0), vertical positive (VP) and vertical negative (VN)."""
    sums = (matches & vp) + vp
    for limb in range(1, len(sums)):
        sums[limb] += sums[limb - 1] >> _LIMB_BITS
    d0 = (sums ^ vp | matches | vn) & _LIMB_MASK
    hp = vn | ~(d0 | vp)
    d0_shifted = d0 >> 1
    d0_shifted[:-1] |= (d0[1:] & 1) << _LIMB_BITS - 1
    return d0, (d0 & vp | ~(d0_shifted | hp)) & _LIMB_MASK, d0_shifted & hp


def edits_at_most(left: str, right: str) -> int:
    """Return a linear-time upper bound on the Levenshtein distance: the cost of replacing each differing word span."""
    left_words = left.split(" ")
    right_words = right.split(" ")
    left_pos = right_pos = edits = 0
    while True:
        while (
            left_pos < len(left_words)
            and right_pos < len(right_words)
            and left_words[left_pos] == right_words[right_pos]
        ):
            left_pos, right_pos = left_pos + 1, right_pos + 1
        if left_pos == len(left_words) and right_pos == len(right_words):
            return edits
        left_stop, right_stop = _find_resync_point(
            left_words, right_words, left_pos, right_pos
        )
        edits += max(
            sum(map(len, words)) + len(words)
            for words in (
                left_words[left_pos:left_stop],
                right_words[right_pos:right_stop],
            )
        )
        left_pos, right_pos = left_stop, right_stop


def _find_resync_point(
    left_words: list[str], right_words: list[str], left_pos: int, right_pos: int
) -> tuple[int, int]:
    """Scan from `left_pos` and `right_pos` for the nearest matching positions, or return the list ends if none."""
    left_index, right_index = {}, {}
    for offset in range(max(len(left_words) - left_pos, len(right_words) - right_pos)):
        left_ngram = tuple(
            left_words[left_pos + offset : left_pos + offset + _RESYNC_WORDS]
        )
        right_ngram = tuple(
            right_words[right_pos + offset : right_pos + offset + _RESYNC_WORDS]
        )
        left_index.setdefault(left_ngram, left_pos + offset)
        right_index.setdefault(right_ngram, right_pos + offset)
        for ngram in (left_ngram, right_ngram):
            if ngram and ngram in left_index and ngram in right_index:
                return left_index[ngram], right_index[ngram]
    return len(left_words), len(right_words)


def within_edits(
    left: Sequence[str], right: Sequence[str], allowed: np.ndarray
) -> np.ndarray:
    """Return whether each pair's Levenshtein distance is at most its `allowed` number of edits.

    All pairs are processed together, one edit at a time, along the diagonals of their edit matrices (Ukkonen, 1985).
    The cost per pair is roughly O(length + edits^2), so long strings with few differences are cheap.
    """
    texts = [*left, *right]
    words = sliding_word_view(
        np.frombuffer("".join(texts).encode("utf-32-le"), np.uint8)
    )
    lengths = np.array([len(text) for text in texts], np.int64)
    (num_rows, num_cols), (left_starts, right_starts) = lengths.reshape(
        2, -1
    ), lengths_to_offsets(lengths)[:-1].reshape(2, -1)

    similar = np.zeros(len(left), bool)
    active = np.flatnonzero(np.abs(num_cols - num_rows) <= allowed)
    furthest = np.zeros((len(active), 1), np.int64)
    edits = 0
    while len(active):
        diagonals = np.arange(-edits, edits + 1)
        last_rows = np.minimum(
            num_rows[active, None], num_cols[active, None] - diagonals
        )
        furthest = np.minimum(furthest, last_rows)
        in_bounds = (furthest >= 0) & (furthest + diagonals >= 0)
        spans = (
            left_starts[active, None] + furthest,
            right_starts[active, None] + furthest + diagonals,
            (last_rows - furthest) * in_bounds,
        )
        matched = common_prefix_lengths(
            words, *(values.ravel() * _CHARACTER_BYTES for values in spans)
        )
        furthest = np.where(
            in_bounds,
            furthest + matched.reshape(furthest.shape) // _CHARACTER_BYTES,
            _UNREACHED,
        )

        reached_end = (
            (furthest == num_rows[active, None])
            & (furthest + diagonals == num_cols[active, None])
        ).any(axis=1)
        similar[active[reached_end]] = True
        remaining = ~reached_end & (allowed[active] > edits)
        padded = np.pad(
            furthest[remaining], ((0, 0), (2, 2)), constant_values=_UNREACHED
        )
        furthest = np.maximum(
            padded[:, :-2], np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1
        )
        active, edits = active[remaining], edits + 1
    return similar

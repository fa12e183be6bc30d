import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, permutations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelake.llm import queries
from pricelake.llm.bins import best_fit_decreasing, improve_packing
from pricelake.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_documents,
    pack_pieces,
)
from pricelake.llm.tokens import encode_texts
from tests.llm.corpora import (
    documents,
    plain_tokenizer,
    generate_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "'s",
    "'",
    ".",
    ",",
    "it",
    "É",
    "日",
    "𝔘",
    "7",
]
tokenizer = cache(plain_tokenizer)


def reference_chunks(text: str | None, capacity: int) -> list[list[int]]:
    ids = tokenizer().encode(text or "", add_special_tokens=False).ids + [2]
    return [ids[max(end - capacity, 0) : end] for end in range(len(ids), 0, -capacity)][
        ::-1
    ]


def get_sequence_lengths(placements, capacity: int) -> list[int]:
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3)
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encode_texts(tokenizer(name), pa.array(["unused", *texts]).slice(1))
    for text, start, stop in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert (
            ids[start:stop].tolist()
            == tokenizer(name).encode(text, add_special_tokens=False).ids
        )


@given(st.lists(st.integers(1, 20), max_size=25))
def test_improve_packing_preserves_items_and_reaches_local_optimum(lengths):
    bins = improve_packing([[length] for length in lengths], 20)
    assert sorted(sum(bins, [])) == sorted(lengths) and all(
        0 < sum(items) <= 20 for items in bins
    )
    for source_bin, target_bin in permutations(bins, 2):
        source_sums, target_sums = (
            {sum(subset) for count in range(3) for subset in combinations(items, count)}
            for items in (source_bin, target_bin)
        )
        gains = {
            outgoing - incoming
            for outgoing in source_sums
            for incoming in target_sums
            if outgoing > incoming
        }
        assert not any(sum(source_bin) < sum(target_bin) + gain <= 20 for gain in gains)


def test_improve_packing_uses_fewer_bins_than_best_fit():
    assert len(best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)) == 3
    assert len(improve_packing(best_fit_decreasing([4, 4, 3, 3, 3, 3], 10), 10)) == 2
    rng = random.Random(1)
    best_fit_bins = best_fit_decreasing(
        [rng.randint(200, 500) for _ in range(3000)], 1024
    )
    assert len(improve_packing(best_fit_bins, 1024)) < 0.98 * len(best_fit_bins)


def test_sequences_preserve_tokens_of_edge_case_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(9, 1), None, None),
        (None, generate_text(5, 2)),
        (3, generate_text(20_000, 3)),
    ]
    rows += [(4, generate_text(30, 4))] * 3 + [
        (5, " a" * 63),
        (6, " a" * 64),
        (7, " a" * 127),
    ]
    packed = pack_documents(
        with_conflicting_columns(documents(spark, rows)), capacity=64
    )
    expected = Counter()
    for doc_id, text, *_ in rows:
        start = 0
        for piece_index, ids in enumerate(reference_chunks(text, 64)):
            expected[
                doc_id,
                piece_index,
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
                tuple(ids),
            ] += 1
            start += len(ids)
    assert Counter((*row[:5], tuple(row.ids)) for row in packed.collect()) == expected
    get_sequence_lengths(packed.collect(), 64)
    get_sequence_lengths(
        pack_pieces(with_conflicting_columns(packed), capacity=64).collect(), 64
    )

    unpacked = Counter()
    for sequence in assemble_sequences(packed).collect():
        ids = iter(sequence.ids)
        unpacked.update(
            tuple(next(ids) for _ in range(length)) for length in sequence.lengths
        )
    assert unpacked == Counter(piece[-1] for piece in expected.elements())


def test_grouped_packing_is_near_optimal_and_deterministic(spark):
    rng = random.Random(2)
    lengths = [rng.randint(1, 700) for _ in range(6000)] + [100] * 3000
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    placements = pack_pieces(pieces, key=["doc_id"], pieces_per_group=2000).collect()
    assert sorted(row.doc_id for row in placements) == list(range(9000))
    ungrouped_bin_count = len(improve_packing(best_fit_decreasing(lengths, 1024), 1024))
    assert (
        len(get_sequence_lengths(placements, 1024))
        <= ungrouped_bin_count + math.ceil(9000 / 2000)
        < 1.005 * sum(lengths) / 1024
    )
    assert sorted(
        pack_pieces(
            pieces.repartition(3), key=["doc_id"], pieces_per_group=2000
        ).collect()
    ) == sorted(placements)


def test_pack_pieces_handles_empty_input_and_rejects_oversized_piece(spark):
    assert pack_pieces(tokenize_and_split(documents(spark, []))).count() == 0
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            tokenize_and_split(documents(spark, [(1, generate_text(50, 1))])),
            capacity=8,
        )


def test_packed_pieces_query_assigns_every_piece(spark, sample_tables):
    placements = queries.packed_pieces(spark, sample_tables).collect()
    sequence_lengths = get_sequence_lengths(placements, 1024)
    assert sum(sequence_lengths) > 0.98 * 1024 * len(sequence_lengths)
    assert sorted(
        (row.doc_id, row.piece, row.ids_crc32) for row in placements
    ) == sorted(
        (doc.doc_id, piece_index, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc in queries.read_documents(spark, sample_tables).collect()
        for piece_index, ids in enumerate(reference_chunks(doc.text, 1024))
    )

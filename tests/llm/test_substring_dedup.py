import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricelake.llm import queries
from pricelake.llm.anchors import find_passages
from pricelake.llm.arrays import lengths_to_offsets
from pricelake.llm.run_index import RunIndex
from pricelake.llm.substring_dedup import dedup_substrings
from tests.llm.corpora import documents, generate_text, with_conflicting_columns


def reference_dedup(texts: list[str | None], window: int) -> list[tuple[list, bytes]]:
    seen, results = set(), []
    for text in texts:
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for pos in range(len(content) - window + 1):
            if content[pos : pos + window] in seen:
                removal_mask[pos : pos + window] = b"x" * window
            seen.add(content[pos : pos + window])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(content, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def make_block(passages: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(passages), np.uint8), lengths_to_offsets(
        [len(passage) for passage in passages]
    )


def byte_strings(min_size: int):
    return st.lists(
        st.sampled_from([b"\x00", b"\xff", b"ab", b"ababab"]),
        min_size=min_size,
        max_size=60,
    ).map(b"".join)


@given(st.lists(byte_strings(1), min_size=1, max_size=6))
def test_run_index_matches_naive_suffix_array(passages):
    data, offsets = make_block(passages)
    suffixes = [passage[pos:] for passage in passages for pos in range(len(passage))]
    suffix_array = sorted(range(len(data)), key=suffixes.__getitem__)
    index = RunIndex.build(data, offsets)
    bwt = np.repeat(index.symbols, index.lengths).clip(-1)
    assert bwt.tolist() == [
        -1 if pos in offsets else data[pos - 1] for pos in suffix_array
    ]
    starts, lengths = index.matching_statistics(data, offsets)
    assert lengths[suffix_array[0]] == 0
    for prev_pos, pos in zip(suffix_array, suffix_array[1:]):
        assert (starts[pos], lengths[pos]) == (
            prev_pos,
            len(os.path.commonprefix([suffixes[prev_pos], suffixes[pos]])),
        )


def test_duplicate_passages_add_few_bwt_runs():
    passage = generate_text(25, 1).encode()
    assert (
        len(RunIndex.build(*make_block([passage] * 200)).lengths) <= len(passage) + 200
    )


@given(st.lists(byte_strings(16), min_size=1, max_size=4), st.integers(8, 16))
def test_identical_windows_share_anchor_and_all_windows_are_covered(
    texts, anchor_bytes
):
    anchor_by_window, covered = {}, []
    for text_index, start, length, anchor, may_repeat in zip(
        *find_passages(*make_block(texts), 16, anchor_bytes)
    ):
        windows = [
            texts[text_index][pos : pos + 16]
            for pos in range(start, start + length - 15)
        ]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert may_repeat or len(set(windows)) == len(windows)
        covered += [(text_index, start + offset) for offset in range(len(windows))]
    assert covered == [
        (text_index, pos)
        for text_index, text in enumerate(texts)
        for pos in range(len(text) - 15)
    ]


@pytest.mark.parametrize("window, group_bytes", [(100, 2**20), (30, 2400)])
def test_dedup_substrings_matches_brute_force_including_skewed_keys(
    spark, window, group_bytes
):
    rng = random.Random(1)
    base_text = "".join(rng.choices("abcdefgh", k=400))
    texts = [
        None,
        "",
        base_text[:window],
        base_text[1:window],
        "x" + base_text[:window],
        "a" * window,
        "a" * 700,
        "é" * 300,
    ]
    texts += [
        "é" + base_text[50:250],
        "ũ" + base_text[50:250],
        generate_text(90_000, 1) + generate_text(85_000, 1)[-50_000:],
    ]
    for seed in range(300):
        start = rng.randrange(100)
        shared = base_text[start : start + rng.randrange(300)]
        texts.append(
            generate_text(5, seed)
            + shared
            + generate_text(rng.randrange(40), seed % 50)
        )
    deduped = (
        dedup_substrings(documents(spark, enumerate(texts)), window, group_bytes)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (list(map(tuple, row.removed)), row.kept_bytes) for row in deduped
    ] == reference_dedup(texts, window)
    assert deduped[9].kept_text == "�"


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(spark):
    text = generate_text(60, 1)
    docs = with_conflicting_columns(
        documents(
            spark, [(None, text + "!", None, None), (2, text), (2, text), (3, text)]
        )
    )
    row_counts = Counter(
        (row.doc_id, row.kept_text, row.content)
        for row in dedup_substrings(docs).collect()
    )
    assert row_counts == {
        (2, text, "extra"): 2,
        (3, "", "extra"): 1,
        (None, "!", "extra"): 1,
    }
    assert dedup_substrings(docs.limit(0)).count() == 0


def test_repeated_substrings_query_matches_brute_force(spark, sample_tables):
    docs = queries.read_documents(spark, sample_tables).orderBy("doc_id").collect()
    expected = []
    for doc, (spans, kept_bytes) in zip(
        docs, reference_dedup([doc.text for doc in docs], 100)
    ):
        size = len(doc.text.encode())
        expected.append(
            (
                doc.doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert (
        sorted(map(tuple, queries.repeated_substrings(spark, sample_tables).collect()))
        == expected
    )

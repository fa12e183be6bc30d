import random
import re
from collections import Counter
from itertools import combinations, compress

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricelake.llm import edit_distance, line_dedup, line_tiles
from pricelake.llm.edit_distance import are_similar, edits_at_most
from pricelake.llm.gram_search import (
    MAX_SKETCH_DISTANCE,
    SKETCH_COLUMNS,
    sketch_distance,
    signatures,
)
from pricelake.llm.line_dedup import (
    LineMatchConfig,
    dedup_lines,
    line_fingerprints,
    normalise,
)
from tests.llm.corpora import (
    documents,
    reference_connected_components,
    generate_text,
    with_conflicting_columns,
)


def levenshtein(left: str, right: str) -> int:
    indices = np.arange(len(right) + 1)
    code_points = np.array([ord(char) for char in right])
    row = indices
    for i, char in enumerate(left, 1):
        row = np.concatenate(
            [[i], np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))]
        )
        row = np.minimum.accumulate(row - indices) + indices
    return row[-1]


def is_similar(left: str, right: str, min_similarity: float) -> bool:
    return (
        levenshtein(left, right)
        <= (1 - min_similarity) * max(len(left), len(right)) + 1e-9
    )


def reference_dedup(texts: list[str], config: LineMatchConfig) -> list[str]:
    normalised_docs = [normalise(pa.array(text.split("\n"))) for text in texts]
    distinct_lines = sorted(
        {
            line
            for normalised_lines in normalised_docs
            for line in normalised_lines
            if line
        }
    )
    char_counts = {line: Counter(line.decode()) for line in distinct_lines}
    # Prefilter on a lower bound of the edit distance: each surplus character costs one edit.
    candidates = [
        (a, b)
        for a, b in combinations(
            sorted(distinct_lines, key=lambda line: char_counts[line].total()), 2
        )
        if (char_counts[b] - char_counts[a]).total()
        <= (1 - config.min_similarity) * char_counts[b].total() + 1e-9
    ]
    edges = [
        (a, b)
        for a, b in candidates
        if is_similar(a.decode(), b.decode(), config.min_similarity)
    ]
    components = reference_connected_components(distinct_lines, edges)
    seen = set()
    deduped = []
    for text, normalised_lines in zip(texts, normalised_docs):
        kept_lines = []
        for line, normalised in zip(text.split("\n"), normalised_lines):
            if not normalised or components[normalised] not in seen:
                kept_lines.append(line)
                seen.add(components.get(normalised))
        deduped.append("\n".join(kept_lines))
    return deduped


short_texts = st.text("ab 𝔘\x00", max_size=14)


@given(
    st.lists(st.tuples(short_texts, short_texts), min_size=1),
    st.sampled_from([0, 0.3, 0.5, 0.8, 1]),
)
def test_edit_similarity_matches_reference_levenshtein(pairs, min_similarity):
    assert are_similar(*zip(*pairs), min_similarity).tolist() == [
        is_similar(*pair, min_similarity) for pair in pairs
    ]


@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnopqrstuvwxyz é𝔘"])
def test_banded_edit_distance_is_exact_at_threshold(letters):
    rng, cases = random.Random(1), []
    for _ in range(150):
        shared, *affixes = (
            "".join(rng.choices(letters, k=rng.randint(1, max_len)))
            for max_len in (400, 150, 9, 9, 150)
        )
        left, right = rng.sample(
            [
                affixes[0] + shared + affixes[1],
                affixes[2] + shared.replace("ab", "b") + affixes[3],
            ],
            2,
        )
        distance = levenshtein(left, right)
        cases += [
            (left, right, distance + delta, delta >= 0) for delta in (-20, -1, 0, 1)
        ]
    left, right, max_edits, expected = zip(
        *(case for case in cases if abs(len(case[0]) - len(case[1])) <= case[2])
    )
    assert (
        tuple(edit_distance.within_band(left, right, np.array(max_edits))) == expected
    )
    assert (
        tuple(map(edit_distance.within_wide_band, left, right, map(int, max_edits)))
        == expected
    )


def test_banded_edit_distance_is_exact_for_long_lines():
    left = f"{generate_text(40, 1)} {generate_text(600, 2)}"
    right = f"{generate_text(600, 2).replace('the', 'a')} {generate_text(30, 3)}"
    distance = int(levenshtein(left, right))
    assert [
        edit_distance.within_wide_band(left, right, distance + delta)
        for delta in (-1, 0)
    ] == [False, True]


def test_dissimilar_lines_are_rejected_without_per_pair_search(monkeypatch):
    for slow_path in ("within_edits", "edits_at_most"):
        monkeypatch.delattr(edit_distance, slow_path)
    lines = [
        f"{generate_text(100, 0)[:300]} {generate_text(100, seed)[:200]}"
        for seed in range(1, 31)
    ]
    assert not are_similar(*zip(*combinations(lines, 2)), 0.8).any()


def test_lines_differing_in_one_short_span_skip_edit_matrix(monkeypatch):
    for slow_path in ("within_band", "_is_within"):
        monkeypatch.delattr(edit_distance, slow_path)
    lines = [generate_text(60, seed) for seed in range(20)]
    assert are_similar(
        lines, [f"{line[:100]} é𝔘 {line[110:]}" for line in lines], 0.8
    ).all()


@pytest.mark.parametrize("letters", ["ab", "aš", "ab é𝔘"])
@pytest.mark.parametrize("min_similarity", [0.5, 0.8, 0.95])
def test_trimming_common_prefix_and_suffix_preserves_edit_similarity(
    letters, min_similarity
):
    rng, pairs = random.Random(1), []
    for _ in range(400):
        prefix, left, right, suffix = (
            "".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(4)
        )
        pairs.append((prefix + left + suffix, prefix + right + suffix))
    assert (
        are_similar(*zip(*pairs * 8), min_similarity).tolist()
        == [is_similar(*p, min_similarity) for p in pairs] * 8
    )


@given(st.text("ab ", max_size=30), st.text("ab ", max_size=30))
def test_word_alignment_gives_upper_bound_on_edit_distance(left, right):
    assert edits_at_most(left, right) >= levenshtein(left, right)


def test_word_alignment_recovers_after_each_edit_in_long_line():
    words = generate_text(50_000, 1).split()
    edited = " ".join(word for i, word in enumerate(words) if i % 20)
    assert edits_at_most(" ".join(words), edited) <= 1.01 * (
        len(" ".join(words)) - len(edited)
    )


@settings(deadline=None)
@given(st.lists(st.text("aZ7É𝔘 \t\r\x00,_", max_size=8)))
def test_batch_normalisation_matches_per_line_normalisation(lines):
    expected = [
        " ".join(re.findall("[az7é𝔘]+", line.lower())).encode() for line in lines
    ]
    assert normalise(pa.array(lines, pa.string())) == expected


def test_fingerprint_is_independent_of_other_lines_in_batch():
    lines = [
        b"a",
        b"abcd",
        *(generate_text(seed % 90 + 1, seed).encode() for seed in range(600)),
    ]
    assert line_fingerprints(lines).tolist() == [
        line_fingerprints([line])[0] for line in lines
    ]


def distances(left: list[str], right: list[str]) -> np.ndarray:
    left_hashes, right_hashes = (
        line_fingerprints(normalise(pa.array(lines))).view(np.uint64)
        for lines in (left, right)
    )
    return np.bitwise_count(left_hashes ^ right_hashes)


@pytest.mark.parametrize("words, share", [(12, 0.35), (30, 0.8), (60, 0.95)])
def test_hamming_distance_separates_one_word_edits_from_unrelated_lines(words, share):
    lines = [generate_text(words, seed) for seed in range(500)]
    edited = [f"other {line.partition(' ')[2]}" for line in lines]
    assert np.mean(distances(lines, edited) <= LineMatchConfig().max_distance) >= share
    assert distances(lines[1:], lines[:-1]).min() > 2 * LineMatchConfig().max_distance


def test_lines_without_spaces_are_compared_by_character():
    rng = random.Random(1)
    lines = [
        "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(60))
        for _ in range(200)
    ]
    assert (
        np.mean(distances(lines, [f"{line[:30]}之{line[31:]}" for line in lines]) <= 4)
        >= 0.95
    )
    assert distances(lines[1:], lines[:-1]).min() > 8


def test_every_byte_of_long_word_affects_fingerprint():
    word = "abcdefghij" * 5
    assert (
        distances(
            [word] * len(word),
            [f"{word[:pos]}z{word[pos + 1 :]}" for pos in range(len(word))],
        ).min()
        > 8
    )


@pytest.mark.parametrize(
    "match",
    [
        LineMatchConfig(),
        LineMatchConfig(max_distance=5, min_similarity=0.995, bucket_size=12),
    ],
)
def test_dedup_lines_matches_brute_force(spark, match):
    rng = random.Random(1)
    lines = ["ab " * count for count in (3, 10, 11, 13, 15, 40, 45, 100)] + [
        generate_text(12, seed) for seed in range(10, 50)
    ]
    for seed in range(6):
        variants = [generate_text(50, seed)]
        # Accumulate synthetic typos so the variants diverge from the original line.
        for _ in range(25):
            line = rng.choice(variants)
            pos = rng.randrange(len(line))
            variants.append(line[:pos] + rng.choice(["", "q", "qq"]) + line[pos + 1 :])
        lines += [*variants, " ".join(reversed(variants[0].split()))]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 8))) for _ in range(150)]
    deduped = [
        row.text
        for row in dedup_lines(documents(spark, enumerate(texts)), match)
        .orderBy("doc_id")
        .collect()
    ]
    assert (
        deduped
        == reference_dedup(texts, match)
        != reference_dedup(texts, LineMatchConfig(0, 1.0))
    )


@pytest.mark.parametrize("bucket_size", [LineMatchConfig().bucket_size, 1])
def test_drops_near_duplicates_across_line_lengths(spark, bucket_size):
    rng, cases = random.Random(1), []
    for n_words, n_typos in [
        (1, 1),
        (3, 1),
        (7, 1),
        (7, 4),
        (14, 1),
        (14, 6),
        (50, 18),
    ]:
        for _ in range(100):
            line = edited = generate_text(n_words, len(cases)).ljust(5, "s")
            # Inject synthetic typos.
            for pos in rng.sample(range(len(line)), n_typos):
                edited = f"{edited[:pos]}{rng.randrange(10)}{edited[pos + 1 :]}"
            assert is_similar(line, edited, 0.8)
            cases.append(((n_words, n_typos), line, edited))
    docs = documents(spark, enumerate(f"{line}\n{edited}" for _, line, edited in cases))
    deduped = (
        dedup_lines(docs, LineMatchConfig(bucket_size=bucket_size))
        .orderBy("doc_id")
        .collect()
    )
    false_negatives = Counter(
        kind
        for (kind, _, edited), row in zip(cases, deduped)
        if edited in row.text.split("\n")
    )
    assert max(false_negatives.values(), default=0) <= 5
    assert all(
        row.text.startswith(line)
        for ((n_words, _), line, _), row in zip(cases, deduped)
        if n_words >= 7
    )


def candidate_pairs(lines: list[str]) -> list[tuple[str, str]]:
    fingerprints = line_fingerprints(normalise(pa.array(lines))).view(np.uint64)
    is_candidate = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints)
        <= LineMatchConfig().max_distance
    )
    for indices, batch in signatures(lines, 0.8):
        bands = np.array(batch["bands"].to_pylist())
        sketch_dists = sketch_distance(
            [batch[name].to_numpy() for name in SKETCH_COLUMNS],
            *np.indices((len(indices),) * 2),
        )
        is_candidate[np.ix_(indices, indices)] |= (bands[:, None] == bands).any(
            axis=2
        ) & (sketch_dists <= MAX_SKETCH_DISTANCE)
    return [(lines[i], lines[j]) for i, j in np.argwhere(np.triu(is_candidate, 1))]


def test_lines_with_common_prefix_avoid_pairwise_shuffle(spark, monkeypatch):
    original_verified = line_dedup._verified
    pair_counts = []

    def spy_verified(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    lines = [
        f"{generate_text(14, 0)} {generate_text(5 + seed % 4, seed)}"
        for seed in range(1, 301)
    ]
    pairs = candidate_pairs(lines)
    components = reference_connected_components(
        lines, list(compress(pairs, are_similar(*zip(*pairs), 0.8)))
    )
    first_by_component = {components[line]: line for line in reversed(lines)}
    deduped = (
        dedup_lines(documents(spark, enumerate(lines))).filter("text != ''").collect()
    )
    assert sorted(row.text for row in deduped) == sorted(first_by_component.values())
    assert 1 < len(first_by_component) < len(lines)
    assert sum(pair_counts) < 32 * len(lines)


def test_verified_pairs_are_not_rebucketed(spark, monkeypatch):
    original_links_across_groups = line_dedup.links_across_groups
    member_counts = []

    def spy_links_across_groups(members, *args):
        member_counts.append(members.filter("by_grams").count())
        return original_links_across_groups(members, *args)

    monkeypatch.setattr(line_dedup, "links_across_groups", spy_links_across_groups)
    lines = [generate_text(40, seed) for seed in range(20)]
    deduped = dedup_lines(
        documents(spark, enumerate(f"{line}\n{line}s" for line in lines))
    ).orderBy("doc_id")
    assert [row.text for row in deduped.collect()] == lines
    assert member_counts == [0]


@pytest.mark.parametrize("batch_rows", [1, 3, 10_000])
def test_computes_one_signature_per_distinct_line_across_batches(
    spark, setting, batch_rows
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    lines = [generate_text(60, seed) for seed in range(3)]
    doc_ids = [4, 0, 3, 1, 0, 2, 3]
    text = "\n".join([*lines, "", lines[0].upper()])
    texts = spark.createDataFrame(
        pa.table(
            {"doc": doc_ids, "tag": [0] * len(doc_ids), "text": [text] * len(doc_ids)}
        )
    )
    batches = line_dedup._describe_corpus(
        texts.coalesce(2), LineMatchConfig()
    ).collect()
    assert sum(batch.signatures for batch in batches) == len(lines)
    positions = [
        (doc_id, line_number) for doc_id in range(5) for line_number in (0, 1, 2, 4)
    ]
    assert (
        sorted((line.doc, line.number) for batch in batches for line in batch.distinct)
        == positions[:3]
    )
    assert {
        (line.doc, line.number) for batch in batches for line in batch.repeats
    } == set(positions[3:])


def test_single_tile_bucket_shuffles_lines_once_and_byte_limit_shrinks_blocks(
    spark, monkeypatch
):
    original_in_blocks = line_tiles._in_blocks
    visit_counts = []

    def spy_in_blocks(*args):
        blocks = original_in_blocks(*args)
        visit_counts.append(blocks.groupBy().sum("visits").first()[0])
        return blocks

    def collect_edges() -> list[list[int]]:
        edges = line_tiles.links_across_groups(
            members, components, texts, normalise, 0.8, LineMatchConfig().bucket_size
        )
        return sorted(map(sorted, edges.collect()))

    monkeypatch.setattr(line_tiles, "_in_blocks", spy_in_blocks)
    texts = spark.createDataFrame(
        pa.table(
            {
                "line": range(300),
                "text": [generate_text(8, line_id // 2) for line_id in range(300)],
            }
        )
    )
    sketch_exprs = (f"0L as {name}" for name in SKETCH_COLUMNS)
    members = texts.selectExpr(
        "0L as bucket", "line", *sketch_exprs, "0 as max_differing", "false as by_grams"
    )
    components = texts.selectExpr("line", "line as component")
    expected_edges = [[line_id, line_id + 1] for line_id in range(0, 300, 2)]
    assert collect_edges() == expected_edges and visit_counts == [300]
    monkeypatch.setattr(line_tiles, "_BYTES_PER_BLOCK", 4_000)
    assert collect_edges() == expected_edges and visit_counts[1] > 600


def test_dedup_lines_handles_edge_cases(spark):
    long_text = generate_text(100_000, 1)
    rows = [
        (1, "Été, ici!\n\n---\nété   ICI\n---\nx"),
        (2, "x\nÉTÉ ici.\r\n\ny"),
        (3, None),
        (4, ""),
        (5, "x"),
    ]
    rows += [
        (6, "z\nz"),
        (6, "z\nz"),
        (None, "y\nw", None, None),
        (7, long_text),
        (8, f"{long_text[9:]} more"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert Counter(
        (row.doc_id, row.text, row.n_lines, row.n_dropped)
        for row in dedup_lines(docs).collect()
    ) == {
        (1, "Été, ici!\n\n---\n---\nx", 6, 1): 1,
        (2, "\ny", 4, 2): 1,
        (3, None, 0, 0): 1,
        (4, "", 1, 0): 1,
        (5, "", 1, 1): 1,
        (6, "z", 2, 1): 2,
        (None, "w", 2, 1): 1,
        (7, long_text, 1, 0): 1,
        (8, "", 1, 1): 1,
    }
    assert dedup_lines(docs.limit(0)).count() == 0

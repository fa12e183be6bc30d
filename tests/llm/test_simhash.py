import re
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash

from pricelake.llm import queries
from pricelake.llm.simhash import drop_near_duplicates, simhash_groups
from tests.llm.corpora import (
    documents,
    reference_connected_components,
    generate_text,
    with_conflicting_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_clusters(fingerprints: dict) -> dict:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return reference_connected_components(fingerprints, edges)


def test_fingerprints_and_clusters_match_brute_force(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one  TWO",
        "one\x0btwo",
        "É a b",
        "é a b",
        "a b c d",
        "a b c d",
        "a " * 600,
    ]
    texts += [
        generate_text(100_000, 1),
        generate_text(100_001, 1),
        *(generate_text(length, 2) for length in range(300, 500, 4)),
    ]
    results = simhash_groups(
        documents(spark, enumerate(texts)), shard_size=16
    ).collect()
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    assert {row.doc_id: row.fingerprint % 2**64 for row in results} == fingerprints
    clusters = reference_clusters(fingerprints)
    assert {row.doc_id: row.component_id for row in results} == clusters
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 2
        for doc_id, component_id in clusters.items()
    )


def test_keeps_one_row_per_cluster_with_null_ids_and_duplicates(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (7, "A b c"),
        (None, "a b c"),
        (5, "d e f"),
        *[(None, "g h", None, None)] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assignment_counts = Counter(
        (row.doc_id, row.component_id) for row in simhash_groups(docs).collect()
    )
    assert assignment_counts == {(5, 5): 3, (7, 5): 1, (None, 5): 1, (None, None): 2}
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert Counter(
        (row.doc_id, row.text, row.kept) for row in deduped.collect()
    ) == Counter([(5, "a b c", "extra"), (5, "d e f", "extra"), (None, "g h", "extra")])
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_simhash_duplicates_query_matches_brute_force(spark, sample_tables):
    fingerprints = {
        row.doc_id: plain_fingerprint(row.text)
        for row in queries.read_documents(spark, sample_tables).collect()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_clusters(fingerprints).items()
    ]
    assert sorted(
        map(tuple, queries.simhash_duplicates(spark, sample_tables).collect())
    ) == sorted(expected)

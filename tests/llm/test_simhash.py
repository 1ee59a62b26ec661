"""Test SimHash fingerprints against a reference implementation, and grouping against all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    create_df,
    sorted_rows,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from wardlens.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)


def signed(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(sorted(set(fingerprints)), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_components(edges):
    parent = {node: node for edge in edges for node in edge}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent if find_root(node) != node}


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_ball_hashing_components_match_all_pairs_reference(spark, radius):
    rng, fingerprints = random.Random(radius), set()
    for i in range(150):
        centre = rng.getrandbits(64)
        fingerprints |= {
            centre,
            centre ^ sum(1 << bit for bit in rng.sample(range(64), i % 6)),
        }
    fingerprints |= {0, 1 << 63, 2**64 - 1, 7 << 61, 1 | 1 << 31 | 1 << 47}
    fingerprints = list(map(signed, fingerprints))
    edges = find_spanning_edges(
        create_df(spark, zip(fingerprints), "fingerprint long"), radius
    ).collect()
    assert {tuple(sorted(edge)) for edge in edges} <= set(
        find_pairs_within_radius(fingerprints, radius)
    )
    assert reference_components(edges) == reference_components(
        find_pairs_within_radius(fingerprints, radius)
    )


def test_connects_dense_cluster_without_emitting_all_pairs(spark):
    fingerprints = [
        sum(1 << 4 * bit for bit in bits)
        for size in range(4)
        for bits in combinations(range(15), size)
    ]
    edges = find_spanning_edges(
        create_df(spark, zip(fingerprints), "fingerprint long")
    ).collect()
    assert reference_components(edges) == dict.fromkeys(fingerprints[1:], 0)
    assert len({tuple(sorted(edge)) for edge in edges}) < len(
        find_pairs_within_radius(fingerprints, 3)
    )


@pytest.fixture(scope="module")
def rows():
    base_text = generate_text(0, 600)
    near_duplicates = [
        (100 + i, f"{base_text} {generate_text(i, i)}") for i in range(12)
    ]
    duplicates = [
        (200 + i, generate_text(1, 40).upper() if i % 2 else generate_text(1, 40))
        for i in range(300)
    ]
    return [
        *make_edge_case_documents(),
        *near_duplicates,
        *duplicates,
        (None, base_text),
        (1, "one"),
        (2, "One  two"),
        (3, "É"),
        (4, "é"),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    """Return (doc_id, fingerprint, minimum fingerprint in group, minimum doc_id in group) for each row."""
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    roots = reference_components(
        find_pairs_within_radius([fingerprint for _, fingerprint in fingerprints], 3)
    )
    grouped = [
        (doc_id, fingerprint, roots.get(fingerprint, fingerprint))
        for doc_id, fingerprint in fingerprints
    ]
    min_id_by_root = {
        root: doc_id
        for doc_id, _, root in sorted(
            (row for row in grouped if row[0] is not None), reverse=True
        )
    }
    return [(*row, min_id_by_root.get(row[2])) for row in grouped]


def test_groups_match_reference_for_duplicates_and_edge_cases(spark, rows, expected):
    actual = find_near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, fingerprint, component_id)
        for doc_id, fingerprint, _, component_id in expected
    )
    assert len({row.fingerprint for row in actual if row.component_id == 100}) > 1


def test_deduplication_keeps_one_row_per_group(spark, rows, expected):
    docs = documents(spark, rows)
    deduped_rows = drop_near_duplicates(docs).collect()
    assert set(deduped_rows) <= set(docs.collect())
    assert sorted_rows(row[:1] for row in deduped_rows) == sorted_rows(
        group[1:] for group in {row[2:] for row in expected}
    )

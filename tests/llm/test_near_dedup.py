"""Tests for SimHash, Hamming ball hashing and connected components against brute force."""

import random
from itertools import combinations

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from martflow.llm.components import connected_components
from martflow.llm.near_dedup import (
    find_hamming_edges,
    drop_near_duplicates,
    find_near_duplicates,
    shingle_simhash,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_unchanged_rows,
    clustered_fingerprints,
    distance,
    documents,
    random_text,
    signed,
)
from tests.support import row_multiset, create_df


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return signed(
        sum((2 * sum(h >> i & 1 for h in hashes) > len(hashes)) << i for i in range(64))
    )


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def reference_near_duplicate_groups(fingerprints, radius):
    return groups(
        fingerprints,
        [pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius],
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.text("aBÉ  \t\n\x0b\x1c\u00a0", max_size=40))
def test_shingle_simhash_matches_reference(text):
    assert shingle_simhash(text.encode(), 4) == reference_simhash(text)


@pytest.mark.parametrize(
    "radius, bucket", [(0, 9), (1, 130), (3, 1 << 21), (4, 1 << 21)]
)
def test_edges_are_within_radius_and_match_brute_force_components(
    spark, radius, bucket
):
    fingerprints = clustered_fingerprints(radius, 150)
    edges = find_hamming_edges(
        create_df(zip(fingerprints), "fingerprint bigint"), radius, bucket
    ).collect()
    assert all(distance(*edge) <= radius for edge in edges) and len(set(edges)) == len(
        edges
    )
    assert groups(fingerprints, edges) == reference_near_duplicate_groups(
        fingerprints, radius
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(800, 850)),
        (700, 700),
    ]
    roots = connected_components(create_df(2 * edges, "a bigint, b bigint"))
    expected = [(node, -100) for node in range(-99, 100)]
    assert row_multiset(roots) == row_multiset(
        [*expected, *((node, 800) for node in [*range(801, 850), 900])]
    )


def test_clusters_near_duplicates_and_keeps_one_document_per_component(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 + i, f"{random_text(i % 3, 600)} {random_text(i, i % 7)}")
            for i in range(40)
        ),
    ]
    fingerprints = {text: reference_simhash(text) for _, text in rows}
    components = reference_near_duplicate_groups(set(fingerprints.values()), 4)

    def get_component_id(text):
        ids = (
            i
            for i, other in rows
            if fingerprints[other] in components[fingerprints[text]] and i is not None
        )
        return min(ids, default=None)

    docs = documents(rows)
    result = find_near_duplicates(docs)["doc_id", "fingerprint", "component_id"]
    assert row_multiset(result) == row_multiset(
        (doc_id, fingerprints[text], get_component_id(text)) for doc_id, text in rows
    )
    assert max(map(len, components.values())) > 3
    deduplicated = assert_unchanged_rows(drop_near_duplicates(docs), docs)
    assert row_multiset(
        (components[fingerprints[text]],) for _, text in deduplicated
    ) == row_multiset(zip(set(components.values())))
    assert all(doc_id == get_component_id(text) for doc_id, text in deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents([])).collect() == []

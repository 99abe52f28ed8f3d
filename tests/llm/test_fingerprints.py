"""Tests for SimHash against a naive reference, and block-table search against brute force."""

import math
from collections import Counter
from itertools import combinations, permutations

import pytest
import xxhash

from martflow.llm.fingerprints import (
    find_near_fingerprints,
    simhash_fingerprints,
    table_masks,
    with_neighbour_stats,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    clustered_fingerprints,
    distance,
    documents,
    random_text,
    signed,
)
from tests.support import row_multiset, create_df


def reference_simhash(text):
    words, bit_sums = (text or "").lower().encode().split(), [0] * 64
    term_counts = Counter(
        tuple(words[i : i + 2]) for i in range(max(len(words) - 1, bool(words)))
    )
    for term, frequency in term_counts.items():
        term_hash, weight = 42, int(16 * (1 + math.log(frequency)))
        for word in term:
            term_hash = xxhash.xxh64_intdigest(word, term_hash)
        bit_sums = [
            total + (weight if term_hash >> i & 1 else -weight)
            for i, total in enumerate(bit_sums)
        ]
    return signed(sum((total > 0) << i for i, total in enumerate(bit_sums)))


def test_fingerprints_match_weighted_simhash_reference(spark):
    rows = [*EDGE_CASE_ROWS, (20, "a b a b a b c d a b"), (21, "a tied vote")]
    fingerprints = simhash_fingerprints(documents(rows), carry=["size"])
    assert row_multiset(fingerprints) == row_multiset(
        (i, "untouched", reference_simhash(text)) for i, text in rows
    )
    assert_native_plan(fingerprints)


def test_small_edit_to_long_text_gives_small_hamming_distance(spark):
    rows = [
        (1, random_text(1, 300_000)),
        (2, random_text(1, 295_000)),
        (3, random_text(2, 500)),
    ]
    fingerprints = dict(simhash_fingerprints(documents(rows)).collect())
    assert (
        distance(fingerprints[1], fingerprints[2]) < 8
        and distance(fingerprints[1], fingerprints[3]) > 20
    )


@pytest.mark.parametrize("key_bits", [24, 32, 40])
def test_at_least_one_table_key_is_unchanged_by_three_bit_flips(key_bits):
    masks = table_masks(3, key_bits)
    for flipped_bits in combinations([1 << bit for bit in (*range(12), 63)], 3):
        assert any(sum(flipped_bits) & mask == 0 for mask in masks)


@pytest.mark.parametrize("radius, tile_size", [(3, 512), (4, 5)])
def test_search_finds_each_near_pair_once_regardless_of_tile_size(
    spark, radius, tile_size
):
    fingerprints = clustered_fingerprints(radius, 200)
    df = create_df(
        enumerate([*fingerprints, *fingerprints[:9], None]),
        "doc_id bigint, fingerprint bigint",
    )
    expected = [
        (a, b, distance(a, b))
        for a, b in permutations(fingerprints, 2)
        if distance(a, b) <= radius
    ]
    result = find_near_fingerprints(df, radius, tile_size)
    assert row_multiset(result) == row_multiset(expected)
    assert_native_plan(result)


def test_neighbour_stats_count_exact_and_near_duplicates(spark):
    rows = [(5, 0), (5, 0), (None, 0b111), (2, 0b1111), (3, -1), (4, None)]
    result = with_neighbour_stats(create_df(rows, "doc_id bigint, fingerprint bigint"))
    assert row_multiset(result.drop("fingerprint")) == row_multiset(
        [(5, 2, 5), (5, 2, 5), (None, 3, 2), (2, 1, 2), (3, 0, 3), (4, None, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert with_neighbour_stats(simhash_fingerprints(documents([]))).collect() == []

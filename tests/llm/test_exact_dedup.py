"""Tests for tree-merge exact deduplication against a reference that groups by text."""

from collections import defaultdict
from hashlib import sha256

import pytest

from martflow.llm import exact_dedup, jobs
from martflow.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    assert_unchanged_rows,
    documents,
)
from tests.support import assert_matches_spec, row_multiset

ROWS = [
    *EDGE_CASE_ROWS,
    (20, "É"),
    (21, "é"),
    (22, "tie"),
    (22, "TIE"),
    *((100 + i, "hot" if i % 3 == 0 else f"Text {i % 41}") for i in range(300)),
]


def folded(text):
    return (text or "").encode().lower()


def expected_rows(rows, select_id):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[folded(text)].append(doc_id)
    for text, ids in groups.items():
        keep_id = select_id((i for i in ids if i is not None), default=None)
        yield from (
            (i, keep_id, len(ids), i == keep_id, sha256(text).hexdigest()) for i in ids
        )


@pytest.mark.parametrize(
    "keep, pick, fan_in", [("smallest", min, 2), ("largest", max, 3)]
)
def test_multilevel_merge_of_short_runs_finds_duplicate_groups(
    spark, keep, pick, fan_in
):
    docs = documents(ROWS).repartition(11)
    result = find_exact_duplicates(
        docs, keep, compare_texts=False, fan_in=fan_in, run_entries=40
    )
    assert row_multiset(result.drop("text_key")) == row_multiset(
        expected_rows(ROWS, pick)
    )
    assert_native_plan(result)


def test_keeps_one_row_per_normalized_text(spark):
    docs = documents(ROWS)
    deduplicated = assert_unchanged_rows(drop_exact_duplicates(docs, "largest"), docs)
    expected = {
        (keep_id, digest) for _, keep_id, _, _, digest in expected_rows(ROWS, max)
    }
    assert row_multiset(
        (doc_id, sha256(folded(text)).hexdigest()) for doc_id, text in deduplicated
    ) == row_multiset(expected)


def test_hash_collisions_are_detected_and_not_merged(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda *_: exact_dedup.F.lit("00" * 32))
    docs = documents([(1, "aa"), (2, "bb"), (3, "aa"), (4, "bb")])
    result = find_exact_duplicates(docs, compare_texts=False)
    assert row_multiset(result["doc_id", "keep_id"]) == row_multiset(
        [(1, 1), (2, 2), (3, 1), (4, 2)]
    )
    with pytest.raises(RuntimeError, match="different texts"):
        find_exact_duplicates(docs)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents([])).collect() == []


def test_job_matches_sql_spec(spark, sample_dir):
    assert_matches_spec(
        jobs.exact_duplicates, jobs.exact_duplicates(spark, sample_dir), sample_dir
    )

"""Tests for the corpus jobs with production settings, on sample documents and edge-case rows."""

from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from martflow.llm import jobs
from martflow.llm.pieces import decode_pieces
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.llm.test_near_dedup import reference_near_duplicate_groups, reference_simhash
from tests.llm.test_pii import RULES, reference_pii_spans
from tests.llm.test_token_counts import load_reference_token_counter
from tests.support import row_multiset, arrow_to_tuples


@pytest.fixture(scope="module")
def rows(sample_dir):
    """Return a ``(doc_id, text, source)`` tuple for each document."""
    sample = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [*arrow_to_tuples(sample), *((*row, None) for row in EDGE_CASE_ROWS)]


@pytest.fixture(scope="module")
def corpus_dir(spark, rows, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    documents(rows, "source string").write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def test_source_mix_is_within_one_document_of_each_target(spark, rows, corpus_dir):
    mix = jobs.source_mix(spark, corpus_dir).collect()
    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows]
    assert row_multiset((row.doc_id, row.size) for row in mix) == row_multiset(sizes)
    assert all(0 <= row.taken <= 2 * row.size for row in mix)

    rows_by_source = defaultdict(list)
    for row in mix:
        rows_by_source[row.source, row.source_size, row.target].append(row)
    assert sum(target for *_, target in rows_by_source) == pytest.approx(
        1.5 * sum(n for _, n in sizes)
    )
    for (_, source_size, target), source_rows in rows_by_source.items():
        assert (
            source_size == sum(row.size for row in source_rows)
            and target <= 2 * source_size
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_pii_counts_and_span_digests_match_reference(spark, rows, corpus_dir):
    def summarize_pii(text):
        spans = reference_pii_spans(text or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in RULES)
        return *counts, sha256(serialized_spans.encode()).hexdigest()

    actual = jobs.personal_data(spark, corpus_dir).collect()
    assert row_multiset(row[:6] for row in actual) == row_multiset(
        (i, *summarize_pii(text)) for i, text, _ in rows
    )
    assert any(row.spans for row in actual)


def test_flags_documents_exceeding_context_length(spark, rows, corpus_dir):
    count_tokens = load_reference_token_counter(
        jobs.tokenizer_path(jobs.COUNTING_TOKENIZER)
    )
    expected_counts = [
        (i, len((text or "").encode()), count_tokens(text or "")) for i, text, _ in rows
    ]
    assert row_multiset(jobs.token_counts(spark, corpus_dir)) == row_multiset(
        (*r, r[2] > 2048) for r in expected_counts
    )


def test_near_duplicates_are_labelled_with_min_doc_id_in_component(
    spark, rows, corpus_dir
):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, _ in rows]
    components = reference_near_duplicate_groups(
        {fingerprint for _, fingerprint in fingerprints}, 4
    )

    def get_component_id(fingerprint):
        return min(
            (
                i
                for i, other in fingerprints
                if other in components[fingerprint] and i is not None
            ),
            default=None,
        )

    expected = [
        (i, f"{fingerprint % 2**64:016x}", get_component_id(fingerprint))
        for i, fingerprint in fingerprints
    ]
    assert row_multiset(
        jobs.near_duplicates(spark, corpus_dir).drop("kept")
    ) == row_multiset(expected)


def test_sampled_pieces_decode_to_original_documents(spark, rows, corpus_dir):
    encoded = jobs.sampled_pieces(spark, corpus_dir).filter("lossless")
    decoded = decode_pieces(encoded, jobs.tokenizer_path(jobs.PIECE_MODEL))
    assert row_multiset(decoded) == row_multiset(row[:2] for row in rows)

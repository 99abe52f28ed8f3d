"""Tests for exact license matching against a sliding window, and fuzzy matching on known edits."""

import random
import re

import pytest

from martflow.llm import jobs
from martflow.llm.license_templates import KEY_PHRASES, Template
from martflow.llm.licenses import find_licenses
from tests.llm.support import EDGE_CASE_ROWS, assert_native_plan, documents, random_text
from tests.support import row_multiset, get_executed_plan

# Synthetic license text.
LICENSE_WORDS = random_text(7, 40).split()


def words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_license_matches(text, templates):
    tokens = words(text)
    patterns = [words(template.text) for template in templates]
    return len(tokens), tuple(
        (start, start + len(pattern), template_index)
        for start in range(len(tokens))
        for template_index, pattern in sorted(
            enumerate(patterns), key=lambda item: len(item[1])
        )
        if tokens[start : start + len(pattern)] == pattern
    )


def test_finds_all_occurrences_of_exact_templates(spark):
    custom_templates = [
        Template("periodic", "cc by cc by cc", exact=True),
        Template("word", "by", exact=True),
    ]
    templates = [*KEY_PHRASES, *custom_templates]
    fragments = [
        "CC BY ",
        "cc-",
        "by.",
        "General Public\n",
        "license ",
        "all rights reserved",
        *"é ",
    ]
    rng = random.Random(0)
    rows = [(100 + i, "".join(rng.choices(fragments, k=i % 15))) for i in range(300)]
    rows += [
        *EDGE_CASE_ROWS,
        *2 * [(None, "cc by")],
        (50, random_text(1, 20_000) + " cc by"),
    ]
    result = find_licenses(documents(rows), templates)
    actual = [
        (i, size, tuple(span[:3] for span in spans))
        for i, size, spans in result.collect()
    ]
    assert row_multiset(actual) == row_multiset(
        (i, *reference_license_matches(text, templates)) for i, text in rows
    )
    assert_native_plan(result)


@pytest.mark.parametrize("k", [1, 2, 3])
def test_word_delimiters_and_case_folding_are_ascii_only(spark, k):
    # The templates and texts are synthetic.
    templates = [
        Template("own", text, exact=True) for text in ("Émile keeps it", "zone 9")
    ]
    texts = [f"{chr(code)}ZONE{chr(code)}9{chr(code)}" for code in range(0x180)]
    texts += [
        "ÉMILE KEEPS IT",
        "émile keeps it",
        "Émile \N{KELVIN SIGN}eeps it",
        "Émile keeps",
    ]
    rows = [*enumerate(texts, 100), *EDGE_CASE_ROWS, *2 * [(None, "zone 9")]]
    result = find_licenses(documents(rows), templates, k)
    actual = [
        (i, size, tuple(span[:3] for span in spans))
        for i, size, spans in result.collect()
    ]
    assert row_multiset(actual) == row_multiset(
        (i, *reference_license_matches(text, templates)) for i, text in rows
    )


def test_out_of_vocabulary_ngrams_are_filtered_before_join(spark):
    plan = get_executed_plan(
        find_licenses(documents([(1, random_text(2, 50))]), KEY_PHRASES)
    )
    join_subplan = plan.rpartition("BroadcastHashJoin [hash")[2]
    assert re.search(
        r"Filter .* IN \(all,cc,general\).* IN \(by,public,rights\)", join_subplan
    )


def test_fuzzy_matching_merges_nearby_diagonals_and_verifies_spans(spark):
    cases = {
        "copied": (LICENSE_WORDS, [(1, 41, 1.0)]),
        "inserted": (
            [*LICENSE_WORDS[:20], "not", "ever", *LICENSE_WORDS[20:]],
            [(1, 43, 0.95)],
        ),
        "dropped": (
            [*LICENSE_WORDS[:10], *LICENSE_WORDS[12:25], *LICENSE_WORDS[27:]],
            [(1, 37, 0.9)],
        ),
        "replaced": (
            [*LICENSE_WORDS[:20], "other", *LICENSE_WORDS[21:]],
            [(1, 41, 0.975)],
        ),
        "twice": (2 * LICENSE_WORDS, [(1, 41, 1.0), (41, 81, 1.0)]),
        "at the limit": (LICENSE_WORDS[:32], [(1, 33, 0.8)]),
        "too short": (LICENSE_WORDS[:31], []),
        "reordered": (
            [
                *LICENSE_WORDS[:8],
                *LICENSE_WORDS[14:20],
                *LICENSE_WORDS[8:14],
                *LICENSE_WORDS[20:],
            ],
            [],
        ),
    }
    docs = documents(
        enumerate(" ".join(["x", *tokens, "y"]) for tokens, _ in cases.values())
    )
    rows = sorted(
        find_licenses(docs, [Template("grant", " ".join(LICENSE_WORDS))]).collect()
    )
    for row, (name, (_, expected)) in zip(rows, cases.items(), strict=True):
        assert [
            (s.start, s.end, round(s.similarity, 9)) for s in row.spans
        ] == expected, name


def test_job_reports_key_phrase_and_additional_license_labels(spark, tmp_path):
    rows = [
        (1, "Under CC BY-NC 4.0. All rights reserved."),
        (2, "The MIT License"),
        (3, None),
    ]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(jobs.license_findings(spark, str(tmp_path)).collect()) == [
        (1, 9, 2, 1, 6, "cc-by,reserved", "cc-by,cc-by-nc,reserved", 1.0),
        (2, 3, 0, None, None, "", "mit", 1.0),
        (3, 0, 0, None, None, "", "", 0.0),
    ]


def test_empty_input_returns_no_rows_and_empty_template_raises(spark):
    assert find_licenses(documents([])).collect() == []
    with pytest.raises(ValueError, match="words"):
        find_licenses(documents([]), [Template("void", "...")])

"""Test PII seed matches against reference regexes, and discovery against injected identifiers.

All addresses, numbers and identifiers here are synthetic test data.
"""

import random
import re

from pyspark.sql import functions as F

from martflow.llm.pii import find_pii, redact
from tests.llm.support import EDGE_CASE_ROWS, assert_native_plan, documents
from tests.support import row_multiset, create_df


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_digits = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(value)))
    )
    return 12 <= len(digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}
FRAGMENTS = [
    *(
        "a@b.example",
        "x.y+z@",
        "10.0.0.1",
        "256.1.1.1",
        "0000000000001.2.3.4",
        "99999999999.1.1.1",
    ),
    *(
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (555) 555-0100",
        "+12",
        "000000000000",
    ),
    *("\U0001f9e9", "é", "٣", "_", ".", "-", "@", " ", " ", " word ", "\n", "7"),
]


def reference_pii_spans(text):
    matches = [
        (match.start(), rule_index, (kind, *match.span()))
        for rule_index, (kind, (pattern, is_valid)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return tuple(span for *_, span in sorted(matches))


def collect_spans(df):
    return [(row.doc_id, tuple(span[:3] for span in row.spans)) for row in df.collect()]


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices(FRAGMENTS, k=i % 12))) for i in range(600)]
    result_df = find_pii(documents(rows), rounds=0)
    assert dict(collect_spans(result_df)) == {
        i: reference_pii_spans(text) for i, text in rows
    }
    assert_native_plan(result_df)


def test_pattern_bootstrapping_discovers_identifiers_across_rounds(spark):
    handles = [f"handle{i:03d}" for i in range(16)]
    texts = [
        *(f"Reach me at: user{i}@mail.example" for i in range(150)),
        *(f"reach me at: {handle}" for handle in handles),
        *(f"ping {handle}" for handle in handles),
        *(f"build {i}.0.300.1" for i in range(20)),
        *200 * ["build 1.2.3.4"],
        "reach me at: 4111111111111112",
        "build nightly77",
        "ping second-hand42",
    ]

    def discover_identifiers(rounds):
        doc_spans = collect_spans(find_pii(documents(enumerate(texts)), rounds))
        return {
            texts[i][a:b]
            for i, spans in doc_spans
            for kind, a, b in spans
            if kind == "identifier"
        }

    assert discover_identifiers(rounds=1) == set(handles)
    assert discover_identifiers(rounds=3) == {*handles, "second-hand42"}


def test_handles_edge_cases_and_scans_long_texts_without_truncation(spark):
    prefixes = [
        "a" * 200_000,
        "1" * 200_000,
        "1 " * 100_000 + "x",
        "a1." * 70_000,
        "+1" * 50_000,
    ]
    rows = [(None, f"{prefix} a@b.example") for prefix in [*prefixes, "", ""]]
    expected = [(None, (("email", len(text) - 11, len(text)),)) for _, text in rows]
    actual = collect_spans(find_pii(documents([*EDGE_CASE_ROWS, *rows])))
    assert row_multiset(actual) == row_multiset(
        [*((doc_id, ()) for doc_id, _ in EDGE_CASE_ROWS), *expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_pii(documents([])).collect() == []


def test_redaction_fully_masks_overlapping_spans(spark):
    spans = [("phone", 2, 6), ("card", 3, 8), ("ip", 4, 5), ("email", 9, 10)]
    rows = [("é 234567 9!", spans), ("clean", []), ("unknown", None), (None, [])]
    df = create_df(
        rows, "text string, spans array<struct<kind:string, start:int, end:int>>"
    )
    assert row_multiset(
        df.select(redact(F.col("text"), F.col("spans")))
    ) == row_multiset(zip(["é [phone] [email]!", "clean", "unknown", None]))

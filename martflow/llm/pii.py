"""PII detection by bootstrapped contextual extraction, using only DataFrame operations.

Strict rules find the *seeds*: email addresses, IP addresses, card numbers and phone numbers. The
words around them are context *patterns*. Patterns and the values they surround form a bipartite
graph, which is scored iteratively: a pattern by the fraction of its distinct values that are known
PII, and an unknown value by its best trusted pattern. Values discovered in one round support new
patterns in the next. Matches that fail a rule's validation are *negatives*: they lower their
patterns' scores and are never reported, which prevents semantic drift to version and order numbers.

Texts are scanned once. Only positions, value hashes and a few words of context go downstream.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.corpus import DOCUMENT_KEY, repeat_rows, text_key
from martflow.llm.expressions import let
from martflow.operators.joins import broadcast_if_small, skew_join
from martflow.session import checkpoint

DISCOVERED_KIND = "identifier"

_MIN_IDENTIFIER_CHARS = 6
_CONTEXT_CHARS = 48
# Smoothing: each pattern is scored with this many extra non-PII values, so rare patterns rank low.
_PRIOR_VALUES = 2


class _Rule(NamedTuple):
    """A regex and a validator that returns true for a seed, false for a negative, or else null."""

    pattern: str
    check: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True)
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.when(F.length(_digits(value)).between(12, 19), checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.when(F.length(_digits(value)).between(9, 15), True)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching time
# linear and stack depth constant on very long runs of letters or digits.
_RULES = {
    "email": _Rule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": _Rule(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    "card": _Rule(r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": _Rule(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
SEED_KINDS = tuple(_RULES)

# Candidate identifiers: a token with a digit or an at sign, or digit groups with single spaces.
_CANDIDATE = r"(?<![\p{L}0-9._@+/-])[\p{L}._+/-]*+[0-9@](?:[._@+/-]*+[\p{L}0-9]|(?<=[0-9]) [0-9])*+"


def find_pii(
    docs: DataFrame, rounds: int = 3, min_confidence: float = 0.7
) -> DataFrame:
    """Find the PII spans in each text, learning context patterns from all of ``docs``.

    Args:
        rounds: Maximum number of bootstrapping iterations, starting from the seeds.
        min_confidence: Minimum score for a pattern to be trusted.

    Returns:
        One row per input row: ``doc_id``, ``text_key`` and ``spans``, an array of ``kind``,
        ``start``, ``end`` and ``confidence``. Offsets are zero-based code points, end exclusive.
        Seeds have one of ``SEED_KINDS`` and confidence 1; seeds of different kinds may overlap.
        Other spans have the kind ``DISCOVERED_KIND`` and never overlap another span. Spans are
        sorted by start, then by kind in the order listed.

    Null and empty texts have no spans. A null id is treated like any other. Duplicate rows get
    identical results, and repeated occurrences add no evidence. Other columns are ignored; empty
    input returns no rows.
    """
    mentions = checkpoint(_extract_mentions(docs))
    pii_values, count = _bootstrap(mentions, rounds, min_confidence)
    scored = skew_join(
        mentions, broadcast_if_small(pii_values, count), ["value"], "left"
    )

    is_pii = F.coalesce("is_seed", F.isnotnull("kind") & F.isnotnull("confidence"))
    kind_order = F.array_position(F.lit([*SEED_KINDS, DISCOVERED_KIND]), F.col("kind"))
    raw_spans = F.collect_list(
        F.when(is_pii, F.struct("start", kind_order, "kind", "end", "confidence"))
    )
    fields = ("kind", "start", "end", "confidence")
    spans = F.transform(
        F.sort_array(raw_spans), lambda s: F.struct(*(s[f].alias(f) for f in fields))
    )
    doc_spans = scored.groupBy(*DOCUMENT_KEY).agg(
        spans.alias("spans"), F.max("rows").alias("rows")
    )
    return repeat_rows(doc_spans, F.col("rows")).drop("rows")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``[kind]``, merging overlapping spans to mask them fully.

    A null text stays null, and null ``spans`` leave the text unchanged.
    """

    def mask_span(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        masked = F.concat(acc["text"], gap, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(
            F.when(span["start"] >= acc["end"], masked)
            .otherwise(acc["text"])
            .alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["end"] + 1))

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    return F.coalesce(F.aggregate(spans, initial, mask_span, append_remainder), text)


def _find_matches(text: Column, kind: str, pattern: str) -> Column:
    """Return all matches of ``pattern``, each with its context and the preceding gap's length."""

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: F.struct(
                F.lit(kind).alias("kind"),
                i.alias("number"),
                value.alias("found"),
                F.length(gaps[i]).alias("gap"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def add_context(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda bound_gaps: build_match_structs(values, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_context)


def _context_patterns(before: Column, after: Column) -> Column:
    """Extract a value's previous word, previous two words and next word, including punctuation."""
    word, gap = r"\p{L}++", r"[^\p{L}\p{N}]*+"
    before, after = (
        F.regexp_replace(F.lower(side), r"\s+", " ") for side in (before, after)
    )
    left = F.concat(before, F.lit("0"))
    right = F.concat(F.lit("0"), after)
    patterns = F.array(
        F.regexp_extract(left, rf"{word}{gap}0\z", 0),
        F.regexp_extract(left, rf"{word}{gap}{word}{gap}0\z", 0),
        F.regexp_extract(right, rf"\A0{gap}{word}", 0),
    )
    return F.array_remove(patterns, "")


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract seeds, negatives and candidates with offsets, plus a null-kind row per document.

    ``is_seed`` is true for seeds and false for negatives. ``rows`` counts a document's input rows.
    """
    text = F.col("text")
    kind = F.col("kind")
    match_text = F.col("found")
    regexes = {name: rule.pattern for name, rule in _RULES.items()} | {
        DISCOVERED_KIND: _CANDIDATE
    }
    matches = F.concat(
        *(_find_matches(text, name, pattern) for name, pattern in regexes.items())
    )
    matches = F.when(text.rlike("[0-9@]"), matches).otherwise(F.array())
    raw_matches = docs.select("doc_id", text_key(), "text").select(
        *DOCUMENT_KEY, F.inline(F.concat(matches, F.array(F.lit(None))))
    )
    checks = (
        F.when(kind == name, rule.check(match_text)) for name, rule in _RULES.items()
    )
    mentions = raw_matches.select(
        *DOCUMENT_KEY,
        "kind",
        "number",
        "gap",
        F.length(match_text).alias("length"),
        F.nvl2(match_text, F.xxhash64(match_text), F.xxhash64(*DOCUMENT_KEY)).alias(
            "value"
        ),
        F.coalesce(*checks).alias("is_seed"),
        F.when(
            kind.isNotNull(), _context_patterns(F.col("before"), F.col("after"))
        ).alias("patterns"),
    )
    deduplicated = mentions.groupBy(*mentions.columns).agg(F.count("*").alias("rows"))

    match_window = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("number")
    is_candidate = (kind == DISCOVERED_KIND) & (
        F.col("length") >= _MIN_IDENTIFIER_CHARS
    )
    with_offsets = (
        deduplicated.repartition(*DOCUMENT_KEY)
        .withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(match_window).cast("int")
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .filter(kind.isNull() | F.isnotnull("is_seed") | is_candidate)
    )
    # Resolve overlaps: seeds take precedence over negatives, and both over candidates.
    is_suppressed = F.when(
        kind == DISCOVERED_KIND, _overlaps(F.isnotnull("is_seed"))
    ).when(~F.col("is_seed"), _overlaps(F.col("is_seed")))
    resolved = with_offsets.withColumn("hidden", is_suppressed).filter(
        "hidden IS NOT TRUE"
    )
    return resolved.drop("number", "gap", "length", "hidden")


def _overlaps(condition: Column) -> Column:
    """Check whether a mention overlaps one in the same document that satisfies ``condition``."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY)
    max_prev_end = F.max(F.when(condition, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_start = F.min(F.when(condition, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    return (max_prev_end > F.col("start")) | (next_start < F.col("end"))


def _bootstrap(
    mentions: DataFrame, rounds: int, min_confidence: float
) -> tuple[DataFrame, int]:
    """Return each seed or discovered ``value`` with its ``confidence``, and the row count."""
    seeds = (
        mentions.filter("is_seed").selectExpr("value", "1D AS confidence").distinct()
    )
    pii_values = seeds = checkpoint(seeds)
    count = pii_values.count()
    edges = mentions.select(F.explode("patterns").alias("pattern"), "value", "is_seed")
    graph = checkpoint(
        edges.groupBy("pattern", "value").agg(F.max("is_seed").alias("is_seed"))
    )
    # Sum as decimals so that the score does not depend on row order.
    support = F.sum(F.col("confidence").cast("decimal(10, 9)")).cast("double")
    score = (support / (F.count("*") + _PRIOR_VALUES)).alias("score")
    for _ in range(rounds):
        scored = skew_join(
            graph, broadcast_if_small(pii_values, count), ["value"], "left"
        )
        trusted_patterns = (
            scored.groupBy("pattern")
            .agg(score)
            .filter(F.col("score") >= min_confidence)
        )
        discovered = skew_join(
            graph.filter("is_seed IS NULL"), trusted_patterns, ["pattern"]
        )
        value_scores = seeds.union(discovered.select("value", "score"))
        pii_values = checkpoint(
            value_scores.groupBy("value").agg(F.max("confidence").alias("confidence"))
        )
        count, prev_count = pii_values.count(), count
        if count == prev_count:
            break
    return pii_values, count

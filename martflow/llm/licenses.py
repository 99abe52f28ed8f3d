"""License text detection by diagonal voting, using only DataFrame operations.

Hashed n-grams of ``k`` words are joined to an index of template n-grams. Each hit votes for its
diagonal: its position in the text minus its position in the template. An exact copy puts all votes
on one diagonal; insertions and deletions shift later votes to a neighbouring one. Each locally
top-voted diagonal is merged with its neighbours, and the span they cover is verified by word-level
edit distance to the template.

Texts are read once, n-grams whose leading words match no template are filtered out before the
join, and only the hits are shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.corpus import DOCUMENT_KEY, repeat_rows, text_key
from martflow.llm.expressions import ascii_lower, let, text_or_empty
from martflow.llm.license_templates import TEMPLATES, Template
from martflow.operators.joins import broadcast_if_small

# Words are split on non-alphanumeric ASCII characters. These are listed individually because Java
# regex matches single characters with one table lookup but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)

# Leading words that must pass the prefilter before an n-gram is lowercased, hashed and joined.
_LEADING_WORDS = 2

# Each distinct template word is encoded as one character, so that Spark's levenshtein computes
# word-level edit distance.
_FIRST_SYMBOL, _OTHER_WORD = 0x100, "?"
_MAX_TEMPLATE_WORDS = 20_000

_GRAM_TYPE = "template int, template_position int, gram array<string>, symbols string"
_TEMPLATE_TYPE = "template int, label string, k int, max_edits int, wording string"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = 3,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Find every span of text that matches one of ``templates``.

    Matching ignores punctuation and ASCII case. A word matches only as part of a ``k``-word n-gram
    shared with the template, or of a full match if the template has fewer than ``k`` words.

    Returns:
        One row per input row: ``doc_id``, ``n_words`` and ``spans``, an array ordered by position.
        Each span has ``start`` and ``end`` (0-based word offsets, end exclusive), ``template`` (its
        index), ``label`` and ``similarity`` (1 - edit distance / template word count).

    Null and empty texts have no words and no spans. Ties go to the first diagonal. Null ids are
    processed normally, and duplicate rows get identical results. Other columns are ignored, and
    empty input returns no rows.
    """
    if k < 1 or not 0 < min_similarity <= 1 or not templates:
        raise ValueError(
            "Give templates, a positive k and a min_similarity above 0 and up to 1"
        )
    ngram_rows, template_rows = _build_template_index(templates, k, min_similarity)
    ngram_sizes = sorted({row["k"] for row in template_rows})
    hits = _match_ngrams(docs, ngram_rows, ngram_sizes)

    # Each document's sentinel row passes through as a diagonal with a null template. Its vote
    # count is the number of input rows for that document.
    diagonal = (F.col("position") - F.col("template_position")).alias("diagonal")
    diagonals = hits.groupBy(*DOCUMENT_KEY, "n_words", "template", diagonal).agg(
        F.count("*").alias("votes"),
        F.collect_set(F.struct("position", "symbols")).alias("hits"),
    )
    enriched = diagonals.join(
        _build_lookup_table(docs, template_rows, _TEMPLATE_TYPE), "template", "left"
    )
    bands = _merge_nearby_diagonals(enriched.repartition(*DOCUMENT_KEY))

    doc_spans = bands.groupBy(*DOCUMENT_KEY, "n_words").agg(
        F.sort_array(F.collect_list(_verified_span())).alias("spans"),
        F.max(F.when(F.isnull("template"), F.col("votes"))).alias("rows"),
    )
    return repeat_rows(doc_spans, F.col("rows")).select("doc_id", "n_words", "spans")


def _build_template_index(
    templates: Sequence[Template], k: int, min_similarity: float
) -> tuple[list[dict], list[dict]]:
    """Return the n-gram rows (``_GRAM_TYPE``) and template rows (``_TEMPLATE_TYPE``)."""
    ngram_rows, template_rows = [], []
    for template_id, template in enumerate(templates):
        words = re.findall(
            f"[^{_SEPARATORS}]+", template.text.encode().lower().decode()
        )
        if not 0 < len(words) <= _MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Template {template_id} must have 1 to {_MAX_TEMPLATE_WORDS} words"
            )
        symbols = {
            word: chr(_FIRST_SYMBOL + i) for i, word in enumerate(dict.fromkeys(words))
        }
        encoded_text, ngram_size = "".join(map(symbols.get, words)), min(k, len(words))
        max_edits = (
            0 if template.exact else int(round(len(words) * (1 - min_similarity), 9))
        )
        template_rows.append(
            {
                "template": template_id,
                "label": template.label,
                "k": ngram_size,
                "max_edits": max_edits,
                "wording": encoded_text,
            }
        )
        ngram_rows += (
            {
                "template": template_id,
                "template_position": i,
                "gram": words[i : i + ngram_size],
                "symbols": encoded_text[i : i + ngram_size],
            }
            for i in range(len(words) - ngram_size + 1)
        )
    return ngram_rows, template_rows


def _build_lookup_table(docs: DataFrame, rows: list[dict], schema: str) -> DataFrame:
    row_array = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return broadcast_if_small(docs.sparkSession.tvf.inline(row_array), len(rows))


def _match_ngrams(
    docs: DataFrame, ngram_rows: list[dict], ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return the template n-grams at each word ``position``, plus a sentinel row per document."""
    words = F.array_remove(F.split(text_or_empty(), f"[{_SEPARATORS}]+"), "")
    tokenized = docs.select("doc_id", text_key(), words.alias("words"))
    shifted = (
        F.slice("words", i + 1, F.size("words")).alias(f"w{i}")
        for i in range(ngram_sizes[-1])
    )
    windows = tokenized.select(
        *DOCUMENT_KEY,
        F.size("words").cast("long").alias("n_words"),
        F.concat(F.arrays_zip(*shifted), F.array(F.lit(None))).alias("windows"),
    ).select(
        *DOCUMENT_KEY,
        "n_words",
        F.posexplode_outer("windows").alias("position", "window"),
    )

    word_cols = [f"w{i}" for i in range(ngram_sizes[-1])]
    prefilters = (
        _passes_prefilter(
            F.col("window")[word_cols[i]], {row["gram"][i] for row in ngram_rows}
        )
        for i in range(min(ngram_sizes[0], _LEADING_WORDS))
    )
    candidates = windows.filter(
        F.isnull("window") | reduce(and_, prefilters)
    ).withColumns({name: ascii_lower(F.col("window")[name]) for name in word_cols})

    hashes = (
        F.when(F.col("length") == n, F.xxhash64(F.lit(n), *word_cols[:n]))
        for n in ngram_sizes
    )
    doc_ngrams = candidates.withColumn("length", F.explode(F.lit(list(ngram_sizes))))
    index = _build_lookup_table(docs, ngram_rows, _GRAM_TYPE).withColumn(
        "hash", F.xxhash64(F.size("gram"), "gram")
    )
    joined = doc_ngrams.withColumn("hash", F.coalesce(*hashes)).join(
        index, "hash", "left"
    )
    words_match = F.slice(F.array(*word_cols), 1, F.col("length")) == F.col("gram")
    is_sentinel = F.isnull("window") & (F.col("length") == ngram_sizes[0])
    return joined.filter(
        F.when(F.isnull("template"), is_sentinel).otherwise(words_match)
    )


def _passes_prefilter(word: Column, template_words: set[str]) -> Column:
    """Return a cheap predicate that accepts all ``template_words``, ignoring ASCII case."""
    # Spark's lower is several times faster than ascii_lower, but only equivalent for ASCII words.
    lower = F.lower if all(map(str.isascii, template_words)) else ascii_lower
    return lower(word).isin(sorted(template_words))


def _merge_nearby_diagonals(diagonals: DataFrame) -> DataFrame:
    """Keep diagonals with the most votes within ``max_edits``, merging all hits in that range."""
    # Normalize by each template's edit tolerance so that one range frame fits all templates.
    scaled_diagonal = F.col("diagonal") / (F.col("max_edits") + 0.5)
    window = (
        Window.partitionBy(*DOCUMENT_KEY, "template")
        .orderBy(scaled_diagonal)
        .rangeBetween(-1, 1)
    )
    rank_key = F.struct("votes", (-F.col("diagonal")).alias("earliness"))
    merged = diagonals.withColumns(
        {
            "is_peak": F.max(rank_key).over(window) == rank_key,
            "hits": F.flatten(F.collect_list("hits").over(window)),
        }
    )
    has_enough_hits = F.size("hits") * F.col("k") >= F.length("wording") - F.col(
        "max_edits"
    )
    return merged.filter(F.isnull("template") | (F.col("is_peak") & has_enough_hits))


def _verified_span() -> Column:
    """Return a merged diagonal's span if it is within ``max_edits`` of its template, else null."""

    def encode_hits(hits: Column) -> Column:
        def encode_segment(hit: Column, i: Column) -> Column:
            distance_to_next = F.get(hits, i + 1)["position"] - hit["position"]
            return F.rpad(
                hit["symbols"], F.coalesce(distance_to_next, "k"), _OTHER_WORD
            )

        return F.array_join(F.transform(hits, encode_segment), "")

    def verify_span(encoded_text: Column) -> Column:
        start = F.array_min("hits.position")
        edits = F.levenshtein(encoded_text, "wording")
        span = F.struct(
            start.alias("start"),
            (start + F.length(encoded_text)).alias("end"),
            "template",
            "label",
            (1 - edits / F.length("wording")).alias("similarity"),
        )
        return F.when(edits <= F.col("max_edits"), span)

    return let(let(F.sort_array("hits"), encode_hits), verify_span)

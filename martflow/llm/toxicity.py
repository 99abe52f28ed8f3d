"""Toxicity scoring with a factorization machine over hashed terms.

In addition to per-word weights, the model learns pairwise interactions as dot products of latent
vectors. This lets it score an insult combined with the name of a group higher than either alone.
Scoring takes a single pass over the texts, with no shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.corpus import limit_arrow_batch_size, sample_per_class, text_key
from martflow.llm.expressions import text_or_empty
from martflow.llm.factorization import FactorizationMachine, fit_factorization_machine
from martflow.operators.joins import broadcast_if_small
from martflow.operators.rows import first_per_key

THRESHOLD = 0.5

_TERM = r"[\p{L}\p{M}\p{N}]+"


def hashed_terms(text: Column) -> Column:
    """Return the distinct 32-bit hashes of the lowercased words in ``text``."""
    words = F.regexp_extract_all(F.lower(text), F.lit(_TERM), 0)
    return F.array_distinct(F.transform(words, lambda word: F.hash(word)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_terms: int = 1 << 17,
    rank: int = 4,
    steps: int = 300,
    seed: int = 0,
) -> FactorizationMachine:
    """Train on the full texts of ``docs`` using binary ``labels`` (``doc_id``, ``toxic``).

    Args:
        max_documents: Maximum training sample size, with half allotted to each class.
        max_terms: Maximum vocabulary size, which bounds the model sent to every task.
        rank: Dimension of each term's latent vector. Use 0 for a linear model.

    Rows with a null id or label are dropped. An id with multiple labels uses the maximum, and one
    with multiple texts is deduplicated. With no training examples, nothing is classified as toxic.
    """
    valid_df = labels.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "int(int(toxic) > 0) AS toxic"
    )
    doc_labels = valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = sample_per_class(doc_labels, "toxic", max_documents, seed)
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(sample, max_documents), "doc_id"
    )
    terms = hashed_terms(text_or_empty()).alias("terms")
    hashed_df = texts.select("doc_id", text_key(), "toxic", terms)
    examples = (
        first_per_key(hashed_df, ["doc_id"], ["text_key"]).toArrow().sort_by("doc_id")
    )
    term_sets = examples["terms"].combine_chunks()
    targets = examples["toxic"].to_numpy()
    del examples
    pa.default_memory_pool().release_unused()
    return fit_factorization_machine(term_sets, targets, rank, max_terms, steps, seed)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5) for each row.

    The score depends only on the text. Null and empty texts score the same as a text with no known
    words. Null ids and duplicate rows are scored normally. Other columns are ignored, and empty
    input returns no rows.
    """
    scored_df = limit_arrow_batch_size(docs).select(
        "doc_id", _score(model).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`score_toxicity` scores below ``threshold``."""
    return limit_arrow_batch_size(docs).filter(_score(model) < threshold)


def _score(model: FactorizationMachine) -> Column:
    @F.arrow_udf("double")
    def predict_probability(term_sets: pa.Array) -> pa.Array:
        return pa.array(model.predict(term_sets))

    return predict_probability(hashed_terms(text_or_empty()))

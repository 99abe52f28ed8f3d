"""Jobs that apply the corpus operators to the ``documents`` table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.corpus import is_held_out, read_documents, read_labels
from martflow.llm.exact_dedup import find_exact_duplicates
from martflow.llm.expressions import hex64
from martflow.llm.factorization import FactorizationMachine
from martflow.llm.language import fit_language_model, identify_languages
from martflow.llm.license_templates import KEY_PHRASES, TEMPLATES
from martflow.llm.licenses import find_licenses
from martflow.llm.mixing import plan_mix
from martflow.llm.near_dedup import find_near_duplicates
from martflow.llm.pieces import encode_pieces
from martflow.llm.pii import DISCOVERED_KIND, SEED_KINDS, find_pii
from martflow.llm.token_counts import count_tokens
from martflow.llm.toxicity import fit_toxicity_model, score_toxicity

# Production settings, shared with the corpus pipeline.
MIX_PARAMS = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2.0}
NEAR_DEDUP_PARAMS = {"shingle_words": 4, "max_distance": 4}
DEDUP_KEEP_POLICY = "largest"
CONTEXT_TOKENS = 2048
COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> FactorizationMachine:
    """Train on ``docs`` with the labels in ``data_dir``, excluding the 20% holdout set."""
    return fit_toxicity_model(
        docs, read_labels(docs.sparkSession, data_dir).filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    docs = read_documents(spark, data_dir)
    scores = score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix 1.5 times the corpus size.

    Source weights cycle through 5, 2 and 1, and each source is capped at two epochs.
    """
    return plan_mix(read_documents(spark, data_dir), **MIX_PARAMS).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as the one to keep."""
    return find_exact_duplicates(
        read_documents(spark, data_dir), DEDUP_KEEP_POLICY
    ).drop("text_key")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, a digest of its rule-based spans, and all its spans."""

    def serialize_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(items, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    seed_spans = F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)
    return find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in SEED_KINDS),
        F.sha2(serialize_spans(seed_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        count_spans(DISCOVERED_KIND).alias("n_discovered"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the 2,048-token context window."""
    path = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_documents(spark, data_dir), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking at Hamming distance <= 4."""
    return find_near_duplicates(
        read_documents(spark, data_dir), **NEAR_DEDUP_PARAMS
    ).select(
        "doc_id",
        hex64(F.col("fingerprint")).alias("fingerprint"),
        "component_id",
        "kept",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license key phrase positions, labels and highest similarity."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    key_phrase_ids = [TEMPLATES.index(phrase) for phrase in KEY_PHRASES]
    key_phrase_spans = F.filter(
        "spans", lambda span: span["template"].isin(key_phrase_ids)
    )
    return find_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(key_phrase_spans).cast("long").alias("n_base"),
        F.array_min(key_phrase_spans["start"]).cast("long").alias("first_word"),
        F.array_max(key_phrase_spans["start"]).cast("long").alias("last_word"),
        format_labels(key_phrase_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as sampled SentencePiece ids, with a round-trip decoding check."""
    model_path = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(read_documents(spark, data_dir), model_path)

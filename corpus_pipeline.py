"""Pipeline that builds a filtered, deduplicated, mixed and tokenized training corpus.

Each stage takes the session, the previous stage's output and the data directory. All stages
except the last preserve their input columns. See each stage's underlying operator for how it
handles nulls, empty and long texts, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martflow.llm import jobs
from martflow.llm.corpus import read_documents, repartition_if_small
from martflow.llm.exact_dedup import drop_exact_duplicates
from martflow.llm.mixing import mix_sources
from martflow.llm.near_dedup import drop_near_duplicates
from martflow.llm.pieces import encode_pieces
from martflow.llm.toxicity import drop_toxic
from martflow.session import resolve_output_dir
from martflow.sources.files import glob


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labels in ``sf_dir`` and drop the documents it scores as toxic."""
    return drop_toxic(docs, jobs.train_toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs, jobs.DEDUP_KEEP_POLICY)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, **jobs.NEAR_DEDUP_PARAMS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return mix_sources(docs, **jobs.MIX_PARAMS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into SentencePiece ids using subword sampling."""
    return encode_pieces(docs, jobs.tokenizer_path(jobs.PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the encoded corpus.

    Each stage's output is written to Parquet and read back. An ``output_dir`` holds one build of
    the corpus: rerunning with the same directory resumes after the last completed stage.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        # Write each attempt to a new subdirectory so partial output never needs cleaning up.
        markers = glob(spark, f"{base_dir}/{name}/*/_SUCCESS")
        path = (
            markers[0].removesuffix("_SUCCESS")
            if markers
            else f"{base_dir}/{name}/{uuid4()}"
        )
        if not markers:
            stage(spark, docs, sf_dir).write.parquet(path)
        stage_df = spark.read.parquet(path)
        docs = repartition_if_small(stage_df)
    return stage_df

"""Corpus preprocessing pipeline: toxicity and language filtering, deduplication, decontamination and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir` is the directory
containing the `documents`, `labels` and `benchmark` tables. Both classifiers are trained on those tables. Filtering
stages preserve all input columns regardless of their names, and every stage accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellgauge.llm.decontamination import drop_leaks
from cellgauge.llm.jaccard_join import drop_near_duplicates
from cellgauge.llm.language_id import filter_known_languages
from cellgauge.llm.piece_coding import encode_pieces
from cellgauge.llm.piece_model import PieceModel
from cellgauge.llm.queries import (
    train_language_model,
    read_corpus_table,
    train_toxicity_model,
)
from cellgauge.llm.toxicity import drop_toxic_documents
from cellgauge.runtime import release_materialized, materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic. Null and empty texts are kept; duplicate rows are kept or dropped together."""
    return drop_toxic_documents(docs, train_toxicity_model(spark, sf_dir))


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows written in one of the corpus languages. Null texts and texts with no letters are dropped."""
    return filter_known_languages(docs, train_language_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID. Rows with a null ID or no words are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark item. Null and empty texts are kept; duplicates are kept or dropped together."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `(doc_id, ids, n_tokens, lossless)` for each row. Null and empty texts produce no token IDs."""
    return encode_pieces(docs, PieceModel.load())


STAGES = [
    ("toxicity", filter_toxicity),
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        release_materialized(previous_docs)
    return docs

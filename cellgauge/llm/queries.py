"""Entry points that take `(spark, folder)` and run each corpus operator over the full Parquet tables in that folder.

The tables are `documents`, `labels`, `benchmark`, `embeddings` and `pages`. The SQL constants are brute-force DuckDB
reference implementations of two of the queries.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from cellgauge.filesystem import escape_glob
from cellgauge.llm.decontamination import flag_leaks
from cellgauge.llm.embedding_dedup import find_embedding_components
from cellgauge.llm.frames import limit_arrow_batch_size
from cellgauge.llm.jaccard_join import find_jaccard_components
from cellgauge.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from cellgauge.llm.piece_coding import encode_pieces
from cellgauge.llm.piece_model import PieceModel
from cellgauge.llm.sharding import assign_shards, link_exact_duplicates
from cellgauge.llm.token_counts import count_tokens
from cellgauge.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from cellgauge.llm.warc import (
    pages_to_responses,
    read_archives,
    resolve_revisits,
    write_archives,
)
from cellgauge.runtime import create_scratch_folder

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE sound AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM sound a JOIN sound b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) END >= 0.95
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' '))
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT overlap.doc_id, other FROM overlap JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table. Rows are large, so this also applies `limit_arrow_batch_size` to the session."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(escape_glob(f"{folder}/{table_name}.parquet"))


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the labels of an 80% training split of the documents."""
    labels_df = read_corpus_table(spark, folder, "labels").filter(
        ~_is_toxicity_holdout()
    )
    return fit_toxicity_model(read_corpus_table(spark, folder, "documents"), labels_df)


def train_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Fit a language identification model on a 75% training split of the documents."""
    return fit_language_model(
        read_corpus_table(spark, folder, "documents").filter(~_is_language_holdout())
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95 and its near-duplicate group."""
    return find_embedding_components(read_corpus_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out for model evaluation."""
    scored_df = score_toxicity(
        read_corpus_table(spark, folder, "documents"),
        train_toxicity_model(spark, folder),
    )
    return scored_df.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def piece_encodings(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    return encode_pieces(
        read_corpus_table(spark, folder, "documents"), PieceModel.load(model_path)
    )


def archived_pages(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC archives, in a scratch folder by default, and return their records."""
    output_path = output_path or f"{create_scratch_folder(spark, 'warc')}/archives"
    write_archives(
        pages_to_responses(
            read_corpus_table(spark, folder, "pages"), datetime.now(UTC)
        ),
        output_path,
    )
    records_df = resolve_revisits(
        read_archives(spark, output_path, with_payloads=False)
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_shards(
    spark: SparkSession, folder: str, balance_by: str = "bytes"
) -> DataFrame:
    """Assign documents to 16 balanced shards, co-locating exact duplicates.

    Adding a shard requires a full reassignment, so `grown_shard` is null.
    """
    documents_df = read_corpus_table(spark, folder, "documents")
    assigned_df = assign_shards(
        documents_df, link_exact_duplicates(documents_df), law=balance_by
    ).withColumn("law", lit(balance_by))
    return assigned_df.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "INT(NULL) AS grown_shard",
    )


def token_counts(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's pre-token and SentencePiece token counts."""
    return count_tokens(
        read_corpus_table(spark, folder, "documents"), PieceModel.load(model_path)
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using Jaccard similarity >= 0.8 on five-word shingles."""
    return find_jaccard_components(read_corpus_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the benchmark items found in each document."""
    return flag_leaks(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    predictions_df = identify_languages(
        read_corpus_table(spark, folder, "documents"),
        train_language_model(spark, folder),
    )
    return predictions_df.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


def _is_toxicity_holdout() -> Column:
    return _id_checksum() % 5 == 0


def _is_language_holdout() -> Column:
    return _id_checksum() % 4 == 2


def _id_checksum() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary"))

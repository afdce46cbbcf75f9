"""Spark and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from cellgauge.llm.arrays import lengths_to_offsets
from cellgauge.operators.skew import with_preceding_aggregate
from cellgauge.runtime import materialize, materialize_with_aggregates

# Text is processed in chunks of about this size so that the intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 256 * 1024
CHUNK_ROWS = 2048
BATCH_BYTES = 8 << 20
# Maximum number of row keys (16 bytes each) to broadcast. Larger key sets use a shuffle join.
BROADCAST_KEYS = 500_000

TextChunks = Iterator[list[str]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python workers at `BATCH_BYTES`, unless the session already sets a limit.

    Spark's default of 10,000 rows is tens of megabytes of documents, and each task holds several copies of a batch
    outside the JVM heap, where they count against the executor's memory overhead. This does not affect results.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("string"), lit("")
    ).cast("binary")


def iter_values(values: pa.Array) -> Iterator:
    """Iterate over an Arrow array without converting all of its values to Python objects at once."""
    for start in range(0, len(values), 256):
        yield from values[start : start + 256].to_pylist()


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> TextChunks:
    """Split an array of `to_utf8_bytes` values into chunks of whole texts. Invalid UTF-8 is decoded as U+FFFD."""
    # Python workers are reused, so each memory pool would otherwise retain its peak allocation from earlier tasks.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield [text.decode(errors="replace") for text in iter_values(texts[start:end])]
        start = end


def iter_row_chunks(
    batches: Iterator[pa.RecordBatch], **limits: int
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Apply `iter_text_chunks` to the `text` column, yielding `(rows, texts)` for each chunk."""
    for batch in batches:
        start = 0
        for texts in iter_text_chunks(batch["text"], **limits):
            yield batch.slice(start, len(texts)), texts
            start += len(texts)


def to_record_batches(
    sized_rows: Iterator[tuple[dict, int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer `(row, estimated size in bytes)` pairs into record batches of a few megabytes."""
    rows, buffered_bytes = [], 0
    for row, size in sized_rows:
        rows.append(row)
        buffered_bytes += size
        if buffered_bytes >= 16 * CHUNK_BYTES or len(rows) == CHUNK_ROWS:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def map_texts(
    text: Column | str,
    func: Callable[[TextChunks], Iterator[pa.Array]],
    return_type: str,
    **limits: int,
) -> Column:
    """Apply `func` to each partition's text chunks as an Arrow UDF. `func` must produce one value per text."""

    @arrow_udf(return_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            texts for batch in batches for texts in iter_text_chunks(batch, **limits)
        )

    return map_texts_udf(to_utf8_bytes(text))


def document_row_key() -> Column:
    """Return a composite key that distinguishes rows even when `doc_id` is null or shared by different texts."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(to_utf8_bytes("text")).alias("text_hash"),
    )


def filter_by_row_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents to a column of `document_row_key` values.

    Texts are shuffled only if there are too many keys to broadcast.
    """
    keys, stats = materialize_with_aggregates(keys.toDF("key"), "keys", rows=count("*"))
    # Both join strategies produce a row order that is deterministic across task retries.
    hinted_keys = (
        broadcast(keys) if stats["rows"] <= BROADCAST_KEYS else keys.hint("merge")
    )
    return documents.join(hinted_keys, document_row_key() == keys["key"], how)


def with_row_index(rows: DataFrame, name: str, *order: str) -> DataFrame:
    """Add a zero-based global row index, sorted by `order`. Only the per-partition counts go through a single task."""
    partitioned = materialize(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    indexed = with_preceding_aggregate(
        partitioned, name, F.sum, lit(1), keys=[], block=col("_range"), order=order
    )
    return indexed.fillna(0, name).drop("_range")

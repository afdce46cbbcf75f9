"""Replay a stored table as a stream to run a streaming job over historical data."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cellgauge.filesystem import FileSystem, escape_glob
from cellgauge.runtime import create_scratch_folder


def replay_as_stream(
    df: DataFrame, arrival_col: str, num_batches: int = 3
) -> DataFrame:
    """Return the rows of `df`, unchanged, as a file stream whose micro-batches are ordered by `arrival_col`."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "replay")
    files_per_batch = max(1, df.rdd.getNumPartitions())
    # Much of the table may share one arrival value, so add tiebreakers to avoid skewed partitions.
    tiebreakers = (spark_partition_id(), F.hash(*df.columns))
    partitioned_df = df.repartitionByRange(
        num_batches * files_per_batch, arrival_col, *tiebreakers
    )
    partitioned_df.write.mode("append").parquet(folder)

    # The file source reads the oldest files first, so set modification times in partition order.
    fs = FileSystem(spark, folder)
    now = int(time.time())
    for age_seconds, name in enumerate(reversed(fs.names(folder))):
        fs.set_modified(f"{folder}/{name}", (now - age_seconds) * 1000)
    reader = spark.readStream.schema(df.schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="3650d"
    )
    return reader.parquet(escape_glob(folder))

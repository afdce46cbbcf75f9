"""Spark session setup, shared scratch storage, and size guards for collects and broadcasts."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellgauge.errors import CellgaugeError
from cellgauge.filesystem import FileSystem, escape_glob

Item = TypeVar("Item")
Result = TypeVar("Result")

# Size limits for holding a DataFrame with one row per campaign, cell or period in memory.
MAX_SMALL_ROWS = 100_000
MAX_SMALL_BYTES = 32 * 1024 * 1024

_SCRATCH_IN_SCOPE: ContextVar[list[FileSystem]] = ContextVar("scratch_in_scope")
_MATERIALIZED: WeakKeyDictionary[DataFrame, FileSystem] = WeakKeyDictionary()

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has one entry per user, so use RocksDB to keep it off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every Column costs more than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A report generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Results do not depend on this tuning."""
    builder = SparkSession.builder.appName("cellgauge").config(
        map={**_SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under `spark.checkpoint.dir` that lasts for the lifetime of the Spark application.

    The folder is on storage shared by all executors, so its contents survive executor loss. The setting
    is optional only in local mode.
    """
    return _allocate_scratch(spark, label)[1]


def _allocate_scratch(spark: SparkSession, label: str) -> tuple[FileSystem, str]:
    scratch_root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise CellgaugeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_root = tempfile.gettempdir()
    fs = FileSystem(spark, scratch_root)
    _SCRATCH_IN_SCOPE.get([]).append(fs)
    return fs, fs.make_temporary_folder(scratch_root, f"cellgauge-{label}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch folders created in the block on exit, so they do not accumulate in long-running jobs."""
    filesystems: list[FileSystem] = []
    token = _SCRATCH_IN_SCOPE.set(filesystems)
    try:
        yield
    finally:
        _SCRATCH_IN_SCOPE.reset(token)
        for fs in filesystems:
            fs.release_temporary_folders()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    This truncates lineage, avoids recomputation downstream, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    fs, folder = _allocate_scratch(spark, label)
    rows.write.mode("append").parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(escape_glob(folder))
    _MATERIALIZED[materialized_df] = fs
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Free the scratch storage of DataFrames returned by `materialize`. They must no longer be in use."""
    for df in dfs:
        if df in _MATERIALIZED:
            _MATERIALIZED.pop(df).release_temporary_folders()


def materialize_with_aggregates(
    rows: DataFrame, label: str, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return aggregates computed in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return materialize(observed_df, label), observation.get


def total_text_bytes() -> Column:
    """Return an aggregate expression for the total size in bytes of all rows cast to strings."""
    return expr("coalesce(sum(octet_length(STRING(struct(*)))), 0)")


def is_local_relation(rows: DataFrame) -> bool:
    """Return True if the data is embedded in the plan as a LocalRelation, so collecting it needs no executors."""
    query_execution = rows._jdf.queryExecution()
    return (
        query_execution.analyzed().collectLeaves().size() == 1
        and query_execution.optimizedPlan().nodeName() == "LocalRelation"
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and add a broadcast hint if it fits the size limits; otherwise keep it distributed."""
    if is_local_relation(rows):
        return broadcast_bounded(rows)
    materialized_df, stats = materialize_with_aggregates(
        rows, "small", rows=F.count("*"), size=total_text_bytes()
    )
    if stats["rows"] > MAX_SMALL_ROWS or stats["size"] > MAX_SMALL_BYTES:
        return materialized_df
    result_df = broadcast_bounded(materialized_df)
    if result_df is not materialized_df:
        release_materialized(materialized_df)
    return result_df


def broadcast_bounded(rows: DataFrame) -> DataFrame:
    """Like `broadcast_if_small`, but collect immediately. The DataFrame must be known to fit in driver memory."""
    records = [row.asDict(recursive=True) for row in rows.collect()]
    table = pa.Table.from_pylist(records, to_arrow_schema(rows.schema))
    if table.num_rows > MAX_SMALL_ROWS or table.nbytes > MAX_SMALL_BYTES:
        return rows
    return broadcast(rows.sparkSession.createDataFrame(table, rows.schema))


def broadcast_keys(values_df: DataFrame) -> DataFrame | None:
    """Return a single column's distinct non-null values as `sought` with a broadcast hint, or None if too large."""
    size_expr = expr("coalesce(sum(octet_length(STRING(sought))), 0)")
    keys_df, stats = materialize_with_aggregates(
        values_df.toDF("sought").dropna().distinct(), "keys", size=size_expr
    )
    return broadcast(keys_df) if stats["size"] <= MAX_SMALL_BYTES else None


def prefilter_by_keys(
    rows: DataFrame, column: str, keys: DataFrame | None
) -> DataFrame:
    """Semi-join `rows` to the result of `broadcast_keys`, or return all rows if the keys were too large to broadcast.

    A shuffle semi-join would save no work, and would send all rows of a hot key to one task.
    """
    return (
        rows
        if keys is None
        else rows.join(keys, expr(f"{column} = sought"), "left_semi")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by `keys` into the session's full number of shuffle partitions.

    Use this for highly compressible data that is expensive to process downstream. Adaptive query execution
    coalesces partitions by byte size and would otherwise leave too few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def repartition_into_chunks(
    rows: DataFrame, count: int, rows_per_chunk: int, *order: str
) -> DataFrame:
    """Range-partition `count` rows by `order`, one partition per chunk, capped at the shuffle partition count."""
    num_partitions = min(
        math.ceil(count / rows_per_chunk), get_shuffle_partitions(rows.sparkSession)
    )
    return (
        rows.repartitionByRange(num_partitions, *order)
        if num_partitions > 1
        else rows.coalesce(1)
    )


def by_user(rows: DataFrame) -> DataFrame:
    return repartition_by_keys(rows, "user_id")


def collect_small(rows: DataFrame, description: str) -> list[Row]:
    """Collect a small DataFrame, such as one row per campaign. Raises above `MAX_SMALL_ROWS` instead of truncating."""
    collected = rows.limit(MAX_SMALL_ROWS + 1).collect()
    if len(collected) > MAX_SMALL_ROWS:
        raise CellgaugeError(
            f"more than {MAX_SMALL_ROWS} {description} in one run; split the run"
        )
    return collected


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from dict rows via Arrow. Unlike with a plain list, the optimizer knows its size."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions or file operations in a thread pool, inheriting the caller's job group."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]

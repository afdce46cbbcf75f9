"""Versioned result tables with atomic commits, safe against job failures and retries.

Spark's overwrite mode deletes the old files before the new ones are in place. Here each write goes to a
new directory and is then committed by a numbered manifest listing the table's current directories, so
readers never see a partial write. Nothing is ever deleted: `superseded` lists the directories that a
retention job can remove. Each table supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, sha2, when
from pyspark.sql.types import StructType

from cellgauge.filesystem import FileSystem, escape_glob
from cellgauge.runtime import create_local_df
from cellgauge.sources.schemas import BOOLEAN, LONG, conform_to_schema, build_schema

# Partition by a copy of the column so that the original stays in the data files.
_PARTITION_COLUMN = "part"
# Values that are safe directory names on any file system. Other values are replaced by their SHA-256 digest.
_SAFE_PARTITION_PATTERN = "[A-Za-z0-9][A-Za-z0-9 _+-]{0,79}"

# Number of small writes a partition of a streaming table can accumulate before it is compacted.
MAX_WRITES = 16

Progress = int | str | None


@dataclass(frozen=True)
class TableVersion:
    """Manifest for one version of a table."""

    number: int = 0
    # Maps each data directory, relative to the table path, to its partition name.
    folders: Mapping[str, str] = field(default_factory=dict)
    columns: Sequence[str] = ()
    # The writer's progress marker, such as a batch number or load time. Committed atomically with the data.
    progress: Progress = None


class StoredTable:
    """A versioned table at `path` that supports append, full overwrite and partition overwrite.

    If `max_writes` is set, an append also compacts the partitions that have reached that many directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        max_writes: float = math.inf,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.max_writes = max_writes
        self._fs = FileSystem(spark, path)

    def version(self) -> TableVersion:
        """Return the latest version (0 before the first write). Uses binary search, as streams create many versions."""
        upper_bound = 1
        while not self._lacks_version(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=self._lacks_version,
            )
            - 1
        )
        return (
            TableVersion(**json.loads(self._fs.read_text(self._version_file(latest))))
            if latest
            else TableVersion()
        )

    def partitions(self) -> list[str]:
        """Return the names of non-empty partitions. Dates and other path-safe values appear unhashed."""
        return sorted(set(self.version().folders.values()))

    def folders(self, partitions: Collection[object] | None = None) -> list[str]:
        """Return the current data directories of the given partitions (default: all)."""
        selected = None if partitions is None else set(map(_partition_name, partitions))
        entries = self.version().folders.items()
        return [
            f"{self.path}/{folder}"
            for folder, partition in entries
            if selected is None or partition in selected
        ]

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all). Later writes do not affect the result."""
        paths = [escape_glob(folder) for folder in self.folders(partitions)]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def append(
        self,
        df: DataFrame,
        progress: Progress = None,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append rows. `compact_fn` can filter the existing rows of any partitions that this write compacts."""
        write_counts = Counter(self.version().folders.values())
        if to_compact := [
            partition
            for partition, count in write_counts.items()
            if count >= self.max_writes
        ]:
            to_compact = to_compact if self.partition_by else None
            df = conform_to_schema(df, self.schema).union(
                conform_to_schema(compact_fn(self.read(to_compact)), self.schema)
            )
        self.replace(df, to_compact, progress)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[object] | None = None,
        progress: Progress = None,
    ) -> None:
        """Atomically add `df` and remove the existing rows of the given partitions (default: all)."""
        base_version = self.version()
        write_dir = self._new_folder()
        df = conform_to_schema(df, self.schema)
        if self.partition_by:
            # Rebalancing writes one file per small partition while still splitting large ones across tasks.
            df = df.withColumn(
                _PARTITION_COLUMN, _partition_name_expr(self.partition_by)
            ).hint("rebalance", _PARTITION_COLUMN)
        writer = (
            df.write.partitionBy(_PARTITION_COLUMN) if self.partition_by else df.write
        )
        writer.parquet(f"{self.path}/{write_dir}")
        self._publish(base_version, write_dir, partitions, progress)

    def compact(self) -> None:
        """Rewrite the table in a single write to consolidate small appends."""
        self.replace(self.read())

    def superseded(self) -> list[str]:
        """List directories left by replaced or failed writes. They are safe to delete while no job uses the table."""
        active_dirs = self.version().folders
        all_dirs = (
            folder
            for write_dir in self._fs.names(self.path)
            for folder in self._folders_of(write_dir) or [write_dir]
        )
        return [
            f"{self.path}/{folder}" for folder in all_dirs if folder not in active_dirs
        ]

    def _publish(
        self,
        base_version: TableVersion,
        write_dir: str,
        partitions: Collection[object] | None,
        progress: Progress,
    ) -> None:
        overwritten = set(
            base_version.folders.values()
            if partitions is None
            else map(_partition_name, partitions)
        )
        retained_dirs = {
            folder: partition
            for folder, partition in base_version.folders.items()
            if partition not in overwritten
        }
        new_version = TableVersion(
            number=base_version.number + 1,
            folders=retained_dirs | self._folders_of(write_dir),
            columns=self.schema.names,
            progress=base_version.progress if progress is None else progress,
        )
        self._fs.write_text(
            self._version_file(new_version.number), json.dumps(asdict(new_version))
        )

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:012d}.json"

    def _lacks_version(self, number: int) -> bool:
        return not self._fs.exists(self._version_file(number))

    def _folders_of(self, write_dir: str) -> dict[str, str]:
        if not self.partition_by:
            return {write_dir: ""}
        return {
            f"{write_dir}/{name}": name.partition("=")[2]
            for name in self._fs.names(f"{self.path}/{write_dir}")
        }

    @staticmethod
    def _new_folder() -> str:
        return f"rows-{uuid.uuid4().hex}"


def _partition_name_expr(column: str) -> Column:
    text = coalesce(col(column).cast("string"), lit(""))
    return when(text.rlike(rf"^{_SAFE_PARTITION_PATTERN}\z"), text).otherwise(
        sha2(text, 256)
    )


def _partition_name(value: object) -> str:
    text = "" if value is None else str(value)
    return (
        text
        if re.fullmatch(_SAFE_PARTITION_PATTERN, text)
        else hashlib.sha256(text.encode()).hexdigest()
    )


class KeyedTable:
    """A merge-on-read table with one row per key, for jobs that update a small fraction of rows at a time.

    An upsert writes only the changed rows, and reads return the latest row per key. Once a partition has
    accumulated `max_writes` writes, the next write compacts it. `partition_by` must be part of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        partition_by: str | None = None,
        max_writes: int = MAX_WRITES,
    ):
        self.schema = schema
        self.key = key
        self._changes = StoredTable(
            spark,
            path,
            build_schema(schema, write_no=LONG, deleted=BOOLEAN),
            partition_by,
            max_writes,
        )

    def version(self) -> TableVersion:
        return self._changes.version()

    def superseded(self) -> list[str]:
        return self._changes.superseded()

    def partitions(self) -> list[str]:
        return self._changes.partitions()

    def read(
        self,
        partitions: Collection[object] | None = None,
        among: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest row per key. `among` can filter the change log before it is shuffled by key."""
        return self._newest(among(self._changes.read(partitions))).select(
            *self.schema.names
        )

    def last_upsert(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Return the rows upserted by the last write. They are already the latest per key, so no shuffle is needed."""
        latest_df = self._changes.read(partitions).filter(
            col("write_no") == self.version().number
        )
        return latest_df.filter("deleted IS NOT TRUE").select(*self.schema.names)

    def replace(self, df: DataFrame, progress: Progress = None) -> None:
        self._changes.replace(df.withColumn("write_no", lit(0)), progress=progress)

    def upsert(self, df: DataFrame, progress: Progress = None) -> None:
        """Insert or update rows, at most one per key. A row with `deleted` set to true is a tombstone for its key."""
        self._changes.append(
            df.withColumn("write_no", lit(self.version().number + 1)),
            progress,
            self._newest,
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("write_no"))
        )
        return changes_df.withColumn("age", recency_rank).filter(
            "age = 1 AND deleted IS NOT TRUE"
        )

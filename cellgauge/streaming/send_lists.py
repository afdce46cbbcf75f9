"""Streaming ingestion of send list files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from cellgauge.filesystem import FileEntry
from cellgauge.operators.audience import CELL_KEYS
from cellgauge.runtime import (
    broadcast_if_small,
    collect_small,
    create_local_df,
    materialize,
)
from cellgauge.sources.folders import goes_unannounced, list_files, read_files
from cellgauge.sources.schemas import IDENTIFIER_TYPES, LONG, TEXT, build_schema
from cellgauge.sources.send_lists import recipients, scan_lists
from cellgauge.sources.stored import MAX_WRITES, StoredTable
from cellgauge.streaming.job import StreamingJob, needs_batch

_FILE_COLUMN_TYPES = {"path": TEXT, "campaign": TEXT, "target_name": TEXT}
_RECIPIENT_SCHEMA = build_schema(**_FILE_COLUMN_TYPES, **IDENTIFIER_TYPES)
_LIST_FILE_SCHEMA = build_schema(**_FILE_COLUMN_TYPES, records=LONG, reason=TEXT)
_CLAIM_SCHEMA = build_schema(path=TEXT, size=LONG, modified_millis=LONG, batch_no=LONG)


class SendListIntake(StreamingJob):
    """Appends the records of incoming send lists to `recipients` and logs each file in `files`.

    The input stream is either a DataFrame of files or the paths from `sources.folders.watch_folders`. A list that
    matches no target or is unreadable is quarantined without blocking the others.
    """

    def __init__(self, spark: SparkSession, folder: str, templates: DataFrame):
        super().__init__(spark, folder)
        self.templates = broadcast_if_small(templates.select(*CELL_KEYS))
        self.recipients = StoredTable(
            spark, f"{folder}/recipients", _RECIPIENT_SCHEMA, "campaign", MAX_WRITES
        )
        self.files = StoredTable(
            spark, f"{folder}/files", _LIST_FILE_SCHEMA, "campaign", MAX_WRITES
        )
        self._claims = StoredTable(
            spark, f"{folder}/claims", _CLAIM_SCHEMA, max_writes=MAX_WRITES
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not needs_batch(self.files, batch_id):
            return
        if (
            "root" in batch_df.columns
            and (batch_df := self._open_arrivals(batch_df, batch_id)) is None
        ):
            return
        scanned_df = materialize(scan_lists(batch_df, self.templates), "lists")
        if needs_batch(self.recipients, batch_id):
            self.recipients.append(
                recipients(scanned_df, *_FILE_COLUMN_TYPES).filter(
                    "target_name IS NOT NULL"
                ),
                batch_id,
            )
        quarantine_reason = expr(
            "CASE WHEN target_name IS NULL THEN 'no_target' WHEN NOT readable THEN 'unreadable' END AS reason"
        )
        self.files.append(
            scanned_df.groupBy(*_FILE_COLUMN_TYPES, quarantine_reason).agg(
                count_if("is_record").alias("records")
            ),
            batch_id,
        )

    def _open_arrivals(self, paths_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Read new files, including those the stream does not report, or return None if there are none.

        The files are recorded in `_claims` first so that a retried batch reads the same set.
        """
        path_rows = collect_small(paths_df, "files")
        if not path_rows:
            return None
        root = path_rows[0].root
        reported_paths = {row.path for row in path_rows}
        if needs_batch(self._claims, batch_id):
            all_files = list_files(self.spark, root)
            candidates = [
                file._asdict()
                for file in all_files
                if file.path in reported_paths or goes_unannounced(file)
            ]
            new_files_df = create_local_df(self.spark, candidates, _CLAIM_SCHEMA).join(
                self._claims.read(), "path", "left_anti"
            )
            if new_files_df.isEmpty():
                return None
            self._claims.append(
                new_files_df.withColumn("batch_no", lit(batch_id)), batch_id
            )
        claimed_df = (
            self._claims.read().filter(col("batch_no") == batch_id).drop("batch_no")
        )
        return read_files(
            self.spark,
            root,
            [FileEntry(*row) for row in collect_small(claimed_df, "files")],
        )

    def quarantined(self) -> DataFrame:
        return self.files.read().filter("reason IS NOT NULL")

    def summary(self) -> DataFrame:
        """Return per-cell counts of files, unreadable files, records, and distinct user IDs and emails."""
        recipients_df = self.recipients.read()
        return (
            self.files.read()
            .filter("target_name IS NOT NULL")
            .unionByName(
                recipients_df.select(*CELL_KEYS, "user_id").distinct(),
                allowMissingColumns=True,
            )
            .unionByName(
                recipients_df.select(*CELL_KEYS, "email").distinct(),
                allowMissingColumns=True,
            )
            .groupBy(*CELL_KEYS)
            .agg(
                count("path").alias("files"),
                count("reason").alias("unreadable_files"),
                F.sum("records").alias("records"),
                count("user_id").alias("distinct_user_ids"),
                count("email").alias("distinct_emails"),
            )
        )

"""Read warehouse tables by name, independent of the storage backend."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cellgauge.errors import SourceError
from cellgauge.filesystem import FileSystem, escape_glob
from cellgauge.functions.facts import APP_PLATFORMS, WEB
from cellgauge.runtime import broadcast_keys, run_in_parallel, prefilter_by_keys
from cellgauge.sources.schemas import (
    END_DATE_SUFFIX,
    STORED_TEMPLATE_SCHEMA,
    TABLE_SCHEMAS,
    TEMPLATE_SCHEMA,
    TEXT,
    USER_ID_COLUMNS,
    conform_to_schema,
    build_schema,
)

# Reads a table by name using the given schema, or its source schema if None.
TableReader = Callable[[str, StructType | None], DataFrame]

_NOT_FOUND_ERRORS = (
    "PATH_NOT_FOUND",
    "TABLE_OR_VIEW_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
)
_INGESTION_COLUMNS = ("loaded_at", "received_at", "message_id")
# App events have no user ID, so `track_events` is prefiltered only after it is split by platform.
_USER_FILTER_COLUMNS = {
    name: column for name, column in USER_ID_COLUMNS.items() if name != "track_events"
} | {"users": "internal_user_id"}


class Warehouse:
    """Provides the tables in `schemas.TABLE_SCHEMAS` by name, e.g. `warehouse["boxes"]`.

    Tables are opened lazily, so those that a job does not use need not exist. A missing table or
    column raises a `SourceError`; only the ingestion metadata columns are optional.
    """

    def __init__(
        self,
        spark: SparkSession,
        reader: TableReader,
        user_filter_df: DataFrame | None = None,
    ):
        self.spark = spark
        self._opener = reader
        self._focus = user_filter_df

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Warehouse:
        """Create a warehouse from `<folder>/<table>.parquet` paths, each a file or a directory."""

        def read_table(name: str, schema: StructType | None) -> DataFrame:
            path = escape_glob(f"{folder}/{name}.parquet")
            df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
            # Schema inference triggers a Spark job, so use it only if a sampled footer lacks required columns.
            if schema and not _get_required_columns(schema) <= _sample_file_columns(df):
                _validate_columns(
                    name, spark.read.parquet(path), _get_required_columns(schema)
                )
            return df

        return cls(spark, read_table)

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        namespace: str,
        table_overrides: Mapping[str, str] | None = None,
    ) -> Warehouse:
        """Create a warehouse from a catalog, including JDBC. `table_overrides` maps tables to other qualified names."""

        def read_table(name: str, schema: StructType | None) -> DataFrame:
            df = spark.table((table_overrides or {}).get(name, f"{namespace}.{name}"))
            return _apply_declared_schema(name, df, schema)

        return cls(spark, read_table)

    @classmethod
    def from_frames(cls, spark: SparkSession, **tables: DataFrame) -> Warehouse:
        """Create a warehouse from existing DataFrames."""

        def raise_missing_table(name: str, schema: StructType | None) -> DataFrame:
            raise SourceError(f"table {name} is missing")

        return cls(spark, raise_missing_table).replacing(**tables)

    def replacing(self, **tables: DataFrame) -> Warehouse:
        """Return a copy with the given tables overridden, for example by a micro-batch."""

        def read_table(name: str, schema: StructType | None) -> DataFrame:
            if name not in tables:
                return self._opener(name, schema)
            return _apply_declared_schema(name, tables[name], schema)

        return Warehouse(self.spark, read_table, self._focus)

    def with_separate_logs(self) -> Warehouse:
        """Return a copy that derives `track_events` from `web_events`, `ios_events` and `android_events`."""

        def build_track_events() -> DataFrame:
            web_df = self._stored(
                "web_events", ("user_id", "event", "client_timestamp", "properties")
            )
            app_dfs = (
                self._stored(
                    f"{platform}_events", ("external_user_id", "client_timestamp")
                )
                for platform in APP_PLATFORMS
            )
            return union_event_logs(web_df, *app_dfs)

        return self._deriving("track_events", build_track_events)

    def with_discounts_table(self) -> Warehouse:
        """Return a copy that looks up the names for `user_discounts` by joining `discounts` on `discount_id`."""

        def build_user_discounts() -> DataFrame:
            user_discounts_df = self._stored(
                "user_discounts", ("id", "discount_id", "user_id")
            )
            return join_discount_names(
                user_discounts_df, self._stored("discounts", ("id", "name"))
            )

        return self._deriving("user_discounts", build_user_discounts)

    def focused_on(self, user_ids_df: DataFrame) -> Warehouse:
        """Return a copy that prefilters fact tables to the given users on a best-effort basis.

        If the IDs are few enough to broadcast, facts are filtered during the scan, so a small campaign
        shuffles very little regardless of warehouse size. Otherwise no filter is applied.
        """
        return Warehouse(self.spark, self._opener, broadcast_keys(user_ids_df))

    def __getitem__(self, name: str) -> DataFrame:
        df = self._open(name, TABLE_SCHEMAS[name])
        return (
            prefilter_by_keys(df, _USER_FILTER_COLUMNS[name], self._focus)
            if name in _USER_FILTER_COLUMNS
            else df
        )

    def web_events(self) -> DataFrame:
        return prefilter_by_keys(
            self["track_events"].filter(col("platform") == WEB), "user_id", self._focus
        )

    def app_events(self) -> DataFrame:
        device_keys_df = (
            None
            if self._focus is None
            else broadcast_keys(self["users"].select("external_id"))
        )
        return prefilter_by_keys(
            self["track_events"].filter(col("platform").isin(*APP_PLATFORMS)),
            "external_user_id",
            device_keys_df,
        )

    def verify(self, table_names: Iterable[str]) -> None:
        """Validate table schemas, raising a `SourceError` listing all missing tables, missing columns and type mismatches."""
        errors = [
            error
            for table_errors in run_in_parallel(self.spark, self._problems, table_names)
            for error in table_errors
        ]
        if errors:
            raise SourceError("; ".join(errors))

    def _problems(self, name: str) -> list[str]:
        try:
            actual_types = dict(self._open(name, None).dtypes)
        except SourceError as error:
            return [str(error)]
        errors = []
        for field in TABLE_SCHEMAS[name]:
            expected_type = field.dataType.simpleString()
            if field.name not in actual_types:
                errors.append(f"column {name}.{field.name} is missing")
            elif actual_types[field.name] != expected_type:
                errors.append(
                    f"column {name}.{field.name} is {actual_types[field.name]}, not {expected_type}"
                )
        return errors

    def _deriving(
        self, table_name: str, build_fn: Callable[[], DataFrame]
    ) -> Warehouse:
        def read_table(name: str, schema: StructType | None) -> DataFrame:
            return (
                _apply_declared_schema(name, build_fn(), schema)
                if name == table_name
                else self._opener(name, schema)
            )

        return Warehouse(self.spark, read_table, self._focus)

    def _stored(self, name: str, required_columns: Iterable[str]) -> DataFrame:
        return _validate_columns(name, self._open(name, None), required_columns)

    def _open(self, name: str, schema: StructType | None) -> DataFrame:
        try:
            return self._opener(name, schema)
        except AnalysisException as error:
            if error.getCondition() in _NOT_FOUND_ERRORS:
                raise SourceError(f"table {name} is missing") from error
            raise


def _get_required_columns(schema: StructType) -> set[str]:
    return set(schema.names) - set(_INGESTION_COLUMNS)


def _validate_columns(
    name: str, df: DataFrame, required_columns: Iterable[str]
) -> DataFrame:
    if missing_columns := set(required_columns) - set(df.columns):
        raise SourceError(
            f"table {name} lacks the columns {', '.join(sorted(missing_columns))}"
        )
    return df


def _sample_file_columns(df: DataFrame) -> set[str]:
    files = df._jdf.inputFiles()
    path = unquote(files[0]) if len(files) else None
    return FileSystem(df.sparkSession, path).parquet_columns(path) if path else set()


def _apply_declared_schema(
    name: str, df: DataFrame, schema: StructType | None
) -> DataFrame:
    """Validate and conform `df` to `schema`, dropping extra columns except a template's additional period end dates."""
    if schema is None:
        return df
    _validate_columns(name, df, _get_required_columns(schema))
    if schema is TEMPLATE_SCHEMA:
        extra_end_dates = [
            column
            for column in df.columns
            if column.endswith(END_DATE_SUFFIX) and column not in schema.names
        ]
        base_schema = (
            STORED_TEMPLATE_SCHEMA if "period_ends" in df.columns else TEMPLATE_SCHEMA
        )
        schema = build_schema(base_schema, **dict.fromkeys(extra_end_dates, TEXT))
    return conform_to_schema(df, schema)


def union_event_logs(
    web_df: DataFrame, ios_df: DataFrame, android_df: DataFrame
) -> DataFrame:
    """Build `track_events` by unioning the per-platform event logs."""
    web_df, ios_df, android_df = (
        conform_to_schema(
            log_df.withColumn("platform", lit(platform)), TABLE_SCHEMAS["track_events"]
        )
        for platform, log_df in zip((WEB, *APP_PLATFORMS), (web_df, ios_df, android_df))
    )
    return web_df.unionByName(ios_df).unionByName(android_df)


def join_discount_names(
    user_discounts_df: DataFrame, discounts_df: DataFrame
) -> DataFrame:
    """Build `user_discounts` by joining user discounts `(id, discount_id, user_id)` to discounts `(id, name)`."""
    names_df = discounts_df.selectExpr("id AS discount_id", "name AS discount_name")
    return conform_to_schema(
        user_discounts_df.join(names_df, "discount_id"), TABLE_SCHEMAS["user_discounts"]
    )

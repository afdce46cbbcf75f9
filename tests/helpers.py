"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import inspect
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import cache
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cellgauge import Campaigns, Warehouse
from cellgauge.queries import audiences, cells, files, members, templates
from cellgauge.queries.statements import load_statement
from cellgauge.runtime import create_local_df
from cellgauge.sources.schemas import TABLE_SCHEMAS

Record = Mapping[str, Any]


@cache
def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{folder}/{table_name}.parquet'"
        )
    return connection


def sql_table(folder: str, sql: str) -> pa.Table:
    return _connect_duckdb(folder).sql(sql).to_arrow_table()


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return _connect_duckdb(folder).sql(sql).fetchall()


def run_statement(folder: str, name: str) -> list[dict[str, Any]]:
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    return sql_table(folder, load_statement(name)).to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats are compared with a tolerance."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, folder: str, sql: str) -> None:
    expected = sql_table(folder, sql)
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"got {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def table(
    spark: SparkSession, name: str, rows: Iterable[Record | Sequence]
) -> DataFrame:
    """Build a warehouse table from dicts or from tuples in column order. Omitted columns are null."""
    schema = TABLE_SCHEMAS[name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return create_local_df(spark, records, schema)


def make_snapshot(source_folder: str, folder: Path, **tables: Sequence[Record]) -> str:
    """Create a snapshot in `folder`, writing the given tables and symlinking the rest from `source_folder`."""
    for name, schema in TABLE_SCHEMAS.items():
        if name in tables:
            pq.write_table(
                pa.Table.from_pylist(tables[name], to_arrow_schema(schema)),
                folder / f"{name}.parquet",
            )
        else:
            (folder / f"{name}.parquet").symlink_to(
                Path(source_folder, f"{name}.parquet").resolve()
            )
    return str(folder)


def make_warehouse(
    spark: SparkSession,
    others_empty: bool = False,
    **tables: Iterable[Record | Sequence],
) -> Warehouse:
    """Build a warehouse from the given tables. Other tables are missing, or empty if `others_empty` is set."""
    tables = dict.fromkeys(TABLE_SCHEMAS if others_empty else (), ()) | tables
    return Warehouse.from_frames(
        spark, **{name: table(spark, name, rows) for name, rows in tables.items()}
    )


def template(
    campaign: str = "Winter",
    cells: Sequence[Record] = ({"target_name": "Offer"},),
    **overrides: Any,
) -> list[dict]:
    """Build the rows of a valid template for 8 to 14 January 2024, applying `overrides` to its settings."""
    first_row = {
        "campaign_name": campaign,
        "campaign_short_name": campaign.lower().replace(" ", "_"),
        "responder_action": "total_boxes_ordered > 0",
        "start_date": "2024-01-08",
        "promo_period_end_date": "2024-01-14",
        **overrides,
    }
    return [
        {
            "campaign": campaign,
            "row_no": row_no,
            **(first_row if row_no == 1 else {}),
            "test_group": "Test",
            **cell,
        }
        for row_no, cell in enumerate(cells, start=1)
    ]


def make_campaigns(
    spark: SparkSession, *templates: Sequence[Record], as_of: date = date(2024, 6, 30)
) -> Campaigns:
    rows = [row for template_rows in templates for row in template_rows]
    return Campaigns.from_templates(table(spark, "campaign_templates", rows), as_of)


def _get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in arrow_table.schema
    ]


def _sort_key(row: tuple) -> tuple[str, str]:
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), repr(
        [round(value, 6) for value in row if isinstance(value, float)]
    )


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return got == wanted

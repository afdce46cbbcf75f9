"""Joins, counts and running aggregates that handle data skew from hot keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from cellgauge.runtime import run_in_parallel, get_shuffle_partitions

MAX_HOT_KEYS = 100
# Target data size per task when counting duplicates, since each task holds all its distinct rows in memory.
COUNTED_BYTES_PER_TASK = 64 * 1024 * 1024


def salted_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join `rows` to a lookup table with few rows per key, salting hot keys across tasks.

    A single pass with a frequent-items sketch finds keys that exceed the average partition size. Only their
    lookup rows are replicated, once per salt value. Sketch accuracy does not affect the result.
    """
    (salt_count,) = _estimate_salt_counts(on, rows)
    return _join_with_salts(rows, lookup_df, on, how, salt_count, None)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    like: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on both sides as `salted_lookup` does for one.

    `like` optionally provides two proxy DataFrames for hot key detection. They should be cheaper to scan than
    `left` and `right` and have a similar key distribution.
    """
    return _join_with_salts(
        left, right, on, "inner", *_estimate_salt_counts(on, *(like or (left, right)))
    )


def _estimate_salt_counts(on: Sequence[str], *dfs: DataFrame) -> list[Column | None]:
    """For each DataFrame, return an expression for the salt count of a row's key, or None if it has no hot keys."""
    key_hash = xxhash64(*on)

    def estimate_salt_count(rows: DataFrame) -> Column | None:
        key_stats = rows.select(key_hash.alias("key")).selectExpr(
            "count(*)", f"approx_top_k(key, {MAX_HOT_KEYS})"
        )
        total_rows, top_keys = key_stats.first()
        rows_per_partition = max(
            total_rows / get_shuffle_partitions(rows.sparkSession), 1
        )
        salt_entries = [
            f"{hash_value}L, {math.ceil(4 * count / rows_per_partition)}"
            for hash_value, count in top_keys
            if count > rows_per_partition
        ]
        return (
            coalesce(expr(f"map({', '.join(salt_entries)})")[key_hash], lit(1))
            if salt_entries
            else None
        )

    return (
        run_in_parallel(dfs[0].sparkSession, estimate_salt_count, dfs)
        if len(dfs) > 1
        else list(map(estimate_salt_count, dfs))
    )


def _join_with_salts(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *salt_counts: Column | None,
) -> DataFrame:
    sides, salt_columns = [left, right], []
    for side, salt_count in enumerate(salt_counts):
        if salt_count is not None:
            salt_columns.append(f"_salt_{side}")
            # Hashing the partition ID spreads exact duplicates across salts and is stable across task retries.
            row_hash = F.hash(spark_partition_id(), *sides[side].columns)
            sides[side] = sides[side].withColumn(
                salt_columns[-1], pmod(row_hash, salt_count)
            )
            sides[1 - side] = sides[1 - side].withColumn(
                salt_columns[-1], explode(sequence(lit(0), salt_count - 1))
            )
    return sides[0].join(sides[1], [*on, *salt_columns], how).drop(*salt_columns)


def count_row_occurrences(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its exact occurrence `count`. Nulls compare as equal.

    When most rows are unique, the partial aggregation in a plain `groupBy` holds each input split in memory without
    reducing the shuffle. Instead, rows are first repartitioned based on their estimated size. Only rows that a sketch
    finds too frequent for one task are pre-aggregated before the shuffle. Sketch accuracy does not affect the result.
    """
    row_hash = xxhash64(*rows.columns)
    byte_lengths = (
        coalesce(octet_length(name), lit(0))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    )
    # Approximate row size in a hash table: variable-length data, 8 bytes per column, and per-entry overhead.
    row_bytes = sum(byte_lengths, lit(8 * len(rows.columns) + 64))
    total_rows, total_bytes, top_keys = (
        rows.select(row_hash.alias("key"), row_bytes.alias("room"))
        .selectExpr(
            "count(*)", "coalesce(sum(room), 0)", f"approx_top_k(key, {MAX_HOT_KEYS})"
        )
        .first()
    )
    num_partitions = total_bytes // COUNTED_BYTES_PER_TASK + 1
    hot_hashes = [
        hash_value
        for hash_value, count in top_keys
        if count > total_rows / num_partitions
    ]
    non_skewed_rows = rows.filter(~row_hash.isin(hot_hashes)) if hot_hashes else rows
    row_counts = (
        non_skewed_rows.repartition(num_partitions, *rows.columns)
        .groupBy(*rows.columns)
        .count()
    )
    return (
        row_counts.union(
            rows.filter(row_hash.isin(hot_hashes)).groupBy(*rows.columns).count()
        )
        if hot_hashes
        else row_counts
    )


def with_preceding_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add column `name` with `value` aggregated over all preceding rows with the same keys, or null if none exist.

    A plain window would sort each group in a single task. Instead, each group is split into blocks ordered by
    `block`, with the rows in a block ordered by `order`. The group-wide window processes only one summary row
    per block, and the aggregate of the preceding blocks is then prepended to each block's rows. `agg_func`
    must give the same result when reapplied to partial aggregates, as `F.sum`, `F.min` and `F.max` do.
    """
    rows_with_block = rows.withColumns({"_block": block, "_value": value})
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_prefixes = (
        rows_with_block.groupBy(*keys, "_block")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {
                "_value": agg_func("_value").over(preceding_blocks_window),
                "_carried": lit(True),
            }
        )
        .filter("_value IS NOT NULL")
    )
    preceding_rows_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_last("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows_with_block.unionByName(block_prefixes, allowMissingColumns=True)
        .withColumn(name, agg_func("_value").over(preceding_rows_window))
        .filter("_carried IS NULL")
        .drop("_block", "_value", "_carried")
    )

"""Partition documents into balanced shards that co-locate linked documents.

Implements balanced label propagation (Ugander and Backstrom, 2013) using only DataFrame operations. Linked documents
are initially hash partitioned. In each sweep, they propose a move to the shard that holds most of their neighbours,
and the highest-gain moves are accepted up to a quota per pair of shards. Rows that still overflow a shard are then
evicted and, together with all unlinked documents, assigned to the remaining capacity.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    crc32,
    expr,
    greatest,
    least,
    length,
    lit,
    pmod,
    shiftright,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cellgauge.llm.frames import to_utf8_bytes
from cellgauge.operators.skew import salted_lookup, with_preceding_aggregate
from cellgauge.runtime import (
    release_materialized,
    materialize,
    materialize_with_aggregates,
    get_shuffle_partitions,
)

NUM_SHARDS = 16
MAX_SWEEPS = 12

_WEIGHT_EXPRESSIONS = {"bytes": "size", "rows": "1L"}
# Stop early when two consecutive sweeps together reduce the edge cut by less than this fraction.
_MIN_IMPROVEMENT = 0.02


def link_exact_duplicates(documents_df: DataFrame) -> DataFrame:
    """Return `(doc_id, other_id)` links from each duplicate to the lowest id with the same text, ignoring nulls."""
    digests_df = documents_df.selectExpr(
        "BIGINT(doc_id) AS doc_id", "unhex(sha2(STRING(text), 256)) AS digest"
    )
    digests_df = materialize(digests_df.dropna(), "digests")
    groups_df = digests_df.groupBy("digest").agg(
        F.min("doc_id").alias("other_id"), count("*").alias("members")
    )
    linked_df = salted_lookup(digests_df, groups_df.filter("members > 1"), ["digest"])
    return linked_df.filter("doc_id <> other_id").select("doc_id", "other_id")


def assign_shards(
    documents_df: DataFrame,
    links_df: DataFrame,
    shards: int = NUM_SHARDS,
    law: str = "bytes",
    most_sweeps: int = MAX_SWEEPS,
) -> DataFrame:
    """Return `(doc_id, size, text_crc32, shard, slot)` for every row, given undirected links `(doc_id, other_id)`.

    `size` is the text's UTF-8 byte length plus 1, with null treated as empty. `law` selects the balancing strategy:
    with `bytes`, each shard's size is within one document of the mean; with `rows`, row counts differ by at most one.
    Slots are contiguous from 0 within each shard, in a deterministic pseudo-random order. Duplicate rows each get a
    slot. Duplicate links count once; self-links and links with a null or unknown endpoint are ignored.
    """
    if law not in _WEIGHT_EXPRESSIONS or shards < 1:
        raise ValueError(
            f"the law must be one of {sorted(_WEIGHT_EXPRESSIONS)}, and there must be a shard"
        )
    rows_df = documents_df.select(
        col("doc_id").cast("long"),
        (length(to_utf8_bytes("text")).cast("long") + 1).alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
    )
    rows_df, totals = materialize_with_aggregates(
        rows_df.withColumns(
            {
                "weight": expr(_WEIGHT_EXPRESSIONS[law]),
                "draw": xxhash64("doc_id", "text_crc32"),
            }
        ),
        "shard-rows",
        weight=expr("coalesce(sum(weight), 0)"),
    )
    capacities = [(totals["weight"] + shard) // shards for shard in range(shards)]
    nodes_df, edges_df = _build_graph(rows_df, links_df, shards)
    labels_df = _propagate_labels(nodes_df, edges_df, capacities, most_sweeps)
    labelled_df = rows_df.join(
        labels_df.selectExpr("node AS doc_id", "shard", "at_home"), "doc_id", "left"
    )
    assigned_df = _place_unassigned_rows(
        _evict_overflow(labelled_df, capacities), capacities
    )
    release_materialized(rows_df, edges_df, labels_df)
    numbered_df = _with_preceding_weight(
        assigned_df.withColumn("weight", lit(1)), ["shard"]
    )
    return numbered_df.selectExpr(
        "doc_id", "size", "text_crc32", "shard", "before AS slot"
    )


def _build_graph(
    rows_df: DataFrame, links_df: DataFrame, shards: int
) -> tuple[DataFrame, DataFrame]:
    """Return the linked documents as nodes `(node, weight, shard)`, and edges `(node, other)` in both directions."""
    pairs_df = links_df.select(
        col("doc_id").cast("long"), col("other_id").cast("long")
    ).filter("doc_id <> other_id")
    bidirectional_df = pairs_df.selectExpr(
        "stack(2, doc_id, other_id, other_id, doc_id) AS (node, other)"
    )
    edges_df = materialize(bidirectional_df.distinct(), "shard-links")
    nodes_df = rows_df.groupBy(col("doc_id").alias("node")).agg(
        F.sum("weight").alias("weight")
    )
    initial_shard = pmod(F.hash("node"), lit(shards))
    return (
        materialize(
            nodes_df.join(edges_df.select("node").distinct(), "node").withColumn(
                "shard", initial_shard
            ),
            "labels",
        ),
        edges_df,
    )


def _propagate_labels(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    capacities: Sequence[int],
    most_sweeps: int,
) -> DataFrame:
    """Run label propagation and return the labelling with the smallest edge cut across all sweeps."""
    best_df, cut_sizes = None, []
    for sweep in range(most_sweeps + 1):
        labels_df, metrics = materialize_with_aggregates(
            _propose_moves(nodes_df, edges_df, downwards=sweep % 2 == 0),
            "labels",
            cut=expr("coalesce(sum(degree - at_home), 0)"),
        )
        release_materialized(nodes_df)
        cut_sizes.append(metrics["cut"])
        best_df, discarded_df = (
            (labels_df, best_df)
            if cut_sizes[-1] == min(cut_sizes)
            else (best_df, labels_df)
        )
        done = (
            not cut_sizes[-1]
            or sweep == most_sweeps
            or sweep >= 2
            and cut_sizes[-1] > (1 - _MIN_IMPROVEMENT) * cut_sizes[-3]
        )
        if not done:
            nodes_df = materialize(_apply_moves(labels_df, capacities), "labels")
        if discarded_df is not None:
            release_materialized(discarded_df)
        if done:
            return best_df


def _propose_moves(
    nodes_df: DataFrame, edges_df: DataFrame, downwards: bool
) -> DataFrame:
    """Add each node's `degree`, same-shard neighbour count (`at_home`), best `target` shard and neighbour `gain`.

    Neighbours moving to each other's shard at the same time would only swap places. To avoid this oscillation, sweeps
    alternate between moving nodes towards lower-id and higher-id neighbours.
    """
    neighbours_df = salted_lookup(
        edges_df, nodes_df.selectExpr("node AS other", "shard AS target"), ["other"]
    )
    is_eligible = expr("other < node" if downwards else "other > node")
    votes_df = neighbours_df.groupBy("node", "target").agg(
        count("*").alias("votes"), bool_or(is_eligible).alias("led")
    )
    votes_by_node = nodes_df.join(votes_df, "node").groupBy("node", "weight", "shard")
    return votes_by_node.agg(
        F.sum("votes").alias("degree"),
        expr("sum(IF(target = shard, votes, 0)) AS at_home"),
        expr(
            "max(IF(led AND target <> shard, struct(votes, hash(node, target) AS lot, target), NULL)) AS wish"
        ),
    ).selectExpr(
        "node",
        "weight",
        "shard",
        "degree",
        "at_home",
        "wish.target",
        "wish.votes - at_home AS gain",
    )


def _apply_moves(labels_df: DataFrame, capacities: Sequence[int]) -> DataFrame:
    """Apply proposed moves in descending order of gain.

    Two shards may swap any amount of weight. Excess demand shares the target's remaining capacity proportionally.
    """
    proposals_df = labels_df.filter("gain > 0").withColumn("draw", xxhash64("node"))
    demand_df = proposals_df.groupBy("shard", "target").agg(
        F.sum("weight").alias("demand")
    )
    pair_demand = F.sum("demand").over(
        Window.partitionBy(least("shard", "target"), greatest("shard", "target"))
    )
    swaps_df = demand_df.withColumn(
        "swapped", least("demand", pair_demand - col("demand"))
    )
    excess_demand = expr("demand - swapped")
    remaining_capacity = _lookup_by_shard(
        _get_remaining_capacity(labels_df, capacities), "target"
    )
    accept_ratio = least(
        try_divide(
            remaining_capacity, F.sum(excess_demand).over(Window.partitionBy("target"))
        ),
        lit(1),
    )
    quotas_df = swaps_df.select(
        "shard",
        "target",
        (col("swapped") + excess_demand * accept_ratio).alias("quota"),
    )

    # Each quota sorts first in its group as a negative weight, so moves are accepted while the running sum is <= 0.
    quota_rows_df = quotas_df.selectExpr("shard", "target", "-floor(quota) AS weight")
    cumulative_df = _with_preceding_weight(
        proposals_df.unionByName(quota_rows_df, allowMissingColumns=True),
        ["shard", "target"],
        "-gain",
    )
    resolved_df = cumulative_df.filter("node IS NOT NULL").selectExpr(
        "node", "weight", "IF(before + weight <= 0, target, shard)"
    )
    return (
        labels_df.filter("coalesce(gain, 0) <= 0")
        .select("node", "weight", "shard")
        .union(resolved_df)
    )


def _evict_overflow(rows_df: DataFrame, capacities: Sequence[int]) -> DataFrame:
    """Set `shard` to null for rows over capacity, evicting those with the fewest same-shard neighbours first."""
    cumulative_df = _with_preceding_weight(
        rows_df.filter("shard IS NOT NULL"), ["shard"], "-at_home"
    )
    within_capacity = expr("before + weight") <= _lookup_by_shard(capacities, "shard")
    capped_df = cumulative_df.withColumn(
        "shard", when(within_capacity, col("shard"))
    ).drop("before")
    return materialize(
        capped_df.unionByName(rows_df.filter("shard IS NULL")).drop("at_home"),
        "shard-rows",
    )


def _place_unassigned_rows(rows_df: DataFrame, capacities: Sequence[int]) -> DataFrame:
    """Fill the shards' remaining capacity with unassigned rows, bucketing each by its cumulative weight midpoint."""
    boundaries = list(accumulate(_get_remaining_capacity(rows_df, capacities)))[:-1]
    cumulative_df = _with_preceding_weight(rows_df.filter("shard IS NULL"), [])
    midpoint = expr("before + weight DIV 2")
    shard_index = size(
        F.filter(
            lit(boundaries).cast("array<long>"), lambda boundary: boundary <= midpoint
        )
    )
    newly_assigned_df = cumulative_df.withColumn("shard", shard_index).drop("before")
    assigned_df = materialize(
        newly_assigned_df.unionByName(rows_df.filter("shard IS NOT NULL")), "shard-rows"
    )
    release_materialized(rows_df)
    return assigned_df


def _get_remaining_capacity(df: DataFrame, capacities: Sequence[int]) -> list[int]:
    weight_by_shard = dict(df.groupBy("shard").agg(F.sum("weight")).collect())
    return [
        max(capacity - weight_by_shard.get(shard, 0), 0)
        for shard, capacity in enumerate(capacities)
    ]


def _lookup_by_shard(values: Sequence[int], shard_col: str) -> Column:
    return lit(list(values)).cast("array<long>")[col(shard_col)]


def _with_preceding_weight(
    df: DataFrame, partition_keys: Sequence[str], priority_expr: str = "0"
) -> DataFrame:
    """Add `before`, the exclusive running sum of `weight` per key, ordered by `priority_expr` and then `draw`."""
    block_bits = (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    block = struct(expr(priority_expr), shiftright("draw", 64 - block_bits))
    cumulative_df = with_preceding_aggregate(
        df,
        "before",
        F.sum,
        col("weight"),
        keys=partition_keys,
        block=block,
        order=["draw"],
    )
    return cumulative_df.fillna(0, "before")

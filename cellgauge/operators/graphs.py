"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to shared scratch storage, which truncates lineage and limits the cost of a
lost executor to one iteration. Convergence is checked in the same pass. None of the loops has an iteration limit.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from cellgauge.operators.skew import salted_lookup
from cellgauge.runtime import (
    release_materialized,
    repartition_into_chunks,
    run_in_parallel,
    materialize,
    materialize_with_aggregates,
)

# Maximum number of edges that a task merges in memory at a time.
EDGES_PER_CHUNK = 2_000_000
# Fill-in limit: a graph is squared only while the result has at most this multiple of the original edge count.
MAX_FILL = 8
_FRONTIERS_PER_COMPACTION = 6


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Compute `(node, component)` from `(node, other)` edges with long node ids.

    Each component is identified by its minimum node id, and that node is omitted from the result. Alternates
    the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), so long chains converge quickly. Between rounds, each task merges its own partition's edges in
    memory, which eliminates most iterations.
    """
    edges = edges.filter("node <> other")
    to_release = []
    while True:
        edges, edge_stats = materialize_with_aggregates(edges, "edges", rows=count("*"))
        partitioned_edges = repartition_into_chunks(
            edges, edge_stats["rows"], edges_per_chunk, "other", "node"
        )
        merged_edges = partitioned_edges.mapInArrow(
            partial(_merge_into_stars, edges_per_chunk), "node long, other long"
        )
        stars = materialize(merged_edges, "components")
        release_materialized(edges, *to_release)
        if edge_stats["rows"] <= edges_per_chunk or _is_star_forest(stars):
            return stars.withColumnRenamed("other", "component")
        large_star_edges = materialize(_large_star(stars), "components")
        edges = _small_star(large_star_edges)
        to_release = [stars, large_star_edges]


def merge_labels(labels: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Union the components connected by a 2 x n edge array. `labels` maps each node to its component's minimum node."""
    labels = labels.copy()
    while True:
        endpoints = labels[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        if not endpoints.size:
            return labels
        np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed


def compute_forest_stats(parents: DataFrame) -> DataFrame:
    """Add each node's `root`, `depth` and number of `descendants` to acyclic `(node, parent)` rows.

    Uses pointer jumping: `distance` doubles on every iteration, so a chain of a million nodes takes twenty.
    `ancestor` is the node exactly `distance` levels up, and `below` counts the nodes fewer than `distance`
    levels down, including the node itself.
    """
    state = parents.selectExpr(
        "node",
        "parent",
        "parent AS ancestor",
        "node AS root",
        "0 AS depth",
        "1L AS below",
    )
    distance, to_release = 1, []
    while True:
        nodes, stats = materialize_with_aggregates(
            state, "forest", climbing=count("ancestor")
        )
        release_materialized(*to_release)
        if not stats["climbing"]:
            return nodes.selectExpr(
                "node", "parent", "root", "depth", "below - 1 AS descendants"
            )
        state = _jump_pointers(nodes, distance)
        to_release = [nodes]
        distance *= 2


def breadth_first_search(
    seeds: DataFrame, get_neighbours: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return all rows reachable from `seeds`, with the shortest-path distance in `hop`.

    `get_neighbours` maps a DataFrame to the rows one hop away, with the same schema.
    """
    frontier = materialize(seeds.distinct(), "frontier")
    visited = frontier.withColumn("hop", lit(0))
    checkpoints = [frontier]
    for hop in itertools.count(1):
        unvisited = (
            get_neighbours(frontier)
            .distinct()
            .join(visited, seeds.columns, "left_anti")
        )
        frontier, frontier_stats = materialize_with_aggregates(
            unvisited, "frontier", rows=count("*")
        )
        if not frontier_stats["rows"]:
            return visited
        visited = visited.unionByName(frontier.withColumn("hop", lit(hop)))
        checkpoints.append(frontier)
        if len(checkpoints) > _FRONTIERS_PER_COMPACTION:
            visited = materialize(visited, "reached")
            release_materialized(*checkpoints[:-1])
            checkpoints = [frontier, visited]


def propagate_scores(
    nodes: DataFrame, edges: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """Solve `score(t) = base(t) + sum of weight * score(s)` over edges `(source, target, weight)`.

    `nodes` has `(node, base)`; the result has `(node, score)`. The weights must make propagated scores decay
    to zero, or the iteration will not converge. While fill-in stays within `MAX_FILL`, the graph is
    repeatedly squared, doubling the hops covered per iteration. Once squaring would make it too dense,
    iteration continues on the current graph.
    """
    state = nodes.selectExpr("node", "base AS score", "base AS fresh")
    edges, edge_stats = materialize_with_aggregates(
        edges, "flow-edges", rows=count("*")
    )
    budget = MAX_FILL * edge_stats["rows"]
    to_release = []
    while True:
        tasks = (
            partial(_propagate_step, state, edges),
            partial(_square_graph, edges, budget),
        )
        (scores, max_delta), (squared_edges, path_count) = run_in_parallel(
            nodes.sparkSession, operator.call, tasks
        )
        release_materialized(*to_release)
        if max_delta <= tolerance or path_count == 0:
            return scores.select("node", "score")
        if squared_edges is None:
            state, budget, to_release = scores, 0, [scores]
        else:
            # The next iteration covers as many hops as all previous ones combined, so it must propagate the full score.
            state, edges, to_release = (
                scores.withColumn("fresh", col("score")),
                squared_edges,
                [scores, edges],
            )


def _jump_pointers(nodes: DataFrame, distance: int) -> DataFrame:
    """Run one pointer-jumping step: inherit each ancestor's pointer, root and depth, and add `below` to its count."""
    active_nodes = nodes.filter("ancestor IS NOT NULL")
    ancestors = nodes.selectExpr(
        "node AS via", "ancestor", "root", f"depth + {distance} AS depth"
    )
    advanced_nodes = salted_lookup(
        active_nodes.selectExpr("node", "parent", "below", "ancestor AS via"),
        ancestors,
        ["via"],
    )
    passthrough_aggs = [
        F.max(name).alias(name) for name in ("parent", "ancestor", "root", "depth")
    ]
    return (
        nodes.filter("ancestor IS NULL")
        .unionByName(advanced_nodes.drop("via"))
        .unionByName(
            active_nodes.selectExpr("ancestor AS node", "below"),
            allowMissingColumns=True,
        )
        .groupBy("node")
        .agg(*passthrough_aggs, F.sum("below").alias("below"))
    )


def _propagate_step(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, float]:
    """Propagate each node's delta (`fresh`) along its edges. The incoming sum adds to the score and is the next delta."""
    active_edges = nodes.filter("fresh <> 0").join(edges, expr("node = source"))
    messages = active_edges.selectExpr(
        "target AS node", "0D AS score", "fresh * weight AS fresh"
    )
    grouped = (
        nodes.selectExpr("node", "score", "0D AS fresh").union(messages).groupBy("node")
    )
    updated = grouped.agg(
        expr("sum(score + fresh) AS score"), expr("sum(fresh) AS fresh")
    )
    nodes, delta_stats = materialize_with_aggregates(
        updated, "flow", largest=expr("coalesce(max(abs(fresh)), 0)")
    )
    return nodes, delta_stats["largest"]


def _square_graph(edges: DataFrame, budget: int) -> tuple[DataFrame | None, int | None]:
    """Return the squared graph and its number of two-hop paths.

    The graph is None if there are no such paths or more than `budget`. Both are None if `budget` is 0.
    """
    if not budget:
        return None, None
    endpoints = edges.selectExpr("stack(2, source, 1, target, 0) AS (node, outgoing)")
    paths_per_node = endpoints.groupBy("node").agg(
        expr("DOUBLE(sum(outgoing)) * sum(1 - outgoing) AS paths")
    )
    path_count = int(paths_per_node.agg(F.sum("paths")).first()[0] or 0)
    if not 0 < path_count <= budget:
        return None, path_count
    first_hop = edges.selectExpr("source", "target AS via", "weight AS first_weight")
    grouped_paths = first_hop.join(
        edges.withColumnRenamed("source", "via"), "via"
    ).groupBy("source", "target")
    return (
        materialize(
            grouped_paths.agg(expr("sum(first_weight * weight) AS weight")),
            "flow-edges",
        ),
        path_count,
    )


def _merge_into_stars(
    edges_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of edges with star graphs that have the same connected components."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        for offset in range(0, batch.num_rows, edges_per_chunk):
            buffer.append(batch.slice(offset, edges_per_chunk))
            buffered_rows += buffer[-1].num_rows
            if buffered_rows >= edges_per_chunk:
                yield _build_star_edges(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
    if buffer:
        yield _build_star_edges(pa.Table.from_batches(buffer))


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"], edges["other"]]), return_inverse=True
    )
    roots = nodes[merge_labels(np.arange(len(nodes)), endpoints.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node has either a single outgoing edge or only incoming edges, but not both."""
    endpoints = edges.selectExpr("stack(2, node, 1, other, 0) AS (node, outgoing)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("outgoing").alias("outgoing"), count("*").alias("degree")
    )
    return degrees.filter("outgoing > 0 AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour. Edges are directed from larger to smaller id."""
    joined = salted_lookup(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("node", "other"),
        ["other"],
        "left",
    )
    return joined.selectExpr("node", "coalesce(lowest, other) AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_lookup(edges, _find_min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "IF(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))

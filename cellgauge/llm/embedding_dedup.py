"""Exact near-duplicate detection for embeddings, using a tiled similarity join in PCA space.

Unit vectors are rotated so that the highest-variance directions come first. Dot products are accumulated a few
dimensions at a time. The remaining dimensions contribute at most the product of the two suffix norms, so a pair is
pruned as soon as this upper bound falls below the threshold. Vectors are tiled in grid order on the leading
coordinates, and two tiles are compared only if their bounding boxes are close enough. The number of tile pairs
pruned depends on the data: uniformly distributed vectors still take quadratic work, as with any exact method.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    sequence,
    size,
    transform,
)

from cellgauge.llm.frames import with_row_index
from cellgauge.operators.graphs import connected_components, merge_labels
from cellgauge.operators.skew import salted_lookup
from cellgauge.runtime import release_materialized, materialize, repartition_by_keys

COSINE_THRESHOLD = 0.95
# Number of scalar values per tile, regardless of the embedding dimension.
TILE_VALUES = 1 << 19

_GRID_DIMENSIONS = 8
# Capped because the scatter matrix is collected to the driver and the principal axes are sent to every task.
_MAX_ROTATION_DIMENSIONS = 4096
_ROW_BATCH_SIZE = 64
# Bounds are relaxed by this much to allow for rounding error, and cosines this close to the threshold are recomputed.
_TOLERANCE = 1e-9
# While more than this fraction of a block's pairs remains, dense matrix products are faster than per-pair updates.
_DENSE_FRACTION = 0.02

PrincipalAxes = dict[int, np.ndarray]


def find_embedding_components(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Group `(vec_id, embedding)` rows into connected components, linking pairs with cosine similarity >= `threshold`.

    Returns `(vec_id, n_links, component_id, kept)` per vector, where `component_id` is the lowest id in the component.
    Vectors that are null, empty or zero, contain a null or non-finite value, or have a null id are never linked, nor
    are pairs of different dimensions. Identical vectors are always linked and are deduplicated before comparison.
    Rows that share an id, including a null id, are reduced to the one with the maximum embedding.
    """
    typed_embeddings = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    vectors = materialize(
        typed_embeddings.groupBy("vec_id").agg(F.max("embedding").alias("embedding")),
        "vectors",
    )
    digests = materialize(
        vectors.dropna().mapInArrow(_hash_vectors, "vec_id long, digest binary"),
        "digests",
    )
    digest_groups = digests.groupBy("digest").agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    members = materialize(
        salted_lookup(digests, digest_groups, ["digest"]).drop("digest"),
        "equal-vectors",
    )
    representatives = vectors.join(
        members.filter("vec_id = node").drop("node"), "vec_id"
    )
    axes = _compute_principal_axes(vectors)
    tiled = _assign_tiles(
        representatives,
        axes,
        threshold,
        max(tile_values // max(axes, default=_MAX_ROTATION_DIMENSIONS), 1),
    )
    links = materialize(
        _compare_tiles(
            tiled, _find_candidate_tile_pairs(tiled, threshold), axes, threshold
        ),
        "links",
    )
    release_materialized(digests, tiled)

    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = degrees.join(
        connected_components(links.select("node", "other")), "node", "left"
    )
    assignments = vectors.select("vec_id").join(
        salted_lookup(members, linked_nodes, ["node"], "left"), "vec_id", "left"
    )
    return assignments.selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component, node, vec_id) AS component_id",
    ).withColumn("kept", expr("vec_id <=> component_id"))


def _compute_principal_axes(vectors: DataFrame) -> PrincipalAxes:
    """Compute the principal axes, by descending variance, for vectors of the most common dimension.

    Vectors of any other dimension are not rotated.
    """
    length_counts = vectors.groupBy(size("embedding").alias("length")).count()
    most_common = (
        length_counts.filter(col("length").between(1, _MAX_ROTATION_DIMENSIONS))
        .orderBy(desc("count"), "length")
        .first()
    )
    if most_common is None:
        return {}
    partial_sums = vectors.filter(size("embedding") == most_common.length).mapInArrow(
        _compute_moments, "cell long, value double"
    )
    cell_sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    if not cell_sums.num_rows:
        return {}
    moments = cell_sums["value"].to_numpy().reshape(most_common.length + 1, -1)
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]
    return {most_common.length: np.linalg.eigh(scatter).eigenvectors[:, ::-1].copy()}


def _cosine_to_radius(threshold: float) -> float:
    """Convert a cosine similarity threshold to the Euclidean distance between unit vectors."""
    return math.sqrt(max(2 - 2 * threshold, 0) + _TOLERANCE)


def _grid_cell_width(threshold: float) -> float:
    return max(_cosine_to_radius(threshold), 1 / 1024)


def _assign_tiles(
    representatives: DataFrame,
    axes: PrincipalAxes,
    threshold: float,
    vectors_per_tile: int,
) -> DataFrame:
    """Add each vector's `length`, `leading` coordinates, grid `cells` and `tile`. A dense cell spans multiple tiles."""
    projected = representatives.select("vec_id", "copies", "embedding").mapInArrow(
        partial(_compute_leading_coordinates, axes),
        "vec_id long, copies long, embedding array<double>, leading array<double>",
    )
    cells = transform(
        "leading", lambda value: floor(value / _grid_cell_width(threshold))
    )
    projected = materialize(
        projected.withColumns({"length": size("embedding"), "cells": cells}), "vectors"
    )
    ranked = with_row_index(projected, "rank", "length", "cells", "vec_id")
    tiled = materialize(
        ranked.withColumn("tile", expr(f"rank DIV {vectors_per_tile}")), "tiles"
    )
    release_materialized(projected)
    return tiled


def _find_candidate_tile_pairs(tiled: DataFrame, threshold: float) -> DataFrame:
    """Return the `(low, high)` tile pairs whose bounding boxes are within the search radius.

    Such tiles are at most one cell apart on the first grid axis, so only that range is searched.
    """
    corners = [
        array(
            *(agg_func(col("leading")[axis]) for axis in range(_GRID_DIMENSIONS))
        ).alias(name)
        for name, agg_func in (("bottom", F.min), ("top", F.max))
    ]
    bounding_boxes = tiled.groupBy("tile").agg(*corners)
    slabs = tiled.groupBy("length", col("cells")[0].alias("slab")).agg(
        F.min("tile").alias("first"), F.max("tile").alias("last")
    )
    last_neighbor = F.max("last").over(
        Window.partitionBy("length").orderBy("slab").rangeBetween(0, 1)
    )
    search_ranges = slabs.withColumn("reach", last_neighbor).select(
        explode(sequence("first", "last")).alias("tile"), "reach"
    )
    neighbor_pairs = (
        search_ranges.groupBy("tile")
        .agg(F.max("reach").alias("reach"))
        .join(bounding_boxes, "tile")
        .selectExpr(
            "tile AS low",
            "bottom AS low_bottom",
            "top AS low_top",
            "explode(sequence(tile, reach)) AS tile",
        )
    )
    gaps = [
        f"greatest(bottom[{i}] - low_top[{i}], low_bottom[{i}] - top[{i}], 0)"
        for i in range(_GRID_DIMENSIONS)
    ]
    within_radius = (
        sum(expr(gap) ** 2 for gap in gaps) <= _cosine_to_radius(threshold) ** 2
    )
    return (
        neighbor_pairs.join(bounding_boxes, "tile")
        .filter(within_radius)
        .selectExpr("low", "tile AS high")
    )


def _compare_tiles(
    tiled: DataFrame, pairs: DataFrame, axes: PrincipalAxes, threshold: float
) -> DataFrame:
    """Return each linked vector's number of `links` and lowest connected vector id within each tile pair."""
    pair_tiles = pairs.withColumn("tile", explode(array_distinct(array("low", "high"))))
    pair_vectors = tiled.select("tile", "vec_id", "copies", "embedding").join(
        pair_tiles, "tile"
    )
    by_pair = repartition_by_keys(pair_vectors, "low", "high").groupBy("low", "high")
    return by_pair.applyInArrow(
        lambda pair: _link_tile_pair(axes, threshold, pair),
        "node long, links long, other long",
    )


def _iter_valid_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and matrix of the finite, non-zero vectors of each dimension.

    Each vector is scaled by a power of two, which preserves cosine similarity and prevents overflow when squaring.
    """
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        indices = np.flatnonzero(lengths == length)
        matrix = (
            pc.list_flatten(column.take(indices))
            .fill_null(math.nan)
            .to_numpy()
            .reshape(-1, length)
        )
        max_abs = np.abs(matrix).max(axis=1)
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        if is_valid.any():
            yield indices[is_valid], np.ldexp(
                matrix[is_valid], -np.frexp(max_abs[is_valid])[1][:, None]
            )


def _project_onto_axes(matrix: np.ndarray, axes: PrincipalAxes) -> np.ndarray:
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return normalized @ axes[matrix.shape[1]] if matrix.shape[1] in axes else normalized


def _hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for indices, matrix in _iter_valid_vectors(batch["embedding"]):
            digests = [hashlib.sha256(vector).digest()[:16] for vector in matrix + 0.0]
            yield pa.record_batch(
                {"vec_id": batch["vec_id"].take(indices), "digest": digests}
            )


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of a partition's unit vectors, prepending a 1 to each to also get their count and sum."""
    moments = 0
    for batch in batches:
        for _, matrix in _iter_valid_vectors(batch["embedding"]):
            augmented = np.insert(_project_onto_axes(matrix, {}), 0, 1, axis=1)
            moments = moments + augmented.T @ augmented
    if np.any(moments):
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "value": moments.ravel()}
        )


def _compute_leading_coordinates(
    axes: PrincipalAxes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for indices, matrix in _iter_valid_vectors(batch["embedding"]):
            leading = np.pad(
                _project_onto_axes(matrix, axes), ((0, 0), (0, _GRID_DIMENSIONS))
            )[:, :_GRID_DIMENSIONS]
            leading_array = pa.ListArray.from_arrays(
                np.arange(len(indices) + 1) * _GRID_DIMENSIONS, leading.ravel()
            )
            yield batch.take(indices).append_column("leading", leading_array)


def _link_tile_pair(axes: PrincipalAxes, threshold: float, pair: pa.Table) -> pa.Table:
    pair = pair.sort_by("vec_id")
    ids, copies, tile, low, high = (
        pair[name].to_numpy() for name in ("vec_id", "copies", "tile", "low", "high")
    )
    degrees = np.zeros(len(ids), np.int64)
    labels = np.arange(len(ids))
    for indices, matrix in _iter_valid_vectors(pair["embedding"]):
        left = np.flatnonzero(tile[indices] == low[0])
        right = np.flatnonzero(tile[indices] == high[0])
        for edges in find_similar_pairs(
            matrix, _project_onto_axes(matrix, axes), left, right, threshold
        ):
            edges = indices[edges[:, (low[0] != high[0]) | (edges[0] < edges[1])]]
            np.add.at(degrees, edges, copies[edges[::-1]])
            labels = merge_labels(labels, edges)
    return pa.table(
        {
            "node": ids[degrees > 0],
            "links": degrees[degrees > 0],
            "other": ids[labels[degrees > 0]],
        }
    )


def find_similar_pairs(
    matrix: np.ndarray,
    rotated: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> Iterator[np.ndarray]:
    """Yield the pairs of `left` and `right` row indices with cosine similarity >= `threshold`, as 2 x n arrays."""
    step = max(rotated.shape[1] // 8, 16)
    suffix_norms = np.sqrt(
        np.cumsum(np.pad(rotated, ((0, 0), (0, step)))[:, ::-1] ** 2, axis=1)[:, ::-1]
    )
    stages = [
        (rotated[:, start : start + step].copy(), suffix_norms[:, start + step].copy())
        for start in range(0, rotated.shape[1], step)
    ]
    # Append the suffix norm as an extra coordinate, so one product gives the partial sum plus a bound on the remainder.
    augmented = [np.column_stack(stage) for stage in stages]
    right_transposed = [np.ascontiguousarray(columns[right].T) for columns in augmented]
    for start in range(0, len(left) if len(right) else 0, _ROW_BATCH_SIZE):
        block = left[start : start + _ROW_BATCH_SIZE]
        upper_bounds = augmented[0][block] @ right_transposed[0]
        next_stage = 1
        while (
            np.count_nonzero(is_candidate := upper_bounds >= threshold - _TOLERANCE)
            > _DENSE_FRACTION * upper_bounds.size
        ):
            if next_stage == len(stages):
                break
            suffix_norm = stages[next_stage - 1][1]
            upper_bounds += augmented[next_stage][block] @ right_transposed[
                next_stage
            ] - np.outer(suffix_norm[block], suffix_norm[right])
            next_stage += 1
        candidates = np.flatnonzero(is_candidate)
        left_idx = block[candidates // len(right)]
        right_idx = right[candidates % len(right)]
        scores = (
            upper_bounds.ravel()[candidates]
            - stages[next_stage - 1][1][left_idx] * stages[next_stage - 1][1][right_idx]
        )
        for columns, suffix_norm in stages[next_stage:]:
            scores = scores + np.vecdot(columns[left_idx], columns[right_idx])
            is_candidate = (
                scores + suffix_norm[left_idx] * suffix_norm[right_idx]
                >= threshold - _TOLERANCE
            )
            left_idx = left_idx[is_candidate]
            right_idx = right_idx[is_candidate]
            scores = scores[is_candidate]
        borderline = np.flatnonzero(scores < threshold + _TOLERANCE)
        u = matrix[left_idx[borderline]]
        v = matrix[right_idx[borderline]]
        scores[borderline] = np.vecdot(u, v) / np.sqrt(
            np.vecdot(u, u) * np.vecdot(v, v)
        )
        yield np.stack([left_idx, right_idx])[:, scores >= threshold]

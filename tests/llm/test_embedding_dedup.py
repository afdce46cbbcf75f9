"""Tests for embedding deduplication against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from cellgauge.llm import embedding_dedup, queries
from cellgauge.llm.embedding_dedup import find_embedding_components, find_similar_pairs
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import reference_components, make_df


def make_embeddings_df(spark, rows):
    return make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def generate_clustered_vectors(num_vectors, dimensions, seed):
    """Generate clustered vectors with varying norms and cosine similarities on both sides of the threshold."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(num_vectors // 15, dimensions)) * 0.8 ** np.arange(
        dimensions
    )
    assigned_centroids = rng.choice(
        centroids / np.linalg.norm(centroids, axis=1, keepdims=True), num_vectors
    )
    noise = (
        rng.normal(size=assigned_centroids.shape)
        / math.sqrt(dimensions)
        * rng.uniform(0.1, 0.35, (num_vectors, 1))
    )
    rotation = np.linalg.qr(rng.normal(size=(dimensions, dimensions))).Q
    return (
        (assigned_centroids + noise) @ rotation * rng.uniform(0.1, 9, (num_vectors, 1))
    )


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "dimensions, threshold", [(3, 0.95), (16, 0.9), (70, 0.95), (70, 0.2), (300, 0.95)]
)
def test_early_stopping_finds_all_similar_pairs(dimensions, threshold):
    matrix = generate_clustered_vectors(600, dimensions, 1)
    pairs = np.hstack(
        list(
            find_similar_pairs(
                matrix,
                l2_normalize(matrix),
                np.arange(300),
                np.arange(300, 600),
                threshold,
            )
        )
    )
    left_indices, right_indices = np.nonzero(
        l2_normalize(matrix[:300]) @ l2_normalize(matrix[300:]).T >= threshold
    )
    assert len(left_indices) and sorted(zip(*pairs)) == sorted(
        zip(left_indices, right_indices + 300)
    )


def test_edges_and_components_match_brute_force(spark, monkeypatch):
    matrix = generate_clustered_vectors(900, 24, 2)
    tile_pair_counts = []
    matrix[600:] = matrix[0]
    original_compare_tiles = embedding_dedup._compare_tiles

    def compare_tiles_spy(tiled_df, pairs_df, *args):
        tile_pair_counts.append(pairs_df.count())
        return original_compare_tiles(tiled_df, pairs_df, *args)

    monkeypatch.setattr(embedding_dedup, "_compare_tiles", compare_tiles_spy)
    adjacency = (l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.95) & ~np.eye(
        len(matrix), dtype=bool
    )
    components = reference_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), component_id, component_id == vec_id)
        for vec_id, component_id in components.items()
    ]
    assert_same_rows(
        find_embedding_components(
            make_embeddings_df(spark, enumerate(matrix)), tile_values=20 * 24
        ),
        expected,
    )
    assert tile_pair_counts[0] < 30 * 31 / 2 / 2


def test_handles_edge_case_rows(spark):
    singletons = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [-3, -4],
        [3, 4, 0],
    ]
    near_duplicates = [[3, 4], [3, 4], [3e200, 4e200], [3e-200, 4.1e-200]]
    rows = [
        *enumerate(singletons),
        *enumerate(near_duplicates, 20),
        (20, [3, 4]),
        (None, [3, 4]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(len(singletons)), None]]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id in range(20, 24)]
    assert_same_rows(
        find_embedding_components(make_embeddings_df(spark, rows)), expected
    )


def test_cosine_threshold_is_inclusive():
    matrix = np.array([[1, 0, 0, 0, 0], [19, 5, 3, 2, 1], [19 - 1e-11, 5, 3, 2, 1]])
    (pairs,) = find_similar_pairs(
        matrix, l2_normalize(matrix), np.array([0]), np.array([1, 2]), 0.95
    )
    assert pairs.tolist() == [[0], [1]]


def test_handles_empty_input(spark):
    assert find_embedding_components(make_embeddings_df(spark, [])).count() == 0


def test_sample_duplicates_match_reference_sql(spark, sample):
    reference_sql = f"WITH embeddings AS (FROM '{sample}/embeddings.parquet') FROM ({queries.EMBEDDING_DUPLICATES_SQL})"
    assert_matches_sql(
        queries.embedding_duplicates(spark, sample), sample, reference_sql
    )

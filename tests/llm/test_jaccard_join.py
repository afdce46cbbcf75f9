"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
import re
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellgauge.llm import frames, queries
from cellgauge.llm.jaccard_join import (
    TILE_SHINGLES,
    drop_near_duplicates,
    find_jaccard_components,
)
from cellgauge.llm.parity_sketches import JaccardSimilarity
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    reference_components,
    make_documents_df,
    generate_text,
)


def brute_force_deduplicate(texts, similarity):
    def extract_shingles(text):
        words = re.findall(rb"[^ \t-\r]+", text.encode().lower())
        size = similarity.shingle_words
        return {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }

    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts}
    threshold_pct = round(100 * similarity.threshold)
    edges = (
        (left, right)
        for left, right in combinations(shingles, 2)
        if 100 * len(shingles[left] & shingles[right])
        >= threshold_pct * len(shingles[left] | shingles[right])
    )
    return [
        (doc_id, len(shingles[doc_id]), min_id, min_id == doc_id)
        for doc_id, min_id in reference_components(shingles, edges).items()
    ]


def generate_near_duplicate_texts():
    """Generate edit chains, a large near-duplicate cluster, threshold pairs, boilerplate and sliding windows."""
    rng, texts = random.Random(1), []

    def replace_random_words(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
        return words

    for length in (8, 30, 120, 133, 250, 520):
        words = generate_text(length, length).split()
        for _ in range(8):
            words = replace_random_words(words, rng.randint(0, 1 + length // 40)) + [
                "more"
            ] * rng.randint(0, 1)
            texts.append(words)
    texts += [
        replace_random_words(generate_text(90, 1).split(), rng.randint(0, 3))
        for _ in range(200)
    ]
    for size in (4, 8, 104, 128, 240):
        words = [f"p{size}-{position}" for position in range(size * 2 + 4)]
        texts += [words[: size + 4], words[: size * 5 // 4 + 4]]
        texts += [words[::-1][: size + 4], words[::-1][: size * 5 // 4 + 5]]
    texts += [
        f"{generate_text(60, 2)} {generate_text(rng.randint(1, 25), seed)}".upper().split()
        for seed in range(100, 200)
    ]
    starts = accumulate(rng.randint(3, 9) for _ in range(600))
    texts += [
        [f"s{position}" for position in range(start, start + 48)] for start in starts
    ]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "similarity, tile_shingles",
    [(JaccardSimilarity(), 1000), (JaccardSimilarity(0.5, 3), TILE_SHINGLES)],
)
def test_components_match_brute_force(spark, similarity, tile_shingles):
    texts = generate_near_duplicate_texts()
    components_df = find_jaccard_components(
        make_documents_df(spark, texts), similarity, tile_shingles
    )
    assert_same_rows(components_df, brute_force_deduplicate(texts, similarity))


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from([0.1, 0.5, 0.8, 0.95, 1]),
    st.integers(0, 10**6),
)
def test_sets_at_threshold_share_one_of_any_k_plus_one_blocks(
    num_shared, left_fraction, threshold, seed
):
    num_unshared = num_shared * 100 // round(100 * threshold) - num_shared
    shingles = np.random.default_rng(seed).integers(
        2**64, size=num_shared + num_unshared, dtype=np.uint64
    )
    num_left_only = int(num_unshared * left_fraction)
    left, right = (
        {
            band: (set(keys), max_diff)
            for band, keys, max_diff in JaccardSimilarity(threshold).sketches(
                np.sort(subset)
            )
        }
        for subset in (shingles[: num_shared + num_left_only], shingles[num_left_only:])
    )
    (left_keys, left_max_diff), (right_keys, right_max_diff) = (
        sketches[max(min(left), min(right))] for sketches in (left, right)
    )
    assert (
        left_keys & right_keys
        and len(left_keys - right_keys) <= left_max_diff
        and len(right_keys - left_keys) <= right_max_diff
    )


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (10, " ONE\t"),
        (11, generate_text(30, 9)),
        (11, "shorter"),
        (12, f"{generate_text(60_000, 7)} end"),
        (13, generate_text(30, 10)),
    ]
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *extra_rows, (14, "ÜNÏ"), (15, "ünï")]
    )
    rows_by_id = {row.doc_id: row for row in find_jaccard_components(docs_df).collect()}
    assert {
        doc_id: row.component_id for doc_id, row in rows_by_id.items() if not row.kept
    } == {10: 5, 11: 9, 12: 7}
    assert [
        rows_by_id[doc_id].n_shingles for doc_id in (1, 2, 3, 4, 5, 8, 9, None)
    ] == [0, 0, 0, 1, 1, 1, 26, 26]
    assert len(rows_by_id) == 17


def test_keeps_one_row_per_group_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_KEYS", 0)
    expected = [(2, "A  b"), (1, None), (4, ""), (None, "a b"), (None, "a b")]
    docs_df = make_documents_df(spark, [(3, "a b"), (2, "A  b"), (2, None), *expected])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert find_jaccard_components(make_documents_df(spark, [])).count() == 0


def test_sample_documents_match_reference_sql(spark, sample):
    reference_sql = f"WITH documents AS (FROM '{sample}/documents.parquet') FROM ({queries.NEAR_DUPLICATE_GROUPS_SQL})"
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample), sample, reference_sql
    )

"""Tests for contamination detection, using synthetic benchmark items inserted into synthetic documents."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellgauge.llm import decontamination, queries
from cellgauge.llm.decontamination import (
    HammingIndex,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, make_df, generate_text

BENCHMARK_ITEMS = {
    length: generate_text(length, 1000 + length)
    for length in (5, 6, 14, 15, 23, 40, 59, 300, 700)
}


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize("radius", [0, 3, 7, 11, 13])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed_hashes = rng.integers(2**64, size=200, dtype=np.uint64)
    flip_masks = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) / 4).view(
        np.uint64
    )
    query_hashes = rng.choice(indexed_hashes, 3000) ^ flip_masks
    expected = np.nonzero(
        np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
    )
    assert set(zip(*HammingIndex(indexed_hashes, radius).near(query_hashes))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize("size", [1, 13, 255, 301])
def test_rolling_simhash_matches_per_window_simhash(size):
    hashes = np.random.default_rng(1).integers(2**64, size=1500, dtype=np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    majority_bits = np.array(
        [
            bits[start : start + size].mean(axis=0) > 0.5
            for start in range(len(hashes) - size + 1)
        ]
    )
    assert (
        decontamination._RollingSimHash(hashes, size).of_windows(size)
        == np.packbits(majority_bits).view(np.uint64)
    ).all()


@pytest.mark.parametrize("slice_bytes", [decontamination.SLICE_BYTES, 3000])
def test_finds_verbatim_items_and_spans_at_any_offset(spark, slice_bytes):
    rows, expected = [], []
    for length, item in BENCHMARK_ITEMS.items():
        reformatted_item = item.upper().replace(" ", "!! \n")
        for prefix, text, suffix in [
            ("", item, ""),
            ("Straße: ", reformatted_item, "."),
            (f"{generate_text(9000, 1)} ", item, " ba"),
        ]:
            expected.append((len(rows), length, 1.0, len(prefix), len(prefix + text)))
            rows.append((len(rows), prefix + text + suffix))
    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS.items()),
        slice_bytes=slice_bytes,
    )
    assert_same_rows(leaks_df, expected)


def test_finds_edited_items_but_not_fragments(spark):
    items = {
        item_id: generate_text(30 + item_id, 2000 + item_id).split()
        for item_id in range(40)
    }
    edits = {
        0: lambda words: [*words[:12], "changed", *words[13:]],
        100: lambda words: [*words[:12], *words[13:]],
        200: lambda words: [*words[:12], "added", *words[12:]],
        300: lambda words: words[: len(words) // 2],
        400: sorted,
    }
    rows = [
        (
            offset + item_id,
            " ".join(
                [generate_text(50, item_id), *edit(words), generate_text(50, offset)]
            ),
        )
        for offset, edit in edits.items()
        for item_id, words in items.items()
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, ((n, " ".join(words)) for n, words in items.items())),
    )
    leaks = leaks_df.collect()
    assert len(leaks) >= 0.9 * 120
    assert all(
        leak.doc_id < 300
        and leak.item_id == leak.doc_id % 100
        and leak.similarity >= 0.8
        for leak in leaks
    )


def brute_force_max_similarity(item, words):
    """Return the maximum length-weighted bigram overlap between `item` and any window of its length in `words`."""

    def total_weight(shingle_counts):
        return sum(len("".join(shingle)) for shingle in shingle_counts.elements())

    item_shingles = Counter(pairwise(item))
    windows = (
        Counter(pairwise(words[start : start + len(item)]))
        for start in range(len(words))
    )
    return max(
        total_weight(item_shingles & window) for window in windows
    ) / total_weight(item_shingles)


def test_finds_matches_just_above_threshold_and_none_below(spark):
    rng, rows, similarity = random.Random(1), [], {}
    items = {
        item_id: generate_text(15 + item_id, 3000 + item_id).split()
        for item_id in range(45)
    }
    for doc_id in range(900):
        item = items[doc_id % len(items)]
        words = list(item)
        for position in sorted(
            rng.sample(range(len(item)), len(item) // 10 + doc_id % 2), reverse=True
        ):
            words[position : position + 1] = rng.choice(
                [["changed"], [], ["added", item[position]]]
            )
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(20, doc_id),
                        *words,
                        generate_text(20, 1000 + doc_id),
                    ]
                ),
            )
        )
        similarity[doc_id] = brute_force_max_similarity(item, rows[-1][1].split())
    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, ((n, " ".join(words)) for n, words in items.items())),
    )
    detected_ids = {leak.doc_id for leak in leaks_df.collect()}
    borderline_ids = {
        doc_id for doc_id in similarity if 0.8 <= similarity[doc_id] < 0.85
    }
    assert len(borderline_ids) > 200 and len(
        borderline_ids & detected_ids
    ) >= 0.95 * len(borderline_ids)
    assert all(similarity[doc_id] >= 0.8 for doc_id in detected_ids)


def test_does_not_match_across_document_boundaries(spark):
    words = BENCHMARK_ITEMS[40].split()
    split_item_df = make_documents_df(
        spark, [(1, " ".join(words[:20])), (2, " ".join(words[20:]))]
    ).coalesce(1)
    assert (
        find_leaks(
            split_item_df, make_benchmark_df(spark, BENCHMARK_ITEMS.items())
        ).count()
        == 0
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (9, "another text under a used id")]
    )
    benchmark_rows = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, generate_text(30, 9)),
        (4, generate_text(30, 9)),
        (5, generate_text(30, 9)),
    ]
    benchmark_df = make_benchmark_df(
        spark, [*benchmark_rows, (None, generate_text(30, 10))]
    )
    clean_rows = [(doc_id, False, [], 0.0) for doc_id in (*range(1, 10), -(2**63))]
    assert_same_rows(
        flag_leaks(docs_df, benchmark_df),
        [*clean_rows, *[(9, True, [4, 5], 1.0)] * 2, (None, True, [], 1.0)],
    )
    clean_df = drop_leaks(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and clean_df.count() == len(clean_rows)
    assert drop_leaks(docs_df, make_benchmark_df(spark, [])).count() == docs_df.count()
    assert flag_leaks(make_documents_df(spark, []), benchmark_df).count() == 0


def test_sample_leaks_match_substring_search(spark, sample):
    def read_normalized_texts(table_name, id_col):
        rows = pq.read_table(f"{sample}/{table_name}.parquet").to_pylist()
        return {
            row[id_col]: " ".join(
                ["", *re.findall(r"[^\W_]+", row["text"].casefold()), ""]
            )
            for row in rows
        }

    items = read_normalized_texts("benchmark", "item_id")
    expected = {
        doc_id: sorted(item_id for item_id, item in items.items() if item in text)
        for doc_id, text in read_normalized_texts("documents", "doc_id").items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.item_ids
        for row in queries.benchmark_leaks(spark, sample).collect()
    } == expected

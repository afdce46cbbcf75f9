"""Detect benchmark contamination in documents using sliding-window SimHash.

Window sizes come from a roughly geometric sequence that grows by at most 25% per step. Each item is fingerprinted
over all its windows of the largest size that fits, and each document over windows of all those sizes at every word,
so a verbatim copy always produces an identical fingerprint. Fingerprints are split into four blocks. Two
fingerprints within Hamming distance `radius` have a block that differs in at most `radius // 4` bits, so the index
stores every item window under all block values within that distance (Norouzi et al., "Fast Search in Hamming Space
with Multi-Index Hashing", 2012). A hit gives the item's candidate start position, and the item is then compared
with the passage of the same length there: candidates are first pruned with a vectorized upper bound on similarity,
then verified exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from cellgauge.llm.arrays import (
    WordSpans,
    to_code_points,
    distinct,
    is_letter_or_accent,
    lengths_to_offsets,
    concat_ranges,
    hash_shingles,
    map_code_points,
)
from cellgauge.llm.frames import (
    filter_by_row_keys,
    iter_row_chunks,
    document_row_key,
    to_utf8_bytes,
)
from cellgauge.runtime import materialize, materialize_with_aggregates

# Larger benchmarks are indexed in slices of roughly this size. Each slice requires one scan of the documents.
SLICE_BYTES = 2 << 20

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_PROBE_BATCH_SIZE = 1 << 20
_LEAK_SCHEMA = "item_id long, similarity double, start long, end long"


@dataclass(frozen=True)
class MatchConfig:
    """Matching criteria for leak detection.

    Words are runs of letters and digits, compared case-insensitively. Shingles are weighted by character count, so
    short stop words contribute little. Similarity is weighted containment: the fraction of the item's weight found
    in the passage. Items with fewer than `min_words` words are too short to indicate a leak and never match.

    Every window within Hamming distance `radius` of an item window is verified; each increase of 4 makes searching a
    large benchmark five to ten times more expensive. The search also retrieves most windows slightly outside the
    radius, as is typical of copies near the threshold, and verifies those up to `margin` bits beyond it.
    """

    threshold: float = 0.8
    radius: int = 11
    shingle_words: int = 2
    min_words: int = 5
    margin: int = 6


def find_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return `(doc_id, item_id, similarity, start, end)` for each benchmark item `(item_id, text)` found in a document.

    `start` and `end` are the code point offsets of the most similar passage; ties go to the earliest. Null and
    empty texts never match. Benchmark items are deduplicated, while duplicate documents each produce their own rows.
    """
    return (
        _search_benchmark_slices(documents_df, benchmark_df, config, slice_bytes)
        .select("key.doc_id", "*")
        .drop("key")
    )


def flag_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return `(doc_id, contaminated, item_ids, similarity)` per row. Clean rows have no items and similarity 0."""
    grouped_leaks = _search_benchmark_slices(
        documents_df, benchmark_df, config, SLICE_BYTES
    ).groupBy("key")
    leak_summary_df = grouped_leaks.agg(
        expr("array_sort(collect_set(item_id)) AS item_ids"),
        F.max("similarity").alias("similarity"),
    )
    flagged_df = documents_df.select(document_row_key().alias("key")).join(
        leak_summary_df, "key", "left"
    )
    return flagged_df.selectExpr(
        "key.doc_id",
        "similarity IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(similarity, 0) AS similarity",
    )


def drop_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop the rows that `find_leaks` reports as contaminated, preserving all columns."""
    return filter_by_row_keys(
        documents_df,
        _search_benchmark_slices(
            documents_df, benchmark_df, config, SLICE_BYTES
        ).select("key"),
        "left_anti",
    )


def _search_benchmark_slices(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig,
    slice_bytes: int,
) -> DataFrame:
    texts_df = documents_df.select(
        document_row_key().alias("key"), to_utf8_bytes("text").alias("text")
    )
    items_df = benchmark_df.select(
        col("item_id").cast("long"), to_utf8_bytes("text").alias("text")
    ).distinct()
    items_df, stats = materialize_with_aggregates(
        items_df, "benchmark", bytes=expr("coalesce(sum(length(text) + 8), 0)")
    )
    num_slices = max(math.ceil(stats["bytes"] / slice_bytes), 1)

    def search_slice(slice_id: int) -> DataFrame:
        rows = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_slices)) == slice_id
        ).collect()
        index = _BenchmarkIndex(
            [row.item_id for row in rows],
            [row.text.decode(errors="replace") for row in rows],
            config,
        )
        leaks_df = texts_df.mapInArrow(
            partial(_search_batches, index),
            f"key struct<doc_id: long, text_hash: long>, {_LEAK_SCHEMA}",
        )
        return materialize(leaks_df, "leaks")

    return reduce(DataFrame.unionByName, map(search_slice, range(num_slices)))


class _ShingledTexts:
    """Word shingles for a batch of texts, indexed by first word. Shingles that cross a text boundary are never used."""

    def __init__(self, texts: Sequence[str], shingle_words: int):
        code_points, offsets = to_code_points([text.casefold() for text in texts])
        self.words = WordSpans(map_code_points(code_points, _encode_word_char), offsets)
        self.text_offsets = offsets
        self.hashes = hash_shingles(self.words.hashes(), shingle_words)
        cumulative_chars = lengths_to_offsets(self.words.ends - self.words.starts)
        self.weights = (
            cumulative_chars[shingle_words:] - cumulative_chars[: len(self.hashes)]
        )
        self.firsts = self.words.offsets[:-1]
        self.counts = np.maximum(np.diff(self.words.offsets) - shingle_words + 1, 0)

    def bag(self, start: int, count: int) -> Counter:
        return Counter(
            zip(
                self.hashes[start : start + count].tolist(),
                self.weights[start : start + count].tolist(),
            )
        )


class _RollingSimHash:
    """Computes the SimHash of any window in constant time, using prefix sums over each of the 64 shingle hash bits.

    The counters are packed into 64-bit words and may overflow; their differences over a window are still correct.
    """

    def __init__(self, hashes: np.ndarray, max_window_size: int):
        self._counter = np.min_scalar_type(max_window_size)
        bits = np.unpackbits(hashes.view(np.uint8)).astype(self._counter, copy=False)
        packed = bits.view(np.uint64).reshape(len(hashes), 8 * self._counter.itemsize)
        self._running = np.zeros((len(hashes) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=self._running[1:])

    def of_windows(self, size: int) -> np.ndarray:
        bit_counts = (self._running[size:] - self._running[:-size]).view(self._counter)
        return np.packbits(bit_counts > size // 2).view(np.uint64)


class HammingIndex:
    """Index for batched Hamming search. Finds all fingerprints within `radius`, and some up to `margin` beyond it."""

    def __init__(self, fingerprints: np.ndarray, radius: int, margin: int = 0):
        self._fingerprints = fingerprints
        self._furthest = radius + margin
        block_values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = block_values[np.bitwise_count(block_values) <= radius // _BLOCKS]
        self._tables = []
        for block in fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T:
            bucket_keys = (block[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(bucket_keys, minlength=_BLOCK_VALUES)
            entries = (
                np.argsort(bucket_keys, kind="stable") // len(flip_masks)
            ).astype(np.min_scalar_type(len(fingerprints)))
            self._tables.append(
                (
                    bucket_sizes > 0,
                    lengths_to_offsets(bucket_sizes).astype(np.int32),
                    entries,
                    max(bucket_sizes.max(), 1),
                )
            )

    def near(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and stored indices of matching pairs. A pair may appear once per block."""
        matches = [np.zeros((2, 0), np.int64)]
        blocks = fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
        for block, (is_occupied, offsets, entries, max_bucket_size) in zip(
            blocks, self._tables
        ):
            probe_idx = np.flatnonzero(is_occupied.take(block))
            for batch in np.array_split(
                probe_idx, len(probe_idx) * max_bucket_size // _PROBE_BATCH_SIZE + 1
            ):
                bucket_keys = block[batch].astype(np.intp)
                bucket_sizes = offsets[bucket_keys + 1] - offsets[bucket_keys]
                query_idx = np.repeat(batch, bucket_sizes)
                stored_idx = entries[concat_ranges(offsets[bucket_keys], bucket_sizes)]
                is_match = (
                    np.bitwise_count(
                        fingerprints[query_idx] ^ self._fingerprints.take(stored_idx)
                    )
                    <= self._furthest
                )
                matches.append(np.stack([query_idx[is_match], stored_idx[is_match]]))
        return tuple(np.hstack(matches))


class _ShingleMembershipFilter:
    """Single-hash Bloom filter over `(item, shingle)` pairs. May give false positives, but never false negatives."""

    def __init__(self, items: _ShingledTexts):
        item_idx = np.repeat(np.arange(len(items.counts)), items.counts)
        shingle_idx = concat_ranges(items.firsts, items.counts)
        self._weights = np.bincount(
            item_idx, items.weights[shingle_idx], len(items.counts)
        )
        self._held = np.zeros(16 << len(shingle_idx).bit_length(), bool)
        self._held[self._slots(item_idx, items.hashes[shingle_idx])] = True

    def most_similarity(
        self, shingled: _ShingledTexts, passages: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the similarity of each passage `(text index, item index, first shingle, shingle count)`."""
        _, item_idx, start, count = passages.T
        shingle_idx = concat_ranges(start, count)
        maybe_present = self._held[
            self._slots(np.repeat(item_idx, count), shingled.hashes[shingle_idx])
        ]
        return (
            np.diff(
                lengths_to_offsets(shingled.weights[shingle_idx] * maybe_present)[
                    lengths_to_offsets(count)
                ]
            )
            / self._weights[item_idx]
        )

    def _slots(self, item_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return (hashes.view(np.int64) + item_idx) & (len(self._held) - 1)


@dataclass
class _BenchmarkIndex:
    """Index over one benchmark slice. Tasks receive the texts and lazily build the much larger lookup tables."""

    item_ids: list[int | None]
    texts: list[str]
    matching: MatchConfig

    @cached_property
    def _items(self) -> _ShingledTexts:
        return _ShingledTexts(self.texts, self.matching.shingle_words)

    @cached_property
    def _holdings(self) -> _ShingleMembershipFilter:
        return _ShingleMembershipFilter(self._items)

    @cached_property
    def _rungs(self) -> dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]]:
        """Map each window size to its Hamming index, plus each entry's item index and window offset within the item."""
        items = self._items
        eligible_idx = np.flatnonzero(
            (np.diff(items.words.offsets) >= self.matching.min_words)
            & (items.counts > 0)
        )
        window_sizes = np.array(
            [
                _choose_window_size(count)
                for count in items.counts[eligible_idx].tolist()
            ],
            np.int64,
        )
        simhash = _RollingSimHash(items.hashes, window_sizes.max(initial=1))
        indexes_by_size = {}
        for size in distinct(window_sizes).tolist():
            window_counts = items.counts[eligible_idx[window_sizes == size]] - size + 1
            item_idx = np.repeat(eligible_idx[window_sizes == size], window_counts)
            window_offsets = concat_ranges(np.zeros_like(window_counts), window_counts)
            fingerprints = simhash.of_windows(size)[
                items.firsts[item_idx] + window_offsets
            ]
            indexes_by_size[size] = (
                HammingIndex(fingerprints, self.matching.radius, self.matching.margin),
                item_idx,
                window_offsets,
            )
        return indexes_by_size

    def leaks(
        self, texts: list[str]
    ) -> Iterator[tuple[int, int | None, float, int, int]]:
        """Yield `(text index, item_id, similarity, start, end)` for the best match of each text and item."""
        items = self._items
        shingled = _ShingledTexts(texts, self.matching.shingle_words)
        best_matches = {}
        for text_idx, item_idx, start, count in self._candidates(shingled):
            best_similarity = best_matches.get((text_idx, item_idx), (0.0,))[0]
            if best_similarity < 1:
                item_shingles = items.bag(
                    items.firsts[item_idx], items.counts[item_idx]
                )
                similarity = _sum_shingle_weights(
                    item_shingles & shingled.bag(start, count)
                ) / _sum_shingle_weights(item_shingles)
                if (
                    similarity > best_similarity
                    and similarity >= self.matching.threshold
                ):
                    best_matches[text_idx, item_idx] = (
                        similarity,
                        start,
                        start + count + self.matching.shingle_words - 2,
                    )
        for (text_idx, item_idx), (
            similarity,
            first_word,
            last_word,
        ) in best_matches.items():
            casefolded_span = (
                np.array(
                    [shingled.words.starts[first_word], shingled.words.ends[last_word]]
                )
                - shingled.text_offsets[text_idx]
            )
            yield text_idx, self.item_ids[
                item_idx
            ], similarity, *_map_casefolded_offsets(texts[text_idx], casefolded_span)

    def _candidates(self, shingled: _ShingledTexts) -> list[list[int]]:
        """Return `(text index, item index, first shingle, shingle count)` for index hits that pass the upper bound check."""
        simhash = _RollingSimHash(shingled.hashes, max(self._rungs, default=1))
        candidates = [np.zeros((0, 4), np.int64)]
        for size, (index, entry_items, entry_offsets) in self._rungs.items():
            window_start, entry_idx = index.near(simhash.of_windows(size))
            text_idx = np.searchsorted(shingled.firsts, window_start, "right") - 1
            item_idx = entry_items[entry_idx]
            text_start = shingled.firsts[text_idx]
            text_end = shingled.firsts[text_idx] + shingled.counts[text_idx]
            count = np.minimum(self._items.counts[item_idx], text_end - text_start)
            start = np.clip(
                window_start - entry_offsets[entry_idx], text_start, text_end - count
            )
            passages = np.column_stack([text_idx, item_idx, start, count])[
                window_start + size <= text_end
            ]
            for batch in np.array_split(
                passages, len(passages) * size // _PROBE_BATCH_SIZE + 1
            ):
                candidates.append(
                    batch[
                        self._holdings.most_similarity(shingled, batch)
                        >= self.matching.threshold
                    ]
                )
        return np.unique(np.concatenate(candidates), axis=0).tolist()


def _search_batches(
    index: _BenchmarkIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_row_chunks(batches):
        if leaks := list(index.leaks(texts)):
            text_idx, item_ids, *match_columns = map(list, zip(*leaks))
            columns = [
                chunk["key"].take(text_idx),
                pa.array(item_ids, pa.int64()),
                *match_columns,
            ]
            yield pa.record_batch(
                columns, ["key", "item_id", "similarity", "start", "end"]
            )


def _choose_window_size(num_shingles: int) -> int:
    """Return the largest supported window size that fits. Sizes are odd to avoid ties in the per-bit majority vote."""
    size = 1
    while (next_size := max(size + 2, (size * 5 // 4 - 1) | 1)) <= num_shingles:
        size = next_size
    return size


def _encode_word_char(character: str) -> int:
    return (
        ord(character) if character.isalnum() or is_letter_or_accent(character) else 0
    )


def _sum_shingle_weights(shingle_counts: Counter) -> int:
    return sum(weight * count for (_, weight), count in shingle_counts.items())


def _map_casefolded_offsets(text: str, casefolded_offsets: np.ndarray) -> list[int]:
    """Map offsets in the case-folded text back to the original. Case folding expands some letters to several."""
    casefolded_lengths = map_code_points(
        to_code_points([text])[0], lambda character: len(character.casefold())
    )
    return np.searchsorted(
        lengths_to_offsets(casefolded_lengths), casefolded_offsets
    ).tolist()

"""Shingle sets and parity sketches for filtering Jaccard similarity candidates.

A sketch is an array of blocks, and each shingle is XOR-ed into the block selected by its hash. Shingles shared by two
sets cancel out, so every block in which the sketches differ contains a shingle of the symmetric difference. If that
difference has at most k elements, at least one of any k + 1 blocks is equal (pigeonhole principle).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from cellgauge.llm.arrays import (
    WordSpans,
    distinct,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    hash_shingles,
)

# Maximum set size in the first size band. The limit doubles with each subsequent band.
_FIRST_BAND_SIZE = 128
# Allocating more than the required k + 1 blocks lets a set join on its rarest blocks and skip boilerplate.
_SPARE_BLOCK_FACTOR = 1.5
_HALF_WORD_BITS = np.uint64(32)
# Byte lookup table: whitespace maps to 0 and all other bytes to non-zero codes, with A-Z folded to a-z.
_BYTE_CODES = np.array(
    [
        0 if bytes([byte]).isspace() else bytes([byte]).lower()[0] + 1
        for byte in range(256)
    ],
    "u2",
)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`."""

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def sets(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text with too few words is a single shingle."""
        encoded = [text.encode() for text in texts]
        codes = _BYTE_CODES.take(np.frombuffer(b" ".join([*encoded, b""]), np.uint8))
        words = WordSpans(
            codes, lengths_to_offsets([len(text) + 1 for text in encoded])
        )
        word_hashes = words.hashes()
        shingle_size = self.shingle_words
        shingles = hash_shingles(word_hashes, shingle_size)
        offsets = words.offsets.tolist()
        return [
            (
                distinct(shingles[start : end - shingle_size + 1])
                if end - start >= shingle_size
                else hash_shingles(word_hashes[start:end], max(end - start, 1))
            )
            for start, end in zip(offsets, offsets[1:])
        ]

    def most_difference(
        self, size: int | np.ndarray, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still meet the threshold."""
        numerator, denominator = self._ratio
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def sketches(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield `(band, join keys of the non-zero blocks, k)` for each size band in which the set may have a match.

        A pair belongs to the band of its larger set. Two sets with k or fewer non-zero blocks might have only zero
        blocks in common, so such a set gets an extra sentinel key that represents all zero blocks.
        """
        numerator, denominator = self._ratio
        max_match_size = len(shingles) * denominator // numerator
        for band in range(
            _get_size_band(len(shingles)), _get_size_band(max_match_size) + 1
        ):
            band_limit = _FIRST_BAND_SIZE << band
            num_blocks = max(
                math.ceil(
                    _SPARE_BLOCK_FACTOR
                    * (self.most_difference(band_limit, band_limit) + 1)
                ),
                2,
            )
            block_starts = np.flatnonzero(
                mark_run_starts(
                    (shingles >> _HALF_WORD_BITS) * np.uint64(num_blocks)
                    >> _HALF_WORD_BITS
                )
            )
            parities = np.bitwise_xor.reduceat(mix64(shingles), block_starts)
            max_difference = self.most_difference(
                len(shingles), min(max_match_size, band_limit)
            )
            if len(parities) <= max_difference:
                parities, max_difference = np.append(parities, np.uint64(0)), len(
                    parities
                )
            yield band, mix64(parities + np.uint64(band)).view(np.int64), max_difference

    def spanning_links(
        self,
        shingle_sets: Sequence[np.ndarray],
        block_keys: Sequence[np.ndarray],
        labels: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield spanning forest edges that connect matching sets, treating equal labels as already connected.

        Candidates come from a join on block keys and are filtered with a sketch of one-bit blocks. The remaining
        ones are compared exactly, nearest first, and only if the pair is not yet connected. A cluster of near
        duplicates therefore costs about one comparison per member.
        """
        sizes = np.array(list(map(len, shingle_sets)))
        labels = labels.copy()
        bit_sketches = _build_parity_sketches(shingle_sets, sizes)
        all_keys = np.concatenate(block_keys)
        order = np.argsort(all_keys)
        all_keys = all_keys[order]
        set_indices = np.repeat(
            np.arange(len(shingle_sets)), list(map(len, block_keys))
        )[order]
        for current in range(1, len(shingle_sets)):
            starts = np.searchsorted(all_keys, block_keys[current])
            shares_key = np.zeros(len(shingle_sets), bool)
            shares_key[
                set_indices[
                    concat_ranges(
                        starts,
                        np.searchsorted(all_keys, block_keys[current], "right")
                        - starts,
                    )
                ]
            ] = True
            candidates = np.flatnonzero(
                shares_key[:current] & (labels[:current] != labels[current])
            )
            max_difference = self.most_difference(sizes[current], sizes[candidates])
            hamming = np.bitwise_count(
                bit_sketches[candidates] ^ bit_sketches[current]
            ).sum(axis=1, dtype=np.int64)
            margin = max_difference - np.maximum(
                hamming, np.abs(sizes[candidates] - sizes[current])
            )
            candidates = candidates[margin >= 0][
                np.argsort(-margin[margin >= 0], kind="stable")
            ]
            while len(candidates):
                candidate = int(candidates[0])
                candidates = candidates[1:]
                difference = len(
                    np.setxor1d(
                        shingle_sets[current],
                        shingle_sets[candidate],
                        assume_unique=True,
                    )
                )
                if difference <= self.most_difference(sizes[current], sizes[candidate]):
                    yield current, candidate
                    labels[labels == labels[current]] = labels[candidate]
                    candidates = candidates[labels[candidates] != labels[current]]


def _get_size_band(size: int) -> int:
    return ((size - 1) // _FIRST_BAND_SIZE).bit_length()


def _build_parity_sketches(
    shingle_sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Build sketches in which each shingle flips one bit, sized at four bits per shingle of an average set."""
    width = int(sizes.mean()) // 16 + 1
    shingles = np.concatenate(shingle_sets)
    bits = np.zeros(len(shingle_sets) * width, np.uint64)
    indices = (
        np.repeat(np.arange(len(shingle_sets)) * width, sizes)
        + (shingles >> np.uint64(6)).view(np.int64) % width
    )
    np.bitwise_xor.at(bits, indices, np.uint64(1) << (shingles & np.uint64(63)))
    return bits.reshape(len(shingle_sets), width)

"""Texts as flat numpy arrays, so that tasks work on many characters at a time."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before it."""
    heads = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    return heads


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. On hashes this is several times faster than `np.unique`."""
    ordered = np.sort(values)
    return ordered[mark_run_starts(ordered)]


def shift_array(values: np.ndarray, by: int) -> np.ndarray:
    """At each position, the value `by` places earlier (later if negative), or zero beyond the ends."""
    moved = np.zeros_like(values)
    if by > 0:
        moved[by:] = values[:-by]
    else:
        moved[:by] = values[-by:]
    return moved


def is_letter_or_accent(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, each text followed by a line feed, and the texts' offsets."""
    joined = "\n".join([*texts, ""])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def map_code_points(
    codes: np.ndarray, rule: Callable[[str], int], dtype: type = np.uint32
) -> np.ndarray:
    """Apply a rule to every character, calling it once for each distinct one."""
    positions = codes.astype(np.intp)
    seen = np.zeros(int(codes.max(initial=0)) + 1, bool)
    seen[positions] = True
    table = np.zeros(len(seen), dtype)
    table[seen] = [rule(chr(code)) for code in np.flatnonzero(seen).tolist()]
    return table[positions]


class WordSpans:
    """The runs of non-zero codes in texts that each end in a zero.

    `starts` and `ends` are positions in the codes. Text `i` has the words from `offsets[i]` to `offsets[i + 1]`.
    """

    def __init__(self, codes: np.ndarray, text_offsets: np.ndarray):
        inside = codes != 0
        edges = np.flatnonzero(inside != shift_array(inside, 1))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.offsets = np.searchsorted(self.starts, text_offsets)
        origins = np.append(0, self.starts)
        places = concat_ranges(
            np.zeros_like(origins), np.diff(origins, append=len(codes))
        ).view(np.uint64)
        places <<= np.uint64(21)
        places |= codes
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(mix64(places), out=self._sums[1:])

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self._sums[self.ends] - self._sums[self.starts]

    def beginnings(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the words that have at least `length` characters, and the hashes of that many."""
        words = np.flatnonzero(self.ends - self.starts >= length)
        starts = self.starts[words]
        return words, self._sums[starts + length] - self._sums[starts]

    def owners(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def hash_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` consecutive word hashes, by the run's first word."""
    count = max(len(words) - size + 1, 0)
    shingles = mix64(words[:count])
    for place in range(1, size):
        shingles = mix64(shingles + words[place : place + count])
    return shingles

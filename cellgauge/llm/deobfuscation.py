"""Normalize leetspeak, spaced-out letters and elongated words with a noisy-channel model.

The input is modeled as plain words drawn from a character language model and then obfuscated. Each observed
character has a few candidate outputs, each with a channel cost: the character itself, a letter it may substitute
for, or a deletion. Viterbi decoding finds the minimum-cost path through the resulting lattice. All paths converge
after a few unambiguous characters, so a text splits into short independent spans, and each task decodes thousands
of them in one vectorized pass.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgauge.llm.arrays import (
    to_code_points,
    is_letter_or_accent,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    shift_array,
    map_code_points,
)
from cellgauge.llm.frames import map_texts, iter_row_chunks, to_utf8_bytes

# Maps each leetspeak character to the letters it may substitute for.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Costs are negative log probabilities in fixed point (1/16 nat), so that sums are exact.
_COST_UNITS_PER_NAT = 16
_LEET_COST = 24
# Reasons a character may be dropped, and the (keep, drop) costs for each.
_NEEDED, _DOUBLED, _STRETCHED, _SPACED_OUT, _INSERTED = range(5)
_DROP_COSTS = {
    _DOUBLED: (0, 112),
    _STRETCHED: (0, 16),
    _SPACED_OUT: (64, 0),
    _INSERTED: (64, 56),
}

# Sentinel codes for anything other than letters and leetspeak: end of text, line break or wide gap, space, punctuation.
_END, _BREAK, _SPACE, _MARK, _NOTHING, _ITSELF = range(6)
_FIRST_LETTER_CODE = ord("a")

# Language model alphabet: word boundary (0), a to z, and 13 buckets for all other letters.
_ALPHABET_SIZE = 40
_CONTEXT_LENGTH = 3
_NUM_STATES = _ALPHABET_SIZE**_CONTEXT_LENGTH
# Long ambiguous spans are decoded in sections of this length.
_SECTION_LENGTH = 1024
_COST_BITS = 24


class Deobfuscator:
    """Character 4-gram language model of a corpus's words, with a Viterbi decoder that restores obfuscated words."""

    def __init__(self, counts: np.ndarray):
        self._costs = _compute_smoothed_costs(counts)
        arc_lists = [
            _build_arcs(leet_char, drop_reason)
            for leet_char in ["", *LEETSPEAK]
            for drop_reason in [_NEEDED, *_DROP_COSTS]
        ]
        self._arc_counts = np.array([len(arcs) for arcs in arc_lists])
        self._first_arcs = lengths_to_offsets(self._arc_counts)
        self._arc_codes, self._arc_costs = np.concatenate(arc_lists).T

    @classmethod
    def fit(cls, documents_df: DataFrame) -> Deobfuscator:
        """Fit on the character 4-grams of the `text` column. Each task pre-aggregates, emitting at most 40^4 rows."""
        partial_counts_df = documents_df.select(
            to_utf8_bytes("text").alias("text")
        ).mapInArrow(_count_ngrams, "gram long, count long")
        totals = (
            partial_counts_df.groupBy("gram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(_NUM_STATES * _ALPHABET_SIZE, np.float32)
        counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
        return cls(counts)

    def restored(self, text: Column | str) -> Column:
        """Return a column of the most likely plain words, lowercased and single-spaced. Null becomes an empty string."""

        def restore_chunk(texts: list[str]) -> pa.Array:
            code_points, offsets = self.restore(texts)
            joined = np.maximum(code_points, ord(" ")).tobytes().decode("utf-32-le")
            return pa.array(
                [
                    " ".join(joined[start:end].split())
                    for start, end in zip(offsets, offsets[1:])
                ]
            )

        return map_texts(text, lambda chunks: map(restore_chunk, chunks), "string")

    def restore(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points of the restored texts, with zeros between words, and the offsets of each text."""
        codes = _normalize_texts(texts)
        symbols = map_code_points(codes, _char_to_symbol, np.uint8)
        decoded = codes * (symbols != 0)
        arc_list_ids = _build_lattice(codes, symbols != 0)
        for positions, output_codes in self._best_paths(arc_list_ids, symbols):
            decoded[positions] = np.where(
                output_codes == _ITSELF, decoded[positions], output_codes
            )
        keep_mask = decoded != _NOTHING
        return decoded[keep_mask], np.append(
            0, np.flatnonzero(codes[keep_mask] == _END) + 1
        )

    def _best_paths(
        self, arc_list_ids: np.ndarray, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run Viterbi over all ambiguous spans at once. Yield positions and their output codes, last step first."""
        position, span_end = _find_ambiguous_spans(arc_list_ids != 0, symbols != 0)
        state = _compute_context_states(symbols, position)
        cost = np.zeros(len(position), np.int64)
        trellis = []
        active_idx = np.arange(len(position))
        while len(active_idx):
            arc_list_id = arc_list_ids[position[active_idx]]
            num_arcs = self._arc_counts[arc_list_id]
            parent = np.repeat(active_idx, num_arcs)
            arc = concat_ranges(self._first_arcs[arc_list_id], num_arcs)
            position = position[parent]
            span_end = span_end[parent]
            state = state[parent]
            output_code = self._arc_codes[arc]
            emits_symbol = output_code != _NOTHING
            symbol = np.where(
                output_code >= _FIRST_LETTER_CODE,
                output_code - _FIRST_LETTER_CODE + 1,
                symbols[position],
            )
            ngram = state * _ALPHABET_SIZE + symbol
            cost = (
                cost[parent] + self._arc_costs[arc] + self._costs[ngram] * emits_symbol
            )
            state = np.where(
                emits_symbol, ngram % _NUM_STATES * (symbol != 0), state
            ) * (position != span_end)

            # Keep only the minimum-cost path for each (position, state).
            node = position * _NUM_STATES + state
            order = np.argsort(node << _COST_BITS | cost, kind="stable")
            best_idx = order[mark_run_starts(node[order])]
            position = position[best_idx]
            span_end = span_end[best_idx]
            state = state[best_idx]
            cost = cost[best_idx]
            trellis.append(
                (
                    position,
                    output_code[best_idx],
                    parent[best_idx],
                    np.flatnonzero(position == span_end),
                )
            )
            active_idx = np.flatnonzero(position != span_end)
            position = position + 1

        path_idx = active_idx
        for position, output_code, parent, finished_idx in reversed(trellis):
            path_idx = np.concatenate([path_idx, finished_idx])
            yield position[path_idx], output_code[path_idx]
            path_idx = parent[path_idx]


def _build_arcs(leet_char: str, drop_reason: int) -> list[tuple[int, int]]:
    """Return the `(code, cost)` lattice arcs for a given leetspeak character (empty if none) and drop reason."""
    base_arcs = zip((_ITSELF, _NOTHING), _DROP_COSTS.get(drop_reason, [0]))
    return [
        *base_arcs,
        *((ord(letter), _LEET_COST) for letter in LEETSPEAK.get(leet_char, "")),
    ]


def _encode_observed_char(character: str) -> int:
    if character.isspace():
        return _BREAK if character in "\r\n" else _SPACE
    if unicodedata.category(character) == "Cf":
        return _NOTHING
    normalized = unicodedata.normalize("NFKC", character).lower()[0]
    return (
        ord(normalized)
        if normalized in LEETSPEAK or is_letter_or_accent(normalized)
        else _MARK
    )


def _char_to_symbol(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - _FIRST_LETTER_CODE + 1
    return (
        27 + ord(character) % (_ALPHABET_SIZE - 27)
        if is_letter_or_accent(character)
        else 0
    )


def _normalize_texts(texts: Sequence[str]) -> np.ndarray:
    """Lowercase the texts, drop invisible characters, cap repeats at three and collapse separator runs to one code."""
    code_points, offsets = to_code_points(texts)
    codes = map_code_points(code_points, _encode_observed_char)
    codes[offsets[1:] - 1] = _END
    codes = codes[codes != _NOTHING]
    is_repeat = ~mark_run_starts(codes) & (codes != _END)
    codes[is_repeat & (codes == _SPACE)] = _BREAK
    is_separator = (codes != _END) & (codes <= _MARK)
    is_redundant = is_separator & shift_array(
        is_separator, 1
    ) | is_repeat & shift_array(is_repeat, 1) & shift_array(is_repeat, 2)
    dropped_idx = np.flatnonzero(is_redundant)
    normalized = codes[~is_redundant]
    np.minimum.at(
        normalized, dropped_idx - np.arange(1, len(dropped_idx) + 1), codes[dropped_idx]
    )
    return normalized


def _build_lattice(codes: np.ndarray, is_letter: np.ndarray) -> np.ndarray:
    """Return the arc list ID for each character, or 0 if the character is unambiguous."""
    is_word_char = codes > _MARK
    is_repeat = ~mark_run_starts(codes) & is_word_char
    has_letter_before = shift_array(
        is_letter | is_word_char & shift_array(is_letter, 1), 1
    )
    has_letter_after = shift_array(
        is_letter | is_word_char & shift_array(is_letter, -1), -1
    )
    is_isolated = is_word_char & ~has_letter_before & ~has_letter_after
    arc_list_ids = np.zeros(len(codes), np.uint8)
    arc_list_ids[
        (codes >= _MARK)
        & ~is_letter
        & shift_array(is_word_char, 1)
        & shift_array(is_word_char, -1)
    ] = _INSERTED
    arc_list_ids[
        ~is_word_char
        & (codes >= _SPACE)
        & shift_array(is_isolated, 1)
        & shift_array(is_isolated, -1)
    ] = _SPACED_OUT
    arc_list_ids[is_repeat] = _DOUBLED
    arc_list_ids[
        is_repeat & (shift_array(is_repeat, 1) | shift_array(is_repeat, -1))
    ] = _STRETCHED
    # A non-letter repeated three times at the end of a word, as in "wow!!!", is emphasis rather than leetspeak.
    is_emphasis = is_repeat & shift_array(is_repeat, 1) & ~shift_array(is_word_char, -1)
    is_emphasis = (
        is_emphasis | shift_array(is_emphasis, -1) | shift_array(is_emphasis, -2)
    ) & ~is_letter
    arc_list_ids[is_emphasis | shift_array(is_emphasis, 1)] = _NEEDED
    leet_idx = np.flatnonzero(is_word_char & ~is_letter & ~is_emphasis)
    arc_list_ids[leet_idx] += map_code_points(
        codes[leet_idx], ["", *LEETSPEAK].index, np.uint8
    ) * (1 + len(_DROP_COSTS))

    # Digits and punctuation far from any letter are not treated as leetspeak.
    is_near_letter = is_letter
    for distance in (1, 2, 4):
        is_near_letter = (
            is_near_letter
            | shift_array(is_near_letter, distance)
            | shift_array(is_near_letter, -distance)
        )
    return arc_list_ids * is_near_letter


def _find_ambiguous_spans(
    is_ambiguous: np.ndarray, is_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each ambiguous span's start, where paths diverge, and inclusive end, where they have all converged."""
    is_diverged = is_ambiguous
    for _ in range(_CONTEXT_LENGTH - 1):
        is_diverged = is_ambiguous | shift_array(is_diverged, 1) & is_letter
    boundaries = np.flatnonzero(is_diverged != shift_array(is_diverged, 1))
    starts, ends = boundaries[0::2], boundaries[1::2]
    section_counts = (ends - starts) // _SECTION_LENGTH + 1
    starts = (
        np.repeat(starts, section_counts)
        + concat_ranges(np.zeros_like(section_counts), section_counts) * _SECTION_LENGTH
    )
    return starts, np.minimum(
        np.repeat(ends, section_counts), starts + _SECTION_LENGTH - 1
    )


def _compute_context_states(
    symbols: np.ndarray, positions: np.ndarray | slice
) -> np.ndarray:
    """Return the language model state before each position: the previous three symbols, reset at word boundaries."""
    state = np.int32(0)
    for distance in range(_CONTEXT_LENGTH, 0, -1):
        symbol = shift_array(symbols, distance)[positions]
        state = (state * _ALPHABET_SIZE + symbol) * (symbol != 0)
    return state


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_STATES * _ALPHABET_SIZE, np.int64)
    for _, texts in iter_row_chunks(batches):
        symbols = map_code_points(
            to_code_points(texts)[0],
            lambda character: _char_to_symbol(chr(_encode_observed_char(character))),
            np.uint8,
        )
        np.add.at(
            counts,
            _compute_context_states(symbols, slice(None)) * _ALPHABET_SIZE + symbols,
            1,
        )
    ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})


def _compute_smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Compute each symbol's cost in each state with Witten-Bell interpolation. Repeated word boundaries cost zero."""
    counts = np.append(np.float32(0), counts[1:])
    probabilities = np.full(_ALPHABET_SIZE, 1 / _ALPHABET_SIZE, np.float32)
    for order in range(1, _CONTEXT_LENGTH + 2):
        ngram_counts = counts.reshape(-1, *[_ALPHABET_SIZE] * order).sum(axis=0)
        num_continuations = np.maximum(
            (ngram_counts > 0).sum(axis=-1, keepdims=True, dtype=np.float32), 1
        )
        probabilities = (ngram_counts + num_continuations * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + num_continuations
        )
    costs = (
        np.rint(-np.log(np.maximum(probabilities, 1e-12)) * _COST_UNITS_PER_NAT)
        .astype(np.int16)
        .ravel()
    )
    costs[0] = 0
    return costs

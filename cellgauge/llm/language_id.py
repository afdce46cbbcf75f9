"""Language identification with a string kernel.

Similarity between texts is measured by the character n-grams they share, of all lengths up to `MAX_NGRAM_LENGTH`.
This is the blended-spectrum presence kernel, normalized so that a text's self-similarity is 1. A one-vs-rest ridge
regression is fitted for each language in the span of a few landmark texts (the Nystrom method).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

from cellgauge.errors import CellgaugeError
from cellgauge.llm.arrays import (
    to_code_points,
    distinct,
    is_letter_or_accent,
    lengths_to_offsets,
    shift_array,
    map_code_points,
)
from cellgauge.llm.frames import map_texts, iter_row_chunks, to_utf8_bytes
from cellgauge.runtime import release_materialized, materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
ROWS_PER_LANGUAGE = 2000
NUM_LANDMARKS = 256
MAX_LANGUAGES = 256
# Low enough to accept one- or two-word texts and mixed-language texts; an unknown script scores about 0.
MIN_SCORE = 0.05

_NGRAM_HASH_BITS = 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Keep chunks small because each chunk's presence matrix is dense.
_CHUNK_LIMITS = {"max_bytes": 64 * 1024, "max_rows": 64}
_MIN_LANDMARKS_PER_LANGUAGE = 4


@dataclass
class NgramVocabulary:
    """The sorted n-grams that occur in the landmarks. Out-of-vocabulary n-grams do not add to kernel values."""

    grams: np.ndarray

    @cached_property
    def _numbers(self) -> np.ndarray:
        hash_to_index = np.full(1 << _NGRAM_HASH_BITS, len(self.grams), np.int32)
        hash_to_index[self.grams] = np.arange(len(self.grams))
        return hash_to_index

    def presence(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a binary text-by-n-gram matrix, the vocabulary index of each column, and each text's norm."""
        ngrams, offsets = _extract_ngram_sets(texts)
        vocab_indices = self._numbers[ngrams].astype(np.intp)
        ngram_counts = np.diff(offsets)
        is_used = np.zeros(len(self.grams) + 1, bool)
        is_used[vocab_indices] = is_used[-1] = True
        columns = np.flatnonzero(is_used)
        vocab_to_column = np.empty(len(is_used), np.intp)
        vocab_to_column[columns] = np.arange(len(columns))
        matrix = np.zeros((len(texts), len(columns)), np.float32)
        matrix.ravel()[
            np.repeat(np.arange(len(texts)) * len(columns), ngram_counts)
            + vocab_to_column[vocab_indices]
        ] = 1
        return matrix[:, :-1], columns[:-1], np.sqrt(ngram_counts)


@dataclass
class Landmarks:
    """The landmark texts, stored as a bit-packed n-gram-by-landmark matrix with their norms."""

    space: NgramVocabulary
    bits: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ngram_sets: Sequence[np.ndarray]) -> Landmarks:
        ngrams = distinct(np.concatenate(ngram_sets))
        bits = np.zeros((len(ngrams), (len(ngram_sets) + 7) // 8), np.uint8)
        for index, ngram_set in enumerate(ngram_sets):
            bits[np.searchsorted(ngrams, ngram_set), index // 8] |= 128 >> index % 8
        return cls(
            NgramVocabulary(ngrams),
            bits,
            np.sqrt([len(ngram_set) for ngram_set in ngram_sets]),
        )

    def kernel(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        matrix, columns, norms = self.space.presence(texts)
        return (
            matrix @ self._holders(columns) / np.outer(np.maximum(norms, 1), self.norms)
        )

    def features(self) -> Iterator[np.ndarray]:
        """Yield the landmarks' normalized feature vectors as columns, one block of n-grams at a time."""
        for start in range(0, len(self.bits), 4096):
            yield self._holders(slice(start, start + 4096)) / self.norms

    def _holders(self, vocab_indices: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(
            self.bits[vocab_indices], axis=1, count=len(self.norms)
        ).astype(np.float32)


@dataclass
class LanguageModel:
    """A linear language classifier over character n-grams.

    `weights` is the landmark features times their coefficients, so one matrix product scores a chunk of texts.
    """

    languages: list[str]
    space: NgramVocabulary
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Predict `(lang_pred, score)` for a whole text, or `("und", 0)` if it is null or has no letters.

        The score is the highest regression output, clipped to [0, 1]. Ties are broken alphabetically by language.
        """
        return map_texts(
            text,
            lambda chunks: map(self._predict, chunks),
            "lang_pred string, score double",
            **_CHUNK_LIMITS,
        )

    def _predict(self, texts: list[str]) -> pa.Array:
        matrix, columns, norms = self.space.presence(texts)
        scores = matrix @ self.weights[columns] / np.maximum(norms, 1)[:, None]
        labels = np.where(
            norms > 0, np.array(self.languages)[scores.argmax(axis=1)], UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [labels.tolist(), scores.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
        )


def fit_language_model(
    documents: DataFrame,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    landmarks: int = NUM_LANDMARKS,
    ridge: float = 0.1,
) -> LanguageModel:
    """Train a language classifier on `(text, lang)` documents.

    Samples about `rows_per_language` rows per language by a hash of the text, and divides the landmarks evenly
    among the languages. Rows with a null language or no letters are ignored, and duplicate rows count once. With no
    usable training data, the model predicts `und` for every text.
    """
    labelled = documents.select(
        col("lang").cast("string"), col("text").cast("string")
    ).filter("lang IS NOT NULL")
    counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise CellgaugeError(f"cannot learn more than {MAX_LANGUAGES} languages")
    sample_fractions = create_map(
        *(
            lit(value)
            for lang, count in counts
            for value in (lang, rows_per_language / count)
        )
    )
    sample_key = pmod(xxhash64("text"), lit(1 << 40)) / (1 << 40)
    sampled = labelled.filter(
        (sample_key < sample_fractions.cast("map<string, double>")[col("lang")])
        & _has_letter("text")
    )
    examples = materialize(
        sampled.distinct().select(
            "lang", to_utf8_bytes("text").alias("text"), sample_key.alias("draw")
        ),
        "languages",
    )
    try:
        landmarks_per_language = max(
            landmarks // max(len(counts), 1), _MIN_LANDMARKS_PER_LANGUAGE
        )
        languages, ngram_sets = _choose_landmarks(examples, landmarks_per_language)
        if not languages:
            return LanguageModel(
                [UNDETERMINED],
                NgramVocabulary(np.zeros(0, np.int32)),
                np.zeros((0, 1), np.float32),
            )
        return _solve_kernel_ridge(examples, Landmarks.of(ngram_sets), languages, ridge)
    finally:
        release_materialized(examples)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `(doc_id, lang_pred, score)` for every row, including duplicates and null ids, without a shuffle."""
    return documents.select("doc_id", model.predict("text").alias("found")).select(
        "doc_id", "found.*"
    )


def filter_known_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that score above `min_score` for some language, preserving all columns.

    An untrained model has no basis for rejecting a text, so it keeps every row that contains a letter.
    """
    is_untrained = not len(model.weights)
    return documents.filter(
        _has_letter("text")
        if is_untrained
        else model.predict("text")["score"] > min_score
    )


def _has_letter(column_name: str) -> Column:
    return col(column_name).cast("string").rlike(r"\p{L}")


def _choose_landmarks(
    examples: DataFrame, landmarks_per_language: int
) -> tuple[list[str], list[np.ndarray]]:
    """Return the sorted languages and the n-gram sets of the first `landmarks_per_language` examples of each."""

    def to_ngram_lists(texts: list[str]) -> pa.Array:
        ngrams, offsets = _extract_ngram_sets(texts)
        return pa.ListArray.from_arrays(offsets, ngrams.astype(np.int32))

    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    landmark_rows = examples.withColumn("place", row_number).filter(
        col("place") <= landmarks_per_language
    )
    ngrams_col = map_texts(
        "text",
        lambda chunks: map(to_ngram_lists, chunks),
        "array<int>",
        **_CHUNK_LIMITS,
    )
    table = landmark_rows.select("lang", "place", ngrams_col.alias("grams")).toArrow()
    table = table.sort_by([("lang", "ascending"), ("place", "ascending")])
    return sorted(set(table["lang"].to_pylist())), [
        ngrams.values.to_numpy() for ngrams in table["grams"]
    ]


def _solve_kernel_ridge(
    examples: DataFrame, landmarks: Landmarks, languages: list[str], ridge: float
) -> LanguageModel:
    """Sum the normal equations across partitions and solve them in a basis that whitens the landmark kernel."""
    num_landmarks = len(landmarks.norms)
    partial_sums = examples.mapInArrow(
        partial(_accumulate_normal_equations, landmarks, languages),
        "cell long, value double",
    )
    cell_sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    gram, rhs = np.hsplit(
        cell_sums["value"].to_numpy().reshape(num_landmarks, -1), [num_landmarks]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(block.T @ block for block in landmarks.features())
    )
    whitening = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
        eigenvalues[eigenvalues > 1e-8]
    )
    normal_matrix = whitening.T @ gram @ whitening + ridge * np.eye(whitening.shape[1])
    coefficients = whitening @ np.linalg.solve(normal_matrix, whitening.T @ rhs)
    weights = np.concatenate([block @ coefficients for block in landmarks.features()])
    # Quantize to multiples of a power of two so sums are exact and a score does not depend on other texts in its chunk.
    return LanguageModel(
        languages,
        landmarks.space,
        (np.rint(weights * 2**14) / 2**14).astype(np.float32),
    )


def _accumulate_normal_equations(
    landmarks: Landmarks, languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's contribution to [K'K | K'Y], for the kernel matrix K and the one-vs-rest targets Y."""
    total = np.zeros((len(landmarks.norms), len(landmarks.norms) + len(languages)))
    for rows, texts in iter_row_chunks(batches, **_CHUNK_LIMITS):
        kernel = landmarks.kernel(texts)
        targets = np.eye(len(languages))[
            [languages.index(lang) for lang in rows["lang"].to_pylist()]
        ]
        total += kernel.T @ np.hstack([kernel, targets])
    if total.any():
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})


def _extract_ngram_sets(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes as a flat array with offsets. All non-letters are treated as equal."""
    code_points, offsets = to_code_points(
        [text if any(map(str.isalpha, text)) else "" for text in texts]
    )
    letters = map_code_points(
        code_points,
        lambda char: ord(char.lower()[0]) if is_letter_or_accent(char) else 0,
    )
    # Padding prevents n-grams from spanning adjacent texts. An n-gram without a letter hashes to 0.
    padding = MAX_NGRAM_LENGTH - 2
    letters = np.insert(letters, np.repeat(offsets[1:], padding), 0)
    text_prefixes = np.arange(len(texts), dtype=np.uint32) << _NGRAM_HASH_BITS
    keys = np.empty((MAX_NGRAM_LENGTH, len(letters)), np.uint32)
    hashes = np.zeros_like(letters)
    for length in range(MAX_NGRAM_LENGTH):
        hashes = (
            shift_array(hashes ^ (hashes >> 15), 1) + letters * (2 * length + 1)
        ) * _HASH_MULTIPLIER
        np.right_shift(hashes, 32 - _NGRAM_HASH_BITS, out=keys[length])
    keys |= np.repeat(text_prefixes, np.diff(offsets) + padding)
    keys = distinct(keys.ravel())
    starts = np.searchsorted(keys, text_prefixes)
    ngrams = np.delete(keys, starts) & ((1 << _NGRAM_HASH_BITS) - 1)
    return ngrams.astype(np.intp), lengths_to_offsets(
        np.diff(starts, append=len(keys)) - 1
    )

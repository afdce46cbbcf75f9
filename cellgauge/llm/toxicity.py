"""Toxicity scoring for deobfuscated text.

The classifier learns a weighted lexicon of word stems from labelled documents. A text is scored on both its overall
stem density and its highest-scoring passage, so that abuse is not diluted in a long, otherwise clean document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    log,
    xxhash64,
)

from cellgauge.llm.arrays import (
    WordSpans,
    to_code_points,
    mix64,
    lengths_to_offsets,
    mark_run_starts,
)
from cellgauge.llm.deobfuscation import Deobfuscator
from cellgauge.llm.frames import CHUNK_ROWS, map_texts, iter_row_chunks, to_utf8_bytes
from cellgauge.runtime import release_materialized, materialize_with_aggregates

TOXICITY_THRESHOLD = 0.5
TRAINING_ROWS = 20_000
MAX_STEMS = 4096
PASSAGE_WORDS = 200

_STEM_LENGTHS = (3, 4, 5, 7)
# Bits reserved so that a stem hash and a text's index within its chunk can be packed into one key.
_TEXT_INDEX_BITS = np.uint64(CHUNK_ROWS.bit_length())
# Added to each text's word count, so that a single match does not inflate the density of a very short text.
_SMOOTHING_WORDS = 100
# Stem selection thresholds: toxic document frequency, toxic-to-clean density ratio, and log-likelihood ratio (nats).
_MIN_TEXTS = 3
_MIN_RATIO = 5.0
_MIN_EVIDENCE = 3.5
_FILTER_MASK = (1 << 18) - 1


@dataclass
class Lexicon:
    """Stem hashes, sorted in ascending order, and their weights."""

    stems: np.ndarray
    weights: np.ndarray

    @cached_property
    def _may_hold(self) -> np.ndarray:
        return np.bincount(self.stems & _FILTER_MASK, minlength=_FILTER_MASK + 1) > 0

    def find(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and lexicon index of every stem match."""
        word_idx, stem_hashes = _hash_stems(words)
        candidates = np.flatnonzero(self._may_hold[stem_hashes & _FILTER_MASK])
        stem_idx = np.searchsorted(self.stems[:-1], stem_hashes[candidates])
        is_match = self.stems[stem_idx] == stem_hashes[candidates]
        return word_idx[candidates[is_match]], stem_idx[is_match]

    def evidence(self, words: WordSpans) -> np.ndarray:
        """Return two log-scaled features per text: stem weight per 100 words, and the maximum passage weight."""
        word_idx, stem_idx = self.find(words)
        order = np.argsort(word_idx, kind="stable")
        word_idx = word_idx[order]
        match_weights = self.weights[stem_idx[order]]
        text_idx = words.owners()[word_idx]
        lengths = np.diff(words.offsets)
        prefix_sums = np.append(0, np.cumsum(match_weights))
        passage_end = np.searchsorted(
            word_idx, np.minimum(word_idx + PASSAGE_WORDS, words.offsets[text_idx + 1])
        )
        max_passage_weights = np.zeros(len(lengths))
        np.maximum.at(
            max_passage_weights, text_idx, prefix_sums[passage_end] - prefix_sums[:-1]
        )
        return np.log1p(
            np.column_stack(
                [
                    _smoothed_density(
                        np.bincount(text_idx, match_weights, len(lengths)), lengths
                    ),
                    max_passage_weights,
                ]
            )
        )


@dataclass
class ToxicityModel:
    deobfuscator: Deobfuscator
    lexicon: Lexicon
    slopes: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts get the minimum score."""

        def score_chunk(texts: list[str]) -> pa.Array:
            features = self.lexicon.evidence(
                WordSpans(*self.deobfuscator.restore(texts))
            )
            return pa.array(
                _sigmoid((features * self.slopes).sum(axis=1) + self.intercept)
            )

        return map_texts(text, lambda chunks: map(score_chunk, chunks), "double")


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """Fit a model on documents `(doc_id, text)` and labels `(doc_id, toxic)`, where `toxic` is 0 or 1.

    The character model is fitted on all documents. The classifier is fitted on at most `training_rows` labels,
    sampled by id hash, and keeps at most `MAX_STEMS` stems. Null labels and ids are ignored. Duplicate labels and
    texts are deduplicated, and count as toxic if any duplicate is. If either class has no examples, the model never
    predicts toxic.
    """
    deobfuscator = Deobfuscator.fit(documents)
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    shuffled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(expr("max(toxic) > 0 AS toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
    )
    labelled_docs = documents.select("doc_id", "text").join(
        broadcast(shuffled_labels.limit(training_rows)), "doc_id"
    )
    distinct_texts = labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples, class_counts = materialize_with_aggregates(
        distinct_texts.select(
            "toxic", to_utf8_bytes(deobfuscator.restored("text")).alias("text")
        ),
        "toxicity-examples",
        toxic=count_if("toxic"),
        clean=count_if(~col("toxic")),
    )
    try:
        if not (class_counts["toxic"] and class_counts["clean"]):
            return ToxicityModel(
                deobfuscator,
                Lexicon(np.zeros(0, np.int64), np.zeros(0)),
                np.zeros(2),
                -np.inf,
            )
        lexicon = _fit_stem_weights(
            examples,
            _select_discriminative_stems(
                examples,
                class_counts["toxic"] / (class_counts["toxic"] + class_counts["clean"]),
            ),
        )
        return ToxicityModel(deobfuscator, lexicon, *_calibrate(examples, lexicon))
    finally:
        release_materialized(examples)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `(doc_id, score, predicted)` for every row, including duplicates and null ids, without a shuffle."""
    scored = documents.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts to be toxic, preserving all columns."""
    return documents.filter(model.score("text") < TOXICITY_THRESHOLD)


def _select_discriminative_stems(examples: DataFrame, toxic_prior: float) -> np.ndarray:
    """Select the stems that are significantly denser in toxic texts, using a likelihood-ratio test."""
    partial_sums = examples.mapInArrow(
        _sum_stem_densities, "stem long, toxic double, clean double, texts long"
    )
    totals = partial_sums.groupBy("stem").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean", "texts"))
    )
    toxic, clean = col("toxic"), col("clean")
    log_likelihood_ratio = sum(
        coalesce(density * log(density / (toxic + clean) / prior), lit(0))
        for density, prior in ((toxic, toxic_prior), (clean, 1 - toxic_prior))
    )
    meets_min_ratio = toxic / toxic_prior >= _MIN_RATIO * clean / (1 - toxic_prior)
    candidates = totals.filter(
        (col("texts") >= _MIN_TEXTS)
        & meets_min_ratio
        & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    top_stems = candidates.orderBy(
        F.round(log_likelihood_ratio, 6).desc(), "stem"
    ).limit(MAX_STEMS)
    return np.sort(top_stems.toArrow()["stem"].to_numpy())


def _fit_stem_weights(examples: DataFrame, stems: np.ndarray) -> Lexicon:
    """Regress the label on stem densities, which down-weights stems that merely co-occur with predictive ones."""
    unweighted = Lexicon(stems, np.ones(len(stems)))
    densities = examples.mapInArrow(
        partial(_compute_lexicon_densities, unweighted),
        "toxic boolean, entry array<long>, value array<double>",
    )
    table = densities.toArrow()
    row_idx = np.repeat(
        np.arange(table.num_rows), pc.list_value_length(table["entry"]).to_numpy()
    )
    stem_idx, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("entry", "value")
    )
    weights, _ = _fit_logistic(
        row_idx, stem_idx, values, len(stems), table["toxic"].to_numpy(), penalty=1.0
    )
    # Quantize to multiples of a power of two so sums are exact and a score does not depend on other texts in its chunk.
    return Lexicon(stems, np.rint(weights * 4096) / 4096)


def _calibrate(examples: DataFrame, lexicon: Lexicon) -> tuple[np.ndarray, float]:
    def extract_features(texts: list[str]) -> pa.Array:
        return pa.array(lexicon.evidence(_split_restored_words(texts)).tolist())

    features = map_texts(
        "text", lambda chunks: map(extract_features, chunks), "array<double>"
    )
    table = examples.select("toxic", features.alias("evidence")).toArrow()
    values = pc.list_flatten(table["evidence"]).to_numpy()
    return _fit_logistic(
        *np.divmod(np.arange(len(values)), 2),
        values,
        2,
        table["toxic"].to_numpy(),
        penalty=0.1,
    )


def _fit_logistic(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    values: np.ndarray,
    num_features: int,
    labels: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit a non-negative ridge logistic regression on a sparse (COO) matrix using accelerated gradient descent."""
    num_rows = len(labels)
    row_idx = np.append(row_idx, np.arange(num_rows))
    col_idx = np.append(col_idx, np.full(num_rows, num_features))
    values = np.append(values, np.ones(num_rows))
    penalties = np.append(np.full(num_features, penalty), 0)
    lower_bounds = np.append(np.zeros(num_features), -np.inf)
    curvature = (
        np.bincount(col_idx, values * np.bincount(row_idx, values)[row_idx]) / 4
        + penalties
    )
    weights = lookahead = np.zeros(num_features + 1)
    for step in range(600):
        error = _sigmoid(np.bincount(row_idx, values * lookahead[col_idx])) - labels
        gradient = np.bincount(col_idx, values * error[row_idx]) + penalties * lookahead
        prev_weights = weights
        weights = np.maximum(lookahead - gradient / curvature, lower_bounds)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights[:-1], float(weights[-1])


def _sum_stem_densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each stem's density over the toxic and clean texts of each chunk, capping each text's contribution at 1."""
    for chunk, texts in iter_row_chunks(batches, max_bytes=1 << 20):
        words = _split_restored_words(texts)
        word_idx, stem_hashes = _hash_stems(words)
        keys, counts = np.unique(
            stem_hashes << int(_TEXT_INDEX_BITS) | words.owners()[word_idx],
            return_counts=True,
        )
        stem_hashes, text_idx = np.divmod(keys, 1 << int(_TEXT_INDEX_BITS))
        density = np.minimum(
            _smoothed_density(counts, np.diff(words.offsets)[text_idx]), 1
        )
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[text_idx]
        run_starts = np.flatnonzero(mark_run_starts(stem_hashes))
        columns = {
            "toxic": density * is_toxic,
            "clean": density * ~is_toxic,
            "texts": is_toxic.astype(np.int64),
        }
        yield pa.record_batch(
            {
                "stem": stem_hashes[run_starts],
                **{
                    name: np.add.reduceat(columns[name], run_starts) for name in columns
                },
            }
        )


def _compute_lexicon_densities(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_row_chunks(batches):
        words = _split_restored_words(texts)
        word_idx, stem_idx = lexicon.find(words)
        keys, counts = np.unique(
            words.owners()[word_idx] * MAX_STEMS + stem_idx, return_counts=True
        )
        text_idx, stem_idx = np.divmod(keys, MAX_STEMS)
        offsets = lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
        columns = {
            "entry": stem_idx,
            "value": _smoothed_density(counts, np.diff(words.offsets)[text_idx]),
        }
        yield pa.record_batch(
            {
                "toxic": chunk["toxic"],
                **{
                    name: pa.ListArray.from_arrays(offsets, columns[name])
                    for name in columns
                },
            }
        )


def _split_restored_words(texts: list[str]) -> WordSpans:
    code_points, offsets = to_code_points(texts)
    return WordSpans(code_points * (code_points > ord(" ")), offsets)


def _hash_stems(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Hash each full word and its prefixes, returning the word indices and stem hashes."""
    full_words = np.arange(len(words)), mix64(words.hashes())
    word_idx, hashes = map(
        np.concatenate, zip(full_words, *map(words.beginnings, _STEM_LENGTHS))
    )
    return word_idx, (hashes >> (_TEXT_INDEX_BITS + np.uint64(1))).view(np.int64)


def _smoothed_density(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return 100 * counts / (lengths + _SMOOTHING_WORDS)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

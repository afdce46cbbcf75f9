"""Tests for language identification, using three synthetic languages and held-out documents."""

import numpy as np
import pandas as pd
import pytest

from cellgauge.llm import language_id, queries
from cellgauge.llm.language_id import (
    Landmarks,
    fit_language_model,
    identify_languages,
    filter_known_languages,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

SYLLABLES = {
    "aa": "ba ko ri tu me sa lon dar fi we",
    "bb": "sch ung ei ü ver tz lich en",
    "cc": "да по ни сто ли ра",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(5 + seed, seed, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(100)
    ]
    invalid_rows = [
        (0, None, "null"),
        (0, "123", "digits"),
        (0, generate_text(50, 0), None),
    ]
    return fit_language_model(
        make_documents_df(spark, rows + rows[:20] + invalid_rows),
        rows_per_language=60,
        landmarks=48,
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["the cat sat", "The hat, that's that", "других слов", "a"]

    def extract_ngrams(text):
        padded = (
            "   "
            + "".join(char if char.isalpha() else " " for char in text.lower())
            + "   "
        )
        windows = (
            padded[start : start + size]
            for size in range(1, 5)
            for start in range(len(padded) - size + 1)
        )
        return {window for window in windows if window.strip()}

    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [
            len(left & right) / (len(left) * len(right)) ** 0.5
            for right in ngram_sets[:3]
        ]
        for left in ngram_sets
    ]
    ngrams, offsets = language_id._extract_ngram_sets(texts[:3])
    assert Landmarks.of(np.split(ngrams, offsets[1:-1])).kernel(texts) == pytest.approx(
        np.array(expected)
    )


def test_classifies_unseen_texts_of_any_length(spark, model):
    rows = [
        (num_words, generate_text(num_words, 999, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for num_words in (2, 40, 20_000)
    ]
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert model.languages == list(SYLLABLES) and [
        row.lang_pred for row in predictions
    ] == [lang for *_, lang in rows]


def test_prediction_uses_full_text(spark, model):
    prefixed_text = f"{'bako ' * 20_000}{generate_text(500, 1, SYLLABLES['bb'])}"
    assert (
        identify_languages(make_documents_df(spark, [(1, prefixed_text)]), model)
        .first()
        .lang_pred
        == "bb"
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    predictions = identify_languages(
        make_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert [row.doc_id for row in predictions] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert [row[1:] for row in predictions[:4]] == [("und", 0)] * 4
    assert all(
        row.lang_pred in SYLLABLES and 0 <= row.score <= 1 for row in predictions[4:]
    )
    assert identify_languages(make_documents_df(spark, []), model).count() == 0


def test_filter_keeps_only_known_languages(spark, model):
    mixed_text = f"{generate_text(50, 1)} {generate_text(50, 1, SYLLABLES['cc'])}"
    rows = [
        (1, None),
        (2, "42"),
        (3, "文字 だけ の 文章"),
        (4, "bako"),
        (5, mixed_text),
    ]
    assert [
        row.doc_id
        for row in filter_known_languages(
            make_documents_df(spark, rows), model
        ).collect()
    ] == [4, 5]


@pytest.mark.parametrize("rows", [[], [(1, "no language", None), (2, "1", "aa")]])
def test_predicts_undetermined_without_usable_training_data(spark, rows):
    model = fit_language_model(make_documents_df(spark, rows))
    edge_case_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assert {row[1:] for row in identify_languages(edge_case_df, model).collect()} == {
        ("und", 0)
    }
    assert (
        filter_known_languages(edge_case_df, model).count() == len(EDGE_CASE_ROWS) - 4
    )


def test_held_out_accuracy(spark, sample):
    predictions = (
        queries.document_languages(spark, sample)
        .toPandas()
        .merge(pd.read_parquet(f"{sample}/documents.parquet"))
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.99
    assert (
        predictions.held_out.mean() == pytest.approx(0.25, abs=0.05)
        and predictions.score.min() > language_id.MIN_SCORE
    )

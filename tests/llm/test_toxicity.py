"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import random
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellgauge.llm import deobfuscation, queries
from cellgauge.llm.arrays import map_code_points
from cellgauge.llm.toxicity import (
    drop_toxic_documents,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, make_df, generate_text

INSULTS = ["idiot", "stupid", "moron", "loser", "fool"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "ID*OT": "idiot",
    "stuuuuupid": "stupid",
    "$tup!d": "stupid",
    "s t u p i d": "stupid",
    "m.o.r.o.n": "moron",
    "m 0 r 0 n!!!": "moron",
    "lo-ser": "loser",
    "lo​ser": "loser",
    "fooooool": "fool",
    "ｆ００ｌ": "fool",
    "bako, 2024 + 15 = ritu!": "bako ritu",
}


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(1), []
    for i in range(600):
        words = generate_text(rng.randint(20, 300), i).split()
        for _ in range(2 + len(words) // 60 if i % 5 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((100 + i, " ".join(words)))
    labels = [(100 + i, int(i % 5 == 0)) for i in range(600)]
    edge_case_labels = [(1, 0), (2, None), (None, 1), (100, 1), (9, 0), (5000, 1)]
    return fit_toxicity_model(
        make_documents_df(spark, rows + EDGE_CASE_ROWS),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_restores_obfuscated_words(spark, model):
    docs_df = make_documents_df(spark, enumerate([*OBFUSCATIONS, None]))
    assert dict(
        docs_df.select("text", model.deobfuscator.restored("text")).collect()
    ) == OBFUSCATIONS | {None: ""}


@settings(max_examples=150, deadline=None)
@given(st.text("idots 10$.*", max_size=8))
def test_viterbi_finds_minimum_cost_path(model, text):
    code_points = deobfuscation._normalize_texts([text])
    symbols = map_code_points(code_points, deobfuscation._char_to_symbol, np.uint8)
    decoder = model.deobfuscator
    node_types = deobfuscation._build_lattice(code_points, symbols != 0)
    arc_ranges = [
        range(decoder._first_arcs[node_type], decoder._first_arcs[node_type + 1])
        for node_type in node_types
    ]
    channel_costs = [
        {decoder._arc_codes[arc]: decoder._arc_costs[arc] for arc in arcs}
        for arcs in arc_ranges
    ]

    def compute_path_cost(path):
        total = state = 0
        for arc_code, input_symbol, arc_costs in zip(
            path, symbols.tolist(), channel_costs
        ):
            total += arc_costs[arc_code]
            if arc_code != deobfuscation._NOTHING:
                symbol = (
                    input_symbol
                    if arc_code == deobfuscation._ITSELF
                    else deobfuscation._char_to_symbol(chr(arc_code))
                )
                total += int(decoder._costs[state * 40 + symbol])
                state = (state * 40 + symbol) % 40**3 if symbol else 0
        return total

    best_path = np.full(len(code_points), deobfuscation._ITSELF)
    for positions, arc_codes in decoder._best_paths(node_types, symbols):
        best_path[positions] = arc_codes
    assert compute_path_cost(best_path) == min(
        map(compute_path_cost, product(*channel_costs))
    )


def test_detects_toxicity_in_obfuscated_and_long_texts(spark, model):
    obfuscated_texts = [
        f"{generate_text(30, 1)} {text}, {generate_text(9, 2)} {text} bako {text}"
        for text in list(OBFUSCATIONS)[:-1]
    ]
    long_toxic_text = f"{generate_text(20_000, 3)} {' bako '.join(INSULTS * 3)}"
    clean_texts = [
        generate_text(num_words, num_words) for num_words in (1, 10, 100, 20_000)
    ]
    filtered_df = drop_toxic_documents(
        make_documents_df(
            spark, enumerate([*obfuscated_texts, long_toxic_text, *clean_texts])
        ),
        model,
    )
    assert sorted(row.text for row in filtered_df.collect()) == sorted(clean_texts)


def test_scores_every_edge_case_row(spark, model):
    rows = [*EDGE_CASE_ROWS, (20, "a " * 50_000)]
    scored = score_toxicity(make_documents_df(spark, rows), model).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert all(
        scored[0].score <= row.score < 0.5 and row.predicted == 0 for row in scored
    )
    assert score_toxicity(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "rows, known",
    [([], []), (EDGE_CASE_ROWS, [(5, 0)]), (EDGE_CASE_ROWS, [(4, 0), (5, 0), (6, 1)])],
)
def test_keeps_all_documents_with_insufficient_labels(spark, rows, known):
    model = fit_toxicity_model(
        make_documents_df(spark, rows), make_labels_df(spark, known)
    )
    assert drop_toxic_documents(
        make_documents_df(spark, EDGE_CASE_ROWS), model
    ).count() == len(EDGE_CASE_ROWS)


def test_held_out_precision_and_recall(spark, large_sample):
    scored = queries.toxicity_scores(spark, large_sample).toPandas()
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{large_sample}/labels.parquet")
    )
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert len(scored) == len(
        pd.read_parquet(f"{large_sample}/documents.parquet", columns=["doc_id"])
    )
    assert (
        true_positives >= 0.95 * held_out.predicted.sum()
        and true_positives >= 0.9 * held_out.toxic.sum()
    )

"""Tests that each pipeline stage drops exactly the bad documents seeded for it. All documents are synthetic."""

import pandas as pd
import pytest

import corpus_pipeline
from cellgauge.llm.piece_coding import decode_pieces
from cellgauge.llm.piece_model import PieceModel
from cellgauge.runtime import materialize
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

CLEAN_DOCS = {
    doc_id: generate_text(60 + doc_id % 100, doc_id) for doc_id in range(100, 300)
}
TOXIC_DOCS = {
    doc_id: f"{generate_text(40, doc_id)} idiot {generate_text(9, doc_id + 1000)} stupid moron"
    for doc_id in range(300, 340)
}
BENCHMARK_ITEM = generate_text(30, 5000)
BAD_DOCS_BY_STAGE = {
    "toxicity": TOXIC_DOCS
    | {400: f"{generate_text(40, 400)} 1d10t bako stuuupid ritu m o r o n"},
    "language_id": {401: None, 402: "12345 67890", 403: "ένα κείμενο σε άλλη γλώσσα"},
    "near_duplicates": {404: CLEAN_DOCS[100], 405: f"{CLEAN_DOCS[101].upper()} bako"},
    "decontamination": {
        406: f"{generate_text(100, 406)} {BENCHMARK_ITEM} {generate_text(20, 407)}"
    },
    "sentencepiece": {},
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | {
        doc_id: text
        for bad_docs in BAD_DOCS_BY_STAGE.values()
        for doc_id, text in bad_docs.items()
    }
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text, "lang": "aa" if doc_id < 400 else None}
            for doc_id, text in texts.items()
        ],
        "labels": [
            {"doc_id": doc_id, "toxic": int(doc_id in TOXIC_DOCS)}
            for doc_id in CLEAN_DOCS | TOXIC_DOCS
        ],
        "benchmark": [{"item_id": 1, "text": BENCHMARK_ITEM}],
    }
    for name, rows in tables.items():
        pd.DataFrame(rows).to_parquet(corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_and_output_round_trips(
    spark, folder, monkeypatch
):
    remaining_ids = set(CLEAN_DOCS).union(*BAD_DOCS_BY_STAGE.values())

    def materialize_and_verify(df, stage):
        materialized_df = materialize(df, stage)
        remaining_ids.difference_update(BAD_DOCS_BY_STAGE[stage])
        assert sorted(row.doc_id for row in materialized_df.collect()) == sorted(
            remaining_ids
        )
        assert stage == "sentencepiece" or materialized_df.columns == [
            "doc_id",
            "text",
            "lang",
        ]
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_verify)
    assert [name for name, _ in corpus_pipeline.STAGES] == list(BAD_DOCS_BY_STAGE)
    assert_same_rows(
        decode_pieces(corpus_pipeline.run(spark, folder), PieceModel.load()),
        CLEAN_DOCS.items(),
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("toxicity", 0),
        ("language_id", 4),
        ("near_duplicates", 1),
        ("decontamination", 0),
        ("sentencepiece", 0),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, dropped):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [row for row in EDGE_CASE_ROWS if row[0] not in (5, 6, 8)]
    result_df = stage(spark, make_documents_df(spark, rows), folder)
    assert len(result_df.collect()) == len(rows) - dropped
    assert (
        name == "sentencepiece"
        or result_df.columns == make_documents_df(spark, []).columns
    )
    assert stage(spark, make_documents_df(spark, []), folder).collect() == []

"""Tests for encoding, decoding and token counting, checked against the SentencePiece library."""

import random
import struct
from itertools import chain, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellgauge import CellgaugeError
from cellgauge.llm import queries
from cellgauge.llm.piece_coding import decode_pieces, encode_pieces, stream_token_ids
from cellgauge.llm.piece_model import Lattice, PieceModel
from cellgauge.llm.token_counts import Trie, count_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, make_df, generate_text

TEXT_STRATEGY = st.text(max_size=30) | st.text("ab  \nthe▁é🙂", max_size=120)


def make_synthetic_model(kind=1):
    """Return a serialized model with a small alphabet, random scores, no byte pieces and one cross-word piece."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    rng = random.Random(1)
    words = [
        "".join(letters)
        for length in (2, 3)
        for letters in product("abthe", repeat=length)
        if rng.random() < 0.4
    ]
    vocab = [*"▁abthe", *words, *(f"▁{word}" for word in words[::2]), "a▁b"]
    pieces = [
        encode_field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", -rng.randint(128, 512) / 64)
        for text in vocab
    ]
    unk_piece = encode_field(1, b"<unk>") + b"\x18\x02"
    return b"".join(
        encode_field(1, piece) for piece in [unk_piece, *pieces]
    ) + encode_field(2, bytes([0x18, kind]))


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def lattice(request):
    return Lattice(
        PieceModel.load()
        if request.param == "bpe"
        else PieceModel(make_synthetic_model())
    )


@settings(max_examples=400, deadline=None)
@given(TEXT_STRATEGY)
def test_streamed_ids_match_sentencepiece(lattice, text):
    processor = lattice.model._processor
    assert list(
        chain(*stream_token_ids(lattice, processor.normalize(text)))
    ) == processor.encode(text)


def test_streaming_emits_ids_incrementally(lattice):
    text = generate_text(3000, 1, "a b t h e ab the").replace(" ", "")
    chars_read = [0]
    buffer_sizes = []

    def iter_chars():
        for char in text:
            chars_read[0] += 1
            yield char

    chars_emitted = 0
    for ids in stream_token_ids(lattice, iter_chars()):
        buffer_sizes.append(chars_read[0] - chars_emitted)
        chars_emitted += sum(len(lattice.model.texts[piece_id]) for piece_id in ids)
    assert chars_emitted == len(text) and max(buffer_sizes) < 100


@settings(max_examples=100, deadline=None)
@given(st.sets(st.text("ab▁the🙂", min_size=1, max_size=12)))
def test_trie_scores_each_prefix_once(lattice, words):
    trie = Trie(sorted(words))
    assert len(trie.characters) == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )
    assert list(trie.token_counts(lattice)) == [
        sum(map(len, stream_token_ids(lattice, word))) for word in sorted(words)
    ]


def test_encodes_decodes_and_counts_edge_case_rows(spark, lattice):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "  a b  the "),
        (21, "a▁b"),
        (22, "<s> </s> <0x41>"),
        (23, " " * 1000),
    ]
    model = lattice.model
    docs_df = make_documents_df(spark, rows)
    processor = model._processor
    expected = [
        (doc_id, processor.encode(text or ""), text or "") for doc_id, text in rows
    ]
    encoded_df = encode_pieces(docs_df, model)
    assert encoded_df.collect() == [
        (doc_id, ids, len(ids), processor.decode(ids) == text)
        for doc_id, ids, text in expected
    ]
    assert decode_pieces(encoded_df, model).collect() == [
        (doc_id, processor.decode(ids)) for doc_id, ids, _ in expected
    ]
    assert [row[::2] for row in count_tokens(docs_df, model).collect()] == [
        (row[0], len(row[1])) for row in expected
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_text(spark, rows):
    model = PieceModel(make_synthetic_model())
    docs_df = make_documents_df(spark, rows)
    assert decode_pieces(encode_pieces(docs_df, model), model).collect() == [
        (doc_id, "") for doc_id, _ in rows
    ]
    assert count_tokens(docs_df, model).collect() == [
        (doc_id, 0, 0) for doc_id, _ in rows
    ]


def test_decodes_special_and_invalid_ids(spark):
    model = PieceModel.load()
    word_id = model.ids["▁the"]
    bos_id = 1
    eos_id = 2
    lead_byte_id = model.byte_ids[0xE2]
    id_lists = [
        None,
        [bos_id, word_id, word_id, eos_id],
        [word_id, None, -5, 2**40],
        [lead_byte_id],
    ]
    decoded_df = decode_pieces(
        make_df(
            spark, enumerate(id_lists), doc_id=pa.int64(), ids=pa.list_(pa.int64())
        ),
        model,
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "the the",
        "the" + " ⁇ " * 3,
        "�",
    ]


def test_rejects_unsupported_model_type():
    with pytest.raises(CellgaugeError, match="unigram and BPE"):
        PieceModel(make_synthetic_model(kind=4))


def test_sample_documents_match_sentencepiece(spark, sample):
    table = pq.read_table(f"{sample}/documents.parquet")
    expected_ids = dict(
        zip(
            table["doc_id"].to_pylist(),
            PieceModel.load()._processor.encode(table["text"].to_pylist()),
        )
    )
    assert {
        row.doc_id: row.ids
        for row in queries.piece_encodings(spark, sample).collect()
        if row.lossless
    } == expected_ids
    assert dict(row[::2] for row in queries.token_counts(spark, sample).collect()) == {
        doc_id: len(expected_ids[doc_id]) for doc_id in expected_ids
    }

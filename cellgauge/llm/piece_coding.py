"""SentencePiece encoding (streaming Viterbi) and decoding."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import partial
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellgauge.llm.arrays import lengths_to_offsets
from cellgauge.llm.frames import iter_values, iter_row_chunks, to_utf8_bytes
from cellgauge.llm.piece_model import (
    NO_PIECE,
    PIECE_CHUNK_LIMITS,
    SPACE_MARKER,
    Lattice,
    PieceModel,
    extend,
)

_OUTPUT_BATCH_ROWS = 64


def encode_pieces(documents_df: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each row into `(doc_id, ids, n_tokens, lossless)`, with the same ids as the SentencePiece library.

    `lossless` indicates whether the ids decode back to the original text. It is false if the model normalizes the
    text or cannot represent it, or if the text contains a literal U+2581. Null and empty texts produce no token ids.
    Duplicate rows and null document ids are preserved. No shuffle is needed: each task encodes the distinct
    pre-tokens of a chunk once.
    """
    texts_df = documents_df.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    return texts_df.mapInArrow(
        partial(_encode_batches, model),
        "doc_id long, ids array<int>, n_tokens long, lossless boolean",
    )


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each `(doc_id, ids)` row into `(doc_id, text)`.

    A null list decodes to an empty string, and control ids are skipped. Null or out-of-range ids decode as the
    unknown piece, and byte pieces that are not valid UTF-8 decode as U+FFFD.
    """
    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<long>")
    )
    return ids_df.mapInArrow(
        partial(_decode_batches, model), "doc_id long, text string"
    )


def stream_token_ids(
    lattice: Lattice, characters: Iterable[str]
) -> Iterator[list[int]]:
    """Encode normalized text incrementally, yielding token ids once no later character can change them.

    A later piece can only start within the automaton's `reach`, so the paths to those boundaries are the survivor
    paths. Once their backpointers converge at a boundary, everything before it is emitted and dropped from the buffer.
    """
    piece_ids = [NO_PIECE]
    scores = [0.0]
    backpointers = [0]
    state = lattice.start
    flush_threshold = lattice.longest
    single_path = lattice.model.merges
    for character in characters:
        state = state[character]
        backpointers.append(extend(state.endings, piece_ids, scores, single_path))
        if len(backpointers) > flush_threshold:
            convergence_point = _find_convergence_point(backpointers, state.reach)
            yield _backtrack_ids(
                lattice.model, piece_ids, backpointers, convergence_point
            )
            del (
                piece_ids[:convergence_point],
                scores[:convergence_point],
                backpointers[:convergence_point],
            )
            # Paths through periodic text can be slow to converge. Back off exponentially to keep the runtime linear.
            flush_threshold = max(lattice.longest, 2 * len(backpointers))
    yield _backtrack_ids(lattice.model, piece_ids, backpointers, len(backpointers) - 1)


def _find_convergence_point(backpointers: list[int], max_lookback: int) -> int:
    survivors = set(range(len(backpointers) - 1 - max_lookback, len(backpointers)))
    while len(survivors) > 1:
        latest = max(survivors)
        survivors.remove(latest)
        survivors.add(latest + backpointers[latest])
    return survivors.pop()


def _backtrack_ids(
    model: PieceModel, piece_ids: list[int], backpointers: list[int], boundary: int
) -> list[int]:
    """Return the token ids on the path that ends at `boundary`."""
    ids = []
    while boundary:
        piece_id = piece_ids[boundary]
        boundary = boundary + backpointers[boundary]
        if piece_id >= 0:
            ids.append(piece_id)
        else:
            ids.extend(reversed(model.fallback(piece_ids[boundary], piece_id)))
    ids.reverse()
    return ids


class _Decoder:
    """Vectorized token id decoder. Strips the leading space that encoding adds to the first piece of each text."""

    def __init__(self, model: PieceModel):
        first_piece_surfaces = [
            (
                surface[1:]
                if model.adds_space and text.startswith(SPACE_MARKER)
                else surface
            )
            for text, surface in zip(model.texts, model.surfaces)
        ]
        self._surfaces = pa.array(
            [*model.surfaces, *first_piece_surfaces], pa.large_binary()
        )
        self._visible = np.array(list(map(bool, model.surfaces)))
        self._unknown = model.unknown

    def __call__(self, lists: pa.ListArray) -> list[str]:
        offsets = lengths_to_offsets(
            pc.list_value_length(lists).fill_null(0).to_numpy()
        )
        ids = lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._visible)), ids, self._unknown)
        visible_positions = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[first_visible[first_visible < offsets[1:]]] += len(self._visible)
        parts = pa.LargeListArray.from_arrays(offsets, self._surfaces.take(ids))
        joined = pc.binary_join(parts, pa.scalar(b"", pa.large_binary()))
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def _encode_batches(
    model: PieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(Lattice(model)) as lattice:
        encode = partial(_encode_chunk, lattice, _Decoder(model))
        yield from chain.from_iterable(
            starmap(encode, iter_row_chunks(batches, **PIECE_CHUNK_LIMITS))
        )


def _encode_chunk(
    lattice: Lattice, decode: _Decoder, rows: pa.RecordBatch, texts: list[str]
) -> Iterator[pa.RecordBatch]:
    words, word_indices, offsets = lattice.model.pre_tokens(texts)
    word_encodings = _encode_words(lattice, iter_values(words))
    for start in range(0, len(texts), _OUTPUT_BATCH_ROWS):
        end = min(start + _OUTPUT_BATCH_ROWS, len(texts))
        batch_encodings = word_encodings.take(
            word_indices[offsets[start] : offsets[end]]
        )
        token_offsets = batch_encodings.offsets.to_numpy()[
            offsets[start : end + 1] - offsets[start]
        ]
        ids = pa.ListArray.from_arrays(token_offsets, batch_encodings.values)
        lossless = list(map(str.__eq__, decode(ids), texts[start:end]))
        columns = [
            rows["doc_id"][start:end],
            ids,
            np.diff(token_offsets).astype(np.int64),
            lossless,
        ]
        yield pa.record_batch(columns, ["doc_id", "ids", "n_tokens", "lossless"])
    lattice.trim()


def _encode_words(lattice: Lattice, words: Iterable[str]) -> pa.ListArray:
    ids, offsets = array("i"), array("i", [0])
    for word in words:
        for committed_ids in stream_token_ids(lattice, word):
            ids.fromlist(committed_ids)
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


def _decode_batches(
    model: PieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    decode = _Decoder(model)
    for batch in batches:
        for start in range(0, batch.num_rows, _OUTPUT_BATCH_ROWS):
            rows = batch.slice(start, _OUTPUT_BATCH_ROWS)
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "text": decode(rows["ids"])}
            )

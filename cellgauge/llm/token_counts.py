"""Count tokens without materializing them, using dynamic programming over a trie of pre-tokens.

The best path to a boundary depends only on the preceding characters, so pre-tokens with a common prefix share their
forward scores. Each trie node is scored once and records the number of tokens on its best path.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import partial
from itertools import starmap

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
    Lattice,
    PieceModel,
    extend,
)


def count_tokens(documents_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return `(doc_id, n_pre_tokens, n_tokens)` for every row, where `n_tokens` is the length of the encoded text.

    Null and empty texts have a count of 0. Duplicate rows and null document ids are preserved. Each task builds one
    trie per chunk of text, which bounds memory usage and avoids a shuffle.
    """
    texts_df = documents_df.select(
        col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    return texts_df.mapInArrow(
        partial(_count_batches, model), "doc_id long, n_pre_tokens long, n_tokens long"
    )


class Trie:
    """A trie flattened in depth-first order, storing each node's character and depth and each word's terminal node."""

    def __init__(self, sorted_words: Iterable[str]):
        self.depths = array("i")
        self.terminals = array("i")
        suffixes, previous_word = [], ""
        for word in sorted_words:
            prefix_length = 0
            for previous_char, current_char in zip(previous_word, word):
                if previous_char != current_char:
                    break
                prefix_length += 1
            suffixes.append(word[prefix_length:])
            self.depths.extend(range(prefix_length + 1, len(word) + 1))
            self.terminals.append(len(self.depths) - 1)
            previous_word = word
        self.characters = "".join(suffixes)

    def token_counts(self, lattice: Lattice) -> np.ndarray:
        """Return each word's token count. Viterbi state is kept only for the path from the root to the current node."""
        states = [lattice.start]
        piece_ids = [NO_PIECE]
        scores = [0.0]
        path_counts = [0]
        node_counts, model = array("i"), lattice.model
        for character, depth in zip(self.characters, self.depths):
            if depth < len(states):
                del (
                    states[depth:],
                    piece_ids[depth:],
                    scores[depth:],
                    path_counts[depth:],
                )
            state = states[-1][character]
            backpointer = extend(state.endings, piece_ids, scores, model.merges)
            count = path_counts[backpointer] + (
                1
                if piece_ids[-1] >= 0
                else len(model.fallback(piece_ids[backpointer - 1], piece_ids[-1]))
            )
            states.append(state)
            path_counts.append(count)
            node_counts.append(count)
        return np.asarray(node_counts)[np.asarray(self.terminals)]


def _count_batches(
    model: PieceModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(Lattice(model)) as lattice:
        yield from starmap(
            partial(_count_chunk, lattice),
            iter_row_chunks(batches, **PIECE_CHUNK_LIMITS),
        )


def _count_chunk(
    lattice: Lattice, rows: pa.RecordBatch, texts: list[str]
) -> pa.RecordBatch:
    words, word_indices, offsets = lattice.model.pre_tokens(texts)
    order = pc.sort_indices(words).to_numpy()
    tokens_per_word = np.zeros(len(order), np.int32)
    tokens_per_word[order] = Trie(iter_values(words.take(order))).token_counts(lattice)
    lattice.trim()
    tokens_per_text = np.diff(
        lengths_to_offsets(tokens_per_word[word_indices])[offsets]
    )
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "n_pre_tokens": np.diff(offsets),
            "n_tokens": tokens_per_text,
        }
    )

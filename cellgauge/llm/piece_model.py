"""SentencePiece vocabulary lattice and the Viterbi step shared by encoding and token counting.

In a unigram model any piece may follow any other, and the best path has the highest total score. A BPE model's
scores are merge ranks, so summing them would produce different ids than the model was trained with. Its lattice
therefore allows one piece to follow another only if running BPE on their concatenation returns the same two pieces.
Exactly one path then reaches each boundary, and it is the BPE encoding (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023).
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Hashable, Iterator, Sequence
from functools import cached_property
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from cellgauge.errors import CellgaugeError
from cellgauge.llm.arrays import lengths_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
# Use large chunks, because the cost scales with the number of distinct pre-tokens per chunk.
PIECE_CHUNK_LIMITS = {"max_bytes": 9 << 20, "max_rows": 1 << 16}
# Start-of-sequence sentinel. Lower values encode an out-of-vocabulary character as `-2 - code_point`.
NO_PIECE = -1

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _PIECE_TYPE, _MODEL_TYPE = 1, 2, 3, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _UNUSED, _BYTE = 1, 4, 5, 6
_UNKNOWN_PENALTY = 10.0
_TEXT_BATCH_SIZE = 256


class PieceModel:
    """A trained unigram or BPE model. It is serialized with the tasks, so executors need no access to its file."""

    def __init__(self, model_proto: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        fields = list(_iter_protobuf_fields(model_proto))
        model_type = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b""))).get(
            _MODEL_TYPE, _UNIGRAM
        )
        piece_types = [
            dict(_iter_protobuf_fields(piece)).get(_PIECE_TYPE, _NORMAL)
            for field_number, piece in fields
            if field_number == _PIECES
        ]
        if model_type not in (_UNIGRAM, _BPE) or {_USER_DEFINED, _UNUSED} & set(
            piece_types
        ):
            raise CellgaugeError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )
        self.merges = model_type == _BPE
        self.texts = processor.id_to_piece(list(range(len(piece_types))))
        self.scores = processor.get_score(list(range(len(piece_types))))
        self.ids = {
            text: piece_id
            for piece_id, text in enumerate(self.texts)
            if piece_types[piece_id] == _NORMAL
        }
        self.unknown = processor.unk_id()
        self.byte_ids = (
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
            if _BYTE in piece_types
            else []
        )
        self.adds_space = processor.normalize("a").startswith(SPACE_MARKER)
        self.cuts_at_spaces = SPACE_MARKER in self.ids and not any(
            map(re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}").search, self.ids)
        )

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a local `.model` file. Defaults to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def pre_tokens(self, texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Normalize the texts and split them before each run of spaces, provided no piece spans such a boundary.

        Returns the distinct pre-tokens, the dictionary index of each occurrence, and each text's offset into those
        indices.
        """
        batches = [
            texts[start : start + _TEXT_BATCH_SIZE]
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
        ]
        words, counts = zip(*map(self._cut, batches))
        # Use the system pool: Arrow's default allocator would retain the large hash table's memory after it is freed.
        encoded = pc.dictionary_encode(
            pa.chunked_array(words), memory_pool=pa.system_memory_pool()
        )
        word_indices = np.concatenate(
            [np.zeros(0, np.int32), *(chunk.indices for chunk in encoded.chunks)]
        )
        distinct_words = (
            encoded.chunks[-1].dictionary if encoded.num_chunks else words[0]
        )
        return (
            pc.replace_substring(distinct_words, " ", SPACE_MARKER),
            word_indices,
            lengths_to_offsets(np.concatenate(counts)),
        )

    def _cut(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        normalized = [
            self._processor.normalize(text).replace(SPACE_MARKER, " ").encode()
            for text in texts
        ]
        data = b"".join(normalized)
        offsets = lengths_to_offsets(list(map(len, normalized)))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.cuts_at_spaces:
            is_space = np.frombuffer(data, np.uint8) == ord(" ")
            np.greater(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        return words, np.diff(np.searchsorted(starts, offsets))

    def fallback(self, previous_id: int, piece_id: int) -> list[int]:
        """Return the ids for an out-of-vocabulary character: byte fallback if available, else one unknown per run."""
        if self.byte_ids:
            return [self.byte_ids[byte] for byte in chr(-2 - piece_id).encode()]
        return [] if previous_id < NO_PIECE else [self.unknown]

    @cached_property
    def surfaces(self) -> list[bytes]:
        """The bytes that each id decodes to; empty for control pieces."""
        surfaces = [
            text.replace(SPACE_MARKER, " ").encode() if text in self.ids else b""
            for text in self.texts
        ]
        surfaces[self.unknown] = self._processor.decode([self.unknown]).encode()
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        return surfaces


class MemoDict(dict):
    """A dict that computes and caches each value on first access."""

    __slots__ = ("_compute", "reach", "endings")

    def __init__(self, compute: Callable[[Any], Any]):
        self._compute = compute

    def __missing__(self, key: Hashable) -> Any:
        value = self[key] = self._compute(key)
        return value


class Lattice:
    """Finds the pieces that end at each character, using a lazily built Aho-Corasick automaton.

    Beginning at `start`, `state[character]` gives the next state. A state's `reach` is the length of the longest
    partial match, which never exceeds the longest piece. Its `endings` are the candidate pieces passed to `extend`.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        self.longest = max(map(len, model.ids))
        self._prefixes = {
            text[:end] for text in model.ids for end in range(1, len(text) + 1)
        }
        self._unknown_score = (
            min(model.scores[piece_id] for piece_id in model.ids.values())
            - _UNKNOWN_PENALTY
        )
        self._anything = MemoDict(lambda previous_id: True)
        self._edges = MemoDict(self._merge_history)
        self._may_follow = MemoDict(
            lambda piece_id: MemoDict(
                lambda previous_id: previous_id < 0
                or self._stay_apart(previous_id, piece_id)
            )
        )
        self._states = MemoDict(self._new_state)
        self.start = self._states[""]

    def close(self) -> None:
        """Free the automaton. Its reference cycles would otherwise keep it alive after the task in a reused worker."""
        self.trim(-1)
        vars(self).clear()

    def trim(self, max_entries: int = 1_000_000) -> None:
        """Clear the cached piece pairs and state transitions if together they exceed `max_entries`."""
        caches = [*self._may_follow.values(), *self._states.values()]
        if sum(map(len, caches)) > max_entries:
            for cache in caches:
                cache.clear()

    def _new_state(self, suffix: str) -> MemoDict:
        def get_next_state(character: str) -> MemoDict:
            next_suffix = suffix + character
            while len(next_suffix) > 1 and next_suffix not in self._prefixes:
                next_suffix = next_suffix[1:]
            return self._states[next_suffix]

        model = self.model
        state = MemoDict(get_next_state)
        state.reach = len(suffix)
        state.endings = [
            (
                offset,
                piece_id,
                model.scores[piece_id],
                self._may_follow[piece_id] if model.merges else self._anything,
            )
            for offset in range(-len(suffix), 0)
            if (piece_id := model.ids.get(suffix[offset:])) is not None
        ]
        if suffix and suffix[-1] not in model.ids:
            state.endings.append(
                (-1, -2 - ord(suffix[-1]), self._unknown_score, self._anything)
            )
        return state

    def _merge_history(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return `(first part, last part, next merge score)` for each stage of running BPE on a piece's characters.

        The list is empty if the merges never produce the piece.
        """
        ids, scores = self.model.ids, self.model.scores
        parts = list(self.model.texts[piece_id])
        stages = []
        while len(parts) > 1:
            pairs = map(str.__add__, parts, parts[1:])
            merges = [
                (scores[ids[text]], -index)
                for index, text in enumerate(pairs)
                if text in ids
            ]
            if not merges:
                return []
            score, neg_index = max(merges)
            stages.append((parts[0], parts[-1], score))
            parts[-neg_index : 2 - neg_index] = [
                parts[-neg_index] + parts[1 - neg_index]
            ]
        return [*stages, (parts[0], parts[0], -math.inf)]

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Replay the merges of two adjacent pieces in order and check that no cross-boundary merge takes priority."""
        ids, scores = self.model.ids, self.model.scores
        left_stages = self._edges[left_id]
        right_stages = self._edges[right_id]
        left_index = right_index = 0
        while left_index < len(left_stages) and right_stages:
            _, tail, left_score = left_stages[left_index]
            head, _, right_score = right_stages[right_index]
            merged_id = ids.get(tail + head)
            if merged_id is not None and left_score < scores[merged_id] >= right_score:
                return False
            if left_score >= right_score:
                left_index += 1
            else:
                right_index += 1
        return bool(left_stages and right_stages)


def extend(
    candidates: Sequence[tuple],
    piece_ids: list[int],
    scores: list[float],
    single_path: bool,
) -> int:
    """Run one Viterbi step, appending the last piece and the score of the best path to the next boundary.

    `piece_ids` and `scores` hold those values for the earlier boundaries. Returns the backpointer, which is the
    negated piece length. Set `single_path` when only one path can reach a boundary, to stop at the first valid one.
    """
    best_score = -math.inf
    for offset, piece_id, score, may_follow in candidates:
        if (
            may_follow[piece_ids[offset]]
            and (path_score := scores[offset] + score) > best_score
        ):
            best_score = path_score
            best_piece_id = piece_id
            backpointer = offset
            if single_path:
                break
    piece_ids.append(best_piece_id)
    scores.append(best_score)
    return backpointer


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield `(field number, raw value)` for each field of a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += length
            yield field_number, message[position - length : position]

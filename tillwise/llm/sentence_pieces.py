"""SentencePiece encoding using a Viterbi search that reuses states across common word prefixes.

The distinct words in a block of texts are sorted, which gives a depth-first traversal of their
trie. The forward states along the current path are kept on a stack, so each trie node is scored
once, regardless of how many words share it.

In a unigram model, an edge's score is its piece's log probability. A BPE model has no such scores,
but a segmentation matches the BPE output if and only if every pair of adjacent pieces is unchanged
when re-encoded in isolation (Berglund and van der Merwe, 2023). BPE edges therefore score 0 where
that holds and negative infinity elsewhere, so the same search reproduces the model's token ids.
"""

from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path
from struct import unpack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tillwise.execution import spread
from tillwise.functions.blocks import slices_by_cost
from tillwise.llm.columns import text_or_empty
from tillwise.llm.words import (
    WordCache,
    Words,
    get_bytes_and_offsets,
    iter_text_blocks,
    to_list,
)
from tillwise.tasks import make_arrow_udf

# Constants of the SentencePiece model format.
WORD_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "
UNKNOWN_PENALTY = 10.0
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

_MAX_CACHED_PAIRS = 300_000
_BLOCK_TOKENS = 1 << 20

# The score of the best segmentation of a prefix, and that segmentation's last piece.
LatticeState = tuple[float, str]


def encode(
    docs: DataFrame, model_path: str, text: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Encode each full text as token ids in ``output``, without BOS or EOS tokens.

    Null and empty texts produce an empty array. Runtime is linear in word length. Ties are broken
    as in the ``sentencepiece`` library. All rows are preserved, including duplicates, and an
    existing ``output`` column is overwritten.
    """
    model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.value.encode, iter_text_blocks(batches))

    return spread(docs).withColumn(
        output, make_arrow_udf(encode_batches, "array<int>")(text_or_empty(text))
    )


def decode(
    docs: DataFrame, model_path: str, ids: str = "token_ids", output: str = "text"
) -> DataFrame:
    """Decode each array in ``ids`` to text in ``output``, overwriting that column if it exists.

    A null array decodes to an empty string. Control ids are dropped, null or unknown ids decode to
    " ⁇ ", and invalid UTF-8 to U+FFFD. A word boundary marker in the original text decodes
    to a space.
    """
    model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            for block_slice in slices_by_cost(lengths, _BLOCK_TOKENS):
                yield model.value.decode(batch[block_slice])

    return docs.withColumn(
        output, make_arrow_udf(decode_batches, "string")(col(ids).cast("array<int>"))
    )


class PieceModel:
    """A saved unigram or BPE model. The word boundary marker is stored as a single-byte space."""

    def __init__(self, path: str) -> None:
        self._proto = Path(path).read_bytes()
        message = _parse_protobuf_fields(self._proto)
        trainer, normalizer = (
            _parse_protobuf_fields(b"".join(message.get(field, []))) for field in (2, 3)
        )
        entries = [_parse_protobuf_fields(entry) for entry in message[1]]
        pieces = [entry[1][-1].decode().replace(WORD_MARK, " ") for entry in entries]
        kinds = [entry.get(3, [_NORMAL])[-1] for entry in entries]
        algorithm = trainer.get(3, [_UNIGRAM])[-1]
        marks_word_ends = trainer.get(24, [0])[-1]
        if algorithm not in (_UNIGRAM, _BPE) or marks_word_ends:
            raise ValueError(
                f"{path} is not a unigram or BPE model that marks word starts"
            )
        if not set(kinds) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
            raise ValueError(f"{path} has user-defined or unused pieces")

        def get_piece_ids(target_kind: int) -> dict[str, int]:
            return {pieces[i]: i for i, kind in enumerate(kinds) if kind == target_kind}

        self._ids = get_piece_ids(_NORMAL)
        self._unknown = kinds.index(_UNKNOWN)
        self._byte_ids = {
            int(piece[1:-1], 16): i for piece, i in get_piece_ids(_BYTE).items()
        }
        self._surfaces = pa.array(map(_surface_bytes, pieces, kinds), pa.large_binary())
        self._prefix = " " if normalizer.get(3, [1])[-1] else ""
        scores = {
            piece: unpack("<f", entries[piece_id].get(2, [bytes(4)])[-1])[0]
            for piece, piece_id in self._ids.items()
        }
        self._lattice = (MergeLattice if algorithm == _BPE else UnigramLattice)(scores)
        self._apart = _find_boundary_byte_pairs(scores)
        self._cache = WordCache(pa.binary())

    @cached_property
    def _normalize(self):
        return SentencePieceProcessor(model_proto=self._proto).normalize

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = (
            self._normalize(text.decode(errors="replace")) for text in to_list(texts)
        )
        normalized = pa.array(
            [text.replace(WORD_MARK, " ") for text in normalized], pa.large_binary()
        )
        words = Words.cut(normalized, self._word_starts)
        ids = words.joined(self._cache.get(words.distinct, self._encode_words))
        return ids if self._byte_ids else _collapse_runs(ids, self._unknown)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, offsets = get_bytes_and_offsets(self._surfaces.take(ids))
        bounds = offsets[
            np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy()))
        ]
        texts = (
            str(data[start:end], "utf-8", "replace") for start, end in pairwise(bounds)
        )
        return pa.array(
            [text.removeprefix(self._prefix) for text in texts], pa.string()
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data), dtype=bool)
        is_start[1:] = self._apart.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return is_start

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        texts = [word.decode() for word in words]
        ids_by_word = {
            word: self._packed(pieces) for word, pieces in self._lattice.segment(texts)
        }
        return [ids_by_word[text] for text in texts]

    def _packed(self, pieces: list[str]) -> bytes:
        ids = array("i")
        for piece in pieces:
            if piece in self._ids or not self._byte_ids:
                ids.append(self._ids.get(piece, self._unknown))
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids.tobytes()


class UnigramLattice:
    """Finds the highest-scoring segmentation. Each unknown character becomes its own piece."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores = scores
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._endings = {
            piece[start:] for piece in scores for start in range(len(piece))
        }

    def segment(self, words: list[str]) -> Iterator[tuple[str, list[str]]]:
        """Yield each word with its pieces, in sorted (depth-first trie) order."""
        states: list[LatticeState] = [(0.0, "")]
        previous_word = ""
        for word in sorted(words):
            prefix_length = _common_prefix_length(word, previous_word)
            del states[prefix_length + 1 :]
            for end in range(prefix_length + 1, len(word) + 1):
                states.append(self._advance(self._pieces_ending(word, end), states))
            pieces, end = [], len(word)
            while end:
                pieces.append(states[end][1])
                end -= len(pieces[-1])
            previous_word = word
            yield word, pieces[::-1]

    def _pieces_ending(self, word: str, end: int) -> list[str]:
        """Return the candidate pieces that are suffixes of ``word[:end]``, longest first."""
        pieces = [word[end - 1]]
        for start in range(end - 2, -1, -1):
            suffix = word[start:end]
            if suffix not in self._endings:
                break
            if suffix in self._scores:
                pieces.append(suffix)
        return pieces[::-1]

    def _advance(self, pieces: list[str], states: list[LatticeState]) -> LatticeState:
        best = -inf, ""
        for piece in pieces:
            score = states[-len(piece)][0] + self._scores.get(
                piece, self._unknown_score
            )
            if score > best[0]:
                best = score, piece
        return best


class MergeLattice(UnigramLattice):
    """Finds the segmentation given by greedy BPE merges. Each node has one valid incoming edge."""

    @cached_property
    def _may_follow(self):
        return lru_cache(_MAX_CACHED_PAIRS)(self._survive_merging)

    def _advance(self, pieces: list[str], states: list[LatticeState]) -> LatticeState:
        for piece in pieces[:-1]:
            if self._may_follow(states[-len(piece)][1], piece):
                return 0.0, piece
        return 0.0, pieces[-1]

    def _survive_merging(self, left: str, right: str) -> bool:
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [
                self._scores.get(first + second, -inf)
                for first, second in pairwise(symbols)
            ]
            if max(scores) == -inf:
                break
            pos = scores.index(max(scores))
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == ([left, right] if left else [right])


def _common_prefix_length(left: str, right: str) -> int:
    for i, (left_char, right_char) in enumerate(zip(left, right)):
        if left_char != right_char:
            return i
    return min(len(left), len(right))


def _find_boundary_byte_pairs(pieces: dict[str, float]) -> np.ndarray:
    """Return a mask of the byte pairs that span a character boundary and occur in no piece."""
    is_boundary = np.ones((256, 256), dtype=bool)
    is_boundary[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        is_boundary[pair] = False
    return is_boundary


def _collapse_runs(id_lists: pa.ListArray, value: int) -> pa.ListArray:
    """Collapse consecutive occurrences of ``value`` within each list into one."""
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_numpy()
    mask = np.ones(len(ids) + 1, dtype=bool)
    mask[1:-1] = (ids[1:] != value) | (ids[:-1] != value)
    mask[offsets] = True
    return pa.ListArray.from_arrays(
        np.cumsum(mask, dtype=np.int32)[offsets] - 1, ids[mask[:-1]]
    )


def _surface_bytes(piece: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(piece[1:-1], 16)])
    return {_NORMAL: piece, _UNKNOWN: UNKNOWN_SURFACE, _CONTROL: ""}[kind].encode()


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integer or bytes values, keyed by field number."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    fields: dict[int, list] = {}
    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            value = read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            value, pos = message[pos : pos + size], pos + size
        fields.setdefault(field_number, []).append(value)
    return fields

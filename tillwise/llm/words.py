"""Task-local text processing: split size-bounded blocks into deduplicated, cacheable words."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from string import ascii_letters, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillwise.functions.blocks import slices_by_cost

BLOCK_BYTES = 3 << 19
MAX_CACHED_BYTES = 24 << 20


def _byte_mask(values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(values))


_SPACE = _byte_mask(whitespace.encode())
_LETTER = _byte_mask(ascii_letters.encode())
_PUNCTUATION = _byte_mask(punctuation.encode())
# Includes the UTF-8 lead bytes of non-ASCII whitespace characters.
_MAYBE_SPACE = _SPACE | _byte_mask(b"\xc2\xe1\xe2\xe3")


def iter_text_blocks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield whole texts as UTF-8 bytes in blocks of about ``BLOCK_BYTES``. Nulls become empty."""
    for batch in batches:
        sizes = pc.binary_length(batch).fill_null(0).to_numpy()
        for row_slice in slices_by_cost(sizes, BLOCK_BYTES):
            # Copy to reset the offset: Arrow's case conversion corrupts cast slices not at byte 0.
            yield pa.concat_arrays([batch[row_slice]]).cast(
                pa.large_binary()
            ).fill_null(b"")
            # Workers are reused across tasks and would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()


def to_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, to_list(words)), np.uint64, len(words))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and zero-based value offsets of a large-binary array."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_pre_token_starts(data: np.ndarray, reserved: bytes) -> np.ndarray:
    """Return a word-start mask for tokenizers that separate letters, punctuation and whitespace.

    A word starts at the last whitespace before a visible character, or at punctuation after a
    letter. Splits next to ``reserved`` bytes are skipped, as they may be part of a special token.
    """
    unreserved = ~_byte_mask(reserved)
    starts = np.zeros(len(data), dtype=bool)
    starts[:-1] = (_SPACE & unreserved)[data[:-1]] & (~_MAYBE_SPACE & unreserved)[
        data[1:]
    ]
    starts[1:] |= _LETTER[data[:-1]] & (_PUNCTUATION & unreserved)[data[1:]]
    return starts


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts.

    Text ``t`` is the concatenation of the ``distinct`` words at ``index[bounds[t]:bounds[t + 1]]``.
    """

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(
        cls, texts: pa.Array, find_starts: Callable[[np.ndarray], np.ndarray]
    ) -> "Words":
        data, offsets = get_bytes_and_offsets(texts)
        starts = np.append(find_starts(data), True)
        # Clear the flag on each text's last byte, whose lookahead crossed into the next text.
        starts[offsets - 1] = False
        starts[offsets] = True
        word_offsets = np.flatnonzero(starts)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            word_offsets.searchsorted(offsets),
        )

    def totals(self, numbers: pa.Array) -> np.ndarray:
        """Return the sum over each text's words, given one number per distinct word."""
        prefix_sums = np.append(0, np.cumsum(numbers.to_numpy()[self.index]))
        return np.diff(prefix_sums[self.bounds])

    def joined(self, ids: pa.Array) -> pa.ListArray:
        """Return each text's token ids, given the packed 32-bit ids of each distinct word."""
        data, offsets = get_bytes_and_offsets(
            ids.cast(pa.large_binary()).take(self.index)
        )
        token_offsets = pa.array(offsets[self.bounds] // 4, pa.int32())
        return pa.ListArray.from_arrays(token_offsets, data.view(np.int32))


class WordCache:
    """A cache of per-word results, stored in a broadcast model so it persists across tasks.

    Words and results are stored in arrays with a sorted hash index, using a quarter of the memory
    of a dict. When full, the cache evicts everything except the words of the latest block.
    """

    def __init__(self, result_type: pa.DataType) -> None:
        self._start_from(pa.array([], pa.binary()), pa.array([], result_type))

    def get(
        self, words: pa.Array, compute: Callable[[list[bytes]], Iterable]
    ) -> pa.Array:
        """Return a result for each distinct word, calling ``compute`` once for all cache misses."""
        words, hashes = words.cast(pa.binary()), hash_words(words)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        rows = np.zeros(len(words), dtype=np.int32)
        is_cached = np.zeros(len(words), dtype=bool)
        if len(self._rows):
            rows[order] = self._rows.take(positions, mode="clip")
            is_cached = pc.equal(self._words.take(rows), words).to_numpy(
                zero_copy_only=False
            )
        miss_indices = order[~is_cached[order]]
        positions = positions[~is_cached[order]]
        new_words = words.take(miss_indices)
        new_results = pa.array(compute(to_list(new_words)), self._results.type)

        rows[miss_indices] = len(self._rows) + np.arange(len(miss_indices))
        self._hashes = np.insert(self._hashes, positions, hashes[miss_indices])
        self._rows = np.insert(self._rows, positions, rows[miss_indices])
        self._words = pa.concat_arrays([self._words, new_words])
        self._results = pa.concat_arrays([self._results, new_results])
        results = self._results.take(rows)
        if self._words.nbytes + self._results.nbytes > MAX_CACHED_BYTES:
            self._start_from(words, results)
        return results

    def _start_from(self, words: pa.Array, results: pa.Array) -> None:
        hashes = hash_words(words)
        self._words, self._results = words, results
        self._hashes, self._rows = np.sort(hashes), np.argsort(hashes).astype(np.int32)

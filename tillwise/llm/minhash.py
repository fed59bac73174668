"""Shingling, MinHash signatures and similarity checks on a bounded batch within a single task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from tillwise.functions.blocks import (
    expand_ranges,
    from_matrix,
    row_slices,
    find_run_starts,
    hash_uint64,
    slices_by_cost,
    lengths_to_offsets,
)
from tillwise.llm.words import hash_words, iter_text_blocks

SKETCH_SCHEMA = (
    "n_shingles bigint, fingerprint binary, tokens array<bigint>, digest binary"
)
_COORDINATE_BITS = 8
_STRIDE = 32
_SHINGLES_PER_STEP = 1 << 20

# Returns a boolean mask of the row pairs ``(left[n], right[n])`` that match.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MinHash:
    """Similarity and recall settings for MinHash near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``threshold``. A
    shingle is ``shingle_words`` consecutive words, stored as a 64-bit hash; a shorter text yields
    one shingle. Texts are ASCII-lowercased and split on ASCII whitespace. The false negative rate
    is at most ``miss_probability`` at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 64
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        if self.coordinates > 1 << _COORDINATE_BITS or self.min_matches < 1:
            raise ValueError(
                "there must be enough coordinates for the threshold, and at most 256"
            )

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @cached_property
    def min_matches(self) -> int:
        """The largest required match count whose binomial tail is within ``miss_probability``."""
        n, p = self.coordinates, self.threshold
        pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(tail <= self.miss_probability for tail in accumulate(pmf))

    def shingle_sets(self, batches: list[pa.Array]) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order."""
        padding = self.shingle_words - 1
        for texts in iter_text_blocks(batches):
            text_indices, hashes = _hash_words(texts)
            # Zero-pad between texts so that a short text's only window covers all its words.
            padded = np.zeros(len(hashes) + padding * (len(texts) + 1), dtype=np.uint64)
            padded[np.arange(len(hashes)) + padding * text_indices] = hashes
            windows = np.zeros(len(padded) - padding, dtype=np.uint64)
            for offset in range(self.shingle_words):
                windows = hash_uint64(windows ^ padded[offset : offset + len(windows)])
            counts = np.bincount(text_indices, minlength=len(texts))
            for start, n_words in zip(
                lengths_to_offsets(counts + padding).tolist(), counts.tolist()
            ):
                shingles = np.sort(
                    windows[start : start + max(n_words - padding, min(n_words, 1))]
                )
                yield shingles[find_run_starts(shingles)]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of tokens per set, each packing a coordinate's minimum hash and index."""
        indices = np.arange(self.coordinates, dtype=np.uint64)
        multipliers = (hash_uint64(indices) | np.uint64(1))[:, None]
        min_hashes = np.full(
            (len(sets), self.coordinates), np.iinfo(np.uint64).max, dtype=np.uint64
        )
        for row, shingles in zip(min_hashes, sets):
            for chunk in row_slices(len(shingles), self.coordinates):
                np.minimum(row, (multipliers * shingles[chunk]).min(axis=1), out=row)
        return (
            min_hashes >> np.uint64(16) << np.uint64(_COORDINATE_BITS) | indices
        ).astype(np.int64)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        sets = list(self.shingle_sets([texts]))
        signatures = self.signatures(sets)
        fields = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(map(xxh3_128_digest, sets), pa.binary()),
            "tokens": from_matrix(signatures),
            "digest": pa.array(map(bytes, _compute_digests(signatures)), pa.binary()),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def colliding(self, digests: np.ndarray) -> PairPredicate:
        """Build a predicate requiring ``min_matches`` equal coordinates, pruning pairs early."""
        max_mismatches = self.coordinates - self.min_matches
        strides = np.hsplit(digests, range(_STRIDE, self.coordinates, _STRIDE))

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mismatches = np.zeros(len(left), dtype=np.int64)
            for stride in strides:
                active = np.flatnonzero(mismatches <= max_mismatches)
                mismatches[active] += (
                    stride[left[active]] != stride[right[active]]
                ).sum(axis=1)
            return mismatches <= max_mismatches

        return is_candidate

    def confirming(self, texts: pa.ChunkedArray, groups: np.ndarray) -> PairPredicate:
        """Build a predicate that checks signature collisions, then exact Jaccard similarity."""
        sets = list(self.shingle_sets(texts.chunks))
        is_candidate = self.colliding(_compute_digests(self.signatures(sets)))
        overlaps = _ShingleOverlapIndex(sets, groups)

        def meets_threshold(
            left: np.ndarray, right: np.ndarray, intersection: np.ndarray
        ) -> np.ndarray:
            union = overlaps.sizes[left] + overlaps.sizes[right] - intersection
            return intersection * self.ratio.denominator >= union * self.ratio.numerator

        def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            matches = meets_threshold(left, right, overlaps.at_most(left, right))
            matches[matches] = is_candidate(left[matches], right[matches])
            left, right = left[matches], right[matches]
            matches[matches] = meets_threshold(
                left, right, overlaps.exactly(left, right)
            )
            return matches

        return is_near_duplicate


def build_spanning_forest(
    groups: np.ndarray, predicate: PairPredicate, sides: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Build a spanning forest of the pairs matching ``predicate`` in each run of equal ``groups``.

    Runs a breadth-first search on all groups in lockstep. Each iteration compares one probe row per
    group with the unvisited rows, so connected pairs are never compared and n duplicates take n - 1
    comparisons. If ``sides`` is given, only rows on different sides are compared.
    """
    pending = np.arange(len(groups))
    visited = np.zeros(len(groups), dtype=bool)
    edges = [np.zeros((2, 0), dtype=np.int64)]
    while len(pending):
        starts = find_run_starts(groups[pending])
        sizes = np.diff(starts, append=len(pending))
        unvisited = ~visited[pending]
        # Probe visited rows first, so a new tree starts only when the previous one is complete.
        group_probes = np.minimum.reduceat(
            pending + unvisited * len(groups), starts
        ) % len(groups)
        probes = np.repeat(group_probes, sizes)
        unvisited &= pending != probes
        eligible = (
            unvisited
            if sides is None
            else unvisited & (sides[pending] != sides[probes])
        )
        pairs = np.stack([probes[eligible], pending[eligible]])
        edges.append(pairs[:, predicate(*pairs)])
        visited[edges[-1][1]] = True
        unfinished = np.logical_or.reduceat(unvisited & ~visited[pending], starts)
        pending = pending[np.repeat(unfinished, sizes) & (pending != probes)]
    return tuple(np.concatenate(edges, axis=1))


class _ShingleOverlapIndex:
    """Computes set intersection sizes within groups, skipping shingles unique to one row."""

    def __init__(self, sets: list[np.ndarray], groups: np.ndarray) -> None:
        self.sizes = np.array(list(map(len, sets)))
        row_indices = np.repeat(np.arange(len(sets)), self.sizes)
        keys = np.concatenate(sets) ^ hash_uint64(groups.astype(np.uint64))[row_indices]
        _, shingle_ids, doc_freqs = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        self._numbers = shingle_ids[is_shared]
        self._marks = np.zeros(len(doc_freqs), dtype=bool)
        self._counts = np.bincount(row_indices[is_shared], minlength=len(sets))
        self._starts = lengths_to_offsets(self._counts)

    def at_most(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.minimum(self._counts[left], self._counts[right])

    def exactly(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return exact intersection sizes for pairs with a nonzero upper bound.

        ``left`` must contain at most one distinct row per group.
        """
        probe_shingles = self._shingles(np.unique(left))
        overlaps = np.zeros(len(left), dtype=np.int64)
        self._marks[probe_shingles] = True
        for chunk in slices_by_cost(self._counts[right], _SHINGLES_PER_STEP):
            hits = self._marks[self._shingles(right[chunk])]
            overlaps[chunk] = np.add.reduceat(
                hits, lengths_to_offsets(self._counts[right[chunk]]), dtype=int
            )
        self._marks[probe_shingles] = False
        return overlaps

    def _shingles(self, rows: np.ndarray) -> np.ndarray:
        return self._numbers[expand_ranges(self._starts[rows], self._counts[rows])]


def _compute_digests(signatures: np.ndarray) -> np.ndarray:
    """Truncate each coordinate to a byte. Equal tokens stay equal, so no collision is missed."""
    return (signatures >> _COORDINATE_BITS).astype(np.uint8)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word in a batch of texts, in order."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.view(pa.large_string()))
    )
    words = word_lists.flatten().view(pa.large_binary())
    encoded = words.dictionary_encode()
    non_empty = pc.binary_length(words).to_numpy() > 0
    hashes = hash_words(encoded.dictionary)
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    return text_indices[non_empty], hashes[encoded.indices.to_numpy()[non_empty]]

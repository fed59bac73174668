"""Similarity scoring for one bounded block of sparse vectors inside a task.

Vectors are stored in flat arrays, and an *entry* is one term of one vector. A *slot* assigns an
entry to a *cell* (a posting list), usually that of its own term. A probe slot is compared with the
target slots in its cell whose suffix norm, times its own, is at least its vector's score threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from tillwise.functions import blocks
from tillwise.functions.numbers import SCORE_TOLERANCE

CANDIDATES_PER_CHUNK = 1 << 18
SHARED_TERMS_PER_CHUNK = 1 << 20
# Above this many candidate pairs, indexing a cell's targets is cheaper than pairwise scoring.
CROWDED_CELL_MEETINGS = 1_000
TERMS_PER_LOOKUP_TABLE = 800
# A term shared by over this fraction of a cell's pairs is cheaper as a dense matrix column.
DENSE_SHARE = 1 / 400
MAX_DENSE_VALUES = 1 << 22
_BOUND_QUANTIZATION_STEPS = 1 << 30


class Slots(NamedTuple):
    """Entry indices sorted by row, with their zero-based cell ids."""

    entries: np.ndarray
    cells: np.ndarray

    def where(self, selector: np.ndarray) -> "Slots":
        return Slots(*(column[selector] for column in self))


class VectorSuffixes(NamedTuple):
    """Vector suffixes, split into a dense ``table`` of some terms and the remaining ``entries``."""

    table: np.ndarray
    entries: np.ndarray
    owners: np.ndarray


class Matches(NamedTuple):
    """Scored pairs of rows."""

    left: np.ndarray
    right: np.ndarray
    scores: np.ndarray

    def where(self, selector: np.ndarray) -> "Matches":
        return Matches(*(column[selector] for column in self))

    def best(self, size: int) -> "Matches":
        """Return the top ``size`` matches for each left row, by descending score."""
        return self.where(blocks.best_per_owner(self.left, self.scores, size))

    def bars(self, rows: int, size: int) -> np.ndarray:
        """Return a threshold per row that ``size`` of its matches meet, or 0 if it has fewer.

        Must be called on the result of :meth:`best`.
        """
        thresholds = np.zeros(rows)
        counts = np.bincount(self.left, minlength=rows)
        thresholds[counts == size] = (
            self.scores[np.cumsum(counts)[counts == size] - 1] - SCORE_TOLERANCE
        )
        return thresholds


def reaches(lengths: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each vector's suffix L2 norm at each of its terms, rounded up slightly."""
    squares = weights**2
    totals = np.cumsum(squares)
    return np.sqrt(
        totals[np.repeat(np.cumsum(lengths) - 1, lengths)] - totals + squares + 1e-8
    )


class SparseBlock:
    """Rows of ``(id, terms, weights)`` in ascending order of id."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["id"].to_numpy()
        self.lengths, terms = blocks.to_ragged(rows["terms"])
        self.starts = blocks.lengths_to_offsets(self.lengths)
        self.weights = blocks.to_ragged(rows["weights"])[1].to_numpy()
        self.row_of = np.repeat(np.arange(len(self.ids)), self.lengths)
        self.reaches = reaches(self.lengths, self.weights)
        encoded = terms.dictionary_encode()
        self.terms = encoded.indices.to_numpy().astype(np.int64)
        self._column_of = np.zeros(len(encoded.dictionary), dtype=np.int64)

    def term_slots(self, row_mask: np.ndarray) -> Slots:
        """Return one slot for each term of the vectors selected by ``row_mask``."""
        entries = np.flatnonzero(row_mask[self.row_of])
        return Slots(entries, self.terms[entries])

    def onward(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand each entry to the vector suffix that starts there.

        Return the expanded entries and, for each, the index of its start in ``entries``.
        """
        rows = self.row_of[entries]
        lengths = self.starts[rows] + self.lengths[rows] - entries
        return blocks.expand_ranges(entries, lengths), np.repeat(
            np.arange(len(entries)), lengths
        )

    def split_rests(
        self, probes: np.ndarray, targets: np.ndarray
    ) -> list[VectorSuffixes]:
        """Return the probe and target suffixes, with a dense column per widely shared term."""
        sides = [self.onward(probes), self.onward(targets)]
        sizes = (len(probes), len(targets))
        terms = self.terms[np.concatenate([entries for entries, _ in sides])]
        self._column_of[terms] = np.arange(len(terms))
        codes_by_side = np.split(self._column_of[terms], [len(sides[0][0])])
        self._column_of[terms] = 0
        pair_counts = np.multiply(
            *(np.bincount(codes, minlength=len(terms)) for codes in codes_by_side)
        )
        dense_terms = np.flatnonzero(
            pair_counts > DENSE_SHARE * len(probes) * len(targets)
        )
        dense_terms = dense_terms[
            np.argsort(-pair_counts[dense_terms])[: MAX_DENSE_VALUES // sum(sizes)]
        ]
        columns = np.full(len(terms), -1)
        columns[dense_terms] = np.arange(len(dense_terms))
        suffixes = []
        for (entries, suffix_ids), codes, num_rows in zip(sides, codes_by_side, sizes):
            table = np.zeros((num_rows, len(dense_terms)))
            column = columns[codes]
            is_dense = column >= 0
            table[suffix_ids[is_dense], column[is_dense]] = self.weights[
                entries[is_dense]
            ]
            suffixes.append(
                VectorSuffixes(table, entries[~is_dense], suffix_ids[~is_dense])
            )
        return suffixes

    def table(self, matches: Matches) -> pa.Table:
        left, right, scores = matches
        return pa.table(
            {"id": self.ids[left], "other_id": self.ids[right], "score": scores}
        )

    def scored(self, left: np.ndarray, right: np.ndarray) -> Matches:
        """Deduplicate and sort the given pairs, and compute their dot products."""
        pairs = np.sort((left << 32) + right)
        pairs = pairs[blocks.find_run_starts(pairs)]
        left, right = pairs >> 32, pairs & 0xFFFFFFFF
        return Matches(left, right, self._dots(left, right))

    def _dots(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute each pair's dot product by densifying one vector and scanning the other.

        A much longer right vector is densified rather than scanned, so it adds no per-pair cost.
        """
        swap = 8 * self.lengths[left] < self.lengths[right]
        dense_rows = np.where(swap, right, left)
        scan_rows = np.where(swap, left, right)
        order = np.argsort(dense_rows, kind="stable")
        dense_rows = dense_rows[order]
        scan_rows = scan_rows[order]
        bounds = np.append(blocks.find_run_starts(dense_rows), len(dense_rows))
        rows = dense_rows[bounds[:-1]]
        dots = np.empty(len(order))
        for chunk in blocks.slices_by_cost(self.lengths[rows], TERMS_PER_LOOKUP_TABLE):
            chunk_bounds = bounds[chunk.start : chunk.stop + 1]
            pairs = slice(chunk_bounds[0], chunk_bounds[-1])
            dots[order[pairs]] = self._dots_with(
                rows[chunk], np.diff(chunk_bounds), scan_rows[pairs]
            )
        return dots

    def _dots_with(
        self, rows: np.ndarray, pair_counts: np.ndarray, others: np.ndarray
    ) -> np.ndarray:
        """Compute dot products by looking up the terms of ``others`` in a dense table of ``rows``."""
        row_entries = blocks.expand_ranges(self.starts[rows], self.lengths[rows])
        row_terms = self.terms[row_entries]
        width = len(row_entries) + 1
        self._column_of[row_terms] = np.arange(1, width)
        row_offsets = np.arange(len(rows)) * width
        table = np.zeros(len(rows) * width)
        scatter_indices = (
            np.repeat(row_offsets, self.lengths[rows]) + self._column_of[row_terms]
        )
        table[scatter_indices] = self.weights[row_entries]

        lengths = self.lengths[others]
        entries = blocks.expand_ranges(self.starts[others], lengths)
        indices = self._column_of[self.terms[entries]]
        indices += np.repeat(
            row_offsets,
            np.add.reduceat(lengths, blocks.lengths_to_offsets(pair_counts)),
        )
        self._column_of[row_terms] = 0
        return np.add.reduceat(
            table[indices] * self.weights[entries], blocks.lengths_to_offsets(lengths)
        )


class CandidateIndex:
    """A block's probe and target slots, with each cell's targets by descending suffix norm."""

    def __init__(self, block: SparseBlock, probes: Slots, targets: Slots):
        keys = _sort_keys(targets.cells, block.reaches[targets.entries])
        order = np.argsort(keys, kind="stable")
        self.block = block
        self._probes = probes
        self._rows = block.row_of[probes.entries]
        self._keys = keys[order]
        self._targets = targets.entries[order]
        self._firsts = np.searchsorted(self._keys, probes.cells << 32)

    @classmethod
    def under_terms(cls, rows: pa.Table) -> Self:
        """Build an index over all terms, with query rows as probes and indexed rows as targets."""
        block = SparseBlock(rows)
        probes, targets = (
            block.term_slots(rows[role].to_numpy()) for role in ("asks", "offered")
        )
        return cls(block, probes, targets)

    def matches(self, thresholds: np.ndarray) -> Iterator[Matches]:
        """Yield chunks of the distinct pairs that meet their left row's threshold."""
        return self._pair_by_pair(self._target_counts(thresholds), thresholds)

    def search(
        self, size: int, depth: int, exact: bool, thresholds: np.ndarray | None = None
    ) -> Matches:
        """Return each row's top ``size`` matches among the first ``depth`` targets per slot.

        With ``exact``, those matches only seed the thresholds for a search of all targets.
        Matches below the given ``thresholds`` are excluded.
        """
        num_rows = len(self.block.ids)
        thresholds = np.zeros(num_rows) if thresholds is None else thresholds
        if not exact:
            return self.best(thresholds, size, depth)
        seeds = self.best(np.where(thresholds > 0, np.inf, 0), size, depth)
        return self.best(np.maximum(thresholds, seeds.bars(num_rows, size)), size)

    def best(
        self, thresholds: np.ndarray, size: int, depth: int | None = None
    ) -> Matches:
        """Return each left row's top ``size`` matches, scoring up to ``depth`` targets per slot."""
        counts = self._target_counts(thresholds).clip(0, depth)
        cells = self._probes.cells
        is_hot = (np.bincount(cells, counts)[cells] > CROWDED_CELL_MEETINGS) & (
            depth is None
        )
        chunks = [
            chunk.best(size)
            for chunk in self._pair_by_pair(counts * ~is_hot, thresholds)
        ]
        if not is_hot.any():
            return _concat_matches(chunks)
        slots = np.flatnonzero(is_hot & (counts > 0))
        slots = slots[np.argsort((cells[slots] << 32) - counts[slots])]
        for cell_slots in np.split(slots, blocks.find_run_starts(cells[slots])[1:]):
            chunks += self._term_by_term(
                cell_slots, counts[cell_slots], thresholds, size
            )
        left, right, _ = _concat_matches(chunks)
        return self.block.scored(left, right).best(size)

    def _target_counts(self, thresholds: np.ndarray) -> np.ndarray:
        """Return how many of its cell's leading targets each probe slot must be scored against."""
        min_norms = thresholds[self._rows] / self.block.reaches[self._probes.entries]
        ends = np.searchsorted(
            self._keys, _sort_keys(self._probes.cells, min_norms), side="right"
        )
        return (ends - self._firsts) * (min_norms <= 1)

    def _pair_by_pair(
        self, counts: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[Matches]:
        for chunk in blocks.slices_by_group(self._rows, counts, CANDIDATES_PER_CHUNK):
            candidates = self._targets[
                blocks.expand_ranges(self._firsts[chunk], counts[chunk])
            ]
            left = np.repeat(self._rows[chunk], counts[chunk])
            matches = self.block.scored(left, self.block.row_of[candidates])
            yield matches.where(matches.scores >= thresholds[matches.left])

    def _term_by_term(
        self, slots: np.ndarray, counts: np.ndarray, thresholds: np.ndarray, size: int
    ) -> Iterator[Matches]:
        """Yield the top ``size`` matches for each probe slot of one cell.

        ``slots`` must be sorted by descending target ``counts``. Widely shared terms are scored by
        matrix multiplication, the others through an inverted index of the targets. Terms before
        the cell's own are skipped: a pair that shares one gets its full score in that term's cell.
        """
        block = self.block
        targets = self._targets[self._firsts[slots[0]] :][: counts[0]]
        probe_suffixes, target_suffixes = block.split_rests(
            self._probes.entries[slots], targets
        )
        keys = (block.terms[target_suffixes.entries] << 32) + target_suffixes.owners
        order = np.argsort(keys)
        keys = keys[order]
        target_columns = target_suffixes.owners[order]
        target_weights = block.weights[target_suffixes.entries[order]]
        probe_keys = block.terms[probe_suffixes.entries] << 32
        posting_starts = np.searchsorted(keys, probe_keys)
        posting_counts = (
            np.searchsorted(keys, probe_keys + counts[probe_suffixes.owners])
            - posting_starts
        )
        start = 0
        while start < len(slots):
            width = counts[start]
            stop = start + max(1, CANDIDATES_PER_CHUNK // width)
            scores = probe_suffixes.table[start:stop] @ target_suffixes.table[:width].T
            chunk = slice(*np.searchsorted(probe_suffixes.owners, [start, stop]))
            chunk_starts = posting_starts[chunk]
            chunk_counts = posting_counts[chunk]
            offsets = (probe_suffixes.owners[chunk] - start) * width
            probe_weights = block.weights[probe_suffixes.entries[chunk]]
            for batch in blocks.slices_by_cost(chunk_counts, SHARED_TERMS_PER_CHUNK):
                postings = blocks.expand_ranges(
                    chunk_starts[batch], chunk_counts[batch]
                )
                np.add.at(
                    scores.ravel(),
                    np.repeat(offsets[batch], chunk_counts[batch])
                    + target_columns[postings],
                    np.repeat(probe_weights[batch], chunk_counts[batch])
                    * target_weights[postings],
                )
            rows = self._rows[slots[start:stop]]
            probe_idx, target_idx = _find_top_k_candidates(
                scores, thresholds[rows], size
            )
            right = block.row_of[targets[target_idx]]
            matches = Matches(rows[probe_idx], right, scores[probe_idx, target_idx])
            yield matches.where(right.argsort()).best(size)
            start = stop


def merge_top_k(chunks: list[Matches], size: int) -> Matches:
    """Deduplicate pairs, keeping the highest score, and return each left row's top ``size``."""
    left, right, scores = _concat_matches(chunks)
    pairs = (left << 32) + np.unique(right, return_inverse=True)[1]
    order = np.argsort(pairs)
    starts = blocks.find_run_starts(pairs[order])
    max_scores = np.maximum.reduceat(scores[order], starts)
    return Matches(left[order[starts]], right[order[starts]], max_scores).best(size)


def _find_top_k_candidates(
    scores: np.ndarray, thresholds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of scores that meet their row's threshold and may be in its top ``size``."""
    is_candidate = scores >= thresholds[:, None]
    if np.count_nonzero(is_candidate) > size * len(scores):
        rows_to_prune = np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > size)
        row_scores = scores[rows_to_prune]
        is_candidate[rows_to_prune] &= (
            row_scores
            >= np.partition(row_scores, -size, axis=1)[:, [-size]] - SCORE_TOLERANCE
        )
    return np.divmod(np.flatnonzero(is_candidate), scores.shape[1])


def _concat_matches(chunks: list[Matches]) -> Matches:
    empty = Matches(
        np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0)
    )
    return Matches(*map(np.concatenate, zip(empty, *chunks)))


def _sort_keys(cells: np.ndarray, suffix_norms: np.ndarray) -> np.ndarray:
    return (cells << 32) + (
        (1 - suffix_norms.clip(0, 1)) * _BOUND_QUANTIZATION_STEPS
    ).astype(np.int64)

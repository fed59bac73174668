"""Array helpers for code that runs inside a task on one bounded block of rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillwise.functions.numbers import SCORE_SCALE

# Pairwise work is cut into pieces of about this many values, which stay in the CPU's cache.
CACHE_BLOCK_VALUES = 1 << 16
_GOLDEN_RATIO_BITS = np.uint64(0x9E3779B97F4A7C15)


def to_ragged(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """A list column as the length of each list and all their elements."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.value_lengths().to_numpy().astype(np.int64), column.flatten()


def from_ragged(lengths: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix with one row per list."""
    lengths, values = to_ragged(column)
    return values.to_numpy().reshape(len(lengths), lengths[0] if len(lengths) else 0)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    return from_ragged(np.full(*matrix.shape), matrix.ravel())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each run starts when runs of these lengths are laid end to end."""
    return np.cumsum(lengths) - lengths


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges ``[start, start + length)``, one range after another."""
    positions = np.repeat(starts - lengths_to_offsets(lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    changed = np.ones(len(values), dtype=bool)
    changed[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changed)


def grouped(keys: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    """The ``values`` of each distinct key, in their input order."""
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return dict(zip(keys[order[starts]].tolist(), np.split(values[order], starts[1:])))


def slices_by_cost(costs: np.ndarray, budget: float) -> Iterator[slice]:
    """Consecutive slices that each cost about ``budget``. A costlier item stands alone."""
    totals = np.cumsum(costs)
    start = 0
    while start < len(costs):
        limit = totals[start] - costs[start] + budget
        stop = max(start + 1, int(np.searchsorted(totals, limit, side="right")))
        yield slice(start, stop)
        start = stop


def slices_by_group(
    owners: np.ndarray, costs: np.ndarray, budget: float
) -> Iterator[slice]:
    """Like :func:`slices_by_cost`, but never cutting a run of equal ``owners``."""
    bounds = np.append(find_run_starts(owners), len(owners))
    for part in slices_by_cost(np.add.reduceat(costs, bounds[:-1]), budget):
        yield slice(bounds[part.start], bounds[part.stop])


def row_slices(
    rows: int, width: int, values: int = CACHE_BLOCK_VALUES
) -> Iterator[slice]:
    """Slices of ``rows`` rows that each hold about ``values`` values."""
    step = max(1, values // max(width, 1))
    return (slice(start, min(start + step, rows)) for start in range(0, rows, step))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances from plain differences: symmetric, and 0 for equal rows."""
    total = np.zeros((len(left), len(right)))
    for ours, theirs in zip(left.T, right.T):
        difference = np.subtract.outer(ours, np.ascontiguousarray(theirs))
        difference *= difference
        total += difference
    return total


def sum_by_group(groups: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """The total of the rows of ``values`` in each of ``count`` groups."""
    return np.column_stack([np.bincount(groups, column, count) for column in values.T])


def best_per_owner(owners: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each owner's ``k`` best scores in [-1, 1]. Ties keep their input order."""
    shortfall = np.rint(SCORE_SCALE - np.rint(scores * SCORE_SCALE)).astype(np.int64)
    order = np.argsort((owners.astype(np.int64) << 32) + shortfall, kind="stable")
    ranked = owners[order]
    leading = np.ones(len(order), dtype=bool)
    leading[k:] = ranked[k:] != ranked[:-k]
    return order[leading]


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values."""
    values = values + _GOLDEN_RATIO_BITS
    for _ in range(2):
        values ^= values >> np.uint64(32)
        values *= _GOLDEN_RATIO_BITS
    return values

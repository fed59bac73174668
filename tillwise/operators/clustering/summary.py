"""A bounded-size, weighted grid summary of any number of points, built in a single pass.

Points are binned on nested grids, where each level doubles the cell size along one axis. Each task
keeps the finest level that stays within the cell limit, and task summaries are merged the same way.
The result is the finest level that fits the whole dataset, regardless of partitioning. Unlike a
sample, it accounts for every point, including extreme outliers.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.execution import estimate_task_count
from tillwise.functions import blocks
from tillwise.tasks import map_partitions

# At level 0 a cell is 2 ** -60 wide.
_FINEST_EXPONENT = -60
_DIRECT_MERGE_TASKS = 64
_SCHEMA = "member array<double>, total array<double>, weight double, level bigint"


@dataclass(frozen=True)
class GridSummary:
    """The mean and point count of each non-empty grid cell."""

    means: np.ndarray
    weights: np.ndarray
    keys: np.ndarray
    level: int

    def __len__(self) -> int:
        return len(self.weights)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return each point's cell index. Only valid for points included in the summary."""
        return np.searchsorted(self.keys, _cell_keys(points, self.level))


def build_grid_summary(points: DataFrame, max_cells: int) -> GridSummary:
    """Aggregate the points into at most ``max_cells`` grid cells.

    Each distinct point gets its own cell if they all fit. Otherwise the summary has more than
    ``max_cells / 3`` cells.
    """

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = []
        for batch in batches:
            merged = [_merge_summaries([*merged, batch], max_cells)]
        yield from merged

    cells = points.selectExpr(
        "features AS member", "features AS total", "1D AS weight", "0L level"
    )
    cells = map_partitions(cells, merge_batches, _SCHEMA)
    if (n_tasks := estimate_task_count(points)) > _DIRECT_MERGE_TASKS:
        cells = map_partitions(
            cells.repartition(isqrt(n_tasks)), merge_batches, _SCHEMA
        )
    cells = map_partitions(cells.repartition(1), merge_batches, _SCHEMA).toArrow()

    weights = cells["weight"].to_numpy()
    level = max(cells["level"].to_pylist(), default=0)
    keys = _cell_keys(blocks.to_matrix(cells["member"]), level)
    return GridSummary(
        blocks.to_matrix(cells["total"]) / weights[:, None], weights, keys, level
    )


def _merge_summaries(batches: list[pa.RecordBatch], max_cells: int) -> pa.RecordBatch:
    members = np.vstack([blocks.to_matrix(batch["member"]) for batch in batches])
    totals = np.vstack([blocks.to_matrix(batch["total"]) for batch in batches])
    weights = np.concatenate([batch["weight"].to_numpy() for batch in batches])
    level = max(int(batch["level"].to_numpy().max()) for batch in batches)

    def is_within_limit(candidate: int) -> bool:
        return (
            len(blocks.find_run_starts(np.sort(_cell_keys(members, candidate))))
            <= max_cells
        )

    if not is_within_limit(level):
        max_level = members.shape[1] * (
            np.frexp(np.abs(members).max())[1] - _FINEST_EXPONENT + 1
        )
        level += bisect_left(range(level, max_level), True, key=is_within_limit)
    _, first_idx, cell_idx = np.unique(
        _cell_keys(members, level), return_index=True, return_inverse=True
    )
    return pa.record_batch(
        {
            "member": blocks.from_matrix(members[first_idx]),
            "total": blocks.from_matrix(
                blocks.sum_by_group(cell_idx, totals, len(first_idx))
            ),
            "weight": np.bincount(cell_idx, weights),
            "level": np.full(len(first_idx), level),
        }
    )


def _cell_keys(points: np.ndarray, level: int) -> np.ndarray:
    keys = np.zeros(len(points), dtype=np.uint64)
    for axis, values in enumerate(points.T):
        exponent = _FINEST_EXPONENT + (level + axis) // points.shape[1]
        bins = np.trunc(np.ldexp(values, -exponent)) + 0.0
        keys = blocks.hash_uint64(keys ^ bins.view(np.uint64))
    return keys

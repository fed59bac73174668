"""Ward merges within a single size-bounded block of clusters.

Merging two clusters raises the total squared distance by a *cost* of d² / (1/a + 1/b), for sizes a
and b and centres d apart. The merge height is the square root of twice the cost.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwise.functions import blocks
from tillwise.operators.clustering.regions import iter_neighbour_blocks


@dataclass
class ClusterBlock:
    """Clusters in ascending order of id, each with the height of its latest merge."""

    ids: np.ndarray
    sizes: np.ndarray
    centres: np.ndarray
    heights: np.ndarray

    @classmethod
    def from_rows(cls, rows: pa.Table) -> "ClusterBlock":
        rows = rows.sort_by("id")
        ids, sizes, heights = (
            rows[name].to_numpy().copy() for name in ("id", "weight", "height")
        )
        return cls(ids, sizes, blocks.to_matrix(rows["features"]).copy(), heights)

    def __getitem__(self, rows) -> "ClusterBlock":
        return ClusterBlock(
            self.ids[rows], self.sizes[rows], self.centres[rows], self.heights[rows]
        )

    def __len__(self) -> int:
        return len(self.ids)

    def cheapest_among(
        self, candidates: "ClusterBlock", self_indices: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each cluster's nearest neighbour index and Ward cost; ties go to the lowest id."""
        nearest = np.zeros(len(self), dtype=np.int64)
        costs = np.full(len(self), np.inf)

        def search_radii() -> np.ndarray:
            return np.sqrt(costs * (1 / self.sizes + 1 / candidates.sizes.min()))

        for rows, columns in iter_neighbour_blocks(
            self.centres, candidates.centres, search_radii
        ):
            cost_matrix = blocks.squared_distances(
                self.centres[rows], candidates.centres.take(columns, 0)
            )
            cost_matrix /= np.add.outer(
                1 / self.sizes[rows], 1 / candidates.sizes[columns]
            )
            if self_indices is not None:
                cost_matrix[self_indices[rows, None] == columns] = np.inf
            neighbour = columns[cost_matrix.argmin(axis=1)]
            cost = cost_matrix.min(axis=1)
            improved = np.where(
                cost == costs[rows], neighbour < nearest[rows], cost < costs[rows]
            )
            nearest[rows[improved]], costs[rows[improved]] = (
                neighbour[improved],
                cost[improved],
            )
        return nearest, costs

    def absorb(self, left: np.ndarray, right: np.ndarray, costs: np.ndarray) -> None:
        """Merge the clusters at indices ``right`` into those at ``left``, in place."""
        left_sizes = self.sizes[left, None]
        right_sizes = self.sizes[right, None]
        weighted_sums = (
            left_sizes * self.centres[left] + right_sizes * self.centres[right]
        )
        self.centres[left] = weighted_sums / (left_sizes + right_sizes)
        self.sizes[left] += self.sizes[right]
        # Keep heights monotonic: rounding error must not put a merge below its children.
        child_heights = np.maximum(self.heights[left], self.heights[right])
        self.heights[left] = np.maximum(np.sqrt(2 * costs), child_heights)


@dataclass(frozen=True)
class BlockResult:
    """Completed merges, remaining clusters, and their nearest neighbours within the block."""

    merges: pa.Table
    left_over: ClusterBlock
    partners: np.ndarray
    costs: np.ndarray


def merge_block(
    block: ClusterBlock, min_outside_cost: Callable[[ClusterBlock], np.ndarray | float]
) -> BlockResult:
    """Repeatedly merge mutual nearest neighbours that no cluster outside the block could affect.

    ``min_outside_cost`` returns a lower bound on each cluster's cost of merging outside the block.
    """
    nearest = np.zeros(len(block), dtype=np.int64)
    costs = np.zeros(len(block))
    stale, merges = np.arange(len(block)), []
    while True:
        nearest[stale], costs[stale] = block[stale].cheapest_among(block, stale)
        indices = np.arange(len(block))
        is_resolved = costs < min_outside_cost(block)
        is_mutual = (nearest[nearest] == indices) & (indices < nearest)
        left = np.flatnonzero(is_mutual & is_resolved & is_resolved[nearest])
        right = nearest[left]
        block.absorb(left, right, costs[left])
        merges.append(
            (block.ids[left], block.ids[right], block.heights[left], block.sizes[left])
        )
        if not len(left):
            if len(stale) == len(block):
                break
            stale = indices
            continue
        # Merging never creates a closer neighbour, so only update clusters whose neighbour merged.
        is_merged = np.isin(indices, [left, right])
        is_active = ~np.isin(indices, right)
        stale = np.flatnonzero(is_merged[nearest][is_active])
        block = block[is_active]
        nearest = (np.cumsum(is_active) - 1)[nearest[is_active]]
        costs = costs[is_active]
    columns = list(map(np.concatenate, zip(*merges)))
    table = pa.table(columns, names=["id", "absorbed", "height", "weight"])
    return BlockResult(table, block, block.ids[nearest], costs)

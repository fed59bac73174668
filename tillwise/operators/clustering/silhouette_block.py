"""Task-local distances from a block of points to the weighted grid cells of a few clusters.

Each cell has a mean, a weight and a ``spread`` (the variance of its points). The mean distance to a
cell's points is at least the distance d to the cell mean, and at most sqrt(d^2 + spread).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillwise.functions import blocks

_TOTALS_PER_CHUNK = 1 << 20
_DISTANCES_PER_PRODUCT = 1 << 18


class ClusterCells:
    """Rows of ``(cluster_no, features, weight, spread)``, grouped by cluster."""

    def __init__(self, cells: pa.Table):
        self.rows = cells = cells.sort_by("cluster_no")
        self._starts = blocks.find_run_starts(cells["cluster_no"].to_numpy())
        self._means = blocks.to_matrix(cells["features"]).astype(float)
        self._weights = cells["weight"].to_numpy()
        self._spreads = cells["spread"].to_numpy()
        self.clusters = cells["cluster_no"].to_numpy()[self._starts]
        self.members = np.add.reduceat(self._weights, self._starts)

    def distance_totals(
        self, points: pa.Table
    ) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
        """Yield chunks of points with lower and upper bounds on their per-cluster distance sums."""
        for rows in blocks.row_slices(
            points.num_rows, len(self.clusters), _TOTALS_PER_CHUNK
        ):
            block = blocks.to_matrix(points["features"][rows]).astype(float)
            low = self._totals(block, np.zeros(len(self._means)))
            high = self._totals(block, self._spreads) if self._spreads.any() else low
            yield points[rows], low, high

    def mutual_totals(
        self, points: pa.Table
    ) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
        """Compute distance sums in both directions from a single distance matrix.

        Each cell must be a single weighted point. Yields chunks of ``points`` with their total
        distance to each cluster, and each cell's total distance to the chunk.
        """
        for rows in blocks.row_slices(
            points.num_rows, len(self.clusters), _TOTALS_PER_CHUNK
        ):
            block = blocks.to_matrix(points["features"][rows]).astype(float)
            weights = points["weight"][rows].to_numpy().astype(float)
            forward = np.empty((len(block), len(self.clusters)))
            reverse = np.zeros(len(self._means))
            for block_rows, distances in self._distances(block, self._spreads):
                forward[block_rows] = np.add.reduceat(distances, self._starts, axis=1)
                reverse += weights[block_rows] @ distances
            yield points[rows], forward, reverse / self._weights

    def silhouette_totals(self, points: pa.Table) -> Iterator[pa.Table]:
        """Yield per-cluster bounds on the points' silhouette sum. Needs all of a model's cells."""
        for chunk, low, high in self.distance_totals(points):
            labels = np.searchsorted(self.clusters, chunk["cluster_no"])
            n_clusters = len(self.clusters)
            yield pa.table(
                {
                    "cluster_no": self.clusters,
                    "members": np.bincount(labels, minlength=n_clusters),
                    "low": np.bincount(
                        labels, self._silhouettes(labels, high, low), n_clusters
                    ),
                    "high": np.bincount(
                        labels, self._silhouettes(labels, low, high), n_clusters
                    ),
                }
            )

    def _silhouettes(
        self, labels: np.ndarray, intra_sums: np.ndarray, inter_sums: np.ndarray
    ) -> np.ndarray:
        is_own_cluster = labels[:, None] == np.arange(len(self.clusters))
        intra_dist = intra_sums[is_own_cluster] / np.maximum(
            self.members[labels] - 1, 1
        )
        inter_dist = np.where(is_own_cluster, np.inf, inter_sums / self.members).min(
            axis=1
        )
        valid = (
            (self.members[labels] > 1)
            & (intra_dist != inter_dist)
            & np.isfinite(inter_dist)
        )
        max_dist = np.maximum(intra_dist, inter_dist)
        return np.divide(
            inter_dist - intra_dist, max_dist, out=np.zeros(len(labels)), where=valid
        )

    def _totals(self, points: np.ndarray, spreads: np.ndarray) -> np.ndarray:
        """Sum :meth:`_distances` over each cluster's cells, for each point."""
        totals = np.empty((len(points), len(self.clusters)))
        for rows, distances in self._distances(points, spreads):
            totals[rows] = np.add.reduceat(distances, self._starts, axis=1)
        return totals

    def _distances(
        self, points: np.ndarray, spreads: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield weight * sqrt(d^2 + spread) for every point and cell, in chunks of points.

        A single matrix product gives the squared values. It loses precision for very close points,
        so those pairs are recomputed directly. When the cells only provide bounds anyway, float32
        is accurate enough and more than twice as fast.
        """
        dtype = np.float32 if self._spreads.any() else np.float64
        origin = np.median(self._means, axis=0)
        sq_weights = self._weights.astype(float) ** 2
        probes = points - origin
        targets = self._means - origin
        sq_norms = (targets**2).sum(axis=1)
        lhs = np.column_stack([probes, (probes**2).sum(axis=1), np.ones(len(probes))])
        rhs = (
            np.vstack([-2 * targets.T, np.ones(len(targets)), sq_norms + spreads])
            * sq_weights
        )
        threshold = np.sqrt(np.finfo(dtype).eps) * sq_norms * sq_weights
        lhs, rhs, threshold = (x.astype(dtype) for x in (lhs, rhs, threshold))
        for rows in blocks.row_slices(
            len(probes), len(targets), _DISTANCES_PER_PRODUCT
        ):
            sq_dists = lhs[rows] @ rhs
            point_idx, cell_idx = np.divmod(
                np.flatnonzero(sq_dists <= threshold), len(targets)
            )
            recomputed = ((points[rows][point_idx] - self._means[cell_idx]) ** 2).sum(
                axis=1
            )
            sq_dists[point_idx, cell_idx] = (
                recomputed + spreads[cell_idx]
            ) * sq_weights[cell_idx]
            yield rows, np.sqrt(sq_dists, out=sq_dists)

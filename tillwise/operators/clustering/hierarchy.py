"""Build the top levels of a Ward-like hierarchy in two passes, regardless of input size.

A Ward tree is built over the cells of a grid summary. The finest requested level is then refined
with Lloyd's algorithm on the combined cost of all levels, which keeps them nested and usually gives
a lower cost than the exact greedy tree. The process is repeated from a k-means initialization, and
the hierarchy whose worst level is closest to the k-means cost is selected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.execution import create_local_df
from tillwise.functions import blocks
from tillwise.operators.clustering.kmeans import MAX_ITERATIONS, solve_weighted
from tillwise.operators.clustering.summary import GridSummary, build_grid_summary
from tillwise.operators.clustering.ward_block import ClusterBlock, merge_block
from tillwise.operators.components import find_block_components
from tillwise.tasks import make_arrow_udf
from tillwise.workspace import materialize

SUMMARY_CELLS = 3_000


def fit_nested_segments(
    points: DataFrame, max_k: int = 8, seed: int = 0, summary_cells: int = SUMMARY_CELLS
) -> DataFrame:
    """Return nested cluster assignments ``(k, id, cluster_no)``.

    k ranges from 2 to ``max_k``, capped at the number of distinct points.
    """
    spark = points.sparkSession
    summary = build_grid_summary(points, max(summary_cells, 3 * max_k))
    num_leaves = min(max_k, len(summary))
    if num_leaves < 2:
        return create_local_df(spark, [], "k int, id bigint, cluster_no int")
    leaves, levels = find_best_hierarchy(summary, num_leaves, seed)

    def assign_leaves(features: pa.Array) -> pa.Array:
        return pa.array(leaves[summary.locate(blocks.to_matrix(features))])

    assignments = points.select(
        "id", make_arrow_udf(assign_leaves, "bigint")("features").alias("leaf")
    )
    assignments = materialize(assignments, "leaves")
    leaf_min_ids = (
        assignments.groupBy("leaf")
        .agg(F.min("id").alias("first"))
        .orderBy("first")
        .take(num_leaves)
    )
    rows = []
    for k, groups in enumerate(levels, start=2):
        cluster_numbers: dict[int, int] = {}
        rows += [
            (leaf, k, cluster_numbers.setdefault(groups[leaf], len(cluster_numbers)))
            for leaf, _ in leaf_min_ids
        ]
    cluster_lookup = create_local_df(spark, rows, "leaf bigint, k int, cluster_no int")
    return assignments.join(cluster_lookup, "leaf").select("k", "id", "cluster_no")


def find_best_hierarchy(
    summary: GridSummary, num_leaves: int, seed: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each cell's leaf, and each leaf's group for every k from 2 to ``num_leaves``."""
    cells, weights = summary.means, summary.weights
    kmeans_solutions = [
        solve_weighted(cells, weights, k, seed) for k in range(2, num_leaves + 1)
    ]
    total_inertia = _compute_inertia(summary, np.zeros(len(summary), dtype=np.int64))
    baseline_costs = (
        np.array([cost for _, _, cost in kmeans_solutions]) + 1e-9 * total_inertia
    )

    candidates = []
    for initial_leaves in (
        _cut_ward_tree(cells, weights, num_leaves)[-1],
        kmeans_solutions[-1][1],
    ):
        if len(np.unique(initial_leaves)) == num_leaves:
            levels = _cut_ward_tree(
                _means(summary, initial_leaves),
                np.bincount(initial_leaves, weights),
                num_leaves,
            )
            candidates += [
                (initial_leaves, levels),
                (
                    _refine_leaf_assignments(
                        summary, initial_leaves, levels, baseline_costs
                    ),
                    levels,
                ),
            ]

    def max_cost_ratio(candidate: tuple[np.ndarray, list[np.ndarray]]) -> float:
        leaves, levels = candidate
        return max(
            [_compute_inertia(summary, groups[leaves]) for groups in levels]
            / baseline_costs
        )

    return min(candidates, key=max_cost_ratio)


def _cut_ward_tree(
    centres: np.ndarray, sizes: np.ndarray, max_k: int
) -> list[np.ndarray]:
    """Build a Ward tree over the clusters and return their labels for k from 2 to ``max_k``."""
    cluster_ids = np.arange(len(sizes))
    block = ClusterBlock(
        cluster_ids, sizes.copy(), centres.copy(), np.zeros(len(sizes))
    )
    merges = merge_block(block, lambda _: np.inf).merges.sort_by("height")
    cuts = []
    for k in range(2, max_k + 1):
        applied = merges[: len(sizes) - k]
        _, roots = find_block_components(
            np.append(cluster_ids, applied["id"]),
            np.append(cluster_ids, applied["absorbed"]),
        )
        cuts.append(np.unique(roots, return_inverse=True)[1])
    return cuts


def _refine_leaf_assignments(
    summary: GridSummary,
    leaves: np.ndarray,
    levels: list[np.ndarray],
    baseline_costs: np.ndarray,
) -> np.ndarray:
    """Iteratively reassign each cell to the leaf with the lowest relative cost over all levels."""
    cells = summary.means
    for _ in range(MAX_ITERATIONS):
        costs = sum(
            blocks.squared_distances(_means(summary, groups[leaves]), cells)[groups]
            / baseline_cost
            for groups, baseline_cost in zip(levels, baseline_costs)
        )
        new_leaves = costs.argmin(axis=0)
        if np.array_equal(new_leaves, leaves) or len(np.unique(new_leaves)) < len(
            costs
        ):
            break
        leaves = new_leaves
    return leaves


def _means(summary: GridSummary, labels: np.ndarray) -> np.ndarray:
    cluster_weights = np.bincount(labels, summary.weights)
    totals = blocks.sum_by_group(
        labels, summary.means * summary.weights[:, None], len(cluster_weights)
    )
    return totals / cluster_weights[:, None]


def _compute_inertia(summary: GridSummary, labels: np.ndarray) -> float:
    offsets = summary.means - _means(summary, labels)[labels]
    return float(summary.weights @ (offsets**2).sum(axis=1))

"""K-means clustering that fits one or more models at a time.

Each Lloyd iteration is a single aggregation shared by all models. Centres are initialized from the
best of several solutions on a grid summary of the points, so the fit is close to optimal, needs
only one or two passes over the data and, unlike MLlib's single initialization, does not depend on
partitioning.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, posexplode

from tillwise.functions import blocks
from tillwise.operators.clustering.centres import Centres
from tillwise.operators.clustering.points import TooFewPointsError
from tillwise.operators.clustering.summary import build_grid_summary
from tillwise.tasks import map_partitions

MAX_ITERATIONS = 300
# Convergence threshold for the total squared centre shift, relative to the mean feature variance.
TOLERANCE = 1e-4
SUMMARY_CELLS = 4_096
NUM_INITIALIZATIONS = 8
DRAWS_PER_CENTRE = 3
# K-means on a summary compares every cell with every centre. Above this many pairs, centres are
# initialized by bisection instead.
MAX_SOLVED_PAIRS = 2_000_000


@dataclass(frozen=True)
class KMeansFit:
    """Cluster centres, with each cluster's size, mean and sum of squared distances."""

    centres: Centres
    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray
    iterations: int

    def moved(self) -> Centres:
        """Return the centres updated to their cluster means. Empty clusters keep their centre."""
        return Centres.of(self.means, self.centres.numbers)

    def has_settled(self, tolerance: float) -> bool:
        """Check convergence by comparing the next centre shift with the mean feature variance.

        The variance is derived from the existing per-cluster aggregates.
        """
        if not self.sizes.any():
            return True
        sq_shifts = ((self.means - self.centres.positions) ** 2).sum(axis=1)
        global_mean = np.average(self.means, axis=0, weights=self.sizes)
        sq_deviations = ((self.means - global_mean) ** 2).sum(axis=1)
        total_inertia = max(
            0.0, self.costs.sum() + self.sizes @ (sq_deviations - sq_shifts)
        )
        return (
            sq_shifts.sum()
            <= tolerance * total_inertia / self.sizes.sum() / self.centres.dimensions
        )


def fit_kmeans(points: DataFrame, k: int = 2, seed: int = 0, **options) -> KMeansFit:
    """Fit ``k`` non-empty clusters, numbered in ascending order of their centres."""
    fits = fit_kmeans_per_k(points, [k], seed, **options)
    if k not in fits:
        raise TooFewPointsError(f"{k} clusters need at least as many distinct points")
    return fits[k]


def fit_kmeans_per_k(
    points: DataFrame,
    ks: Iterable[int],
    seed: int = 0,
    *,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
    summary_cells: int = SUMMARY_CELLS,
) -> dict[int, KMeansFit]:
    """Fit a model for each k that does not exceed the number of distinct points."""
    ks = sorted(set(ks))
    if not ks:
        return {}
    if ks[0] < 1:
        raise ValueError("the number of clusters must be at least 1")
    summary = build_grid_summary(points, max(summary_cells, 3 * ks[-1]))
    active_models = {
        str(k): _sort_centres(_init_centres(summary.means, summary.weights, k, seed))
        for k in ks
        if k <= len(summary)
    }
    fits = {}
    for iteration in range(1, max_iterations + 1):
        current_fits = evaluate_centres(points, active_models, iteration)
        active_models = {}
        for name, fit in current_fits.items():
            fits[int(name)] = fit
            if not fit.sizes.all():
                active_models[name] = _relocate_empty_centres(points, fit)
            elif len(summary) > 1 and not fit.has_settled(tolerance):
                active_models[name] = _sort_centres(fit.means)
    return fits


def warm_start(
    points: DataFrame,
    models: Mapping[str, Centres],
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[str, KMeansFit]:
    """Refit each model from its existing centres so that cluster numbers stay stable."""
    active_models = dict(models)
    converged = set()
    fits = {}
    for iteration in range(max_iterations + 1):
        current_fits = evaluate_centres(points, active_models, iteration)
        active_models = {}
        for name, fit in current_fits.items():
            fits[name] = fit
            if name not in converged:
                active_models[name] = fit.moved()
                if fit.has_settled(tolerance):
                    converged.add(name)
    return fits


def evaluate_centres(
    points: DataFrame, models: Mapping[str, Centres], iterations: int = 0
) -> dict[str, KMeansFit]:
    """Evaluate all models in one pass. Each task emits only a few partial sums per centre."""
    if not models:
        return {}

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(models, 0)
        for batch in batches:
            features = blocks.to_matrix(batch["features"])
            for name, centres in models.items():
                centre_indices, sq_distances = centres.closest(features)
                values = np.column_stack(
                    [np.ones(len(features)), sq_distances, features]
                )
                totals[name] += blocks.sum_by_group(
                    centre_indices, values, len(centres.numbers)
                )
        for name, total in totals.items():
            yield pa.record_batch(
                {"model": [name], "totals": [np.ravel(total).astype(float)]}
            )

    partials = map_partitions(
        points.select("features"),
        aggregate_partition,
        "model string, totals array<double>",
    )
    summed = (
        partials.select("model", posexplode("totals"))
        .groupBy("model", "pos")
        .sum("col")
    )
    totals = {
        name: np.zeros((len(m.numbers), 2 + m.dimensions)) for name, m in models.items()
    }
    for name, index, value in summed.collect():
        totals[name].flat[index] = value
    fits = {}
    for name, centres in models.items():
        sizes, costs, sums = np.split(totals[name], [1, 2], axis=1)
        means = np.divide(sums, sizes, out=np.array(centres.positions), where=sizes > 0)
        fits[name] = KMeansFit(
            centres, sizes[:, 0].astype(np.int64), means, costs[:, 0], iterations
        )
    return fits


def solve_weighted(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the centres, labels and cost of the best of several k-means runs on summary cells."""
    runs = (
        _run_lloyd(cells, weights, initial_centres)
        for initial_centres in _starts(cells, weights, k, seed)
    )
    return min(runs, key=lambda run: run[2])


def _init_centres(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Initialize centres by k-means on the summary if cheap, otherwise by greedy bisection."""
    if k * len(cells) <= MAX_SOLVED_PAIRS:
        return solve_weighted(cells, weights, k, seed)[0]

    def make_heap_entry(indices: np.ndarray) -> tuple:
        gain, sides = (
            _find_best_split(cells[indices], weights[indices])
            if len(indices) > 1
            else (-1.0, [])
        )
        return -gain, indices[0], indices, sides

    heap = [make_heap_entry(np.arange(len(cells)))]
    while len(heap) < k:
        *_, indices, sides = heappop(heap)
        for side in sides:
            heappush(heap, make_heap_entry(indices[side]))
    return _means(cells, weights, [indices for _, _, indices, _ in heap])


def _starts(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield initial centres sampled with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    For k = 2, also yield the centres of the best split along the principal axis.
    """
    if k == 2:
        yield _means(cells, weights, _find_best_split(cells, weights)[1])
    rng = np.random.default_rng(seed)
    for _ in range(NUM_INITIALIZATIONS):
        centre_indices = []
        min_sq_distances = np.inf
        sampling_weights = weights
        for _ in range(k):
            candidates = rng.choice(
                len(cells),
                DRAWS_PER_CENTRE if centre_indices else 1,
                p=sampling_weights / sampling_weights.sum(),
            )
            sq_distances = np.minimum(
                min_sq_distances, blocks.squared_distances(cells[candidates], cells)
            )
            best = (sq_distances @ weights).argmin()
            centre_indices.append(candidates[best])
            min_sq_distances = sq_distances[best]
            sampling_weights = sq_distances[best] * weights
        yield cells[centre_indices]


def _find_best_split(
    cells: np.ndarray, weights: np.ndarray
) -> tuple[float, list[np.ndarray]]:
    """Return the cost reduction and each side's indices for the best principal-axis split.

    The split is optimal for collinear points.
    """
    centred = cells - np.average(cells, axis=0, weights=weights)
    principal_axis = np.linalg.eigh(centred.T @ (centred * weights[:, None]))[1][:, -1]
    order = np.argsort(centred @ principal_axis)
    cum_weights = np.cumsum(weights[order])
    cum_sums = np.cumsum((centred * weights[:, None])[order], axis=0)
    gains = (cum_sums[:-1] ** 2).sum(axis=1) / (
        cum_weights[:-1] * (cum_weights[-1] - cum_weights[:-1])
    )
    return gains.max() * cum_weights[-1], np.split(order, [gains.argmax() + 1])


def _means(
    cells: np.ndarray, weights: np.ndarray, sides: list[np.ndarray]
) -> np.ndarray:
    return np.array(
        [np.average(cells[side], axis=0, weights=weights[side]) for side in sides]
    )


def _run_lloyd(
    cells: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    labels = None
    weighted_cells = cells * weights[:, None]
    for _ in range(MAX_ITERATIONS):
        sq_distances = blocks.squared_distances(centres, cells)
        previous_labels = labels
        labels = sq_distances.argmin(axis=0)
        if np.array_equal(previous_labels, labels):
            break
        cluster_weights = np.bincount(labels, weights, len(centres))[:, None]
        sums = blocks.sum_by_group(labels, weighted_cells, len(centres))
        centres = np.divide(
            sums, cluster_weights, out=centres.copy(), where=cluster_weights > 0
        )
    return centres, labels, float(weights @ sq_distances.min(axis=0))


def _sort_centres(positions: np.ndarray) -> Centres:
    return Centres.of(sorted(map(tuple, positions)))


def _relocate_empty_centres(points: DataFrame, fit: KMeansFit) -> Centres:
    """Move the centres of empty clusters to the distinct points farthest from any centre."""
    positions = np.array(fit.centres.positions)
    empty_indices = np.flatnonzero(fit.sizes == 0)
    distinct_points = (
        points.select("features")
        .distinct()
        .withColumn("gap", fit.centres.nearest().squared)
    )
    farthest = distinct_points.orderBy(desc("gap"), "features").take(len(empty_indices))
    positions[empty_indices] = [row["features"] for row in farthest]
    return _sort_centres(positions)

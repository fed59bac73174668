"""Nearest-neighbour search over dense vectors by cosine similarity.

Vectors are clustered into cells around a bounded number of centroids, and each query probes only
some cells. Exact search prunes cells using the triangle inequality. Approximate search probes as
many of the nearest cells as needed to reach the target recall, measured on a sample. It uses small
cells to limit comparisons, and groups them into large partitions so that each vector is shuffled to
few tasks. Tiles are scored by matrix multiplication, and only each tile's top matches are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from tillwise.frames import top_k_per_group, with_column_evaluated_once
from tillwise.functions import blocks
from tillwise.functions.numbers import SCORE_TOLERANCE
from tillwise.operators.clustering.points import sample_points
from tillwise.operators.similarity import lists
from tillwise.operators.tiles import union_probes_and_targets, map_large_cells
from tillwise.tasks import make_arrow_udf, map_partitions
from tillwise.workspace import materialize

TILE_ROWS = 16_384
MAX_CELLS = 4_096
# Approximate search uses CELLS_PER_ROOT * sqrt(vector count) cells.
CELLS_PER_ROOT = 4
SAMPLE_PER_CELL = 32
RECALL_SAMPLE_SIZE = 256
_ANGLE_SLACK = 1e-6
_SCORES_PER_MATMUL = 1 << 19
_TARGETS_PER_PRODUCT = 2_048
_NO_THRESHOLD = -2.0


def find_dense_neighbours(
    vectors: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Rank the ``k`` nearest neighbours of each ``(id, features)`` row. Zero vectors score 0."""
    duplicates = lists.Copies.collapse(vectors, ["features"], keep=k + 1)
    deduplicated = materialize(duplicates.kept, "distinct")
    count = deduplicated.count()
    index = _CellIndex(deduplicated, count, ceil(count / tile_rows), tile_rows)
    top_matches = index.search(index.homes.where("asks"), k + 1)
    if len(index.directions) > 1:
        top_matches = materialize(top_matches, "seeds")
        queries = index.homes.where("asks").join(
            lists.get_score_thresholds(top_matches, k + 1), "id", "left"
        )
        probes = index.promising_visits(queries.fillna(_NO_THRESHOLD, ["bar"]))
        top_matches = index.search(probes, k + 1, known=top_matches)
    return duplicates.share_lists(duplicates.as_lists(top_matches), k)


def find_approximate_dense_neighbours(
    vectors: DataFrame, k: int, recall: float = 0.85, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Approximate :func:`find_dense_neighbours`, achieving roughly the given ``recall``."""
    duplicates = lists.Copies.collapse(vectors, ["features"], keep=k + 1)
    deduplicated = materialize(duplicates.kept, "distinct")
    count = deduplicated.count()
    index = _CellIndex(deduplicated, count, CELLS_PER_ROOT * isqrt(count), tile_rows)
    top_matches = index.search_closest(index.cells_needed(k + 1, recall), k + 1)
    return duplicates.share_lists(duplicates.as_lists(top_matches), k)


class _CellIndex:
    """Inverted file (IVF) index with unit-length centroids in ``directions``.

    ``homes`` holds each vector with its assigned ``cell`` and its ``angle`` to that centroid.
    """

    def __init__(self, vectors: DataFrame, count: int, num_cells: int, tile_rows: int):
        num_cells = max(1, min(num_cells, MAX_CELLS, count))
        self.count = count
        self.tile_rows = tile_rows
        self.homes = vectors.selectExpr("*", "0L AS cell", "0D AS angle")
        self.directions = np.zeros((1, 0))
        if num_cells == 1:
            return
        sample = sample_points(vectors, count, num_cells * SAMPLE_PER_CELL)
        centroids = _fit_spherical_kmeans(
            _to_unit_vectors(sample["features"]), num_cells
        )
        # Number nearby cells consecutively so that they tend to share a partition.
        coarse_labels = _find_nearest_cells(
            centroids, _fit_spherical_kmeans(centroids, isqrt(num_cells))
        )[0]
        self.directions = centroids = centroids[
            np.argsort(coarse_labels, kind="stable")
        ]

        def assign_cells(features: pa.Array) -> pa.Array:
            cell, cosine = _find_nearest_cells(_to_unit_vectors(features), centroids)
            return pa.StructArray.from_arrays([cell, _angle(cosine)], ["cell", "angle"])

        assignment = make_arrow_udf(assign_cells, "cell bigint, angle double")(
            "features"
        )
        assigned = with_column_evaluated_once(vectors, "home", assignment).select(
            *vectors.columns, "home.*"
        )
        self.homes = materialize(assigned, "homes")
        self.sizes = np.zeros(num_cells)
        self.radii = np.zeros(num_cells)
        cell_stats = (
            self.homes.where("offered")
            .groupBy("cell")
            .agg(F.count("*"), F.max("angle"))
        )
        for cell, size, radius in cell_stats.take(num_cells):
            self.sizes[cell], self.radii[cell] = size, radius

    def search(
        self, probes: DataFrame, size: int, known: DataFrame | None = None
    ) -> DataFrame:
        """Return each query's top ``size`` matches from its probed cells and ``known`` matches."""
        columns = ("cell", "id", "features")
        rows = union_probes_and_targets(
            probes.select(*columns), self.homes.where("offered").select(*columns)
        )
        kernel = partial(_top_k_in_tile, size)
        matches = map_large_cells(
            rows, self.count, 2 * self.tile_rows, kernel, lists.MATCH_SCHEMA
        )
        matches = matches if known is None else matches.unionByName(known)
        return lists.top_k_distinct_matches(matches, size)

    def promising_visits(self, askers: DataFrame) -> DataFrame:
        """Route each query to the other cells where a match could reach its threshold (``bar``)."""
        radii = self.radii

        def select_cells(
            cosines: np.ndarray, own_cells: np.ndarray, thresholds: np.ndarray
        ) -> np.ndarray:
            min_angles = np.maximum(_angle(cosines) - radii - _ANGLE_SLACK, 0)
            return (np.cos(min_angles) >= thresholds[:, None]) & (
                np.arange(len(radii)) != own_cells[:, None]
            )

        return self._visits(askers, select_cells, 1, "cell", "bar")

    def search_closest(self, nprobe: int, size: int) -> DataFrame:
        """Return each query's top ``size`` matches from its ``nprobe`` nearest cells.

        More cells are probed if those contain fewer than ``size`` targets.
        """
        queries = self.homes.where("asks")
        if len(self.directions) == 1:
            return self.search(queries, size)
        sizes = self.sizes

        def select_cells(cosines: np.ndarray) -> np.ndarray:
            order = np.argsort(-cosines, axis=1, kind="stable")
            cell_mask = np.cumsum(sizes[order], axis=1) - sizes[order] < size
            cell_mask[:, :nprobe] = True
            return np.take_along_axis(cell_mask, order.argsort(axis=1), axis=1)

        cells_per_partition = max(1, self.tile_rows * len(sizes) // self.count)
        targets = self.homes.where("offered").selectExpr(
            "id",
            "features",
            f"cell div {cells_per_partition} AS cell",
            "array(int(cell)) AS cells",
        )
        rows = union_probes_and_targets(
            self._visits(queries, select_cells, cells_per_partition), targets
        )
        kernel = partial(_top_k_in_partition, size)
        matches = map_large_cells(
            rows, self.count, 2 * self.tile_rows, kernel, lists.MATCH_SCHEMA
        )
        return lists.top_k_distinct_matches(matches, size)

    def cells_needed(self, size: int, recall: float) -> int:
        """Estimate how many cells to probe to reach ``recall``, from a sample's exact neighbours."""
        if len(self.directions) == 1:
            return 1
        sample = sample_points(
            self.homes, self.count, RECALL_SAMPLE_SIZE, seed=1
        ).sort_by("id")

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                targets = pa.table(batch).sort_by("id")
                for matches in _top_k_in_tile(size, sample, targets):
                    rows = np.searchsorted(targets["id"], matches["other_id"])
                    yield from matches.append_column(
                        "cell", targets["cell"].take(rows)
                    ).to_batches()

        candidates = self.homes.where("offered").select("id", "features", "cell")
        matches = map_partitions(
            candidates, search_brute_force, f"{lists.MATCH_SCHEMA}, cell bigint"
        )
        ground_truth = top_k_per_group(
            matches.where("id != other_id"), ["id"], lists.match_sort_order(), size - 1
        )
        ground_truth = ground_truth.toArrow()
        query_rows = np.searchsorted(sample["id"], ground_truth["id"])
        cosines = _to_unit_vectors(sample["features"])[query_rows] @ self.directions.T
        true_cell_cosines = cosines[
            np.arange(len(cosines)), ground_truth["cell"].to_numpy()
        ]
        return ceil(
            np.quantile((cosines >= true_cell_cosines[:, None]).sum(axis=1), recall)
        )

    def _visits(
        self,
        askers: DataFrame,
        select_cells: Callable,
        cells_per_partition: int,
        *columns: str,
    ) -> DataFrame:
        """Route each query to the ``cells`` that ``select_cells`` picks from its centroid cosines.

        Returns one row per query and partition, with the partition number in ``cell``.
        """
        centroids = self.directions

        def route(features: pa.Array, *extra_columns: pa.Array) -> pa.Array:
            vectors, extra_columns, chunks = (
                _to_unit_vectors(features),
                [col.to_numpy() for col in extra_columns],
                [],
            )
            for rows in blocks.row_slices(
                len(vectors), len(centroids), _SCORES_PER_MATMUL
            ):
                cell_mask = select_cells(
                    vectors[rows] @ centroids.T, *(col[rows] for col in extra_columns)
                )
                chunks.append(_group_cells_by_partition(cell_mask, cells_per_partition))
            return pa.concat_arrays(chunks)

        route_udf = make_arrow_udf(
            route, "array<struct<cell: bigint, cells: array<int>>>"
        )
        routed = askers.select(
            "id", "features", route_udf("features", *columns).alias("route")
        )
        return materialize(routed, "visits").select("id", "features", inline("route"))


def _group_cells_by_partition(
    cell_mask: np.ndarray, cells_per_partition: int
) -> pa.Array:
    rows, cells = np.nonzero(cell_mask)
    starts = blocks.find_run_starts(
        rows * cell_mask.shape[1] + cells // cells_per_partition
    )
    cell_lists = blocks.from_ragged(
        np.diff(starts, append=len(cells)), cells.astype(np.int32)
    )
    partitions = pa.StructArray.from_arrays(
        [cells[starts] // cells_per_partition, cell_lists], ["cell", "cells"]
    )
    return blocks.from_ragged(
        np.bincount(rows[starts], minlength=len(cell_mask)), partitions
    )


def _to_unit_vectors(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _normalize_rows(blocks.to_matrix(features).astype(np.float64))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _find_nearest_cells(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    slices = blocks.row_slices(len(vectors), len(centroids), _SCORES_PER_MATMUL)
    cells = np.concatenate(
        [(vectors[rows] @ centroids.T).argmax(axis=1) for rows in slices]
    )
    return cells, np.einsum("ij,ij->i", vectors, centroids[cells])


def _fit_spherical_kmeans(
    sample: np.ndarray, num_cells: int, iterations: int = 8
) -> np.ndarray:
    """Fit spherical k-means to a randomly ordered sample. Any centroids give a correct search."""
    centroids = sample[:num_cells]
    for _ in range(iterations):
        cluster_sums = blocks.sum_by_group(
            _find_nearest_cells(sample, centroids)[0], sample, num_cells
        )
        centroids = _normalize_rows(centroids + cluster_sums)
    return centroids


def _top_k_in_tile(
    size: int, probes: pa.Table, targets: pa.Table
) -> Iterator[pa.Table]:
    all_rows = np.arange(probes.num_rows), np.arange(targets.num_rows)
    yield _top_k_from_candidates(size, probes, targets.sort_by("id"), [all_rows])


def _top_k_in_partition(
    size: int, probes: pa.Table, targets: pa.Table
) -> Iterator[pa.Table]:
    def group_by_cell(rows: pa.Table) -> dict[int, np.ndarray]:
        lengths, cells = blocks.to_ragged(rows["cells"])
        return blocks.grouped(
            cells.to_numpy(), np.arange(len(rows), dtype="i4").repeat(lengths)
        )

    targets = targets.sort_by("id")
    probe_rows = group_by_cell(probes)
    target_rows = group_by_cell(targets)
    candidate_groups = (
        (probe_rows[cell], target_rows[cell])
        for cell in probe_rows
        if cell in target_rows
    )
    yield _top_k_from_candidates(size, probes, targets, candidate_groups)


def _top_k_from_candidates(
    size: int,
    probes: pa.Table,
    targets: pa.Table,
    candidate_groups: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.Table:
    """Return each probe's top ``size`` candidates. ``targets`` must be sorted by ascending id."""
    probe_vectors = _to_unit_vectors(probes["features"])
    target_vectors = _to_unit_vectors(targets["features"])
    top_k = _TopKAccumulator(len(probe_vectors), size)
    for probe_rows, target_rows in candidate_groups:
        for columns in np.array_split(
            target_rows, ceil(len(target_rows) / _TARGETS_PER_PRODUCT)
        ):
            target_matrix = target_vectors[columns].T
            for chunk in blocks.row_slices(
                len(probe_rows), len(columns), _SCORES_PER_MATMUL
            ):
                top_k.offer(
                    probe_rows[chunk],
                    columns,
                    probe_vectors.take(probe_rows[chunk], 0) @ target_matrix,
                )
    left, right, scores = top_k.settle()
    ids = probes["id"].take(left)
    other_ids = targets["id"].take(right)
    return pa.table({"id": ids, "other_id": other_ids, "score": scores})


class _TopKAccumulator:
    """Running top-k columns per row. Only scores that reach the row's threshold are sorted."""

    def __init__(self, rows: int, size: int) -> None:
        self._size = size
        self._bars = np.full(rows, _NO_THRESHOLD)
        self._held = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._unsorted = 0

    def offer(self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray) -> None:
        if (
            len(columns) >= self._size
            and (needs_threshold := self._bars[rows] == _NO_THRESHOLD).any()
        ):
            kth_scores = np.partition(scores[needs_threshold], -self._size, axis=1)[
                :, -self._size
            ]
            self._bars[rows[needs_threshold]] = kth_scores - SCORE_TOLERANCE
        left, right = np.divmod(
            np.flatnonzero(scores >= self._bars[rows, None]), len(columns)
        )
        self._held.append((rows[left], columns[right], scores[left, right]))
        self._unsorted += len(left)
        if self._unsorted > 2 * self._size * len(self._bars):
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compact to the top k and return ``(rows, columns, scores)``. Lower columns win ties."""
        left, right, scores = map(np.concatenate, zip(*self._held))
        order = np.argsort(right)
        top_indices = order[
            blocks.best_per_owner(left[order], scores[order], self._size)
        ]
        left = left[top_indices]
        right = right[top_indices]
        scores = scores[top_indices]
        counts = np.bincount(left, minlength=len(self._bars))
        is_full = counts == self._size
        self._bars[is_full] = scores[np.cumsum(counts)[is_full] - 1] - SCORE_TOLERANCE
        self._held, self._unsorted = [(left, right, scores)], 0
        return left, right, scores

"""Balanced k-d tree partitioning for exact neighbour searches in low dimensions.

A search first runs within each region. Only points whose current search radius crosses the region
boundary are then compared against the other regions within that radius. Splits are fitted on a
sample; they affect how work is distributed, never the result. The number of regions is capped, so
regions grow on very large inputs, and each task then subdivides its region locally.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, col, explode, expr

from tillwise.execution import estimate_task_count
from tillwise.functions import blocks
from tillwise.operators.clustering.points import sample_points
from tillwise.operators.tiles import (
    TileKernel,
    union_probes_and_targets,
    map_tiles,
    with_tiles,
)
from tillwise.tasks import make_arrow_udf, map_groups
from tillwise.workspace import materialize

MAX_REGIONS = 1 << 17
MAX_SAMPLE = 1 << 21
SAMPLE_PER_REGION = 128
# A task compares up to this many pairs by brute force; above that it builds a local k-d tree.
MAX_DIRECT_PAIRS = 1 << 24
INNER_BOX_ROWS = 512
_REGIONS_PER_TASK = 16
_VISIT_TILE_ROWS = 32_768
_BOX_VISITS_PER_STEP = 1 << 21


@dataclass(frozen=True)
class Regions:
    """A k-d tree whose leaves are regions. Node n splits at ``cuts[n]`` along ``axes[n]`` into
    nodes ``children[n]`` and ``children[n] + 1``. For a leaf, ``children[n]`` is 0."""

    children: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, points: DataFrame, count: int, rows: int, seed: int = 0) -> "Regions":
        """Partition ``count`` distinct points into regions of about ``rows`` points each.

        Different seeds produce different splits.
        """
        n_regions = min(ceil(count / rows), MAX_REGIONS)
        sample = sample_points(
            points, count, min(n_regions * SAMPLE_PER_REGION, MAX_SAMPLE), seed
        )
        return cls.grow(blocks.to_matrix(sample["features"]), n_regions, seed)

    @classmethod
    def grow(cls, sample: np.ndarray, max_regions: int, seed: int = 0) -> "Regions":
        """Build a tree of up to ``max_regions`` regions, each with at least one sample point."""
        rng = np.random.default_rng(seed)
        unbounded = np.full(sample.shape[1], np.inf)
        boxes = [(sample, max_regions, -unbounded, unbounded)]
        nodes = []
        for points, n_leaves, low, high in boxes:
            if n_leaves < 2 or not np.ptp(points, axis=0).any():
                nodes.append((0, 0, 0.0))
                continue
            widths = np.diff(np.quantile(points, [0, 0.1, 0.9, 1], axis=0), axis=0)
            axis = int(
                ([1e-3, 1, 1e-3] @ widths * rng.uniform(1, 2, len(low))).argmax()
            )
            n_left = min(max(round(n_leaves * rng.uniform(0.3, 0.7)), 1), n_leaves - 1)
            split = _find_split_value(np.sort(points[:, axis]), n_left / n_leaves)
            is_left = points[:, axis] < split
            axis_mask = np.arange(len(low)) == axis
            n_left = min(max(round(n_leaves * is_left.mean()), 1), n_leaves - 1)
            nodes.append((len(boxes), axis, split))
            boxes.append(
                (points[is_left], n_left, low, np.where(axis_mask, split, high))
            )
            boxes.append(
                (
                    points[~is_left],
                    n_leaves - n_left,
                    np.where(axis_mask, split, low),
                    high,
                )
            )
        children, axes, cuts = map(np.array, zip(*nodes))
        leaves = np.flatnonzero(children == 0)
        lows, highs = (
            np.array([boxes[leaf][bound] for leaf in leaves]) for bound in (2, 3)
        )
        return cls(children, axes, cuts, leaves, lows, highs)

    def __len__(self) -> int:
        return len(self.leaves)

    def touched(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the regions within each point's radius along every axis.

        Returns parallel arrays of point and region indices, sorted by point.
        """
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        while (left_child := self.children[nodes]).any():
            offsets = points[rows, self.axes[nodes]] - self.cuts[nodes]
            is_leaf = left_child == 0
            left = ~is_leaf & (offsets < radii[rows])
            right = ~is_leaf & (offsets >= -radii[rows])
            rows = np.concatenate([rows[is_leaf], rows[left], rows[right]])
            nodes = np.concatenate(
                [nodes[is_leaf], left_child[left], left_child[right] + 1]
            )
        order = np.argsort(rows, kind="stable")
        return rows[order], np.searchsorted(self.leaves, nodes[order])

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the region containing each point."""
        return self.touched(points, np.zeros(len(points)))[1]

    def margins(self, region: int, points: np.ndarray) -> np.ndarray:
        """Return a lower bound on each point's distance to any point outside ``region``."""
        gaps = np.minimum(points - self.lows[region], self.highs[region] - points)
        return np.maximum(gaps.min(axis=1), 0)

    def map_inside(
        self,
        points: DataFrame,
        kernel: Callable[[int, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run ``kernel(region, rows)`` on the rows of each region."""

        def assign_regions(features: pa.Array) -> pa.Array:
            return pa.array(self.homes(blocks.to_matrix(features)))

        def apply_kernel(rows: pa.Table) -> Iterator[pa.Table]:
            yield kernel(rows["cell"][0].as_py(), rows)

        n_tasks = self._tasks(points)
        with_region = points.withColumn(
            "cell", make_arrow_udf(assign_regions, "bigint")("features")
        )
        with_task = with_region.withColumn("task", expr(f"int(cell % {n_tasks})"))
        return map_groups(with_task, n_tasks, ["cell"], apply_kernel, schema)

    def map_across(
        self, probes: DataFrame, targets: DataFrame, kernel: TileKernel, schema: str
    ) -> DataFrame:
        """Run ``kernel(probes, targets)`` in the other regions within each probe's ``radius``.

        Both inputs must hold each row's own region in the ``cell`` column.
        """

        def find_regions(features: pa.Array, radius: pa.Array) -> pa.Array:
            rows, regions = self.touched(
                blocks.to_matrix(features), radius.to_numpy() * (1 + 1e-9)
            )
            return blocks.from_ragged(
                np.bincount(rows, minlength=len(features)), regions
            )

        nearby = make_arrow_udf(find_regions, "array<bigint>")("features", "radius")
        exploded = probes.withColumn("cell", explode(array_remove(nearby, col("cell"))))
        rows = union_probes_and_targets(
            materialize(exploded.drop("radius"), "visits"), targets
        )
        tiled = with_tiles(rows, _VISIT_TILE_ROWS, _VISIT_TILE_ROWS)
        return map_tiles(tiled, kernel, schema, self._tasks(targets))

    def _tasks(self, points: DataFrame) -> int:
        return min(
            len(self), max(estimate_task_count(points), len(self) // _REGIONS_PER_TASK)
        )


def iter_neighbour_blocks(
    probes: np.ndarray, targets: np.ndarray, get_radii: Callable[[], np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield small blocks of probe indices and ascending target indices, with no duplicate pairs.

    Each probe is paired first with the targets in its own region, then with all other targets
    within its radius. ``get_radii()`` is evaluated between the two phases.
    """

    def iter_blocks(
        rows: np.ndarray, columns: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            (rows[chunk], columns)
            for chunk in blocks.row_slices(len(rows), len(columns))
        )

    rows = np.arange(len(probes))
    columns = np.arange(len(targets))
    if len(rows) * len(columns) <= MAX_DIRECT_PAIRS:
        yield from iter_blocks(rows, columns)
        return
    tree = Regions.grow(targets, ceil(len(targets) / INNER_BOX_ROWS))
    region_targets = blocks.grouped(tree.homes(targets), columns)
    probe_regions = tree.homes(probes)
    for region, probe_rows in blocks.grouped(probe_regions, rows).items():
        yield from iter_blocks(probe_rows, region_targets[region])
    radii = get_radii() * (1 + 1e-9)
    for chunk in blocks.row_slices(len(rows), len(tree), _BOX_VISITS_PER_STEP):
        indices, regions = tree.touched(probes[chunk], radii[chunk])
        is_other = regions != probe_regions[chunk][indices]
        for region, probe_rows in blocks.grouped(
            regions[is_other], rows[chunk][indices[is_other]]
        ).items():
            yield from iter_blocks(probe_rows, region_targets[region])


def _find_split_value(values: np.ndarray, share: float) -> float:
    """Return a threshold between two distinct sorted values, close to the ``share`` quantile."""
    run_starts = blocks.find_run_starts(values)[1:]
    index = run_starts[np.abs(run_starts - share * len(values)).argmin()]
    midpoint = values[index - 1] / 2 + values[index] / 2
    return float(midpoint if midpoint > values[index - 1] else values[index])

"""An adaptive spatial tree (generalized octree) for low-dimensional points.

Cubes with too many points are bisected along every axis. Density is estimated from a sample, which
affects only partitioning, never which points are included. Side lengths are powers of two and
corners are integer multiples of them, so cube-relative offsets stay precise despite outliers.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import product
from math import ceil, frexp

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwise.functions import blocks
from tillwise.operators.clustering.points import sample_points
from tillwise.operators.clustering.regions import MAX_SAMPLE

SAMPLE_PER_CUBE = 32
_MAX_CORNER = 1 << 60
_MIN_SIDE = 2.0**-200


class Cubes:
    """A tree of cubes stored as parallel arrays.

    Cube n starts at ``corners[n] * sides[n]`` and holds an estimated fraction ``shares[n]`` of the
    points. ``children[n]`` is the index of its first child, or 0 for a leaf. The root, cube 0, is
    centred on the origin and contains all points. ``leaves`` is ordered for spatial locality.
    """

    def __init__(self, sample: np.ndarray, max_abs_coord: float, leaf_size: int):
        """Build a tree covering ``max_abs_coord``, with up to ``leaf_size`` samples per leaf."""
        self._steps = np.array(list(product((0, 1), repeat=sample.shape[1])))
        cubes = [(0, self._steps[0], 2.0 ** (frexp(max_abs_coord)[1] + 1), len(sample))]
        first_children = {}
        leaves = []
        stack = [(0, sample)]
        while stack:
            cube, points = stack.pop()
            _, corner, side, _ = cubes[cube]
            at_precision_limit = side < _MIN_SIDE or np.abs(corner).max() > _MAX_CORNER
            if cube and (len(points) <= leaf_size or at_precision_limit):
                leaves.append(cube)
                continue
            first_children[cube], child_indices = len(cubes), _child_indices(
                points / (side / 2)
            )
            for child_index, step in enumerate(self._steps):
                child_points = points[child_indices == child_index]
                stack.append((len(cubes), child_points))
                cubes.append(
                    (
                        cube,
                        2 * corner + step if cube else -step,
                        side / 2,
                        len(child_points),
                    )
                )
        self.parents, self.corners, self.sides, counts = map(np.array, zip(*cubes))
        self.shares = (counts + 0.1) / max(len(sample), 1)
        self.leaves = np.array(leaves)
        self.children = np.array(
            [first_children.get(cube, 0) for cube in range(len(cubes))]
        )
        self._crowded_around = {0: np.array([0])}
        for cube in list(first_children)[1:]:
            neighbours = self._touching(cube)
            self._crowded_around[cube] = neighbours[self.children[neighbours] > 0]

    @classmethod
    def fit(
        cls, points: DataFrame, num_points: int, dimensions: int, rows: int
    ) -> "Cubes":
        """Fit a tree to ``num_points`` distinct points, with up to about ``rows`` per leaf."""
        max_abs_coord = points.agg(
            expr("max(array_max(transform(features, x -> abs(x))))")
        ).first()[0]
        leaf_size = min(rows, SAMPLE_PER_CUBE)
        sample = sample_points(
            points, num_points, min(ceil(num_points * leaf_size / rows), MAX_SAMPLE)
        )
        positions = blocks.to_matrix(sample["features"]).astype(float)
        return cls(positions.reshape(-1, dimensions), max_abs_coord, leaf_size)

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each point."""
        cubes = np.zeros(len(points), dtype=np.int64)
        rows = np.arange(len(points))
        while len(rows := rows[self.children[cubes[rows]] > 0]):
            first_children = self.children[cubes[rows]]
            cubes[rows] = first_children + _child_indices(
                points[rows] / self.sides[first_children, None]
            )
        return cubes

    def offsets(self, cube: int, points: np.ndarray) -> np.ndarray:
        """Return the points' coordinates relative to ``cube``, scaled to [0, 1] on each axis."""
        return points / self.sides[cube] - self.corners[cube]

    def around(self, parent: int) -> np.ndarray:
        """Return the children of an internal cube and of its same-size neighbours."""
        first_children = self.children[self._crowded_around[parent]]
        return np.add.outer(first_children, np.arange(len(self._steps))).ravel()

    def partners(self, leaf: int) -> np.ndarray:
        """Return the other leaves that are same-size neighbours of this leaf or of an ancestor.

        Each such pair is reported for only one of its two leaves.
        """
        neighbours = np.concatenate([self._touching(cube) for cube in self._path(leaf)])
        owns_pair = (self.sides[neighbours] > self.sides[leaf]) | (neighbours > leaf)
        return neighbours[owns_pair & (self.children[neighbours] == 0)]

    def carriers(self, leaf: int) -> list[int]:
        """Return the cubes on the leaf-to-root path whose parent has a non-leaf neighbour."""
        return [
            cube for cube in self._path(leaf) if self._has_company(self.parents[cube])
        ]

    def carriers_parents(self) -> np.ndarray:
        """Return the parents of all :meth:`carriers`, ordered by size and then spatial locality."""
        parents = np.array(
            sorted(filter(self._has_company, self._crowded_around)), dtype=np.int64
        )
        return parents[np.argsort(self.sides[parents], kind="stable")]

    def carried(self, leaf_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each of the leaves' :meth:`carriers` with the ``leaf_ids`` indices it covers."""
        rows_by_cube = defaultdict(list)
        for leaf, rows in blocks.grouped(leaf_ids, np.arange(len(leaf_ids))).items():
            for cube in self.carriers(leaf):
                rows_by_cube[cube].append(rows)
        return ((cube, np.concatenate(rows)) for cube, rows in rows_by_cube.items())

    def _has_company(self, parent: int) -> bool:
        return len(self._crowded_around[parent]) > 1

    def _touching(self, cube: int) -> np.ndarray:
        candidates = self.around(self.parents[cube])
        return candidates[
            np.abs(self.corners[candidates] - self.corners[cube]).max(axis=1) <= 1
        ]

    def _path(self, cube: int) -> Iterator[int]:
        while cube:
            yield int(cube)
            cube = self.parents[cube]


def _child_indices(positions: np.ndarray) -> np.ndarray:
    """Return the index of the child containing each position, given in child side lengths."""
    in_upper_half = (np.floor(positions) % 2).astype(np.int64)
    return in_upper_half @ (1 << np.arange(positions.shape[1]))[::-1]

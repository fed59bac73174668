"""Grid index, distance predicates and spatial joins for eps-neighbourhood search."""

from dataclasses import dataclass
from itertools import product
from math import floor, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillwise.operators.clustering.points import per_axis_sql

METRICS = {
    "cosine": "cosine",
    "euclidean": "euclidean",
    "l2": "euclidean",
    "manhattan": "manhattan",
    "cityblock": "manhattan",
    "l1": "manhattan",
}
# Number of leading axes used as spatial join keys; the rest are used only in distance checks.
_JOIN_AXES = 3


def resolve_metric(name: str) -> str:
    if name not in METRICS:
        raise ValueError(f"unknown distance {name!r}; choose from {', '.join(METRICS)}")
    return METRICS[name]


@dataclass(frozen=True)
class EpsGrid:
    """A grid of cubes sized so that any two points in a cube are within ``eps`` of each other.

    Cosine distance is handled as Euclidean distance between unit vectors, at radius sqrt(2 eps).
    """

    metric: str
    eps: float
    dimensions: int

    @property
    def radius(self) -> float:
        return sqrt(2 * self.eps) if self.metric == "cosine" else self.eps

    @property
    def side(self) -> float:
        diagonal = (
            self.dimensions if self.metric == "manhattan" else sqrt(self.dimensions)
        )
        return self.radius / diagonal * (1 - 1e-6)

    @property
    def reaches_zero(self) -> bool:
        """Whether zero vectors, at cosine distance 1 from every point, are within eps."""
        return self.metric == "cosine" and self.eps >= 1

    def place(self, points: DataFrame) -> DataFrame:
        """Add the position ``at`` and its ``cube``. Both are null for zero vectors under cosine."""
        position = "features"
        if self.metric == "cosine":
            norm = f"sqrt({self._axes('features[{0}] * features[{0}]', '+')})"
            position = (
                f"if({norm} > 0, array({self._axes('features[{0}] / ' + norm)}), NULL)"
            )
        return self.with_cube(points.withColumn("at", expr(position)))

    def with_cube(self, points: DataFrame) -> DataFrame:
        index_template = f"floor(greatest(-1e18D, least(1e18D, at[{{0}}] / {self.side!r}D))) AS c{{0}}"
        cube = expr(f"if(at IS NULL, NULL, struct({self._axes(index_template)}))")
        return points.withColumn("cube", cube)

    def describe_cubes(self, binned: DataFrame, *aggregates: Column) -> DataFrame:
        """Return each non-empty cube's bounds (``low``, ``high``) and representative ``at``."""
        return (
            binned.where("cube IS NOT NULL")
            .groupBy("cube")
            .agg(
                expr(f"array({self._axes('min(at[{0}])')}) AS low"),
                expr(f"array({self._axes('max(at[{0}])')}) AS high"),
                expr(f"array({self._axes('min_by(at[{0}], xxhash64(at))')}) AS at"),
                *aggregates,
            )
        )

    def within_eps(self, left: str, right: str) -> Column:
        """Test whether the ``at`` positions of aliases ``left`` and ``right`` are within eps."""
        return self._short_enough(f"abs({left}.at[{{0}}] - {right}.at[{{0}}])")

    def boxes_within_eps(self, low: str, high: str, box: str) -> Column:
        """Test whether the box from ``low`` to ``high`` is within eps of the box aliased ``box``."""
        deltas = f"{low}[{{0}}] - {box}.high[{{0}}], {box}.low[{{0}}] - {high}[{{0}}]"
        return self._short_enough(f"greatest(0D, {deltas})")

    def box_inside_eps(self, position: str, box: str) -> Column:
        """Test whether the box aliased ``box`` lies entirely within eps of ``position``."""
        deltas = f"{position}[{{0}}] - {box}.low[{{0}}], {box}.high[{{0}}] - {position}[{{0}}]"
        return self._short_enough(f"greatest({deltas})")

    def nearby(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join rows whose cubes are close enough to contain neighbours, aliased ``a`` and ``b``.

        Cubes are grouped into blocks slightly wider than the radius, and each left row is
        replicated to its own block and all adjacent blocks.
        """
        axes = range(min(self.dimensions, _JOIN_AXES))
        block_width = floor(self.radius / self.side) + 1
        join_keys = [f"_block{axis}" for axis in axes]
        block = [
            f"(cube.c{axis} - pmod(cube.c{axis}, {block_width})) DIV {block_width}"
            for axis in axes
        ]
        offsets = product(["-1", "0", "1"], repeat=len(axes))
        offsets = ", ".join(f"array({', '.join(offset)})" for offset in offsets)
        exploded_left = left.where("cube IS NOT NULL").selectExpr(
            "*", f"explode(array({offsets})) AS _move"
        )
        exploded_left = exploded_left.selectExpr(
            *left.columns,
            *(f"{block[axis]} + _move[{axis}] AS {join_keys[axis]}" for axis in axes),
        )
        keyed_right = right.selectExpr(
            "*", *(f"{block[axis]} AS {join_keys[axis]}" for axis in axes)
        )
        # Force a sort-merge join: Spark's size estimates ignore the explode, so it would broadcast
        # far more data than estimated.
        return exploded_left.alias("a").join(
            keyed_right.hint("merge").alias("b"), join_keys
        )

    def _short_enough(self, delta_template: str) -> Column:
        if self.metric == "manhattan":
            return expr(f"{self._axes(delta_template, ' + ')} <= {self.eps!r}D")
        sq_distance = self._axes(f"{delta_template} * {delta_template}", " + ")
        distance = (
            f"({sq_distance}) / 2"
            if self.metric == "cosine"
            else f"sqrt({sq_distance})"
        )
        return expr(f"{distance} <= {self.eps!r}D")

    def _axes(self, template: str, separator: str = ", ") -> str:
        return per_axis_sql(template, self.dimensions, separator)

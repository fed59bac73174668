"""Models that assign each point to its nearest cluster centre without a shuffle."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, get, isnotnull, lit, posexplode_outer

from tillwise.functions import blocks
from tillwise.operators.clustering.points import POINT_COLUMNS
from tillwise.tasks import make_arrow_udf

# Models with up to this many total coordinates are inlined as SQL; larger ones use an Arrow UDF.
MAX_INLINE_COORDINATES = 96

_NEAREST_CENTRES_TYPE = "array<struct<squared: double, cluster_no: int>>"


@dataclass(frozen=True)
class Centres:
    """The ``positions`` of a model's centres and their ascending cluster ``numbers``."""

    positions: tuple[tuple[float, ...], ...]
    numbers: tuple[int, ...]

    @classmethod
    def of(
        cls, positions: Sequence[Sequence[float]], numbers: Sequence[int] | None = None
    ) -> Self:
        """Create a model, numbering centres from 0 in input order unless ``numbers`` is given."""
        if not len(positions):
            raise ValueError("a model needs at least one centre")
        numbers = range(len(positions)) if numbers is None else map(int, numbers)
        numbers, positions = zip(
            *sorted(
                zip(numbers, (tuple(map(float, position)) for position in positions))
            )
        )
        return cls(positions, numbers)

    @property
    def dimensions(self) -> int:
        return len(self.positions[0])

    @property
    def coordinates(self) -> int:
        return len(self.positions) * self.dimensions

    def nearest(self) -> Column:
        """Return the ``squared`` distance and ``cluster_no`` of the centre nearest to ``features``.

        Ties are broken by the lowest cluster number.
        """
        if self.coordinates > MAX_INLINE_COORDINATES:
            return nearest_centre_per_model([self])[0]
        candidates = []
        for cluster_no, position in zip(self.numbers, self.positions):
            # Non-nullable inputs keep the generated code small enough for the JIT compiler.
            deltas = [
                f"(coalesce(features[{axis}], 0D) - {x!r}D)"
                for axis, x in enumerate(position)
            ]
            squared_distance = " + ".join(f"{delta} * {delta}" for delta in deltas)
            candidates.append(
                f"struct({squared_distance} AS squared, {cluster_no} AS cluster_no)"
            )
        return expr(
            f"least({', '.join(candidates)})" if len(candidates) > 1 else candidates[0]
        )

    def closest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest centre and the squared distance to it."""
        positions = np.array(self.positions)
        indices = np.empty(len(points), dtype=np.int64)
        squared_distances = np.empty(len(points))
        for rows in blocks.row_slices(len(points), len(positions)):
            distance_matrix = blocks.squared_distances(positions, points[rows])
            indices[rows], squared_distances[rows] = distance_matrix.argmin(
                axis=0
            ), distance_matrix.min(axis=0)
        return indices, squared_distances

    def predict(self, points: DataFrame) -> DataFrame:
        return points.withColumn("cluster_no", self.nearest()["cluster_no"])

    def state(self) -> tuple[dict, dict]:
        return {}, {"positions": self.positions, "numbers": self.numbers}

    @classmethod
    def restore(cls, tables: Mapping[str, DataFrame], settings: Mapping) -> Self:
        return cls.of(settings["positions"], settings["numbers"])


def collect_centres_by_user(
    df: DataFrame, columns: Sequence[str] = POINT_COLUMNS
) -> dict[str, Centres]:
    """Collect ``(user_name, cluster_no, *columns)`` rows into a model per user, sorted by name."""
    sorted_rows = sorted(set(df.select("user_name", "cluster_no", *columns).collect()))
    rows_by_user = {
        user: list(rows) for user, rows in groupby(sorted_rows, key=lambda row: row[0])
    }
    return {
        user: Centres.of([row[2:] for row in rows], [row[1] for row in rows])
        for user, rows in rows_by_user.items()
    }


def assign_clusters_per_model(
    points: DataFrame, models: Mapping[str, Centres]
) -> DataFrame:
    """Return one row per point and ``model``, with its ``cluster_no`` and ``squared`` distance."""
    names = lit(list(models)).cast("array<string>")
    # A projection reads each feature once. In a generator, or the filter Spark infers for a
    # non-outer one, features are reread per centre and the generated code exceeds the JIT limit.
    return (
        points.withColumn("_choices", nearest_centre_per_model(list(models.values())))
        .select(
            *points.columns, posexplode_outer("_choices").alias("_place", "_choice")
        )
        .where(isnotnull("_place"))
        .select(*points.columns, get(names, "_place").alias("model"), "_choice.*")
    )


def nearest_centre_per_model(models: Sequence[Centres]) -> Column:
    """Return an array column with the :meth:`Centres.nearest` result for each model."""
    if sum(model.coordinates for model in models) <= MAX_INLINE_COORDINATES:
        return array(*(model.nearest() for model in models)).cast(_NEAREST_CENTRES_TYPE)

    def find_nearest_centres(features: pa.Array) -> pa.Array:
        points = blocks.to_matrix(features)
        squared_distances = np.empty((len(points), len(models)))
        labels = np.empty(squared_distances.shape, dtype=np.int32)
        for i, model in enumerate(models):
            indices, squared_distances[:, i] = model.closest(points)
            labels[:, i] = np.take(model.numbers, indices)
        assignments = pa.record_batch(
            {"squared": squared_distances.ravel(), "cluster_no": labels.ravel()}
        )
        return blocks.from_ragged(
            np.full(*squared_distances.shape), assignments.to_struct_array()
        )

    return make_arrow_udf(find_nearest_centres, _NEAREST_CENTRES_TYPE)("features")

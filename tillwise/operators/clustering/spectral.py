"""Spectral clustering with the Gaussian affinity exp(-gamma * d^2), linear in the number of points.

The full affinity matrix is never built. Its leading eigenvectors are computed on the weighted cells
of a grid summary (Yan, Huang and Jordan, 2009) and extended to every point by the Nystrom method,
after which k-means runs on all points. The result is exact if all distinct points fit in the
summary. Otherwise it is an approximation whose error shrinks with the square of the cell size.
"""

from collections.abc import Mapping
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillwise.execution import spread
from tillwise.frames import with_column_evaluated_once
from tillwise.functions import blocks
from tillwise.operators.clustering.centres import Centres
from tillwise.operators.clustering.kmeans import fit_kmeans
from tillwise.operators.clustering.points import TooFewPointsError
from tillwise.operators.clustering.summary import GridSummary, build_grid_summary
from tillwise.tasks import make_arrow_udf
from tillwise.workspace import materialize

NUM_LANDMARKS = 1_500
# The eigendecomposition runs on the driver. If k exceeds the landmarks, all eigenvectors are used.
MAX_LANDMARKS = 6_000
MIN_POINTS = 3


@dataclass(frozen=True)
class Embedding:
    """Weighted landmarks and their spectral coordinates, used to embed arbitrary points."""

    gamma: float
    landmarks: np.ndarray
    weights: np.ndarray
    coordinates: np.ndarray
    eigenvalues: np.ndarray

    @classmethod
    def solve(cls, summary: GridSummary, k: int, gamma: float) -> "Embedding":
        weights = summary.weights
        affinity = np.exp(
            -gamma * blocks.squared_distances(summary.means, summary.means)
        )
        # A point has affinity 1 with the other points in its cell, but 0 with itself.
        np.fill_diagonal(affinity, 1 - 1 / weights)
        degrees = np.maximum(affinity @ weights, np.finfo(float).eps)
        scale = np.sqrt(weights / degrees)
        eigenvalues, eigenvectors = np.linalg.eigh(affinity * scale * scale[:, None])
        coordinates = eigenvectors[:, -k:] / np.sqrt(weights * degrees)[:, None]
        return cls(gamma, summary.means, weights, coordinates, eigenvalues[-k:])

    def column(self, fitted: bool) -> Column:
        """Return a column with the spectral embedding of ``features``.

        Set ``fitted`` for training points to exclude their self-affinity.
        """

        def embed(features: pa.Array) -> pa.Array:
            points = blocks.to_matrix(features)
            slices = blocks.row_slices(len(points), len(self.weights))
            return blocks.from_matrix(
                np.vstack([self._extend(points[s], fitted) for s in slices])
            )

        return make_arrow_udf(embed, "array<double>")("features")

    def _extend(self, points: np.ndarray, fitted: bool) -> np.ndarray:
        sq_dists = blocks.squared_distances(points, self.landmarks)
        if not fitted:
            # Only affinity ratios matter here, so shift to avoid underflow for distant points.
            sq_dists -= sq_dists.min(axis=1, keepdims=True)
        affinity = np.exp(-self.gamma * sq_dists) * self.weights
        degrees = np.maximum(affinity.sum(axis=1, keepdims=True), 1)
        divisors = self.eigenvalues * (degrees - fitted) + fitted
        return affinity @ self.coordinates / np.where(divisors == 0, 1, divisors)


@dataclass(frozen=True)
class SpectralModel:
    embedding: Embedding
    centres: Centres

    def predict(self, points: DataFrame) -> DataFrame:
        """Add a ``cluster_no`` column to out-of-sample points."""
        embedded = spread(points).select(
            struct(*points.columns).alias("point"), "features"
        )
        embedded = with_column_evaluated_once(
            embedded, "features", self.embedding.column(fitted=False)
        )
        return self.centres.predict(embedded).select("point.*", "cluster_no")

    def state(self) -> tuple[dict, dict]:
        embedding = {
            field.name: np.asarray(getattr(self.embedding, field.name)).tolist()
            for field in fields(Embedding)
        }
        return {}, {"embedding": embedding, "centres": self.centres.state()[1]}

    @classmethod
    def restore(
        cls, tables: Mapping[str, DataFrame], settings: Mapping
    ) -> "SpectralModel":
        arrays = {
            name: np.array(values) for name, values in settings["embedding"].items()
        }
        return cls(Embedding(**arrays), Centres.restore({}, settings["centres"]))


def fit_spectral(
    points: DataFrame,
    k: int = 2,
    seed: int = 0,
    *,
    gamma: float = 1.0,
    landmarks: int = NUM_LANDMARKS,
) -> tuple[SpectralModel, DataFrame]:
    """Fit spectral clustering and return the model and its ``(id, cluster_no)`` labels.

    Clusters are numbered in order of their lowest id.
    """
    if k < 1:
        raise ValueError("the number of clusters must be at least 1")
    summary = build_grid_summary(points, max(landmarks, min(3 * k, MAX_LANDMARKS)))
    if len(summary) < MIN_POINTS:
        raise TooFewPointsError(
            f"spectral clustering needs {MIN_POINTS} distinct points"
        )
    embedding = Embedding.solve(summary, k, gamma)
    embedded = spread(points).select(
        "id", embedding.column(fitted=True).alias("features")
    )
    embedded = materialize(embedded, "embedded")

    raw_centres = fit_kmeans(embedded, k, seed, tolerance=1e-6).centres
    min_ids = (
        raw_centres.predict(embedded)
        .groupBy("cluster_no")
        .agg(F.min("id").alias("first"))
    )
    cluster_order = [row["cluster_no"] for row in min_ids.orderBy("first").take(k)]
    centres = Centres.of(
        [raw_centres.positions[cluster_no] for cluster_no in cluster_order]
    )
    return SpectralModel(embedding, centres), centres.predict(embedded).drop("features")

"""Fit segmentation models with any of the four algorithms, and save and load them per user."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from tillwise.execution import run_concurrently
from tillwise.operators.clustering.centres import Centres
from tillwise.operators.clustering.dbscan import DbscanModel, fit_dbscan
from tillwise.operators.clustering.kmeans import fit_kmeans
from tillwise.operators.clustering.spectral import SpectralModel, fit_spectral
from tillwise.operators.clustering.ward import fit_ward
from tillwise.sources import files
from tillwise.sources.versions import VersionNotFoundError, VersionedFolder
from tillwise.workspace import materialize

Predictor = Centres | SpectralModel | DbscanModel

ALGORITHMS = {
    "kmeans": Centres,
    "spectral": SpectralModel,
    "dbscan": DbscanModel,
    "agglomerative": Centres,
}
DEFAULT_ALGORITHM = "kmeans"
DEFAULT_CLUSTERS = 2
# User names allowed in requests, restricted to path-safe characters.
USER_NAME_PATTERN = "[A-Za-z0-9_-]{1,64}"


def validate_algorithm(name: str) -> str:
    if name not in ALGORITHMS:
        raise ValueError(
            f"unknown algorithm {name!r}; choose from {', '.join(ALGORITHMS)}"
        )
    return name


def user_folder_name(user: str) -> str:
    """Return ``user`` if path-safe, otherwise its hash prefixed with ``~`` to avoid collisions."""
    return (
        user
        if re.fullmatch(USER_NAME_PATTERN, user)
        else f"~{sha256(user.encode()).hexdigest()}"
    )


@dataclass(frozen=True)
class SegmentModel:
    """A predictor for new points, plus the ``fitted`` training labels if it only approximates them."""

    algorithm: str
    predictor: Predictor
    fitted: DataFrame | None = None
    request_id: int | None = None

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        algorithm: str = DEFAULT_ALGORITHM,
        k: int = DEFAULT_CLUSTERS,
        **options,
    ) -> "SegmentModel":
        """Fit a model, forwarding ``options`` to the algorithm. DBSCAN ignores ``k``."""
        match validate_algorithm(algorithm):
            case "kmeans":
                return cls(algorithm, fit_kmeans(points, k, **options).centres)
            case "spectral":
                predictor, labels = fit_spectral(points, k, **options)
            case "dbscan":
                predictor, labels = fit_dbscan(points, **options)
            case _:
                predictor, labels = fit_ward(points, k, **options)
        return cls.with_labels(algorithm, points, predictor, labels)

    @classmethod
    def with_labels(
        cls, algorithm: str, points: DataFrame, predictor: Predictor, labels: DataFrame
    ) -> "SegmentModel":
        """Create a model that stores the training ``points`` with their ``labels``."""
        return cls(
            algorithm, predictor, points.select("id", "features").join(labels, "id")
        )

    def fitted_labels(self, points: DataFrame) -> DataFrame:
        """Return ``(id, features, cluster_no)`` for ``points``, which must be the training data."""
        labelled = (
            self.predictor.predict(points) if self.fitted is None else self.fitted
        )
        return labelled.select("id", "features", "cluster_no")

    def label(self, points: DataFrame) -> DataFrame:
        """Add ``cluster_no``, reusing training labels for customers whose features are unchanged."""
        if self.fitted is None:
            return self.predictor.predict(points)
        training_labels = self.fitted.select("id", "features", "cluster_no")
        joined = materialize(
            points.join(training_labels, ["id", "features"], "left"), "known"
        )
        predictions = self.predictor.predict(
            joined.where(isnull("cluster_no")).drop("cluster_no")
        )
        return joined.where(isnotnull("cluster_no")).unionByName(predictions)


class ModelRegistry:
    """Store models under ``<root>/<user>/<algorithm>`` as JSON and Parquet. The latest is active."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def save(self, user: str, model: SegmentModel) -> None:
        tables, state = model.predictor.state()
        if model.fitted is not None:
            tables = {**tables, "fitted": model.fitted}
        metadata = {
            "state": state,
            "tables": list(tables),
            "request_id": model.request_id,
        }
        self._folder(user, model.algorithm).commit(tables, metadata)

    def save_all(self, models: Iterable[tuple[str, SegmentModel]]) -> None:
        """Save models concurrently. Expects at most one per user and algorithm."""
        run_concurrently(
            self.spark, *(partial(self.save, user, model) for user, model in models)
        )

    def import_centres(self, models: Mapping[str, Centres]) -> None:
        """Save k-means models that were fitted elsewhere."""
        self.save_all(
            (user, SegmentModel("kmeans", centres)) for user, centres in models.items()
        )

    def folder_names(self) -> set[str]:
        """Return the :func:`user_folder_name` of every user who may have a model."""
        return set(files.list_names(self.spark, self.root))

    def load(
        self,
        user: str,
        algorithm: str = DEFAULT_ALGORITHM,
        before_request: int | None = None,
    ) -> SegmentModel:
        """Load the latest model, or the one that was active just before ``before_request``.

        Raises ``VersionNotFoundError`` if there is no such model.
        """
        folder = self._folder(user, algorithm)
        for version in reversed(folder.versions()):
            metadata = folder.settings(version)
            request_id = metadata["request_id"]
            if None in (before_request, request_id) or request_id < before_request:
                tables = {
                    name: folder.table(name, version) for name in metadata["tables"]
                }
                predictor_cls = (
                    Centres
                    if "positions" in metadata["state"]
                    else ALGORITHMS[algorithm]
                )
                predictor = predictor_cls.restore(tables, metadata["state"])
                return SegmentModel(
                    algorithm, predictor, tables.get("fitted"), request_id
                )
        raise VersionNotFoundError(f"user {user!r} has no {algorithm} model")

    def find(self, user: str, *load_args) -> SegmentModel | None:
        """Like :meth:`load`, but return None if there is no model."""
        try:
            return self.load(user, *load_args)
        except VersionNotFoundError:
            return None

    def _folder(self, user: str, algorithm: str) -> VersionedFolder:
        if user is None:
            raise ValueError("a model needs a user name")
        folder = files.join(
            self.root, user_folder_name(user), validate_algorithm(algorithm)
        )
        return VersionedFolder(self.spark, folder)

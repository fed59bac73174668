"""Streaming jobs that update segment models from incoming customers and queued analyst requests."""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tillwise.execution import create_local_df, iter_pages
from tillwise.operators.clustering.centres import Centres, assign_clusters_per_model
from tillwise.operators.clustering.kmeans import evaluate_centres, fit_kmeans_per_k
from tillwise.operators.clustering.points import count_distinct_points
from tillwise.operators.clustering.silhouette import estimate_silhouette_scores
from tillwise.plans.models import ModelRegistry, SegmentModel
from tillwise.plans.segmentation import rejection_reason, with_request_defaults
from tillwise.sources.versions import VersionedFolder
from tillwise.streaming.runner import start_stream
from tillwise.workspace import materialize

# Page size for processing a micro-batch. Also limits how many models are scored together.
REQUESTS_PER_PAGE = 1_000
RESPONSE_SCHEMA = (
    "request_id bigint, status string, model_request_id bigint, "
    "centres array<array<double>>, silhouette_score double"
)


class OnlineKMeans:
    """Single-pass k-means, where each centre is the running mean of all points assigned to it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = VersionedFolder(spark, folder)

    def start_from(self, centres: Centres) -> None:
        self._save(centres, np.zeros(len(centres.numbers), dtype=np.int64), version=0)

    def start(self, points_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_stream(points_df, self.store.path, self._update, every=every)

    def model(self, version: int | None = None) -> tuple[Centres, np.ndarray]:
        """Return the centres and their cumulative point counts at ``version`` (default: latest)."""
        settings = self.store.settings(version)
        return Centres.restore({}, settings), np.array(settings["weights"])

    def _update(self, points_df: DataFrame, batch_id: int) -> None:
        centres, weights = self.model(batch_id)
        batch_stats = evaluate_centres(points_df, {"model": centres})["model"]
        weights = weights + batch_stats.sizes
        step_size = (batch_stats.sizes / np.maximum(weights, 1))[:, None]
        positions = (1 - step_size) * np.array(
            centres.positions
        ) + step_size * batch_stats.means
        self._save(Centres.of(positions, centres.numbers), weights, batch_id + 1)

    def _save(self, centres: Centres, weights: np.ndarray, version: int) -> None:
        settings = {**centres.state()[1], "weights": weights.tolist()}
        self.store.commit(settings=settings, version=version)


class RequestProcessor:
    """Processes k-means requests in order, so scoring uses the latest model as of each request.

    Each saved model records the ID of its training request. A batch retried after a restart
    therefore never scores with a model from a later request, and reuses the models it has saved.
    """

    def __init__(
        self,
        folder: str,
        registry: ModelRegistry,
        points_df: DataFrame,
        tolerance: float = 0.005,
    ):
        self.store = VersionedFolder(points_df.sparkSession, folder)
        self.registry = registry
        self.points = points_df
        self.tolerance = tolerance
        self._distinct_points = count_distinct_points(points_df)
        self._fitted: dict[int, Centres] = {}
        self._scores: dict[Centres, float | None] = {}

    def start(self, requests_df: DataFrame, every: str | None = None) -> StreamingQuery:
        supported_df = with_request_defaults(requests_df).where(
            "route IN ('train', 'score') AND algorithm = 'kmeans'"
        )
        is_training = col("route") == "train"
        reason = when(is_training, rejection_reason(self._distinct_points)).otherwise(
            rejection_reason()
        )
        return start_stream(
            supported_df.withColumn("reason", reason),
            self.store.path,
            self._serve,
            every=every,
        )

    def answers(self) -> DataFrame:
        return self.store.appended("answers")

    def _serve(self, batch_df: DataFrame, batch_id: int) -> None:
        page_dfs = map(
            self._answer, iter_pages(batch_df, "request_id", REQUESTS_PER_PAGE)
        )
        responses_df = reduce(
            DataFrame.union,
            page_dfs,
            create_local_df(self.store.spark, [], RESPONSE_SCHEMA),
        )
        self.store.commit({"answers": responses_df}, version=batch_id)

    def _answer(self, requests: list[Row]) -> DataFrame:
        """Build one page of responses. Write full pages out to save memory, as more may follow."""
        self._fit(
            {
                row["k"]
                for row in requests
                if row["route"] == "train" and not row["reason"]
            }
        )
        outcomes = [(row["request_id"], *self._resolve(row)) for row in requests]
        self._score({model.predictor for _, _, model in outcomes if model})
        responses = [
            (request_id, status, *self._describe(model))
            for request_id, status, model in outcomes
        ]
        page_df = create_local_df(
            self.store.spark, responses, RESPONSE_SCHEMA
        ).coalesce(1)
        return (
            materialize(page_df, "answers")
            if len(requests) == REQUESTS_PER_PAGE
            else page_df
        )

    def _resolve(self, request: Row) -> tuple[str, SegmentModel | None]:
        if request["reason"]:
            return "invalid", None
        user = request["user_name"]
        request_id = request["request_id"]
        model = self.registry.find(user, "kmeans", request_id + 1)
        if request["route"] == "score":
            return "scored" if model else "no_model", model
        if not model or model.request_id != request_id:
            model = SegmentModel(
                "kmeans", self._fitted[request["k"]], request_id=request_id
            )
            self.registry.save(user, model)
        return "trained", model

    def _fit(self, k_values: set[int]) -> None:
        fits = fit_kmeans_per_k(self.points, k_values - self._fitted.keys())
        self._fitted.update({k: fit.centres for k, fit in fits.items()})

    def _score(self, models: set[Centres]) -> None:
        unscored = {
            str(index): model
            for index, model in enumerate(models - self._scores.keys())
        }
        if unscored:
            scores = estimate_silhouette_scores(
                assign_clusters_per_model(self.points, unscored), self.tolerance
            )
            self._scores.update(
                {model: scores.get(name) for name, model in unscored.items()}
            )

    def _describe(self, model: SegmentModel | None) -> tuple:
        if model is None:
            return None, None, None
        return (
            model.request_id,
            model.predictor.positions,
            self._scores[model.predictor],
        )

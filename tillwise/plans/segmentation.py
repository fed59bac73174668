"""Segmentation jobs: processing analysts' training and scoring requests, and the end-to-end
pipeline from invoice lines to labelled customers.

Requests for the same model share one fit and one labelling, and all models are scored together.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from tillwise.execution import run_concurrently, create_local_df, iter_pages, spread
from tillwise.operators import rfm
from tillwise.operators.clustering.centres import Centres, assign_clusters_per_model
from tillwise.operators.clustering.kmeans import fit_kmeans_per_k
from tillwise.operators.clustering.points import (
    TooFewPointsError,
    count_distinct_points,
    to_points,
)
from tillwise.operators.clustering.silhouette import (
    estimate_silhouettes,
    estimate_silhouette_scores,
)
from tillwise.operators.clustering.ward import fit_ward_per_k
from tillwise.plans import features, models
from tillwise.plans.models import ModelRegistry, SegmentModel
from tillwise.sources import files
from tillwise.sources.delimited import read_csv
from tillwise.sources.tables import write_table
from tillwise.workspace import materialize

# Number of models to train or score per batch.
MODELS_PER_PAGE = 200
# Table names under a job's output directory.
REJECTED_REQUESTS_TABLE = "refused_requests"
LABELS_TABLE = "segment_labels"


@dataclass(frozen=True)
class TrainingResult:
    """The result of a completed training request."""

    user_name: str
    model: SegmentModel
    silhouette_score: float | None


def read_points(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = rfm.SCALED_COLUMNS,
    key: str = "customer_id",
) -> DataFrame:
    """Read a customer feature CSV as points, materialized to avoid reparsing it on every pass."""
    fields = {key: "bigint", **dict.fromkeys(columns, "double")}
    schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    return materialize(
        spread(to_points(read_csv(spark, path, schema), columns, key)), "points"
    )


def with_request_defaults(requests: DataFrame) -> DataFrame:
    """Add ``algorithm`` and ``k`` columns, using the defaults where a request omits them."""
    return requests.withColumns(
        {
            "algorithm": coalesce("cluster_name", lit(models.DEFAULT_ALGORITHM)),
            "k": coalesce("n_clusters", lit(models.DEFAULT_CLUSTERS)),
        }
    )


def rejection_reason(
    num_distinct_points: int | None = None,
    algorithms: Collection[str] = tuple(models.ALGORITHMS),
) -> Column:
    """Return a request's rejection reason, or null. Validate k if ``num_distinct_points`` is set."""
    algorithm, k = col("algorithm"), col("k")
    is_safe_name = (
        col("user_name").rlike(rf"\A{models.USER_NAME_PATTERN}\z").eqNullSafe(True)
    )
    reason = (
        when(~is_safe_name, "unsafe_user_name")
        .when(~algorithm.isin(*models.ALGORITHMS), "unknown_algorithm")
        .when(~algorithm.isin(*algorithms), "algorithm_not_served")
    )
    if num_distinct_points is not None:
        is_invalid_k = (algorithm != "dbscan") & ~k.between(1, num_distinct_points)
        reason = reason.when(is_invalid_k, "bad_cluster_count")
    return reason


def process_training_requests(
    requests: DataFrame,
    points: DataFrame,
    registry: ModelRegistry,
    output_dir: str,
    algorithms: Collection[str] = tuple(models.ALGORITHMS),
) -> list[TrainingResult]:
    """Fit and save a model for the latest valid request per user and algorithm.

    Rejected requests are written to a table under ``output_dir``.
    """
    spark = points.sparkSession
    validated = with_request_defaults(requests.where("route = 'train'"))
    validated = validated.withColumn(
        "reason", rejection_reason(count_distinct_points(points), algorithms)
    )
    rejected = validated.where("reason IS NOT NULL").select(*requests.columns, "reason")
    latest_requests = (
        validated.where("reason IS NULL")
        .groupBy("user_name", "algorithm")
        .agg(
            expr("max_by(if(algorithm = 'dbscan', 0, k), request_id) AS k"),
            F.max("request_id").alias("request_id"),
        )
    )
    results, _ = run_concurrently(
        spark,
        lambda: [
            result
            for page in iter_pages(latest_requests, "request_id", MODELS_PER_PAGE)
            for result in _train_batch(page, points, registry)
        ],
        lambda: write_table(rejected, files.join(output_dir, REJECTED_REQUESTS_TABLE)),
    )
    return results


def _train_batch(
    requests: list[Row], points: DataFrame, registry: ModelRegistry
) -> list[TrainingResult]:
    spark = points.sparkSession
    models_by_config = fit_models(
        points, {(algorithm, k) for _, algorithm, k, _ in requests}
    )
    models_by_name = {
        f"{algorithm}/{k}": model for (algorithm, k), model in models_by_config.items()
    }
    user_models = [
        (
            user,
            replace(models_by_config[algorithm, k], request_id=request_id),
            f"{algorithm}/{k}",
        )
        for user, algorithm, k, request_id in requests
    ]
    scores, _ = run_concurrently(
        spark,
        lambda: estimate_silhouette_scores(
            predict_with_models(points, models_by_name, SegmentModel.fitted_labels)
        ),
        lambda: registry.save_all((user, model) for user, model, _ in user_models),
    )
    return [
        TrainingResult(user, model, scores.get(model_name))
        for user, model, model_name in user_models
    ]


def fit_models(
    points: DataFrame, configs: Collection[tuple[str, int]]
) -> dict[tuple[str, int], SegmentModel]:
    """Fit a model for each (algorithm, k) pair concurrently.

    K-means fits share their passes over the points, and Ward models share one tree. Spectral
    clustering falls back to Ward when there are too few distinct points.
    """

    def fit_with_fallback(algorithm: str, k: int) -> SegmentModel:
        try:
            return SegmentModel.fit(points, algorithm, k)
        except TooFewPointsError:
            return replace(
                SegmentModel.fit(points, "agglomerative", k), algorithm=algorithm
            )

    other_configs = [
        config for config in configs if config[0] not in ("kmeans", "agglomerative")
    ]
    kmeans_fits, ward_cuts, *other_models = run_concurrently(
        points.sparkSession,
        partial(
            fit_kmeans_per_k,
            points,
            [k for algorithm, k in configs if algorithm == "kmeans"],
        ),
        partial(
            fit_ward_per_k,
            points,
            [k for algorithm, k in configs if algorithm == "agglomerative"],
        ),
        *(partial(fit_with_fallback, *config) for config in other_configs),
    )
    models_by_config = dict(zip(other_configs, other_models))
    for k, fit in kmeans_fits.items():
        models_by_config["kmeans", k] = SegmentModel("kmeans", fit.centres)
    for k, cut in ward_cuts.items():
        models_by_config["agglomerative", k] = SegmentModel.with_labels(
            "agglomerative", points, *cut
        )
    return models_by_config


def predict_with_models(
    points: DataFrame,
    models_by_name: Mapping[str, SegmentModel],
    label: Callable[[SegmentModel, DataFrame], DataFrame] = SegmentModel.label,
) -> DataFrame:
    """Predict ``cluster_no`` for each point and ``model``. K-means models share one scan."""
    kmeans_models = {
        name: model.predictor
        for name, model in models_by_name.items()
        if model.algorithm == "kmeans"
    }

    def predict(name: str) -> DataFrame:
        return label(models_by_name[name], points).withColumn("model", lit(name))

    other_tasks = (
        partial(predict, name) for name in models_by_name if name not in kmeans_models
    )
    kmeans_labels = assign_clusters_per_model(points, kmeans_models).drop("squared")
    return reduce(
        DataFrame.unionByName,
        run_concurrently(points.sparkSession, *other_tasks),
        kmeans_labels,
    )


def process_scoring_requests(
    requests: DataFrame, points: DataFrame, registry: ModelRegistry, output_dir: str
) -> DataFrame:
    """Process each scoring request with its saved model, and write all the labels.

    ``status`` is 'ok', 'invalid' or 'no_model'. An 'ok' row has the model's silhouette score and
    its ``cluster_sizes`` ordered by cluster number, with a zero for each centre that has no points.
    """
    spark = points.sparkSession
    validated = with_request_defaults(requests.where("route = 'score'")).withColumn(
        "reason", rejection_reason()
    )
    model_name = when(isnull("reason"), concat_ws("/", "user_name", "algorithm"))
    validated = validated.select("request_id", "user_name", model_name.alias("model"))
    users = registry.folder_names()

    def load_models(page: list[Row]) -> dict[str, SegmentModel]:
        candidate_names = (row["model"] for row in page if row["user_name"] in users)
        return {
            name: model
            for name in candidate_names
            if (model := registry.find(*name.split("/")))
        }

    requested_models = (
        validated.where("model IS NOT NULL").select("model", "user_name").distinct()
    )
    model_pages = list(
        filter(
            None,
            map(load_models, iter_pages(requested_models, "model", MODELS_PER_PAGE)),
        )
    ) or [{}]
    predictions = [predict_with_models(points, page) for page in model_pages]
    labels = reduce(DataFrame.union, predictions).selectExpr(
        "split_part(model, '/', 1) AS user_name",
        "split_part(model, '/', 2) AS cluster_name",
        "id AS customer_id",
        "cluster_no",
    )
    summaries, _ = run_concurrently(
        spark,
        lambda: list(
            map(_summarize_models, model_pages, map(estimate_silhouettes, predictions))
        ),
        lambda: write_table(labels, files.join(output_dir, LABELS_TABLE)),
    )
    model_statuses = [(name, "ok") for page in model_pages for name in page]
    model_statuses = create_local_df(
        spark, model_statuses, "model string, status string"
    )
    status_expr = "coalesce(status, if(model IS NULL, 'invalid', 'no_model')) AS status"
    return (
        validated.join(model_statuses, "model", "left")
        .join(reduce(DataFrame.union, summaries), "model", "left")
        .selectExpr(
            "request_id", "user_name", status_expr, "cluster_sizes", "silhouette_score"
        )
    )


def _summarize_models(found: dict[str, SegmentModel], clusters: DataFrame) -> DataFrame:
    """Return one row per model with its ``cluster_sizes`` and ``silhouette_score``."""
    zero_count_rows = [
        (name, cluster_no, 0)
        for name, model in found.items()
        if isinstance(model.predictor, Centres)
        for cluster_no in model.predictor.numbers
    ]
    sizes = sort_array(collect_list(struct("cluster_no", "members")))["members"]
    return (
        create_local_df(
            clusters.sparkSession,
            zero_count_rows,
            "model string, cluster_no int, members bigint",
        )
        .unionByName(clusters, allowMissingColumns=True)
        .groupBy("model", "cluster_no")
        .agg(
            F.sum("members").alias("members"), F.max("silhouette_score").alias("score")
        )
        .groupBy("model")
        .agg(sizes.alias("cluster_sizes"), F.max("score").alias("silhouette_score"))
    )


def label_customers(
    points: DataFrame,
    registry: ModelRegistry,
    user: str,
    algorithm: str = models.DEFAULT_ALGORITHM,
) -> tuple[DataFrame, float | None]:
    """Return ``(customer_id, cluster_no)`` labels from a saved model and their silhouette score."""
    labelled = registry.load(user, algorithm).label(points)
    score = estimate_silhouette_scores(labelled.withColumn("model", lit(user))).get(
        user
    )
    return labelled.selectExpr("id AS customer_id", "cluster_no"), score


def segment_invoices(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    registry: ModelRegistry,
    user: str,
    as_of: datetime | None = None,
    algorithm: str = models.DEFAULT_ALGORITHM,
    k: int = models.DEFAULT_CLUSTERS,
) -> DataFrame:
    """Build the feature CSV from invoice lines, fit and save a model, and write customer labels.

    Labels are null for customers without a dated purchase, or for all if there are too few points.
    """
    customers = features.build_features(spark, input_path, output_dir, as_of)
    points = read_points(
        spark, features.feature_path(output_dir, files.stem(input_path))
    )
    try:
        registry.save(user, SegmentModel.fit(points, algorithm, k))
        labels, score = label_customers(points, registry, user, algorithm)
    except TooFewPointsError:
        labels, score = (
            create_local_df(spark, [], "customer_id bigint, cluster_no int"),
            None,
        )
    labelled = customers.select("customer_id", *rfm.RFM_COLUMNS).join(
        labels, "customer_id", "left"
    )
    labelled = labelled.withColumn("silhouette_score", lit(score).cast("double"))
    return write_table(labelled, files.join(output_dir, LABELS_TABLE))

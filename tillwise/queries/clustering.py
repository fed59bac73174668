"""Queries that apply clustering algorithms and evaluation metrics to the customer points."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.execution import run_concurrently, create_local_df, spread
from tillwise.operators.clustering import dbscan, kmeans, silhouette, ward
from tillwise.operators.clustering.agreement import compute_model_agreement
from tillwise.operators.clustering.centres import assign_clusters_per_model
from tillwise.operators.clustering.hierarchy import fit_nested_segments
from tillwise.operators.clustering.k_distance import compute_k_distances
from tillwise.operators.clustering.points import TooFewPointsError, to_points
from tillwise.operators.clustering.radius_sweep import sweep_radii
from tillwise.operators.clustering.summary import build_grid_summary
from tillwise.plans.models import SegmentModel
from tillwise.queries.inputs import (
    CAMPAIGN_USER,
    MODEL_OWNER,
    rename_id_to_customer_id,
    customer_points,
    load_embedding_points,
    create_registry,
    load_saved_model,
    load_saved_models,
)
from tillwise.sources.tables import read_table, write_table
from tillwise.workspace import scratch_path

CENTRE_SCHEMA = "cluster_no int, centre_r double, centre_f double, centre_m double"
LABEL_SCHEMA = "customer_id bigint, cluster_no int"
K_SWEEP_VALUES = range(2, 9)
ACTIVITY_COLUMNS = ("r_scaled", "f_scaled", "f_scaled")
# Each metric runs with the conventional default eps and one suited to features scaled to [0, 1].
DBSCAN_EPS_PRESETS = {
    "cosine": {"default": 0.5, "fine": 0.0002},
    "euclidean": {"default": 0.5, "fine": 0.03},
    "manhattan": {"default": 0.5, "fine": 0.05},
}
EPS_SWEEP_VALUES = {
    "cosine": (0.00005, 0.0002, 0.001, 0.5, 1.0, 1.5),
    "euclidean": (0.01, 0.02, 0.03, 0.05, 0.1, 0.5),
}


def _centre_rows(fit: kmeans.KMeansFit) -> list[tuple]:
    """Return (cluster_no, *centre, customers, cost) for each cluster."""
    clusters = zip(fit.centres.numbers, fit.centres.positions, fit.sizes, fit.costs)
    return [
        (cluster_no, *position, size, cost)
        for cluster_no, position, size, cost in clusters
    ]


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a k-means model (k=2), and return each customer's cluster and centre."""
    points = customer_points(spark, data_dir)
    registry = create_registry(spark)
    try:
        registry.save(MODEL_OWNER, SegmentModel.fit(points, "kmeans", 2))
    except TooFewPointsError:
        return create_local_df(spark, [], f"customer_id bigint, {CENTRE_SCHEMA}")
    model = registry.load(MODEL_OWNER, "kmeans").predictor
    centres = [
        (cluster_no, *position)
        for cluster_no, position in zip(model.numbers, model.positions)
    ]
    centres = create_local_df(spark, centres, CENTRE_SCHEMA)
    labelled = rename_id_to_customer_id(model.predict(points)).join(
        centres, "cluster_no", "left"
    )
    return labelled.select("customer_id", *centres.columns)


def kmeans_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into two segments by recency and frequency, ignoring monetary value.

    Frequency is included twice, which doubles its weight in the squared distance.
    """
    points = to_points(read_table(spark, data_dir, "customer_points"), ACTIVITY_COLUMNS)
    fits = kmeans.fit_kmeans_per_k(points, [2])
    if not fits:
        return create_local_df(spark, [], LABEL_SCHEMA)
    return rename_id_to_customer_id(fits[2].centres.predict(points).drop("features"))


def kmeans_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every customer to the nearest centre in each saved model."""
    labelled = assign_clusters_per_model(
        customer_points(spark, data_dir), load_saved_models(spark, data_dir)
    )
    return labelled.selectExpr(
        "model AS user_name",
        "id AS customer_id",
        "cluster_no",
        "sqrt(squared) AS distance",
    )


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for k from 2 to 8, reporting cost and silhouette score to help choose k."""
    points = customer_points(spark, data_dir)
    # The count is exact up to the summary's size limit, and above it still exceeds every k.
    num_distinct_points = len(build_grid_summary(points, 4 * max(K_SWEEP_VALUES)))
    fits = kmeans.fit_kmeans_per_k(
        points, [k for k in K_SWEEP_VALUES if k < num_distinct_points]
    )
    labelled = assign_clusters_per_model(
        spread(points), {str(k): fit.centres for k, fit in fits.items()}
    )
    scores = silhouette.estimate_silhouette_scores(labelled, tolerance=0.005)
    best_k = max(sorted(fits), key=lambda k: scores[str(k)], default=None)
    rows = [
        (k, *row[:-1], fit.costs.sum(), scores[str(k)], k == best_k)
        for k, fit in fits.items()
        for row in _centre_rows(fit)
    ]
    metrics_schema = (
        "customers bigint, cost double, silhouette_score double, is_best boolean"
    )
    return create_local_df(spark, rows, f"k int, {CENTRE_SCHEMA}, {metrics_schema}")


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each saved model from its previous centres to keep cluster numbers stable."""
    fits = kmeans.warm_start(
        customer_points(spark, data_dir), load_saved_models(spark, data_dir)
    )
    create_registry(spark).import_centres(
        {user: fit.centres for user, fit in fits.items()}
    )
    rows = [
        (user, *row, fit.iterations)
        for user, fit in fits.items()
        for row in _centre_rows(fit)
    ]
    metrics_schema = "customers bigint, cost double, rounds int"
    return create_local_df(
        spark, rows, f"user_name string, {CENTRE_SCHEMA}, {metrics_schema}"
    )


def spectral_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit spectral clustering (k=2). Return no rows if there are fewer than three distinct points."""
    points = customer_points(spark, data_dir)
    try:
        model = SegmentModel.fit(points, "spectral", 2)
    except TooFewPointsError:
        return create_local_df(spark, [], LABEL_SCHEMA)
    create_registry(spark).save(MODEL_OWNER, model)
    return rename_id_to_customer_id(model.fitted.select("id", "cluster_no"))


def spectral_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a spectral model on existing customers, then predict segments for new ones."""
    points = customer_points(spark, data_dir, "is_new")
    registry = create_registry(spark)
    try:
        registry.save(
            MODEL_OWNER, SegmentModel.fit(points.where("NOT is_new"), "spectral", 2)
        )
    except TooFewPointsError:
        return create_local_df(spark, [], LABEL_SCHEMA)
    model = registry.load(MODEL_OWNER, "spectral").predictor
    return rename_id_to_customer_id(
        model.predict(points.where("is_new")).select("id", "cluster_no")
    )


def _run_for_each_eps(
    spark: SparkSession, metric: str, run: Callable[[str, float], DataFrame]
) -> DataFrame:
    def run_preset(preset: str, eps: float) -> DataFrame:
        return rename_id_to_customer_id(run(preset, eps)).select(
            lit(preset).alias("setting"), "*"
        )

    tasks = (
        partial(run_preset, *preset) for preset in DBSCAN_EPS_PRESETS[metric].items()
    )
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


def _dbscan_labels(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    points = customer_points(spark, data_dir)
    return _run_for_each_eps(
        spark, metric, lambda _, eps: dbscan.fit_dbscan(points, eps, metric=metric)[1]
    )


def dbscan_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label clusters and noise using DBSCAN with Euclidean distance, at both eps presets."""
    return _dbscan_labels(spark, data_dir, "euclidean")


def dbscan_manhattan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label clusters and noise using DBSCAN with Manhattan distance, at both eps presets."""
    return _dbscan_labels(spark, data_dir, "manhattan")


def dbscan_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN with cosine distance at both eps presets, save the models and return the labels."""
    points = customer_points(spark, data_dir)
    registry = create_registry(spark)

    def fit_and_save(preset: str, eps: float) -> DataFrame:
        model, labels = dbscan.fit_dbscan(points, eps, metric="cosine")
        registry.save(preset, SegmentModel("dbscan", model))
        return labels

    return _run_for_each_eps(spark, "cosine", fit_and_save)


def dbscan_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save DBSCAN models on existing customers, then assign new ones to a cluster or noise."""
    points = customer_points(spark, data_dir, "is_new")
    registry = create_registry(spark)

    def fit_and_predict(preset: str, eps: float) -> DataFrame:
        model, _ = dbscan.fit_dbscan(points.where("NOT is_new"), eps, metric="cosine")
        registry.save(preset, SegmentModel("dbscan", model))
        labelled = registry.load(preset, "dbscan").label(points.where("is_new"))
        return labelled.select("id", "cluster_no")

    return _run_for_each_eps(spark, "cosine", fit_and_predict)


def dbscan_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clusters, noise and silhouette for two metrics at six eps values each, to tune DBSCAN."""
    return sweep_radii(customer_points(spark, data_dir), EPS_SWEEP_VALUES)


def approx_dbscan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run approximate DBSCAN at the fine Euclidean eps preset, with a 10% tolerance."""
    eps = DBSCAN_EPS_PRESETS["euclidean"]["fine"]
    return rename_id_to_customer_id(
        dbscan.approximate_dbscan(customer_points(spark, data_dir), eps)
    )


def dbscan_k_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum eps that makes each customer a core point, to tune eps and find outliers."""
    return rename_id_to_customer_id(
        compute_k_distances(customer_points(spark, data_dir))
    )


def agglomerative_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label customers by cutting the exact Ward tree into two clusters."""
    return rename_id_to_customer_id(
        ward.compute_ward_labels(customer_points(spark, data_dir), 2)
    )


def ward_merge_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full Ward tree, for plotting a dendrogram or cutting at any level."""
    return ward.build_ward_tree(customer_points(spark, data_dir))


def ward_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the exact Ward tree, then cut it for each k from 2 to 8."""
    points = customer_points(spark, data_dir)
    tree = write_table(ward.build_ward_tree(points), scratch_path(spark, "tree"))
    return rename_id_to_customer_id(
        ward.cut_tree_at_levels(points, tree, K_SWEEP_VALUES)
    )


def approx_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit nested segments for k from 2 to 8, for datasets too large for the exact Ward tree."""
    return rename_id_to_customer_id(
        fit_nested_segments(customer_points(spark, data_dir), max(K_SWEEP_VALUES))
    )


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette score of the labelled embeddings, per label and overall."""
    vectors = load_embedding_points(spark, data_dir, "label").where("label IS NOT NULL")
    scores = silhouette.compute_exact_silhouette(
        vectors.withColumnRenamed("label", "cluster_no")
    )
    return scores.toDF("label", "members", "label_silhouette", "silhouette_score")


def silhouette_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's exact silhouette and next-best cluster under the campaign model."""
    model = load_saved_model(spark, data_dir, CAMPAIGN_USER)
    models = {CAMPAIGN_USER: model} if model else {}
    labelled = assign_clusters_per_model(customer_points(spark, data_dir), models)
    return rename_id_to_customer_id(silhouette.compute_point_silhouettes(labelled))


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette of each saved model and cluster, within a guaranteed error bound."""
    points = spread(customer_points(spark, data_dir))
    models = load_saved_models(spark, data_dir)
    scores = silhouette.estimate_model_silhouettes(
        points, models, tolerance=0.005, cluster_tolerance=0.02
    )
    return scores.withColumnsRenamed({"model": "user_name", "members": "customers"})


def segment_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clustering agreement (adjusted Rand index) for each pair of saved models."""
    return compute_model_agreement(
        customer_points(spark, data_dir), load_saved_models(spark, data_dir)
    )

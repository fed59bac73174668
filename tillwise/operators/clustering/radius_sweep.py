"""DBSCAN parameter sweep over distance metrics and ``eps`` radii."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from tillwise.execution import run_concurrently, create_local_df
from tillwise.operators.clustering.dbscan import NOISE, fit_dbscan
from tillwise.operators.clustering.silhouette import estimate_silhouette_scores
from tillwise.workspace import materialize

_COUNT_COLUMNS = ("clusters", "core_points", "noise_points", "largest_cluster")


def sweep_radii(
    points: DataFrame,
    radii: Mapping[str, Sequence[float]],
    min_samples: int = 5,
    tolerance: float = 0.005,
) -> DataFrame:
    """Fit DBSCAN for each metric and radius, and return one summary row per run.

    Counts are exact and the silhouette score is accurate to within ``tolerance``. ``radius_no`` is
    the 1-based ascending rank of the radius within its metric. Noise is not counted as a cluster,
    but is treated as a label in the silhouette score.
    """
    runs = {
        f"{metric}/{radius_no}": (metric, radius_no, float(eps))
        for metric, metric_radii in radii.items()
        for radius_no, eps in enumerate(sorted(metric_radii), 1)
    }

    def fit_labels(name: str) -> DataFrame:
        metric, _, eps = runs[name]
        return fit_dbscan(points, eps, min_samples, metric)[1].withColumn(
            "model", lit(name)
        )

    label_dfs = run_concurrently(
        points.sparkSession, *(partial(fit_labels, name) for name in runs)
    )
    labelled = materialize(
        reduce(DataFrame.union, label_dfs).join(points, "id"), "swept"
    )
    cluster_sizes = labelled.groupBy("model", "cluster_no").agg(
        count("*").alias("members"), count_if("is_core").alias("cores")
    )
    counts = cluster_sizes.groupBy("model").agg(
        expr(f"count_if(cluster_no != {NOISE}) AS clusters"),
        F.sum("cores").alias("core_points"),
        expr(f"max(if(cluster_no = {NOISE}, members, 0)) AS noise_points"),
        expr(f"max(if(cluster_no = {NOISE}, 0, members)) AS largest_cluster"),
    )
    scores = estimate_silhouette_scores(labelled, tolerance)
    rows = [(name, *run, scores.get(name)) for name, run in runs.items()]
    schema = "model string, metric string, radius_no int, eps double, silhouette_score double"
    report = create_local_df(points.sparkSession, rows, schema).join(
        counts, "model", "left"
    )
    report = report.fillna(0, _COUNT_COLUMNS)
    return report.select(
        "metric", "radius_no", "eps", *_COUNT_COLUMNS, "silhouette_score"
    )

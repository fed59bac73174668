"""Silhouette scores using Euclidean distance; MLlib uses squared distance, so its scores differ.

A point's silhouette is (b - a) / max(a, b), where a is its mean distance to the rest of its own
cluster and b is its smallest mean distance to another cluster. It is 0 in a singleton cluster. The
score is defined only if n points have 2 to n - 1 labels. Noise is treated as an ordinary label.

Distances are summed per cluster within bounded tiles, so pairs are never shuffled. The exact
functions use every distinct point. Large inputs with up to three features are aggregated over a
hierarchical grid in near-linear time. Other inputs are compared pairwise in quadratic time, with
each tile's distances reused for both directions. The estimate compares every point with grid
cells instead, which takes linear time and provides error bounds.
"""

from collections.abc import Iterator, Mapping
from functools import reduce
from math import sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillwise.execution import (
    collect_bounded_rows,
    collect_if_small,
    create_local_df,
    estimate_task_count,
)
from tillwise.joins import lookup_join
from tillwise.operators.clustering.centres import Centres, assign_clusters_per_model
from tillwise.operators.clustering.distance_totals import (
    MAX_DIMENSIONS,
    distance_totals,
)
from tillwise.operators.clustering.points import (
    get_dimensions,
    deduplicate_points,
    mean_features,
    per_axis_sql,
)
from tillwise.operators.clustering.silhouette_block import ClusterCells
from tillwise.operators.tiles import (
    union_probes_and_targets,
    map_large_cells,
    map_tile_pairs,
)
from tillwise.tasks import map_partitions
from tillwise.workspace import materialize

TILE_ROWS = 32_768
# Up to this many distinct points, comparing all pairs is faster than the extra grid passes.
MAX_PAIRED_PLACES = 100_000
# Grids with up to this many cells are broadcast to every task; larger grids are tiled.
MAX_COPIED_CELLS = 200_000
MAX_MODELS = 20_000
# Initial cell size, in units of cluster radius * sqrt(tolerance). Usually enough for 3 features.
_INITIAL_CELL_SIDE = 4.5
_TILE_COLUMNS = ("model AS cell", "id", "features", "cluster_no", "weight")
_SUMS_SCHEMA = (
    "model string, id bigint, cluster_no int, weight bigint, "
    "other int, members bigint, low double, high double"
)


class _ScoreEstimate(NamedTuple):
    """A model's score, its error bound, and the largest error bound of any cluster mean."""

    value: float | None = None
    error: float = 0.0
    cluster_error: float = 0.0


def compute_point_silhouettes(
    labelled: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Compute each point's exact a, b, nearest other cluster and silhouette.

    ``labelled`` must have the columns ``(id, features, cluster_no)``.
    """
    distinct_points = _deduplicate_labelled_points(labelled)
    distances = _mean_distance_bounds(_exact_distance_sums(distinct_points, tile_rows))
    silhouettes = distances.join(distinct_points.select("id", "features"), "id").select(
        "features",
        "cluster_no",
        col("own_low").alias("own_distance"),
        col("other_low").alias("other_distance"),
        "next_cluster",
        _silhouette("own_low", "other_low").alias("silhouette"),
    )
    silhouettes = materialize(silhouettes, "silhouettes")
    joined = lookup_join(labelled, silhouettes, ["features", "cluster_no"], "id")
    return joined.select("id", *silhouettes.columns[1:])


def compute_exact_silhouette(
    labelled: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return one row per cluster with ``members``, ``cluster_silhouette`` and the overall score."""
    sums = _exact_distance_sums(_deduplicate_labelled_points(labelled), tile_rows)
    cluster_totals = materialize(_totals_from_sums(sums), "silhouettes")
    return _join_model_scores(
        cluster_totals, _collect_model_scores(cluster_totals)
    ).drop("model")


def estimate_silhouettes(
    labelled: DataFrame,
    tolerance: float = 0.001,
    cluster_tolerance: float = 1.0,
    max_copied_cells: int = MAX_COPIED_CELLS,
) -> DataFrame:
    """Approximate :func:`compute_exact_silhouette` per ``model``, with guaranteed error bounds.

    Scores are accurate to within ``tolerance`` and cluster means to within ``cluster_tolerance``.
    Models that exceed either tolerance are recomputed on a finer grid.
    """
    passes = _refine_estimates(labelled, tolerance, cluster_tolerance, max_copied_cells)
    return reduce(
        DataFrame.unionByName, (_join_model_scores(*result) for result in passes)
    )


def estimate_model_silhouettes(
    points: DataFrame,
    models: Mapping[str, Centres],
    tolerance: float,
    cluster_tolerance: float,
) -> DataFrame:
    """Assign clusters and run :func:`estimate_silhouettes`, in batches of ``MAX_MODELS`` models."""
    model_items, results = list(models.items()), []
    for start in range(0, max(1, len(model_items)), MAX_MODELS):
        labelled = assign_clusters_per_model(
            points, dict(model_items[start : start + MAX_MODELS])
        )
        results.append(estimate_silhouettes(labelled, tolerance, cluster_tolerance))
    return reduce(DataFrame.unionByName, results)


def estimate_silhouette_scores(
    labelled: DataFrame,
    tolerance: float = 0.001,
    max_copied_cells: int = MAX_COPIED_CELLS,
) -> dict[str, float | None]:
    """Return each model's estimated silhouette score, or None where it is undefined."""
    passes = _refine_estimates(labelled, tolerance, 1.0, max_copied_cells)
    return {
        model: score.value for _, scores in passes for model, score in scores.items()
    }


def _refine_estimates(
    labelled: DataFrame,
    tolerance: float,
    cluster_tolerance: float,
    max_copied_cells: int,
) -> Iterator[tuple[DataFrame, dict[str, _ScoreEstimate]]]:
    """Yield each refinement pass's per-cluster totals and the scores that met both tolerances."""
    labelled = materialize(
        labelled.select("model", "id", "features", "cluster_no"), "labelled"
    )
    dimensions = max(1, get_dimensions(labelled))
    cell_sizes = {
        model: _INITIAL_CELL_SIDE * sqrt(tolerance) * (radius or 1.0)
        for model, radius in _cluster_radii(labelled, dimensions)
    }
    while True:
        grids = create_local_df(
            labelled.sparkSession, cell_sizes.items(), "model string, side double"
        )
        cells = _aggregate_grid_cells(labelled.join(grids, "model"), dimensions)
        points = labelled.where(col("model").isin(*cell_sizes))
        if (local_cells := collect_if_small(cells, max_copied_cells)) is not None:
            totals = _totals_from_broadcast_cells(points, local_cells)
        else:
            totals = _totals_from_sums(
                _tiled_distance_sums(points.selectExpr("*", "1L AS weight"), cells)
            )
        cluster_totals = materialize(totals, "silhouettes")
        converged = {}
        for model, score in _collect_model_scores(cluster_totals).items():
            error_ratio = max(
                score.error / tolerance, score.cluster_error / cluster_tolerance
            )
            if error_ratio > 1:
                cell_sizes[model] *= 0.8 / sqrt(error_ratio)
            else:
                converged[model] = score
                del cell_sizes[model]
        yield cluster_totals, converged
        if not cell_sizes:
            return


def _deduplicate_labelled_points(labelled: DataFrame) -> DataFrame:
    """Deduplicate labelled points into weighted, zero-variance cells of a single model."""
    distinct_points = materialize(deduplicate_points(labelled, "cluster_no"), "places")
    return distinct_points.selectExpr("*", "'' AS model", "0D AS spread")


def _spread(dimensions: int) -> Column:
    return expr(per_axis_sql("var_pop(features[{0}])", dimensions, " + ")).alias(
        "spread"
    )


def _cluster_radii(labelled: DataFrame, dimensions: int) -> list[tuple[str, float]]:
    """Return each model's RMS cluster radius.

    The radius is infinite for a single-cluster model, which has no score and needs no grid.
    """
    cluster_stats = labelled.groupBy("model", "cluster_no").agg(
        expr("count(*) n"), _spread(dimensions)
    )
    radius = expr("if(count(*) > 1, sqrt(sum(n * spread) / sum(n)), double('inf'))")
    return collect_bounded_rows(
        cluster_stats.groupBy("model").agg(radius), MAX_MODELS, "models"
    )


def _aggregate_grid_cells(points: DataFrame, dimensions: int) -> DataFrame:
    bins = (
        expr(f"rint(features[{axis}] / side) AS step{axis}")
        for axis in range(dimensions)
    )
    cells = points.groupBy("model", "cluster_no", *bins).agg(
        F.min("id").alias("id"),
        mean_features(dimensions).alias("features"),
        count("*").alias("weight"),
        _spread(dimensions),
    )
    return cells.select("model", "cluster_no", "id", "features", "weight", "spread")


def _totals_from_broadcast_cells(points: DataFrame, cells: pa.Table) -> DataFrame:
    """Compute bounds on each cluster's silhouette sum, sending all cells to every task."""
    grids = {
        model: ClusterCells(model_cells)
        for model, model_cells in _split_by("model", cells)
    }

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model, model_points in _split_by("model", pa.table(batch)):
                for totals in grids[model].silhouette_totals(model_points):
                    model_column = pa.repeat(model, totals.num_rows)
                    yield from totals.append_column("model", model_column).to_batches()

    schema = "cluster_no int, members bigint, low double, high double, model string"
    # Models differ in cost, so repartition their points evenly to avoid skew.
    balanced = points.select("model", "cluster_no", "features").repartition(
        estimate_task_count(points)
    )
    partial_sums = map_partitions(balanced, score_partition, schema)
    return partial_sums.groupBy("model", "cluster_no").agg(
        *_sum_columns("members", "low", "high")
    )


def _exact_distance_sums(places: DataFrame, tile_rows: int) -> DataFrame:
    """Compute partial sums of the distances from each distinct point to each cluster's members."""
    n_points = places.count()
    if (
        n_points > MAX_PAIRED_PLACES
        and (dimensions := get_dimensions(places)) <= MAX_DIMENSIONS
    ):
        totals = distance_totals(places, n_points, dimensions)
        return totals.selectExpr(
            "'' AS model", "*", "total AS low", "total AS high"
        ).drop("total")
    rows = places.selectExpr(*_TILE_COLUMNS, "spread")
    return map_tile_pairs(rows, tile_rows, _symmetric_distance_sums, _SUMS_SCHEMA)


def _tiled_distance_sums(points: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute bounds on partial point-to-cluster distance sums, for any number of cells."""
    rows = union_probes_and_targets(
        points.selectExpr(*_TILE_COLUMNS), cells.selectExpr(*_TILE_COLUMNS, "spread")
    )
    return map_large_cells(
        rows, points.count(), TILE_ROWS, _distance_sums, _SUMS_SCHEMA
    )


def _totals_from_sums(distance_sums: DataFrame) -> DataFrame:
    """Compute bounds on each cluster's silhouette sum from partial distance sums."""
    return (
        _mean_distance_bounds(distance_sums)
        .groupBy("model", "cluster_no")
        .agg(
            F.sum("weight").alias("members"),
            F.sum(col("weight") * _silhouette("own_high", "other_low")).alias("low"),
            F.sum(col("weight") * _silhouette("own_low", "other_high")).alias("high"),
        )
    )


def _mean_distance_bounds(distance_sums: DataFrame) -> DataFrame:
    """Compute bounds on each point's mean intra-cluster and nearest-cluster distances."""
    keys = ("model", "id", "cluster_no", "weight")
    # Round means to 12 decimal places so that floating-point error cannot break a tie.
    sort_key = "struct(rint(1e12 * low / members), other)"
    return (
        distance_sums.repartition("model", "id")
        .groupBy(*keys, "other")
        .agg(*_sum_columns("members", "low", "high"))
        .selectExpr("*", "other = cluster_no AS own")
        .groupBy(*keys)
        .agg(
            expr("max(if(own, members, NULL)) = 1 AS alone"),
            expr("max(if(own, low / greatest(members - 1, 1), NULL)) AS own_low"),
            expr("max(if(own, high / greatest(members - 1, 1), NULL)) AS own_high"),
            expr("min(if(own, NULL, low / members)) AS other_low"),
            expr("min(if(own, NULL, high / members)) AS other_high"),
            expr(f"min(if(own, NULL, {sort_key})).other AS next_cluster"),
        )
    )


def _distance_sums(points: pa.Table, targets: pa.Table) -> Iterator[pa.Table]:
    """Yield distance sum bounds, with one row per point and cluster in the tile."""
    cells = ClusterCells(targets)
    for chunk, low, high in cells.distance_totals(points):
        yield _build_sums_table(chunk, cells.clusters, cells.members, low, high)


def _symmetric_distance_sums(ours: pa.Table, theirs: pa.Table) -> Iterator[pa.Table]:
    """Yield distance sums for the points of both tiles, reusing distances in both directions."""
    if ours is theirs:
        yield from _distance_sums(ours, theirs)
        return
    cells = ClusterCells(theirs)
    for cluster, cluster_points in _split_by("cluster_no", ours):
        for chunk, forward, reverse in cells.mutual_totals(cluster_points):
            members = chunk["weight"].to_numpy().sum(keepdims=True)
            yield _build_sums_table(
                chunk, cells.clusters, cells.members, forward, forward
            )
            yield _build_sums_table(
                cells.rows, np.int32([cluster]), members, reverse, reverse
            )


def _build_sums_table(
    points: pa.Table,
    clusters: np.ndarray,
    members: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> pa.Table:
    point_idx, cluster_idx = np.divmod(np.arange(low.size), len(clusters))
    return pa.table(
        {
            "model": points["cell"].take(point_idx),
            **{
                name: points[name].take(point_idx)
                for name in ("id", "cluster_no", "weight")
            },
            "other": clusters[cluster_idx],
            "members": members[cluster_idx],
            "low": low.ravel(),
            "high": high.ravel(),
        }
    )


def _silhouette(own: str, other: str) -> Column:
    return expr(
        f"CASE WHEN {other} IS NULL THEN NULL WHEN alone OR {own} = {other} THEN 0D"
        f" ELSE ({other} - {own}) / greatest({own}, {other}) END"
    )


def _collect_model_scores(cluster_totals: DataFrame) -> dict[str, _ScoreEstimate]:
    model_scores = cluster_totals.groupBy("model").agg(
        expr("count(*) BETWEEN 2 AND sum(members) - 1 AS defined"),
        expr("sum(low + high) / sum(members) / 2 AS value"),
        expr("sum(high - low) / sum(members) / 2 AS error"),
        expr("max((high - low) / members / 2) AS cluster_error"),
    )
    rows = collect_bounded_rows(model_scores, MAX_MODELS, "models")
    return {
        model: _ScoreEstimate(*score) if defined else _ScoreEstimate()
        for model, defined, *score in rows
    }


def _join_model_scores(
    cluster_totals: DataFrame, scores: Mapping[str, _ScoreEstimate]
) -> DataFrame:
    rows = [(model, score.value) for model, score in scores.items()]
    scores_df = create_local_df(
        cluster_totals.sparkSession, rows, "model string, silhouette_score double"
    )
    return cluster_totals.join(scores_df, "model").selectExpr(
        "model",
        "cluster_no",
        "members",
        "if(silhouette_score IS NULL, NULL, (low + high) / members / 2) AS cluster_silhouette",
        "silhouette_score",
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _split_by(column: str, rows: pa.Table) -> Iterator[tuple[str | int, pa.Table]]:
    for value in rows[column].unique().to_pylist():
        yield value, rows.filter(pc.equal(rows[column], value))

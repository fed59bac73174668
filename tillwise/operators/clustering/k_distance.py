"""Distance to each point's k-th nearest neighbour: the smallest eps that makes it a core point."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, explode, lit

from tillwise.frames import top_k_per_group
from tillwise.functions import blocks
from tillwise.functions.numbers import is_finite
from tillwise.joins import lookup_join
from tillwise.operators.clustering.points import deduplicate_points
from tillwise.operators.clustering.regions import Regions, iter_neighbour_blocks
from tillwise.workspace import materialize

REGION_ROWS = 2_048


def compute_k_distances(
    points: DataFrame, k: int = 5, region_rows: int = REGION_ROWS
) -> DataFrame:
    """Return the exact ``(id, k_distance)``, counting each point as its own neighbour.

    The distance is null if there are fewer than ``k`` points.
    """
    distinct_points = materialize(deduplicate_points(points), "places")
    count = distinct_points.count()
    if not count:
        return points.select("id", lit(None).cast("double").alias("k_distance"))
    regions = Regions.fit(distinct_points, count, region_rows)

    def search_within_region(region: int, rows: pa.Table) -> pa.Table:
        projected = rows.select(["id", "features", "weight", "cell"])
        return projected.append_column("nearest", _k_smallest_distances(rows, rows, k))

    def search_across_regions(
        probes: pa.Table, targets: pa.Table
    ) -> Iterator[pa.Table]:
        nearest = _k_smallest_distances(probes, targets, k)
        yield pa.table({"id": probes["id"], "nearest": nearest})

    schema = "id bigint, features array<double>, weight bigint, cell bigint, nearest array<double>"
    local_knn = materialize(
        regions.map_inside(distinct_points, search_within_region, schema), "homes"
    )
    probes = local_knn.select(
        "id", "features", "cell", array_max("nearest").alias("radius")
    )
    cross_region_knn = regions.map_across(
        probes,
        local_knn.drop("nearest"),
        search_across_regions,
        "id bigint, nearest array<double>",
    )
    distances = cross_region_knn.union(local_knn.select("id", "nearest"))
    distances = distances.select("id", explode("nearest").alias("k_distance"))
    kth_nearest = top_k_per_group(distances, ["id"], ["k_distance"], k)
    kth_nearest = kth_nearest.where((col("rank") == k) & is_finite(col("k_distance")))
    distance_lookup = materialize(
        distinct_points.join(kth_nearest, "id").select("features", "k_distance"),
        "distances",
    )
    key_counts = distinct_points.selectExpr("features", "weight AS count")
    return lookup_join(
        points, distance_lookup, ["features"], "id", "left", key_counts
    ).select("id", "k_distance")


def _k_smallest_distances(probes: pa.Table, targets: pa.Table, k: int) -> pa.Array:
    """Return each probe's ``k`` smallest distances, counting each target ``weight`` times.

    Results are padded with infinity if there are too few targets.
    """
    probe_matrix = blocks.to_matrix(probes["features"])
    repeats = np.minimum(targets["weight"].to_numpy(), k)
    target_matrix = np.repeat(blocks.to_matrix(targets["features"]), repeats, axis=0)
    nearest = np.full((len(probe_matrix), k), np.inf)
    for rows, columns in iter_neighbour_blocks(
        probe_matrix, target_matrix, lambda: np.sqrt(nearest.max(axis=1))
    ):
        sq_distances = blocks.squared_distances(
            probe_matrix[rows], target_matrix.take(columns, 0)
        )
        nearest[rows] = np.partition(
            np.hstack([nearest[rows], sq_distances]), k - 1, axis=1
        )[:, :k]
    return blocks.from_matrix(np.sqrt(nearest))

"""Exact Ward hierarchical clustering, merging mutual nearest neighbours in parallel.

Ward's linkage is reducible: mutual nearest neighbours merge in the final tree regardless of other
merges (Murtagh, 1983). Each pass partitions the space into regions and, within each, performs all
merges that no outside cluster could affect. The next pass uses different boundaries. If a pass
makes little progress, unresolved clusters also search other regions, which always finds a merge.

A cluster is identified by its lowest point id.
"""

from collections.abc import Collection, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, least, lit, struct

from tillwise.execution import collect_bounded_rows, create_local_df
from tillwise.functions import blocks
from tillwise.joins import lookup_join
from tillwise.operators.clustering.centres import Centres
from tillwise.operators.clustering.points import (
    TooFewPointsError,
    get_dimensions,
    deduplicate_points,
    mean_features,
    per_axis_sql,
)
from tillwise.operators.clustering.regions import Regions
from tillwise.operators.clustering.ward_block import ClusterBlock, merge_block
from tillwise.operators.components import connected_components, with_component
from tillwise.operators.ordering import assign_cluster_numbers, with_row_index
from tillwise.workspace import materialize

REGION_ROWS = 2_500
# A pass that leaves more than this fraction of the clusters triggers a cross-region search.
SLOW_PASS_RATIO = 0.75

# A row is a completed merge if ``absorbed`` is set, and an active cluster otherwise.
_STEP_SCHEMA = (
    "id bigint, absorbed bigint, height double, weight bigint, features array<double>, "
    "cell bigint, partner bigint, cost double, certain boolean"
)
_MERGE_COLUMNS = (
    "absorbed AS right_id",
    "id AS left_id",
    "height",
    "weight AS merged_size",
)


def build_ward_tree(points: DataFrame, region_rows: int = REGION_ROWS) -> DataFrame:
    """Return one row per merge: ``right_id`` merges into the lower ``left_id`` at ``height``.

    Duplicate points merge first, one at a time, at height 0.
    """
    distinct_points = materialize(deduplicate_points(points), "places")
    duplicates = with_row_index(
        _merge_duplicate_points(points, distinct_points), ["left_id", "right_id"]
    )
    offsets = duplicates.groupBy("left_id").agg(F.min("row_index").alias("first"))
    duplicate_merges = lookup_join(
        duplicates, materialize(offsets, "firsts"), ["left_id"], "right_id"
    ).selectExpr(
        "right_id", "left_id", "height", "row_index - first + 2 AS merged_size"
    )
    return reduce(
        DataFrame.unionByName,
        _merge_distinct_points(distinct_points, region_rows),
        duplicate_merges,
    )


def compute_ward_labels(
    points: DataFrame, k: int = 2, region_rows: int = REGION_ROWS
) -> DataFrame:
    """Return ``(id, cluster_no)`` for ``k`` Ward clusters, numbered in order of their lowest id."""
    return cut_tree(points, _compute_merges(points, region_rows), k)


def cut_tree(points: DataFrame, tree: DataFrame, k: int) -> DataFrame:
    """Label the points by removing the ``k - 1`` highest merges from the tree."""
    if k < 1:
        raise ValueError("the number of clusters must be at least 1")
    lower_merges = tree.join(
        _get_top_merges(tree, k - 1).select("right_id"), "right_id", "left_anti"
    )
    components = connected_components(
        lower_merges.selectExpr("right_id AS src", "left_id AS dst")
    )
    members = with_component(points.select("id"), "id", components)
    cluster_numbers = assign_cluster_numbers(members, "component", "id")
    return members.join(cluster_numbers, "component").select("id", "cluster_no")


def cut_tree_at_levels(
    points: DataFrame, tree: DataFrame, ks: Collection[int]
) -> DataFrame:
    """Return ``(k, id, cluster_no)`` for each k, cutting the full tree only at the largest k.

    Coarser cuts are derived by treating those clusters as the leaves of the remaining top merges.
    """
    max_k, min_k = max(ks), min(ks)
    if min_k < 1:
        raise ValueError("the number of clusters must be at least 1")
    leaves = cut_tree(points, tree, max_k)
    if max_k == min_k:
        return leaves.select(lit(max_k).alias("k"), "*")
    top_merges = (
        _get_top_merges(tree, max_k - 1).select("left_id", "right_id").collect()
    )
    cluster_ids = {(cluster_id,) for merge in top_merges for cluster_id in merge}
    endpoints = leaves.join(
        create_local_df(points.sparkSession, cluster_ids, "id bigint"),
        "id",
        "left_semi",
    )
    leaf_by_id = dict(collect_bounded_rows(endpoints, 2 * max_k, "cluster names"))
    rows = []
    for k in set(ks):
        parents = {
            leaf_by_id[right]: leaf_by_id[left] for left, right in top_merges[k - 1 :]
        }
        labels, unused_labels = [], iter(range(k))
        for leaf in range(len(top_merges) + 1):
            labels.append(
                labels[parents[leaf]] if leaf in parents else next(unused_labels)
            )
        rows += [(leaf, k, label) for leaf, label in enumerate(labels)]
    label_lookup = create_local_df(
        points.sparkSession, rows, "leaf int, k int, cluster_no int"
    )
    return (
        leaves.toDF("id", "leaf")
        .join(label_lookup, "leaf")
        .select("k", "id", "cluster_no")
    )


def fit_ward(points: DataFrame, k: int = 2) -> tuple[Centres, DataFrame]:
    """Return the cluster centroids, used to label new points, and the input points' labels."""
    return fit_ward_per_k(points, [k])[k]


def fit_ward_per_k(
    points: DataFrame, ks: Collection[int]
) -> dict[int, tuple[Centres, DataFrame]]:
    """Return the :func:`fit_ward` result for each k, building the tree only once."""
    if not ks:
        return {}
    dimensions = get_dimensions(points)
    if not dimensions:
        raise TooFewPointsError("there are no points to cluster")
    labels = cut_tree_at_levels(points, _compute_merges(points, REGION_ROWS), ks)
    clusters = points.join(labels, "id").groupBy("k", "cluster_no")
    means = sorted(
        collect_bounded_rows(
            clusters.agg(mean_features(dimensions)), sum(ks), "clusters"
        )
    )
    return {
        k: (
            Centres.of([mean for level, _, mean in means if level == k]),
            labels.where(col("k") == k).drop("k"),
        )
        for k in ks
    }


def _get_top_merges(tree: DataFrame, count: int) -> DataFrame:
    """Return the last ``count`` merges, highest first."""
    return tree.orderBy(desc("height"), desc("left_id"), desc("right_id")).limit(count)


def _compute_merges(points: DataFrame, region_rows: int) -> DataFrame:
    """Build the tree without ``merged_size``, which is not needed to cut it."""
    distinct_points = materialize(deduplicate_points(points), "places")
    merges = [
        step.drop("merged_size")
        for step in _merge_distinct_points(distinct_points, region_rows)
    ]
    return reduce(
        DataFrame.unionByName, merges, _merge_duplicate_points(points, distinct_points)
    )


def _merge_duplicate_points(points: DataFrame, distinct_points: DataFrame) -> DataFrame:
    representatives = distinct_points.where("weight > 1").selectExpr(
        "features", "id AS left_id"
    )
    key_counts = distinct_points.selectExpr("features", "weight AS count")
    duplicates = lookup_join(
        points, representatives, ["features"], "id", counts=key_counts
    ).where("id != left_id")
    return duplicates.selectExpr("id AS right_id", "left_id", "0D AS height")


def _merge_distinct_points(
    distinct_points: DataFrame, region_rows: int
) -> list[DataFrame]:
    """Merge all distinct points into one cluster and return a DataFrame of merges per step."""
    clusters = distinct_points.withColumn("height", lit(0.0))
    steps = []
    count, min_weight = _get_count_and_min_weight(clusters)
    while count > 1:
        regions = Regions.fit(clusters, count, region_rows, seed=len(steps))
        steps.append(
            materialize(_merge_within_regions(clusters, regions, min_weight), "ward")
        )
        if len(regions) == 1:
            break
        clusters = steps[-1].where("absorbed IS NULL")
        previous_count = count
        count, min_weight = _get_count_and_min_weight(clusters)
        if count > SLOW_PASS_RATIO * previous_count:
            steps.append(
                materialize(
                    _merge_across_regions(clusters, regions, min_weight), "ward"
                )
            )
            clusters = steps[-1]
            count, min_weight = _get_count_and_min_weight(clusters)
    return [
        step.where("absorbed IS NOT NULL").selectExpr(*_MERGE_COLUMNS) for step in steps
    ]


def _get_count_and_min_weight(clusters: DataFrame) -> tuple[int, int]:
    return clusters.agg(F.count("*"), F.min("weight")).first()


def _merge_within_regions(
    clusters: DataFrame, regions: Regions, min_weight: int
) -> DataFrame:
    def merge_region(region: int, rows: pa.Table) -> pa.Table:
        def min_outside_cost(block: ClusterBlock) -> np.ndarray:
            margins = regions.margins(region, block.centres) * (1 - 1e-9)
            return margins**2 / (1 / block.sizes + 1 / min_weight)

        result = merge_block(ClusterBlock.from_rows(rows), min_outside_cost)
        block = result.left_over
        remaining = {
            "id": block.ids,
            "height": block.heights,
            "weight": block.sizes,
            "features": blocks.from_matrix(block.centres),
            "cell": np.full(len(block), region),
            "partner": result.partners,
            "cost": result.costs,
            "certain": result.costs < min_outside_cost(block),
        }
        return pa.concat_tables(
            [result.merges, pa.table(remaining)], promote_options="default"
        )

    rows = clusters.select("id", "weight", "features", "height")
    return regions.map_inside(rows, merge_region, _STEP_SCHEMA)


def _merge_across_regions(
    clusters: DataFrame, regions: Regions, min_weight: int
) -> DataFrame:
    """Merge all mutual nearest neighbours once. Every output row is an active cluster."""

    def find_nearest(
        query_rows: pa.Table, region_table: pa.Table
    ) -> Iterator[pa.Table]:
        query_block = ClusterBlock.from_rows(query_rows)
        region_block = ClusterBlock.from_rows(region_table)
        nearest, costs = query_block.cheapest_among(region_block)
        yield pa.table(
            {"id": query_block.ids, "cost": costs, "partner": region_block.ids[nearest]}
        )

    columns = ("id", "weight", "features", "height", "cell")
    queries = clusters.where("NOT certain").selectExpr(
        *columns, f"sqrt(cost * (1 / weight + 1 / {min_weight})) AS radius"
    )
    candidates = regions.map_across(
        queries,
        clusters.select(*columns),
        find_nearest,
        "id bigint, cost double, partner bigint",
    )
    candidates = candidates.union(clusters.select(*candidates.columns))
    best_candidates = candidates.groupBy("id").agg(
        F.min(struct("cost", "partner")).alias("best")
    )
    centre_sql = per_axis_sql(
        "sum(weight * features[{0}]) / sum(weight)", regions.lows.shape[1]
    )
    return (
        clusters.select(*columns)
        .join(best_candidates.select("id", "best.*"), "id")
        .groupBy(
            least("id", "partner").alias("low"), greatest("id", "partner").alias("high")
        )
        .agg(
            expr("min(id) AS id"),
            expr("if(count(*) = 2, max(id), NULL) AS absorbed"),
            expr(
                "greatest(max(height), if(count(*) = 2, sqrt(2 * min(cost)), 0)) AS height"
            ),
            expr("sum(weight) AS weight"),
            expr(f"if(count(*) = 2, array({centre_sql}), first(features)) AS features"),
        )
        .drop("low", "high")
    )

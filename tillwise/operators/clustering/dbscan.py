"""Exact grid-based DBSCAN (Gan and Tao, 2015) that avoids enumerating neighbours in dense regions.

A cube with at least ``min_samples`` points is *dense*: all its points are core points of the same
cluster, so it collapses to a single node in the cluster graph. Neighbours are counted only for the
few points in sparse cubes, each of which is its own node. Dense cubes are first connected using one
representative point each; the remaining points are compared only if the cubes are still in
different components.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
    xxhash64,
)

from tillwise.execution import run_concurrently, create_local_df, spread
from tillwise.frames import semi_join
from tillwise.joins import lookup_join
from tillwise.operators.clustering.eps_grid import EpsGrid, resolve_metric
from tillwise.operators.clustering.points import get_dimensions, per_axis_sql
from tillwise.operators.components import connected_components, with_component
from tillwise.operators.ordering import assign_cluster_numbers
from tillwise.operators.tiles import tiled_join
from tillwise.workspace import materialize

NOISE = -1


@dataclass(frozen=True)
class DbscanModel:
    """A fitted DBSCAN model holding the distinct core points ``(at, cluster_no)``.

    The core points stay in a DataFrame because their number grows with the input.
    """

    cores: DataFrame
    grid: EpsGrid
    min_samples: int
    has_zero_core: bool = False

    def predict(self, points: DataFrame) -> DataFrame:
        """Add the lowest ``cluster_no`` among core points within eps, or -1 if there are none."""
        if self.has_zero_core:
            return points.withColumn("cluster_no", lit(0))
        grid = self.grid
        cores = grid.with_cube(self.cores)
        cubes = grid.describe_cubes(cores, F.min("cluster_no").alias("cluster_no"))
        binned = grid.place(points)
        positions = (
            binned.where("at IS NOT NULL")
            .groupBy("at", "cube")
            .agg(F.min("id").alias("id"))
        )
        cubes, positions = run_concurrently(
            points.sparkSession,
            lambda: materialize(cubes, "cubes"),
            lambda: materialize(positions, "spots"),
        )

        # If a cube contains core points, only a lower-numbered cluster nearby can change a label.
        query_cubes = positions.select("cube").distinct()
        query_cubes = query_cubes.join(
            cubes.selectExpr("cube", "cluster_no AS own"), "cube", "left"
        )
        candidate_cubes = (
            grid.nearby(query_cubes, cubes)
            .where("a.own IS NULL OR b.cluster_no < a.own OR a.cube = b.cube")
            .selectExpr(
                "a.cube", "b.cube AS cell", "b.cluster_no", "b.at", "b.low", "b.high"
            )
        )
        min_confirmed_cluster = F.min(
            when(grid.within_eps("a", "b"), col("cluster_no"))
        )
        candidates = (
            positions.alias("a")
            .join(candidate_cubes.alias("b"), "cube")
            .where(grid.boxes_within_eps("a.at", "a.at", "b"))
            .withColumn("certain", min_confirmed_cluster.over(Window.partitionBy("id")))
            .where("certain IS NULL OR cluster_no <= certain")
            .selectExpr(
                "id", "a.at", "cell", "cluster_no", "cluster_no <=> certain AS proven"
            )
        )
        candidates = materialize(candidates, "trials")
        targets = cores.withColumnRenamed("cube", "cell")
        verified = _filter_probes_within_eps(
            grid, candidates.where("NOT proven"), targets
        )
        matches = verified.unionByName(candidates.where("proven"))
        labels = materialize(
            matches.groupBy("at").agg(F.min("cluster_no").alias("found")), "labels"
        )
        zero_vector_label = 0 if grid.reaches_zero and not cubes.isEmpty() else NOISE
        default_label = when(isnull("at"), zero_vector_label).otherwise(NOISE)
        return lookup_join(binned, labels, ["at"], "id", "left").select(
            *points.columns, coalesce("found", default_label).alias("cluster_no")
        )

    def state(self) -> tuple[dict, dict]:
        settings = {
            "min_samples": self.min_samples,
            "has_zero_core": self.has_zero_core,
        }
        return {"cores": self.cores}, {"grid": asdict(self.grid), **settings}

    @classmethod
    def restore(
        cls, tables: Mapping[str, DataFrame], settings: Mapping
    ) -> "DbscanModel":
        return cls(tables["cores"], **{**settings, "grid": EpsGrid(**settings["grid"])})


def fit_dbscan(
    points: DataFrame, eps: float = 0.5, min_samples: int = 5, metric: str = "cosine"
) -> tuple[DbscanModel, DataFrame]:
    """Fit DBSCAN and return the model and its labels ``(id, cluster_no, is_core)``.

    A point's neighbours lie at distance ``eps`` or less and include the point itself. Clusters are
    numbered in order of their lowest core point id, and a border point is assigned to the
    lowest-numbered cluster with a core point within eps.
    """
    metric = resolve_metric(metric)
    if eps <= 0 or min_samples < 1:
        raise ValueError("eps must be positive and min_samples at least 1")
    grid = EpsGrid(metric, float(eps), max(1, get_dimensions(points)))

    binned = grid.place(points).select("id", "at", "cube")
    if grid.reaches_zero:
        total_count, zero_count = binned.agg(count("*"), count_if(isnull("at"))).first()
        if zero_count and total_count >= min_samples:
            return _fit_around_zeros(points, grid, min_samples, zero_count)
    dense_cubes = grid.describe_cubes(
        binned, F.min("id").alias("node"), count("*").alias("points")
    )
    dense_cubes = materialize(dense_cubes.where(col("points") >= min_samples), "dense")
    members = binned.join(
        dense_cubes.select("cube", "node"), "cube", "left"
    ).selectExpr(
        "id",
        "at",
        "cube",
        "coalesce(node, id) AS node",
        f"node IS NOT NULL OR {min_samples == 1} AS in_dense",
    )
    members = materialize(spread(members), "members")
    sparse_edges = materialize(
        _find_sparse_neighbours(grid, members, dense_cubes, min_samples), "links"
    )

    core_nodes = _find_core_components(grid, members, dense_cubes, sparse_edges)
    core_labels = core_nodes.join(
        assign_cluster_numbers(core_nodes, "component", "node"), "component"
    )
    border_labels = (
        sparse_edges.where("NOT is_core")
        .join(core_labels.selectExpr("node AS other", "cluster_no"), "other")
        .groupBy("node")
        .agg(F.min("cluster_no").alias("cluster_no"), lit(False).alias("is_core"))
    )
    node_labels = border_labels.union(
        core_labels.select("node", "cluster_no", lit(True))
    )
    labelled = members.join(materialize(node_labels, "nodes"), "node", "left")
    labelled = labelled.fillna({"cluster_no": NOISE, "is_core": False})
    core_points = (
        labelled.where("is_core AND at IS NOT NULL")
        .select("at", "cluster_no")
        .distinct()
    )
    labels = labelled.select("id", "cluster_no", "is_core")
    return DbscanModel(core_points, grid, min_samples), labels


def approximate_dbscan(
    points: DataFrame, eps: float, min_samples: int = 5, slack: float = 0.1
) -> DataFrame:
    """Return Euclidean labels between the exact results for ``eps`` and ``eps * (1 + slack)``.

    Points are snapped to a lattice that changes no distance by more than half the slack, then
    clustered at the midpoint radius. This bounds the number of distinct positions per cube, and
    therefore the cost of comparing two cubes, regardless of the number of points.
    """
    dimensions = max(1, get_dimensions(points))
    step = f"{0.499 * eps * slack / sqrt(dimensions)!r}D"
    snapped_sql = per_axis_sql(f"rint(features[{{0}}] / {step}) * {step}", dimensions)
    snapped_points = points.withColumn("features", expr(f"array({snapped_sql})"))
    return fit_dbscan(snapped_points, eps * (1 + slack / 2), min_samples, "euclidean")[
        1
    ]


def _fit_around_zeros(
    points: DataFrame, grid: EpsGrid, min_samples: int, zero_count: int
) -> tuple[DbscanModel, DataFrame]:
    """Fit the single-cluster case where zero vectors are core points within eps of every point."""
    binned = grid.place(points)
    labels = binned.selectExpr("id", "0 AS cluster_no", "true AS is_core", "at")
    if zero_count < min_samples:
        nonzero_points = binned.where("at IS NOT NULL").select("id", "features")
        nonzero_labels = fit_dbscan(
            nonzero_points, grid.eps, min_samples - zero_count, grid.metric
        )[1]
        labels = labels.drop("is_core").join(
            nonzero_labels.drop("cluster_no"), "id", "left"
        )
        labels = labels.fillna(True, ["is_core"])
    cores = (
        labels.where("is_core AND at IS NOT NULL").select("at", "cluster_no").distinct()
    )
    return DbscanModel(cores, grid, min_samples, True), labels.drop("at")


def _find_sparse_neighbours(
    grid: EpsGrid, members: DataFrame, dense_cubes: DataFrame, min_samples: int
) -> DataFrame:
    """Return the nodes within eps and an ``is_core`` flag for each point outside the dense cubes.

    Each dense cube is joined as a single bounding box, which keeps every grid block to a few rows.
    Its individual points are compared, in a tiled join, only if the box is partially within eps.
    """
    sparse_points = members.where("NOT in_dense AND at IS NOT NULL").select(
        "node", "cube", "at"
    )
    if sparse_points.isEmpty():
        return create_local_df(
            members.sparkSession, [], "node bigint, other bigint, is_core boolean"
        )
    boxes = sparse_points.selectExpr(
        "*", "at AS low", "at AS high", "1L AS points"
    ).unionByName(dense_cubes)
    contained_weight = when(grid.box_inside_eps("a.at", "b"), col("points")).alias(
        "weight"
    )
    overlaps = grid.nearby(sparse_points, boxes).where(
        grid.boxes_within_eps("a.at", "a.at", "b")
    )
    overlaps = materialize(
        overlaps.select(
            "a.node", "a.at", col("b.node").alias("cell"), contained_weight
        ),
        "met",
    )
    edges = overlaps.where("weight IS NOT NULL").drop("at")
    partial_overlaps = overlaps.where("weight IS NULL")
    if not partial_overlaps.isEmpty():
        box_points = semi_join(
            members.withColumnRenamed("node", "cell"), "cell", partial_overlaps
        )
        targets = box_points.groupBy("cell", "at").agg(
            F.min("id").alias("id"), expr("count(*) weight")
        )
        probes = partial_overlaps.selectExpr("node AS id", "cell", "at")
        matches = tiled_join(
            probes, materialize(targets, "spots"), grid.within_eps("probe", "target")
        )
        edges = edges.union(matches.select("probe.id", "probe.cell", "weight"))
    neighbour_count = F.sum("weight").over(Window.partitionBy("node"))
    return (
        edges.groupBy("node", col("cell").alias("other"))
        .agg(F.sum("weight").alias("weight"))
        .select("node", "other", (neighbour_count >= min_samples).alias("is_core"))
    )


def _find_core_components(
    grid: EpsGrid, members: DataFrame, dense_cubes: DataFrame, sparse_edges: DataFrame
) -> DataFrame:
    """Return ``(node, component)`` for each dense cube and each core point in a sparse cube."""
    self_loops = members.where("in_dense AND id = node").selectExpr(
        "node", "node AS other"
    )
    core_edges = sparse_edges.where("is_core").select("node", "other")
    core_nodes = core_edges.where("node = other").union(self_loops).select("other")
    representative_edges = (
        grid.nearby(spread(dense_cubes.select("node", "cube", "at")), dense_cubes)
        .where(expr("a.node < b.node") & grid.within_eps("a", "b"))
        .select("a.node", "b.node")
    )
    edges = (
        core_edges.join(core_nodes, "other", "left_semi")
        .union(self_loops)
        .union(representative_edges)
    )
    components = connected_components(edges.toDF("src", "dst"))

    cubes = dense_cubes.join(components, "node")
    candidate_pairs = (
        grid.nearby(spread(dense_cubes).join(components, "node"), cubes)
        .where(
            expr("a.component < b.component")
            & grid.boxes_within_eps("a.low", "a.high", "b")
        )
        .selectExpr(
            "a.node",
            "b.node AS cell",
            "b.low",
            "b.high",
            "a.component src",
            "b.component dst",
        )
    )
    candidate_pairs = materialize(candidate_pairs, "doubtful")
    if candidate_pairs.isEmpty():
        return components
    probes = (
        members.alias("a")
        .join(candidate_pairs.alias("b"), "node")
        .where(grid.boxes_within_eps("a.at", "a.at", "b"))
        .select("at", "cell", "src", "dst")
        .distinct()
    )
    targets = members.withColumnRenamed("node", "cell")
    matches = _filter_probes_within_eps(grid, materialize(probes, "facing"), targets)
    merged_components = connected_components(matches.select("src", "dst").distinct())
    return with_component(
        components.toDF("node", "part"), "part", merged_components
    ).drop("part")


def _filter_probes_within_eps(
    grid: EpsGrid, probes: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the probes that are within eps of a target with the same ``cell``."""
    join_inputs = (
        probes.drop("id"),
        semi_join(targets, "cell", probes).select("cell", "at").distinct(),
    )
    keyed_inputs = (df.withColumn("id", xxhash64("at")) for df in join_inputs)
    matches = tiled_join(*keyed_inputs, grid.within_eps("probe", "target"), "left_semi")
    return matches.select(*probes.columns)

"""Sum the distances from each point to each cluster, in near-linear time for low-dimensional data.

Uses the fast multipole method over a tree of cubes. Distances between points in neighbouring leaves
are computed pairwise. Every other pair is covered once, by the two largest non-adjacent cubes that
contain it: the multipole expansion of one contributes to the far field of the other. All points are
included, and the totals match a brute-force computation up to the last few floating-point digits.

Leaves are assigned to tasks in groups, so each point is shuffled only to its own group and a few
adjacent ones.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from tillwise.execution import estimate_task_count
from tillwise.functions import blocks
from tillwise.operators.clustering import cube_block
from tillwise.operators.clustering.cubes import Cubes
from tillwise.operators.clustering.silhouette_block import ClusterCells
from tillwise.operators.tiles import union_probes_and_targets, map_tiles, with_tiles
from tillwise.tasks import make_arrow_udf, map_groups, map_group_batches
from tillwise.workspace import materialize

MAX_DIMENSIONS = 3
LEAF_ROWS = 2_048
ROWS_PER_LEAF_GROUP = 65_536
TILE_ROWS = 1 << 19
TILE_FIELDS = 2_048
_PARENTS_PER_GROUP = 16
_TOTALS_SCHEMA = (
    "id bigint, cluster_no int, weight bigint, other int, members bigint, total double"
)
_LATTICE_SCHEMA = "cube bigint, cluster_no int, weight bigint, lattice array<double>"


def distance_totals(places: DataFrame, count: int, dimensions: int) -> DataFrame:
    """Compute partial sums of the distances from each point to each cluster.

    ``places`` holds ``count`` materialized, distinct rows of ``(id, features, cluster_no, weight)``.
    Each output row has a point's ``total`` distance to ``members`` points of cluster ``other``.
    """
    cubes = Cubes.fit(places, count, dimensions, LEAF_ROWS)

    def assign_leaves(features: pa.Array) -> pa.Array:
        return pa.array(cubes.homes(_to_float_matrix(features)))

    leaf_col = make_arrow_udf(assign_leaves, "bigint")("features").alias("cube")
    binned = materialize(
        places.select("id", "features", "cluster_no", "weight", leaf_col), "located"
    )
    num_tasks = max(estimate_task_count(places), ceil(count / ROWS_PER_LEAF_GROUP))
    leaf_groups = _partition_leaves(cubes, num_tasks)
    grouped_points = _replicate_to_groups(binned, leaf_groups, lambda leaf: [leaf])

    def apply_kernel(targets: DataFrame, tile_rows: int, kernel: Callable) -> DataFrame:
        tiled = with_tiles(
            union_probes_and_targets(grouped_points, targets), TILE_ROWS, tile_rows
        )
        # Use one cell so tiles are assigned round-robin; separate cells could hash to the same task.
        round_robin_cols = {
            "tile": col("tile") * (num_tasks + 1) + col("cell"),
            "cell": lit(0),
        }
        return map_tiles(
            tiled.withColumns(round_robin_cols),
            partial(kernel, cubes),
            _TOTALS_SCHEMA,
            num_tasks,
        )

    num_buckets = ceil(
        count * max(cubes.shares[leaves].sum() for leaves in leaf_groups) / TILE_ROWS
    )
    fields = _compute_far_fields(
        cubes, _loads(cubes, grouped_points, num_buckets, num_tasks), num_tasks
    )
    far_fields = _replicate_to_groups(
        fields.withColumn("id", xxhash64("cluster_no")), leaf_groups, cubes.carriers
    )
    near_points = _replicate_to_groups(
        binned, leaf_groups, lambda leaf: [leaf, *cubes.partners(leaf)]
    )
    return apply_kernel(near_points, TILE_ROWS, _compute_near_field_totals).unionByName(
        apply_kernel(far_fields, TILE_FIELDS, _compute_far_field_totals)
    )


def _partition_leaves(cubes: Cubes, num_groups: int) -> list[np.ndarray]:
    """Split the leaves into contiguous groups, balanced by point and near-field pair counts."""
    point_shares = cubes.shares[cubes.leaves]
    pair_shares = point_shares * (
        point_shares
        + [cubes.shares[cubes.partners(leaf)].sum() for leaf in cubes.leaves]
    )
    costs = (point_shares / point_shares.sum() + pair_shares / pair_shares.sum()) / 2
    group_ids = (blocks.lengths_to_offsets(costs) * num_groups).astype(int)
    return list(blocks.grouped(group_ids, cubes.leaves).values())


def _replicate_to_groups(
    rows: DataFrame,
    groups: Sequence[np.ndarray],
    get_required_cubes: Callable[[int], Iterable[int]],
) -> DataFrame:
    """Replicate each row to every group that requires its ``cube``; ``cell`` is the group index."""
    required_cubes = [
        np.fromiter(set().union(*map(get_required_cubes, group)), np.int64)
        for group in groups
    ]
    group_ids = np.arange(len(groups)).repeat([len(cubes) for cubes in required_cubes])
    routing_table = pa.table(
        {"cube": np.concatenate(required_cubes), "cell": group_ids}
    )
    return rows.join(
        broadcast(rows.sparkSession.createDataFrame(routing_table)), "cube"
    )


def _loads(
    cubes: Cubes, grouped_points: DataFrame, num_buckets: int, num_tasks: int
) -> DataFrame:
    """Compute the multipole expansion of each cluster in each cube.

    Each leaf group is split into ``num_buckets`` hash buckets to bound the rows processed at once.
    """

    def compute_multipoles(rows: pa.Table) -> Iterator[pa.Table]:
        positions = _to_float_matrix(rows["features"])
        weights = rows["weight"].to_numpy()
        cluster = rows["cluster_no"][0].as_py()
        for cube, indices in cubes.carried(rows["cube"].to_numpy()):
            lattice = cube_block.compute_multipole(
                cubes.offsets(cube, positions[indices]), weights[indices]
            )
            yield _build_lattice_table(
                [cube], cluster, [weights[indices].sum()], lattice[None]
            )

    def sum_multipoles(rows: pa.Table, groups: np.ndarray) -> Iterator[pa.Table]:
        starts = blocks.find_run_starts(groups)
        yield _build_lattice_table(
            rows["cube"].to_numpy()[starts],
            rows["cluster_no"].to_numpy()[starts],
            np.add.reduceat(rows["weight"].to_numpy(), starts),
            np.add.reduceat(blocks.to_matrix(rows["lattice"]), starts),
        )

    bucketed = grouped_points.withColumn(
        "part", expr(f"pmod(xxhash64(id), {num_buckets})")
    )
    bucketed = bucketed.withColumn("task", expr(f"int((cell + part) % {num_tasks})"))
    partials = map_groups(
        bucketed,
        num_tasks,
        ["cell", "part", "cluster_no"],
        compute_multipoles,
        _LATTICE_SCHEMA,
    )
    return materialize(
        map_group_batches(
            partials, ["cube", "cluster_no"], sum_multipoles, _LATTICE_SCHEMA
        ),
        "loads",
    )


def _compute_far_fields(
    cubes: Cubes, multipoles: DataFrame, num_tasks: int
) -> DataFrame:
    """Compute each cluster's far field per cube, from the non-adjacent cubes around its parent."""
    parents = cubes.carriers_parents()
    groups = np.array_split(parents, max(1, ceil(len(parents) / _PARENTS_PER_GROUP)))

    def compute_group_fields(rows: pa.Table) -> Iterator[pa.Table]:
        sources = rows["cube"].to_numpy()
        weights = rows["weight"].to_numpy()
        cluster = rows["cluster_no"][0].as_py()
        lattices = blocks.to_matrix(rows["lattice"])
        for parent in groups[rows["cell"][0].as_py()]:
            first_child = cubes.children[parent]
            source_mask = np.isin(sources, cubes.around(parent))
            if source_mask.any():
                corners = (
                    cubes.corners[sources[source_mask]] - cubes.corners[first_child]
                )
                values, counts = cube_block.compute_child_fields(
                    corners, lattices[source_mask], weights[source_mask]
                )
                child_offsets = np.flatnonzero(counts)
                values = values[child_offsets] * cubes.sides[first_child]
                yield _build_lattice_table(
                    first_child + child_offsets, cluster, counts[child_offsets], values
                )

    task_id = expr(f"int(pmod(cell + hash(cluster_no), {num_tasks}))")
    replicated = _replicate_to_groups(multipoles, groups, cubes.around).withColumn(
        "task", task_id
    )
    fields = map_groups(
        replicated,
        num_tasks,
        ["cell", "cluster_no"],
        compute_group_fields,
        _LATTICE_SCHEMA,
    )
    return materialize(fields, "fields")


def _compute_far_field_totals(
    cubes: Cubes, places: pa.Table, fields: pa.Table
) -> Iterator[pa.Table]:
    """Sum the far-field contributions of the cubes that contain each point."""
    positions = _to_float_matrix(places["features"])
    lattices = blocks.to_matrix(fields["lattice"])
    field_cubes = fields["cube"].to_numpy()
    weights = fields["weight"].to_numpy()
    rows_by_cube = dict(cubes.carried(places["cube"].to_numpy()))
    for cluster, indices in _group_row_indices("cluster_no", fields).items():
        totals = np.zeros(len(positions))
        members = np.zeros(len(positions), dtype=np.int64)
        for cube, weight, lattice in zip(
            field_cubes[indices], weights[indices], lattices[indices]
        ):
            rows = rows_by_cube.get(cube, [])
            totals[rows] += cube_block.evaluate_field(
                cubes.offsets(cube, positions[rows]), lattice
            )
            members[rows] += weight
        yield _build_totals_table(places, cluster, members, totals)


def _compute_near_field_totals(
    cubes: Cubes, ours: pa.Table, theirs: pa.Table
) -> Iterator[pa.Table]:
    """Sum distances within each leaf of ``ours``, and in both directions with its partner leaves."""
    ours = ours.combine_chunks()
    theirs = theirs.combine_chunks()
    rows_by_leaf = _group_row_indices("cube", theirs)
    target_leaves = theirs["cube"].to_numpy()
    targets = theirs.select(["features", "cluster_no", "weight"])
    targets = targets.append_column("spread", [np.zeros(len(target_leaves))])
    targets = targets.append_column("row", [np.arange(len(target_leaves))])
    for cluster, cluster_rows in _group_row_indices("cluster_no", ours).items():
        totals = np.zeros(len(target_leaves))
        members = np.zeros(len(target_leaves), dtype=np.int64)
        for leaf, leaf_rows in blocks.grouped(
            ours["cube"].to_numpy()[cluster_rows], cluster_rows
        ).items():
            nearby_rows = [
                rows_by_leaf[cube]
                for cube in (leaf, *cubes.partners(leaf))
                if cube in rows_by_leaf
            ]
            if not nearby_rows:
                continue
            cells = ClusterCells(targets.take(np.concatenate(nearby_rows)))
            target_rows = cells.rows["row"].to_numpy()
            in_other_leaf = target_leaves[target_rows] != leaf
            for chunk, forward_totals, reverse_totals in cells.mutual_totals(
                ours.take(leaf_rows)
            ):
                totals[target_rows[in_other_leaf]] += reverse_totals[in_other_leaf]
                members[target_rows[in_other_leaf]] += chunk["weight"].to_numpy().sum()
                for other, count, sums in zip(
                    cells.clusters, cells.members, forward_totals.T
                ):
                    yield _build_totals_table(
                        chunk, other, np.full(len(sums), count), sums
                    )
        yield _build_totals_table(theirs, cluster, members, totals)


def _build_totals_table(
    places: pa.Table, other: int, members: np.ndarray, totals: np.ndarray
) -> pa.Table:
    rows = np.flatnonzero(members)
    return pa.table(
        {
            **{
                name: places[name].take(rows) for name in ("id", "cluster_no", "weight")
            },
            "other": np.full(len(rows), other, dtype=np.int32),
            "members": members[rows],
            "total": totals[rows],
        }
    )


def _build_lattice_table(
    cubes: Sequence[int],
    cluster: int | np.ndarray,
    weights: Sequence[int],
    lattices: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "cube": np.asarray(cubes, dtype=np.int64),
            "cluster_no": np.full(len(cubes), cluster, dtype=np.int32),
            "weight": np.asarray(weights, dtype=np.int64),
            "lattice": blocks.from_matrix(lattices),
        }
    )


def _to_float_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return blocks.to_matrix(features).astype(float)


def _group_row_indices(column: str, rows: pa.Table) -> dict[int, np.ndarray]:
    return blocks.grouped(rows[column].to_numpy(), np.arange(rows.num_rows))

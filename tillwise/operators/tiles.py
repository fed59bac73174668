"""Salting for searches that compare probes with the targets in the same cell.

A cell with too many rows on either side is split into a grid of tiles. Each probe is assigned to
one grid row and each target to one grid column, so every probe-target pair in a cell occurs in
exactly one tile of bounded size. Rows are replicated once per tile; pairs are never shuffled.
"""

from collections.abc import Callable, Iterator
from math import ceil, isqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, greatest, least, lit

from tillwise.execution import collect_if_small, estimate_task_count
from tillwise.tasks import map_groups
from tillwise.workspace import materialize

TileKernel = Callable[[pa.Table, pa.Table], Iterator[pa.Table]]

MAX_BROADCAST_CELLS = 200_000
JOIN_TILE_ROWS = 1_024
_MIN_PROBE_ROWS = 256
_MAX_TASKS = 1 << 16


def union_probes_and_targets(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Union both inputs with an ``is_probe`` flag. Each must have ``cell`` and ``id`` columns."""
    return probes.withColumn("is_probe", lit(True)).unionByName(
        targets.withColumn("is_probe", lit(False)), allowMissingColumns=True
    )


def with_tiles(
    rows: DataFrame, probe_rows: int, target_rows: int, weight: str = "1"
) -> DataFrame:
    """Add a per-cell ``tile`` index to the output of :func:`union_probes_and_targets`.

    If row sizes vary widely, use the SQL expression ``weight`` to count a large row as several.
    """
    grid_sizes = rows.groupBy("cell").agg(
        expr(f"ceil(sum(if(is_probe, {weight}, 0)) / {probe_rows})").alias(
            "_probe_parts"
        ),
        expr(f"ceil(sum(if(is_probe, 0, {weight})) / {target_rows})").alias(
            "_target_parts"
        ),
    )
    hot_cells = grid_sizes.where("_probe_parts > 1 OR _target_parts > 1")
    collected_cells = collect_if_small(hot_cells, MAX_BROADCAST_CELLS)
    if collected_cells is None:
        hot_cells = materialize(hot_cells, "hot-cells")
    elif collected_cells.num_rows:
        hot_cells = broadcast(rows.sparkSession.createDataFrame(collected_cells))
    else:
        return rows.withColumn("tile", lit(0).cast("bigint"))
    salted = rows.join(hot_cells, "cell", "left").fillna(
        1, ["_probe_parts", "_target_parts"]
    )
    salted = salted.where("_probe_parts > 0 AND _target_parts > 0").selectExpr(
        "*",
        "pmod(xxhash64(id), if(is_probe, _probe_parts, _target_parts)) AS _own",
        "explode(sequence(0L, if(is_probe, _target_parts, _probe_parts) - 1)) AS _other",
    )
    tile_expr = "if(is_probe, _own * _target_parts + _other, _other * _target_parts + _own) AS tile"
    return salted.selectExpr(*rows.columns, tile_expr)


def map_tiles(
    tiled: DataFrame, kernel: TileKernel, schema: str, num_tasks: int
) -> DataFrame:
    """Run ``kernel(probes, targets)`` on each tile that has both, balanced across ``num_tasks``."""

    def process_tile(rows: pa.Table) -> Iterator[pa.Table]:
        probes = rows.filter(rows["is_probe"])
        targets = rows.filter(pc.invert(rows["is_probe"]))
        if probes.num_rows and targets.num_rows:
            yield from kernel(probes, targets)

    assigned = tiled.withColumn(
        "task", expr(f"int(pmod(hash(cell) + tile, {num_tasks}))")
    )
    return map_groups(assigned, num_tasks, ["cell", "tile"], process_tile, schema)


def map_large_cells(
    rows: DataFrame, num_probes: int, tile_rows: int, kernel: TileKernel, schema: str
) -> DataFrame:
    """Tile and process a few expensive cells with ``num_probes`` total probes, using all cores."""
    num_tasks = max(
        estimate_task_count(rows), min(ceil(num_probes / tile_rows) ** 2, _MAX_TASKS)
    )
    probe_rows = min(
        tile_rows, max(_MIN_PROBE_ROWS, ceil(num_probes / estimate_task_count(rows)))
    )
    return map_tiles(with_tiles(rows, probe_rows, tile_rows), kernel, schema, num_tasks)


def map_tile_pairs(
    rows: DataFrame, tile_rows: int, kernel: TileKernel, schema: str
) -> DataFrame:
    """Bucket materialized rows by ``id`` and run a symmetric ``kernel`` once per pair of buckets.

    Each bucket is also paired with itself, in which case ``kernel`` receives the same object twice.
    """

    def process_tile(tile: pa.Table) -> Iterator[pa.Table]:
        lower = tile.filter(tile["is_lower"])
        upper = tile.filter(pc.invert(tile["is_lower"]))
        if tile["is_diagonal"][0].as_py():
            yield from kernel(tile, tile)
        elif lower.num_rows and upper.num_rows:
            yield from kernel(lower, upper)

    num_rows = rows.count()
    buckets_for_parallelism = min(
        isqrt(2 * estimate_task_count(rows)), num_rows // _MIN_PROBE_ROWS
    )
    num_buckets = max(1, buckets_for_parallelism, ceil(num_rows / tile_rows))
    num_tasks = min(num_buckets * (num_buckets + 1) // 2, _MAX_TASKS)
    assigned = (
        rows.withColumn("_own", expr(f"pmod(xxhash64(id), {num_buckets})"))
        .withColumn("_other", expr(f"explode(sequence(0L, {num_buckets - 1}))"))
        .withColumns(
            {"_low": least("_own", "_other"), "_high": greatest("_own", "_other")}
        )
        .selectExpr(
            *rows.columns,
            "_own < _other AS is_lower",
            "_own = _other AS is_diagonal",
            "_high * (_high + 1) div 2 + _low AS tile",
        )
        .withColumn("task", expr(f"int(tile % {num_tasks})"))
    )
    return map_groups(assigned, num_tasks, ["tile"], process_tile, schema)


def tiled_join(
    probes: DataFrame,
    targets: DataFrame,
    condition: Column,
    how: str = "inner",
    tile_rows: int = JOIN_TILE_ROWS,
) -> DataFrame:
    """Join on ``cell``, handling skew on both sides, which are aliased ``probe`` and ``target``."""
    tiled = with_tiles(union_probes_and_targets(probes, targets), tile_rows, tile_rows)
    num_tasks = estimate_task_count(tiled)
    left = tiled.where("is_probe").select("tile", *probes.columns)
    right = tiled.where("NOT is_probe").select("tile", *targets.columns)
    same_tile = expr("probe.cell = target.cell AND probe.tile = target.tile")
    left = left.repartition(num_tasks, "cell", "tile").alias("probe")
    return left.join(right.alias("target"), same_tile & condition, how)

"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from tillwise.joins import lookup_join
from tillwise.tasks import map_groups, map_partitions
from tillwise.workspace import IterationCheckpoint, materialize

MAX_TASK_EDGES = 1_000_000
_BATCHES_PER_BLOCK = 100


def find_block_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes in a block of edges and the lowest node id in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints[: len(src)], endpoints[len(src) :]
    parents = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        unmerged = parents[src] != parents[dst]
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
    return nodes, nodes[parents]


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the bigint edges ``(src, dst)``.

    A component is identified by one of its nodes. Each task first reduces its edges to a spanning
    forest. Each step then contracts every node into the lowest-hash node among itself and its
    neighbours. This shrinks any graph, including long chains, by a constant fraction, and
    high-degree nodes only need a partially aggregated minimum. Once at most ``max_task_edges``
    edges remain, they are processed in a single task.
    """
    forests = map_partitions(
        edges.select("src", "dst"), _reduce_to_spanning_forest, "src bigint, dst bigint"
    )
    edge_checkpoint = IterationCheckpoint("edges")
    component_checkpoint = IterationCheckpoint("components")
    edges = edge_checkpoint.replace(forests)
    steps = []
    while edges.count() > max_task_edges:
        steps.append(materialize(_choose_parents(edges, seed=len(steps)), "parents"))
        edges = edge_checkpoint.replace(_contract_edges(edges, steps[-1]))

    def label_components(block: pa.Table) -> Iterator[pa.Table]:
        nodes, roots = find_block_components(
            block["src"].to_numpy(), block["dst"].to_numpy()
        )
        yield pa.table({"node": nodes, "component": roots})

    remaining_edges = edges.withColumn("task", lit(0))
    components = map_groups(
        remaining_edges, 1, [], label_components, "node bigint, component bigint"
    )
    components = component_checkpoint.replace(components)
    for parents in reversed(steps):
        parent_components = components.withColumnRenamed("node", "parent")
        resolved = lookup_join(parents, parent_components, ["parent"], "node", "left")
        resolved = resolved.select(
            "node", coalesce("component", "parent").alias("component")
        )
        components = component_checkpoint.replace(resolved)
    return components


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``. An isolated node is its own component."""
    joined = df.join(components.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("component", coalesce("component", node_col))


def _reduce_to_spanning_forest(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while buffered_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
        block = pa.Table.from_batches(buffered_batches)
        nodes, roots = find_block_components(
            block["src"].to_numpy(), block["dst"].to_numpy()
        )
        yield pa.record_batch({"src": nodes, "dst": roots})


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    return (
        edges.selectExpr(
            "explode(array(src, dst)) AS node",
            f"if(xxhash64({seed}, src) < xxhash64({seed}, dst), src, dst) AS choice",
        )
        .groupBy("node")
        .agg(expr(f"min_by(choice, xxhash64({seed}, choice))").alias("parent"))
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    joined = edges
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        parent_lookup = parents.toDF(endpoint, f"{endpoint}_parent")
        joined = lookup_join(
            joined,
            parent_lookup,
            [endpoint],
            other_endpoint,
            counts=edges.groupBy(endpoint).count(),
        )
    return (
        joined.where("src_parent != dst_parent")
        .selectExpr(
            "least(src_parent, dst_parent) AS src",
            "greatest(src_parent, dst_parent) AS dst",
        )
        .distinct()
    )

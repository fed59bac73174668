"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

1. Deduplicate texts with identical shingle sets into a single node.
2. Index each node by its (coordinate, value) tokens and compute the posting list lengths.
3. Apply prefix filtering: two nodes that share T tokens share one outside their T - 1 longest
   posting lists (Li, Lu and Lu, 2008), so only these prefixes are merged. The long lists, typically
   boilerplate, are skipped, and a pair's collisions in them are counted from its signatures.
4. Connect candidate pairs with at least T collisions into blocks. Shuffle the texts by block and
   verify the candidates against their full shingle sets.

Tasks return spanning forests rather than all matching pairs, and each task holds only a bounded
part of a posting list or block.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, explode, expr, struct, xxhash64

from tillwise.execution import spread, estimate_task_count
from tillwise.functions.blocks import from_ragged, slices_by_group
from tillwise.joins import broadcast_if_small, lookup_join, salted_join
from tillwise.llm.columns import text_or_empty
from tillwise.llm.minhash import (
    SKETCH_SCHEMA,
    MinHash,
    PairPredicate,
    build_spanning_forest,
)
from tillwise.llm.words import BLOCK_BYTES, iter_text_blocks, to_list
from tillwise.operators.components import connected_components, with_component
from tillwise.operators.tiles import union_probes_and_targets, map_tiles, with_tiles
from tillwise.tasks import make_arrow_udf, map_group_batches
from tillwise.workspace import materialize

NODES_PER_TASK = 1_024
# Longer texts count as multiple nodes, which bounds task memory as well as the number of pairs.
_SHINGLES_PER_NODE = 500
_EDGE_SCHEMA = "src bigint, dst bigint"
_CHUNKING_ROUNDS = 2


def duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
    task_nodes: int = NODES_PER_TASK,
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest key in a connected component of near-duplicates, and that
    document is the one kept. Null texts and texts without words match nothing. Null keys sort last,
    and different texts with the same key are separate documents. Rows with the same key and text
    get the same result. Texts are compared in full and other columns are ignored. Empty input
    produces empty output.
    """
    groups = _assign_duplicate_groups(docs, minhash, key, text, task_nodes)
    return groups.select(col("key").alias(key), "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    key: str = "doc_id",
    text: str = "text",
    task_nodes: int = NODES_PER_TASK,
) -> DataFrame:
    """Return the rows that :func:`duplicate_groups` marks as kept, with all their columns.

    Rows with the same key and text are deduplicated to one arbitrary row.
    """
    groups = _assign_duplicate_groups(docs, minhash, key, text, task_nodes)
    duplicates = (
        groups.groupBy("key", "row_hash", "kept").count().where("NOT kept OR count > 1")
    )
    duplicates = materialize(duplicates, "duplicates")
    join_condition = docs[key].eqNullSafe(duplicates["key"]) & (
        _row_hash(docs, key, text) == duplicates["row_hash"]
    )
    unique_docs = docs.join(broadcast_if_small(duplicates), join_condition, "anti")
    kept_duplicates = duplicates.where("kept")
    if kept_duplicates.isEmpty():
        return unique_docs
    rows = docs.join(broadcast_if_small(kept_duplicates), join_condition, "semi")
    rows = rows.groupBy(
        docs[key].alias("key"), _row_hash(docs, key, text).alias("row_hash")
    )
    return unique_docs.union(
        rows.agg(any_value(struct("*")).alias("row")).select("row.*")
    )


def _row_hash(docs: DataFrame, key: str, text: str) -> Column:
    return xxhash64(docs[key], docs[text].cast("string"))


def _assign_duplicate_groups(
    docs: DataFrame, minhash: MinHash, key: str, text: str, task_nodes: int
) -> DataFrame:
    rows = docs.select(
        docs[key].alias("key"),
        _row_hash(docs, key, text).alias("row_hash"),
        text_or_empty(text).alias("text"),
    )
    sketches = materialize(_compute_sketches(rows, minhash), "sketches")
    nodes = materialize(_deduplicate_shingle_sets(sketches), "sets")
    blocks = _compute_components(
        _find_candidate_edges(
            _build_prefix_postings(nodes, minhash), minhash, task_nodes
        )
    )
    members = _join_texts(
        nodes.join(blocks.withColumnRenamed("component", "block"), "node"), rows
    )
    components = _compute_components(_find_verified_edges(members, minhash, task_nodes))

    grouped = nodes.join(components, "node", "left").where(
        "count > 1 OR component IS NOT NULL"
    )
    grouped = grouped.selectExpr(
        "fingerprint", "first", "coalesce(component, node) AS component"
    )
    grouped = materialize(grouped, "grouped")
    canonical = grouped.groupBy("component").agg(F.min("first").alias("keeper"))
    canonical = lookup_join(
        grouped, materialize(canonical, "keepers"), ["component"], "fingerprint"
    )
    canonical = materialize(canonical.select("fingerprint", "keeper"), "keepers")
    return lookup_join(
        sketches, canonical, ["fingerprint"], "node", "left", counts=nodes
    ).selectExpr(
        "key",
        "row_hash",
        "n_shingles",
        "coalesce(keeper.key, key) AS component_id",
        "keeper IS NULL OR (keeper.key <=> key AND keeper.row_hash = row_hash) AS kept",
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    """Compute connected components from edges produced by a Python UDF.

    The edges are materialized first. Two Python UDFs in one task would permanently double an
    executor's worker pool, and each worker keeps its own copy of the models that later jobs load.
    """
    return connected_components(materialize(edges, "links"))


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each row's sketch and assign a ``node`` ID that is stable once materialized."""

    def sketch_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(minhash.sketch, iter_text_blocks(batches))

    sketched = spread(docs).withColumn(
        "sketch", make_arrow_udf(sketch_batches, SKETCH_SCHEMA)("text")
    )
    return sketched.selectExpr(
        "key", "row_hash", "sketch.*", "monotonically_increasing_id() node"
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty set, with its row ``count`` and ``first`` row."""
    sketch_cols = (
        any_value(name).alias(name) for name in ("n_shingles", "tokens", "digest")
    )
    return (
        sketches.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("node").alias("node"),
            count("*").alias("count"),
            expr("min(struct(key IS NULL AS unnamed, key, row_hash)) AS first"),
            *sketch_cols,
        )
    )


def _build_prefix_postings(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return prefix-filtered ``(token, node, digest)`` postings, excluding singleton lists."""
    postings = nodes.select("node", explode("tokens").alias("token"))
    token_counts = materialize(
        postings.groupBy("token").count().where("count > 1"), "posting-lists"
    )
    min_matches = minhash.min_matches
    prefixes = (
        salted_join(postings, token_counts, ["token"], "node", counts=token_counts)
        .groupBy("node")
        .agg(expr("collect_list(struct(count, token)) AS shared"))
        .where(f"size(shared) >= {min_matches}")
        .selectExpr(
            "node",
            f"slice(sort_array(shared).token, 1, size(shared) - {min_matches - 1}) rare",
        )
        .join(nodes.select("node", "digest"), "node")
    )
    return materialize(prefixes, "prefixes").selectExpr(
        "explode(rare) AS token", "node", "digest"
    )


def _find_candidate_edges(
    postings: DataFrame, minhash: MinHash, task_nodes: int
) -> DataFrame:
    """Return edges that connect every pair with enough signature collisions.

    A posting list too long for one task is connected without filtering; its collisions are counted
    later, when the block is verified.
    """

    def merge_postings(batch: pa.Table, groups: np.ndarray) -> Iterator[pa.Table]:
        digests = np.frombuffer(b"".join(to_list(batch["digest"])), np.uint8)
        yield _build_forest_edges(
            batch["node"], groups, minhash.colliding(digests.reshape(len(batch), -1))
        )

    lengths = postings.groupBy("token").agg(
        count("*").alias("count"), F.min("node").alias("hub")
    )
    hot_tokens = materialize(lengths.where(col("count") > task_nodes), "long-lists")
    postings = lookup_join(
        postings, hot_tokens, ["token"], "node", "left", counts=hot_tokens
    )
    edges = map_group_batches(
        postings.where("hub IS NULL").drop("hub"),
        ["token"],
        merge_postings,
        _EDGE_SCHEMA,
    )
    return edges.union(postings.where("hub IS NOT NULL").select("hub", "node"))


def _join_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Materialize the block members with their ``text`` and ``weight``, measured in nodes."""
    weight_expr = f"ceil(n_shingles / {_SHINGLES_PER_NODE}) AS weight"
    block_nodes = materialize(
        nodes.selectExpr("block", "node", "n_shingles", weight_expr, "first"), "blocks"
    )
    join_condition = expr("row_hash = first.row_hash AND key <=> first.key")
    members = docs.join(broadcast_if_small(block_nodes), join_condition).drop(
        "key", "row_hash", "first"
    )
    return materialize(members.dropDuplicates(["node"]), "members")


def _find_verified_edges(
    members: DataFrame, minhash: MinHash, task_nodes: int
) -> DataFrame:
    """Return edges that connect every pair in a block that meets the similarity threshold.

    A block too large for one task is hash-partitioned into chunks twice, with different seeds,
    which connects its dense clusters in linear time. Only components that remain disconnected are
    then compared across chunks.
    """

    def verify_chunks(chunks: pa.Table, groups: np.ndarray) -> Iterator[pa.Table]:
        for row_slice in slices_by_group(
            groups, chunks["n_shingles"].to_numpy(), BLOCK_BYTES // 8
        ):
            batch = chunks[row_slice]
            batch_groups = groups[row_slice]
            yield _build_forest_edges(
                batch["node"],
                batch_groups,
                minhash.confirming(batch["text"], batch_groups),
            )

    sizes = members.groupBy("block").agg(F.sum("weight").alias("count"))
    large_blocks = materialize(sizes.where(col("count") > task_nodes), "large-blocks")
    if large_blocks.isEmpty():
        return map_group_batches(members, ["block"], verify_chunks, _EDGE_SCHEMA)

    def assign_chunks(how: str, seed: int) -> DataFrame:
        chunk_expr = f"coalesce(pmod(xxhash64({seed}, node), ceil(count / {task_nodes})), 0) AS chunk"
        with_block_size = lookup_join(
            members, large_blocks, ["block"], "node", how, counts=large_blocks
        )
        return with_block_size.selectExpr("*", chunk_expr, f"{seed} AS seed")

    chunks = [
        assign_chunks("inner" if seed else "left", seed)
        for seed in range(_CHUNKING_ROUNDS)
    ]
    edges = map_group_batches(
        reduce(DataFrame.union, chunks),
        ["block", "chunk", "seed"],
        verify_chunks,
        _EDGE_SCHEMA,
    )
    components = _compute_components(edges)
    large_block_members = with_component(
        chunks[-1].select(members.columns), "node", components
    )
    remaining = _find_remaining_edges(
        materialize(large_block_members, "split-blocks"), minhash, task_nodes
    )
    return components.toDF("src", "dst").union(remaining)


def _find_remaining_edges(
    members: DataFrame, minhash: MinHash, task_nodes: int
) -> DataFrame:
    """Compare nodes outside each block's largest component with the whole block, tile by tile."""

    def verify_tile(probes: pa.Table, targets: pa.Table) -> Iterator[pa.Table]:
        rows = pa.concat_tables([probes, targets])
        groups = np.zeros(len(rows), dtype=np.int64)
        sides = rows["is_probe"].to_numpy()
        yield _build_forest_edges(
            rows["id"], groups, minhash.confirming(rows["text"], groups), sides
        )

    members = materialize(
        _filter_by_cross_component_overlap(members, minhash), "open-members"
    )
    sizes = members.groupBy("block", "component").count()
    largest = sizes.groupBy("block").agg(
        expr("max(struct(count, component)).component largest")
    )
    members = lookup_join(members, materialize(largest, "largest"), ["block"], "node")
    targets = members.selectExpr(
        "block AS cell",
        "node AS id",
        "weight",
        "text",
        "component != largest AS outside",
    )
    rows = union_probes_and_targets(targets.where("outside"), targets)
    tiled = with_tiles(rows, task_nodes, task_nodes, "weight")
    return map_tiles(tiled, verify_tile, _EDGE_SCHEMA, estimate_task_count(members))


def _filter_by_cross_component_overlap(
    members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep members that share enough shingles with other components in their block to match one.

    This prunes, in linear time, the many pages that share a template but not their content.
    """

    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches):
            sets = list(minhash.shingle_sets([texts]))
            yield from_ragged(
                np.array(list(map(len, sets))), np.concatenate(sets).view(np.int64)
            )

    sets = make_arrow_udf(compute_shingles, "array<bigint>")("text").alias("shingles")
    sets = materialize(
        members.select("block", "node", "component", sets), "shingle-sets"
    )
    node_shingles = sets.selectExpr(
        "block", "node", "component", "explode(shingles) AS shingle"
    )
    shingle_stats = node_shingles.groupBy("block", "shingle").agg(
        count("*").alias("count"), expr("min(component) != max(component) AS spans")
    )
    shingle_stats = materialize(shingle_stats, "shingle-counts")
    shared_shingles = lookup_join(
        node_shingles,
        shingle_stats.where("spans"),
        ["block", "shingle"],
        "node",
        counts=shingle_stats,
    )
    min_set_sizes = members.groupBy("block").agg(F.min("n_shingles").alias("least"))
    with_bounds = lookup_join(
        members, materialize(min_set_sizes, "smallest-sets"), ["block"], "node"
    )
    with_bounds = with_bounds.join(shared_shingles.groupBy("node").count(), "node")
    min_union = expr("n_shingles + greatest(least - count, 0)")
    can_match = (
        col("count") * minhash.ratio.denominator >= min_union * minhash.ratio.numerator
    )
    return with_bounds.where(can_match).select(members.columns)


def _build_forest_edges(
    nodes: pa.ChunkedArray,
    groups: np.ndarray,
    predicate: PairPredicate,
    sides: np.ndarray | None = None,
) -> pa.Table:
    left, right = build_spanning_forest(groups, predicate, sides)
    return pa.table({"src": nodes.take(left), "dst": nodes.take(right)})

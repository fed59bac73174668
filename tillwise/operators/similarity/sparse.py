"""Exact cosine similarity search over sparse non-negative vectors, without comparing all pairs.

A vector is a row of ``(id, terms, dfs, weights)``. Its bigint terms are sorted by (df, term), where
the document frequency df is at least the number of indexed vectors that contain the term. Every
vector has an L2 norm of at most 1. The ``asks`` column flags query vectors and ``offered`` flags
indexed vectors.

A vector's *suffix norm* at a term is its L2 norm from that term onward. Two vectors whose rarest
shared term is t score at most the product of their suffix norms at t (Anastasiu and Karypis, 2014).
For each of its terms, a query therefore only needs the candidates whose suffix norm is at least the
score threshold divided by its own. For common terms, such as a category shared by a third of the
catalogue, this prunes almost every candidate.

Like a join, the search has two plans. If the index is measured to be small, the queries are
partitioned across tasks that each get a copy of it. Otherwise both sides are partitioned by term.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, coalesce, col, expr, lit, when

from tillwise.execution import estimate_task_count
from tillwise.functions import blocks
from tillwise.functions.numbers import SCORE_SCALE
from tillwise.operators.components import find_block_components, connected_components
from tillwise.operators.similarity import lists
from tillwise.operators.similarity.lists import Copies
from tillwise.operators.similarity.parcels import IdfFunction, uniform_idf
from tillwise.operators.similarity.sparse_block import Matches, CandidateIndex
from tillwise.operators.similarity.term_buckets import (
    TILE_ROWS,
    WEIGHTS_PER_BUCKET,
    Reducer,
    TermBuckets,
)
from tillwise.tasks import map_groups

# The first pass of a top-k search scores up to k + EXTRA_SEEDS candidates per term.
EXTRA_SEEDS = 2
_MAX_SMALL_INDEX_REPLICAS = 64


@dataclass(frozen=True)
class SearchLimits:
    """Maximum number of weights in a broadcast index and of rows in a tile."""

    index_weights: int = WEIGHTS_PER_BUCKET
    tile_rows: int = TILE_ROWS


def drop_singleton_terms(vectors: DataFrame) -> DataFrame:
    """Drop terms that occur in only one vector. They contribute to its norm but never match."""
    num_shared = F.size(array_remove("dfs", lit(1).cast("bigint")))
    start = F.size("dfs") - num_shared + 1
    return vectors.withColumns(
        {c: F.slice(c, start, num_shared) for c in ("terms", "dfs", "weights")}
    )


def find_sparse_neighbours(
    vectors: DataFrame,
    k: int,
    *,
    exact: bool = True,
    fill: bool = False,
    limits: SearchLimits = SearchLimits(),
    rarity: IdfFunction = uniform_idf,
) -> DataFrame:
    """Return the ranked ``k`` nearest neighbours of each query vector, excluding itself.

    A linear-cost first pass scores the candidates with the largest suffix norms for every term,
    which covers rare terms completely. Its k-th best score is the threshold for a second pass that
    finds all better matches. ``exact=False`` skips the second pass; scores are exact either way.

    With ``fill``, short lists are padded with zero-score neighbours. Passing the IDF function used
    to weight the terms as ``rarity`` lets a large search shuffle fewer bytes.
    """
    size, depth = k + 1, k + EXTRA_SEEDS
    copies = Copies.collapse(vectors, ["terms", "weights"], keep=size)

    def kernel(rows: pa.Table, index: CandidateIndex) -> Iterator[pa.Table]:
        yield _to_neighbour_lists(rows, index.search(size, depth, exact))

    neighbours = _search_with_broadcast_index(
        copies, limits, kernel, lists.NEIGHBOUR_LIST_SCHEMA
    )
    if neighbours is None:
        neighbours = TermBuckets(copies, limits.tile_rows, rarity).best(
            size, depth, exact
        )
    return copies.share_lists(neighbours, k, fill)


def find_similar_pairs(
    vectors: DataFrame, threshold: float, limits: SearchLimits = SearchLimits()
) -> DataFrame:
    """Return all pairs with ``id < other_id`` that score at least ``threshold`` at nine decimals."""
    copies = Copies.collapse(vectors, ["terms", "weights"], keep=1)
    return copies.share_pairs(
        _threshold_search(copies, threshold, _keep_ordered_pairs, limits)
    )


def find_similar_groups(
    vectors: DataFrame, threshold: float, limits: SearchLimits = SearchLimits()
) -> DataFrame:
    """Return the connected components of the similarity graph as ``(id, component)``.

    An edge is a pair that scores at least ``threshold``. Tasks emit spanning trees rather than all
    edges, so the output stays linear for a large cluster of near-duplicates.
    """
    copies = Copies.collapse(vectors, ["terms", "weights"], keep=1)
    edges = _threshold_search(copies, threshold, _keep_spanning_forest, limits)
    components = connected_components(edges.selectExpr("id AS src", "other_id AS dst"))
    labelled = copies.members().join(
        components.toDF("leader", "component"), "leader", "left"
    )
    return labelled.select("id", coalesce("component", "id").alias("component"))


def _keep_ordered_pairs(found: Matches) -> Matches:
    return found.where(found.left <= found.right)


def _keep_spanning_forest(found: Matches) -> Matches:
    nodes, roots = find_block_components(found.left, found.right)
    return Matches(nodes, roots, np.ones(len(nodes)))


def _threshold_search(
    copies: Copies, threshold: float, reducer: Reducer, limits: SearchLimits
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_score = threshold - 0.5 / SCORE_SCALE

    def kernel(rows: pa.Table, index: CandidateIndex) -> Iterator[pa.Table]:
        for matches in index.matches(np.full(rows.num_rows, min_score)):
            yield index.block.table(reducer(matches))

    matches = _search_with_broadcast_index(copies, limits, kernel, lists.MATCH_SCHEMA)
    return (
        TermBuckets(copies, limits.tile_rows).above(min_score, reducer)
        if matches is None
        else matches
    )


def _search_with_broadcast_index(
    copies: Copies,
    limits: SearchLimits,
    kernel: Callable[[pa.Table, CandidateIndex], Iterator[pa.Table]],
    schema: str,
) -> DataFrame | None:
    """Run ``kernel`` on each partition of the queries against a full copy of the index.

    Return None if the index is too large to replicate.
    """
    weight_counts = (
        F.sum(when(col(role), F.size("terms"))) for role in ("asks", "offered")
    )
    query_size, index_size = (
        count or 0 for count in copies.keyed.agg(*weight_counts).first()
    )
    if index_size > limits.index_weights:
        return None
    num_tasks = min(estimate_task_count(copies.keyed), _MAX_SMALL_INDEX_REPLICAS)
    num_tasks = max(num_tasks, ceil(query_size / WEIGHTS_PER_BUCKET))

    def search_partition(rows: pa.Table) -> Iterator[pa.Table]:
        rows = rows.sort_by("id")
        return kernel(rows, CandidateIndex.under_terms(rows))

    task_expr = f"int(pmod(xxhash64(id), {num_tasks}))"
    routed = copies.kept.drop("dfs").withColumn(
        "task",
        expr(f"explode(if(offered, sequence(0, {num_tasks - 1}), array({task_expr})))"),
    )
    routed = routed.withColumn("asks", expr(f"asks AND task = {task_expr}"))
    return map_groups(routed, num_tasks, [], search_partition, schema)


def _to_neighbour_lists(rows: pa.Table, top_matches: Matches) -> pa.Table:
    query_rows, counts = np.unique(top_matches.left, return_counts=True)
    return pa.table(
        {
            "copy_key": rows["copy_key"].take(query_rows),
            "others": blocks.from_ragged(
                counts, rows["id"].to_numpy()[top_matches.right]
            ),
            "scores": blocks.from_ragged(counts, top_matches.scores),
        }
    )

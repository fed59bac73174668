"""K-means on sparse unit vectors.

Each centre has a weight for every term, and the vocabulary grows with the catalogue, so centres are
stored as a DataFrame with one row per term. Each iteration takes two joins and two aggregations.
"""

import logging
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, desc, expr, lit, xxhash64

from tillwise.execution import create_local_df
from tillwise.functions import blocks
from tillwise.joins import lookup_join
from tillwise.operators.clustering.kmeans import solve_weighted
from tillwise.operators.clustering.points import per_axis_sql
from tillwise.operators.similarity.lists import Copies
from tillwise.workspace import IterationCheckpoint, materialize

MAX_ITERATIONS = 100
# Initial centres are fitted on this many distinct vectors, using their top-weighted shared terms.
SEED_VECTORS = 1_500
SEED_TERMS = 4_096

_log = logging.getLogger(__name__)


def sparse_kmeans(
    vectors: DataFrame,
    k: int,
    seed: int = 0,
    tolerance: float = 0.005,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster the vectors and return ``(id, cluster_no, distance)``.

    Clusters are numbered in order of their lowest id. The algorithm converges once no cluster is
    empty and the fraction of vectors closer to another cluster's mean than to their own is at most
    ``tolerance``. A warning is logged if ``max_iterations`` is reached first. Duplicate vectors are
    always assigned to the same cluster.
    """
    deduped = Copies.collapse(
        vectors.select("id", "terms", "weights"), ["terms", "weights"], keep=1
    )
    distinct = materialize(deduped.kept, "distinct")
    members = deduped.members()
    entries = distinct.selectExpr(
        "id", "inline(arrays_zip(terms, weights)) AS (term, weight)"
    )
    state = members.groupBy(col("leader").alias("id")).agg(count("*").alias("copies"))
    state = state.join(
        _init_clusters(distinct.join(state, "id"), k, seed), "id", "left"
    )
    state_checkpoint = IterationCheckpoint("clusters")
    means_checkpoint = IterationCheckpoint("means")
    state = state_checkpoint.replace(state)

    for iteration in range(max_iterations + 1):
        by_cluster = state.where("cluster IS NOT NULL").groupBy("cluster")
        cluster_stats = by_cluster.agg(F.min("id"), F.sum("copies"), count("*")).take(k)
        sizes = {cluster: size for cluster, _, size, _ in cluster_stats}
        means = means_checkpoint.replace(_means(entries, state, sizes, k))
        distances = state_checkpoint.replace(
            _distances(entries, state, means, sizes, k)
        )
        distinct_counts = Counter({row[0]: row[3] for row in cluster_stats})
        reseeded = (
            _reseed_empty_clusters(distances, distinct_counts, k) if iteration else {}
        )
        n_misassigned = (
            distances.agg(F.sum(expr("if(nearest = cluster, 0, copies)"))).first()[0]
            or 0
        )
        if (
            iteration
            and not reseeded
            and n_misassigned <= tolerance * sum(sizes.values())
        ):
            break
        cases = "".join(
            f" WHEN id = {id}L THEN {cluster}" for id, cluster in reseeded.items()
        )
        next_cluster_sql = f"CASE{cases} ELSE cluster END" if reseeded else "nearest"
        state = distances.selectExpr("id", "copies", f"{next_cluster_sql} AS cluster")
    else:
        _log.warning(
            "%d vectors are unsettled after %d iterations",
            n_misassigned,
            max_iterations,
        )

    cluster_order = [row[0] for row in sorted(cluster_stats, key=lambda row: row[1])]
    cluster_no = (
        array_position(lit(cluster_order).cast("array<int>"), col("cluster")) - 1
    )
    labels = distances.select(
        col("id").alias("leader"),
        cluster_no.cast("int").alias("cluster_no"),
        "distance",
    )
    return lookup_join(members, labels, ["leader"], "id").drop("leader")


def _init_clusters(vectors: DataFrame, k: int, seed: int) -> DataFrame:
    """Assign initial clusters to a bounded sample using k-means on its top principal components."""
    sample = vectors.select("id", "terms", "weights", "copies")
    sample = sample.orderBy(xxhash64(lit(seed), "id")).limit(SEED_VECTORS).toArrow()
    labels = np.arange(sample.num_rows)
    if sample.num_rows > k:
        (lengths, terms), (_, weights) = (
            blocks.to_ragged(sample[c]) for c in ("terms", "weights")
        )
        _, terms, doc_freq = np.unique(
            terms.to_numpy(), return_inverse=True, return_counts=True
        )
        weights = weights.to_numpy()
        sample_weights = sample["copies"].to_numpy().astype(float)
        columns = np.argsort(np.argsort(-np.bincount(terms, weights) * (doc_freq > 1)))[
            terms
        ]
        matrix = np.zeros((sample.num_rows, SEED_TERMS))
        is_top_term = columns < SEED_TERMS
        matrix[np.repeat(labels, lengths)[is_top_term], columns[is_top_term]] = weights[
            is_top_term
        ]
        similarities = matrix @ matrix.T
        np.fill_diagonal(similarities, 1.0)
        eigenvalues, eigenvectors = np.linalg.eigh(similarities)
        coordinates = (eigenvectors * np.sqrt(eigenvalues.clip(0)))[:, -2 * k :]
        labels = solve_weighted(coordinates, sample_weights, k, seed)[1]
    rows = zip(sample["id"].to_pylist(), labels.tolist())
    return create_local_df(vectors.sparkSession, rows, "id bigint, cluster int")


def _means(
    entries: DataFrame, state: DataFrame, sizes: dict[int, int], k: int
) -> DataFrame:
    """Return one row per term with its mean weight in each cluster."""
    return (
        entries.join(state, "id")
        .groupBy("term")
        .agg(
            *(
                expr(
                    f"sum(if(cluster = {n}, weight * copies, 0)) / {sizes.get(n, 1)} AS mean{n}"
                )
                for n in range(k)
            )
        )
    )


def _distances(
    entries: DataFrame,
    state: DataFrame,
    means: DataFrame,
    sizes: dict[int, int],
    k: int,
) -> DataFrame:
    """Add each vector's ``distance`` to its cluster mean and its ``nearest`` cluster.

    Unassigned vectors do not contribute to any mean and default to cluster 0.
    """
    sq_norms = means.selectExpr(
        f"array({per_axis_sql('sum(mean{0} * mean{0})', k)})"
    ).first()[0]
    sq_dists_sql = ", ".join(
        (
            f"greatest(0D, 1 + {sq_norms[n]!r}D - 2 * sum(weight * mean{n}))"
            if n in sizes
            else "NULL"
        )
        for n in range(k)
    )
    return (
        lookup_join(entries, means, ["term"], "id")
        .groupBy("id")
        .agg(expr(f"array({sq_dists_sql}) AS squared"))
        .join(state.fillna(0, ["cluster"]), "id")
        .selectExpr(
            *state.columns,
            "sqrt(squared[cluster]) AS distance",
            "if(squared[cluster] = array_min(squared), cluster,"
            " int(array_position(squared, array_min(squared))) - 1) AS nearest",
        )
    )


def _reseed_empty_clusters(
    distances: DataFrame, distinct_counts: Counter, k: int
) -> dict[int, int]:
    """Return ``{vector id: cluster}`` reassignments that reseed empty clusters.

    Picks the vectors farthest from their cluster mean, without emptying their current clusters.
    """
    empty_clusters = [cluster for cluster in range(k) if not distinct_counts[cluster]]
    reassignments = {}
    for row in (
        distances.orderBy(desc("distance"), "id").take(k) if empty_clusters else ()
    ):
        if empty_clusters and distinct_counts[row["cluster"]] > 1:
            distinct_counts[row["cluster"]] -= 1
            reassignments[row["id"]] = empty_clusters.pop()
    return reassignments

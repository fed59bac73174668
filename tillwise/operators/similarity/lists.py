"""Ranked neighbour lists and vector deduplication, shared by all similarity searches.

Matches are rows of ``(id, other_id, score)``. Searches accept two optional flags per vector, both
true by default: ``asks`` marks a query, which gets its own neighbour list, and ``offered`` marks a
target, which can appear in the lists of other vectors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from tillwise.execution import run_concurrently
from tillwise.frames import top_k_per_group
from tillwise.functions import blocks
from tillwise.functions.numbers import SCORE_TOLERANCE, fingerprint, quantize_score
from tillwise.joins import lookup_join
from tillwise.operators.tiles import tiled_join
from tillwise.workspace import materialize

MATCH_SCHEMA = "id bigint, other_id bigint, score double"
NEIGHBOUR_LIST_SCHEMA = (
    "copy_key struct<high: long, low: long>, others array<bigint>, scores array<double>"
)
# Duplicate groups of at least this size are truncated before their vectors are shuffled.
LARGE_GROUP_SIZE = 256


def match_sort_order() -> list[Column]:
    """Return the sort keys for matches: descending score, with ties broken by lowest id."""
    return [quantize_score("score").desc(), col("other_id")]


def top_k_distinct_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per id, deduplicating matches found more than once."""
    rank = dense_rank().over(Window.partitionBy("id").orderBy(*match_sort_order()))
    top_matches = matches.withColumn("place", rank).where(col("place") <= k)
    return top_matches.groupBy("id", "other_id").agg(F.max("score").alias("score"))


def get_score_thresholds(top_matches: DataFrame, k: int) -> DataFrame:
    """Return the score (``bar``) needed to enter the top ``k``, for each id with ``k`` matches."""
    threshold = when(count("*") >= k, F.min("score") - SCORE_TOLERANCE)
    return (
        top_matches.groupBy("id").agg(threshold.alias("bar")).where("bar IS NOT NULL")
    )


def limit_duplicates(rows: pa.Table, keep: int) -> pa.Table:
    """Compute ``Copies.kept``, sorted by id, for a block containing complete duplicate groups."""
    rows = rows.sort_by("id")
    high, low = (field.to_numpy() for field in rows["copy_key"].flatten())
    order = np.lexsort((low, high))
    starts = np.union1d(
        blocks.find_run_starts(high[order]), blocks.find_run_starts(low[order])
    )
    ranks = np.empty_like(order)
    ranks[order] = blocks.expand_ranges(
        np.zeros_like(starts), np.diff(starts, append=len(order))
    )
    is_query = rows["asks"].to_numpy() & (ranks == 0)
    rows = rows.drop_columns("asks").append_column("asks", pa.array(is_query))
    return rows.filter(is_query | (rows["offered"].to_numpy() & (ranks < keep)))


@dataclass(frozen=True)
class Copies:
    """Groups of duplicate vectors, each of which is searched only once.

    ``keyed`` holds all vectors with a ``copy_key`` shared by duplicates. In ``kept``, only each
    group's representative (its lowest id) is a query. Only the ``keep`` lowest ids remain as
    targets, since ties are broken by lowest id.
    """

    keyed: DataFrame
    kept: DataFrame
    keep: int

    @classmethod
    def collapse(
        cls, vectors: DataFrame, key_columns: Sequence[str], keep: int
    ) -> "Copies":
        missing_flags = [
            flag for flag in ("asks", "offered") if flag not in vectors.columns
        ]
        vectors = vectors.select(
            "*", *(lit(True).alias(flag) for flag in missing_flags)
        )
        key = fingerprint("asks", "offered", *key_columns)
        keyed = materialize(vectors.withColumn("copy_key", key), "vectors", bulky=True)
        deduplicated = top_k_per_group(keyed, ["copy_key"], ["id"], keep)
        deduplicated = deduplicated.withColumn("asks", expr("asks AND rank = 1")).where(
            "asks OR offered"
        )
        return cls(keyed, deduplicated.drop("rank"), keep)

    def thinned(self) -> DataFrame:
        """Return ``keyed`` with large duplicate groups, detected from the keys alone, truncated.

        When duplicates go to the same task anyway, :func:`limit_duplicates` handles the rest there.
        This avoids the vector shuffle needed to compute ``kept``.
        """
        keys = self.keyed.select("copy_key", "id")
        min_group_size = max(LARGE_GROUP_SIZE, self.keep)
        large_groups = (
            top_k_per_group(keys, ["copy_key"], ["id"], min_group_size)
            .groupBy("copy_key")
            .agg(
                expr(f"max(if(rank <= {self.keep}, id, NULL)) last_id"),
                expr("count(*) n"),
            )
            .where(f"n = {min_group_size}")
            .drop("n")
        )
        with_cutoffs = lookup_join(
            self.keyed, materialize(large_groups, "crowds"), ["copy_key"], "id", "left"
        )
        return with_cutoffs.where("last_id IS NULL OR id <= last_id").drop("last_id")

    def members(self) -> DataFrame:
        """Map every ``id`` to its group's representative (``leader``)."""
        groups = self.keyed.groupBy("copy_key").agg(
            F.min("id").alias("leader"), count("*").alias("n")
        )
        duplicate_groups = materialize(groups.where("n > 1"), "leaders")
        members = lookup_join(self.keyed, duplicate_groups, ["copy_key"], "id", "left")
        return members.select("id", coalesce("leader", "id").alias("leader"))

    def as_lists(self, top_matches: DataFrame) -> DataFrame:
        """Collect each representative's top matches into one ``NEIGHBOUR_LIST_SCHEMA`` row."""
        entry = struct(
            (-quantize_score("score")).alias("shortfall"), "other_id", "score"
        )
        return (
            top_matches.groupBy("id")
            .agg(sort_array(collect_list(entry)).alias("entries"))
            .join(self.keyed.select("id", "copy_key"), "id")
            .selectExpr(
                "copy_key", "entries.other_id AS others", "entries.score AS scores"
            )
        )

    def share_lists(
        self, neighbour_lists: DataFrame, k: int, fill: bool = False
    ) -> DataFrame:
        """Expand each group's neighbour list to ``(id, rank, other_id, score)`` for all its queries.

        Self-matches are excluded. With ``fill``, short lists are padded with the lowest target ids
        at score 0.
        """
        target_ids = self.keyed.where("offered").select("id")
        neighbour_lists, padding_ids = run_concurrently(
            neighbour_lists.sparkSession,
            partial(materialize, neighbour_lists, "lists"),
            lambda: [
                f"{row['id']}L"
                for row in target_ids.orderBy("id").take(k + 1 if fill else 0)
            ],
        )
        neighbours_sql = (
            f"array_union(coalesce(others, array()), array({', '.join(padding_ids)}))"
        )
        return (
            lookup_join(
                self.keyed.where("asks"), neighbour_lists, ["copy_key"], "id", "left"
            )
            .selectExpr("id", "scores", f"{neighbours_sql} AS others")
            .withColumn("own", array_position("others", col("id")))
            .selectExpr(
                "id", "scores", "own", "posexplode_outer(others) AS (place, other_id)"
            )
            .selectExpr(
                "id",
                "place + if(own BETWEEN 1 AND place, 0, 1) AS rank",
                "other_id",
                "coalesce(get(scores, place), 0) AS score",
            )
            .where(f"other_id != id AND rank <= {k}")
        )

    def share_pairs(self, pairs: DataFrame) -> DataFrame:
        """Expand pairs of representatives into all member pairs with ``id < other_id``.

        The input pairs are unordered and include self-pairs.
        """
        extra_columns = [
            name for name in pairs.columns if name not in ("id", "other_id")
        ]
        members = self.members()
        pairs = materialize(
            pairs.withColumnsRenamed({"id": "leader", "other_id": "cell"}), "pairs"
        )
        joined = tiled_join(
            members.join(pairs, "leader"),
            members.withColumnRenamed("leader", "cell"),
            expr("probe.leader != probe.cell OR probe.id < target.id"),
        )
        return joined.selectExpr(
            "least(probe.id, target.id) AS id",
            "greatest(probe.id, target.id) AS other_id",
            *extra_columns,
        )

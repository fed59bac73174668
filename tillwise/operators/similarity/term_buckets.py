"""Sparse similarity search for indexes of any size, partitioned by term.

A vector is shuffled to the buckets that hold its terms, at most once to each, and scored there;
tasks emit only matches. Long posting lists are split into bands by suffix norm and then tiled, so
task size stays bounded, and a vector is not sent to bands that cannot meet its score threshold
(the ``bar`` column).

An exact search sends only the suffix of a vector from its first term in the bucket. A pair then
gets its full score in the bucket of its rarest shared term, and a lower one anywhere else, so the
maximum score is the true one.

An exact top-k search starts with the rare terms, which yield few candidates per vector. It then
searches within shards of similar vectors, which resolves intra-shard pairs and terms that occur in
no other shard. Both passes set each vector's threshold for the common terms. A shard alone would
give the same threshold at any catalogue size, so ever more candidates would pass it.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, lit

from tillwise.execution import estimate_task_count
from tillwise.frames import top_k_per_group
from tillwise.functions import blocks
from tillwise.functions.packing import flat
from tillwise.joins import broadcast_if_small
from tillwise.operators.similarity import lists, parcels
from tillwise.operators.similarity.sparse_block import (
    Matches,
    CandidateIndex,
    Slots,
    SparseBlock,
    merge_top_k,
)
from tillwise.operators.tiles import with_tiles
from tillwise.tasks import map_groups, map_partitions
from tillwise.workspace import materialize

Reducer = Callable[[Matches], Matches]
# The search a task runs on its candidate index, given each vector's score threshold.
Search = Callable[[CandidateIndex, np.ndarray], Iterable[Matches]]

TILE_ROWS = 8_192
WEIGHTS_PER_BUCKET = 4_000_000
# Terms with at most this document frequency are searched before any threshold is known.
RARE_DF = 128
# A first-pass shard holds about WEIGHTS_PER_TILE_ROW * tile_rows weights.
WEIGHTS_PER_TILE_ROW = 64
# For a common term, this many suffix weights count as one row of a tile.
_WEIGHTS_PER_SUFFIX = 16
# Those suffixes are short, so row and slot overhead takes more of a bucket than their weights.
_COST_OF_TILED_WEIGHT = 3
# Bounds the tiling plan sent to every task. Any smaller term is searched untiled, in one bucket.
_MAX_TILED_TERMS = 100_000
_SEEDED_SCHEMA = (
    "id bigint, asks boolean, offered boolean, shard int, bar double, terms array<bigint>, "
    f"dfs array<bigint>, weights array<double>, {lists.NEIGHBOUR_LIST_SCHEMA}"
)


class TermBuckets:
    """Plans and runs a term-partitioned similarity search over the given vectors."""

    def __init__(
        self,
        copies: lists.Copies,
        tile_rows: int = TILE_ROWS,
        rarity: parcels.IdfFunction = parcels.uniform_idf,
    ):
        num_weights, self.shipped, self.all_offered, self.least_weight = (
            copies.keyed.selectExpr(
                "sum(size(terms))",
                "sum(size(terms) * least(size(terms), 1000L))",
                "bool_and(offered)",
                "min(array_min(weights))",
            ).first()
        )
        self.copies = copies
        self.tile_rows = tile_rows
        self.rarity = rarity
        self.rare_df = min(RARE_DF, tile_rows)
        self.shards = ceil(num_weights / (WEIGHTS_PER_TILE_ROW * tile_rows))

    def best(self, size: int, depth: int, exact: bool) -> DataFrame:
        """Return the top ``size`` matches for the representative of each duplicate group.

        Unless ``exact``, the search is limited to ``depth`` candidates per term.
        """
        max_depth = None if exact else depth

        def search_across_shards(
            rows: pa.Table, index: CandidateIndex
        ) -> Iterator[pa.Table]:
            top_matches = index.best(rows["bar"].to_numpy(), size, max_depth)
            shards = rows["shard"].to_numpy()
            top_matches = top_matches.where(
                shards[top_matches.left] != shards[top_matches.right]
            )
            yield parcels.pack_matches(top_matches, index.block.ids, shards)

        pruner = parcels.TopKPruner(size, self.least_weight)
        run_search = partial(
            self._meet,
            search_across_shards,
            parcels.RESULT_SCHEMA,
            asked=self._asked_terms(),
        )
        sharded = self._with_shards(size)
        rare_matches = (
            run_search(sharded.withColumn("bar", lit(0.0)), up_to_df=self.rare_df)
            if exact
            else None
        )
        seeded = self._searched_in_shards(sharded, rare_matches, size, depth)
        seeded = materialize(seeded, "seeded", bulky=True)
        vectors = seeded.drop("copy_key", "others", "scores")
        vectors = vectors if exact else self._with_leading(vectors, depth)
        return self._completed(
            seeded, run_search(vectors, depth=max_depth, contest=pruner), size
        )

    def above(self, threshold: float, reducer: Reducer) -> DataFrame:
        """Return the distinct matches that meet ``threshold``, after applying ``reducer``."""

        def kernel(rows: pa.Table, index: CandidateIndex) -> Iterator[pa.Table]:
            return map(
                index.block.table, map(reducer, index.matches(rows["bar"].to_numpy()))
            )

        vectors = self.copies.kept.where("size(terms) > 0").drop("copy_key")
        vectors = materialize(vectors, "distinct", bulky=True)
        vectors = vectors.withColumns({"shard": lit(0), "bar": lit(threshold)})
        return _max_score_per_pair(
            self._meet(kernel, lists.MATCH_SCHEMA, vectors, floor=threshold)
        )

    def _completed(
        self, seeded: DataFrame, bucket_matches: DataFrame, size: int
    ) -> DataFrame:
        """Merge the packed ``bucket_matches`` into each shard's neighbour lists."""

        def kernel(shard: pa.Table) -> Iterator[pa.Table]:
            rows = shard.filter(shard["matches"].is_null()).sort_by("id")
            lengths, neighbour_ids = blocks.to_ragged(rows["others"])
            row_indices = np.repeat(np.arange(rows.num_rows), lengths)
            seeds = Matches(row_indices, neighbour_ids.to_numpy(), flat(rows, "scores"))
            top_matches = merge_top_k(
                [seeds, *parcels.unpack_matches(shard, rows)], size
            )
            yield pa.table(_build_list_columns(rows, top_matches))

        seed_lists = seeded.selectExpr(
            "shard AS task", "id", "asks", "copy_key", "others", "scores"
        )
        combined = seed_lists.where("asks").unionByName(
            bucket_matches, allowMissingColumns=True
        )
        return map_groups(
            combined, self.shards, [], kernel, lists.NEIGHBOUR_LIST_SCHEMA
        )

    def _asked_terms(self) -> np.ndarray | None:
        """Build the packer's ``asked`` bitmap of query terms; None if all vectors are indexed.

        Different terms may collide on the same bit.
        """
        if self.all_offered:
            return None
        nonzero_words = (
            self.copies.keyed.where("asks")
            .selectExpr("explode(terms) AS term")
            .selectExpr(f"pmod(term, {parcels.QUERY_FILTER_BITS}) AS place")
            .groupBy(expr("place div 64 AS word"))
            .agg(expr("bit_or(shiftleft(1L, int(place % 64))) AS bits"))
            .toArrow()
        )
        bitmap = np.zeros(ceil(parcels.QUERY_FILTER_BITS / 64), dtype=np.int64)
        bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return bitmap

    def _with_shards(self, size: int) -> DataFrame:
        """Assign each vector and its duplicates a ``shard`` by its rarest term with df >= size."""
        term_pos = f"size(filter(dfs, df -> df < {size}))"
        salt = (
            f"pmod(xxhash64(copy_key), ceil(get(dfs, {term_pos}) / {self.tile_rows}))"
        )
        shard_key = f"coalesce(hash(get(terms, {term_pos})) + {salt}, hash(copy_key))"
        vectors = self.copies.thinned().where("size(terms) > 0 AND (asks OR offered)")
        return vectors.withColumn(
            "shard", expr(f"int(pmod({shard_key}, {self.shards}))")
        )

    def _searched_in_shards(
        self, sharded: DataFrame, rare_matches: DataFrame | None, size: int, depth: int
    ) -> DataFrame:
        """Search within shards for each vector's top matches, threshold and unresolved terms.

        An exact search also merges in ``rare_matches`` from the rare-term pass.
        """
        all_indexed = self.all_offered
        max_duplicates = self.copies.keep
        idf = self.rarity
        exact = rare_matches is not None
        max_rare_freq = self.rare_df

        def kernel(shard: pa.Table) -> Iterator[pa.Table]:
            rows = lists.limit_duplicates(
                parcels.unpack_full_vectors(shard, idf), max_duplicates
            )
            prior_matches = merge_top_k(
                list(parcels.unpack_matches(shard, rows)) if exact else [], size
            )
            index = CandidateIndex.under_terms(rows)
            block = index.block
            local_matches = index.search(
                size, depth, exact, prior_matches.bars(rows.num_rows, size)
            )
            top_matches = merge_top_k(
                [
                    prior_matches,
                    local_matches._replace(right=block.ids[local_matches.right]),
                ],
                size,
            )
            is_indexed = rows["offered"].to_numpy()[block.row_of]
            entries = {
                c: blocks.to_ragged(rows[c])[1].to_numpy()
                for c in ("terms", "dfs", "weights")
            }
            unresolved = (
                np.bincount(block.terms, is_indexed)[block.terms] < entries["dfs"]
            )
            if not all_indexed:
                # Document frequencies exclude query-only vectors, which may be in any shard.
                unresolved |= is_indexed
            if exact:
                unresolved &= entries["dfs"] > max_rare_freq
            lengths = np.bincount(block.row_of[unresolved], minlength=rows.num_rows)
            yield pa.table(
                {name: rows[name] for name in ("id", "asks", "offered")}
                | {"shard": pa.repeat(shard["task"][0], rows.num_rows)}
                | {"bar": top_matches.bars(rows.num_rows, size)}
                | {
                    c: blocks.from_ragged(lengths, values[unresolved])
                    for c, values in entries.items()
                }
                | _build_list_columns(rows, top_matches)
            )

        sharded = sharded.withColumnRenamed("shard", "task")
        payloads = map_partitions(
            sharded, partial(parcels.pack_full_vectors, idf), parcels.PAYLOAD_SCHEMA
        )
        payloads = (
            payloads.unionByName(rare_matches, allowMissingColumns=True)
            if exact
            else payloads
        )
        return map_groups(payloads, self.shards, [], kernel, _SEEDED_SCHEMA)

    def _with_leading(self, vectors: DataFrame, depth: int) -> DataFrame:
        """Add the positions of common terms where a vector is in the top ``depth`` by suffix norm."""
        squared_norm = "aggregate(slice(weights, place + 1, size(weights)), 0D, (sum, w) -> sum + w * w)"
        slots = (
            vectors.where("offered")
            .selectExpr("id", "terms", "weights", "posexplode(dfs) AS (place, df)")
            .where(f"df > {self.tile_rows}")
            .selectExpr(
                "id", "place", "terms[place] AS term", f"{squared_norm} AS squares"
            )
        )
        top_slots = top_k_per_group(slots, ["term"], [desc("squares"), "id"], depth)
        positions = top_slots.groupBy("id").agg(collect_list("place").alias("leading"))
        joined = vectors.join(
            broadcast_if_small(materialize(positions, "leaders")), "id", "left"
        )
        return joined.withColumn("leading", expr("coalesce(leading, array())"))

    def _meet(
        self,
        kernel: Callable[[pa.Table, CandidateIndex], Iterable[pa.Table]],
        schema: str,
        vectors: DataFrame,
        **packer_options,
    ) -> DataFrame:
        """Run ``kernel`` on every term bucket. ``packer_options`` are passed to the packer."""
        packer = parcels.VectorPacker(self.tile_rows, self.rarity, **packer_options)

        def search_bucket(bucket: pa.Table) -> Iterator[pa.Table]:
            return kernel(*parcels.unpack_bucket(bucket, packer.rarity))

        common_terms, family_loads = self._loads(vectors, packer)
        tiled_load = int((common_terms.loads * common_terms.partners()).sum())
        untiled_load = min(self.shipped, int(family_loads.sum()))
        num_buckets = bucket_count(
            vectors, untiled_load + _COST_OF_TILED_WEIGHT * tiled_load
        )
        pack = partial(
            replace(packer, family_loads=family_loads).pack, common_terms, num_buckets
        )
        payloads = map_partitions(vectors, pack, parcels.PAYLOAD_SCHEMA)
        return map_groups(payloads, num_buckets, [], search_bucket, schema)

    def _loads(
        self, vectors: DataFrame, packer: parcels.VectorPacker
    ) -> tuple[parcels.CommonTerms, np.ndarray]:
        """Return the terms that overflow a tile, and each term family's remaining shuffle load."""
        tile_capacity = _WEIGHTS_PER_SUFFIX * self.tile_rows
        # Document frequencies exclude query-only vectors.
        count_loads = partial(packer.loads, self.tile_rows if self.all_offered else -1)
        totals = (
            map_partitions(vectors, count_loads, parcels.LOAD_SCHEMA)
            .groupBy("term", "band")
            .agg(F.sum("weights").alias("weights"))
            .groupBy("term", (col("band") == parcels.WHOLE_FAMILY).alias("is_family"))
            .agg(
                expr("collect_list(struct(band, weights)) bands"),
                expr("sum(weights) total"),
            )
            .where(f"is_family OR total > {tile_capacity}")
            .orderBy(desc("is_family"), desc("total"), "term")
            .limit(parcels.NUM_FAMILIES + _MAX_TILED_TERMS)
            .toArrow()
            .sort_by("term")
        )
        families = totals.filter(totals["is_family"])
        hot_terms = totals.filter(pc.invert(totals["is_family"]))
        counts, bands = blocks.to_ragged(hot_terms["bands"])
        loads = np.zeros((len(counts), 2 * parcels.NUM_BANDS), dtype=np.int64)
        term_indices = np.repeat(np.arange(len(counts)), counts)
        loads[term_indices, bands.field("band").to_numpy()] = bands.field(
            "weights"
        ).to_numpy()
        terms = hot_terms["term"].to_numpy()
        common_terms = parcels.CommonTerms(
            terms, loads.reshape(-1, 2, parcels.NUM_BANDS), tile_capacity
        )
        family_loads = parcels.sum_loads_by_family(
            families["term"].to_numpy(), families["total"].to_numpy()
        )
        # A vector slice that is both probe and target was counted only once for its family.
        return common_terms, family_loads - parcels.sum_loads_by_family(
            terms, common_terms.loads.sum(axis=2).max(axis=1)
        )


def bucket_count(vectors: DataFrame, shuffled_weights: int) -> int:
    return max(
        estimate_task_count(vectors), ceil(shuffled_weights / WEIGHTS_PER_BUCKET)
    )


def make_threshold_search(reducer: Reducer) -> Search:
    return lambda index, thresholds: map(reducer, index.matches(thresholds))


def match_in_cells(
    vectors: DataFrame, slots: DataFrame, tasks: int, buckets: int, search: Search
) -> DataFrame:
    """Match probes against targets in every tile. A slot's ``place`` is a position in its vector.

    Slots are joined to their vectors in ``tasks`` partitions, then shuffled to the ``buckets``.
    """

    def kernel(rows: pa.Table) -> Iterator[pa.Table]:
        rows = rows.sort_by("id")
        block = SparseBlock(rows)
        lengths, slot_structs = blocks.to_ragged(rows["slots"])
        all_slots = Slots(
            np.repeat(block.starts, lengths) + slot_structs.field("place").to_numpy(),
            slot_structs.field("cell")
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64),
        )
        is_probe = slot_structs.field("is_probe").to_numpy(zero_copy_only=False)
        index = CandidateIndex(
            block, all_slots.where(is_probe), all_slots.where(~is_probe)
        )
        return map(block.table, search(index, rows["bar"].to_numpy()))

    routed = (
        slots.selectExpr(
            "id",
            f"int(pmod(hash(cell) + tile, {buckets})) AS task",
            # Rows replicated by tiling are scored one tile at a time, so they never inflate a bucket.
            "if(tile > 0, xxhash64(cell, tile), 0) AS part",
            "struct(xxhash64(cell, tile) AS cell, is_probe, place) AS slot",
        )
        .repartition(tasks, "id")
        .groupBy("id", "task", "part")
        .agg(collect_list("slot").alias("slots"))
        .join(vectors.select("id", "terms", "weights", "bar"), "id")
    )
    return map_groups(routed, buckets, ["part"], kernel, lists.MATCH_SCHEMA)


def _build_list_columns(rows: pa.Table, top_matches: Matches) -> dict[str, pa.Array]:
    """Build the ``NEIGHBOUR_LIST_SCHEMA`` columns for all rows from ranked matches.

    ``top_matches.right`` must hold vector ids rather than row indices.
    """
    lengths = np.bincount(top_matches.left, minlength=rows.num_rows)
    return {
        "copy_key": rows["copy_key"],
        "others": blocks.from_ragged(lengths, top_matches.right),
        "scores": blocks.from_ragged(lengths, top_matches.scores),
    }


def _max_score_per_pair(matches: DataFrame) -> DataFrame:
    return matches.groupBy("id", "other_id").agg(F.max("score").alias("score"))

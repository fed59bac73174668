"""Exact Hamming k-NN search using multi-index hashing (Norouzi, Punjani and Fleet, 2014).

Codes are split into m segments of about log2(rows) bits, and each segment is indexed separately. A
code within distance m * r + j of a query is within r of it in one of the first j + 1 segments, or
within r - 1 in another. Pass r therefore looks up candidates at distance exactly r in each segment
and verifies them against the full code. A query is complete once its kth distance is below
m * (r + 1).

Each segment's index is partitioned into cells by its leading bits, so a query probes only the cells
within its search radius. That radius is bounded by the query's best matches across the whole table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import pairwise
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    forall,
    get,
    isnan,
    lit,
    posexplode,
    reverse,
    shiftleft,
    shiftright,
    size,
    transform,
    when,
)

from tillwise.execution import estimate_task_count
from tillwise.frames import top_k_per_group, with_column_evaluated_once
from tillwise.functions.blocks import (
    expand_ranges,
    row_slices,
    slices_by_cost,
    lengths_to_offsets,
    to_matrix,
)
from tillwise.joins import lookup_join
from tillwise.llm.columns import nested_literal
from tillwise.operators.tiles import union_probes_and_targets, map_tiles, with_tiles
from tillwise.workspace import materialize

TILE_ROWS = 1 << 18
_QUERIES_PER_TILE = 1 << 13
_MAX_CELL_BITS = 16
_MAX_TABLE_BITS = 20
_VALUES_PER_STEP = 1 << 20
_MATCH_SCHEMA = "query bigint, neighbour_id bigint, distance int"
_TOP_K_TYPE = "array<struct<distance: int, neighbour_id: bigint>>"


def sign_codes(vector: Column | str, bits: int) -> Column:
    """Pack a vector into 64-bit words, with one bit per dimension, set if the value is positive.

    Return null unless the vector has exactly ``bits`` elements, none of them null or NaN.
    """
    is_valid = (size(vector) == bits) & forall(
        vector, lambda x: x.isNotNull() & ~isnan(x)
    )

    def pack_word(offset: int) -> Column:
        return aggregate(
            reverse(F.slice(vector, offset + 1, 64)),
            lit(0).cast("bigint"),
            lambda acc, x: shiftleft(acc, 1).bitwiseOR((x > 0).cast("bigint")),
        )

    return when(is_valid, array(*map(pack_word, range(0, bits, 64))))


def find_nearest_codes(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    bits: int,
    k: int = 10,
    key_col: str = "vec_id",
    code_col: str = "code",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours by Hamming distance.

    Both inputs need an integer ``key_col`` and a ``code_col`` of ``bits`` bits packed into 64-bit
    words. The output columns are ``query_id``, ``rank``, ``neighbour_id`` and ``distance``.

    The search is exact, with ties broken by the lower key. A row with the query's own key is
    excluded, and a query gets fewer than ``k`` results if there are too few rows. Rows with a null
    key or a malformed code are ignored, as are other columns. Rows are deduplicated by key,
    keeping the smallest code.
    """
    if bits < 1 or k < 1:
        raise ValueError("bits and k must be positive")
    # Search each distinct code once, for k + 1 neighbours because one may be the query itself.
    index_df = top_k_per_group(
        _select_valid_codes(corpus_df, key_col, code_col, bits), ["code"], ["id"], k + 1
    ).drop("rank")
    index_df = materialize(index_df, "codes")
    valid_queries_df = materialize(
        _select_valid_codes(queries_df, key_col, code_col, bits), "asked"
    )
    distinct_queries_df = materialize(
        valid_queries_df.groupBy("code").agg(F.min("id").alias("query")), "queries"
    )
    index_size = index_df.count()
    layout = _Layout.for_table(
        bits,
        index_size,
        max(estimate_task_count(index_df), ceil(index_size / tile_rows)),
    )
    top_k_df = _search(
        distinct_queries_df, index_df, layout, min(k + 1, index_size), tile_rows
    )
    neighbours = F.slice(
        F.filter("best", lambda match: match.neighbour_id != col("id")), 1, k
    )
    return (
        lookup_join(valid_queries_df, materialize(top_k_df, "lists"), ["code"], "id")
        .select("id", posexplode(neighbours))
        .selectExpr(
            "id AS query_id", "pos + 1 AS rank", "col.neighbour_id", "col.distance"
        )
    )


@dataclass(frozen=True)
class _Segment:
    """A ``width``-bit slice of a word at offset ``shift``. Its top ``cell_bits`` select a cell."""

    word: int
    shift: int
    width: int
    cell_bits: int

    @property
    def table_bits(self) -> int:
        return self.width - self.cell_bits

    def values(self, codes: np.ndarray) -> np.ndarray:
        return codes[:, self.word] >> self.shift & (1 << self.width) - 1

    def cell(self) -> Column:
        leading_bits = shiftright(col("code")[self.word], self.shift + self.table_bits)
        return leading_bits.bitwiseAND((1 << self.cell_bits) - 1)


@dataclass(frozen=True)
class _Layout:
    bits: int
    segments: tuple[_Segment, ...]

    @classmethod
    def for_table(cls, bits: int, num_rows: int, num_cells: int) -> "_Layout":
        target_width = min(max(log2(num_rows + 1), 4), 32)
        segments = []
        for word_idx, offset in enumerate(range(0, bits, 64)):
            word_bits = min(64, bits - offset)
            num_segments = max(round(word_bits / target_width), ceil(word_bits / 32))
            for start, end in pairwise(
                word_bits * i // num_segments for i in range(num_segments + 1)
            ):
                cell_bits = max(ceil(log2(num_cells)), end - start - _MAX_TABLE_BITS)
                cell_bits = min(cell_bits, _MAX_CELL_BITS, (end - start) // 2)
                segments.append(_Segment(word_idx, start, end - start, cell_bits))
        return cls(bits, tuple(segments))

    def cells_within(self, radius: int, max_distance: Column) -> Column:
        """Return cells that may hold a code within ``max_distance`` first found at ``radius``."""

        def get_segment_cells(segment_idx: int, segment: _Segment) -> Column:
            masks = [
                int(mask)
                for r in range(radius + 1)
                for mask in _bit_flip_masks(segment.cell_bits, r)
            ]
            base_cell = segment.cell() + (segment_idx << _MAX_CELL_BITS)
            cells = transform(
                nested_literal(masks, "array<bigint>"),
                lambda mask: base_cell.bitwiseXOR(mask),
            )
            return when(
                max_distance >= len(self.segments) * radius + segment_idx, cells
            ).otherwise(array())

        return concat(
            *(get_segment_cells(*entry) for entry in enumerate(self.segments))
        )


def _select_valid_codes(
    df: DataFrame, key_col: str, code_col: str, bits: int
) -> DataFrame:
    codes_df = df.select(
        col(key_col).cast("bigint").alias("id"), col(code_col).alias("given")
    )
    codes_df = with_column_evaluated_once(
        codes_df, "code", col("given").cast("array<bigint>")
    )
    num_words = ceil(bits / 64)
    padding_bits = -bits % 64
    predicate = f"size(code) = {num_words} AND forall(code, word -> word IS NOT NULL)"
    if padding_bits:
        predicate += f" AND shiftrightunsigned(get(code, {num_words - 1}), {64 - padding_bits}) = 0"
    return (
        codes_df.where(f"id IS NOT NULL AND {predicate}")
        .groupBy("id")
        .agg(F.min("code").alias("code"))
    )


def _search(
    queries_df: DataFrame, index_df: DataFrame, layout: _Layout, k: int, tile_rows: int
) -> DataFrame:
    """Return each query ``code`` with its ``best`` k matches. The index needs at least k rows."""
    active_df = queries_df.withColumn("best", array().cast(_TOP_K_TYPE))
    targets_df = index_df.withColumn(
        "cell", explode(layout.cells_within(0, lit(layout.bits)))
    )
    max_distance = coalesce(get("best", k - 1)["distance"], lit(layout.bits))
    num_tasks = estimate_task_count(index_df)
    completed_dfs = []
    radius = 0
    while k and not active_df.isEmpty():
        probes_df = active_df.select(
            col("query").alias("id"), "code", max_distance.alias("bound")
        )
        probes_df = probes_df.withColumn(
            "cell", explode(layout.cells_within(radius, col("bound")))
        )
        tiled_df = with_tiles(
            union_probes_and_targets(probes_df, targets_df),
            _QUERIES_PER_TILE,
            tile_rows,
        )
        matches_df = map_tiles(
            tiled_df,
            partial(_verify_candidates, layout, radius, k),
            _MATCH_SCHEMA,
            num_tasks,
        )
        new_matches = top_k_per_group(
            matches_df, ["query"], ["distance", "neighbour_id"], k
        ).groupBy("query")
        new_matches = new_matches.agg(
            expr("collect_list(struct(distance, neighbour_id)) AS fresh")
        )
        top_k_expr = (
            f"slice(sort_array(concat(best, coalesce(fresh, array()))), 1, {k}) AS best"
        )
        state_df = active_df.join(new_matches, "query", "left").selectExpr(
            "query", "code", top_k_expr
        )
        state_df = materialize(state_df, "nearest")
        radius = radius + 1
        is_complete = max_distance < len(layout.segments) * radius
        completed_dfs.append(state_df.where(is_complete))
        active_df = state_df.where(~is_complete)
    return reduce(DataFrame.union, completed_dfs, active_df).select("code", "best")


@cache
def _bit_flip_masks(bits: int, count: int) -> np.ndarray:
    """Return all masks of width ``bits`` with exactly ``count`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << bits)) == count)


def _verify_candidates(
    layout: _Layout, radius: int, k: int, probes: pa.Table, targets: pa.Table
) -> Iterator[pa.Table]:
    """Yield a tile's top matches among the candidates first found at this segment and radius."""
    segment_idx = probes["cell"][0].as_py() >> _MAX_CELL_BITS
    query_codes = to_matrix(probes["code"])
    target_codes = to_matrix(targets["code"])
    query_ids = probes["id"].to_numpy()
    target_ids = targets["id"].to_numpy()
    max_distances = probes["bound"].to_numpy()
    for query_idx, target_idx in _iter_pairs_at_radius(
        layout.segments[segment_idx], radius, query_codes, target_codes
    ):
        diff_bits = query_codes[query_idx] ^ target_codes[target_idx]
        distances = np.bitwise_count(diff_bits.view(np.uint64)).sum(
            axis=1, dtype=np.int32
        )
        hits = np.flatnonzero(distances <= max_distances[query_idx])
        segment_distances = [
            np.bitwise_count(segment.values(diff_bits[hits]))
            for segment in layout.segments
        ]
        hits = hits[np.argmin(segment_distances, axis=0) == segment_idx]
        hits = hits[
            np.lexsort((target_ids[target_idx[hits]], distances[hits], query_idx[hits]))
        ]
        hits = hits[
            np.arange(len(hits)) - np.searchsorted(query_idx[hits], query_idx[hits]) < k
        ]
        columns = (
            query_ids[query_idx[hits]],
            target_ids[target_idx[hits]],
            distances[hits],
        )
        yield pa.table(list(columns), ["query", "neighbour_id", "distance"])


def _iter_pairs_at_radius(
    segment: _Segment, radius: int, asked: np.ndarray, target_codes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield one cell's (query, target) index pairs whose segment distance equals ``radius``.

    ``asked`` holds the query codes. Pairs are yielded in batches of bounded size.
    """
    query_values = segment.values(asked)
    target_values = segment.values(target_codes)
    bucket_mask = (1 << segment.table_bits) - 1
    sort_order = np.argsort(target_values)
    bucket_sizes = np.bincount(target_values & bucket_mask, minlength=bucket_mask + 1)
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    cell_distances = np.bitwise_count(
        (query_values ^ target_values[0]) >> segment.table_bits
    )
    for cell_distance in np.unique(cell_distances).tolist():
        query_idx = np.flatnonzero(cell_distances == cell_distance)
        flip_masks = _bit_flip_masks(segment.table_bits, radius - cell_distance)
        for block in row_slices(len(query_idx), len(flip_masks), _VALUES_PER_STEP):
            buckets = (
                (query_values[query_idx[block], None] & bucket_mask) ^ flip_masks
            ).ravel()
            bucket_query_idx = np.repeat(query_idx[block], len(flip_masks))
            counts = bucket_sizes[buckets]
            for batch in slices_by_cost(counts, _VALUES_PER_STEP):
                positions = expand_ranges(bucket_offsets[buckets[batch]], counts[batch])
                yield np.repeat(bucket_query_idx[batch], counts[batch]), sort_order[
                    positions
                ]

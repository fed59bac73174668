"""Compare similarity searches with brute-force NumPy, using limits that force every split."""

import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, make_points_df, collect_rows
from tillwise.execution import create_local_df
from tillwise.operators import tiles
from tillwise.operators.similarity import dense, jaccard, sparse, sparse_block
from tillwise.operators.similarity.jaccard import jaccard_pairs, find_minhash_pairs

BY_TERM_LIMITS = sparse.SearchLimits(index_weights=0, tile_rows=16)
parametrize_plans = pytest.mark.parametrize(
    "limits", [sparse.SearchLimits(), BY_TERM_LIMITS], ids=["copied", "by term"]
)


@pytest.fixture(scope="module")
def counts():
    """Return term counts with a hot term, one-third duplicate rows, and empty and long rows."""
    rng = np.random.default_rng(3)
    matrix = rng.poisson(1.5 / np.arange(1, 201), size=(300, 200))
    matrix[:, 0] += 1
    matrix[rng.permutation(300)[:100]] = matrix[7].copy()
    matrix[[0, 150]] = 0
    matrix[151] = 1
    return matrix


def _l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-300)


def _make_sparse_vectors_df(spark, weights):
    doc_freqs = (weights > 0).sum(axis=0)
    order = np.argsort(doc_freqs, kind="stable")
    terms = [order[vector[order] > 0] for vector in weights]
    rows = [
        (row, term_ids, doc_freqs[term_ids], weights[row, term_ids])
        for row, term_ids in enumerate(terms)
    ]
    schema = "id bigint, terms array<bigint>, dfs array<bigint>, weights array<double>"
    return create_local_df(spark, rows, schema)


def _brute_force_top_k(scores, k, query_ids=None, candidate_ids=None):
    rows = []
    for row in range(len(scores)) if query_ids is None else query_ids:
        others = [
            other for other in candidate_ids or range(len(scores)) if other != row
        ]
        others.sort(key=lambda other: (-round(scores[row, other], 9), other))
        rows += [
            (row, rank, other, scores[row, other])
            for rank, other in enumerate(others[:k], 1)
        ]
    return rows


@settings(deadline=None)
@given(
    arrays(
        int,
        array_shapes(min_dims=2, max_dims=2, max_side=20),
        elements=st.integers(0, 2),
    )
)
@pytest.mark.parametrize("crowded", [0, 10**9], ids=["term by term", "pair by pair"])
def test_block_finds_top_k_matches_above_any_threshold(crowded, matrix):
    vectors = _l2_normalize(matrix)
    all_rows_mask = np.ones(len(matrix), dtype=bool)
    block = sparse_block.SparseBlock(
        pa.table(
            {
                "id": np.arange(len(vectors)),
                "terms": [np.flatnonzero(vector) for vector in vectors],
                "weights": [vector[vector > 0] for vector in vectors],
            }
        )
    )
    index = sparse_block.CandidateIndex(
        block, block.term_slots(all_rows_mask), block.term_slots(all_rows_mask)
    )
    thresholds = np.linspace(0.0123, 0.9876, len(vectors))
    with patch.object(sparse_block, "CROWDED_CELL_MEETINGS", crowded):
        matches = index.best(thresholds, 3)
    scores = vectors @ vectors.T
    for row, threshold in enumerate(thresholds):
        order = np.argsort(-scores[row].round(9), kind="stable")[:3]
        assert (
            matches.right[matches.left == row].tolist()
            == order[scores[row, order] >= threshold].tolist()
        )


@parametrize_plans
def test_sparse_neighbours_are_exact(spark, counts, limits):
    vectors = _l2_normalize(counts)
    neighbours = sparse.find_sparse_neighbours(
        _make_sparse_vectors_df(spark, vectors), 3, fill=True, limits=limits
    )
    assert_same_rows(neighbours, _brute_force_top_k(vectors @ vectors.T, 3))


@parametrize_plans
def test_approximate_sparse_neighbours_are_near_optimal(spark, counts, limits):
    vectors = _l2_normalize(counts)
    scores = vectors @ vectors.T
    neighbours = collect_rows(
        sparse.find_sparse_neighbours(
            _make_sparse_vectors_df(spark, vectors), 5, exact=False, limits=limits
        )
    )
    assert_same_rows(
        neighbours, [(*row[:3], scores[row[0], row[2]]) for row in neighbours]
    )
    assert sum(row[3] for row in neighbours) >= 0.95 * sum(
        row[3] for row in _brute_force_top_k(scores, 5)
    )


@parametrize_plans
def test_queries_match_only_candidate_vectors(spark, counts, limits):
    vectors = _l2_normalize(counts)
    flagged_df = _make_sparse_vectors_df(spark, vectors).selectExpr(
        "*", "id < 100 AS asks", "id >= 100 AS offered"
    )
    neighbours = sparse.find_sparse_neighbours(flagged_df, 4, fill=True, limits=limits)
    assert_same_rows(
        neighbours,
        _brute_force_top_k(vectors @ vectors.T, 4, range(100), range(100, 300)),
    )


@parametrize_plans
def test_sparse_pairs_and_groups_are_exact(spark, counts, limits):
    vectors = _l2_normalize(counts)
    scores = vectors @ vectors.T
    vectors_df = _make_sparse_vectors_df(spark, vectors)
    adjacency = scores.round(9) >= 0.8
    pairs = [
        (a, b, scores[a, b]) for a, b in np.argwhere(np.triu(adjacency, 1)).tolist()
    ]
    assert_same_rows(sparse.find_similar_pairs(vectors_df, 0.8, limits), pairs)

    component = np.arange(len(counts))
    for row, group in collect_rows(sparse.find_similar_groups(vectors_df, 0.8, limits)):
        component[row] = group
    connected = np.linalg.matrix_power(
        adjacency | np.eye(len(counts), dtype=bool), len(counts)
    )
    assert (np.equal.outer(component, component) == connected).all()


def test_jaccard_threshold_is_inclusive(spark, counts):
    sets = (counts > 0).astype(int)
    intersections = sets @ sets.T
    sizes = sets.sum(axis=1)
    scores = intersections / (np.add.outer(sizes, sizes) - intersections).clip(1)
    pairs = np.argwhere(np.triu(scores >= 0.5, 1)).tolist()
    expected = [(a, b, int(intersections[a, b]), scores[a, b]) for a, b in pairs]
    assert any(row[3] == 0.5 for row in expected)

    sets_df = _make_sparse_vectors_df(spark, sets)
    assert_same_rows(jaccard_pairs(sets_df, 0.5, BY_TERM_LIMITS), expected)
    minhash_pairs = collect_rows(find_minhash_pairs(sets_df, 0.5, tile_rows=4))
    assert set(minhash_pairs) <= set(expected) and len(set(minhash_pairs)) == len(
        minhash_pairs
    )
    assert len(minhash_pairs) >= 0.95 * len(expected)


def test_minhash_partition_count_scales_with_band_keys(
    spark, counts, monkeypatch, capsys
):
    sets_df = _make_sparse_vectors_df(spark, (counts > 0).astype(int))
    original_match = jaccard.match_in_cells

    def match_and_explain(*args):
        matches = original_match(*args)
        matches.explain()
        return matches

    expected = collect_rows(find_minhash_pairs(sets_df, 0.5))
    monkeypatch.setattr(jaccard, "BAND_KEYS_PER_TASK", 64 * 25)
    monkeypatch.setattr(jaccard, "match_in_cells", match_and_explain)
    assert_same_rows(find_minhash_pairs(sets_df, 0.5), expected)
    assert re.search(r"hashpartitioning\(id#\d+L, 12\)", capsys.readouterr().out)


def test_zero_threshold_is_rejected(spark, counts):
    with pytest.raises(ValueError, match="threshold"):
        sparse.find_similar_pairs(
            _make_sparse_vectors_df(spark, _l2_normalize(counts)), 0
        )


def test_dense_neighbours_are_exact_across_cells(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(rng.normal(size=(6, 8))[rng.integers(6, size=240)], 0.3)
    vectors[rng.permutation(240)[:80]] = vectors[3].copy()
    vectors[[10, 200]] = 0
    neighbours = dense.find_dense_neighbours(
        make_points_df(spark, vectors), 4, tile_rows=16
    )
    assert_same_rows(
        neighbours,
        _brute_force_top_k(_l2_normalize(vectors) @ _l2_normalize(vectors).T, 4),
    )


def test_dense_tile_breaks_ties_across_matmul_chunks(monkeypatch):
    monkeypatch.setattr(dense, "_TARGETS_PER_PRODUCT", 7)
    vectors = np.random.default_rng(1).integers(-1, 2, size=(150, 3)).astype(float)
    rows = pa.table({"id": np.arange(150), "features": vectors.tolist()})
    [neighbours] = dense._top_k_in_tile(5, rows, rows.take(np.arange(150)[::-1]))
    scores = (_l2_normalize(vectors) @ _l2_normalize(vectors).T).round(9)
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert neighbours["other_id"].to_pylist() == expected.ravel().tolist()


def test_approximate_dense_neighbours_maintain_recall_across_partitions(spark):
    vectors = _l2_normalize(np.random.default_rng(2).normal(size=(1_500, 12)))
    neighbours = dense.find_approximate_dense_neighbours(
        make_points_df(spark, vectors), 5, tile_rows=200
    )
    left, _, right, scores = map(np.array, zip(*collect_rows(neighbours)))
    exact_scores = vectors @ vectors.T
    assert len(set(zip(left, right))) == 7_500 and np.allclose(
        scores, exact_scores[left, right]
    )
    assert np.mean(scores >= np.sort(exact_scores, axis=1)[left, -6] - 1e-9) >= 0.82


def test_symmetric_tiles_cover_each_pair_once(spark):
    def generate_pairs(left_tile, right_tile):
        left, right = (
            side.ravel() for side in np.meshgrid(left_tile["id"], right_tile["id"])
        )
        mask = left <= right if left_tile is right_tile else slice(None)
        yield pa.table(
            {"a": np.minimum(left, right)[mask], "b": np.maximum(left, right)[mask]}
        )

    pairs_df = tiles.map_tile_pairs(
        spark.range(40), 3, generate_pairs, "a bigint, b bigint"
    )
    assert sorted(collect_rows(pairs_df)) == [
        (a, b) for a in range(40) for b in range(a, 40)
    ]


@pytest.mark.parametrize(
    "search", [dense.find_dense_neighbours, dense.find_approximate_dense_neighbours]
)
def test_dense_search_keeps_negative_scores_with_fewer_than_k_candidates(spark, search):
    neighbours = search(make_points_df(spark, [[1, 0], [-1, 0], [0, 0]]), 10)
    assert_same_rows(
        neighbours,
        _brute_force_top_k(np.array([[1.0, -1, 0], [-1, 1, 0], [0, 0, 0]]), 10),
    )


@pytest.mark.parametrize("max_broadcast", [0, tiles.MAX_BROADCAST_CELLS])
def test_tiles_are_bounded_and_pair_each_probe_and_target_once(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(tiles, "MAX_BROADCAST_CELLS", max_broadcast)
    df = spark.range(600).selectExpr("id", "if(id < 200, 0, id DIV 4) AS cell")
    tiled_df = tiles.with_tiles(tiles.union_probes_and_targets(df, df), 20, 20)
    assert (
        tiled_df.groupBy("cell", "tile", "is_probe")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 40
    )
    joined_df = tiles.tiled_join(df, df, lit(True), tile_rows=20).select(
        "probe.id", "target.id"
    )
    assert_same_rows(
        joined_df.toDF("a", "b"), df.join(df.toDF("other", "cell"), "cell").drop("cell")
    )

"""Test optimizations that reduce compute and shuffle size on large catalogs, on synthetic data."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from tillwise.functions import blocks, packing
from tillwise.operators.similarity import parcels, sparse, sparse_block, term_buckets
from tillwise.operators.text import chunk_lookup
from tillwise.streaming import catalog
from tillwise.workspace import materialize


def _rows(terms, weights, dfs=2, bar=0.0):
    """Build a record batch of equal-length vectors, each both a query and a candidate."""
    count = len(terms)
    entries = {
        "terms": terms,
        "dfs": np.broadcast_to(dfs, terms.shape),
        "weights": weights,
    }
    return pa.record_batch(
        {
            "id": np.arange(count),
            "shard": np.zeros(count, np.int32),
            "bar": np.full(count, bar),
        }
        | dict.fromkeys(("asks", "offered"), np.ones(count, dtype=bool))
        | {name: blocks.from_matrix(values) for name, values in entries.items()}
    )


def _l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_frequent_term_pairs_are_pruned_before_ranking():
    weights = _l2_normalize(np.random.default_rng(0).random((600, 4)))
    rows = pa.table(_rows(np.tile(np.arange(4), (600, 1)), weights))
    with patch.object(
        blocks, "best_per_owner", wraps=blocks.best_per_owner
    ) as ranking_spy:
        matches = sparse_block.CandidateIndex.under_terms(rows).best(np.zeros(600), 3)
    expected = np.argsort(-(weights @ weights.T).round(9), axis=1, kind="stable")[:, :3]
    assert matches.right.tolist() == expected.ravel().tolist()
    assert sum(len(call.args[0]) for call in ranking_spy.call_args_list) < 50 * 600


def _packed(rows, num_buckets=1, **options):
    empty_loads = np.zeros((0, 2, parcels.NUM_BANDS), dtype=int)
    no_common_terms = parcels.CommonTerms(empty_loads.ravel(), empty_loads, 1)
    packer = parcels.VectorPacker(len(rows), parcels.uniform_idf, **options)
    return pa.Table.from_batches(
        packer.pack(no_common_terms, num_buckets, iter([rows]))
    )


@pytest.mark.parametrize("count", [100, 10_000])
def test_only_top_k_vectors_with_shared_suffix_are_shuffled(count):
    scales = np.random.default_rng(1).uniform(0.1, 0.2, count)
    # Row 5 is below the ten tied rows by less than the rounding precision, and has a lower id.
    scales[[5, 70]], scales[20:30] = [0.3 - 1e-12, 0.4], 0.3
    weights = np.outer(scales, [1, 2])
    weights[90] = 0.01
    rows = _rows(np.tile([7, 8], (count, 1)), weights, count, bar=0.95)
    packed = _packed(rows, contest=parcels.TopKPruner(3, 0.01))
    assert parcels.unpack_bucket(packed, parcels.uniform_idf)[1].block.ids.tolist() == [
        5,
        20,
        21,
        22,
        70,
        90,
    ]


def test_packed_matches_round_trip_in_under_twelve_bytes_each():
    rng = np.random.default_rng(2)
    ids = np.arange(4_000) * 7 - 5_000_000_000
    left = np.arange(4_000).repeat(5)
    matches = sparse_block.Matches(
        left, rng.integers(4_000, size=20_000), rng.random(20_000)
    )
    packed = parcels.pack_matches(matches, ids, np.arange(4_000) % 2)
    assert packed["task"].to_pylist() == [0, 1] and packed.nbytes < 12 * len(left)
    rows = pa.table({"id": ids[1::2], "asks": np.arange(2_000) > 0})
    (unpacked,) = parcels.unpack_matches(packed.slice(1), rows)
    expected = matches.where((left % 2 == 1) & (left > 1))
    assert all(
        map(
            np.array_equal,
            unpacked,
            (expected.left // 2, ids[expected.right], expected.scores),
        )
    )
    assert not len(next(parcels.unpack_matches(packed.slice(1), rows.slice(0, 1))).left)


def test_merge_top_k_deduplicates_pairs_keeping_max_score():
    chunks = [
        ([0, 0, 1], [9, 4, 9], [0.2, 0.5, 0.1]),
        ([0, 0, 0], [9, -3, 4], [0.7, 0.5, 0.3]),
    ]
    top_k = sparse_block.merge_top_k(
        [sparse_block.Matches(*map(np.array, chunk)) for chunk in chunks], 2
    )
    assert list(zip(*top_k)) == [(0, 9, 0.7), (0, -3, 0.5), (1, 9, 0.1)]


def _check_search(spark, terms, askers=0):
    """Check the by-term search against brute force and return each round's packer and vectors."""
    count = len(terms)
    weights = _l2_normalize(
        np.random.default_rng(3).uniform(1, 2, terms.shape) * [1, 6, 1]
    )
    rows = pa.table(_rows(terms, weights, np.bincount(terms.ravel())[terms]))
    vectors = spark.createDataFrame(rows.select(["id", "terms", "dfs", "weights"]))
    if askers:
        vectors = vectors.selectExpr(
            "*", f"id < {askers} asks", f"id >= {askers} offered"
        )
    limits = sparse.SearchLimits(index_weights=0, tile_rows=8)
    buckets_cls = term_buckets.TermBuckets
    with patch.object(
        buckets_cls, "_loads", autospec=True, side_effect=buckets_cls._loads
    ) as loads_spy:
        neighbours = (
            sparse.find_sparse_neighbours(vectors, 2, limits=limits)
            .orderBy("id", "rank")
            .collect()
        )
    dense = np.zeros((count, terms.max() + 1))
    np.put_along_axis(dense, terms, weights, axis=1)
    scores = (dense @ dense.T - 2 * np.eye(count))[: askers or count, askers:]
    expected = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :2] + askers
    assert [row["other_id"] for row in neighbours] == expected.ravel().tolist()
    return [(call.args[2], call.args[1].toArrow()) for call in loads_spy.call_args_list]


def _make_term_groups(count):
    """Build three term ids per vector.

    The low-weight term is shared by three vectors, the high-weight term by a different group
    of six, and the last term by all vectors.
    """
    ids = np.arange(count)
    return np.column_stack([1 + ids // 3, count + ids % (count // 6), 0 * ids])


def test_cross_shard_matches_set_score_threshold_for_common_terms(spark):
    _, vectors = _check_search(spark, _make_term_groups(1_200))[-1]
    assert min(vectors["bar"].to_pylist()) > 0.7


@pytest.mark.parametrize("holders", [4, 40], ids=["all terms rare", "all terms common"])
def test_search_handles_either_round_being_empty(spark, holders):
    _check_search(spark, np.add.outer(np.arange(200) // holders * 3, np.arange(3)))


def _make_stored_candidates(spark, count):
    """Return candidate and product tables with ten candidates per product, six of them mutual."""
    text_exprs = [
        "sha2(string(id div 5), 256) title",
        "'a' category1",
        "'b' category2",
        "'c' category3",
    ]
    products = spark.range(count).selectExpr("id product_id", *text_exprs)
    offsets_expr = "posexplode(array(1, -1, 2, -2, 3, -3, 5, 6, 7, 8))"
    candidates = spark.range(count).selectExpr("id", offsets_expr)
    candidates = candidates.selectExpr(
        "id product_id",
        "pos + 1 rank",
        f"pmod(id + col, {count}) candidate_id",
        "0.5D score",
    )
    return materialize(candidates, "lists"), materialize(products, "products")


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def _explain_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_lookup_batch_does_not_shuffle_precomputed_responses(large, capsys, tmp_path):
    service = catalog.LookupService(large, str(tmp_path))
    requests = large.range(500).selectExpr("id request_id", "id % 3 product_id")
    with (
        patch.object(catalog, "start_stream") as start_stream_mock,
        patch.object(
            catalog, "answer_requests", wraps=catalog.answer_requests
        ) as answer_spy,
    ):
        service.start(requests, *_make_stored_candidates(large, 100))
        start_stream_mock.call_args.args[2](requests, 0)
    assert service.answers().where("size(product_names) = 10").count() == 500
    assert "hashpartitioning" not in _explain_plan(answer_spy.call_args.args[1], capsys)


def test_targets_are_shuffled_only_for_query_terms(spark):
    packer, vectors = _check_search(spark, _make_term_groups(1_200), askers=2)[0]
    loads = pa.Table.from_batches(
        packer.loads(-1, iter(vectors.to_batches()))
    ).to_pylist()
    shuffled_terms = {
        row["term"] for row in loads if row["band"] != parcels.WHOLE_FAMILY
    }
    assert shuffled_terms == {1, 1_200, 1_201}


def test_vocabulary_is_shuffled_as_packed_payloads(spark):
    terms = spark.range(5_000, numPartitions=2).selectExpr(
        "id", "concat('tea ', id) term"
    )
    counts = terms.selectExpr(
        "id product_id", "array(struct(term, 2L term_count)) counts"
    )
    vocabulary = terms.selectExpr("term", "id label", "1L df", "3D weight")
    with patch.object(
        chunk_lookup, "map_groups", wraps=chunk_lookup.map_groups
    ) as map_groups_spy:
        vectors = chunk_lookup.build_unit_vectors(
            materialize(counts, "counts"), vocabulary
        )
    assert vectors.where("terms = array(id) AND weights = array(1D)").count() == 5_000
    assert map_groups_spy.call_args_list[0].args[0].count() < 100


def test_small_payload_has_low_header_overhead():
    arrays = {name: np.arange(3) for name in "abcdefghijkl"}
    payload = packing.serialize_arrays(arrays)
    assert len(payload) < 1_000
    assert packing.deserialize_payloads(pa.array([payload])).to_pylist() == [
        dict.fromkeys(arrays, [0, 1, 2])
    ]


def test_term_counts_pack_into_under_one_byte_each():
    counts = np.random.default_rng(4).integers(1, 17, (2_000, 40)).astype(float)
    counts[:, 0], counts[0, 1:4] = 1, [0, 256, 1.5]
    packed = _packed(_rows(np.tile(np.arange(40), (2_000, 1)), counts / 1_024))
    _, index = parcels.unpack_bucket(packed, parcels.uniform_idf)
    assert (index.block.weights == counts.ravel() / 1_024).all()
    assert packed.nbytes < 0.75 * counts.size

"""Test shuffle size and memory usage of the by-term search. All vectors are synthetic."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa

from tillwise.functions import blocks, packing
from tillwise.operators.similarity import lists, parcels, sparse_block
from tillwise.operators.text.vectorizer import Vectorizer


def _idf(dfs):
    return np.log(2_001 / (dfs + 1)) + 1


def test_packing_preserves_scores_in_under_five_bytes_per_weight():
    has_term = np.random.default_rng(0).random((2_000, 3_000)) < 3 / np.arange(1, 3_001)
    has_term = has_term[:, np.argsort(has_term.sum(axis=0))]
    dfs = has_term.sum(axis=0)
    lengths = has_term.sum(axis=1)
    terms = np.nonzero(has_term)[1]
    vectors = has_term * _idf(dfs)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    entries = {"terms": terms, "dfs": dfs[terms], "weights": vectors[has_term]}
    rows = pa.record_batch(
        {
            "id": np.arange(2_000),
            "shard": np.zeros(2_000, dtype=np.int32),
            "bar": np.zeros(2_000),
        }
        | dict.fromkeys(("asks", "offered"), np.ones(2_000, dtype=bool))
        | {
            name: blocks.from_ragged(lengths, values)
            for name, values in entries.items()
        }
    )
    no_common_terms = parcels.CommonTerms(
        terms[:0], np.zeros((0, 2, parcels.NUM_BANDS), dtype=int), 1
    )
    packed = list(
        parcels.VectorPacker(2_000, _idf).pack(no_common_terms, 16, iter([rows]))
    )

    scores, num_weights = np.zeros((2_000, 2_000)), 0
    for batch in packed:
        _, index = parcels.unpack_bucket(pa.table(batch), _idf)
        ids = index.block.ids
        num_weights += len(index.block.weights)
        for matches in index.matches(np.full(len(ids), 0.2)):
            np.maximum.at(
                scores, (ids[matches.left], ids[matches.right]), matches.scores
            )
    exact_scores = vectors @ vectors.T
    assert np.abs(scores - exact_scores * (exact_scores >= 0.2)).max() < 1e-12
    assert sum(batch.nbytes for batch in packed) < 5 * num_weights


def test_terms_with_same_longest_word_share_a_family(spark):
    terms = "array('teapot', 'red teapot', 'teapot lid', 'red teapot lid', 'red')"
    counts = spark.sql(
        f"SELECT transform({terms}, term -> struct(term, 1L term_count)) counts"
    )
    keys = dict(Vectorizer.fit(counts, 1).terms.select("term", "term_key").collect())
    families = {term: key % parcels.NUM_FAMILIES for term, key in keys.items()}
    assert len(set(keys.values())) == 5
    assert [term for term in keys if families[term] != families["teapot"]] == ["red"]


def test_vector_is_shuffled_once_per_family_unless_bucket_overflows():
    def count_vectors_per_bucket(families):
        terms = families[:, None] + parcels.NUM_FAMILIES * np.arange(3_600).reshape(
            600, 6
        )
        entries = {
            "terms": terms,
            "dfs": np.full((600, 6), 2),
            "weights": np.full((600, 6), 0.4),
        }
        rows = pa.record_batch(
            {
                "id": np.arange(600),
                "shard": np.zeros(600, dtype=np.int32),
                "bar": np.zeros(600),
            }
            | dict.fromkeys(("asks", "offered"), np.ones(600, dtype=bool))
            | {name: blocks.from_matrix(values) for name, values in entries.items()}
        )
        no_common_terms = parcels.CommonTerms(
            families[:0], np.zeros((0, 2, parcels.NUM_BANDS), dtype=int), 1
        )
        packer = parcels.VectorPacker(600, parcels.uniform_idf)
        loads = pa.Table.from_batches(packer.loads(600, iter([rows])))
        loads = parcels.sum_loads_by_family(
            loads["term"].to_numpy(), loads["weights"].to_numpy()
        )
        packed = replace(packer, family_loads=loads).pack(
            no_common_terms, 12, iter([rows])
        )
        return [
            len(packing.flat(packing.deserialize_payloads(batch["parcel"]), "id"))
            for batch in packed
        ]

    assert count_vectors_per_bucket(np.arange(600)) == [50] * 12
    hot_family_counts = count_vectors_per_bucket(np.zeros(600, dtype=int))
    assert len(hot_family_counts) == 12 and max(hot_family_counts) < 1.3 * min(
        hot_family_counts
    )


def test_full_vectors_round_trip_through_packing():
    rng = np.random.default_rng(3)
    terms = rng.integers(-(1 << 63), 1 << 63, (700, 100))
    entries = {
        "terms": terms,
        "dfs": terms % 2_000,
        "weights": rng.random((700, 100)) / 10,
    }
    entries["weights"][:, 0] = 0
    metadata = {
        "id": np.arange(700),
        "copy_key": [{"high": n, "low": -n} for n in range(700)],
    }
    metadata |= {role: rng.random(700) < 0.5 for role in ("asks", "offered")}
    # The three payloads need one-, two- and four-byte term indices, respectively.
    rows = pa.record_batch(
        {"task": np.digitize(np.arange(700), [2, 20])}
        | metadata
        | {name: blocks.from_matrix(values) for name, values in entries.items()}
    )
    unpacked = parcels.unpack_full_vectors(
        pa.Table.from_batches(parcels.pack_full_vectors(_idf, iter([rows]))), _idf
    )
    assert unpacked.select(list(metadata)) == pa.table(metadata)
    assert all(
        (blocks.to_matrix(unpacked[name]) == entries[name]).all()
        for name in ("terms", "dfs")
    )
    assert (
        np.abs(blocks.to_matrix(unpacked["weights"]) - entries["weights"]).max() < 1e-15
    )


def test_duplicates_are_collapsed_without_extra_shuffle(spark, capsys):
    terms = "array(if(id < 900, 0, id div 7)) AS terms"
    vectors = spark.range(1_000).selectExpr(
        "id", terms, "id < 950 AS asks", "id != 920 AS offered"
    )
    duplicates = lists.Copies.collapse(vectors, ["terms"], keep=3)
    pruned_df = duplicates.thinned()
    pruned_df.explain()
    assert (
        "hashpartitioning" not in capsys.readouterr().out and pruned_df.count() == 103
    )
    actual = lists.limit_duplicates(pruned_df.toArrow(), 3)
    expected = duplicates.kept.toArrow().sort_by("id")
    assert actual.to_pylist() == expected.to_pylist()


def test_common_term_tiles_are_bounded_and_cover_each_candidate_pair_once():
    sides = np.arange(1_200) % 2
    bands = np.random.default_rng(1).integers(parcels.NUM_BANDS, size=1_200)
    loads = np.zeros((1, 2, parcels.NUM_BANDS), dtype=int)
    np.add.at(loads[0], (sides, bands), 1)
    postings = parcels.Postings(np.arange(1_200), sides, bands)
    common_terms = parcels.CommonTerms(np.array([7]), loads, 50)
    replicas, tiles = common_terms.tiles(postings, np.full(1_200, 7), np.arange(1_200))

    pair_counts = np.zeros((1_200, 1_200), dtype=int)
    for members in blocks.grouped(tiles, replicas).values():
        assert len(members) <= 140
        pair_counts[np.ix_(members, members)] += 1
    is_cross_side = np.not_equal.outer(sides, sides)
    assert (
        pair_counts[is_cross_side & (np.add.outer(bands, bands) < parcels.NUM_BANDS)]
        == 1
    ).all()
    assert pair_counts[is_cross_side].mean() < 0.7


def test_long_near_duplicates_are_scored_in_bounded_memory():
    vectors = 1 + np.random.default_rng(2).random((400, 200)) / 100
    vectors[:, 0] = 3
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    entries = {"terms": np.tile(np.arange(200), (400, 1)), "weights": vectors}
    rows = pa.table(
        {"id": np.arange(400)}
        | dict.fromkeys(("asks", "offered"), np.ones(400, dtype=bool))
        | {name: blocks.from_matrix(values) for name, values in entries.items()}
    )
    tracemalloc.start()
    matches = sparse_block.CandidateIndex.under_terms(rows).best(np.full(400, 0.99), 3)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    expected = np.argsort(-(vectors @ vectors.T).round(9), axis=1, kind="stable")[:, :3]
    assert matches.right.tolist() == expected.ravel().tolist()
    assert peak_bytes < 100 << 20

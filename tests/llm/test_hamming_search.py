import random

import pytest

from tests.support import assert_same_rows, collect_rows, read_table_rows
from tillwise.execution import create_local_df
from tillwise.llm import queries
from tillwise.llm.hamming_search import find_nearest_codes, sign_codes

CODE_SCHEMA = "vec_id bigint, code array<bigint>"


def brute_force_nearest(
    asked: dict[int, int], codes: dict[int, int], k: int
) -> list[tuple]:
    rows = []
    for query_id, query_code in asked.items():
        neighbours = sorted(
            ((query_code ^ codes[vec_id]).bit_count(), vec_id)
            for vec_id in codes
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(neighbours[:k], 1)
        ]
    return rows


def make_codes_df(spark, codes: dict[int, int], bits: int):
    def to_int64_words(code: int) -> list[int]:
        return [
            ((code >> shift) + 2**63) % 2**64 - 2**63 for shift in range(0, bits, 64)
        ]

    return create_local_df(
        spark,
        [(vec_id, to_int64_words(code)) for vec_id, code in codes.items()],
        CODE_SCHEMA,
    )


def test_query_matches_brute_force(spark, corpus_dir):
    codes = {
        row["vec_id"]: sum(
            1 << bit for bit, value in enumerate(row["embedding"]) if value > 0
        )
        for row in read_table_rows(corpus_dir, "embeddings")
    }
    expected = brute_force_nearest(
        {vec_id: codes[vec_id] for vec_id in codes if vec_id % 50 == 0}, codes, 10
    )
    assert_same_rows(queries.nearest_binary_codes(spark, corpus_dir), expected)


def test_clustered_multiword_codes_with_skew_and_small_tiles(spark, large_plans):
    rng, bits = random.Random(0), 100
    centroids = [rng.getrandbits(bits) for _ in range(5)]
    codes = {}
    for vec_id in range(600):
        flipped_bits = rng.sample(range(bits), rng.randint(0, 12))
        codes[vec_id] = (
            rng.choice(centroids) ^ sum(1 << bit for bit in flipped_bits)
            if vec_id % 3
            else centroids[0]
        )
    query_codes = {vec_id: codes[vec_id] for vec_id in range(0, 600, 10)} | {
        -1: rng.getrandbits(bits)
    }
    input_dfs = make_codes_df(spark, query_codes, bits), make_codes_df(
        spark, codes, bits
    )
    result_df = find_nearest_codes(*input_dfs, bits, k=7, tile_rows=50)
    assert_same_rows(result_df, brute_force_nearest(query_codes, codes, 7))


def test_handles_dirty_rows_and_maximum_distance(spark):
    rows = [
        (1, [0]),
        (1, [0]),
        (1, [3]),
        (2, [15]),
        (None, [0]),
        (3, None),
        (4, [None]),
    ]
    rows += [(5, []), (6, [0, 0]), (7, [16])]
    codes_df = create_local_df(spark, rows, CODE_SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS distance"
    )
    assert_same_rows(
        find_nearest_codes(codes_df, codes_df, bits=4), [(1, 1, 2, 4), (2, 1, 1, 4)]
    )


def test_handles_empty_input_and_rejects_invalid_k(spark):
    single_df = make_codes_df(spark, {1: 5}, 64)
    empty_df = make_codes_df(spark, {}, 64)
    assert (
        find_nearest_codes(single_df, empty_df, 64).isEmpty()
        and find_nearest_codes(empty_df, single_df, 64).isEmpty()
    )
    with pytest.raises(ValueError):
        find_nearest_codes(single_df, single_df, 64, k=0)


def test_sign_codes_returns_null_for_invalid_vectors(spark):
    vectors = [[1.0, 0.0, 2.0], [1.0, None, 1.0], [1.0, float("nan"), 1.0], [1.0], None]
    df = create_local_df(spark, [[vector] for vector in vectors], "vector array<float>")
    assert collect_rows(df.select(sign_codes("vector", 3))) == [([5],), *[(None,)] * 4]

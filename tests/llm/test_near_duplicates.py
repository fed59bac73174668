import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    generate_text,
    make_dirty_documents_df,
)
from tests.support import assert_same_rows
from tillwise.execution import create_local_df
from tillwise.llm import queries
from tillwise.llm.minhash import MinHash, build_spanning_forest
from tillwise.llm.near_duplicates import drop_near_duplicates, duplicate_groups


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_query_matches_all_pairs_comparison(spark, corpus_dir, texts):
    expected = plain.duplicate_groups(texts, size=3, percent=85)
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert_same_rows(queries.near_duplicate_groups(spark, corpus_dir), expected)


def test_groups_exceeding_task_size_stay_connected(spark, large_plans):
    rng = random.Random(0)
    template = generate_text(1, 120)
    chain = [template]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts = [
        *chain,
        *[template] * 100,
        *(apply_random_edits(template, rng.randint(1, 7), rng) for _ in range(150)),
        *(f"{generate_text(2, 80)} {generate_text(100 + n, 15)}" for n in range(60)),
        *(generate_text(200 + n // 2, 40) + " tail" * (n % 2) for n in range(20)),
    ]
    rng.shuffle(texts)
    groups_df = duplicate_groups(
        make_documents_df(spark, texts), MinHash(3, 0.85), task_nodes=16
    )
    assert_same_rows(
        groups_df, plain.duplicate_groups(dict(enumerate(texts)), size=3, percent=85)
    )


def test_similarity_threshold_is_inclusive():
    words = generate_text(1, 21).split()
    texts = pa.chunked_array([[" ".join(words[:size]) for size in (17, 20, 21)]])
    verify_pairs = MinHash(1, 0.85).confirming(texts, np.zeros(3, dtype=int))
    assert verify_pairs(np.array([0, 0]), np.array([1, 2])).tolist() == [True, False]


def test_sketch_is_independent_of_batch_position():
    texts = pa.array([generate_text(seed, 20).upper() for seed in range(9)])
    assert (
        MinHash().sketch(texts[4:]).to_pylist()
        == MinHash().sketch(texts).to_pylist()[4:]
    )


def test_signature_collisions_have_binomial_mean_and_variance():
    minhash = MinHash(1, 0.8)
    texts = [
        f"{generate_text(n // 2, 80)} {generate_text(10_000 + n, 10)}"
        for n in range(4_000)
    ]
    signatures = minhash.signatures(list(minhash.shingle_sets([pa.array(texts)])))
    matches = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(64 * 0.8, abs=0.3)
    assert matches.var() == pytest.approx(64 * 0.8 * 0.2, rel=0.15)
    assert matches.min() >= minhash.min_matches


def test_spanning_forest_avoids_all_pairs_comparison_of_duplicates():
    comparison_counts = []

    def always_match(left, right):
        comparison_counts.append(len(left))
        return np.ones(len(left), dtype=bool)

    left, right = build_spanning_forest(
        np.repeat([0, 1, 2], [500, 1, 300]), always_match
    )
    assert sum(comparison_counts) == len(left) == len(set(right)) == 499 + 299


def test_rejects_invalid_minhash_parameters():
    for params in ((0, 0.8), (5, 0), (5, 0.05), (5, 0.8, 1_000)):
        with pytest.raises(ValueError):
            MinHash(*params)


def test_handles_null_duplicate_and_conflicting_ids(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    rows = [
        (7, text),
        (7, text),
        (None, text),
        (7, other_text),
        (3, f"{other_text} more"),
        (None, None),
    ]
    assert_same_rows(
        duplicate_groups(create_local_df(spark, rows, DOCUMENT_SCHEMA)),
        [
            *[(7, 46, 7, True)] * 2,
            (None, 46, 7, False),
            (7, 46, 3, False),
            (3, 47, 3, True),
            (None, 0, None, True),
        ],
    )


def test_deduplication_preserves_all_columns_of_dirty_input(spark):
    docs = make_dirty_documents_df(
        spark, generate_text(1, 50), "kept", "row_hash", "row", "node"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df, docs.where("doc_id = 7 OR text IS NULL").distinct()
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()

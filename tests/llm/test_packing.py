from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, make_dirty_documents_df
from tests.llm.plain import assert_valid_packing
from tests.support import assert_same_rows
from tillwise.llm import packing, queries
from tillwise.sources.tables import read_table


@pytest.fixture(scope="module")
def pieces(spark, corpus_dir) -> list[dict]:
    return queries.packed_pieces(spark, corpus_dir).toArrow().to_pylist()


@pytest.fixture(scope="module")
def windows(pieces, texts) -> list[list[dict]]:
    return list(assert_valid_packing(pieces, texts).values())


def get_underfilled_window_sizes(windows) -> list[int]:
    sizes = [
        (window[0]["context"], sum(piece["length"] for piece in window))
        for window in windows
    ]
    return [context for context, num_tokens in sizes if num_tokens < context]


def test_uses_all_context_lengths_and_pads_at_most_one_window(windows):
    assert {window[0]["context"] for window in windows} == set(packing.CONTEXT_LENGTHS)
    assert get_underfilled_window_sizes(windows) in ([], [512])


def test_long_windows_contain_a_long_span_and_are_filled_with_short_spans(windows):
    long_windows = [
        [piece["length"] for piece in window]
        for window in windows
        if window[0]["context"] == 4096
    ]
    assert all(max(lengths) > 2048 for lengths in long_windows)
    assert any(min(lengths) <= 512 for lengths in long_windows)


def test_most_documents_that_fit_a_window_are_not_split(pieces):
    piece_counts = Counter(
        piece["doc_id"] for piece in pieces if piece["doc_tokens"] <= 4096
    )
    assert sum(count == 1 for count in piece_counts.values()) > 0.85 * len(piece_counts)


def test_steps_have_one_context_length_equal_token_counts_and_similar_costs(windows):
    costs_by_step = defaultdict(list)
    for window in windows:
        costs_by_step[window[0]["context"], window[0]["step_id"]].append(
            sum(p["length"] ** 2 for p in window)
        )
    assert len({step_id for _, step_id in costs_by_step}) == len(costs_by_step)
    for context in packing.CONTEXT_LENGTHS:
        costs = [
            costs_by_step[key] for key in sorted(costs_by_step) if key[0] == context
        ]
        assert {len(step) * context for step in costs[:-1]} <= {packing.TOKENS_PER_STEP}
        assert all(max(step) <= min(next_step) for step, next_step in pairwise(costs))


def test_multiple_shards_and_pools_are_independent_of_row_order(
    spark, corpus_dir, texts, monkeypatch
):
    monkeypatch.setattr(packing, "MAX_SHARD_DOCUMENTS", 300)
    monkeypatch.setattr(packing, "POOL_TOKENS", 50_000)
    docs = read_table(spark, corpus_dir, "documents")
    pieces_df = queries.pack_for_training(docs)
    windows = assert_valid_packing(pieces_df.toArrow().to_pylist(), texts)
    assert get_underfilled_window_sizes(windows.values()) == [512] * 4
    assert_same_rows(queries.pack_for_training(docs.repartition(5)), pieces_df)


def test_assembles_dirty_rows_into_padded_window(spark):
    docs = make_dirty_documents_df(spark, "hello", "start", "length", "shard", "draw")
    pieces_df = queries.pack_for_training(docs)
    assert_same_rows(
        pieces_df.select("doc_id", "length"), [(7, 2), (7, 2), (None, 2), (None, 1)]
    )
    [window] = packing.assemble_windows(pieces_df, pad_id=9).collect()
    token_ids = np.frombuffer(window.token_ids, "<u4")
    assert sorted(window.lengths) == [1, 2, 2, 2]
    assert token_ids[np.cumsum(window.lengths) - 1].tolist() == [2] * 4
    assert token_ids[7:].tolist() == [9] * 505


def test_handles_empty_input_and_rejects_invalid_sizes(spark):
    assert queries.pack_for_training(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="contexts"):
        packing.pack_documents(
            make_documents_df(spark, []), None, 2, contexts=[512], step_tokens=100
        )

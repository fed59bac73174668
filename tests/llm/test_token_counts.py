import json
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    generate_edge_case_texts,
    make_documents_df,
    make_dirty_documents_df,
)
from tests.support import assert_same_rows
from tillwise.llm import queries, words
from tillwise.llm.token_counts import TokenCounter, count_merges, with_token_counts
from tillwise.llm.vocabularies import SavedTokenizer, vocabulary_path

BYTE_BPE_FILE = "byte_bpe_50k.json"


def reference_token_ids(path: str, texts) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def assert_matches_tokenizers(path: str, texts: list[str]) -> None:
    expected = reference_token_ids(path, texts)
    blocks = list(words.iter_text_blocks([pa.array(texts)]))
    counter = TokenCounter(path)
    tokenizer = SavedTokenizer(path)
    assert [n for block in blocks for n in counter.count(block)] == list(
        map(len, expected)
    )
    assert [
        ids for block in blocks for ids in tokenizer.encode(block).to_pylist()
    ] == expected


def test_query_counts_match_tokenizers_library(spark, corpus_dir, texts):
    counts = map(
        len, reference_token_ids(vocabulary_path(BYTE_BPE_FILE), texts.values())
    )
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 512)
        for doc_id, n in zip(texts, counts)
    ]
    assert_same_rows(queries.token_counts(spark, corpus_dir), expected)


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_edge_cases_match_tokenizers_with_small_blocks_and_cache(name, monkeypatch):
    monkeypatch.setattr(words, "BLOCK_BYTES", 3_000)
    monkeypatch.setattr(words, "MAX_CACHED_BYTES", 20_000)
    assert_matches_tokenizers(vocabulary_path(name), generate_edge_case_texts(5_000))


def test_supports_prefix_space_and_rejects_bpe_dropout(tmp_path):
    config = json.loads(Path(vocabulary_path(BYTE_BPE_FILE)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    assert_matches_tokenizers(
        str(tmp_path / "prefixed.json"), generate_edge_case_texts(500)
    )

    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        TokenCounter(str(tmp_path / "random.json"))


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges([], {}) == 0


def test_handles_dirty_and_empty_input(spark):
    docs_df = make_dirty_documents_df(spark, "Hello world", "n_tokens", "N_BYTES")
    counts_df = with_token_counts(docs_df, vocabulary_path(BYTE_BPE_FILE))
    assert len(counts_df.columns) == len(docs_df.columns)
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "fields"),
        [
            (7, 11, 2, "own"),
            (7, 11, 2, "own"),
            (None, 11, 2, "own"),
            (None, 0, 0, None),
        ],
    )
    assert with_token_counts(
        make_documents_df(spark, []), vocabulary_path(BYTE_BPE_FILE)
    ).isEmpty()

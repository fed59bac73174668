"""Tests for tokenizer training, encoding and persistence."""

import random

import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from tests.plain import text as plain
from tests.support import assert_same_rows
from tillwise.execution import TooManyRowsError, create_local_df
from tillwise.operators.text.merges import TrainingSettings
from tillwise.operators.text.tokenizers import Bpe, WordPiece
from tillwise.sources.versions import CorruptVersionError, VersionNotFoundError

pieces = st.text("abc", min_size=1, max_size=3)


def _make_corpus_df(spark, *lines):
    return create_local_df(spark, zip(lines), "line string")


def test_wordpiece_uses_longest_match_or_unknown_token(spark):
    vocab = "[UNK] Red red ##d ##dish shoe - 운동 ##화".split()
    expected = {
        "reddish": ["red", "##dish"],
        "Red-shoe": ["Red", "-", "shoe"],
        "운동화": ["운동", "##화"],
        "redx red": ["[UNK]", "red"],
        "": [],
        None: [],
    }
    tokenizer = WordPiece({token: token_id for token_id, token in enumerate(vocab)})
    rows = [
        (line, tokens, list(map(vocab.index, tokens)))
        for line, tokens in expected.items()
    ]
    assert_same_rows(tokenizer.encode(_make_corpus_df(spark, *expected), "line"), rows)


def test_bpe_stops_when_no_pair_occurs_twice(spark):
    tokenizer = Bpe.train(_make_corpus_df(spark, "ab ab ab abc abc bc"))
    assert list(tokenizer.ranks) == [("a", "b"), ("▁", "ab"), ("▁ab", "c")]
    encoded = tokenizer.encode(_make_corpus_df(spark, "abc bc abz"), "line").first()
    assert encoded["tokens"] == "▁abc ▁ b c ▁ab <unk>".split()


@given(st.text("abcd", min_size=1, max_size=12), st.sets(pieces), st.sets(pieces))
def test_wordpiece_matches_tokenizers_library(word, prefixes, continuations):
    tokens = ["[UNK]", *prefixes, *(f"##{piece}" for piece in continuations)]
    ids = {token: token_id for token_id, token in enumerate(tokens)}
    expected = tokenizers.models.WordPiece(ids, unk_token="[UNK]").tokenize(word)
    assert WordPiece(ids).pieces(word) == [token.value for token in expected]


@given(
    st.text("abcd", max_size=20),
    st.lists(st.tuples(pieces, pieces), unique=True, max_size=60),
)
def test_bpe_merges_by_rank_then_position(word, pairs):
    ids = dict.fromkeys("▁abc", 0)
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    assert Bpe(ids, ranks).pieces(f"▁{word}") == plain.bpe_tokens(
        f"▁{word}", ids, ranks
    )


@pytest.mark.parametrize(
    "kind, cut", [(WordPiece, plain.wordpiece_words), (Bpe, plain.bpe_words)]
)
def test_multi_pass_training_matches_sequential_merges(spark, kind, cut):
    rng = random.Random(4)
    letters = "aaaabbbccdefghz"
    lines = ["".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(500)]
    lines += ["a" * 9] * 30
    settings = TrainingSettings(vocab_size=90, alphabet_size=8)
    expected = plain.train(
        [w for line in lines for w in cut(line)],
        kind.specials,
        kind.continuation,
        90,
        8,
    )
    assert list(
        kind.train(_make_corpus_df(spark, *lines), settings, max_symbols=600).ids
    ) == list(expected)


def test_reuses_saved_tokenizer_and_rejects_corrupt_version(spark, tmp_path):
    with pytest.raises(VersionNotFoundError):
        WordPiece.load(spark, str(tmp_path))
    trained = WordPiece.load_or_train(
        _make_corpus_df(spark, "mug mug rug"), str(tmp_path)
    )
    assert (
        WordPiece.load_or_train(_make_corpus_df(spark, "other words"), str(tmp_path))
        == trained
    )

    # Simulate a corrupt vocabulary file.
    next(tmp_path.glob("wordpiece/vocab/*/*.parquet")).write_bytes(b"damaged")
    with pytest.raises(CorruptVersionError):
        WordPiece.load_or_train(_make_corpus_df(spark, "mug mug rug"), str(tmp_path))


def test_oversized_vocabulary_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr("tillwise.operators.text.tokenizers.MAX_TOKENS", 5)
    with pytest.raises(TooManyRowsError):
        WordPiece.from_tables(
            spark.range(6).selectExpr("id AS token_id", "string(id) AS token")
        )

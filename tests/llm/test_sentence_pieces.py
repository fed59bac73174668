import random
from struct import pack

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    generate_edge_case_texts,
    make_documents_df,
    make_dirty_documents_df,
)
from tests.support import assert_same_rows, collect_rows
from tillwise.execution import create_local_df
from tillwise.llm import queries
from tillwise.llm.sentence_pieces import PieceModel, UnigramLattice, decode, encode
from tillwise.llm.vocabularies import vocabulary_path
from tillwise.llm.words import iter_text_blocks


@pytest.fixture(scope="module")
def model_path() -> str:
    return vocabulary_path("piece_bpe_32k.model")


def assert_matches_sentencepiece(path: str, texts: list[str]) -> None:
    reference = SentencePieceProcessor(model_file=path)
    model = PieceModel(path)
    [block] = iter_text_blocks([pa.array(texts)])
    ids = model.encode(block)
    assert ids.to_pylist() == reference.encode(texts)
    assert model.decode(ids).to_pylist() == [
        reference.decode(row) for row in ids.to_pylist()
    ]


def test_query_matches_sentencepiece_and_round_trips(
    spark, corpus_dir, texts, model_path
):
    id_lists = SentencePieceProcessor(model_file=model_path).encode(
        list(texts.values())
    )
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in zip(texts, id_lists)]
    assert sorted(
        collect_rows(queries.sentence_piece_ids(spark, corpus_dir))
    ) == sorted(expected)


def test_bpe_model_matches_sentencepiece_on_edge_cases(model_path):
    assert_matches_sentencepiece(
        model_path, [*generate_edge_case_texts(5_000), *(" " * n for n in range(40))]
    )


def test_unigram_model_handles_ties_and_unknown_characters(tmp_path):
    def encode_field(field_number: int, content: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(content)]) + content

    def encode_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + pack("<f", score)
            + bytes([24, piece_type]),
        )

    scores = {
        "▁": -2,
        "a": -2,
        "b": -3,
        "c": -4,
        "ab": -4,
        "bc": -5,
        "▁a": -3,
        "aa": -4,
        "cd": -6,
    }
    pieces = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        *map(encode_piece, scores, scores.values()),
    ]
    (tmp_path / "unigram.model").write_bytes(b"".join(pieces))
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aabbcd é", k=rng.randint(0, 12))) for _ in range(2_000)
    ]
    assert_matches_sentencepiece(str(tmp_path / "unigram.model"), texts)

    (tmp_path / "custom.model").write_bytes(
        b"".join([*pieces, encode_piece("<mask>", 0, 4)])
    )
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(str(tmp_path / "custom.model"))


def test_each_trie_node_is_scored_once():
    class CountingLattice(UnigramLattice):
        steps = 0

        def _advance(self, pieces, branch):
            self.steps += 1
            return super()._advance(pieces, branch)

    lattice = CountingLattice({"car": -1.0, "t": -1.0})
    words = ["cart", "dog", "car", "carts", "cat"]
    assert dict(lattice.segment(words))["carts"] == ["car", "t", "s"]
    assert lattice.steps == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


def test_decode_handles_null_special_and_invalid_ids(spark, model_path):
    id_lists = [
        None,
        [],
        [1, 22557, 2],
        [22557, None],
        [22557, 99_999],
        [22557, 3 + 0xFF],
    ]
    df = create_local_df(
        spark, enumerate(id_lists), "doc_id bigint, token_ids array<bigint>"
    )
    expected = ["", "", "Hello", "Hello ⁇ ", "Hello ⁇ ", "Hello�"]
    assert_same_rows(
        decode(df, model_path).drop("token_ids"), list(enumerate(expected))
    )


def test_handles_dirty_and_empty_input(spark, model_path):
    docs_df = make_dirty_documents_df(spark, "Hello", "token_ids")
    encoded_df = encode(docs_df, model_path)
    assert encoded_df.columns == docs_df.columns
    assert_same_rows(
        decode(encoded_df, model_path).select("doc_id", "token_ids", "text"),
        [*((doc_id, [22557], "Hello") for doc_id in (7, 7, None)), (None, [], "")],
    )
    assert decode(
        encode(make_documents_df(spark, []), model_path), model_path
    ).isEmpty()

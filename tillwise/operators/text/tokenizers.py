"""WordPiece and BPE tokenizers that train on DataFrames, persist as tables and encode columns."""

import json
import unicodedata
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import asdict
from functools import lru_cache
from typing import ClassVar, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
)

from tillwise.execution import collect_bounded, create_local_df, spread
from tillwise.frames import with_column_evaluated_once
from tillwise.functions.text import tokenizer_words
from tillwise.operators.text.merges import (
    MAX_FRAGMENT_SYMBOLS,
    Pair,
    TrainingSettings,
    apply_merges,
    learn_vocabulary,
)
from tillwise.sources import files
from tillwise.sources.versions import (
    CorruptVersionError,
    VersionNotFoundError,
    VersionedFolder,
)
from tillwise.tasks import make_arrow_udf

# The tokenizer is serialized to every task, so its size is checked on load.
MAX_TOKENS = 2_000_000

_ENCODING_TYPE = pa.struct(
    [("tokens", pa.list_(pa.string())), ("token_ids", pa.list_(pa.int64()))]
)


class Tokenizer(ABC):
    """Base tokenizer with a token-to-id vocabulary and optional merge ranks."""

    name: ClassVar[str]
    unknown: ClassVar[str]
    specials: ClassVar[tuple[str, ...]]
    continuation: ClassVar[str]

    def __init__(
        self,
        ids: dict[str, int],
        ranks: dict[Pair, int] | None = None,
        settings: TrainingSettings | None = None,
    ):
        self.ids = ids
        self.ranks = ranks or {}
        self.settings = settings

    def __eq__(self, other: object) -> bool:
        return type(self) is type(other) and vars(self) == vars(other)

    @classmethod
    def from_tables(cls, vocab: DataFrame, merges: DataFrame | None = None) -> Self:
        """Build a tokenizer from ``(token_id, token)`` and ``(merge_rank, lhs, rhs)`` tables.

        Duplicate tokens and pairs keep their lowest id or rank.
        """
        rows = collect_bounded(vocab.select("token_id", "token"), MAX_TOKENS, "tokens")
        rows = rows.sort_by([("token_id", "descending")]).to_pydict()
        ids = dict(zip(rows["token"], rows["token_id"]))
        if merges is None:
            return cls(ids)
        rows = collect_bounded(
            merges.select("merge_rank", "lhs", "rhs"), MAX_TOKENS, "merges"
        )
        rows = rows.sort_by([("merge_rank", "descending")]).to_pydict()
        return cls(ids, dict(zip(zip(rows["lhs"], rows["rhs"]), rows["merge_rank"])))

    @classmethod
    def train(
        cls,
        corpus: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
        max_symbols: int = MAX_FRAGMENT_SYMBOLS,
    ) -> Self:
        """Learn a vocabulary from the ``line`` column, preserving case and accents."""
        words = spread(corpus).select(explode(cls.words(col("line"))).alias("word"))
        tokens, merges = learn_vocabulary(
            words, cls.specials, cls.continuation, settings, max_symbols
        )
        return cls(_build_index(tokens), _build_index(merges), settings)

    def vocab_table(self, spark: SparkSession) -> DataFrame:
        rows = [(token_id, token) for token, token_id in self.ids.items()]
        return create_local_df(spark, rows, "token_id bigint, token string")

    def merge_table(self, spark: SparkSession) -> DataFrame:
        rows = [(rank, *pair) for pair, rank in self.ranks.items()]
        return create_local_df(spark, rows, "merge_rank bigint, lhs string, rhs string")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save to ``<model_dir>/<name>``, replacing any existing tokenizer of this type."""
        tables = {"vocab": self.vocab_table(spark), "merges": self.merge_table(spark)}
        VersionedFolder(spark, files.join(model_dir, self.name)).commit(
            {name: table.coalesce(1) for name, table in tables.items()},
            {
                "sizes": [len(self.ids), len(self.ranks)],
                "training": self.settings and asdict(self.settings),
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a saved tokenizer.

        Raises ``VersionNotFoundError`` if none exists, and ``CorruptVersionError`` if it is
        unreadable or incomplete.
        """
        store = VersionedFolder(spark, files.join(model_dir, cls.name))
        metadata = store.settings()
        try:
            tokenizer = cls.from_tables(store.table("vocab"), store.table("merges"))
        except Exception as error:
            raise CorruptVersionError(
                f"cannot read the tokenizer in {store.path}"
            ) from error
        if [len(tokenizer.ids), len(tokenizer.ranks)] != metadata["sizes"]:
            raise CorruptVersionError(f"the tokenizer in {store.path} is incomplete")
        tokenizer.settings = metadata["training"] and TrainingSettings(
            **metadata["training"]
        )
        return tokenizer

    @classmethod
    def load_or_train(
        cls,
        corpus: DataFrame,
        model_dir: str,
        settings: TrainingSettings = TrainingSettings(),
    ) -> Self:
        """Load the saved tokenizer, or train one on ``corpus`` and save it if none exists."""
        try:
            return cls.load(corpus.sparkSession, model_dir)
        except VersionNotFoundError:
            tokenizer = cls.train(corpus, settings)
        tokenizer.save(corpus.sparkSession, model_dir)
        return tokenizer

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``tokens`` and ``token_ids`` for a text column. Null text yields empty arrays."""

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenize = lru_cache(maxsize=1 << 17)(self.pieces)
            for batch in batches:
                docs = [
                    [t for word in words for t in tokenize(word)]
                    for words in batch.to_pylist()
                ]
                rows = [
                    (tokens, [self.ids.get(token) for token in tokens])
                    for tokens in docs
                ]
                yield pa.array(rows, _ENCODING_TYPE)

        encode_udf = make_arrow_udf(
            encode_batches, "tokens array<string>, token_ids array<bigint>"
        )
        encoded = with_column_evaluated_once(
            df, "_encoding", encode_udf(self.words(col(column)))
        )
        return encoded.select(*df.columns, "_encoding.*")

    @staticmethod
    @abstractmethod
    def words(text: Column) -> Column:
        """Pre-tokenize text into words, which are then tokenized independently."""

    @abstractmethod
    def pieces(self, word: str) -> list[str]:
        """Split one word into tokens."""


class WordPiece(Tokenizer):
    """Tokenizes each word left to right using greedy longest-match-first."""

    name = "wordpiece"
    unknown = "[UNK]"
    specials = ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]")
    continuation = "##"
    longest_word = 100

    words = staticmethod(tokenizer_words)

    def pieces(self, word: str) -> list[str]:
        if len(word) > self.longest_word:
            return [self.unknown]
        tokens, prefix = [], ""
        while word:
            size = next(
                (n for n in range(len(word), 0, -1) if prefix + word[:n] in self.ids), 0
            )
            if not size:
                return [self.unknown]
            tokens.append(prefix + word[:size])
            word, prefix = word[size:], self.continuation
        return tokens


class Bpe(Tokenizer):
    """Normalises to NFKC, adds a word-start marker and applies merges in rank order."""

    name = "bpe"
    unknown = "<unk>"
    specials = ("<unk>",)
    continuation = ""

    @staticmethod
    def words(text: Column) -> Column:
        def split_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array(
                    map(_split_marked_words, batch.to_pylist()), pa.list_(pa.string())
                )

        return make_arrow_udf(split_words, "array<string>")(text)

    def pieces(self, word: str) -> list[str]:
        chars = [char if char in self.ids else None for char in word]
        return [symbol or self.unknown for symbol in apply_merges(chars, self.ranks)]


TOKENIZERS: dict[str, type[Tokenizer]] = {cls.name: cls for cls in (WordPiece, Bpe)}


def get_tokenizer_class(name: str) -> type[Tokenizer]:
    if name not in TOKENIZERS:
        raise ValueError(
            f"unknown tokenizer {name!r}; choose from {', '.join(TOKENIZERS)}"
        )
    return TOKENIZERS[name]


def read_tokenizer_json(spark: SparkSession, path: str) -> Tokenizer:
    """Load the vocabulary and merges from a Hugging Face ``tokenizer.json`` file."""
    model = json.loads(files.read_bytes(spark, path))["model"]
    merges = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in model.get("merges", ())
    )
    return get_tokenizer_class(model["type"].lower())(
        model["vocab"], _build_index(map(tuple, merges))
    )


def coverage_by_category(products: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count total and unknown title tokens for each top-level category."""
    titles = spread(
        products.select(coalesce("category1", lit("")).alias("category1"), "title")
    )
    num_tokens = F.size("tokens")
    num_unknown = num_tokens - F.size(array_remove("tokens", tokenizer.unknown))
    return (
        tokenizer.encode(titles, "title")
        .groupBy(lit(tokenizer.name).alias("tokenizer"), "category1")
        .agg(
            count("*").alias("products"),
            F.sum(num_tokens).alias("tokens"),
            F.sum(num_unknown).alias("unknown_tokens"),
            count_if(num_unknown > 0).alias("products_with_unknown"),
        )
        .withColumn("tokens_per_product", col("tokens") / col("products"))
    )


def _build_index(items: Iterable) -> dict:
    return {item: index for index, item in enumerate(items)}


def _split_marked_words(text: str | None, mark: str = "▁") -> list[str]:
    if not text:
        return []
    marked = unicodedata.normalize("NFKC", text).replace(" ", mark)
    return [mark + word for word in marked.removeprefix(mark).split(mark)]

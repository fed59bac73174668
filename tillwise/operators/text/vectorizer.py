"""Convert product documents to sparse vectors of word 1- to 3-grams."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    raise_error,
    shiftleft,
    sort_array,
    spark_partition_id,
    when,
)

from tillwise.execution import is_file_scan, spread, get_input_bytes
from tillwise.frames import with_column_evaluated_once
from tillwise.functions.text import longest_word, term_words, word_ngrams
from tillwise.joins import lookup_join
from tillwise.operators.similarity.parcels import NUM_FAMILIES, FAMILY_BITS
from tillwise.operators.text.chunk_lookup import build_unit_vectors
from tillwise.operators.text.tokenizers import Tokenizer
from tillwise.sources import files
from tillwise.sources.catalog_files import REQUIRED_COLUMNS
from tillwise.sources.versions import VersionedFolder
from tillwise.workspace import materialize

WEIGHTINGS = ("tf-idf", "count")
# Materialized term counts above this size span several chunks and use a chunked join.
MAX_ROW_JOIN_BYTES = 8 << 20


def validate_weighting(name: str) -> str:
    if name not in WEIGHTINGS:
        raise ValueError(
            f"unknown vectorizer {name!r}; choose from {', '.join(WEIGHTINGS)}"
        )
    return name


def with_title_tokens(products: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize the title, adding ``tokens``, ``token_ids`` and space-joined ``title_tokens``."""
    encoded = tokenizer.encode(products, "title")
    return encoded.withColumn("title_tokens", array_join("tokens", " "))


def with_document(products: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``document``: the tokenized title followed by both untokenized categories."""
    parts = [
        coalesce(name, lit("")) for name in ("title_tokens", "category1", "category2")
    ]
    tokenized = with_title_tokens(products, tokenizer)
    return tokenized.select(*products.columns, concat_ws(" ", *parts).alias("document"))


def with_ngrams(products: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``ngrams``: all terms in the product's document, including duplicates."""
    documents = with_document(spread(products), tokenizer)
    words = with_column_evaluated_once(documents, "words", term_words(col("document")))
    return words.select(*products.columns, word_ngrams(col("words")).alias("ngrams"))


def count_terms(products: DataFrame, tokenizer: Tokenizer, *keep: str) -> DataFrame:
    """Return one row per product with a ``counts`` array of ``(term, term_count)`` structs.

    Terms are counted by run-length encoding each row's sorted n-grams, which avoids a shuffle.
    """
    rows = with_ngrams(products.select(*REQUIRED_COLUMNS, *keep), tokenizer)
    rows = with_column_evaluated_once(rows, "sorted", sort_array("ngrams"))
    run_ends = "array_compact(transform(sorted, (term, i) -> if(term <=> get(sorted, i + 1), NULL, i)))"
    entry = "struct(sorted[e] AS term, bigint(e - coalesce(get(ends, i - 1), -1)) AS term_count)"
    rows = with_column_evaluated_once(rows, "ends", expr(run_ends))
    return rows.selectExpr(
        "product_id", *keep, f"transform(ends, (e, i) -> {entry}) AS counts"
    )


def document_frequencies(counts: DataFrame) -> DataFrame:
    terms = counts.select(explode("counts.term").alias("term"))
    return terms.groupBy("term").agg(count("*").alias("df"))


def smooth_idf(num_docs: int) -> Column:
    """Return ln((1 + N) / (1 + df)) + 1. A term in every document gets 1, not 0 as in MLlib."""
    return (log((1.0 + num_docs) / (col("df") + 1)) + 1).alias("idf")


def _term_key() -> Column:
    """Build a unique key whose low bits hold the term's family, a hash of its longest word."""
    family = pmod(F.hash(longest_word(col("term"))), lit(NUM_FAMILIES))
    key = shiftleft(monotonically_increasing_id(), FAMILY_BITS) + family
    # The shift drops the high bits of the partition id, which limits the partition count.
    max_partitions = 1 << (31 - FAMILY_BITS)
    error = raise_error(
        f"a vocabulary takes at most {max_partitions:,} shuffle partitions"
    )
    return (
        when(spark_partition_id() < max_partitions, key)
        .otherwise(error)
        .alias("term_key")
    )


def _has_unique_ids(counts: DataFrame) -> bool:
    return counts.selectExpr("count(DISTINCT product_id) = count(*)").first()[0]


@dataclass(frozen=True)
class Vectorizer:
    """A fitted vocabulary, kept as a DataFrame because it grows with the catalogue.

    ``terms`` has one row per ``term`` with its ``df``, ``idf`` and a unique ``term_key``.
    """

    terms: DataFrame
    weighting: str

    @classmethod
    def fit(
        cls,
        counts: DataFrame,
        num_docs: int,
        weighting: str = "tf-idf",
        max_df: int | None = None,
    ) -> "Vectorizer":
        """Fit on :func:`count_terms` output. ``num_docs`` includes documents with no terms."""
        validate_weighting(weighting)
        terms = document_frequencies(counts)
        if max_df is not None:
            terms = terms.where(col("df") <= max_df)
        terms = terms.select("*", smooth_idf(num_docs), _term_key())
        return cls(materialize(terms, "terms"), weighting)

    def transform(self, counts: DataFrame, term: str = "term_key") -> DataFrame:
        """Return each product's unit vector ``(id, terms, dfs, weights)``, rarest term first.

        ``term`` names the vocabulary column that identifies terms. Out-of-vocabulary terms are
        dropped.
        """
        weight = "idf" if self.weighting == "tf-idf" else "1D"
        is_large = is_file_scan(counts) and get_input_bytes(counts) > MAX_ROW_JOIN_BYTES
        # Only the row-level join can merge rows with duplicate ids.
        if is_large and _has_unique_ids(counts):
            vocab = self.terms.selectExpr(
                "term", f"{term} AS label", "df", f"{weight} AS weight"
            )
            return build_unit_vectors(counts, vocab)
        entry = f"if(df IS NULL, NULL, struct(df, {term} AS term, term_count * {weight} AS raw))"
        exploded = counts.selectExpr("product_id AS id", "inline_outer(counts)")
        # Hot keys cannot be inferred from the vocabulary: it omits pruned, unseen and null terms.
        vectors = (
            lookup_join(exploded, self.terms, ["term"], "id", "left")
            .groupBy("id")
            .agg(expr(f"sort_array(collect_list({entry})) AS entries"))
        )
        # A fixed summation order gives identical documents bit-identical weights.
        l2_norm = expr(
            "sqrt(aggregate(entries.raw, 0D, (total, raw) -> total + raw * raw))"
        )
        return with_column_evaluated_once(vectors, "length", l2_norm).selectExpr(
            "id",
            "entries.term AS terms",
            "entries.df AS dfs",
            "transform(entries.raw, raw -> raw / length) AS weights",
        )

    def rarity(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function mapping document frequencies to unnormalised per-occurrence weights."""
        sample_term = self.terms.first() if self.weighting == "tf-idf" else None
        if sample_term is None:
            return lambda doc_freqs: np.ones(len(doc_freqs))
        num_docs = np.rint(np.exp(sample_term["idf"] - 1) * (sample_term["df"] + 1)) - 1
        return lambda doc_freqs: (np.log((1 + num_docs) / (doc_freqs + 1)) + 1).clip(1)

    def save(self, model_dir: str) -> None:
        store = VersionedFolder(
            self.terms.sparkSession, files.join(model_dir, "vectorizer")
        )
        store.commit({"terms": self.terms}, {"weighting": self.weighting})

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Vectorizer":
        store = VersionedFolder(spark, files.join(model_dir, "vectorizer"))
        return cls(store.table("terms"), store.settings()["weighting"])

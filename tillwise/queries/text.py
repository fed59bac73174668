"""Queries for catalogue corpus extraction, tokenization and term vectorization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    min_by,
    struct,
)

from tillwise.execution import spread
from tillwise.operators.ordering import with_row_index
from tillwise.operators.text import corpus, vectorizer
from tillwise.operators.text.tokenizers import Bpe, WordPiece, coverage_by_category
from tillwise.queries.inputs import (
    fit_product_vectors,
    load_saved_bpe,
    load_saved_wordpiece,
)
from tillwise.sources.delimited import read_lines, write_lines
from tillwise.sources.tables import read_table
from tillwise.workspace import scratch_path


def corpus_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union titles and both categories into one column, keeping duplicates."""
    return corpus.extract_corpus_lines(read_table(spark, data_dir, "products"))


def corpus_text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as text, one value per line, and read it back."""
    path = scratch_path(spark, "corpus")
    write_lines(corpus_union(spark, data_dir), path)
    return read_lines(spark, path)


def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and products per corpus word, using WordPiece pre-tokenization."""
    return corpus.count_corpus_words(read_table(spark, data_dir, "products"))


def wordpiece_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train WordPiece on the catalogue and return its vocabulary."""
    tokenizer = WordPiece.load_or_train(
        corpus_union(spark, data_dir), scratch_path(spark, "models")
    )
    return tokenizer.vocab_table(spark)


def bpe_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train BPE on the catalogue and return its vocabulary with each token's first merge pair."""
    tokenizer = Bpe.load_or_train(
        corpus_union(spark, data_dir), scratch_path(spark, "models")
    )
    first_merges = (
        tokenizer.merge_table(spark)
        .groupBy(concat("lhs", "rhs").alias("token"))
        .agg(min_by(struct("lhs", "rhs"), "merge_rank").alias("pair"))
        .where(~col("token").isin(*Bpe.specials))
    )
    return (
        tokenizer.vocab_table(spark)
        .join(first_merges, "token", "left")
        .select("token_id", "token", "pair.*")
    )


def tokenizer_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each tokenizer, then count its token occurrences in the titles."""
    model_dir = scratch_path(spark, "models")
    encoded_dfs = []
    for tokenizer in (
        load_saved_wordpiece(spark, data_dir),
        load_saved_bpe(spark, data_dir),
    ):
        tokenizer.save(spark, model_dir)
        reloaded = type(tokenizer).load_or_train(
            corpus_union(spark, data_dir), model_dir
        )
        encoded = reloaded.encode(
            spread(read_table(spark, data_dir, "products")), "title"
        )
        encoded_dfs.append(
            encoded.select(
                lit(tokenizer.name).alias("tokenizer"), "tokens", "token_ids"
            )
        )
    tokens = encoded_dfs[0].union(encoded_dfs[1])
    tokens = tokens.selectExpr(
        "tokenizer", "inline(arrays_zip(token_ids, tokens)) AS (token_id, token)"
    )
    return tokens.groupBy(*tokens.columns).agg(count("*").alias("occurrences"))


def wordpiece_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each title as WordPiece tokens and ids using the saved vocabulary."""
    titles = spread(
        read_table(spark, data_dir, "products").select("product_id", "title")
    )
    return vectorizer.with_title_tokens(
        titles, load_saved_wordpiece(spark, data_dir)
    ).drop("title")


def bpe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each title as BPE tokens and ids using the saved vocabulary and merges."""
    titles = spread(
        read_table(spark, data_dir, "products").select("product_id", "title")
    )
    return load_saved_bpe(spark, data_dir).encode(titles, "title").drop("title")


def tokenizer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved tokenizer's coverage per top-level category, to decide when to retrain."""
    products = read_table(spark, data_dir, "products")
    wordpiece_coverage = coverage_by_category(
        products, load_saved_wordpiece(spark, data_dir)
    )
    return wordpiece_coverage.union(
        coverage_by_category(products, load_saved_bpe(spark, data_dir))
    )


def join_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title as space-separated WordPiece tokens."""
    return wordpiece_encode(spark, data_dir).select("product_id", "title_tokens")


def build_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vectorizer's input document for each product."""
    products = spread(read_table(spark, data_dir, "products"))
    documents = vectorizer.with_document(
        products, load_saved_wordpiece(spark, data_dir)
    )
    return documents.select("product_id", "document")


def word_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a word 1- to 3-gram in the product documents."""
    products = read_table(spark, data_dir, "products")
    documents = vectorizer.with_ngrams(products, load_saved_wordpiece(spark, data_dir))
    return documents.select("product_id", explode("ngrams").alias("term"))


def count_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term counts for each product document."""
    products = read_table(spark, data_dir, "products")
    term_counts = vectorizer.count_terms(
        products, load_saved_wordpiece(spark, data_dir)
    )
    return term_counts.select("product_id", inline("counts"))


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all terms, indexed in code point order, with their document frequency and IDF."""
    terms = fit_product_vectors(spark, data_dir).vectorizer.terms.drop("term_key")
    return with_row_index(terms, ["term"], "term_id").select(
        "term", "term_id", "df", "idf"
    )


def tfidf_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2-normalized TF-IDF weights for each product."""
    fitted = fit_product_vectors(spark, data_dir)
    vectors = fitted.vectorizer.transform(fitted.counts, term="term")
    return vectors.selectExpr(
        "id product_id", "inline(arrays_zip(terms, weights)) (term, weight)"
    )

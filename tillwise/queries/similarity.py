"""Product similarity, similarity join and nearest-neighbour queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import candidates, catalog
from tillwise.operators.products import TOP_K, CommonTermLimit, ProductVectors
from tillwise.operators.similarity import dense
from tillwise.operators.similarity.jaccard import find_minhash_pairs
from tillwise.operators.text.vectorizer import Vectorizer, count_terms, with_ngrams
from tillwise.plans import preprocess, recommender, selection
from tillwise.queries.inputs import (
    AS_OF,
    load_embedding_points,
    fit_product_vectors,
    load_saved_bpe,
    load_saved_wordpiece,
)
from tillwise.sources.tables import read_table
from tillwise.workspace import scratch_path

PAIR_THRESHOLD = 0.5
DUPLICATE_THRESHOLD = 0.8
NUM_TEXT_CLUSTERS = 10


def _create_model_dir_with_tokenizer(spark: SparkSession, data_dir: str) -> str:
    model_dir = scratch_path(spark, "models")
    load_saved_wordpiece(spark, data_dir).save(spark, model_dir)
    return model_dir


def recommend_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recommender with the saved tokenizer to find each product's top ten candidates."""
    products_df = read_table(spark, data_dir, "products")
    model_dir = _create_model_dir_with_tokenizer(spark, data_dir)
    return recommender.build_candidates(
        products_df, scratch_path(spark, "output"), model_dir
    )


def recommend_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tokenizer and run the recommender on crawled files; return one row per product."""
    output_dir = scratch_path(spark, "output")
    model_dir = scratch_path(spark, "models")
    files_df = read_table(spark, data_dir, "product_files")
    recommender.build_candidates_from_files(files_df, output_dir, model_dir)
    return recommender.read_wide_candidates(spark, output_dir)


def preprocess_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first preprocessing job, restart with both jobs and report their outputs."""
    output_dir = scratch_path(spark, "output")
    model_dir = _create_model_dir_with_tokenizer(spark, data_dir)
    preprocess.preprocess(
        spark, data_dir, output_dir, model_dir, AS_OF, jobs=["features"]
    )
    preprocess.preprocess(spark, data_dir, output_dir, model_dir, AS_OF)
    return preprocess.build_output_report(spark, output_dir)


def topk_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exact top-ten search without writing the recommender job's output files."""
    return fit_product_vectors(spark, data_dir).candidates()


def candidates_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the candidates to one row per product and one column per rank."""
    products_df = read_table(spark, data_dir, "products")
    return candidates.widen(topk_candidates(spark, data_dir), products_df)


def candidate_tsv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide candidate table to TSV and read it back."""
    output_dir = scratch_path(spark, "output")
    recommender.write_wide_candidates(candidates_wide(spark, data_dir), output_dir)
    return recommender.read_wide_candidates(spark, output_dir)


def recommend_by_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar products using raw term counts instead of TF-IDF."""
    return fit_product_vectors(spark, data_dir, weighting="count").candidates()


def recommend_with_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar products using the saved BPE tokenizer instead of WordPiece."""
    products_df = read_table(spark, data_dir, "products")
    return ProductVectors.fit(products_df, load_saved_bpe(spark, data_dir)).candidates()


def recommender_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four combinations of saved tokenizer and vectorizer, and write the best."""
    tokenizers = {
        "wordpiece": load_saved_wordpiece(spark, data_dir),
        "bpe": load_saved_bpe(spark, data_dir),
    }
    products_df = read_table(spark, data_dir, "products")
    return selection.select_recommender(
        products_df, tokenizers, scratch_path(spark, "output")
    )


def recommend_max_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar products, ignoring high-document-frequency terms. Lists are not padded."""
    return fit_product_vectors(spark, data_dir, limit=CommonTermLimit()).candidates(
        fill=False
    )


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate top-ten candidates per product, at a cost linear in catalogue size."""
    return fit_product_vectors(spark, data_dir).candidates(exact=False)


def new_product_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates for new products using the existing catalogue's saved vectorizer."""
    products_df = read_table(spark, data_dir, "products")
    tokenizer = load_saved_wordpiece(spark, data_dir)
    vectors = ProductVectors.fit(products_df, tokenizer)
    model_dir = scratch_path(spark, "models")
    vectors.vectorizer.save(model_dir)
    new_products_df = catalog.get_new_products(
        products_df, read_table(spark, data_dir, "product_changes")
    )
    vectorizer = Vectorizer.load(spark, model_dir)
    return vectors.candidates_for(
        vectorizer.transform(count_terms(new_products_df, tokenizer))
    )


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product pairs with a TF-IDF cosine similarity of at least 0.5."""
    return fit_product_vectors(spark, data_dir).cosine_pairs(PAIR_THRESHOLD)


def jaccard_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product pairs whose term sets have a Jaccard similarity of at least 0.5."""
    return fit_product_vectors(spark, data_dir).jaccard_pairs(PAIR_THRESHOLD)


def approx_jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Jaccard pairs using MinHash without fitting a vocabulary. A few may be missed."""
    ngrams_df = with_ngrams(
        read_table(spark, data_dir, "products"), load_saved_wordpiece(spark, data_dir)
    )
    pairs_df = find_minhash_pairs(
        ngrams_df.selectExpr("product_id AS id", "ngrams AS terms"), PAIR_THRESHOLD
    )
    return pairs_df.selectExpr("id AS product_id", "other_id", "score")


def duplicate_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate products by connected components of the text similarity graph."""
    return fit_product_vectors(spark, data_dir).duplicate_groups(DUPLICATE_THRESHOLD)


def product_text_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the catalogue into ten clusters using k-means on its TF-IDF vectors."""
    return fit_product_vectors(spark, data_dir).themes(NUM_TEXT_CLUSTERS)


def suggest_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a third-level category for each product missing one, by nearest-neighbour vote."""
    labels_df = read_table(spark, data_dir, "products").select(
        "product_id", "category3"
    )
    suggestions_df = fit_product_vectors(spark, data_dir).suggest_labels(labels_df)
    return suggestions_df.withColumnRenamed("suggestion", "suggested_category")


def dense_cosine_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's ten exact nearest neighbours by cosine similarity."""
    neighbours_df = dense.find_dense_neighbours(
        load_embedding_points(spark, data_dir), TOP_K
    )
    return neighbours_df.toDF("vec_id", "rank", "candidate_id", "score")


def approx_dense_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's ten approximate nearest neighbours, probing only its closest cells."""
    neighbours_df = dense.find_approximate_dense_neighbours(
        load_embedding_points(spark, data_dir), TOP_K
    )
    return neighbours_df.toDF("vec_id", "rank", "candidate_id", "score")

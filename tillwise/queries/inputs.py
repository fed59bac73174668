"""Input loaders and business settings shared by the queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import rfm
from tillwise.operators.clustering.centres import Centres, collect_centres_by_user
from tillwise.operators.clustering.points import to_points, vectors_to_points
from tillwise.operators.products import ProductVectors
from tillwise.operators.text.tokenizers import Bpe, WordPiece
from tillwise.plans.models import ModelRegistry
from tillwise.sources.tables import read_table
from tillwise.workspace import materialize, scratch_path

# End of the business period, used as the reference date for recency.
AS_OF = datetime(2025, 1, 1)
EMBEDDING_DIMENSIONS = 64
# Owners of the saved models used for customer reports and campaigns.
REPORTING_USER = "crm"
CAMPAIGN_USER = "marketing"
# Owner of the models that the queries fit and save.
MODEL_OWNER = "analytics"
# Number of batches used to replay a stored table through an incremental job.
REPLAY_BATCHES = 3


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.build_customer_features(
        read_table(spark, data_dir, "invoice_lines"), AS_OF
    )


def customer_points(spark: SparkSession, data_dir: str, *keep_cols: str) -> DataFrame:
    return to_points(read_table(spark, data_dir, "customer_points"), keep=keep_cols)


def load_embedding_points(
    spark: SparkSession, data_dir: str, *keep_cols: str
) -> DataFrame:
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return vectors_to_points(
        embeddings_df, "embedding", "vec_id", EMBEDDING_DIMENSIONS, keep_cols
    )


def load_saved_models(spark: SparkSession, data_dir: str) -> dict[str, Centres]:
    return collect_centres_by_user(read_table(spark, data_dir, "saved_centres"))


def load_saved_model(spark: SparkSession, data_dir: str, user: str) -> Centres | None:
    centres_df = read_table(spark, data_dir, "saved_centres")
    return collect_centres_by_user(
        centres_df.where(centres_df["user_name"] == user)
    ).get(user)


def create_registry(spark: SparkSession) -> ModelRegistry:
    return ModelRegistry(spark, scratch_path(spark, "models"))


def create_registry_from_saved_models(
    spark: SparkSession, data_dir: str
) -> ModelRegistry:
    registry = create_registry(spark)
    registry.import_centres(load_saved_models(spark, data_dir))
    return registry


def load_saved_wordpiece(spark: SparkSession, data_dir: str) -> WordPiece:
    return WordPiece.from_tables(read_table(spark, data_dir, "wordpiece_vocab"))


def load_saved_bpe(spark: SparkSession, data_dir: str) -> Bpe:
    vocab_df, merges_df = (
        read_table(spark, data_dir, name) for name in ("bpe_vocab", "bpe_merges")
    )
    return Bpe.from_tables(vocab_df, merges_df)


def fit_product_vectors(
    spark: SparkSession, data_dir: str, **options
) -> ProductVectors:
    products_df = read_table(spark, data_dir, "products")
    return ProductVectors.fit(
        products_df, load_saved_wordpiece(spark, data_dir), **options
    )


def build_product_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(fit_product_vectors(spark, data_dir).candidates(), "candidates")


def rename_id_to_customer_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "customer_id")

"""Turn raw documents into packed training windows: classify, apply rules, deduplicate, pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
first three preserve all columns of ``docs``, including extra ones. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.llm.columns import unique_column_name
from tillwise.llm.minhash import MinHash
from tillwise.llm.near_duplicates import drop_near_duplicates
from tillwise.llm.quality_rules import Cascade
from tillwise.llm.queries import (
    MIN_QUALITY_SCORE,
    fit_quality_classifier,
    pack_for_training,
)
from tillwise.sources.tables import read_table
from tillwise.workspace import materialize


def filter_by_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a classifier on the ``labels`` table and drop low-scoring, null and empty texts.

    The score depends only on the text, so duplicate rows are all kept or all dropped.
    """
    classifier = fit_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    score_col = unique_column_name(docs, "score")
    return (
        classifier.score(docs, output=score_col)
        .where(col(score_col) >= MIN_QUALITY_SCORE)
        .drop(score_col)
    )


def filter_by_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts.

    Duplicate rows are all kept or all dropped.
    """
    return Cascade.plan(docs).filter(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group.

    Duplicate rows are reduced to one. Texts with no words are kept.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def pack_training_windows(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pack documents into training windows and return one row per piece of a window.

    Every input row is packed; a null text becomes a single end-of-sequence token.
    """
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", filter_by_quality_classifier),
    ("quality_rules", filter_by_quality_rules),
    ("near_duplicates", deduplicate_documents),
    ("packing", pack_training_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

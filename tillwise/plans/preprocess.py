"""Restartable preprocessing pipeline that builds customer features and product candidates."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, nullif

from tillwise.operators.products import TOP_K
from tillwise.plans import features, recommender
from tillwise.sources import files
from tillwise.sources.delimited import read_lines
from tillwise.sources.tables import read_table, table_path

JOBS = ("features", "candidates")
LINES, PRODUCTS = "invoice_lines", "products"


def preprocess(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model_dir: str,
    as_of: datetime | None = None,
    k: int = TOP_K,
    jobs: Collection[str] = JOBS,
) -> list[str]:
    """Run the ``jobs`` that have missing or incomplete outputs, and return their names.

    An output is complete only if it has the success marker that Spark writes after its last file.
    """
    if unknown_jobs := set(jobs) - set(JOBS):
        raise ValueError(
            f"unknown job(s) {sorted(unknown_jobs)}; choose from {', '.join(JOBS)}"
        )
    candidate_outputs = (
        recommender.CORPUS,
        recommender.CANDIDATE_TABLE,
        recommender.WIDE_CANDIDATES,
    )
    outputs = {
        "features": [
            features.feature_path(output_dir, LINES),
            features.quarantine_path(output_dir, LINES),
        ],
        "candidates": [files.join(output_dir, name) for name in candidate_outputs],
    }
    pending_jobs = [
        job
        for job in jobs
        if not all(files.is_complete(spark, path) for path in outputs[job])
    ]
    if "features" in pending_jobs:
        features.build_features(spark, table_path(data_dir, LINES), output_dir, as_of)
    if "candidates" in pending_jobs:
        recommender.build_candidates(
            read_table(spark, data_dir, PRODUCTS), output_dir, model_dir, k
        )
    return pending_jobs


def build_output_report(
    spark: SparkSession, output_dir: str, k: int = TOP_K
) -> DataFrame:
    """Count the rows and non-null values in each output by reading back the written files."""
    customers = features.read_features(spark, features.feature_path(output_dir, LINES))
    corpus = read_lines(spark, files.join(output_dir, recommender.CORPUS))
    wide_candidates = recommender.read_wide_candidates(spark, output_dir, k)

    def summarize_output(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            lit(name).alias("output_name"),
            count("*").alias("row_count"),
            sum(count(column) for column in df.columns).alias("value_count"),
        )

    return (
        summarize_output("features", customers)
        .union(
            summarize_output(
                "corpus", corpus.select(nullif("line", lit("")).alias("line"))
            )
        )
        .union(summarize_output("candidates", wide_candidates.drop("product_id")))
    )

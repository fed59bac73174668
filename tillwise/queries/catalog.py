"""Queries that load, maintain and export the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.catalog import drop_unused_columns
from tillwise.operators.ordering import (
    split_by_range,
    with_shuffled_index,
    with_row_index,
)
from tillwise.plans.catalog import VersionedCatalog, export_indexed
from tillwise.plans.recommender import load_catalog
from tillwise.queries.inputs import REPLAY_BATCHES
from tillwise.sources.catalog_files import TEXT_COLUMNS
from tillwise.sources.tables import read_table
from tillwise.workspace import scratch_path


def catalog_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the crawled files into one row per product, quarantining malformed records."""
    return load_catalog(
        read_table(spark, data_dir, "product_files"), scratch_path(spark, "output")
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late, duplicate and out-of-order changes in batches, and return the catalogue."""
    catalog = VersionedCatalog(spark, scratch_path(spark, "catalog"))
    catalog.start_from(read_table(spark, data_dir, "products"))
    changes = read_table(spark, data_dir, "product_changes")
    for batch in split_by_range(changes, "change_id", REPLAY_BATCHES):
        catalog.merge(batch)
    return catalog.products()


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the catalogue columns that the recommender does not use."""
    return drop_unused_columns(read_table(spark, data_dir, "products"))


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign product ids a consecutive row index starting at 1."""
    product_ids = read_table(spark, data_dir, "products").select("product_id")
    return with_row_index(product_ids, ["product_id"], start=1)


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the catalogue rows in a reproducible random order."""
    indexed = with_shuffled_index(drop_columns(spark, data_dir), "product_id", seed=0)
    return indexed.select("product_id", "row_index", *TEXT_COLUMNS)


def indexed_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalogue as CSV with a leading row index, and read it back."""
    return export_indexed(
        read_table(spark, data_dir, "products"), scratch_path(spark, "export")
    )

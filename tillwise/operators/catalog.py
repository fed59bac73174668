"""Prepare the product catalogue and merge change records into it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, max_by, struct

from tillwise.frames import anti_join, require_columns
from tillwise.sources.catalog_files import REQUIRED_COLUMNS

UNUSED_COLUMNS = ("image", "link", "category3", "category4")


def drop_unused_columns(products: DataFrame) -> DataFrame:
    """Drop the columns that the recommender does not use, if present."""
    require_columns(products, REQUIRED_COLUMNS, "the catalogue")
    return products.drop(*UNUSED_COLUMNS)


def snapshot_to_listings(products: DataFrame) -> DataFrame:
    """Convert a snapshot to the change schema, with rows that sort before any real change."""
    return products.selectExpr(
        "*",
        "CAST(NULL AS BIGINT) AS change_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "false AS is_deleted",
    )


def get_active_products(listings: DataFrame) -> DataFrame:
    """Return non-deleted listings, each with the ``change_id`` that produced it, if any."""
    return listings.where("NOT is_deleted").drop("changed_at", "is_deleted")


def _change_order() -> Column:
    return struct("changed_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each product, breaking ties by highest ``change_id``."""
    latest = max_by(struct(*changes.columns), _change_order())
    return changes.groupBy("product_id").agg(latest.alias("change")).select("change.*")


def get_effective_changes(changes: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each product's latest change if it is newer than any stored listing or tombstone."""
    stored_versions = listings.select("product_id", _change_order().alias("stored"))
    return (
        get_latest_changes(changes)
        .join(stored_versions, "product_id", "left")
        .where(isnull("stored") | (_change_order() > col("stored")))
        .select(*listings.columns)
    )


def apply_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all upserts and deletes in ``changes`` to the catalogue as a single batch."""
    unchanged = anti_join(snapshot_to_listings(products), "product_id", changes)
    changed = get_latest_changes(changes).select(*unchanged.columns)
    return get_active_products(unchanged.union(changed))


def get_new_products(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the products that ``changes`` insert and do not subsequently delete."""
    active_products = get_active_products(get_latest_changes(changes))
    return active_products.join(
        products.select("product_id"), "product_id", "left_anti"
    )

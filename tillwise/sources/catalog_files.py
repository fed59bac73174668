"""Parse crawled catalogue CSV files, which vary in column order and may have multiline fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    get,
    isnotnull,
    isnull,
    posexplode,
    size,
    struct,
    when,
)

from tillwise.execution import spread
from tillwise.frames import with_column_evaluated_once
from tillwise.functions import csv_fields

TEXT_COLUMNS = ("title", "category1", "category2")
REQUIRED_COLUMNS = ("product_id", *TEXT_COLUMNS)
PRODUCT_ID_PATTERN = r"\A[0-9]{1,18}\z"


def scan_catalog_files(raw_files: DataFrame) -> DataFrame:
    """Parse a table of UTF-8 files by header into one row per record, including malformed ones.

    For malformed records, ``error`` holds the reason and ``raw`` holds the original text.
    """
    text = csv_fields.strip_byte_order_mark(col("content").cast("string"))
    split_files = with_column_evaluated_once(
        raw_files, "records", csv_fields.split_records(text)
    )
    split_files = with_column_evaluated_once(
        split_files, "header", csv_fields.parse_fields(get("records", 0))
    )
    column_indices = [
        array_position("header", name).cast("int") - 1 for name in REQUIRED_COLUMNS
    ]
    records = split_files.select(
        "file_id",
        "file_name",
        "records",
        size("header").alias("width"),
        array(*column_indices).alias("places"),
    ).select("*", posexplode("records").alias("record_no", "raw"))
    records = spread(records.drop("records").where("record_no > 0"), uneven=True)
    records = with_column_evaluated_once(
        records, "fields", csv_fields.parse_fields(col("raw"))
    )

    values = {
        name: csv_fields.replace_null_markers(get("fields", get("places", index)))
        for index, name in enumerate(REQUIRED_COLUMNS)
    }
    product_id = when(
        values["product_id"].rlike(PRODUCT_ID_PATTERN), values["product_id"]
    )
    error = (
        when(isnull("width") | (array_min("places") < 0), "missing_column")
        .when(isnull("fields"), "unclosed_quote")
        .when(size("fields") != col("width"), "field_count")
        .when(product_id.isNull(), "bad_product_id")
    )
    return records.withColumn("error", error).select(
        "file_id",
        "file_name",
        "record_no",
        when(isnotnull("error"), col("raw")).alias("raw"),
        "error",
        product_id.cast("bigint").alias("product_id"),
        *(values[name].alias(name) for name in TEXT_COLUMNS),
    )


def get_latest_listings(records: DataFrame) -> DataFrame:
    """Return the valid record with the highest ``file_id`` for each product.

    Ties are broken by ``TEXT_COLUMNS`` in descending order.
    """
    return (
        records.where(isnull("error"))
        .groupBy("product_id")
        .agg(F.max(struct("file_id", *TEXT_COLUMNS)).alias("listing"))
        .select(
            "product_id",
            *(f"listing.{name}" for name in TEXT_COLUMNS),
            "listing.file_id",
        )
    )

"""Parse external invoice exports by header, allowing string stock codes and extra columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    decode,
    get,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    size,
    sort_array,
    to_json,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from tillwise.execution import spread
from tillwise.frames import with_column_evaluated_once
from tillwise.functions import csv_fields
from tillwise.joins import lookup_join
from tillwise.operators.invoices import REQUIRED_COLUMNS
from tillwise.sources.delimited import as_struct
from tillwise.sources.invoice_files import (
    INVOICE_SCHEMA,
    POS_HEADER_MAPPING,
    parse_typed_records,
)
from tillwise.workspace import materialize

EXPORT_SCHEMA = INVOICE_SCHEMA.replace("stock_code bigint", "stock_code string")
# Holds the values of columns that are not in the schema, as JSON; null if there are none.
EXTRA_COLUMNS_FIELD = "further_columns"


def scan_exports(
    deliveries: DataFrame,
    schema: StructType | str = EXPORT_SCHEMA,
    *,
    encoding: str = "latin1",
) -> DataFrame:
    """Parse a table or stream of files like ``scan_invoice_files``, but map columns by header.

    Matching is case-insensitive and also accepts POS header names. Columns of ``schema`` missing
    from a file are null. If a required column is missing, all of the file's records, including the
    header, are flagged as malformed. Extra columns are kept in ``EXTRA_COLUMNS_FIELD`` so that
    lines differing only in those columns are not treated as duplicates.
    """
    text = csv_fields.strip_byte_order_mark(
        decode("content", csv_fields.to_spark_charset(encoding))
    )
    split_files = with_column_evaluated_once(
        deliveries, "lines", csv_fields.split_lines(text)
    )
    split_files = with_column_evaluated_once(
        split_files, "header", _normalize_header_names(get("lines", 0))
    )
    exploded_lines = posexplode("lines").alias("record_no", "raw")
    lines = split_files.select("file_id", "file_name", "header", exploded_lines)
    return _parse_by_header(
        spread(lines, uneven=True), col("record_no") == 0, as_struct(schema)
    )


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType | str = EXPORT_SCHEMA,
    encoding: str = "latin1",
) -> DataFrame:
    """Parse a file or folder of any size like :func:`scan_exports`, reading splits in parallel.

    Line numbers are not available within a split, so ``record_no`` is null. Raises ``ValueError``
    if no file has all the required columns.
    """
    raw = decode(
        col("value").cast("binary"), csv_fields.to_spark_charset(encoding)
    ).alias("raw")
    lines = spark.read.text(path).where("value != ''")
    lines = lines.select(col("_metadata.file_path").alias("file_id"), "_metadata", raw)
    first_split_lines = lines.where("_metadata.file_block_start = 0")
    headers = (
        first_split_lines.withColumn("place", monotonically_increasing_id())
        .groupBy("file_id")
        .agg(min_by("raw", "place").alias("first_line"))
        .withColumn("header", _normalize_header_names(col("first_line")))
    )
    lines = lines.selectExpr(
        "file_id", "_metadata.file_name", "int(NULL) AS record_no", "raw"
    )
    headers = materialize(headers, "headers")
    missing_per_file = array_except(lit(list(REQUIRED_COLUMNS)), "header")
    if missing := headers.agg(min_by(missing_per_file, size(missing_per_file))).first()[
        0
    ]:
        raise ValueError(f"missing column(s) in {path}: {', '.join(missing)}")
    lines = lookup_join(lines, headers, ["file_id"], "raw")
    return _parse_by_header(lines, col("raw") == col("first_line"), as_struct(schema))


def _normalize_header_names(header: Column) -> Column:
    def normalize_name(name: Column) -> Column:
        cleaned = lower(trim(name))
        mapped_names = (
            when(cleaned == pos_name.lower(), column)
            for pos_name, column in POS_HEADER_MAPPING.items()
        )
        return coalesce(*mapped_names, cleaned)

    return coalesce(transform(csv_fields.parse_fields(header), normalize_name), array())


def _parse_by_header(
    lines: DataFrame, is_header: Column, schema: StructType
) -> DataFrame:
    def get_field(index: Column) -> Column:
        return csv_fields.replace_null_markers(get("fields", index.cast("int")))

    schema = StructType(
        [field for field in schema if field.name != EXTRA_COLUMNS_FIELD]
    )
    names = [name.lower() for name in schema.names]
    has_missing_columns = size(array_except(lit(list(REQUIRED_COLUMNS)), "header")) > 0
    lines = lines.where(~is_header | has_missing_columns)
    lines = with_column_evaluated_once(
        lines, "fields", csv_fields.parse_fields(col("raw"))
    )

    name_value_pairs = transform(
        "header", lambda name, index: array(name, get_field(index))
    )
    extra_pairs = F.filter(
        name_value_pairs, lambda pair: ~pair[0].isin(*names) & pair[1].isNotNull()
    )
    raw_values = [get_field(array_position("header", name) - 1) for name in names]
    raw_values.append(nullif(to_json(sort_array(extra_pairs)), lit("[]")))
    file_error = when(has_missing_columns, "missing_column")
    return parse_typed_records(
        lines,
        raw_values,
        schema.add(EXTRA_COLUMNS_FIELD, "string"),
        fault=file_error,
        exponents=True,
    )

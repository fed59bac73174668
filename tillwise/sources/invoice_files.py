"""Invoice CSV files from the branch tills: one record per line, and plenty of dirt."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    desc,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from tillwise.execution import spread
from tillwise.frames import with_costly_column
from tillwise.functions import csv_fields
from tillwise.sources.delimited import as_struct, infer_schema

INVOICE_SCHEMA = (
    "invoice_no string, stock_code bigint, description string, quantity bigint, "
    "invoice_date string, unit_price double, customer_id bigint"
)
# The tills' header names and the column names used here.
TILL_HEADERS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
}
PROVENANCE = ("file_id", "file_name", "record_no", "raw", "error")


def scan_invoice_files(
    deliveries: DataFrame,
    schema: StructType | str | None = INVOICE_SCHEMA,
    *,
    encoding: str = "latin1",
    truncated: Collection[str] = ("customer_id",),
) -> DataFrame:
    """Parse a table or stream of files into one row per record, good or bad.

    Fields map to ``schema`` by position; with None, names and types are inferred from the files.
    Whole-number columns in ``truncated`` may be written with a fraction, which is cut off. Rows
    also carry the ``PROVENANCE`` columns, where ``error`` says why a record is malformed and
    ``raw`` holds the text of such a record.
    """
    text = decode("content", csv_fields.charset(encoding))
    lines = deliveries.select("file_id", "file_name", text.alias("text")).select(
        "file_id",
        "file_name",
        posexplode(
            csv_fields.split_lines(csv_fields.without_byte_order_mark(col("text")))
        ).alias("record_no", "raw"),
    )
    # Spreading lines rather than files keeps one huge file from being parsed by one task.
    lines = spread(lines, uneven=True)
    lines = with_costly_column(lines, "fields", csv_fields.field_values(col("raw")))
    schema = _infer_schema(lines) if schema is None else as_struct(schema)

    texts = [
        csv_fields.null_if_marked(get("fields", place)) for place in range(len(schema))
    ]
    return typed_records(lines.where("record_no > 0"), texts, schema, truncated)


def typed_records(
    lines: DataFrame,
    texts: Sequence[Column],
    schema: StructType,
    truncated: Collection[str] = ("customer_id",),
    *,
    fault: Column | None = None,
    exponents: bool = False,
) -> DataFrame:
    """Records from the ``texts`` of their columns. A ``fault`` of the file comes before their own.

    A line needs as many ``fields`` as its ``header`` has, or without that column, as the schema.
    """
    values = [
        _typed(text, field.dataType, field.name in truncated, exponents).alias(
            field.name
        )
        for text, field in zip(texts, schema)
    ]
    records = with_costly_column(lines, "values", struct(*values))

    width = size("header") if "header" in lines.columns else len(schema)
    error = when(isnull("fields"), "unclosed_quote")
    error = error.when(size("fields") != width, "field_count")
    for text, field in zip(texts, schema):
        if not isinstance(field.dataType, StringType):
            unreadable = col("values")[field.name].isNull() & text.isNotNull()
            error = error.when(unreadable, "bad_number")
    records = records.withColumn(
        "error", error if fault is None else coalesce(fault, error)
    )
    records = records.withColumn("raw", when(isnotnull("error"), col("raw")))
    return records.select(*PROVENANCE, "values.*")


def accepted_lines(records: DataFrame, *provenance: str) -> DataFrame:
    """The fields of the well-formed records, after the named ``PROVENANCE`` columns."""
    fields = [name for name in records.columns if name not in PROVENANCE]
    return records.where(isnull("error")).select(*provenance, *fields)


def malformed_records(records: DataFrame) -> DataFrame:
    """The other records, with their file, raw text and fault."""
    return records.where(isnotnull("error")).select(*PROVENANCE)


def _typed(
    text: Column, data_type: DataType, truncated: bool, exponents: bool
) -> Column:
    """``text`` as ``data_type``, or null if it is not written as one."""
    if isinstance(data_type, IntegralType):
        pattern = csv_fields.DECIMAL_NUMBER if truncated else csv_fields.WHOLE_NUMBER
        text = when(text.rlike(pattern), substring_index(text, ".", 1))
    elif isinstance(data_type, FractionalType):
        pattern = csv_fields.ANY_NUMBER if exponents else csv_fields.DECIMAL_NUMBER
        text = when(text.rlike(pattern), text)
    return text.try_cast(data_type)


def _infer_schema(lines: DataFrame) -> StructType:
    """Names from the most common header, types from all records of that width."""
    headers = (
        lines.where("record_no = 0 AND fields IS NOT NULL").groupBy("fields").count()
    )
    header = headers.orderBy(desc("count"), "fields").first()
    if header is None:
        raise ValueError("cannot infer a schema: no file has a header")
    names = header["fields"]
    records = lines.where(
        (size("fields") == len(names)) & (col("fields") != lit(names))
    )
    columns = [
        csv_fields.null_if_marked(get("fields", place)).alias(
            TILL_HEADERS.get(name, name)
        )
        for place, name in enumerate(names)
    ]
    return infer_schema(records.select(*columns))

"""Parallel readers and writers for well-formed CSV, TSV and plain text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tillwise.frames import require_columns
from tillwise.functions.csv_fields import (
    BYTE_ORDER_MARK,
    NULL_MARKERS,
    INTEGER_PATTERN,
    to_spark_charset,
    replace_null_markers,
)
from tillwise.sources import files

_WIDENING_TYPES = (LongType(), DoubleType(), StringType())


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def infer_schema(df: DataFrame) -> StructType:
    """Infer the narrowest type (bigint, double or string) that fits each string column's values."""
    type_ranks = []
    for name in df.columns:
        value = _quoted_column(name)
        type_rank = (
            when(value.isNull() | value.rlike(INTEGER_PATTERN), 0)
            .when(value.try_cast("double").isNotNull(), 1)
            .otherwise(2)
        )
        type_ranks.append(coalesce(F.max(type_rank), lit(2)))
    column_ranks = zip(df.columns, df.agg(*type_ranks).first())
    return StructType(
        [
            StructField(name, _WIDENING_TYPES[type_rank])
            for name, type_rank in column_ranks
        ]
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    encoding: str = "utf-8",
    separator: str = ",",
    null_markers: tuple[str, ...] = NULL_MARKERS,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header.

    If ``schema`` is given, columns are selected by name and cast; otherwise all columns are kept
    and their types inferred. ``multiline`` allows line breaks in quoted fields, but limits
    parallelism to one task per file.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        sep=separator,
        escape='"',
        charToEscapeQuoteEscaping='"',
        encoding=to_spark_charset(encoding),
        multiLine=multiline,
        enforceSchema=False,
    )
    string_df = raw_df.select(
        *(
            replace_null_markers(_quoted_column(name), null_markers).alias(name)
            for name in raw_df.columns
        )
    )
    schema = infer_schema(string_df) if schema is None else as_struct(schema)
    require_columns(string_df, schema.names, path)
    return string_df.select(
        *(_quoted_column(field.name).cast(field.dataType) for field in schema)
    )


def write_csv(
    df: DataFrame, path: str, *, encoding: str = "utf-8", separator: str = ","
) -> None:
    """Write CSV part files with headers, overwriting previous output. Whitespace is preserved."""
    files.check_safe_to_overwrite(df.sparkSession, path)
    df.write.csv(
        path,
        mode="overwrite",
        header=True,
        sep=separator,
        escape='"',
        encoding=to_spark_charset(encoding),
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as UTF-8 text, overwriting previous output."""
    files.check_safe_to_overwrite(lines.sparkSession, path)
    # Readers strip a BOM (U+FEFF) at the start of a file. To preserve values that begin with one,
    # sort them last, and prepend an extra BOM if a partition contains only such values.
    starts_with_bom = col("line").startswith(BYTE_ORDER_MARK)
    bom_prefix = when(
        (monotonically_increasing_id() % (1 << 33) == 0) & starts_with_bom,
        BYTE_ORDER_MARK,
    )
    sorted_lines = lines.sortWithinPartitions(starts_with_bom).select(
        concat_ws("", bom_prefix, "line")
    )
    writer = sorted_lines.write.option("maxRecordsPerFile", 0)
    writer.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).toDF("line")


def _quoted_column(name: str):
    """Return a column reference, quoting the name so that dots and backticks are literal."""
    return col("`" + name.replace("`", "``") + "`")

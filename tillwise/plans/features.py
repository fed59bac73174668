"""Batch job that builds the customer feature CSV for segmentation from invoice lines."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, when
from pyspark.sql.types import StructType

from tillwise.execution import run_concurrently
from tillwise.frames import require_columns
from tillwise.operators import invoices, rfm
from tillwise.sources import files
from tillwise.sources.delimited import write_csv
from tillwise.sources.invoice_exports import read_export
from tillwise.sources.invoice_files import (
    INVOICE_SCHEMA,
    PROVENANCE_COLUMNS,
    get_accepted_lines,
    scan_invoice_files,
)
from tillwise.sources.tables import write_table
from tillwise.workspace import materialize


def feature_path(output_dir: str, name: str) -> str:
    return files.join(output_dir, f"{name}_preprocessed")


def quarantine_path(output_dir: str, name: str) -> str:
    return files.join(output_dir, f"{name}_quarantine")


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature CSV. Doubles are written at full precision, so the round trip is lossless."""
    return spark.read.csv(
        path, rfm.FEATURE_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )


def read_invoice_lines(
    spark: SparkSession, path: str, encoding: str = "latin1"
) -> DataFrame:
    """Read all lines of a Parquet table, or the well-formed lines of a CSV export of any size."""
    if not files.is_csv(path):
        return spark.read.parquet(path)
    return get_accepted_lines(read_export(spark, path, encoding=encoding))


def build_features(
    spark: SparkSession, input_path: str, output_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Write ``<input>_preprocessed`` and ``<input>_quarantine``, and return the written features.

    ``as_of`` is the reference time for recency and defaults to now.
    """
    as_of = as_of or datetime.now()
    if files.is_csv(input_path):
        records = read_export(spark, input_path)
        return _write_outputs_from_records(
            records, "reason", output_dir, files.stem(input_path), as_of
        )
    lines = spark.read.parquet(input_path)
    require_columns(lines, invoices.REQUIRED_COLUMNS, input_path)
    reason = invoices.date_error_reason(as_of)
    rejected = when(reason.isNotNull(), struct(*lines.columns, reason.alias("reason")))
    validated = invoices.with_timestamp(lines.distinct()).withColumn(
        "rejected", rejected
    )
    return _write_outputs(validated, output_dir, files.stem(input_path), as_of)


def build_features_from_files(
    input_files: DataFrame,
    output_dir: str,
    as_of: datetime | None = None,
    *,
    name: str = "invoices",
    schema: StructType | str = INVOICE_SCHEMA,
    encoding: str = "latin1",
) -> DataFrame:
    """Like :func:`build_features` for point-of-sale CSVs, also quarantining malformed records."""
    as_of = as_of or datetime.now()
    records = scan_invoice_files(input_files, schema, encoding=encoding)
    require_columns(records, invoices.REQUIRED_COLUMNS, "the files' schema")
    return _write_outputs_from_records(records, "error", output_dir, name, as_of)


def _write_outputs_from_records(
    records: DataFrame, error_column: str, output_dir: str, name: str, as_of: datetime
) -> DataFrame:
    error = col("error").alias(error_column)
    fields = [error if column == "error" else column for column in records.columns]
    rejected = when(isnotnull("error"), struct(*fields))
    validated = invoices.validate_records(records, as_of).withColumn(
        "rejected", rejected
    )
    return _write_outputs(
        validated.drop(*PROVENANCE_COLUMNS).distinct(), output_dir, name, as_of
    )


def _write_outputs(
    lines: DataFrame, output_dir: str, name: str, as_of: datetime
) -> DataFrame:
    """Write the feature and quarantine outputs from deduplicated, timestamped lines.

    The ``rejected`` column holds a line's quarantine record, if any. Each rejected line forms its
    own group in the customer aggregation, so the input is read and parsed only once.
    """
    filtered = invoices.with_amount(
        lines.where(invoices.is_sale() | isnotnull("rejected"))
    )
    aggregated = materialize(
        rfm.aggregate_customer_totals(filtered, "rejected"), "totals"
    )
    totals = aggregated.where(isnull("rejected")).drop("rejected")
    rejected = aggregated.where(isnotnull("rejected")).select("rejected.*")
    path = feature_path(output_dir, name)
    run_concurrently(
        lines.sparkSession,
        lambda: write_csv(rfm.compute_scaled_features(totals, as_of), path),
        lambda: write_table(rejected, quarantine_path(output_dir, name)),
    )
    return read_features(lines.sparkSession, path)


def build_clean_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write ``clean_lines`` and its quarantine table, and return the written clean lines."""
    cleaned, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_table(
            invoices.clean_lines(lines), files.join(output_dir, "clean_lines")
        ),
        lambda: write_table(
            invoices.get_invalid_date_lines(lines),
            quarantine_path(output_dir, "clean_lines"),
        ),
    )
    return cleaned


def build_reject_report(
    lines: DataFrame, output_dir: str, as_of: datetime
) -> DataFrame:
    """Write the ``removed_lines`` table with rejection reasons, and return counts per reason."""
    # The report needs only the customer id of a valid line, so null out its other fields.
    is_removed = col("reason") != "kept"
    fields = {
        name: when(is_removed, col(name)) for name in lines.drop("customer_id").columns
    }
    classified = materialize(
        invoices.classify_lines(lines, as_of).withColumns(fields), "judged"
    )
    write_table(classified.where(is_removed), files.join(output_dir, "removed_lines"))
    return invoices.reject_report(classified)


def backfill_snapshots(
    lines: DataFrame, output_dir: str, start: date, end: date
) -> DataFrame:
    """Overwrite one ``snapshots/as_of=<date>`` partition per month, leaving other months intact."""
    path = files.join(output_dir, "snapshots")
    snapshots = rfm.build_monthly_snapshots(lines, start, end)
    writer = snapshots.hint("rebalance", "as_of").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy="as_of")
    written = lines.sparkSession.read.schema(snapshots.schema).parquet(path)
    return written.where(col("as_of").between(start, end)).select(*snapshots.columns)

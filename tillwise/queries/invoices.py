"""Queries that read, validate and clean invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from tillwise.execution import spread
from tillwise.functions import dates
from tillwise.operators import invoices
from tillwise.plans import features
from tillwise.queries.inputs import AS_OF
from tillwise.sources.invoice_files import (
    INVOICE_SCHEMA,
    get_accepted_lines,
    get_malformed_records,
    scan_invoice_files,
)
from tillwise.sources.tables import read_table, write_table
from tillwise.workspace import materialize, scratch_path


def invoice_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse invoice CSVs into typed records, quarantining malformed ones with their raw text."""
    records_df = materialize(
        scan_invoice_files(read_table(spark, data_dir, "invoice_files")), "records"
    )
    write_table(get_malformed_records(records_df), scratch_path(spark, "quarantine"))
    return get_accepted_lines(records_df, "file_id")


def invoice_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each invoice file's record counts, date range and whether it is a duplicate."""
    files_df = read_table(spark, data_dir, "invoice_files")
    return invoices.audit_files(files_df, scan_invoice_files(files_df))


def cast_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw customer ID with its parsed integer value and line count."""
    raw_id_schema = INVOICE_SCHEMA.replace("customer_id bigint", "written_id string")
    records_df = scan_invoice_files(
        read_table(spark, data_dir, "invoice_files"), raw_id_schema
    )
    id_counts_df = (
        get_accepted_lines(records_df)
        .groupBy("written_id")
        .agg(count("*").alias("line_count"))
    )
    return id_counts_df.withColumn(
        "customer_id", invoices.parse_customer_id(col("written_id"))
    )


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated, valid sales with their timestamps and amounts."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    return features.build_clean_lines(lines_df, scratch_path(spark, "output"))


def invoice_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line and customer counts for each rejection reason and for the retained lines."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    return features.build_reject_report(lines_df, scratch_path(spark, "output"), AS_OF)


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines with exact duplicates removed."""
    return read_table(spark, data_dir, "invoice_lines").distinct()


def filter_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a customer ID, a positive quantity and a finite, positive price."""
    return read_table(spark, data_dir, "invoice_lines").where(invoices.is_sale())


def parse_invoice_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's date into ``invoice_ts``, which is null if parsing fails."""
    return invoices.with_timestamp(spread(read_table(spark, data_dir, "invoice_lines")))


def order_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``order_amount`` (quantity times unit price) to each line."""
    return invoices.with_amount(read_table(spark, data_dir, "invoice_lines"))


def recency_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timestamped lines by recency in days. Future-dated lines have recency 0 or less."""
    timestamped_df = parse_invoice_date(spark, data_dir).where(isnotnull("invoice_ts"))
    recency = dates.recency_days(col("invoice_ts"), dates.timestamp_ntz_literal(AS_OF))
    return timestamped_df.groupBy(recency.alias("recency")).agg(
        count("*").alias("line_count")
    )

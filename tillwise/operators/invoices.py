"""Invoice line cleaning and reporting on rejected lines."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    sha2,
    stack,
    when,
)

from tillwise.execution import create_local_df
from tillwise.frames import require_columns, with_column_evaluated_once
from tillwise.functions.dates import parse_invoice_date, timestamp_ntz_literal
from tillwise.functions.numbers import is_finite
from tillwise.workspace import materialize

# Any additional columns are only used for deduplication.
REQUIRED_COLUMNS = (
    "invoice_no",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
)
REASONS = (
    "duplicate",
    "bad_date",
    "no_customer",
    "bad_quantity",
    "bad_price",
    "future_date",
    "kept",
)


def parse_customer_id(customer_id: Column) -> Column:
    """Cast a string or numeric id such as ``17850.0`` to bigint, or null if it is invalid."""
    return customer_id.try_cast("decimal(38,18)").try_cast("bigint")


def _sale_rules() -> dict[str, Column]:
    """Return the validation rules for a sale, keyed by rejection reason."""
    price = col("unit_price")
    return {
        "no_customer": isnotnull("customer_id"),
        "bad_quantity": col("quantity") > 0,
        "bad_price": (price > 0) & is_finite(price),
    }


def is_sale() -> Column:
    """Check that a line passes all sale rules. Returns and fees are dropped, not netted."""
    return reduce(and_, _sale_rules().values())


def date_error_reason(as_of: datetime | None) -> Column:
    """Return 'bad_date', 'future_date' or null based on ``invoice_ts``. Missing dates are valid."""
    reason = when(isnotnull("invoice_date") & isnull("invoice_ts"), "bad_date")
    return (
        reason.when(col("invoice_ts") > timestamp_ntz_literal(as_of), "future_date")
        if as_of
        else reason
    )


def with_timestamp(lines: DataFrame) -> DataFrame:
    """Add ``invoice_ts``, which is null where the date is missing or cannot be parsed."""
    if dict(lines.dtypes)["invoice_date"] != "string":
        return lines.withColumn("invoice_ts", col("invoice_date").cast("timestamp_ntz"))
    return with_column_evaluated_once(
        lines, "invoice_ts", parse_invoice_date(col("invoice_date"))
    )


def with_amount(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "order_amount", col("quantity") * col("unit_price").cast("double")
    )


def get_priced_sales(lines: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Filter deduplicated lines to sales, parse the date into ``invoice_ts`` and add the amount."""
    columns = [
        "invoice_ts" if name == "invoice_date" else name for name in lines.columns
    ]
    sales = with_timestamp(lines.where(is_sale())).where(
        date_error_reason(as_of).isNull()
    )
    return with_amount(sales.select(*columns))


def clean_lines(lines: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return distinct sales whose date is missing, or valid and not after ``as_of`` if given."""
    require_columns(lines, REQUIRED_COLUMNS, "the invoice lines")
    return get_priced_sales(lines.distinct(), as_of)


def get_invalid_date_lines(
    lines: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the lines to quarantine for an invalid date, with a ``reason`` column."""
    require_columns(lines, REQUIRED_COLUMNS, "the invoice lines")
    validated = with_timestamp(lines).withColumn("reason", date_error_reason(as_of))
    return validated.where(isnotnull("reason")).drop("invoice_ts")


def validate_records(records: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add ``invoice_ts`` to scanned CSV records and fill a null ``error`` with any date error."""
    return with_timestamp(records).withColumn(
        "error", coalesce("error", date_error_reason(as_of))
    )


def get_invalid_records(records: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the scanned records to quarantine."""
    return validate_records(records, as_of).where(isnotnull("error")).drop("invoice_ts")


def classify_lines(lines: DataFrame, as_of: datetime) -> DataFrame:
    """Label each distinct line with the first applicable of ``REASONS`` and a ``line_count``.

    A duplicated line gets a second row, with reason 'duplicate', that counts its extra copies.
    """
    require_columns(lines, REQUIRED_COLUMNS, "the invoice lines")
    line_counts = with_timestamp(
        lines.groupBy(*lines.columns).agg(count("*").alias("copies"))
    )
    date_error = date_error_reason(as_of)
    reason = when(date_error == "bad_date", date_error)
    for name, rule in _sale_rules().items():
        reason = reason.when(~rule.eqNullSafe(True), name)
    reason = reason.otherwise(coalesce(date_error, lit("kept")))
    reason_counts = stack(
        lit(2), reason, lit(1).cast("bigint"), lit("duplicate"), col("copies") - 1
    )
    classified_lines = line_counts.select(
        *lines.columns, reason_counts.alias("reason", "line_count")
    )
    return classified_lines.where("line_count > 0")


def reject_report(classified_lines: DataFrame) -> DataFrame:
    """Count lines and distinct customers per reason, including reasons with no lines."""
    zero_rows = [(reason, 0, None) for reason in REASONS]
    schema = "reason string, line_count bigint, customer_id bigint"
    return (
        classified_lines.select("reason", "line_count", "customer_id")
        .unionByName(create_local_df(classified_lines.sparkSession, zero_rows, schema))
        .groupBy("reason")
        .agg(
            F.sum("line_count").alias("line_count"),
            count_distinct("customer_id").alias("customers"),
        )
    )


def audit_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Report each file's record counts, time range and the earlier file it duplicates, if any."""
    is_accepted = isnull("error")
    accepted_ts = when(is_accepted, col("invoice_ts"))
    file_stats = (
        with_timestamp(records)
        .groupBy("file_id")
        .agg(
            count_if(is_accepted).alias("accepted"),
            count_if(~is_accepted).alias("malformed"),
            count_if(is_accepted & date_error_reason(None).isNotNull()).alias(
                "bad_dates"
            ),
            F.min(accepted_ts).alias("first_ts"),
            F.max(accepted_ts).alias("last_ts"),
        )
    )
    digests = files.select("file_id", sha2("content", 256).alias("digest"))
    digests = materialize(digests, "digests")
    originals = digests.groupBy("digest").agg(F.min("file_id").alias("original"))
    return (
        digests.join(materialize(originals, "originals"), "digest")
        .join(file_stats, "file_id", "left")
        .fillna(0, ["accepted", "malformed", "bad_dates"])
        .select(*file_stats.columns, nullif("original", "file_id").alias("copy_of"))
    )

"""Recency, frequency and monetary value per customer."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    log1p,
    months_between,
    sequence,
)

from tillwise.functions.dates import ceil_to_month, recency_days, timestamp_ntz_literal
from tillwise.operators.invoices import clean_lines
from tillwise.operators.scaling import Scaling, rescale
from tillwise.workspace import materialize

SALE_COLUMNS = ("customer_id", "invoice_no", "invoice_ts", "order_amount")
RFM_COLUMNS = ("recency", "frequency", "monetary")
LOG_COLUMNS = tuple(f"{name}_log" for name in RFM_COLUMNS)
SCALED_COLUMNS = tuple(f"{name}_scaled" for name in LOG_COLUMNS)
FEATURE_SCHEMA = "customer_id bigint, recency bigint, frequency bigint, " + ", ".join(
    f"{name} double" for name in ("monetary", *LOG_COLUMNS, *SCALED_COLUMNS)
)


def aggregate_customer_totals(sales: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Aggregate last purchase, frequency and spend per customer, in batch or streaming mode.

    Frequency counts lines with an invoice number, not distinct invoices. All three are partially
    aggregated before the shuffle, so high-volume wholesale accounts do not cause skew.
    """
    return sales.groupBy("customer_id", *extra_keys).agg(
        F.max("invoice_ts").alias("last_purchase"),
        count("invoice_no").alias("frequency"),
        F.sum("order_amount").alias("monetary"),
    )


def combine_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial totals from disjoint sets of lines into one row per customer."""
    return partial_totals.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("frequency").alias("frequency"),
        F.sum("monetary").alias("monetary"),
    )


def compute_rfm(totals: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Replace ``last_purchase`` with ``recency`` in days, or null if no purchase has a date."""
    as_of_ts = timestamp_ntz_literal(as_of) if isinstance(as_of, datetime) else as_of
    renamed = totals.withColumnRenamed("last_purchase", "recency")
    return renamed.withColumn("recency", recency_days(col("recency"), as_of_ts))


def with_log_features(customers: DataFrame) -> DataFrame:
    """Add ln(1 + x) of each RFM column to reduce right skew."""
    return customers.withColumns(
        {log_col: log1p(name) for name, log_col in zip(RFM_COLUMNS, LOG_COLUMNS)}
    )


def compute_scaled_features(totals: DataFrame, as_of: datetime) -> DataFrame:
    """Return the customer id, the RFM values, their logs and the min-max scaled logs."""
    log_features = with_log_features(compute_rfm(totals, as_of))
    return Scaling.min_max(log_features, LOG_COLUMNS).transform(log_features)


def features_from_totals(totals: DataFrame, as_of: datetime) -> DataFrame:
    """Materialize ``totals`` to avoid recomputation, then call :func:`compute_scaled_features`."""
    return compute_scaled_features(materialize(totals, "totals"), as_of)


def build_customer_features(lines: DataFrame, as_of: datetime) -> DataFrame:
    """Build customer RFM features from raw invoice lines, with one scan and two shuffles."""
    return features_from_totals(
        aggregate_customer_totals(clean_lines(lines, as_of)), as_of
    )


def build_monthly_snapshots(
    lines: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute scaled features as of each month start from ``first_month`` to ``last_month``.

    Lines are read once and aggregated per customer and month before being exploded into snapshots.
    """
    if first_month.day != 1 or last_month.day != 1 or first_month > last_month:
        raise ValueError(
            "snapshots run from the first day of one month to that of a later one"
        )
    dated_sales = clean_lines(lines, datetime.combine(last_month, time())).where(
        isnotnull("invoice_ts")
    )
    effective_from = greatest(ceil_to_month(col("invoice_ts")), lit(first_month))
    window = Window.partitionBy("customer_id").orderBy("since")
    running_totals = aggregate_customer_totals(
        dated_sales, effective_from.alias("since")
    ).select(
        "customer_id",
        "since",
        coalesce(add_months(lead("since").over(window), -1), lit(last_month)).alias(
            "until"
        ),
        "last_purchase",
        F.sum("frequency").over(window).alias("frequency"),
        F.sum("monetary").over(window).alias("monetary"),
    )
    snapshots = materialize(running_totals, "running").withColumn(
        "age", explode(sequence(lit(0), months_between("until", "since").cast("int")))
    )
    snapshots = snapshots.withColumn("as_of", add_months("since", "age"))
    log_features = with_log_features(
        compute_rfm(snapshots, col("as_of").cast("timestamp_ntz"))
    )
    bounds = log_features.groupBy("as_of").agg(
        *(F.min(log_col).alias(f"{log_col}_low") for log_col in LOG_COLUMNS),
        *(
            (F.max(log_col) - F.min(log_col)).alias(f"{log_col}_range")
            for log_col in LOG_COLUMNS
        ),
    )
    scaled_cols = [
        rescale(col(log_col), col(f"{log_col}_low"), col(f"{log_col}_range")).alias(
            name
        )
        for log_col, name in zip(LOG_COLUMNS, SCALED_COLUMNS)
    ]
    # Safe to broadcast: the bounds have one row per requested month, regardless of data volume.
    return log_features.join(broadcast(bounds), "as_of").select(
        "as_of", "customer_id", *RFM_COLUMNS, *scaled_cols
    )

"""Recency, frequency and monetary (RFM) feature queries and reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import invoices, rfm, rfm_reports
from tillwise.operators.ordering import split_by_range
from tillwise.operators.scaling import Scaling
from tillwise.plans import features, segmentation
from tillwise.plans.ledger import CustomerTotalsStore
from tillwise.queries.inputs import (
    AS_OF,
    REPLAY_BATCHES,
    rename_id_to_customer_id,
    customer_features,
)
from tillwise.sources.delimited import read_csv, write_csv
from tillwise.sources.tables import read_table, table_path
from tillwise.workspace import materialize, scratch_path

FIRST_SNAPSHOT_DATE = date(2023, 2, 1)


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten feature columns per customer, as written to the feature CSV."""
    lines_path = table_path(data_dir, "invoice_lines")
    return features.build_features(
        spark, lines_path, scratch_path(spark, "output"), AS_OF
    )


def rfm_features_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the RFM features from the point-of-sale CSV files."""
    files_df = read_table(spark, data_dir, "invoice_files")
    return features.build_features_from_files(
        files_df, scratch_path(spark, "output"), AS_OF
    )


def rfm_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge invoice files into the historical totals in batches and return the features."""
    store = CustomerTotalsStore(spark, scratch_path(spark, "ledger"), AS_OF)
    store.start_from(read_table(spark, data_dir, "invoice_lines"))
    files_df = read_table(spark, data_dir, "invoice_files")
    for batch_df in split_by_range(files_df, "arrived_at", REPLAY_BATCHES):
        store.merge(batch_df)
    return store.features()


def rfm_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill feature snapshots as of the start of each month in the business period."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    output_dir = scratch_path(spark, "output")
    return features.backfill_snapshots(
        lines_df, output_dir, FIRST_SNAPSHOT_DATE, AS_OF.date()
    )


def rfm_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's last purchase, count of lines with an invoice number and spend."""
    lines_df = read_table(spark, data_dir, "invoice_lines")
    return rfm.aggregate_customer_totals(invoices.clean_lines(lines_df, AS_OF))


def rfm_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency in days, frequency and monetary value from the customer totals."""
    return rfm.compute_rfm(rfm_aggregate(spark, data_dir), AS_OF)


def log1p_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RFM measures with an ln(1 + x) column for each."""
    return rfm.with_log_features(rfm_measures(spark, data_dir))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the raw measures to [0, 1] to show why the log transform is needed."""
    measures_df = materialize(rfm_measures(spark, data_dir), "measures")
    return Scaling.min_max(measures_df, rfm.RFM_COLUMNS).transform(measures_df)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the log-transformed measures to z-scores, as an alternative to min-max scaling."""
    log_df = materialize(log1p_features(spark, data_dir), "logs")
    scaled_df = Scaling.standard(log_df, rfm.LOG_COLUMNS).transform(log_df)
    return scaled_df.selectExpr(
        "customer_id", *(f"{m}_log_scaled AS {m}_z" for m in rfm.RFM_COLUMNS)
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer totals to CSV with a header and read them back."""
    totals_df = rfm_aggregate(spark, data_dir)
    path = scratch_path(spark, "export")
    write_csv(totals_df, path)
    return read_csv(spark, path, totals_df.schema)


def feature_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature CSV and read it back as input points for segmentation."""
    path = scratch_path(spark, "features")
    write_csv(customer_features(spark, data_dir), path)
    points_df = rename_id_to_customer_id(segmentation.read_points(spark, path))
    feature_exprs = (
        f"features[{index}] AS {name}" for index, name in enumerate(rfm.SCALED_COLUMNS)
    )
    return points_df.selectExpr("customer_id", *feature_exprs)


def rfm_distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dispersion, exact quartiles and skewness for the raw, log and scaled features."""
    return rfm_reports.distribution_profile(customer_features(spark, data_dir))


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign RFM quintile scores from 1 to 5 using exact ranks across all customers."""
    return rfm_reports.quintile_scores(
        materialize(rfm_measures(spark, data_dir), "measures")
    )


def approx_rfm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles 1 to 99 for each RFM measure."""
    return rfm_reports.approximate_percentiles(rfm_measures(spark, data_dir))

"""Queries that run each streaming job to completion on a table replayed as a stream."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.execution import create_local_df
from tillwise.plans.catalog import TermStatistics
from tillwise.queries.clustering import CENTRE_SCHEMA
from tillwise.queries.inputs import (
    AS_OF,
    REPLAY_BATCHES,
    CAMPAIGN_USER,
    REPORTING_USER,
    customer_points,
    fit_product_vectors,
    create_registry_from_saved_models,
    load_saved_model,
    load_saved_wordpiece,
)
from tillwise.sources.tables import read_table, table_path
from tillwise.streaming.catalog import LookupService, start_change_merge
from tillwise.streaming.invoices import InvoiceIngest, RunningTotals, SegmentAssignment
from tillwise.streaming.runner import (
    replay,
    replay_in_doubling_batches,
    replay_in_order,
)
from tillwise.streaming.segments import OnlineKMeans, RequestProcessor
from tillwise.workspace import scratch_path

MIN_KMEANS_BATCHES = 4


def _replay_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay(spark, table_path(data_dir, table_name), REPLAY_BATCHES)


def stream_invoice_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the invoice file stream and return the cleaned, deduplicated lines."""
    job = InvoiceIngest(spark, scratch_path(spark, "ingest"))
    job.start(_replay_table(spark, data_dir, "invoice_files")).awaitTermination()
    return job.lines()


def stream_rfm_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the invoice line stream and return the stored totals for each customer."""
    job = RunningTotals(spark, scratch_path(spark, "totals"), AS_OF)
    job.start(_replay_table(spark, data_dir, "invoice_lines")).awaitTermination()
    return job.totals()


def stream_segment_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new reporting segment of each customer in the streamed invoice files."""
    job = SegmentAssignment(spark, scratch_path(spark, "segments"), AS_OF)
    model = load_saved_model(spark, data_dir, REPORTING_USER)
    job.start_from(read_table(spark, data_dir, "invoice_lines"), model)
    job.start(_replay_table(spark, data_dir, "invoice_files")).awaitTermination()
    return job.segments()


def stream_kmeans_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the campaign model from the customer stream and return its centres and weights."""
    schema = f"{CENTRE_SCHEMA}, weight bigint"
    initial_model = load_saved_model(spark, data_dir, CAMPAIGN_USER)
    if initial_model is None:
        return create_local_df(spark, [], schema)
    job = OnlineKMeans(spark, scratch_path(spark, "kmeans"))
    job.start_from(initial_model)
    # Start with small batches so that few points are assigned to centres far from convergence.
    for customers in replay_in_doubling_batches(
        customer_points(spark, data_dir), "id", MIN_KMEANS_BATCHES
    ):
        job.start(customers).awaitTermination()
    centres, weights = job.model()
    clusters = zip(centres.numbers, centres.positions, weights)
    return create_local_df(
        spark,
        [(cluster_id, *centre, weight) for cluster_id, centre, weight in clusters],
        schema,
    )


def stream_segment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each queued k-means request, using the model active at that point."""
    registry = create_registry_from_saved_models(spark, data_dir)
    points = customer_points(spark, data_dir)
    job = RequestProcessor(scratch_path(spark, "queue"), registry, points)
    requests = read_table(spark, data_dir, "segment_requests")
    job.start(
        replay_in_order(requests, "request_id", REPLAY_BATCHES)
    ).awaitTermination()
    return job.answers()


def stream_similar_product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the lookup request stream and return one stored response per request."""
    job = LookupService(spark, scratch_path(spark, "lookups"))
    requests = _replay_table(spark, data_dir, "lookup_requests")
    candidates = fit_product_vectors(spark, data_dir).candidates()
    job.start(
        requests, candidates, read_table(spark, data_dir, "products")
    ).awaitTermination()
    return job.answers()


def stream_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the catalogue change stream and return the stored document frequencies."""
    statistics = TermStatistics(
        spark, scratch_path(spark, "terms"), load_saved_wordpiece(spark, data_dir)
    )
    statistics.start_from(read_table(spark, data_dir, "products"))
    changes = _replay_table(spark, data_dir, "product_changes")
    start_change_merge(statistics, changes).awaitTermination()
    return statistics.terms()

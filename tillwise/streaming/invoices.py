"""Streaming jobs that build clean lines, customer totals and segments from invoice data.

Duplicates can arrive arbitrarily late and late data is never dropped, so there is no watermark.
The deduplication state holds a 16-byte digest per distinct sale rather than the full line.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.numbers import fingerprint
from tillwise.joins import lookup_join
from tillwise.operators import invoices, rfm
from tillwise.operators.clustering.centres import Centres
from tillwise.operators.scaling import Scaling
from tillwise.operators.segment_reports import fit_scaling, segment_totals
from tillwise.plans.ledger import CustomerTotalsStore
from tillwise.sources import files
from tillwise.sources.invoice_exports import scan_exports
from tillwise.sources.invoice_files import (
    PROVENANCE_COLUMNS,
    get_accepted_lines,
    scan_invoice_files,
)
from tillwise.sources.versions import VersionedFolder
from tillwise.streaming.runner import start_stream


class InvoiceIngest:
    """Ingests incoming CSV files into a table of clean, deduplicated invoice lines.

    Reads till files by default. With ``by_header``, reads exports, which have string codes and
    arbitrary columns.
    """

    def __init__(self, spark: SparkSession, folder: str, by_header: bool = False):
        self.store = VersionedFolder(spark, folder)
        self._scan = scan_exports if by_header else scan_invoice_files

    def start(self, files_df: DataFrame, every: str | None = None) -> StreamingQuery:
        records_df = self._scan(files_df)
        data_columns = [
            name for name in records_df.columns if name not in PROVENANCE_COLUMNS
        ]
        validated_df = invoices.validate_records(records_df)
        is_invalid = isnotnull("error")
        # Include the source position in the key of invalid records so that all are quarantined.
        source_position = when(is_invalid, struct("file_id", "record_no"))
        deduplicated_df = (
            validated_df.where(is_invalid | invoices.is_sale())
            .withColumn("digest", fingerprint(*data_columns, source_position))
            .dropDuplicates(["digest"])
            .select(*records_df.columns)
        )
        return start_stream(deduplicated_df, self.store.path, self._append, every=every)

    def _append(self, records_df: DataFrame, batch_id: int) -> None:
        tables = {
            "lines": invoices.get_priced_sales(get_accepted_lines(records_df)),
            "quarantine": records_df.where(isnotnull("error")),
        }
        self.store.commit(tables, version=batch_id)

    def lines(self) -> DataFrame:
        return self.store.appended("lines")

    def quarantine(self) -> DataFrame:
        return self.store.appended("quarantine")


class RunningTotals:
    """Maintains each customer's latest purchase, line count and spend from typed invoice lines."""

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime | None = None):
        self.store = VersionedFolder(spark, folder)
        self.as_of = as_of

    def start(self, lines_df: DataFrame, every: str | None = None) -> StreamingQuery:
        keyed_df = lines_df.withColumn("digest", fingerprint(*lines_df.columns))
        sales_df = invoices.get_priced_sales(keyed_df, self.as_of).select(
            "digest", *rfm.SALE_COLUMNS
        )
        totals_df = rfm.aggregate_customer_totals(sales_df.dropDuplicates(["digest"]))
        return start_stream(
            totals_df,
            self.store.path,
            self._upsert,
            output_mode="update",
            every=every,
            read_once=True,
        )

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.store.versions():
            # A retried batch adds no version, but must still be evaluated for Spark to save state.
            updates_df.write.save(format="noop", mode="append")
        self.store.commit({"totals": updates_df}, version=batch_id)
        self.store.compact("totals", "customer_id")

    def totals(self) -> DataFrame:
        return self.store.upserted("totals", "customer_id")


class SegmentAssignment:
    """Reassigns customers to segments as files arrive, using a fixed scaling and model."""

    def __init__(self, spark: SparkSession, folder: str, as_of: datetime):
        self.ledger = CustomerTotalsStore(spark, files.join(folder, "ledger"), as_of)
        self.store = VersionedFolder(spark, folder)
        self.as_of = as_of

    def start_from(self, history_df: DataFrame, model: Centres | None) -> None:
        """Save the historical totals, their scaling and the model, unless already initialized."""
        self.ledger.start_from(history_df)
        if not self.store.versions():
            scaling = fit_scaling(self.ledger.changed_totals(0), self.as_of)
            settings = {"scaling": scaling.columns, "model": model and model.state()[1]}
            empty_df = self._assign(self.ledger.changed_totals(0).limit(0), settings)
            self.store.commit({"segments": empty_df}, settings)

    def start(self, files_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_stream(files_df, self.store.path, self._upsert, every=every)

    def _upsert(self, files_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        self.ledger.merge(files_df, version)
        updates_df = self._assign(
            self.ledger.changed_totals(version), self.store.settings(0)
        )
        self.store.commit({"segments": updates_df}, version=version)
        self.store.compact("segments", "customer_id")

    def _assign(self, totals_df: DataFrame, settings: dict) -> DataFrame:
        scaling = Scaling(settings["scaling"])
        model = settings["model"] and Centres.restore({}, settings["model"])
        history_df = self.ledger.changed_totals(0).join(
            totals_df.select("customer_id"), "customer_id", "left_semi"
        )
        previous_df = segment_totals(history_df, self.as_of, scaling, model)
        previous_df = previous_df.selectExpr(
            "customer_id", "cluster_no AS previous_cluster"
        )
        return (
            segment_totals(totals_df, self.as_of, scaling, model)
            .join(previous_df, "customer_id", "left")
            .select("customer_id", *rfm.RFM_COLUMNS, "previous_cluster", "cluster_no")
        )

    def segments(self) -> DataFrame:
        """Return the previous and current segment of each customer the stream added lines for."""
        return self.store.upserted("segments", "customer_id")

    def segmented_lines(self) -> DataFrame:
        """Return the clean lines added by exports, joined to each customer's current segment."""
        segments_df = self.segments().select("customer_id", "cluster_no")
        return lookup_join(
            self.ledger.added_lines(), segments_df, ["customer_id"], "invoice_no"
        )

"""Customer totals updated incrementally from file batches, without recomputing history."""

from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, year
from pyspark.sql.types import StructType

from tillwise.execution import collect_bounded, run_concurrently
from tillwise.functions.numbers import fingerprint
from tillwise.joins import broadcast_or_shuffle, shuffle_if_large
from tillwise.operators import invoices, rfm
from tillwise.sources.delimited import as_struct
from tillwise.sources.invoice_exports import (
    EXPORT_SCHEMA,
    EXTRA_COLUMNS_FIELD,
    scan_exports,
)
from tillwise.sources.invoice_files import (
    INVOICE_SCHEMA,
    get_accepted_lines,
    scan_invoice_files,
)
from tillwise.sources.versions import VersionedFolder
from tillwise.workspace import materialize

# Two-digit years cover 1,200 months, plus one bucket for lines without a date.
_MAX_MONTHS = 1_201
_SALE_COLUMNS = ("digest", "month", *rfm.SALE_COLUMNS)


class CustomerTotalsStore:
    """Versioned store of per-customer totals and the state needed to deduplicate invoice lines.

    Version 0 is the initial history load, and each later version is one batch of files. A version
    holds its new ``sales`` with their digests, the changed customers' ``totals``, its
    ``quarantine`` and its ``files``. Commits are atomic, so a batch is never partially merged.

    If the history has the seven-column point-of-sale schema with numeric stock codes, incoming
    files must match it. Otherwise they are parsed as exports using their headers, and each batch
    also stores its new valid ``lines``.

    ``as_of`` must not decrease between runs, because lines cannot be removed from the totals.
    """

    def __init__(self, spark: SparkSession, path: str, as_of: datetime):
        self.store = VersionedFolder(spark, path)
        self.as_of = as_of
        if self.store.versions() and as_of.isoformat() < (
            stored_as_of := self.store.settings()["as_of"]
        ):
            raise ValueError(
                f"the totals in {path} already count the lines up to {stored_as_of}"
            )

    def start_from(self, history: DataFrame) -> None:
        """Initialize the totals from historical invoice lines. No-op if already initialized."""
        if self.store.versions():
            return
        draft = self.store.draft()
        schema = _comparison_schema(history)
        rejected = invoices.get_invalid_date_lines(
            history, self.as_of
        ).withColumnRenamed("reason", "error")

        def write_sales_and_totals() -> None:
            sales = draft.write(
                "sales", _sort_by_month(self._distinct_sales(history, schema))
            )
            draft.write("totals", rfm.aggregate_customer_totals(sales))

        run_concurrently(
            self.store.spark,
            write_sales_and_totals,
            partial(draft.write, "quarantine", rejected),
        )
        draft.commit({"as_of": self.as_of.isoformat(), "layout": schema.jsonValue()})

    def merge(self, batch_files: DataFrame, version: int | None = None) -> None:
        """Merge a batch of files idempotently, skipping previously merged files and lines."""
        versions = self.store.versions()
        if version in versions:
            return
        if len(versions) > 1:
            batch_files = batch_files.join(self.merged_files(), "file_id", "left_anti")
        schema = self._layout
        is_export = EXTRA_COLUMNS_FIELD in self._layout.names
        records = (
            scan_exports(batch_files, schema)
            if is_export
            else scan_invoice_files(batch_files)
        )
        records, draft = materialize(records, "records"), self.store.draft(version)

        def write_sales_and_totals() -> None:
            sales = self._distinct_sales(
                get_accepted_lines(records), schema, whole=is_export
            )
            new_sales = self._unseen(materialize(sales, "sales"))
            if is_export:
                new_sales = draft.write("lines", new_sales)
            new_sales = draft.write(
                "sales", _sort_by_month(new_sales.select(*_SALE_COLUMNS))
            )
            stored_totals = self.store.upserted(
                "totals", "customer_id", among=new_sales
            )
            draft.write(
                "totals",
                rfm.combine_totals(
                    stored_totals.union(rfm.aggregate_customer_totals(new_sales))
                ),
            )

        run_concurrently(
            self.store.spark,
            write_sales_and_totals,
            partial(
                draft.write,
                "quarantine",
                invoices.get_invalid_records(records, self.as_of),
            ),
            partial(
                draft.write,
                "files",
                batch_files.select("file_id", "file_name", "arrived_at"),
            ),
        )
        draft.commit({"as_of": self.as_of.isoformat()})
        self.store.compact("totals", "customer_id")
        self.store.bundle("sales", "month")
        self.store.bundle("files", "file_id")

    def totals(self) -> DataFrame:
        return self.store.upserted("totals", "customer_id")

    def changed_totals(self, version: int) -> DataFrame:
        """Return the totals of the customers updated in ``version``, as of that version."""
        return self.store.table("totals", version)

    def features(self) -> DataFrame:
        """Return the ten feature columns, scaled across all customers."""
        return rfm.features_from_totals(self.totals(), self.as_of)

    def merged_files(self) -> DataFrame:
        return self.store.appended("files")

    def quarantine(self) -> DataFrame:
        return self.store.appended("quarantine")

    def added_lines(self) -> DataFrame:
        """Return the valid, deduplicated lines ingested from exports since the initial load."""
        return self.store.appended("lines").drop("digest", "month")

    @cached_property
    def _layout(self) -> StructType:
        schema_json = self.store.settings(0).get("layout")
        return (
            StructType.fromJson(schema_json)
            if schema_json
            else as_struct(INVOICE_SCHEMA)
        )

    def _distinct_sales(
        self, lines: DataFrame, schema: StructType, whole: bool = False
    ) -> DataFrame:
        """Return deduplicated sales keyed by a row digest. Set ``whole`` to keep all columns."""
        lines = lines.withColumns(
            dict.fromkeys({*schema.names} - {*lines.columns}, lit(None))
        )
        lines = lines.select(
            *(col(field.name).cast(field.dataType) for field in schema)
        )
        hashed_lines = lines.withColumn("digest", fingerprint(*lines.columns))
        month = coalesce(year("invoice_ts") * 100 + F.month("invoice_ts"), lit(0))
        sales = invoices.get_priced_sales(hashed_lines, self.as_of).withColumn(
            "month", month
        )
        return (sales if whole else sales.select(*_SALE_COLUMNS)).distinct()

    def _unseen(self, sales: DataFrame) -> DataFrame:
        """Drop already stored sales. Semi-join first so a small batch never shuffles stored digests."""
        months = collect_bounded(
            sales.select("month").distinct(), _MAX_MONTHS, "months"
        )
        stored_sales = self.store.appended("sales").where(
            col("month").isin(months["month"].to_pylist())
        )
        duplicates = stored_sales.join(
            broadcast_or_shuffle(sales.select("digest")), "digest", "left_semi"
        )
        return shuffle_if_large(sales).join(duplicates, "digest", "left_anti")


def _comparison_schema(history: DataFrame) -> StructType:
    """Return the common schema used to compare historical and incoming lines."""
    invoice_schema = as_struct(INVOICE_SCHEMA)
    dtypes = dict(history.dtypes)
    if set(dtypes) == set(invoice_schema.names) and dtypes["stock_code"] != "string":
        return invoice_schema
    extra_fields = [
        field
        for field in history.schema
        if field.name not in (*invoice_schema.names, EXTRA_COLUMNS_FIELD)
    ]
    return StructType([*as_struct(EXPORT_SCHEMA), *extra_fields]).add(
        EXTRA_COLUMNS_FIELD, "string"
    )


def _sort_by_month(sales: DataFrame) -> DataFrame:
    """Sort each partition by month so Parquet statistics let reads skip months outside a batch."""
    return sales.sortWithinPartitions("month")

"""Versioned catalogue storage, incremental term statistics and catalogue exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from tillwise.execution import run_concurrently
from tillwise.operators import catalog
from tillwise.operators.ordering import with_row_index
from tillwise.operators.text.tokenizers import Tokenizer
from tillwise.operators.text.vectorizer import (
    count_terms,
    document_frequencies,
    smooth_idf,
)
from tillwise.sources.catalog_files import REQUIRED_COLUMNS
from tillwise.sources.delimited import read_csv, write_csv
from tillwise.sources.versions import VersionedFolder
from tillwise.workspace import materialize


def export_indexed(products: DataFrame, path: str) -> DataFrame:
    """Write the pruned catalogue as CSV with a leading contiguous ``row_index``; read it back."""
    indexed = with_row_index(catalog.drop_unused_columns(products), ["product_id"])
    write_csv(indexed, path)
    return read_csv(
        products.sparkSession, path, indexed.schema, null_markers=(), multiline=True
    )


class VersionedCatalog:
    """A catalogue stored as a snapshot plus one version per batch of changes.

    Deletes are kept as timestamped tombstones, so a late-arriving older update cannot undo them,
    and merging a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = VersionedFolder(spark, path)

    def start_from(self, products: DataFrame) -> None:
        if not self.store.versions():
            self.store.commit({"listings": catalog.snapshot_to_listings(products)})

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        existing = self.store.upserted("listings", "product_id", among=changes)
        self.store.commit(
            {"listings": catalog.get_effective_changes(changes, existing)},
            version=version,
        )
        self.store.compact("listings", "product_id")

    def products(self) -> DataFrame:
        return catalog.get_active_products(
            self.store.upserted("listings", "product_id")
        )


class TermStatistics:
    """Document frequencies maintained incrementally from catalogue changes.

    Each batch tokenizes only the listings it replaces or adds. Listings and changed terms are
    committed atomically to keep them consistent.
    """

    def __init__(self, spark: SparkSession, path: str, tokenizer: Tokenizer):
        self.store = VersionedFolder(spark, path)
        self.tokenizer = tokenizer

    def start_from(self, products: DataFrame) -> None:
        if self.store.versions():
            return
        tables = {
            "listings": catalog.snapshot_to_listings(
                products.select(*REQUIRED_COLUMNS)
            ),
            "terms": document_frequencies(count_terms(products, self.tokenizer)),
        }
        self.store.commit(tables, {"products": products.count()})

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        if version in self.store.versions():
            return
        existing = materialize(
            self.store.upserted("listings", "product_id", among=changes), "stored"
        )
        draft = self.store.draft(version)
        added = draft.write(
            "listings", catalog.get_effective_changes(changes, existing)
        )
        replaced = existing.join(added.select("product_id"), "product_id", "left_semi")
        signed_listings = added.withColumn("sign", lit(1)).unionByName(
            replaced.withColumn("sign", lit(-1))
        )
        signed_listings = catalog.get_active_products(signed_listings)
        counts = count_terms(signed_listings, self.tokenizer, "sign")
        term_deltas = counts.select(
            "sign", explode("counts.term").alias("term")
        ).groupBy("term")
        term_deltas = term_deltas.agg(F.sum("sign").alias("df")).where("df != 0")
        term_deltas, product_count_delta = run_concurrently(
            self.store.spark,
            lambda: materialize(term_deltas, "shifts"),
            lambda: signed_listings.agg(F.sum("sign")).first()[0] or 0,
        )
        terms = self.store.upserted("terms", "term", among=term_deltas).unionByName(
            term_deltas
        )
        draft.write("terms", terms.groupBy("term").agg(F.sum("df").alias("df")))
        draft.commit(
            {"products": self.store.settings()["products"] + product_count_delta}
        )
        self.store.compact("listings", "product_id")
        self.store.compact("terms", "term")

    def terms(self) -> DataFrame:
        """Return the ``df`` and ``idf`` of every term that occurs in at least one product."""
        active_terms = self.store.upserted("terms", "term").where("df > 0")
        return active_terms.select(
            "term", "df", smooth_idf(self.store.settings()["products"])
        )

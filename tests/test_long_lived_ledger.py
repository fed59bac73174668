"""Test that compaction limits the directories read after many batches and keeps deduplication."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.support import INVOICE_HEADER, assert_same_rows, make_deliveries_df
from tillwise.execution import create_local_df
from tillwise.plans.ledger import CustomerTotalsStore
from tillwise.sources import versions
from tillwise.sources.invoice_files import INVOICE_SCHEMA


@pytest.fixture(autouse=True)
def small_bundles(monkeypatch):
    monkeypatch.setattr(versions, "COMPACT_AFTER", 2)


def _count_input_dirs(df):
    return len({Path(file).parent for file in df.inputFiles()})


def test_compaction_is_tiered(spark, tmp_path):
    store = versions.VersionedFolder(spark, str(tmp_path))
    for batch_count in range(1, 8):
        store.commit({"rows": spark.range(batch_count - 1, batch_count)})
        store.bundle("rows", "id")
        assert_same_rows(store.appended("rows"), [(n,) for n in range(batch_count)])
        assert _count_input_dirs(store.appended("rows")) == batch_count.bit_count()


def test_lines_and_files_are_deduplicated_after_compaction(spark, tmp_path):
    totals_store = CustomerTotalsStore(spark, str(tmp_path), datetime(2025, 1, 1))
    history = [("A0", 1, "mug", 1, "3/7/24 9:05", 2.0, 7)]
    totals_store.start_from(create_local_df(spark, history, INVOICE_SCHEMA))
    for file_id, invoices in ((1, "A0 A1"), (2, "A0 A1 A2"), (1, "A3")):
        records = (f"{invoice},1,mug,1,3/7/24 9:05,2,7" for invoice in invoices.split())
        delivery_df = make_deliveries_df(spark, "\n".join([INVOICE_HEADER, *records]))
        totals_store.merge(
            delivery_df.withColumn("file_id", lit(file_id).cast("bigint"))
        )
    assert_same_rows(
        totals_store.totals().select("customer_id", "monetary"), [(7, 6.0)]
    )
    assert_same_rows(totals_store.merged_files().select("file_id"), [(1,), (2,)])
    assert (
        _count_input_dirs(totals_store.store.appended("sales"))
        == _count_input_dirs(totals_store.merged_files())
        == 1
    )

"""Test exports with text codes and extra columns, using synthetic and malformed records."""

import pytest

from tests.support import AS_OF, INVOICE_HEADER, assert_same_rows, make_deliveries_df
from tillwise.plans import features
from tillwise.sources.invoice_exports import read_export, scan_exports


def test_malformed_records_are_quarantined_and_large_ids_keep_precision(
    spark, tmp_path
):
    records = [
        "A1,1,a,1,3/7/24 9:05,2,9007199254740993.0",
        "A2,1,a,1,3/7/24 9:05,2.5e1,9007199254740992.0",
        "A3,1,a,three,3/7/24 9:05,2,5",
        "A4,1,a,1,3/7/24 9:05,2,50,7",
    ]
    (tmp_path / "sales.csv").write_text("\n".join([INVOICE_HEADER, *records]))
    features_df = features.build_features(
        spark, str(tmp_path / "sales.csv"), str(tmp_path), AS_OF
    )
    assert_same_rows(
        features_df["customer_id", "monetary"], [(2**53 + 1, 2.0), (2**53, 25.0)]
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "sales_quarantine"))[
        "raw", "reason"
    ]
    assert_same_rows(quarantine_df, zip(records[2:], ["bad_number", "field_count"]))


def test_missing_required_column_is_flagged_on_scan_and_raises_on_read(spark, tmp_path):
    records_df = scan_exports(
        make_deliveries_df(spark, "InvoiceNo,Quantity\nA1,2", "", INVOICE_HEADER)
    )
    assert_same_rows(records_df["file_id", "error"], [(1, "missing_column")] * 2)
    (tmp_path / "sales.csv").write_text(INVOICE_HEADER.replace("Quantity", "Amount"))
    with pytest.raises(ValueError, match="missing column.*quantity"):
        read_export(spark, str(tmp_path / "sales.csv"))

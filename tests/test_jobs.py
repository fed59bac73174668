"""End-to-end tests for the batch jobs: output files, quarantine tables, reruns and restarts."""

import csv
from datetime import datetime

import numpy as np
import pytest

from tests.support import (
    AS_OF,
    INVOICE_HEADER,
    REQUEST_SCHEMA,
    assert_same_rows,
    make_deliveries_df,
    make_points_df,
)
from tillwise.execution import create_local_df
from tillwise.operators.clustering.centres import Centres
from tillwise.plans import features, preprocess, segmentation
from tillwise.plans.catalog import VersionedCatalog
from tillwise.plans.ledger import CustomerTotalsStore
from tillwise.plans.models import ModelRegistry, SegmentModel
from tillwise.sources.invoice_files import INVOICE_SCHEMA
from tillwise.sources.versions import VersionNotFoundError

# Synthetic export with one extra column beyond the point-of-sale schema.
INVOICE_CSV = f"""{INVOICE_HEADER},Country
A1,S1,café mug,2,12/1/10 8:26,2.50,1,UK
A1,S1,café mug,2,12/1/10 8:26,2.50,1,UK
A1,S2,"7"" frame, oak",2,12/1/10 8:26,2.50,1,UK
A2,S1,float id,1,12/9/11 12:50,10.00,1.0,UK
C3,S1,return,-1,12/9/11 13:00,10.00,1,UK
A4,S3,midnight,3,6/1/11 0:00,4.00,2,UK
,S3,no invoice,1,5/1/11 9:05,8.00,2,UK
A5,S3,free,5,6/2/11 10:00,0,2,UK
A6,S4,no customer,1,7/1/11 10:00,3.00,,UK
A7,S4,last century,10,1/2/95 8:05,100.00,3,UK
A8,S4,no price,1,7/1/11 10:00,NaN,4,UK
A9,S4,bad date,1,yesterday,1,5,UK
A10,S4,future,1,1/1/12 0:00,1,6,UK
"""
CATALOG_CSV = """title,category1,category2,link
red shoe,fashion,shoes,x
red shoe,fashion,shoes,x
blue shoe,fashion,shoes,x
mug,home,kitchen,x
"""
INVOICE_LINES = [
    ("A1", 1, "mug", 2, "1/15/24 9:00", 1.5, 1),
    ("A2", 2, "cup", 1, "2/15/24 9:00", 4.0, 2),
    ("A3", 2, "cup", 1, "not a date", 4.0, 2),
]
CHANGE_SCHEMA = "change_id bigint, changed_at timestamp_ntz, is_deleted boolean, product_id int, title string"


def read_output_rows(output_dir, delimiter=","):
    parts = [path.read_text().splitlines() for path in output_dir.glob("part-*")]
    rows = [row for part in parts for row in csv.DictReader(part, delimiter=delimiter)]
    return sorted(rows, key=lambda row: list(row.values()))


def list_part_files(output_dir):
    return sorted(path.name for path in output_dir.glob("part-*"))


def test_read_points_allows_repeating_a_feature_column_for_weighting(spark, tmp_path):
    (tmp_path / "features.csv").write_text(
        "m,f,r,customer_id\n0.1,0.2,0.3,7\n0.1,,0.3,8"
    )
    points_df = segmentation.read_points(
        spark, str(tmp_path / "features.csv"), ["r", "f", "f"]
    )
    assert_same_rows(points_df, [(7, [0.3, 0.2, 0.2])])


def test_missing_column_error_includes_column_name(spark, tmp_path):
    create_local_df(spark, INVOICE_LINES, INVOICE_SCHEMA).drop(
        "quantity"
    ).write.parquet(str(tmp_path / "lines"))
    with pytest.raises(ValueError, match="missing column.*quantity"):
        features.build_features(spark, str(tmp_path / "lines"), str(tmp_path), AS_OF)


def test_reject_report_writes_rejected_lines_with_reason(spark, tmp_path):
    features.build_reject_report(
        create_local_df(spark, INVOICE_LINES + INVOICE_LINES[:1], INVOICE_SCHEMA),
        str(tmp_path),
        AS_OF,
    )
    rejected_df = spark.read.parquet(str(tmp_path / "removed_lines")).select(
        "invoice_no", "reason"
    )
    assert_same_rows(rejected_df, [("A1", "duplicate"), ("A3", "bad_date")])


def test_batch_merge_is_idempotent(spark, tmp_path):
    records = [
        "A1,1,mug,2,1/15/24 9:00,1.50,1.0",
        "A0,1,,1,1/1/23 0:00,7,1",
        "made-up damage",
    ]
    duplicate_and_late_csv = "\n".join([INVOICE_HEADER, *records])
    for first_id in (1, 1, 2):
        totals_store = CustomerTotalsStore(spark, str(tmp_path), AS_OF)
        totals_store.start_from(create_local_df(spark, INVOICE_LINES, INVOICE_SCHEMA))
        totals_store.merge(
            make_deliveries_df(spark, duplicate_and_late_csv, first_id=first_id)
        )
    expected = [
        (1, datetime(2024, 1, 15, 9), 2, 10.0),
        (2, datetime(2024, 2, 15, 9), 1, 4.0),
    ]
    assert_same_rows(totals_store.totals(), expected)
    assert_same_rows(totals_store.merged_files().select("file_id"), [(1,), (2,)])
    expected_errors = [(None, "bad_date"), (1, "field_count"), (2, "field_count")]
    assert_same_rows(
        totals_store.quarantine().select("file_id", "error"), expected_errors
    )
    with pytest.raises(ValueError, match="already count the lines up to 2025-01-01"):
        CustomerTotalsStore(spark, str(tmp_path), datetime(2024, 1, 1))


def test_restart_skips_completed_outputs_and_rebuilds_partial_ones(spark, tmp_path):
    create_local_df(spark, INVOICE_LINES, INVOICE_SCHEMA).write.parquet(
        str(tmp_path / "invoice_lines.parquet")
    )
    products_df = spark.range(2).selectExpr(
        "id product_id", "'mug' title", "'' category1", "'' category2"
    )
    products_df.write.parquet(str(tmp_path / "products.parquet"))
    output_dir = tmp_path / "out"
    dirs = str(tmp_path), str(output_dir), str(tmp_path / "models")
    assert preprocess.preprocess(spark, *dirs, AS_OF, jobs=["features"]) == ["features"]
    completed_files = list_part_files(output_dir / "invoice_lines_preprocessed")
    (output_dir / "candidates_tsv").mkdir()
    (output_dir / "candidates_tsv/part-0.csv").write_text("product_id\n7")

    assert preprocess.preprocess(spark, *dirs, AS_OF) == ["candidates"]
    assert preprocess.preprocess(spark, *dirs, AS_OF) == []
    assert list_part_files(output_dir / "invoice_lines_preprocessed") == completed_files
    report_df = preprocess.build_output_report(spark, str(output_dir))
    assert_same_rows(
        report_df, [("features", 2, 20), ("corpus", 6, 2), ("candidates", 2, 2)]
    )


def test_late_arriving_update_does_not_restore_deleted_product(spark, tmp_path):
    delete_df = create_local_df(
        spark, [(1, datetime(2024, 2, 1), True, 1, None)], CHANGE_SCHEMA
    )
    late_updates_df = create_local_df(
        spark,
        [(n, datetime(2024, 1, 1), False, n - 1, "new") for n in (2, 3)],
        CHANGE_SCHEMA,
    )
    catalog = VersionedCatalog(spark, str(tmp_path))
    catalog.start_from(
        create_local_df(spark, [(1, "old"), (2, "old")], "product_id int, title string")
    )
    for batch_df in (delete_df, late_updates_df, late_updates_df):
        catalog.merge(batch_df)
    assert_same_rows(catalog.products(), [(2, "new", 3)])


def test_registry_isolates_models_and_prevents_path_traversal(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    for algorithm, position in (
        ("kmeans", 1),
        ("agglomerative", 2),
        ("kmeans", 0.1 + 0.2),
    ):
        registry.save("crm", SegmentModel(algorithm, Centres.of([[position]])))
    assert registry.load("crm", "kmeans").predictor == Centres.of([[0.1 + 0.2]])
    assert registry.load("crm", "agglomerative").predictor == Centres.of([[2]])
    with pytest.raises(VersionNotFoundError, match="no spectral model"):
        registry.load("crm", "spectral")
    with pytest.raises(ValueError, match="unknown algorithm"):
        registry.load("crm", "../kmeans")
    unsafe_names = ("../crm", "", "crm\n", "a/b", "équipe nord")
    models = {name: Centres.of([[i]]) for i, name in enumerate(unsafe_names)}
    registry.import_centres(models)
    assert {name: registry.load(name).predictor for name in unsafe_names} == models
    with pytest.raises(ValueError, match="user name"):
        registry.save(None, SegmentModel("kmeans", Centres.of([[0]])))
    assert [path.parent for path in tmp_path.glob("*/*")] == [tmp_path / "models"] * 6


def test_records_rejected_requests_and_processes_valid_ones(spark, tmp_path):
    rows = [
        (1, "train", "crm", None, 1),
        (2, "train", "crm", "kmeans", None),
        (3, "train", "crm", None, 5),
        (4, "train", "../crm", None, 2),
        (5, "train", "crm", "mixture", 2),
        (6, "train", "crm", "dbscan", 2),
        (7, "score", "crm", None, None),
        (8, "score", "nobody", None, None),
    ]
    requests_df = create_local_df(spark, rows, REQUEST_SCHEMA)
    points_df = make_points_df(spark, [[0], [1], [4], [6]])
    registry = ModelRegistry(spark, str(tmp_path))
    (training,) = segmentation.process_training_requests(
        requests_df, points_df, registry, str(tmp_path), ["kmeans"]
    )
    assert training.model == registry.load("crm") and training.model.request_id == 2
    reasons = [
        "bad_cluster_count",
        "unsafe_user_name",
        "unknown_algorithm",
        "algorithm_not_served",
    ]
    rejected_df = spark.read.parquet(
        str(tmp_path / segmentation.REJECTED_REQUESTS_TABLE)
    ).select("request_id", "reason")
    assert_same_rows(rejected_df, enumerate(reasons, 3))

    responses = segmentation.process_scoring_requests(
        requests_df, points_df, registry, str(tmp_path)
    )
    expected = [
        (7, "crm", "ok", [2, 2], 0.653734),
        (8, "nobody", "no_model", None, None),
    ]
    assert_same_rows(responses, expected, tolerance=1e-6)
    labels_df = spark.read.parquet(str(tmp_path / segmentation.LABELS_TABLE))
    assert_same_rows(
        labels_df, [("crm", "kmeans", point_id, point_id // 2) for point_id in range(4)]
    )

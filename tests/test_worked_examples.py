"""Check reports on small synthetic inputs against hand-computed results."""

from datetime import date, datetime

from tests.support import (
    INVOICE_HEADER,
    assert_same_rows,
    make_deliveries_df,
    make_points_df,
)
from tillwise.execution import create_local_df
from tillwise.operators import drift, invoices
from tillwise.operators.clustering.agreement import compute_model_agreement
from tillwise.operators.clustering.centres import Centres
from tillwise.operators.products import CommonTermLimit, ProductVectors
from tillwise.operators.text.tokenizers import WordPiece
from tillwise.sources.invoice_files import scan_invoice_files

MEASURE_SCHEMA = "customer_id bigint, recency bigint, frequency bigint, monetary double"
# These two centres differ only in the monetary feature.
SPEND_CENTRES = Centres.of([[0, 0, 0], [0, 0, 1]])
INVOICE_LINES = [
    ("A1", 1, "mug", 1, "6/30/24 12:00", 1.0, 1),
    ("A2", 1, "mug", 1, "6/30/24 12:00", 1.0, 2),
    ("A3", 1, "mug", 99, "6/30/24 12:00", 1.0, 3),
    ("A4", 2, "cup", 1, "12/31/24 12:00", 99.0, 2),
]


def _fit_product_vectors(spark, titles, **options) -> ProductVectors:
    products_df = create_local_df(
        spark, enumerate(titles), "product_id bigint, title string"
    )
    products_df = products_df.selectExpr("*", "'' AS category1", "'' AS category2")
    return ProductVectors.fit(
        products_df, WordPiece({"mug": 0, "cup": 1, "red": 2}), **options
    )


def test_audit_reports_malformed_rows_and_empty_or_duplicate_files(spark):
    text = f"{INVOICE_HEADER}\nA,1,,1,3/7/24 9:05,1,1\nA,1,,1,soon,1,1\nbroken"
    files_df = make_deliveries_df(spark, text, "", text)
    timestamp = datetime(2024, 3, 7, 9, 5)
    assert_same_rows(
        invoices.audit_files(files_df, scan_invoice_files(files_df)),
        [
            (1, 2, 1, 1, timestamp, timestamp, None),
            (2, 0, 0, 0, None, None, None),
            (3, 2, 1, 1, timestamp, timestamp, 1),
        ],
    )


def test_drift_without_model_or_baseline(spark):
    baseline_date = date(2024, 1, 1)
    current_date = date(2024, 2, 1)
    rows = [(baseline_date, 1, 1, 1, 1.0), (baseline_date, 2, 3, 1, 2.0)]
    rows += [(current_date, n, n, 1, 9.0 if n == 1 else 2.0) for n in (1, 2, 3, 4)]
    snapshots_df = create_local_df(spark, rows, f"as_of date, {MEASURE_SCHEMA}")
    expected = [(current_date, 4, 2, 0.25, 0.0, 0.5, None, None)]
    assert_same_rows(drift.monitor_drift(snapshots_df, baseline_date, None), expected)
    assert drift.monitor_drift(snapshots_df, date(2023, 12, 1), SPEND_CENTRES).isEmpty()


def test_agreement_for_relabelled_and_different_models(spark):
    centres_by_model = {"a": [[0], [5]], "b": [[5], [0]], "c": [[0], [1]]}
    models = {name: Centres.of(centres) for name, centres in centres_by_model.items()}
    points_df = make_points_df(spark, [[0], [1], [4], [6]])
    expected = [
        ("a", "b", 2, 2, 2, 1.0),
        ("a", "c", 2, 3, 1, 0.0),
        ("b", "c", 2, 3, 1, 0.0),
    ]
    assert_same_rows(compute_model_agreement(points_df, models), expected)
    assert compute_model_agreement(points_df, {}).isEmpty()


def test_common_term_generates_no_candidates(spark):
    titles = ["red mug", "red mug", "red cup", "red"]
    limit = CommonTermLimit(share=0.5)
    candidates_df = _fit_product_vectors(spark, titles, limit=limit).candidates(
        fill=False
    )
    assert_same_rows(candidates_df, [(0, 1, 1, 1.0), (1, 1, 0, 1.0)])


def test_suggests_missing_category_by_neighbour_vote(spark):
    labels = enumerate([None, "mugs", "mugs", "pans", None])
    labels = create_local_df(spark, labels, "product_id bigint, label string")
    suggestions_df = _fit_product_vectors(spark, ["mug"] * 4 + ["cup"]).suggest_labels(
        labels
    )
    assert_same_rows(suggestions_df, [(0, "mugs", 2 / 3, 3), (4, None, None, 0)])

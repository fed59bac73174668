"""Test that each streaming job recovers on restart after crashing just after a batch commit."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    AS_OF,
    INVOICE_HEADER,
    REQUEST_SCHEMA,
    assert_same_rows,
    make_points_df,
)
from tillwise.execution import create_local_df
from tillwise.operators.clustering.centres import Centres
from tillwise.operators.text.tokenizers import WordPiece
from tillwise.plans.catalog import TermStatistics
from tillwise.plans.models import ModelRegistry
from tillwise.sources.invoice_files import INVOICE_SCHEMA
from tillwise.sources.tables import stream_raw_files
from tillwise.sources.versions import Draft
from tillwise.streaming.catalog import LookupService, start_change_merge
from tillwise.streaming.invoices import InvoiceIngest, RunningTotals, SegmentAssignment
from tillwise.streaming.runner import stream_folder
from tillwise.streaming.segments import (
    REQUESTS_PER_PAGE,
    OnlineKMeans,
    RequestProcessor,
)

MUG_LINE = ("A1", 1, "mug", 2, "12/15/24 9:00", 1.5, 1)
LATE_LINE = ("A0", 1, "mug", 1, "1/1/23 9:00", 7.0, 1)
OTHER_CUSTOMER_LINE = ("A2", 2, "cup", 1, "2/15/24 9:00", 2.0, 2)


@pytest.fixture
def crash_and_resume(monkeypatch):
    def run(start_query):
        original_commit = Draft.commit

        def commit_and_crash(*args):
            original_commit(*args)
            raise OSError("made-up crash")

        with monkeypatch.context() as patch:
            patch.setattr(Draft, "commit", commit_and_crash)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture
def arriving(spark, tmp_path):
    def make_stream(schema, *batches):
        for rows in batches:
            batch_df = create_local_df(spark, rows, schema)
            batch_df.coalesce(1).write.parquet(str(tmp_path / "inbox"), mode="append")
        return stream_folder(batch_df, str(tmp_path / "inbox"), 1)

    return make_stream


@pytest.fixture
def till_files(spark, tmp_path):
    (tmp_path / "tills").mkdir()
    for name, lines in (
        ("a", [MUG_LINE, ("broken",)]),
        ("b", [MUG_LINE, LATE_LINE, ("broken",)]),
    ):
        records = [INVOICE_HEADER, *(",".join(map(str, line)) for line in lines)]
        (tmp_path / f"tills/{name}.csv").write_text("\n".join(records))
    return stream_raw_files(spark, str(tmp_path / "tills"), 1)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "state")


def test_ingest(spark, folder, till_files, crash_and_resume):
    crash_and_resume(lambda: InvoiceIngest(spark, folder).start(till_files))
    job = InvoiceIngest(spark, folder)
    assert_same_rows(
        job.lines().select("invoice_no", "order_amount"), [("A1", 3.0), ("A0", 7.0)]
    )
    assert_same_rows(job.quarantine().select("file_name"), [("a.csv",), ("b.csv",)])


def test_running_totals(spark, folder, arriving, crash_and_resume):
    lines = arriving(
        INVOICE_SCHEMA, [MUG_LINE, OTHER_CUSTOMER_LINE], [MUG_LINE, LATE_LINE]
    )
    crash_and_resume(lambda: RunningTotals(spark, folder).start(lines))
    expected = [
        (1, datetime(2024, 12, 15, 9), 2, 10.0),
        (2, datetime(2024, 2, 15, 9), 1, 2.0),
    ]
    assert_same_rows(RunningTotals(spark, folder).totals(), expected)


def test_segment_assignment(spark, folder, till_files, crash_and_resume):
    job = SegmentAssignment(spark, folder, AS_OF)
    job.start_from(
        create_local_df(spark, [LATE_LINE, OTHER_CUSTOMER_LINE], INVOICE_SCHEMA),
        Centres.of([[0, 0, 1], [1, 0, 1]]),
    )
    crash_and_resume(lambda: SegmentAssignment(spark, folder, AS_OF).start(till_files))
    assert_same_rows(job.segments(), [(1, 17, 2, 10.0, 1, 0)])


def test_online_kmeans(spark, folder, arriving, crash_and_resume):
    points = arriving(
        "features array<double>", [([1.0],), ([9.0],)], [([2.0],), ([3.0],)]
    )
    job = OnlineKMeans(spark, folder)
    job.start_from(Centres.of([[0], [10], [99]]))
    crash_and_resume(lambda: OnlineKMeans(spark, folder).start(points))
    centres, weights = job.model()
    assert centres == Centres.of([[2], [9], [99]]) and weights.tolist() == [3, 1, 0]


@pytest.mark.parametrize("page", [1, REQUESTS_PER_PAGE])
def test_request_queue(
    spark, tmp_path, folder, arriving, crash_and_resume, monkeypatch, page
):
    monkeypatch.setattr("tillwise.streaming.segments.REQUESTS_PER_PAGE", page)
    first_batch = [(2, "train", "crm", None, 2), (1, "score", "crm", None, None)]
    requests = arriving(REQUEST_SCHEMA, first_batch, [(3, "score", "crm", None, None)])
    registry = ModelRegistry(spark, str(tmp_path))
    points = make_points_df(spark, [[0], [1], [4], [6]])
    crash_and_resume(lambda: RequestProcessor(folder, registry, points).start(requests))
    model = (2, [[0.5], [5.0]], 0.653734)
    expected = [
        (1, "no_model", None, None, None),
        (2, "trained", *model),
        (3, "scored", *model),
    ]
    assert_same_rows(
        RequestProcessor(folder, registry, points).answers(), expected, tolerance=1e-6
    )


def test_lookups(spark, folder, arriving, crash_and_resume):
    requests = arriving(
        "request_id bigint, product_id bigint", [(1, 7), (2, None)], [(1, 7), (3, 9)]
    )
    products = create_local_df(
        spark, [(7, "mug"), (8, None)], "product_id bigint, title string"
    )
    products = products.selectExpr("*", "'' AS category1", "'' AS category2")
    candidates = create_local_df(
        spark, [(7, 1, 8)], "product_id bigint, rank int, candidate_id bigint"
    )
    crash_and_resume(
        lambda: LookupService(spark, folder).start(requests, candidates, products)
    )
    expected = [
        (1, 7, "ok", [8], [None]),
        (2, None, "invalid", [], []),
        (3, 9, "unknown", [], []),
    ]
    assert_same_rows(LookupService(spark, folder).answers(), expected)


def test_term_frequencies(spark, folder, arriving, crash_and_resume):
    product_schema = (
        "product_id bigint, title string, category1 string, category2 string"
    )
    update = (1, datetime(2024, 2, 1), False, 1, "cup", None, None)
    stale_delete = (2, datetime(2024, 1, 1), True, 1, None, None, None)
    change_schema = f"change_id bigint, changed_at timestamp_ntz, is_deleted boolean, {product_schema}"
    changes = arriving(change_schema, [update], [update, stale_delete])
    statistics = TermStatistics(spark, folder, WordPiece({"mug": 0, "cup": 1}))
    statistics.start_from(
        create_local_df(
            spark, [(1, "mug", None, None), (2, "cup", None, None)], product_schema
        )
    )
    crash_and_resume(lambda: start_change_merge(statistics, changes))
    assert_same_rows(statistics.terms(), [("cup", 2, 1.0)])

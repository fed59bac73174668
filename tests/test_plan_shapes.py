"""Check that physical plans retain the properties the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import AS_OF, INVOICE_HEADER, make_deliveries_df
from tillwise import execution, joins
from tillwise.frames import top_k_per_group
from tillwise.operators.text.vectorizer import Vectorizer
from tillwise.plans.ledger import CustomerTotalsStore
from tillwise.queries import clustering, features
from tillwise.sources.invoice_files import get_accepted_lines, scan_invoice_files
from tillwise.sources.tables import write_table
from tillwise.workspace import materialize

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8_000
NO_BROADCAST_OR_SKEW_HANDLING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    for name, value in NO_BROADCAST_OR_SKEW_HANDLING.items():
        spark.conf.set(name, value)
    yield
    for name in NO_BROADCAST_OR_SKEW_HANDLING:
        spark.conf.unset(name)


def test_rfm_aggregate_uses_one_filtered_scan_and_two_shuffles(
    spark, data_dir, plan_of
):
    plan = plan_of(features.rfm_aggregate(spark, data_dir))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2
    assert "PushedFilters: [IsNotNull" in plan and "partial_sum" in plan


def test_kmeans_predict_avoids_shuffles_and_python_udfs(spark, data_dir, plan_of):
    plan = plan_of(clustering.kmeans_predict(spark, data_dir))
    assert not re.search("Exchange|Python|Arrow|is_new", plan)


def test_multi_model_predict_codegen_stays_under_jit_limit(spark, data_dir, plan_of):
    code = plan_of(clustering.kmeans_predict(spark, data_dir), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < HUGE_METHOD_LIMIT
    )


def test_skewed_invoice_files_are_balanced_across_partitions(spark, tmp_path):
    texts = [
        INVOICE_HEADER + "\nA1,1,mug,1,,2,7" * num_records
        for num_records in (300, *[1] * 11)
    ]
    deliveries = write_table(
        make_deliveries_df(spark, *texts).repartition(6), str(tmp_path)
    )
    partition_counts = (
        scan_invoice_files(deliveries).groupBy(spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_counts.collect()) < 120


def test_large_batch_digests_are_not_broadcast(spark, tmp_path, plan_of, monkeypatch):
    totals_store = CustomerTotalsStore(spark, str(tmp_path), AS_OF)
    history = make_deliveries_df(spark, INVOICE_HEADER + "\nA1,1,mug,1,3/7/24 9:05,2,7")
    totals_store.start_from(get_accepted_lines(scan_invoice_files(history)))
    batch = totals_store.store.table("sales")
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", plan_of(totals_store._unseen(batch))
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    assert not re.search(
        "BroadcastHashJoin.*LeftSemi", plan_of(totals_store._unseen(batch))
    )
    assert totals_store._unseen(batch).count() == 0


def test_top_k_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).withColumn("team", col("id") > 5)
    assert re.search(
        r"WindowGroupLimit.*Partial", plan_of(top_k_per_group(df, ["team"], ["id"], 3))
    )


def test_join_salts_term_shared_by_all_products(spark, plan_of, as_if_large):
    counts_expr = "array(struct('mug' AS term, 1L AS term_count)) AS counts"
    counts = materialize(
        spark.range(9_000).selectExpr("id AS product_id", counts_expr), "counts"
    )
    vectors = Vectorizer.fit(counts, 9_000).transform(counts)
    assert [row["weights"] for row in vectors.collect()] == [[1.0]] * 9_000
    assert re.search(r"hashpartitioning\(term#\d+, _part", plan_of(vectors))


@pytest.mark.parametrize("terms", [0, 1], ids=["no term", "a dropped term"])
def test_join_salts_out_of_vocabulary_hot_key(spark, plan_of, as_if_large, terms):
    counts_expr = (
        f"slice(array(struct('mug' AS term, 1L AS term_count)), 1, {terms}) AS counts"
    )
    counts = materialize(
        spark.range(9_000).selectExpr("id AS product_id", counts_expr), "counts"
    )
    vectors = Vectorizer.fit(counts, 9_000, max_df=10).transform(counts)
    assert re.search(r"hashpartitioning\(term#\d+, _part", plan_of(vectors))
    assert [row["weights"] for row in vectors.collect()] == [[]] * 9_000


def test_large_file_is_split_at_scan_without_shuffle(
    spark, tmp_path, plan_of, monkeypatch
):
    table = write_table(
        spark.range(1_000, numPartitions=1), str(tmp_path / "one large file")
    )
    assert "Exchange" in plan_of(execution.spread(table))
    monkeypatch.setattr(execution, "BYTES_PER_TASK", 100)
    assert "Exchange" not in plan_of(execution.spread(table))
    assert execution.estimate_task_count(table) > spark.sparkContext.defaultParallelism

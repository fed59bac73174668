import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, collect_rows
from tillwise.execution import get_input_bytes
from tillwise.joins import salted_join
from tillwise.tasks import map_group_batches


@pytest.fixture
def unaided(spark):
    """Return a session with automatic broadcast joins and AQE skew handling disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_and_null_keys_across_partitions(unaided, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    skewed_df = unaided.range(30_000).selectExpr("id", key_expr)
    lookup_df = unaided.range(20_000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert (
        max(n for _, n in collect_rows(joined_df.groupBy(spark_partition_id()).count()))
        < 5_000
    )


def test_salted_join_matches_hot_keys_across_int_and_bigint(unaided):
    skewed_df = unaided.range(3_000).selectExpr("id", "int(id % 2) AS key")
    lookup_df = unaided.range(2).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], "id"),
        skewed_df.join(lookup_df, "key"),
    )


def test_map_group_batches_does_not_split_small_groups(spark):
    def compute_group_sizes(batch: pa.Table, group_ids: np.ndarray):
        yield pa.table({"size": np.bincount(group_ids)})

    df = spark.range(70_000).selectExpr("id div 14 AS one", "int(id % 2) AS other")
    sizes_df = map_group_batches(
        df, ["one", "other"], compute_group_sizes, "size bigint"
    )
    assert collect_rows(sizes_df.groupBy("size").count()) == [(7, 10_000)]


def test_get_input_bytes_sums_all_input_files(spark, tmp_path):
    for row_count in (1, 50_000):
        spark.range(row_count).coalesce(1).write.parquet(str(tmp_path), mode="append")
    df = spark.read.parquet(str(tmp_path))
    total_bytes = sum(path.stat().st_size for path in tmp_path.glob("part-*"))
    assert (
        get_input_bytes(df)
        == get_input_bytes(df.union(df).where("id > 0"))
        == total_bytes
    )

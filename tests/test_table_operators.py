"""Test row indexing, range splits, scaling, date functions and connected components."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tests.support import assert_same_rows, collect_rows
from tillwise.execution import create_local_df
from tillwise.functions.dates import (
    parse_invoice_date,
    recency_days,
    timestamp_ntz_literal,
)
from tillwise.operators import ordering
from tillwise.operators.components import connected_components
from tillwise.operators.scaling import Scaling


@pytest.fixture
def many_partitions(spark):
    """Prevent AQE from coalescing small shuffles into a single partition."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_indexes_are_contiguous_across_partitions(spark, many_partitions):
    indexed_df = ordering.with_row_index(
        spark.range(0, 3000, 3).repartition(5), [desc("id")], start=1
    )
    assert_same_rows(indexed_df, enumerate(range(2997, -1, -3), 1))
    assert ordering.with_row_index(spark.range(0), ["id"]).count() == 0


def test_shuffled_index_depends_only_on_seed(spark):
    baseline, repartitioned, reseeded = (
        sorted(
            collect_rows(
                ordering.with_shuffled_index(
                    spark.range(200).repartition(num_partitions), "id", seed
                )
            )
        )
        for num_partitions, seed in ((1, 0), (6, 0), (1, 1))
    )
    assert baseline == repartitioned != reseeded


@pytest.mark.parametrize("max_local", [1, 100])
def test_clusters_are_numbered_by_min_member_id(spark, max_local):
    members = create_local_df(
        spark, [(7, 30), (8, 20), (7, 5), (9, 10)], "team bigint, id bigint"
    )
    assert_same_rows(
        ordering.assign_cluster_numbers(members, "team", "id", max_local),
        [(0, 7), (1, 9), (2, 8)],
    )


def test_split_by_range_covers_all_rows_in_order(spark):
    slices = [
        sorted(collect_rows(part))
        for part in ordering.split_by_range(spark.range(10), "id", 3)
    ]
    assert all(slices) and sum(slices, []) == [(number,) for number in range(10)]


def test_scalers_map_constant_columns_to_zero_and_preserve_nulls(spark):
    df = create_local_df(
        spark, [(1.0, 0.1), (3.0, 0.1), (None, 0.1)], "x double, same double"
    )
    min_max, standard = (
        fit(df, df.columns) for fit in (Scaling.min_max, Scaling.standard)
    )
    scaled_cols = ("x_scaled", "same_scaled")
    assert_same_rows(
        min_max.transform(df).select(*scaled_cols),
        [(0.0, 0.0), (1.0, 0.0), (None, 0.0)],
    )
    assert_same_rows(
        standard.transform(df).select(*scaled_cols),
        [(-1.0, 0.0), (1.0, 0.0), (None, 0.0)],
    )
    unseen_df = create_local_df(spark, [(7.0, 5.0)], "x double, same double")
    assert_same_rows(min_max.transform(unseen_df).select(*scaled_cols), [(3.0, 0.0)])


def test_parse_invoice_date(spark):
    expected = {
        "3/7/24 9:05": datetime(2024, 3, 7, 9, 5),
        "03/07/24 09:5": datetime(2024, 3, 7, 9, 5),
        "3/10/24 2:30": datetime(2024, 3, 10, 2, 30),
        "2/29/00 0:00": datetime(2000, 2, 29),
        "12/31/68 23:59": datetime(2068, 12, 31, 23, 59),
        "1/1/69 0:00": datetime(1969, 1, 1),
        **dict.fromkeys(
            [None, "", "2/29/23 1:00", "13/1/24 1:00", "0/1/24 1:00", "1/1/24 24:00"]
        ),
        **dict.fromkeys(
            ["1/1/24 1:60", "1/1/2024 1:00", " 1/1/24 1:00", "1/1/24 1:00\n", "1/1/24"]
        ),
    }
    df = create_local_df(spark, zip(expected), "text string")
    assert_same_rows(
        df.select("text", parse_invoice_date(col("text"))), expected.items()
    )


def test_recency_counts_elapsed_days_not_calendar_days(spark):
    expected = {
        datetime(2024, 3, 11, 12): 1,
        datetime(2024, 3, 10, 12, 1): 1,
        datetime(2024, 3, 9, 12): 3,
        datetime(2024, 3, 11, 12, 1): 0,
        None: None,
    }
    timestamps_df = create_local_df(spark, zip(expected), "moment timestamp_ntz")
    days = recency_days(col("moment"), timestamp_ntz_literal(datetime(2024, 3, 11, 12)))
    assert_same_rows(timestamps_df.select("moment", days), expected.items())


@pytest.mark.parametrize("max_task_edges", [40, 10_000])
def test_connected_components_of_path_star_and_self_loop(spark, max_task_edges):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(500, n) for n in range(300, 400)]
        + [(900, 900)]
    )
    components = connected_components(
        create_local_df(spark, edges, "src bigint, dst bigint"), max_task_edges
    )
    component_stats = components.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert_same_rows(
        component_stats.drop("component"),
        [(0, 200, 201), (300, 500, 101), (900, 900, 1)],
    )

"""Test that operators return the same rows whether their joins salt hot keys or broadcast."""

import numpy as np
import pytest

from tests.support import assert_same_rows, make_points_df, collect_rows
from tillwise import joins
from tillwise.operators.clustering.k_distance import compute_k_distances
from tillwise.operators.clustering.ward import build_ward_tree
from tillwise.operators.components import connected_components

SKEWED_PRODUCT_ID_EXPR = "if(id % 3 = 0, 0, nullif(id % 43, 42)) AS product_id"


def _make_skewed_catalog(spark):
    candidates_df = spark.range(80).selectExpr(
        "id div 2 AS product_id",
        "int(id % 2 + 1) AS rank",
        "if(id % 2 = 0, 7, id % 40) AS candidate_id",
        "1 / (id + 1) AS score",
    )
    text_exprs = (
        f"string(id) AS {name}" for name in ("title", "category1", "category2")
    )
    return candidates_df, spark.range(40).selectExpr("id AS product_id", *text_exprs)


def _make_skewed_points(spark):
    return make_points_df(
        spark, [*np.random.default_rng(0).random((60, 2)), *[[0.5, 0.0]] * 30]
    )


def merges(spark):
    return build_ward_tree(_make_skewed_points(spark))


def radii(spark):
    return compute_k_distances(_make_skewed_points(spark))


def star_component_sizes(spark):
    edges_df = spark.range(2, 300).selectExpr("id AS src", "id % 2 AS dst")
    return (
        connected_components(edges_df, 20).groupBy("component").count().select("count")
    )


@pytest.mark.parametrize("job", [merges, radii, star_component_sizes])
def test_salted_join_matches_broadcast_join(spark, monkeypatch, job):
    expected = collect_rows(job(spark))
    original_hot_keys = joins._hot_keys
    detected_keys = []

    def spy_hot_keys(*args):
        detected_keys.append(original_hot_keys(*args))
        return detected_keys[-1]

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MIN_PART_ROWS", 1)
    monkeypatch.setattr(joins, "_hot_keys", spy_hot_keys)
    assert_same_rows(job(spark), expected)
    assert expected and any(detected_keys)

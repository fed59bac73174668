"""Test exact silhouettes on datasets too large for all-pairs distance computation."""

from itertools import product

import numpy as np
import pytest

from tests.support import assert_same_rows
from tillwise.execution import create_local_df
from tillwise.operators.clustering import cube_block, distance_totals, silhouette
from tillwise.operators.clustering.cubes import SAMPLE_PER_CUBE, Cubes


@pytest.fixture
def never_all_pairs(monkeypatch):
    monkeypatch.setattr(
        silhouette, "map_tile_pairs", lambda *_: pytest.fail("measured all pairs")
    )


@pytest.fixture
def as_if_large(monkeypatch, never_all_pairs):
    monkeypatch.setattr(silhouette, "MAX_PAIRED_PLACES", 0)
    monkeypatch.setattr(distance_totals, "LEAF_ROWS", 48)


def _assert_matches_brute_force(spark, points, labels):
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    expected = []
    for i, label in enumerate(labels.tolist()):
        n_peers = (labels == label).sum() - 1
        intra_dist = distances[i, labels == label].sum() / max(n_peers, 1)
        other_labels = set(labels.tolist()) - {label}
        inter_dist, nearest_label = min(
            (distances[i, labels == other].mean(), other) for other in other_labels
        )
        score = (
            (inter_dist - intra_dist) / max(intra_dist, inter_dist) if n_peers else 0.0
        )
        expected.append((i, label, intra_dist, inter_dist, nearest_label, score))
    rows = zip(range(len(points)), points.tolist(), labels.tolist())
    labelled_df = create_local_df(
        spark, rows, "id bigint, features array<double>, cluster_no int"
    )
    assert_same_rows(silhouette.compute_point_silhouettes(labelled_df), expected, 1e-11)


def test_large_input_computes_mean_distances_without_all_pairs(spark, never_all_pairs):
    size, step = 60_000, 3e-5
    collinear_expr = (
        f"transform(array(1, 2, -2), x -> x * id * {step}D / 3) AS features"
    )
    labelled_df = spark.range(2 * size).selectExpr(
        "id", collinear_expr, f"int(id div {size}) cluster_no"
    )
    result = silhouette.compute_point_silhouettes(labelled_df).toArrow().sort_by("id")
    cluster, n_before = np.divmod(np.arange(2 * size), size)
    n_after = size - 1 - n_before
    other_centre = (1 - cluster) * size + (size - 1) / 2
    intra_dist = (n_before * (n_before + 1) + n_after * (n_after + 1)) / 2 / (size - 1)
    inter_dist = np.abs(np.arange(2 * size) - other_centre)
    np.testing.assert_allclose(result["own_distance"], intra_dist * step, rtol=1e-12)
    np.testing.assert_allclose(result["other_distance"], inter_dist * step, rtol=1e-12)


@pytest.mark.parametrize("dimensions, tiled", [(1, False), (2, True), (3, False)])
def test_skewed_points_match_brute_force(
    spark, as_if_large, monkeypatch, dimensions, tiled
):
    """Cover dense, coplanar and duplicate points, an outlier, mixed labels and a singleton."""
    if tiled:
        monkeypatch.setattr(distance_totals, "TILE_ROWS", 70)
        monkeypatch.setattr(distance_totals, "TILE_FIELDS", 30)
    rng = np.random.default_rng(5)
    points = np.vstack(
        [rng.normal(0.3, 0.01, (150, 3)), rng.uniform(-0.4, 1, (350, 3))]
    )
    points[150:220, 0], points[-1] = 0.25, [-1e9, 0, 3]
    points = np.vstack([points, np.tile(points[200], (250, 1))])
    labels = np.where(points[:, 0] > 0.6, 7, rng.integers(-1, 2, len(points)))
    labels[0] = 9
    _assert_matches_brute_force(spark, points[:, :dimensions], labels)


def test_adjacent_cubes_without_far_field_match_brute_force(spark, as_if_large):
    _assert_matches_brute_force(
        spark, np.array([[0.0], [1], [4], [6]]), np.array([0, 0, 1, 1])
    )


def test_near_field_pairs_per_point_stay_bounded_as_input_grows():
    for n_full_leaves in (100, 800):
        sample = np.random.default_rng(3).normal(
            0.5, 0.1, (n_full_leaves * SAMPLE_PER_CUBE, 3)
        )
        cubes = Cubes(sample, np.abs(sample).max(), SAMPLE_PER_CUBE)
        near_field_shares = [
            cubes.shares[[leaf, *cubes.partners(leaf)]].sum() for leaf in cubes.leaves
        ]
        assert cubes.shares[cubes.leaves] @ near_field_shares * n_full_leaves < 20


@pytest.mark.parametrize("corner", [(2, 0, 0), (-2, 1, 0), (3, 3, 3)])
def test_far_field_is_accurate_on_faces_of_nearest_and_farthest_cubes(corner):
    targets = np.array(list(product(np.linspace(0, 1, 9), repeat=3)))
    weight = np.array([1])
    for source in np.array([[[0, 0.5, 0.5]], [[1, 0, 0.5]], [[1, 1, 1]]]):
        multipole = cube_block.compute_multipole(source, weight)
        fields, _ = cube_block.compute_child_fields(
            np.array([corner]), multipole[None], weight
        )
        distances = np.linalg.norm(targets - corner - source, axis=1)
        np.testing.assert_allclose(
            cube_block.evaluate_field(targets, fields[0]), distances, rtol=2e-11
        )

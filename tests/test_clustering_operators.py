"""Test the clustering operators on small inputs, with limits that force the distributed paths."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.plain import clustering as plain
from tests.support import assert_same_rows, make_points_df, collect_rows
from tillwise.execution import create_local_df
from tillwise.operators.clustering import kmeans, silhouette, ward
from tillwise.operators.clustering.centres import Centres, assign_clusters_per_model
from tillwise.operators.clustering.dbscan import fit_dbscan
from tillwise.operators.clustering.eps_grid import resolve_metric
from tillwise.operators.clustering.k_distance import compute_k_distances
from tillwise.operators.clustering.points import TooFewPointsError
from tillwise.operators.clustering.sparse_kmeans import sparse_kmeans
from tillwise.operators.clustering.spectral import fit_spectral
from tillwise.operators.clustering.summary import build_grid_summary

COLLINEAR_POINTS = [[0], [1], [4], [6]]


@pytest.fixture(scope="module")
def cloud():
    """Return points with mixed densities, a coplanar subset, outliers and one-third duplicates."""
    rng = np.random.default_rng(11)
    points = np.vstack(
        [rng.normal(0.3, 0.03, (150, 3)), rng.uniform(-0.2, 1, (300, 3))]
    )
    points[150:220, 1] = 0.25
    points[-2:] = [[3, 3, 3], [-2, 0, 0]]
    return rng.permutation(np.vstack([points, np.tile(points[200], (225, 1))]))


def _collect_labels(df):
    return [row[1] for row in sorted(collect_rows(df.select("id", "cluster_no")))]


def _make_labelled_df(spark, points, labels):
    rows = zip(range(len(points)), np.asarray(points, dtype=float).tolist(), labels)
    return create_local_df(
        spark, rows, "id bigint, features array<double>, cluster_no int"
    )


def test_grid_summary_is_bounded_complete_and_independent_of_partitioning(spark, cloud):
    single, multi = (
        build_grid_summary(make_points_df(spark, cloud).repartition(n), 60)
        for n in (1, 7)
    )
    assert 20 < len(single) <= 60
    assert np.array_equal(single.keys, multi.keys) and np.allclose(
        single.means, multi.means
    )
    assert np.array_equal(np.bincount(single.locate(cloud)), single.weights)
    assert np.allclose(single.means, plain.means(cloud, single.locate(cloud)))


def test_kmeans_on_collinear_points(spark):
    fit = kmeans.fit_kmeans(make_points_df(spark, COLLINEAR_POINTS), 2)
    assert fit.centres.positions == ((0.5,), (5.0,)) and fit.costs.sum() == 2.5
    with pytest.raises(TooFewPointsError):
        kmeans.fit_kmeans(make_points_df(spark, [[1], [1], [1]]), 2)


def test_kmeans_converges_from_coarse_summary(spark, cloud):
    fit = kmeans.fit_kmeans(make_points_df(spark, cloud), 5, summary_cells=40)
    labels = plain.nearest(cloud, fit.centres.positions)
    assert np.abs(plain.means(cloud, labels) - fit.centres.positions).max() < 0.005
    assert fit.costs.sum() <= 1.1 * plain.inertia(cloud, plain.best_kmeans(cloud, 5))


def test_predict_breaks_ties_by_lowest_cluster_number(spark):
    model = Centres.of([[2], [0], [0]], numbers=[4, 9, 7])
    assert _collect_labels(model.predict(make_points_df(spark, [[0], [1], [3]]))) == [
        7,
        4,
        4,
    ]


def test_predict_matches_reference_when_model_is_too_large_to_inline(spark, cloud):
    centres = np.unique(cloud, axis=0)[::9]
    labelled_df = Centres.of(centres).predict(make_points_df(spark, cloud))
    assert _collect_labels(labelled_df) == plain.nearest(cloud, centres).tolist()


def test_kmeans_reseeds_empty_cluster_at_farthest_point(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "solve_weighted", lambda *_: (np.array([[0.0], [99.0]]),)
    )
    assert kmeans.fit_kmeans(
        make_points_df(spark, COLLINEAR_POINTS), 2
    ).centres.positions == ((0.5,), (5.0,))


def test_warm_start_on_empty_input_keeps_initial_centres(spark):
    initial_centres = Centres.of([[0], [1]])
    fit = kmeans.warm_start(make_points_df(spark, []), {"user": initial_centres})[
        "user"
    ]
    assert (fit.centres, fit.iterations, fit.sizes.tolist()) == (
        initial_centres,
        1,
        [0, 0],
    )


def test_spectral_selects_eigenvalues_by_value_not_magnitude(spark):
    model, labels_df = fit_spectral(make_points_df(spark, COLLINEAR_POINTS), 2)
    assert _collect_labels(labels_df) == [0, 0, 1, 1]
    assert model.embedding.eigenvalues == pytest.approx([0.996478, 1], abs=1e-6)
    assert _collect_labels(
        model.predict(make_points_df(spark, [[-40], [0.5], [5], [90]]))
    ) == [0, 0, 1, 1]


def test_spectral_approximates_reference_with_few_landmarks(spark, cloud):
    inliers = cloud[np.abs(cloud).max(axis=1) <= 1]
    _, labels_df = fit_spectral(make_points_df(spark, inliers), 2, landmarks=150)
    assert (
        _collect_labels(labels_df) != plain.spectral_clustering(inliers)
    ).mean() <= 0.01


@pytest.mark.parametrize(
    "points, eps, min_samples, metric, expected",
    [
        (COLLINEAR_POINTS, 1, 2, "euclidean", [0, 0, -1, -1]),
        (
            [[x] for x in (0, 0, 1, 2, 4, 6, 7, 8, 8, 20)],
            2,
            4,
            "l1",
            [0] * 5 + [1] * 4 + [-1],
        ),
        (
            [[1, 0], [2, 0], [0, 1], [0, 3], [0, 0], [0, 0]],
            0.5,
            2,
            "cosine",
            [0, 0, 1, 1, -1, -1],
        ),
    ],
    ids=[
        "the radius is inclusive",
        "a shared border takes the lower number",
        "zeros are noise",
    ],
)
def test_dbscan_edge_cases(spark, points, eps, min_samples, metric, expected):
    assert (
        _collect_labels(
            fit_dbscan(make_points_df(spark, points), eps, min_samples, metric)[1]
        )
        == expected
    )


@pytest.mark.parametrize(
    "metric, eps", [("euclidean", 0.1), ("manhattan", 0.14), ("cosine", 0.002)]
)
def test_dbscan_merges_dense_groups_connected_only_at_boundaries(spark, metric, eps):
    rng = np.random.default_rng(2)
    train_points = rng.normal(
        np.repeat(rng.uniform(0, 0.7, (70, 3)), 12, axis=0), 0.008
    )
    train_points = rng.permutation(train_points)
    new_points = rng.uniform(0, 0.7, (400, 3))
    model, labels_df = fit_dbscan(make_points_df(spark, train_points), eps, 3, metric)
    expected = plain.dbscan(train_points, eps, 3, metric)
    assert_same_rows(
        labels_df,
        zip(range(len(train_points)), *(column.tolist() for column in expected)),
    )
    predicted = _collect_labels(model.predict(make_points_df(spark, new_points)))
    assert (
        predicted
        == plain.dbscan_predict(train_points, new_points, eps, 3, metric).tolist()
    )


def test_resolve_metric_accepts_aliases_and_rejects_unknown_names():
    assert {resolve_metric(name) for name in ("manhattan", "cityblock", "l1")} == {
        "manhattan"
    }
    with pytest.raises(ValueError, match="unknown distance"):
        resolve_metric("haversine")


def test_k_distances_are_exact_across_regions(spark, cloud):
    expected = np.sort(plain.pairwise_distances(cloud, cloud), axis=1)[:, 4]
    assert_same_rows(
        compute_k_distances(make_points_df(spark, cloud), region_rows=12),
        enumerate(expected),
    )
    assert_same_rows(
        compute_k_distances(make_points_df(spark, COLLINEAR_POINTS)),
        [(n, None) for n in range(4)],
    )


def test_ward_tree_is_exact_across_regions(spark, cloud):
    assert_same_rows(
        ward.build_ward_tree(make_points_df(spark, cloud), region_rows=70),
        plain.ward_linkage(cloud),
    )


def test_ward_breaks_ties_by_lowest_cluster_ids(spark):
    evenly_spaced = np.array([[3.0], [0], [1], [2], [4], [5], [5], [5]])
    points_df = make_points_df(spark, evenly_spaced)
    tree_df = ward.build_ward_tree(points_df, region_rows=4)
    assert_same_rows(tree_df, plain.ward_linkage(evenly_spaced))
    for k in (3, 7, 9):
        assert _collect_labels(ward.cut_tree(points_df, tree_df, k)) == list(
            plain.cut(plain.ward_linkage(evenly_spaced), k)
        )


def test_fit_ward_per_k_supports_k_from_one_to_above_point_count(spark):
    fits = ward.fit_ward_per_k(
        make_points_df(spark, [[6], [0], [6], [1], [6]]), [1, 2, 4, 9]
    )
    labels = {
        k: [label for _, label in sorted(collect_rows(cut_df))]
        for k, (_, cut_df) in fits.items()
    }
    assert labels == {
        1: [0] * 5,
        2: [0, 1, 0, 1, 0],
        4: [0, 1, 0, 2, 3],
        9: [0, 1, 2, 3, 4],
    }
    assert fits[2][0] == Centres.of([[6], [0.5]])


def test_assign_clusters_matches_reference_with_too_many_models_to_inline(spark, cloud):
    models = {str(start): Centres.of(cloud[start : start + 4]) for start in range(20)}
    labelled_df = assign_clusters_per_model(
        make_points_df(spark, cloud), models
    ).select("model", "id", "cluster_no")
    expected = [
        (name, point_id, label)
        for name, model in models.items()
        for point_id, label in enumerate(plain.nearest(cloud, model.positions).tolist())
    ]
    assert_same_rows(labelled_df, expected)


def test_silhouettes_use_unsquared_euclidean_distance(spark):
    result_df = silhouette.compute_point_silhouettes(
        _make_labelled_df(spark, COLLINEAR_POINTS, [0, 0, 1, 1])
    )
    assert_same_rows(
        result_df.select("id", "silhouette"), enumerate([0.8, 0.75, 3 / 7, 7 / 11])
    )


def test_silhouettes_are_exact_across_tiles(spark, cloud):
    labels = np.where(cloud[:, 0] == 3, -1, plain.nearest(cloud, np.eye(3)))
    result_df = silhouette.compute_point_silhouettes(
        _make_labelled_df(spark, cloud, labels), tile_rows=100
    )
    assert_same_rows(
        result_df.select("id", "silhouette"),
        enumerate(plain.silhouette_samples(cloud, labels)),
    )


@pytest.mark.parametrize("max_cells", [0, 10_000], ids=["tiled", "copied"])
def test_silhouette_estimates_meet_tolerance_and_handle_undefined_scores(
    spark, cloud, max_cells
):
    with_outlier = np.vstack([cloud, [[900, 0, 0]]])
    cases = {
        "with a far outlier": (with_outlier, plain.nearest(with_outlier, np.eye(3))),
        "one cluster": (cloud, np.zeros(len(cloud), dtype=int)),
        "all alone": (np.eye(3), np.arange(3)),
    }
    dfs = [
        _make_labelled_df(spark, *case).withColumn("model", lit(name))
        for name, case in cases.items()
    ]
    combined_df = dfs[0].union(dfs[1]).union(dfs[2])
    scores = silhouette.estimate_silhouette_scores(
        combined_df, 0.002, max_copied_cells=max_cells
    )
    expected = {name: plain.silhouette_score(*case) for name, case in cases.items()}
    assert scores == pytest.approx(expected, abs=0.002)


def test_sparse_kmeans_caps_cluster_count_at_distinct_vector_count(spark):
    vectors_df = spark.range(9).selectExpr(
        "id", "array(id DIV 3) AS terms", "array(1D) AS weights"
    )
    result_df = sparse_kmeans(vectors_df, k=5)
    assert_same_rows(
        result_df, [(vector_id, vector_id // 3, 0.0) for vector_id in range(9)]
    )

"""Check clustering and segmentation queries with no SQL equivalent against NumPy references."""

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pytest

from tests.plain import clustering as plain
from tests.support import assert_same_rows, collect_rows, read_table_rows
from tillwise.operators.clustering.points import POINT_COLUMNS
from tillwise.queries import clustering, features, features_sql, streams


@dataclass
class CustomerData:
    ids: list
    points: np.ndarray
    is_new: np.ndarray

    @property
    def known(self):
        return self.points[~self.is_new]

    @property
    def new(self):
        return self.points[self.is_new]

    def columns(self, rows, mask=slice(None)):
        """Return the columns after the leading customer id as arrays, sorted by that id.

        Asserts that the rows contain each customer selected by `mask` exactly once.
        """
        ids, *value_columns = zip(*sorted(rows))
        assert list(ids) == np.array(self.ids)[mask].tolist()
        return [np.array(column) for column in value_columns]


@pytest.fixture(scope="module")
def customers(data_dir):
    rows = sorted(
        read_table_rows(data_dir, "customer_points"), key=lambda row: row["customer_id"]
    )
    points = np.array(
        [[row[name] for name in POINT_COLUMNS] for row in rows], dtype=float
    )
    is_finite = np.isfinite(points).all(axis=1)
    ids, is_new = (
        np.array([row[name] for row in rows])[is_finite]
        for name in ("customer_id", "is_new")
    )
    return CustomerData(ids.tolist(), points[is_finite], is_new)


@pytest.fixture(scope="module")
def saved(data_dir):
    centres_by_user = defaultdict(list)
    for row in sorted(
        read_table_rows(data_dir, "saved_centres"), key=lambda row: row["cluster_no"]
    ):
        centres_by_user[row["user_name"]].append([row[name] for name in POINT_COLUMNS])
    return dict(centres_by_user)


@pytest.fixture(scope="module")
def requests(data_dir, customers):
    """Return the requests sorted by id, each with its algorithm name, k and a validity flag."""
    rows = sorted(
        read_table_rows(data_dir, "segment_requests"), key=lambda row: row["request_id"]
    )
    n_distinct = len(np.unique(customers.points, axis=0))
    for row in rows:
        row["name"] = "kmeans" if row["cluster_name"] is None else row["cluster_name"]
        row["k"] = 2 if row["n_clusters"] is None else row["n_clusters"]
        row["valid"] = (
            re.fullmatch("[A-Za-z0-9_-]{1,64}", row["user_name"] or "")
            and row["name"] in ("kmeans", "spectral", "dbscan", "agglomerative")
            and (
                row["route"] == "score"
                or row["name"] == "dbscan"
                or 1 <= row["k"] <= n_distinct
            )
        )
    return rows


@pytest.fixture(scope="module")
def latest_trainings(requests):
    return {
        (r["user_name"], r["name"]): r
        for r in requests
        if r["route"] == "train" and r["valid"]
    }


@pytest.fixture(scope="module")
def ward_merges(customers):
    return plain.ward_linkage(customers.points)


def _collect_groups(df, n_keys=1):
    groups = defaultdict(list)
    for row in sorted(collect_rows(df)):
        groups[row[0] if n_keys == 1 else row[:n_keys]].append(row[n_keys:])
    return groups


def _assert_near_optimal_kmeans(points, centres, slack=1.02):
    labels = plain.nearest(points, centres)
    assert sorted(map(tuple, centres)) == list(map(tuple, centres))
    assert len(set(labels)) == len(centres)
    assert np.linalg.norm(plain.means(points, labels) - centres, axis=1).max() < 0.005
    best_inertia = plain.inertia(points, plain.best_kmeans(points, len(centres)))
    assert ((points - np.array(centres)[labels]) ** 2).sum() <= slack * best_inertia
    return labels


def _assert_silhouette(scores, points, labels, tolerance=0.001):
    assert list(set(scores)) == [
        pytest.approx(plain.silhouette_score(points, labels), abs=tolerance)
    ]


def _assert_nearly_equal_labels(actual, expected):
    assert (actual != expected).sum() <= max(2, 0.01 * len(expected))


def test_kmeans_fit(spark, data_dir, customers):
    labels, *coords = customers.columns(
        collect_rows(clustering.kmeans_fit(spark, data_dir))
    )
    centres = np.unique(np.column_stack(coords), axis=0)
    assert (centres[labels] == np.column_stack(coords)).all()
    assert (labels == _assert_near_optimal_kmeans(customers.points, centres)).all()


def test_kmeans_by_activity(spark, data_dir):
    points_by_id = {
        row["customer_id"]: np.array(
            [row["r_scaled"], row["f_scaled"], row["f_scaled"]], float
        )
        for row in read_table_rows(data_dir, "customer_points")
    }
    ids, labels = zip(
        *sorted(collect_rows(clustering.kmeans_by_activity(spark, data_dir)))
    )
    assert list(ids) == sorted(
        key for key, point in points_by_id.items() if np.isfinite(point).all()
    )
    points = np.array([points_by_id[key] for key in ids])
    labels = np.array(labels)
    _assert_nearly_equal_labels(
        labels, _assert_near_optimal_kmeans(points, plain.means(points, labels))
    )


def test_kmeans_k_sweep(spark, data_dir, customers):
    rows_by_k = _collect_groups(clustering.kmeans_k_sweep(spark, data_dir))
    assert list(rows_by_k) == list(range(2, 9))
    best_k = max(rows_by_k, key=lambda k: rows_by_k[k][0][6])
    for k, rows in rows_by_k.items():
        cluster_nos, *coords, sizes, costs, scores, is_best = zip(*rows)
        centres = np.column_stack(coords)
        labels = _assert_near_optimal_kmeans(customers.points, centres, slack=1.1)
        assert cluster_nos == tuple(range(k)) and set(is_best) == {k == best_k}
        assert list(sizes) == np.bincount(labels).tolist()
        assert costs == pytest.approx(
            [((customers.points - centres[labels]) ** 2).sum()] * k
        )
        _assert_silhouette(scores, customers.points, labels, 0.005)


def test_kmeans_warm_start(spark, data_dir, customers, saved):
    expected = []
    for user, initial_centres in saved.items():
        centres, iterations = plain.warm_start_kmeans(customers.points, initial_centres)
        labels = plain.nearest(customers.points, centres)
        for cluster_no, centre in enumerate(centres):
            members = customers.points[labels == cluster_no]
            expected.append(
                (
                    user,
                    cluster_no,
                    *centre,
                    len(members),
                    ((members - centre) ** 2).sum(),
                    iterations,
                )
            )
    assert_same_rows(clustering.kmeans_warm_start(spark, data_dir), expected)


def test_spectral_fit(spark, data_dir, customers):
    (labels,) = customers.columns(
        collect_rows(clustering.spectral_fit(spark, data_dir))
    )
    _assert_nearly_equal_labels(labels, plain.spectral_clustering(customers.points))


def test_spectral_predict(spark, data_dir, customers):
    rows = collect_rows(clustering.spectral_predict(spark, data_dir))
    (labels,) = customers.columns(rows, customers.is_new)
    _assert_nearly_equal_labels(
        labels, plain.spectral_clustering(customers.known, new=customers.new)
    )


@pytest.mark.parametrize("metric", ["cosine", "euclidean", "manhattan"])
def test_dbscan(spark, data_dir, customers, metric):
    rows_by_preset = _collect_groups(
        getattr(clustering, f"dbscan_{metric}")(spark, data_dir)
    )
    for preset, eps in clustering.DBSCAN_EPS_PRESETS[metric].items():
        expected = plain.dbscan(customers.points, eps, metric=metric)
        assert np.array_equal(customers.columns(rows_by_preset[preset]), expected)


def test_dbscan_predict(spark, data_dir, customers):
    rows_by_preset = _collect_groups(clustering.dbscan_predict(spark, data_dir))
    for preset, eps in clustering.DBSCAN_EPS_PRESETS["cosine"].items():
        (labels,) = customers.columns(rows_by_preset[preset], customers.is_new)
        assert (
            labels == plain.dbscan_predict(customers.known, customers.new, eps)
        ).all()


def test_approx_dbscan(spark, data_dir, customers):
    labels, is_core = customers.columns(
        collect_rows(clustering.approx_dbscan(spark, data_dir))
    )
    tight_labels, tight_core = plain.dbscan(customers.points, 0.03)
    loose_labels, loose_core = plain.dbscan(customers.points, 0.033)
    assert (tight_core <= is_core).all() and (is_core <= loose_core).all()
    assert len(set(zip(tight_labels[tight_core], labels[tight_core]))) == len(
        set(tight_labels[tight_core])
    )
    assert len(set(zip(labels[is_core], loose_labels[is_core]))) == len(
        set(labels[is_core])
    )
    assert (labels[is_core] == plain.relabel_by_first_occurrence(labels[is_core])).all()
    distances_to_core = plain.pairwise_distances(
        customers.points[~is_core], customers.points[is_core]
    )
    for label, distances in zip(labels[~is_core], distances_to_core):
        assert (
            distances.min() > 0.03
            if label == -1
            else distances[labels[is_core] == label].min() <= 0.033
        )


def test_ward_merge_tree(spark, data_dir, customers, ward_merges):
    expected = [
        (customers.ids[a], customers.ids[b], *rest) for a, b, *rest in ward_merges
    ]
    assert_same_rows(clustering.ward_merge_tree(spark, data_dir), expected)


def test_agglomerative_ward(spark, data_dir, customers, ward_merges):
    (labels,) = customers.columns(
        collect_rows(clustering.agglomerative_ward(spark, data_dir))
    )
    assert (labels == plain.cut(ward_merges, 2)).all()


def test_ward_cut(spark, data_dir, customers, ward_merges):
    rows_by_k = _collect_groups(clustering.ward_cut(spark, data_dir))
    assert list(rows_by_k) == list(range(2, 9))
    for k, rows in rows_by_k.items():
        assert (customers.columns(rows)[0] == plain.cut(ward_merges, k)).all()


def test_approx_ward(spark, data_dir, customers, ward_merges):
    rows_by_k = _collect_groups(clustering.approx_ward(spark, data_dir))
    assert list(rows_by_k) == list(range(2, 9))
    parent_labels = np.zeros(len(customers.ids))
    for k, rows in rows_by_k.items():
        (labels,) = customers.columns(rows)
        assert (labels == plain.relabel_by_first_occurrence(labels)).all()
        assert len(set(labels)) == len(set(zip(labels, parent_labels))) == k
        exact_inertia = plain.inertia(customers.points, plain.cut(ward_merges, k))
        assert plain.inertia(customers.points, labels) <= 1.15 * exact_inertia
        parent_labels = labels


def test_approx_silhouette(spark, data_dir, customers, saved):
    rows_by_user = _collect_groups(clustering.approx_silhouette(spark, data_dir))
    assert rows_by_user.keys() == saved.keys()
    for user, rows in rows_by_user.items():
        labels = plain.nearest(customers.points, saved[user])
        point_scores = plain.silhouette_samples(customers.points, labels)
        assert [row[:2] for row in rows] == list(
            zip(*np.unique(labels, return_counts=True))
        )
        _assert_silhouette([row[3] for row in rows], customers.points, labels, 0.005)
        for cluster_no, _, score, _ in rows:
            expected = (
                None
                if point_scores is None
                else point_scores[labels == cluster_no].mean()
            )
            assert score == pytest.approx(expected, abs=0.02)


def test_approx_rfm_quantiles(spark, data_dir, duck):
    measures = np.array(
        duck.execute(features_sql.CUSTOMER_MEASURES).fetchall(), dtype=float
    )
    quantiles = _collect_groups(features.approx_rfm_quantiles(spark, data_dir))
    for name, column in zip(("recency", "frequency", "monetary"), measures.T[1:]):
        values = column[~np.isnan(column)].round(4)
        assert [percentile for percentile, _ in quantiles[name]] == list(range(1, 100))
        for percentile, value in quantiles[name]:
            value = np.round(value, 4)
            assert value in values
            assert (values < value).mean() <= percentile / 100 + 0.002
            assert (values <= value).mean() >= percentile / 100 - 0.002


def test_dbscan_radius_sweep(spark, data_dir, customers):
    expected = []
    for metric, eps_values in clustering.EPS_SWEEP_VALUES.items():
        for step, eps in enumerate(eps_values, 1):
            labels, is_core = plain.dbscan(customers.points, eps, metric=metric)
            noise_count, *sizes = np.bincount(labels + 1).tolist()
            counts = len(sizes), int(is_core.sum()), noise_count, max(sizes, default=0)
            score = plain.silhouette_score(customers.points, labels)
            expected.append((metric, step, eps, *counts, score))
    assert_same_rows(
        clustering.dbscan_radius_sweep(spark, data_dir), expected, tolerance=0.005
    )


def test_stream_kmeans_update(spark, data_dir, customers, saved):
    _, *coords, weights = zip(
        *sorted(collect_rows(streams.stream_kmeans_update(spark, data_dir)))
    )
    centres = np.column_stack(coords)
    points = customers.points
    assert sum(weights) == len(points)
    assert np.average(centres, axis=0, weights=weights) == pytest.approx(
        points.mean(axis=0)
    )
    assert centres == pytest.approx(
        plain.doubling_minibatch_kmeans(points, saved["marketing"])
    )


def test_stream_segment_requests(spark, data_dir, customers, requests, saved):
    responses = sorted(collect_rows(streams.stream_segment_requests(spark, data_dir)))
    kmeans_requests = [
        r
        for r in requests
        if r["route"] in ("train", "score") and r["name"] == "kmeans"
    ]
    assert [response[0] for response in responses] == [
        request["request_id"] for request in kmeans_requests
    ]
    active_models = {user: (None, centres) for user, centres in saved.items()}
    for request, (request_id, status, trained_by, centres, score) in zip(
        kmeans_requests, responses
    ):
        user = request["user_name"]
        if request["valid"] and request["route"] == "train":
            _assert_near_optimal_kmeans(customers.points, centres, slack=1.1)
            assert len(centres) == request["k"]
            active_models[user] = (request_id, centres)
        if request["valid"] and user in active_models:
            assert status == {"train": "trained", "score": "scored"}[request["route"]]
            assert (trained_by, centres) == active_models[user]
            labels = plain.nearest(customers.points, centres)
            _assert_silhouette([score], customers.points, labels, 0.005)
        else:
            assert status == ("no_model" if request["valid"] else "invalid")
            assert trained_by is centres is score is None

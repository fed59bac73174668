"""Tests for requests and inputs that exceed the size thresholds at which the plan changes."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.plain import clustering as plain
from tests.support import REQUEST_SCHEMA, assert_same_rows, make_points_df, collect_rows
from tillwise.execution import create_local_df
from tillwise.operators.clustering import (
    eps_grid,
    k_distance,
    kmeans,
    regions,
    silhouette,
    spectral,
)
from tillwise.operators.clustering.agreement import compute_model_agreement
from tillwise.operators.clustering.centres import Centres
from tillwise.operators.clustering.dbscan import DbscanModel, fit_dbscan
from tillwise.operators.clustering.points import TooFewPointsError
from tillwise.operators.clustering.ward_block import ClusterBlock, merge_block
from tillwise.operators.products import ProductVectors
from tillwise.operators.text.merges import TrainingSettings, learn_vocabulary
from tillwise.operators.text.tokenizers import WordPiece
from tillwise.plans import segmentation
from tillwise.plans.models import ModelRegistry
from tillwise.sources import delimited
from tillwise.streaming import runner


def test_fits_cluster_counts_above_solver_and_landmark_limits(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_SOLVED_PAIRS", 0)
    monkeypatch.setattr(spectral, "MAX_LANDMARKS", 12)
    points = np.random.default_rng(0).random((300, 3))
    fits = kmeans.fit_kmeans_per_k(make_points_df(spark, points), [40, 300])
    assert fits[40].costs.sum() <= 1.1 * plain.inertia(
        points, plain.best_kmeans(points, 40)
    )
    assert fits[300].sizes.tolist() == [1] * 300
    _, labels_df = spectral.fit_spectral(
        make_points_df(spark, points[:40]), 20, landmarks=12
    )
    assert {label for _, label in collect_rows(labels_df)} == set(range(20))


def test_paginates_models_and_isolates_missing_model_failures(
    spark, tmp_path, monkeypatch
):
    rows = [(n, "train", f"user{n}", None, 2) for n in (0, 999)]
    rows += [(1_000 + n, "score", f"user{n}", None, None) for n in range(1_002)]
    points_df = make_points_df(spark, [[0], [1], [4], [6]])
    registry = ModelRegistry(spark, str(tmp_path))
    args = (
        create_local_df(spark, rows, REQUEST_SCHEMA),
        points_df,
        registry,
        str(tmp_path),
    )
    with monkeypatch.context() as patch:
        patch.setattr(segmentation, "MODELS_PER_PAGE", 1)
        assert len(segmentation.process_training_requests(*args)) == 2
    status_counts_df = (
        segmentation.process_scoring_requests(*args)
        .groupBy("status", "cluster_sizes")
        .count()
    )
    assert_same_rows(status_counts_df, [("ok", [2, 2], 2), ("no_model", None, 1_000)])


def test_computes_agreement_for_hundreds_of_models(spark):
    models = {f"{n:03}": Centres.of([[0], [5 if n % 2 else 1.5]]) for n in range(201)}
    agreement_df = compute_model_agreement(
        make_points_df(spark, [[0], [1], [4], [6]]), models
    )
    expected = [(1.0, 101 * 50 + 50 * 99), (0.0, 101 * 100)]
    assert_same_rows(agreement_df.groupBy("adjusted_rand").count(), expected)


def test_silhouettes_are_unchanged_when_models_are_paginated(spark, monkeypatch):
    models = {"even": Centres.of([[0], [5]]), "uneven": Centres.of([[0], [1.5]])}
    args = make_points_df(spark, [[0], [1], [4], [6]]), models, 0.001, 0.01
    expected = collect_rows(silhouette.estimate_model_silhouettes(*args))
    monkeypatch.setattr(silhouette, "MAX_MODELS", 1)
    assert_same_rows(silhouette.estimate_model_silhouettes(*args), expected)
    assert len(expected) == 4


@pytest.mark.parametrize("steps", [6, 1_000], ids=["many ties", "few ties"])
def test_subdividing_region_preserves_merges_and_distances(monkeypatch, steps):
    rng = np.random.default_rng(0)
    points = rng.permutation(np.unique(rng.integers(steps, size=(300, 3)), axis=0) / 8)
    weights = rng.integers(1, 4, len(points))
    table = pa.table(
        {"id": np.arange(len(points)), "weight": weights, "features": points.tolist()}
    )
    table = table.append_column("height", [np.zeros(len(points))])

    def compute_merges_and_distances():
        merges = merge_block(ClusterBlock.from_rows(table), lambda block: np.inf).merges
        return merges, list(
            map(sorted, k_distance._k_smallest_distances(table, table, 9).to_pylist())
        )

    expected = compute_merges_and_distances()
    monkeypatch.setattr(regions, "MAX_DIRECT_PAIRS", 0)
    monkeypatch.setattr(regions, "INNER_BOX_ROWS", 5)
    assert compute_merges_and_distances() == expected


def test_large_region_prunes_most_candidate_pairs():
    points = np.random.default_rng(0).random((50_000, 3))
    blocks = regions.iter_neighbour_blocks(
        points, points, lambda: np.full(len(points), 0.03)
    )
    assert (
        sum(len(rows) * len(columns) for rows, columns in blocks)
        < 0.05 * len(points) ** 2
    )


def test_spectral_falls_back_to_ward_for_two_distinct_points(spark, tmp_path):
    points_df = make_points_df(spark, [[3], [1], [3]])
    registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(TooFewPointsError):
        spectral.fit_spectral(points_df, 2)
    registry.save(
        "crm", segmentation.fit_models(points_df, [("spectral", 2)])["spectral", 2]
    )
    labels_df = registry.load("crm", "spectral").fitted_labels(points_df)
    assert_same_rows(labels_df["id", "cluster_no"], enumerate([0, 1, 0]))


@pytest.mark.parametrize("zeros", [0, 1])
def test_dbscan_supports_cosine_eps_above_one(spark, zeros):
    train_points = np.array(
        [[1, 0.1], [1, 0], [1, -0.1], [1, 0.05], [-1, 0], *[[0, 0]] * zeros]
    )
    new_points = np.array([[0, 0], [-1, 0.01], [1, 1]])
    model, labels_df = fit_dbscan(make_points_df(spark, train_points), 1.1, 4, "cosine")
    expected = (
        column.tolist() for column in plain.dbscan(train_points, 1.1, 4, "cosine")
    )
    assert_same_rows(labels_df, zip(range(len(train_points)), *expected))
    predictions_df = DbscanModel.restore(*model.state()).predict(
        make_points_df(spark, new_points)
    )
    expected = plain.dbscan_predict(train_points, new_points, 1.1, 4).tolist()
    assert_same_rows(predictions_df["id", "cluster_no"], enumerate(expected))


def test_dense_grid_cell_joins_to_outlier_as_single_row(spark, monkeypatch):
    original_nearby = eps_grid.EpsGrid.nearby
    join_input_counts = []

    def spy_nearby(grid, left, right):
        join_input_counts.extend([left.count(), right.count()])
        return original_nearby(grid, left, right)

    monkeypatch.setattr(eps_grid.EpsGrid, "nearby", spy_nearby)
    points = np.append(np.linspace(0.1, 0.9, 3_000), 1.8999)[:, None]
    _, labels_df = fit_dbscan(make_points_df(spark, points), 1.0, 5, "euclidean")
    assert_same_rows(
        labels_df, [(point_id, 0, point_id < 3_000) for point_id in range(3_001)]
    )
    assert max(join_input_counts) == 2


def test_recovers_synthetic_themes_across_categories(spark, monkeypatch):
    monkeypatch.setattr("tillwise.operators.clustering.sparse_kmeans.SEED_VECTORS", 80)
    rng = random.Random(0)
    words = [f"word{i}" for i in range(24)]
    rows = [
        (n, " ".join(rng.choices(words[n % 4 :: 4], k=8)), f"shelf{n % 7}", None)
        for n in range(200)
    ]
    schema = "product_id bigint, title string, category1 string, category2 string"
    tokenizer = WordPiece({word: token_id for token_id, word in enumerate(words)})
    themes_df = ProductVectors.fit(
        create_local_df(spark, rows, schema), tokenizer
    ).themes(4)
    assert_same_rows(
        themes_df["product_id", "cluster_no"], [(n, n % 4) for n in range(200)]
    )


def test_merges_are_unchanged_when_repeated_character_run_exceeds_budget(spark):
    words_df = create_local_df(spark, [["a" * 16]] * 2, "word string")
    small_budget_vocab, large_budget_vocab = (
        learn_vocabulary(words_df, [], "", TrainingSettings(), budget)
        for budget in (8, 99)
    )
    assert small_budget_vocab == large_budget_vocab


def test_corpus_round_trips_when_every_line_starts_with_bom(spark, tmp_path):
    lines_df = create_local_df(
        spark, [["\N{BOM}a"], ["\N{BOM}"], ["\N{BOM}\N{BOM}b"]] * 2, "line string"
    )
    delimited.write_lines(lines_df, str(tmp_path / "corpus"))
    assert_same_rows(delimited.read_lines(spark, str(tmp_path / "corpus")), lines_df)


def test_state_partitions_scale_with_size_of_table_replayed_in_place(
    spark, tmp_path, monkeypatch
):
    spark.range(0, 5_000, 1, 4).write.parquet(str(tmp_path / "table"))
    stream = runner.replay(spark, str(tmp_path / "table"), 3)
    assert (
        runner.estimate_state_partitions(stream)
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(runner, "INPUT_BYTES_PER_STORE", 1_000)
    table_bytes = sum(path.stat().st_size for path in tmp_path.glob("table/part-*"))
    assert runner.estimate_state_partitions(stream) == pytest.approx(
        table_bytes / 1_000, abs=2
    )

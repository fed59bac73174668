from zlib import crc32

import pytest

from tests.llm.corpus import make_documents_df, generate_text, make_dirty_documents_df
from tests.support import assert_same_rows, collect_rows
from tillwise.execution import create_local_df
from tillwise.llm import queries
from tillwise.llm.quality_classifier import CompressionClassifier
from tillwise.sources.tables import read_table

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def tables(spark, corpus_dir):
    return [read_table(spark, corpus_dir, name) for name in ("documents", "labels")]


@pytest.fixture(scope="module")
def classifier(tables):
    return queries.fit_quality_classifier(*tables)


def test_classifies_held_out_documents_accurately(spark, corpus_dir, texts, quality):
    rows = collect_rows(queries.quality_scores(spark, corpus_dir))
    assert sorted(row[0] for row in rows) == sorted(texts)
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    holdout_rows = [
        (quality[doc_id], *rest)
        for doc_id, held_out, *rest in rows
        if held_out and doc_id in quality
    ]
    assert sum(
        label == predicted for label, _, predicted in holdout_rows
    ) >= 0.97 * len(holdout_rows)
    assert sum((label - score) ** 2 for label, score, _ in holdout_rows) <= 0.02 * len(
        holdout_rows
    )


def test_model_is_independent_of_held_out_labels_and_row_order(tables, classifier):
    docs, labels = tables
    flip_holdout_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels = labels.selectExpr("doc_id", flip_holdout_expr).repartition(5)
    assert (
        queries.fit_quality_classifier(docs.union(docs).repartition(4), labels)
        == classifier
    )


def test_end_of_long_text_affects_score(spark, classifier, texts, quality):
    bad_text, good_text = (
        " ".join(texts[k] for k in quality if quality[k] == label) for label in (0, 1)
    )
    docs = make_documents_df(spark, [good_text[:30_000], good_text[:30_000] + bad_text])
    scores = dict(collect_rows(classifier.score(docs).drop("text")))
    assert scores[0] > 0.9 and scores[1] < 0.1


def test_save_load_round_trip(spark, classifier, tmp_path):
    classifier.save(spark, str(tmp_path))
    assert CompressionClassifier.load(spark, str(tmp_path)) == classifier


def test_fits_on_small_training_set(spark):
    docs = make_documents_df(
        spark,
        [
            generate_text(1, 30),
            generate_text(2, 30),
            "BUY NOW!!! " * 9,
            "BUY IT!!! " * 9,
        ],
    )
    labels = create_local_df(spark, [(0, 1), (1, 1), (2, 0), (3, 0)], LABEL_SCHEMA)
    scores = dict(
        collect_rows(CompressionClassifier.fit(docs, labels).score(docs).drop("text"))
    )
    assert min(scores[0], scores[1]) > 0.5 > max(scores[2], scores[3])


def test_handles_dirty_and_empty_input(spark):
    docs = make_dirty_documents_df(spark, "some text", "score", "label", "quality")
    label_rows = [(7, 1), (7, 1), (7, None), (None, 0), (8, 0), (9, 5)]
    model = CompressionClassifier.fit(
        docs, create_local_df(spark, label_rows, LABEL_SCHEMA)
    )
    scored_df = model.score(docs)
    assert scored_df.columns == docs.columns
    expected = [(7, 2 / 3), (7, 2 / 3), (None, 2 / 3), (None, 0.0)]
    assert_same_rows(scored_df.select("doc_id", "score"), expected)

    empty_df = make_documents_df(spark, [])
    model = CompressionClassifier.fit(
        empty_df, create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert model.score(empty_df).isEmpty()
    assert model.score(make_documents_df(spark, ["text"])).first().score == 0.5

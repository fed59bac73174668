"""Tests for the vectorizer's chunked join. All term counts are synthetic."""

import pytest

from tillwise.operators.text import vectorizer
from tillwise.operators.text.vectorizer import Vectorizer
from tillwise.workspace import materialize

TERMS_EXPR = "array('mug', 'mug ' || id % 50, '컵 ' || id % 7, 'own ' || id)"
TERM_COUNT_LAMBDA = "(term, i) -> struct(term, 1 + (id + i) % 3 AS term_count)"


def _counts(spark, n_products, product_id_expr="id"):
    counts_expr = (
        f"transform(slice({TERMS_EXPR}, 1, int(id % 5)), {TERM_COUNT_LAMBDA}) AS counts"
    )
    df = spark.range(n_products).selectExpr(
        f"{product_id_expr} AS product_id", counts_expr
    )
    return materialize(df, "counts")


@pytest.mark.parametrize(
    "weighting, max_df, term",
    [("tf-idf", None, "term_key"), ("count", 20, "term"), ("tf-idf", 0, "term_key")],
)
def test_chunked_join_matches_row_join_without_exploding_terms(
    spark, monkeypatch, capsys, weighting, max_df, term
):
    model = Vectorizer.fit(_counts(spark, 400), 400, weighting, max_df)
    counts_df = _counts(spark, 600)
    expected = sorted(model.transform(counts_df, term).collect())
    monkeypatch.setattr(vectorizer, "MAX_ROW_JOIN_BYTES", 0)
    vectors_df = model.transform(counts_df, term)
    vectors_df.explain()
    assert "Generate" not in capsys.readouterr().out
    assert sorted(vectors_df.collect()) == expected and len(expected) == 600


def test_large_catalogue_merges_duplicate_and_null_ids(spark, monkeypatch):
    counts_df = _counts(spark, 60, "nullif(id % 20, 0)")
    monkeypatch.setattr(vectorizer, "MAX_ROW_JOIN_BYTES", 0)
    assert Vectorizer.fit(counts_df, 60).transform(counts_df).count() == 20

"""Pair-counting agreement metrics between clusterings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillwise.execution import create_local_df
from tillwise.operators.clustering.centres import Centres, nearest_centre_per_model


def compute_model_agreement(
    points: DataFrame, models: Mapping[str, Centres]
) -> DataFrame:
    """Compute co-clustered pair counts and the adjusted Rand index for each pair of models.

    Point pairs are counted from cluster sizes rather than enumerated. Points are first aggregated
    by their combination of labels, so all models are compared in a single scan.
    """
    names = sorted(models)
    labels = nearest_centre_per_model([models[name] for name in names])["cluster_no"]
    contingency_pairs = (
        _explode_pairs(points.select(labels.alias("values")).groupBy("values").count())
        .cube("pair", "a", "b")
        .agg(F.sum("count").cast("decimal(18,0)").alias("n"))
        .selectExpr(
            "pair",
            "isnotnull(a) by_a",
            "isnotnull(b) by_b",
            "n * (n - 1) DIV 2 AS pairs",
        )
    )
    pair_counts = contingency_pairs.groupBy("pair").agg(
        expr("sum(if(by_a AND NOT by_b, pairs, 0)) AS together_a"),
        expr("sum(if(by_b AND NOT by_a, pairs, 0)) AS together_b"),
        expr("sum(if(by_a AND by_b, pairs, 0)) AS together_both"),
        expr("sum(if(by_a OR by_b, 0, pairs)) AS total"),
    )
    model_pairs = _explode_pairs(
        create_local_df(points.sparkSession, [[names]], "values array<string>")
    )
    model_pairs = model_pairs.selectExpr("pair", "a AS user_a", "b AS user_b")
    expected_index = "together_a / total * together_b"
    adjusted_rand = f"(together_both - {expected_index}) / (together_a / 2 + together_b / 2 - {expected_index})"
    is_degenerate = "together_a = together_b AND together_a IN (0, total)"
    return (
        model_pairs.join(pair_counts, "pair", "left")
        .fillna(0)
        .selectExpr("*", f"if({is_degenerate}, 1D, {adjusted_rand}) AS adjusted_rand")
        .drop("pair", "total")
    )


def _explode_pairs(df: DataFrame) -> DataFrame:
    """Explode ``values`` into all element pairs ``(a, b)``, with a position-based ``pair`` id."""
    return (
        df.selectExpr("*", "posexplode(values) AS (first, a)")
        .selectExpr(
            "*", "posexplode(slice(values, first + 2, size(values))) AS (gap, b)"
        )
        .withColumn("pair", expr("bigint(first) * size(values) + gap"))
    )

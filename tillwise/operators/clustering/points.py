"""Helpers for points, the ``(id, features)`` rows that every clustering algorithm takes as input."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, forall, lit, xxhash64

from tillwise.functions.numbers import is_finite

POINT_COLUMNS = ("r_scaled", "f_scaled", "m_scaled")


class TooFewPointsError(ValueError):
    """Raised when there are fewer distinct points than requested clusters."""


def to_points(
    df: DataFrame,
    columns: Sequence[str] = POINT_COLUMNS,
    key: str = "customer_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Assemble feature ``columns`` into points, dropping rows with null or non-finite values.

    A column may be listed more than once.
    """
    feature_cols = [col(name).cast("double") for name in columns]
    valid_df = df.where(reduce(and_, map(is_finite, feature_cols)))
    return valid_df.select(
        col(key).alias("id"), array(*feature_cols).alias("features"), *keep
    )


def vectors_to_points(
    df: DataFrame, column: str, key: str, dimensions: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert an array ``column`` to points.

    Only rows with exactly ``dimensions`` elements, all non-null and finite, are kept.
    """
    valid_df = df.where((F.size(column) == dimensions) & forall(column, is_finite))
    return valid_df.select(col(key).alias("id"), col(column).alias("features"), *keep)


def deduplicate_points(points: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate by ``features`` and ``extra_keys``.

    Each row keeps the lowest ``id`` in its group, with the number of points as ``weight``.
    """
    return points.groupBy("features", *extra_keys).agg(
        F.min("id").alias("id"), F.count("*").alias("weight")
    )


def count_distinct_points(points: DataFrame) -> int:
    return points.select("features").distinct().count()


def sample_points(points: DataFrame, count: int, size: int, seed: int = 0) -> pa.Table:
    """Sample up to ``size`` of the ``count`` points, selected and ordered by a seeded id hash."""
    uniform_hash = xxhash64(lit(seed), "id") / 2.0**64 + 0.5
    candidates = points.select("id", "features").where(
        uniform_hash < 2 * (size + 16) / count
    )
    return candidates.orderBy(uniform_hash).limit(size).toArrow()


def get_dimensions(points: DataFrame) -> int:
    """Return the length of the feature arrays, or 0 if there are no points."""
    row = points.select(F.size("features")).first()
    return row[0] if row else 0


def per_axis_sql(template: str, dimensions: int, separator: str = ", ") -> str:
    """Repeat the SQL ``template`` for each axis, substituting the axis index for ``{0}``."""
    return separator.join(template.format(axis) for axis in range(dimensions))


def mean_features(dimensions: int) -> Column:
    return expr(f"array({per_axis_sql('avg(features[{0}])', dimensions)})")

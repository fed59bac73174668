"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, explode, row_number


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"missing column(s) in {description}: {', '.join(missing)}; found {', '.join(df.columns)}"
        )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    Catalyst inlines a projected expression into every filter on it, but not a generator's output.
    """
    return df.withColumn(name, explode(array(expr)))


def semi_join(df: DataFrame, key: str, other_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` occurs in ``other_df``.

    Spark cannot split a hot key on the right side of a semi-join, so keys are deduplicated first.
    """
    return df.join(other_df.select(key).distinct(), key, "left_semi")


def anti_join(df: DataFrame, key: str, other_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` does not occur in ``other_df``."""
    return df.join(other_df.select(key).distinct(), key, "left_anti")


def top_k_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank`` column.

    Spark keeps only ``k`` rows per group and task before the shuffle, so skewed groups are safe.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("rank", row_number().over(window)).where(col("rank") <= k)

"""Consecutive row numbering without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    xxhash64,
)

from tillwise.execution import collect_if_small, create_local_df
from tillwise.workspace import materialize

# monotonically_increasing_id() stores the row's index within its partition in this many low bits.
_ROW_BITS = 33
MAX_LOCAL_GROUPS = 10_000


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    index_col: str = "row_index",
    start: int = 0,
) -> DataFrame:
    """Prepend a consecutive row index ordered by ``order_by``, which must have no ties.

    One range sort numbers the rows within each partition; only the partition sizes are collected.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        "_stamp", monotonically_increasing_id()
    )
    sorted_df = materialize(sorted_df, "sorted")
    partition_id = shiftright("_stamp", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = [
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    ]
    offsets = expr(
        f"array({', '.join(f'{n}L' for n in accumulate(ordered_sizes, initial=start))})"
    )
    index = get(offsets, partition_id) + col("_stamp").bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.select(index.alias(index_col), *df.columns)


def with_shuffled_index(df: DataFrame, key: str, seed: int = 0) -> DataFrame:
    """Number the rows in a pseudo-random order that depends only on ``seed`` and the keys."""
    return with_row_index(df, [xxhash64(lit(seed).cast("bigint"), key), key])


def assign_cluster_numbers(
    members: DataFrame,
    group_col: str,
    member_col: str,
    max_local_groups: int = MAX_LOCAL_GROUPS,
) -> DataFrame:
    """Map each integer group id to a zero-based ``cluster_no``, ordered by its lowest member."""
    groups = members.groupBy(group_col).agg(F.min(member_col).alias("_first"))
    local_groups = collect_if_small(groups, max_local_groups)
    if local_groups is not None:
        numbered = enumerate(local_groups.sort_by("_first")[group_col].to_pylist())
        return create_local_df(
            members.sparkSession, numbered, f"cluster_no int, {group_col} bigint"
        )
    numbered = with_row_index(groups, ["_first"], "cluster_no")
    return numbered.select(col("cluster_no").cast("int"), col(group_col).cast("bigint"))


def split_by_range(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split into consecutive, similarly sized ranges of non-null ``column``; some may be empty."""
    quantiles = [i / num_splits for i in range(1, num_splits)]
    bounds = (
        df.agg(percentile_approx(column, quantiles).cast("array<string>")).first()[0]
        or []
    )
    data_type = df.schema[column].dataType
    split_index = sum(
        ((col(column) > lit(bound).cast(data_type)).cast("int") for bound in bounds),
        lit(0),
    )
    return [df.where(split_index == i) for i in range(num_splits)]

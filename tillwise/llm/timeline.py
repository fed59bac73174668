"""As-of joins in Spark SQL that stay parallel when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    last,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from tillwise.workspace import materialize


def with_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the last non-null ``value_col`` in preceding rows with the same ``keys``.

    Rows that tie on ``order_by`` must have the same value. A window partitioned only by key would
    send a hot key to a single task. Instead, rows are range-partitioned by key and sort order, and
    each partition gets its preceding value from a lookup table with one row per partition.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    sort_key = when(col(value_col).isNotNull(), struct(*keys, *order_by))
    last_values = partitioned.groupBy("_range").agg(
        max_by(struct(*keys, value_col), sort_key).alias("_end")
    )
    last_values = materialize(last_values, "range-ends")
    has_value = dict(last_values.select("_range", col("_end").isNotNull()).collect())
    source_partitions = [-1]
    for partition_id in range(max(has_value, default=0)):
        source_partitions.append(
            partition_id if has_value.get(partition_id) else source_partitions[-1]
        )

    window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    local_previous = last(value_col, True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    source_partition = expr(f"array({', '.join(map(str, source_partitions))})[_range]")
    same_key = struct(*(col("_end")[key].alias(key) for key in keys)) == struct(*keys)
    return (
        partitioned.withColumn(output_col, local_previous)
        .withColumn("_range", source_partition)
        .join(broadcast(last_values), "_range", "left")
        .withColumn(
            output_col, coalesce(output_col, when(same_key, col("_end")[value_col]))
        )
        .drop("_range", "_end")
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    strict: bool = False,
) -> DataFrame:
    """Join each probe row to the latest event with the same ``keys`` at or before its time.

    The event is added as the struct ``output_col``. With ``strict``, it must be strictly earlier.
    Ties on time go to the event with the greatest values in its other columns. Null keys and times
    never match; those probe rows are preserved with a null result.
    """
    value_cols = [
        column for column in events.columns if column not in (*keys, time_col)
    ]
    event = struct(time_col, *value_cols).alias(output_col)
    probe = struct("*").alias("_probe")
    events = events.dropna(subset=[*keys, time_col]).select(*keys, time_col, event)
    combined = probes.select(*keys, time_col, probe).unionByName(
        events, allowMissingColumns=True
    )
    combined = combined.withColumn("_late", col("_probe").isNull() == strict)
    # Salt with a hash so that probe rows with the same key and time can be split across partitions.
    combined = combined.withColumn("_spread", F.hash("_probe"))
    joined = with_previous_non_null(
        combined,
        keys,
        [time_col, "_late", output_col, "_spread"],
        output_col,
        "_latest",
    )
    return joined.where("_probe IS NOT NULL").select(
        "_probe.*", col("_latest").alias(output_col)
    )

"""Customer drift metrics relative to a baseline month, its scaling and a segmentation model."""

from collections import defaultdict
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    least,
    lit,
    spark_partition_id,
)

from tillwise.execution import create_local_df
from tillwise.operators import rfm
from tillwise.operators.clustering.centres import Centres
from tillwise.operators.quantiles import stack_values
from tillwise.operators.rfm_reports import MONEY_DECIMALS
from tillwise.operators.scaling import Scaling
from tillwise.workspace import materialize

DRIFT_SCHEMA = (
    "as_of date, customers bigint, out_of_range bigint, recency_shift double, "
    "frequency_shift double, monetary_shift double, mean_cost double, cost_ratio double"
)


def monitor_drift(
    snapshots: DataFrame, baseline: date, model: Centres | None
) -> DataFrame:
    """Return drift metrics per month after ``baseline``, or no rows if the baseline is empty.

    ``out_of_range`` counts customers outside the baseline range for any feature. Each shift is the
    exact Kolmogorov-Smirnov distance from the baseline. ``mean_cost`` is the mean squared distance
    to the model's nearest centre under the baseline scaling, and ``cost_ratio`` divides it by the
    baseline's mean cost.
    """
    rounded = snapshots.where(col("as_of") >= baseline).select(
        "as_of", *rfm.RFM_COLUMNS
    )
    rounded = rounded.withColumn("monetary", F.round("monetary", MONEY_DECIMALS))
    rounded = materialize(rounded, "snapshots")
    log_features = rfm.with_log_features(rounded)
    baseline_df = log_features.where(col("as_of") == baseline)
    ranges = baseline_df.agg(
        *(array(F.min(name), F.max(name)) for name in rfm.RFM_COLUMNS)
    ).first()
    if None in ranges[0]:
        return create_local_df(snapshots.sparkSession, [], DRIFT_SCHEMA)

    in_range = least(
        *(col(name).between(*bounds) for name, bounds in zip(rfm.RFM_COLUMNS, ranges))
    )
    cost = model.nearest()["squared"] if model else lit(None).cast("double")
    points = Scaling.min_max(baseline_df, rfm.LOG_COLUMNS).transform(log_features)
    by_month = points.withColumn("features", array(*rfm.SCALED_COLUMNS)).groupBy(
        "as_of"
    )
    monthly_stats = sorted(
        by_month.agg(count("*"), count_if(~in_range), avg(cost)).collect()
    )
    ks_stats = _compute_ks_statistics(
        rounded, {month: size for month, size, *_ in monthly_stats}
    )
    baseline_cost = monthly_stats[0][-1]
    rows = [
        (
            month,
            size,
            out_of_range,
            *ks_stats[month],
            mean_cost,
            mean_cost / baseline_cost if baseline_cost else None,
        )
        for month, size, out_of_range, mean_cost in monthly_stats[1:]
    ]
    return create_local_df(snapshots.sparkSession, rows, DRIFT_SCHEMA)


def _compute_ks_statistics(
    snapshots: DataFrame, sizes: dict[date, int]
) -> dict[date, list[float]]:
    """Compute the Kolmogorov-Smirnov statistic against the first month, per month and feature.

    Distinct values are range-partitioned. Each partition's cumulative counts are offset by the
    totals of the preceding partitions, so no feature has to be processed by a single task.
    """
    month_cols = [f"month{i}" for i in range(len(sizes))]
    counts = (
        stack_values(snapshots, ["as_of"], rfm.RFM_COLUMNS)
        .groupBy("feature", "value")
        .agg(
            *(
                count_if(col("as_of") == month).alias(name)
                for month, name in zip(sizes, month_cols)
            )
        )
        .repartitionByRange("feature", "value")
    )
    counts = materialize(
        counts.withColumn("part", spark_partition_id()), "value-counts"
    )
    running_totals = defaultdict(lambda: np.zeros(len(month_cols), dtype=np.int64))
    offsets = []
    for feature, partition_id, *totals in sorted(
        counts.groupBy("feature", "part").sum(*month_cols).collect()
    ):
        offsets.append((feature, partition_id, running_totals[feature].tolist()))
        running_totals[feature] += totals
    offsets = create_local_df(
        counts.sparkSession, offsets, "feature string, part int, start array<long>"
    )

    window = Window.partitionBy("feature", "part").orderBy("value")
    cdf_cols = [
        ((col("start")[i] + F.sum(name).over(window)) / size).alias(name)
        for i, (name, size) in enumerate(zip(month_cols, sizes.values()))
    ]
    ks_exprs = [F.max(F.abs(col(name) - col(month_cols[0]))) for name in month_cols]
    cdfs = counts.join(offsets, ["feature", "part"]).select("feature", *cdf_cols)
    ks_by_feature = {
        name: stats for name, *stats in cdfs.groupBy("feature").agg(*ks_exprs).collect()
    }
    return {
        month: [ks_by_feature[name][i] for name in rfm.RFM_COLUMNS]
        for i, month in enumerate(sizes)
    }

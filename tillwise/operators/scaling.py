"""Min-max scaling and z-scores.

Unlike MLlib's scalers, a constant column becomes 0, nulls pass through, and z-scores use the
population standard deviation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, when


def rescale(value: Column, offset: Column, scale: Column) -> Column:
    """Return ``(value - offset) / scale``, or 0 if ``scale`` is 0 or null. Nulls stay null."""
    return when(scale > 0, (value - offset) / scale).when(value.isNotNull(), 0.0)


@dataclass(frozen=True)
class Scaling:
    """A fitted offset and scale per column. New values are scaled without clipping."""

    columns: Mapping[str, Sequence[float | None]]

    @classmethod
    def min_max(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Fit a scaler that maps each column's range to [0, 1]."""
        return cls._fit(
            df, {name: (F.min(name), F.max(name) - F.min(name)) for name in columns}
        )

    @classmethod
    def standard(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Fit a scaler that gives each column mean 0 and population standard deviation 1."""
        statistics = {
            name: (avg(name), when(F.max(name) > F.min(name), stddev_pop(name)))
            for name in columns
        }
        return cls._fit(df, statistics)

    @classmethod
    def _fit(
        cls, df: DataFrame, statistics: Mapping[str, tuple[Column, Column]]
    ) -> "Scaling":
        agg_exprs = [array(*pair).cast("array<double>") for pair in statistics.values()]
        return cls(dict(zip(statistics, df.agg(*agg_exprs).first())))

    def transform(self, df: DataFrame, suffix: str = "_scaled") -> DataFrame:
        """Add a scaled copy of each fitted column, with ``suffix`` appended to its name."""
        scaled_cols = {
            name
            + suffix: rescale(
                col(name), *(lit(param).cast("double") for param in params)
            )
            for name, params in self.columns.items()
        }
        return df.withColumns(scaled_cols)

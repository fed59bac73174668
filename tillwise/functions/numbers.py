"""Numeric predicates, sort keys and fingerprints."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, rint, struct, xxhash64

# Scores are compared at nine decimal places so that floating-point error cannot reorder ties.
SCORE_SCALE = 1e9
# Score bounds are relaxed by this much so that no match is lost to rounding or ties.
SCORE_TOLERANCE = 1e-8


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def quantize_score(score: Column | str) -> Column:
    """Quantize a score to whole units of 1e-9, for ranking and thresholding."""
    return rint((col(score) if isinstance(score, str) else score) * SCORE_SCALE)


def fingerprint(*columns: Column | str) -> Column:
    """Hash columns of any length into a 128-bit key. Nulls are treated as equal.

    The probability of any collision among 1e12 distinct rows is below 1e-14.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    inputs = [*columns, *map(isnull, columns)]
    return struct(
        xxhash64(*inputs).alias("high"), xxhash64(lit(1), *inputs).alias("low")
    )

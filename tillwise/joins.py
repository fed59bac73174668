"""Join strategies for skewed keys."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, pmod, xxhash64

from tillwise.execution import get_shuffle_partitions, get_input_bytes
from tillwise.workspace import materialize

MAX_BROADCAST_BYTES = 8 << 20
MIN_PART_ROWS = 100


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a file-backed table, or a subset of one, if its files are small."""
    return broadcast(df) if get_input_bytes(df) <= MAX_BROADCAST_BYTES else df


def broadcast_or_shuffle(df: DataFrame) -> DataFrame:
    """Like :func:`broadcast_if_small`, but force a sort-merge join for a larger table.

    Spark might otherwise broadcast it, because its size estimate assumes that a hash column
    compresses as well as the table's text columns.
    """
    return df.hint(
        "broadcast" if get_input_bytes(df) <= MAX_BROADCAST_BYTES else "merge"
    )


def shuffle_if_large(df: DataFrame) -> DataFrame:
    """Prevent broadcasting any subset of a large file-backed table. Small tables get no hint."""
    return df if get_input_bytes(df) <= MAX_BROADCAST_BYTES else df.hint("merge")


def adaptive_semi_join(df: DataFrame, key: str, others: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``others`` on ``key``, broadcasting the distinct keys if they are small.

    The keys are materialized to measure their size, which Spark would otherwise estimate from
    the whole of ``others``.
    """
    keys_df = materialize(others.select(key).distinct(), "keys")
    return df.join(broadcast_or_shuffle(keys_df), key, "left_semi")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a file-backed table, by broadcast if small, else by :func:`salted_join`."""
    if get_input_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, salt_by, how, counts)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join ``rows``, whose keys may be skewed, to a table with few rows per key.

    A key with over a quarter of the average rows per shuffle partition is salted by the hash of
    the ``salt_by`` column, and its rows in ``lookup_df`` are replicated for each salt value.
    ``rows`` is counted first, unless ``counts`` already has the ``count`` of the frequent keys.
    """
    # Equal numbers of different widths hash differently, so cast keys to their types in ``rows``.
    key_hash = xxhash64(*(col(key).try_cast(dict(rows.dtypes)[key]) for key in keys))
    total = (
        rows.count() if counts is None else counts.agg(F.sum("count")).first()[0] or 0
    )
    salt_counts = _hot_keys(
        rows.groupBy(*keys).count() if counts is None else counts, total, key_hash
    )
    if not salt_counts:
        return rows.join(lookup_df, list(keys), how)

    values_sql = ", ".join(f"({key}L, {count})" for key, count in salt_counts.items())
    hot_keys_df = broadcast(
        rows.sparkSession.sql(f"VALUES {values_sql} AS hot(_hash, _parts)")
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_hash", key_hash)
        return (
            hashed_df.join(hot_keys_df, "_hash", "left")
            .fillna(1, ["_parts"])
            .drop("_hash")
        )

    salted_df = with_salt_count(rows).withColumn(
        "_part", pmod(F.hash(salt_by), "_parts")
    )
    replicated_df = with_salt_count(lookup_df).withColumn(
        "_part", expr("explode(sequence(0, _parts - 1))")
    )
    return (
        salted_df.drop("_parts")
        .join(replicated_df.drop("_parts"), [*keys, "_part"], how)
        .drop("_part")
    )


def _hot_keys(counts: DataFrame, total: int, key_hash: Column) -> dict[int, int]:
    """Map the hash of each hot key to its number of salt values.

    The result has at most four keys per shuffle partition.
    """
    rows_per_salt = max(
        MIN_PART_ROWS, ceil(total / get_shuffle_partitions(counts.sparkSession) / 4)
    )
    hot_keys_df = counts.where(col("count") > rows_per_salt).select(key_hash, "count")
    return {key: ceil(count / rows_per_salt) for key, count in hot_keys_df.collect()}

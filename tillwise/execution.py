"""Execution helpers for parallelism, concurrent actions and bounded collects."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_ACTIONS = 8
BYTES_PER_TASK = 128 << 20


class TooManyRowsError(ValueError):
    """Raised when a DataFrame exceeds the row limit for collecting it to the driver."""


def estimate_task_count(df: DataFrame) -> int:
    """Return a task count that uses all cores and scales with the input files of ``df``."""
    num_files, num_bytes = _get_input_file_stats(df)
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        num_files,
        num_bytes // BYTES_PER_TASK,
    )


def spread(df: DataFrame, uneven: bool = False) -> DataFrame:
    """Repartition before expensive per-row work, unless the input files already use all cores.

    Set ``uneven`` for skewed input, e.g. when one stored value may expand to a third of the rows.
    A high file count is then not enough: the input must have ``BYTES_PER_TASK`` for every core.
    Streaming DataFrames are always repartitioned because their micro-batches may be small.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_files, num_bytes = (0, 0) if df.isStreaming else _get_input_file_stats(df)
    uses_all_cores = num_bytes >= cores * BYTES_PER_TASK or (
        num_files >= cores and not uneven
    )
    return df if uses_all_cores else df.repartition(cores)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def with_conf_defaults(spark: SparkSession, defaults: dict) -> Iterator[None]:
    """Temporarily apply ``defaults`` for any session configs that are unset.

    A streaming query copies the configs when it starts, so it keeps them after the context exits.
    """
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``, using Spark's cached file listings."""
    # PySpark has no accessor for a plan's statistics.
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    relations = {
        scan.relation() for scan in scans if scan.nodeName() == "LogicalRelation"
    }
    return sum(relation.sizeInBytes() for relation in relations)


def is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a plain file scan, whose tasks read rows deterministically."""
    return not df.isStreaming and (
        df._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    )


def _get_input_file_stats(df: DataFrame) -> tuple[int, int]:
    """Return the number of input files of ``df`` and their total size in bytes."""
    # DataFrame.inputFiles() would fetch the names from the JVM one call at a time.
    return len(df._jdf.inputFiles()), get_input_bytes(df)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table, raising rather than truncating above ``max_rows``."""
    table = collect_if_small(df, max_rows)
    if table is None:
        raise TooManyRowsError(f"more than {max_rows:,} {description}")
    return table


def collect_bounded_rows(df: DataFrame, max_rows: int, description: str) -> list[tuple]:
    """Like :func:`collect_bounded`, but return the rows as tuples."""
    table = collect_bounded(df, max_rows, description)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def iter_pages(df: DataFrame, key: str, size: int) -> Iterator[list[Row]]:
    """Yield pages of at most ``size`` rows, using keyset pagination on the unique ``key``."""
    remaining_df = df
    while page := remaining_df.orderBy(key).take(size):
        yield page
        if len(page) < size:
            return
        remaining_df = df.where(df[key] > page[-1][key])


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame that has known size statistics and needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

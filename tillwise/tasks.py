"""Helpers for running Python code on executors, always over Arrow batches."""

import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from tillwise.execution import estimate_task_count

# By default a batch of long strings can reach 64 MB, and a task holds several off-heap copies.
# This lower limit applies unless the session sets its own.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "7m"

_shipped_applications: set[str] = set()
_shipping_lock = threading.Lock()


def make_arrow_udf(
    func: Callable, return_type: DataType | str
) -> Callable[..., Column]:
    """Create a UDF from a type-annotated function that takes Arrow arrays or iterators of them."""
    _prepare_executors(SparkSession.active())
    return arrow_udf(func, return_type)


def map_partitions(
    frame: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    _prepare_executors(frame.sparkSession)
    return frame.mapInArrow(func, schema)


def map_groups(
    frame: DataFrame,
    tasks: int,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each size-bounded group, with the int column ``task`` as partition ID.

    Hash partitioning a few expensive groups would cause skew, overloading some tasks and leaving
    others idle.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in kernel(pa.Table.from_batches(batches)):
            yield from result.to_batches()

    _prepare_executors(frame.sparkSession)
    return (
        frame.repartitionById(tasks, "task")
        .groupBy("task", *keys)
        .applyInArrow(apply_kernel, schema)
    )


def map_group_batches(
    frame: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table, np.ndarray], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Apply ``kernel(rows, group_ids)`` to batches of small groups, never splitting a group.

    The ``keys`` columns must be numeric and non-null. ``group_ids`` holds each row's group index
    within the batch, in ascending order.
    """

    def compute_group_ids(rows: pa.Table) -> np.ndarray:
        key_values = np.column_stack([rows[key].to_numpy() for key in keys])
        return np.append(0, np.cumsum((key_values[1:] != key_values[:-1]).any(axis=1)))

    def iter_complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffered_batches: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            rows = pa.Table.from_batches([*buffered_batches, batch])
            group_ids = compute_group_ids(rows)
            last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
            buffered_batches = rows.slice(last_group_start).to_batches()
            if last_group_start:
                yield rows.slice(0, last_group_start)
        if buffered_batches:
            yield pa.Table.from_batches(buffered_batches)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_complete_groups(batches):
            for result in kernel(rows, compute_group_ids(rows)):
                yield from result.to_batches()

    partitioned_df = frame.repartition(
        estimate_task_count(frame), *keys
    ).sortWithinPartitions(*keys)
    return map_partitions(partitioned_df, apply_kernel, schema)


def _prepare_executors(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per application, so they need only NumPy and Arrow."""
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    with _shipping_lock:
        if app_id in _shipped_applications or not package_dir.is_dir():
            return
        # Spark serves the archive from the SparkFiles root directory and deletes it on shutdown.
        zip_path = (
            Path(SparkFiles.getRootDirectory())
            / "packages"
            / f"{package_dir.name}-tasks.zip"
        )
        zip_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(zip_path, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(zip_path))
        _shipped_applications.add(app_id)

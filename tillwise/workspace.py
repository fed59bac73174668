"""Scratch tables in the cluster's shared checkpoint directory.

DataFrames that are reused or updated iteratively are materialized as Parquet. This truncates
lineage, survives executor loss and gives Spark accurate size statistics, so later joins
broadcast only tables that really are small and can split skewed keys in the rest.
"""

import logging
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwise.execution import with_conf_defaults
from tillwise.sources import files

# Without this, shuffle files stay on the executors until the JVM garbage-collects their query.
_SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_log = logging.getLogger(__name__)
_application_folders: dict[tuple[str, str], str] = {}
_application_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's folder under the checkpoint root. It is deleted on exit."""
    root = get_checkpoint_root(spark)
    cache_key = spark.sparkContext.applicationId, root
    with _application_lock:
        if cache_key not in _application_folders:
            folder = files.join(root, f"tillwise-{uuid.uuid4().hex}")
            fs, hadoop_path = files.resolve(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[cache_key] = folder
        return _application_folders[cache_key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, valid until the application or enclosing scope ends."""
    parent = _scope_folder.get() or _get_application_folder(spark)
    return files.join(parent, f"{label}-{uuid.uuid4().hex}")


def materialize(
    frame: DataFrame,
    label: str,
    spark: SparkSession | None = None,
    *,
    bulky: bool = False,
) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, by default in the same session.

    Set ``bulky`` to use stronger (zstd) compression for large tables.
    """
    spark = spark or frame.sparkSession
    return _write_and_reload(
        spark, frame, label, scratch_path(spark, label), "zstd" if bulky else None
    )


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize ``build_df()`` and delete its intermediate scratch tables and shuffle files."""
    path = scratch_path(spark, label)
    with scratch_scope(spark), with_conf_defaults(spark, _SHUFFLE_CLEANUP):
        return _write_and_reload(spark, build_df(), label, path)


class IterationCheckpoint:
    """Checkpoints an iteratively updated DataFrame, retaining only the latest version."""

    def __init__(self, label: str) -> None:
        self._label, self._path = label, None

    def replace(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame``, then delete the previous checkpoint, which ``frame`` may read."""
        spark = frame.sparkSession
        path = scratch_path(spark, self._label)
        materialized_df = _write_and_reload(spark, frame, self._label, path)
        if self._path:
            _remove_scratch(spark, self._path)
        self._path = path
        return materialized_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running jobs do not accumulate them."""
    folder = scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _remove_scratch(spark, folder)


def _write_and_reload(
    spark: SparkSession,
    frame: DataFrame,
    label: str,
    path: str,
    compression: str | None = None,
) -> DataFrame:
    start_time = time.monotonic()
    # Dictionary encoding is slow and makes Spark underestimate large, low-cardinality tables.
    frame.write.option("parquet.enable.dictionary", False).parquet(
        path, compression=compression
    )
    _log.info("computed %s in %.1f s", label, time.monotonic() - start_time)
    return spark.read.schema(frame.schema).parquet(path)


def _remove_scratch(spark: SparkSession, path: str) -> None:
    """Recursively delete a path that this run obtained from :func:`scratch_path`."""
    fs, hadoop_path = files.resolve(spark, path)
    fs.delete(hadoop_path, True)

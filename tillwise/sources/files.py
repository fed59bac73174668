"""File utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def stem(path: str) -> str:
    """Return the base name of ``path`` without a CSV or Parquet extension."""
    return (
        str(path)
        .rstrip("/")
        .rpartition("/")[2]
        .removesuffix(".csv")
        .removesuffix(".parquet")
    )


def is_csv(path: str) -> bool:
    return str(path).rstrip("/").endswith(".csv")


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(folder, "_SUCCESS"))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything but part files and hidden files."""
    if not all(
        name.startswith(("part-", "_", ".")) for name in list_names(spark, path)
    ):
        raise FileExistsError(f"{path} holds files that are not a job's output")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_atomically(
    spark: SparkSession, folder: str, name: str, content: bytes
) -> None:
    """Create a file atomically by writing a temporary file and renaming it to ``name``."""
    fs, target_path = resolve(spark, join(folder, name))
    _, temp_path = resolve(spark, join(folder, f".draft-{uuid.uuid4().hex}"))
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(join(folder, name))

"""Read and write Parquet tables, and load raw files as a DataFrame with one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, substring_index, unix_millis

from tillwise.sources import files

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet, overwriting previous output, and read it back."""
    files.check_safe_to_overwrite(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file in ``folder``: file_id, file_name, arrived_at and the raw content."""
    return _to_raw_file_rows(spark.read.format("binaryFile").load(folder))


def stream_raw_files(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream files as they arrive in ``folder``, with the same schema as :func:`read_raw_files`."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    return _to_raw_file_rows(
        reader.option("maxFilesPerTrigger", files_per_batch).load(folder)
    )


def _to_raw_file_rows(binary_files: DataFrame) -> DataFrame:
    """Convert ``binaryFile`` rows to the raw file schema.

    ``file_id`` combines the modification time and path so that later files have higher ids.
    """
    return binary_files.select(
        format_string("%015d %s", unix_millis("modificationTime"), "path").alias(
            "file_id"
        ),
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        "content",
    )

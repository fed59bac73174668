"""Helpers for running ``foreachBatch`` queries and replaying stored tables as streams."""

from collections.abc import Callable, Iterator
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.execution import with_conf_defaults
from tillwise.operators.ordering import split_by_range, with_row_index
from tillwise.sources import files
from tillwise.workspace import materialize, scratch_path, scratch_scope

ROWS_PER_FILE = 100_000
INPUT_BYTES_PER_STORE = 1 << 30
# Deduplication state never expires, so keep it off-heap and use changelog checkpointing.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    stream_df: DataFrame,
    folder: str,
    handler: Callable[[DataFrame, int], None],
    *,
    output_mode: str = "append",
    every: str | None = None,
    read_once: bool = False,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ID, checkpointing under ``folder``.

    The query stops after processing the available data, unless ``every`` sets a trigger interval
    such as "1 minute". On restart, an interrupted batch is retried with the same ID. A handler that
    commits with this ID as its ``VersionedFolder`` version therefore has exactly-once semantics.

    Each batch is materialized first. Set ``read_once`` to skip this if the handler reads all of the
    batch's rows exactly once.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handler(
                batch_df if read_once else materialize(batch_df, "batch", spark),
                batch_id,
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    partition_conf = {
        "spark.sql.shuffle.partitions": estimate_state_partitions(stream_df)
    }
    with with_conf_defaults(spark, STATE_STORE_SETTINGS | partition_conf):
        return writer.option(
            "checkpointLocation", files.join(folder, "checkpoint")
        ).start()


def estimate_state_partitions(stream_df: DataFrame) -> int:
    """Estimate the state partition count from the source folders' size, at least one per core.

    Spark fixes the count when a query first starts, so the estimate leaves room for state growth.
    """
    spark, input_bytes = stream_df.sparkSession, 0
    # PySpark has no accessor for a stream's sources.
    leaves = stream_df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "StreamingRelation":
            path = leaf.dataSource().options().get("path")
            if path.isDefined() and files.exists(spark, path.get()):
                input_bytes += files.size(spark, path.get())
    return max(
        spark.sparkContext.defaultParallelism, ceil(input_bytes / INPUT_BYTES_PER_STORE)
    )


def stream_folder(
    template_df: DataFrame, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from ``folder``, oldest first, using the schema of ``template_df``."""
    reader = template_df.sparkSession.readStream.schema(template_df.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def replay(spark: SparkSession, path: str, batches: int) -> DataFrame:
    """Replay a stored table in at least ``batches`` similarly sized micro-batches, for backfills.

    Files are streamed in place. If there are too few, a repartitioned copy is streamed instead.
    """
    df = spark.read.parquet(path)
    num_files = len(df.inputFiles())
    if num_files < batches:
        num_files = batches * max(1, ceil(df.count() / ROWS_PER_FILE / batches))
        path = scratch_path(spark, "replay")
        df.repartition(num_files).write.parquet(path)
    return stream_folder(df, path, num_files // batches)


def replay_in_doubling_batches(
    df: DataFrame, key: str, min_batches: int
) -> Iterator[DataFrame]:
    """Write batches of 1, 2, 4, 8... rows by ascending ``key``, yielding the stream after each."""
    folder = scratch_path(df.sparkSession, "replay")
    indexed_df = with_row_index(df, [key])
    for batch_id in range(max(min_batches, indexed_df.count().bit_length())):
        batch_df = indexed_df.where(
            f"row_index BETWEEN {2**batch_id - 1} AND {2 ** (batch_id + 1) - 2}"
        )
        batch_df.drop("row_index").write.parquet(folder, mode="append")
        yield df.sparkSession.readStream.schema(df.schema).parquet(folder)


def replay_in_order(queue_df: DataFrame, order_column: str, batches: int) -> DataFrame:
    """Replay a stored queue as single-file micro-batches, ascending by ``order_column``."""
    folder = scratch_path(queue_df.sparkSession, "replay")
    for batch_df in split_by_range(queue_df, order_column, batches):
        batch_df.coalesce(1).write.parquet(folder, mode="append")
    return stream_folder(queue_df, folder, 1)

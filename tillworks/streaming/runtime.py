"""Helpers to start streaming queries with shared defaults and replay stored rows as a stream.

Every job takes ``every``: a trigger interval such as ``"1 minute"`` to run indefinitely, or None to
process the available data and stop. In both cases a restart resumes from the checkpoint.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillworks.session import apply_defaults, is_local_mode, new_work_folder
from tillworks.sources.storage import Location
from tillworks.sources.tables import stream_load_id

BatchWriter = Callable[[DataFrame, str], None]

_STATE_STORE = "spark.sql.streaming.stateStore"
_STREAM_SETTINGS = {
    # Keep state on local disk instead of the heap, and upload only the changelog after each batch.
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    # No output waits for a watermark, so state eviction can be deferred to the next non-empty batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults; a query copies the session config at startup."""
    defaults = dict(_STREAM_SETTINGS)
    if is_local_mode(spark):
        # Spark's defaults are sized for a cluster, and a stream cannot adapt them at runtime.
        cores = str(spark.sparkContext.defaultParallelism)
        defaults["spark.sql.shuffle.partitions"] = cores
        defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = cores
    applied_keys = apply_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def start(
    writer: DataStreamWriter, checkpoint: Location, every: str | None
) -> StreamingQuery:
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    with _stream_defaults(checkpoint.spark):
        return (
            writer.option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    checkpoint: Location,
    every: str | None,
) -> StreamingQuery:
    """Call ``batch_writer`` on each micro-batch, with a load ID that is stable across retries."""
    # The query ID is stable for the lifetime of a checkpoint. A new checkpoint restarts batch IDs
    # at 0, so include the query ID to avoid collisions with loads that are already stored.
    query_id: Future[str] = Future()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_writer(batch, stream_load_id(query_id.result(), batch_id))

    query = start(stream_df.writeStream.foreachBatch(write_batch), checkpoint, every)
    query_id.set_result(query.id)
    return query


class StreamReplay:
    """Replays a static DataFrame as a stream, in ``instalments`` partitions delivered one by one.

    ``partition_by`` is either the name of a column to hash or an expression giving each row's
    zero-based partition index. Hash partitioning ignores time, so a job sees late rows and
    duplicates across every restart.
    """

    def __init__(self, df: DataFrame, partition_by: str | Column, instalments: int = 2):
        spark = df.sparkSession
        folder = Location(spark, new_work_folder(spark, "replay"))
        self._waiting = folder / "waiting"
        self._arrived = folder / "arrived"
        self._names = [f"instalment={index}" for index in range(instalments)]
        if isinstance(partition_by, str):
            partition_by = pmod(xxhash64(partition_by), lit(instalments))
        partitioned_df = df.withColumn("instalment", partition_by)
        partitioned_df.write.partitionBy("instalment").parquet(self._waiting.path)
        self._arrived.make_folder()
        reader = spark.readStream.schema(df.schema)
        self.stream = reader.parquet(self._arrived.path, recursiveFileLookup=True)

    def deliver(self) -> bool:
        """Move the next partition into the stream's input folder; return whether it has rows."""
        partition_name = self._names.pop(0)
        if has_rows := (self._waiting / partition_name).exists():
            (self._waiting / partition_name).move_to(self._arrived / partition_name)
        return has_rows

    def feed_to(self, start_query: Callable[[DataFrame], StreamingQuery]) -> None:
        """Deliver the remaining partitions, running the query to completion after each."""
        while self._names:
            self.deliver()
            start_query(self.stream).awaitTermination()

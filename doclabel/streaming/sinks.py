"""Streaming sinks that append to, replace or upsert into a table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from doclabel.execution import default_setting, is_local
from doclabel.sources.versions import VersionedTable
from doclabel.streaming.upserts import UpsertTable

SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"
STATE_STORE_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A query copies the session config when it starts, so queries must not start concurrently.
_query_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A started streaming ``query`` and a function to ``read`` its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.read()


def append_rows(
    df: DataFrame,
    folder: str,
    every: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamJob:
    """Append to ``<folder>/table``. The file sink's metadata log ensures exactly-once writes."""
    spark, path = df.sparkSession, f"{folder}/table"
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    query = _start_query(spark, writer, folder, every)
    return StreamJob(query, lambda: spark.read.schema(df.schema).parquet(path))


def publish_aggregates(
    aggregates: DataFrame,
    folder: str,
    every: str | None = None,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Apply ``finish`` to a small running aggregate and publish it to ``<folder>/table`` per batch.

    The aggregates live in Spark's state store, so a replayed batch republishes the same content.
    The previous table version is retained for in-flight readers.
    """
    table = VersionedTable(aggregates.sparkSession, f"{folder}/table")

    def publish_batch(batch: DataFrame, _batch_id: int) -> None:
        single_partition_df = finish(batch).repartition(1)
        table.publish(single_partition_df)
        table.discard_before(table.current() - 1)

    writer = aggregates.writeStream.outputMode("complete").foreachBatch(publish_batch)
    return StreamJob(
        _start_query(aggregates.sparkSession, writer, folder, every), table.read
    )


def upsert_rows(
    df: DataFrame,
    folder: str,
    key: str,
    order_by: Sequence[str],
    every: str | None = None,
) -> StreamJob:
    """Upsert into ``<folder>/table``, keeping the latest row per key according to ``order_by``."""
    table = UpsertTable(df.sparkSession, f"{folder}/table", key, order_by)
    query = start_foreach_batch(
        df, lambda batch, _batch_id: table.upsert(batch), folder, every
    )
    return StreamJob(query, table.read)


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` with each batch and its id. A restart may replay the last batch."""
    return _start_query(
        df.sparkSession, df.writeStream.foreachBatch(process_batch), folder, every
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query.

    Unless the session config overrides it, state is stored off-heap in RocksDB with one partition
    per core. The partition count cannot change after the first start, so clusters get at least
    Spark's default to leave room for scaling out.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = (
        n_cores
        if is_local(spark)
        else max(n_cores, int(spark.conf.get(SHUFFLE_PARTITIONS_CONF_KEY)))
    )
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger
    )
    with (
        _query_start_lock,
        default_setting(spark, STATE_STORE_CONF_KEY, ROCKSDB_PROVIDER),
        default_setting(spark, SHUFFLE_PARTITIONS_CONF_KEY, n_partitions),
    ):
        return writer.start()

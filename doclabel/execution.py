"""Execution helpers for caching, concurrent jobs and bounded collection to the driver."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")


class TooLargeError(ValueError):
    """Raised when data that must fit on one machine, such as a model, exceeds its size limit."""


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit that callers can override through the session config key ``setting``."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table, or raise `TooLargeError` if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooLargeError(f"{description} has more than {max_rows:,} rows")
    return table


def materialise_bounded(df: DataFrame, max_rows: int, description: str) -> DataFrame:
    """Eagerly materialise a small ``df`` to avoid recomputing it. See `collect_bounded`."""
    return df.sparkSession.createDataFrame(
        collect_bounded(df, max_rows, description), df.schema
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, with size statistics for the optimizer."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work.

    Applies if there are fewer partitions than cores, or equally many but one has over twice the
    mean row count. A scan with more partitions is balanced by the scheduler and never shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    needs_repartition = n_partitions < n_cores
    if n_partitions == n_cores:
        row_counts = [
            n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        needs_repartition = max(row_counts, default=0) > 2 * sum(row_counts) / n_cores
    return df.repartition(n_cores, key) if needs_repartition else df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the context. Lost blocks are recomputed from lineage."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def default_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily set the config ``key`` to ``value``, unless the session already sets it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.unset(key)


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 8,
) -> list[Result]:
    """Run one Spark action per item, ``workers`` at a time, in the caller's job group."""
    items = list(items)
    if min(workers, len(items)) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)

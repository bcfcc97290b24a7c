"""Staging tables on shared cluster storage that truncate lineage and survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from doclabel.execution import default_setting
from doclabel.sources.folders import new_shared_folder, scratch_folder

Store = Callable[[DataFrame], DataFrame]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``df`` as Parquet and read it back. The files are kept for downstream reads."""
    return _written(df, new_shared_folder(df.sparkSession, purpose).path)


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str, options: dict[str, object] | None = None
) -> Iterator[Store]:
    """Yield a function like `stored` whose tables are deleted when the context exits."""
    table_ids = count()
    with scratch_folder(spark, purpose) as folder:
        yield lambda df: _written(df, f"{folder}/{next(table_ids)}", options)


def write_parquet(
    df: DataFrame, path: str, options: dict[str, object] | None = None
) -> None:
    """Write ``df`` and clean up its shuffle files without waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with default_setting(df.sparkSession, conf_key, "true"):
        df.write.options(**(options or {})).parquet(path)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for stages that must not be coalesced."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _written(
    df: DataFrame, path: str, options: dict[str, object] | None = None
) -> DataFrame:
    write_parquet(df, path, options)
    return df.sparkSession.read.schema(df.schema).parquet(path)

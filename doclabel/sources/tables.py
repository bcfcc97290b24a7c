"""Batch and streaming readers for the Parquet tables in a data folder."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from doclabel.execution import default_setting

FILES_PER_BATCH = 10_000
# By default, Spark ignores files that are more than a week older than the latest file.
MAX_FILE_AGE = "36500d"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    return spark.read.load(
        f"{data_dir}/{name}.parquet", format="parquet", schema=schema
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one task per path."""
    n_cores = spark.sparkContext.defaultParallelism
    return default_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", n_cores
    )


def create_file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a reader that processes each file once, however late, in bounded micro-batches."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    schema = read_table(spark, data_dir, name).schema
    # File streams treat a plain path as a folder; a glob also matches a single file.
    return create_file_stream_reader(spark, schema, files_per_batch).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )

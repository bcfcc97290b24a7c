"""The output folder for a job's tables, models and reports."""

import logging

from pyspark.sql import DataFrame, SparkSession

from doclabel.execution import run_in_parallel
from doclabel.sources.folders import new_shared_folder
from doclabel.sources.versions import VersionedTable

log = logging.getLogger(__name__)


class Outputs:
    """A job's output folder. Defaults to a new folder under the cluster's shared root."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = (
            str(path).rstrip("/") if path else new_shared_folder(spark, "output").path
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a published table."""
        return self.table(name).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of a table and read it back from storage."""
        published_df = self.table(name).publish(df)
        log.info("Wrote %s", self.path(name))
        return published_df

    def publish_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Publish several tables in parallel and return the stored tables by name."""
        published_dfs = run_in_parallel(
            self.spark, lambda name: self.publish(name, tables[name]), tables
        )
        return dict(zip(tables, published_dfs))

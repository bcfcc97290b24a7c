"""Merge-on-read upserts on plain Parquet. Write cost scales with batch size, not table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.operators.joins import MAX_BROADCAST_KEYS
from doclabel.operators.revisions import get_latest_versions
from doclabel.sources.folders import Folder
from doclabel.sources.versions import VersionedTable

# Compact when pending changes reach this many batches or this fraction of the base table's bytes.
MAX_PENDING_BATCHES = 64
MAX_PENDING_RATIO = 0.25


class UpsertTable:
    """A table that keeps the latest row per ``key`` according to ``order_by``.

    Each batch is written alongside the base table as pending changes, which are merged on read.
    Changes are compacted into the base table only when they reach a count or size threshold. The
    latest version is kept regardless of arrival order, so upserts are idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, order_by: Sequence[str]
    ):
        self.spark = spark
        self.key = key
        self.order_by = order_by
        # Version n of the base table includes all changes up to version n.
        self._stored = VersionedTable(spark, f"{path}/stored")
        self._changes = VersionedTable(spark, f"{path}/changes")

    def upsert(self, batch: DataFrame) -> None:
        self._changes.publish(self._latest(batch))
        if self._is_due():
            previous_version = self._stored.current() or 0
            self._stored.publish(self.read(), self._changes.current())
            self._stored.discard_before(previous_version)
            self._changes.discard_before(previous_version + 1)

    def exists(self) -> bool:
        """Return whether any batch has been upserted."""
        return self._changes.current() is not None

    def read(self, max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
        """Return the base table merged with any pending changes.

        If the changed keys are few enough to broadcast, only the matching base rows are shuffled.
        Otherwise the whole table is shuffled once.
        """
        base_version = self._stored.current()
        pending_paths = [folder.path for folder in self._pending(base_version)]
        if base_version is None:
            if not pending_paths:
                raise FileNotFoundError(
                    f"nothing was upserted into {self._changes.folder.path}"
                )
            changes_df = self.spark.read.parquet(*pending_paths)
            return changes_df if len(pending_paths) == 1 else self._latest(changes_df)
        base_df = self.spark.read.parquet(self._stored.location(base_version).path)
        if not pending_paths:
            return base_df
        changes_df = self.spark.read.schema(base_df.schema).parquet(*pending_paths)
        if changes_df.count() > max_broadcast_keys:
            return self._latest(base_df.unionByName(changes_df))
        changed_keys = F.broadcast(changes_df.select(F.col(self.key).alias("_changed")))
        join_condition = F.col(self.key).eqNullSafe(F.col("_changed"))
        matched_df = base_df.join(changed_keys, join_condition, "left_semi")
        unmatched_df = base_df.join(changed_keys, join_condition, "left_anti")
        return unmatched_df.unionByName(
            self._latest(matched_df.unionByName(changes_df))
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_versions(df, [self.key], self.order_by)

    def _pending(self, base_version: int | None) -> list[Folder]:
        versions = self._changes.committed(after=base_version or 0)
        return [self._changes.location(version) for version in versions]

    def _is_due(self) -> bool:
        base_version = self._stored.current()
        pending_folders = self._pending(base_version)
        if base_version is None:
            return len(pending_folders) > 1
        pending_ratio = (
            sum(folder.size() for folder in pending_folders)
            / self._stored.location(base_version).size()
        )
        return (
            len(pending_folders) >= MAX_PENDING_BATCHES
            or pending_ratio >= MAX_PENDING_RATIO
        )

"""Incremental updates to a stored corpus from a feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.corpus import Corpus
from doclabel.operators.joins import broadcast_if_small
from doclabel.operators.prepare import select_columns
from doclabel.operators.revisions import upsert_revisions
from doclabel.sources.versions import VersionedTable
from doclabel.streaming.upserts import UpsertTable


class WorkingCorpus:
    """A copy of a corpus's working columns, updated by upserting feeds.

    The original rows are written once. Each document's latest delivery is stored separately with
    its ``version_order`` columns, and the two tables are merged on read. An upsert therefore writes
    only new revisions, and deliveries may be out of order, duplicated or split across batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        corpus: Corpus,
        version_order: Sequence[str],
    ):
        self.corpus = corpus
        self.version_order = version_order
        self._original = VersionedTable(spark, f"{path}/original")
        self._revisions = UpsertTable(
            spark, f"{path}/revisions", corpus.id_col, version_order
        )

    def start_from(self, original: DataFrame) -> None:
        """Load the original rows, unless they have already been loaded."""
        if self._original.current() is None:
            self._original.publish(select_columns(original, self.corpus))

    def merge(self, feed: DataFrame) -> None:
        """Upsert a feed. `read` returns the previous content until the upsert commits."""
        id_col = self.corpus.id_col
        version = F.struct(*self.version_order)
        deliveries = select_columns(feed, self.corpus, *self.version_order)
        if self._revisions.exists():
            current_versions = self._revisions.read().select(
                id_col, version.alias("held")
            )
            changed_ids = (
                deliveries.groupBy(id_col)
                .agg(F.max(version).alias("offered"))
                .join(current_versions, id_col, "left")
                .filter(F.col("held").isNull() | (F.col("offered") > F.col("held")))
                .select(id_col)
            )
            if changed_ids.isEmpty():
                return
            deliveries = deliveries.join(
                broadcast_if_small(changed_ids), id_col, "left_semi"
            )
        self._revisions.upsert(deliveries)

    def read(self) -> DataFrame:
        """Return the current documents, each with its ``outcome``; see `upsert_revisions`."""
        original = self._original.read()
        revisions = (
            self._revisions.read() if self._revisions.exists() else original.limit(0)
        )
        return upsert_revisions(original, revisions, self.corpus)

"""Deduplicate and upsert document revisions, which may arrive out of order or more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.corpus import Corpus
from doclabel.operators.joins import broadcast_if_small


def get_latest_versions(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting lowest.

    Uses an aggregation, so each task shuffles one row per key however many versions it reads.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return latest.select(*key_cols, "_row.*").select(*df.columns)


def upsert_revisions(
    target_df: DataFrame, revisions: DataFrame, corpus: Corpus
) -> DataFrame:
    """Upsert ``revisions``, at most one per id, into the corpus columns of ``target_df``.

    A revision replaces the whole document, except that a null label keeps the existing label.
    ``outcome`` records whether each row was ``kept``, ``updated`` or ``inserted``.

    Existing texts are only anti-joined against the ids being replaced. As long as those ids can be
    broadcast, the corpus is read without a shuffle.
    """
    id_col = corpus.id_col
    label_col = corpus.label_col
    existing = target_df.select(*corpus.columns, F.lit("kept").alias("outcome"))

    replaced_ids = existing.select(id_col).join(revisions, id_col, "left_semi")
    unchanged = existing.join(broadcast_if_small(replaced_ids), id_col, "left_anti")

    existing_labels = existing.select(id_col, F.struct(label_col).alias("_old"))
    existing_row = F.col("_old")
    upserted = revisions.join(existing_labels, id_col, "left").withColumns(
        {
            label_col: F.coalesce(label_col, existing_row[label_col]),
            "outcome": F.when(existing_row.isNull(), "inserted").otherwise("updated"),
        }
    )
    return unchanged.unionByName(upserted.select(*existing.columns))

"""Score unlabelled documents with a fitted model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.corpus import Corpus
from doclabel.models import ModelRegistry, TextModel
from doclabel.operators.joins import broadcast_if_small
from doclabel.operators.prepare import drop_empty_text
from doclabel.sources.versions import AppendTable


def propose_labels(model: TextModel, documents: DataFrame, corpus: Corpus) -> DataFrame:
    """Return the ``predicted`` class and ``confidence`` for each unlabelled document with text."""
    unlabelled_df = documents.filter(F.col(corpus.label_col).isNull())
    predictions = model.predict(drop_empty_text(unlabelled_df, corpus.text_cols))
    return predictions.select(
        corpus.id_col, *corpus.context_cols, "predicted", "confidence"
    )


def score_new_deliveries(
    feed: DataFrame,
    registry_path: str,
    scores_path: str,
    id_col: str,
    key_col: str = "delivery_id",
) -> DataFrame:
    """Incrementally score a feed with the deployed model and return the full scores table.

    Only deliveries missing from the table are scored and appended, so reruns are idempotent on
    ``key_col``, even after an interrupted write. Deliveries are deduplicated after scoring, when
    each row is only a few bytes and no longer includes the text.
    """
    spark = feed.sparkSession
    model = ModelRegistry(spark, registry_path).load()

    def score_deliveries(deliveries: DataFrame) -> DataFrame:
        predictions = model.predict(
            drop_empty_text(deliveries, model.featurizer.text_cols)
        )
        return predictions.select(
            key_col, id_col, "predicted", "confidence"
        ).dropDuplicates([key_col])

    table = AppendTable(spark, scores_path)
    scores = score_deliveries(feed)
    if table.current() is None:
        table.append(scores)
    else:
        unscored_keys = (
            feed.select(key_col)
            .distinct()
            .join(table.read(scores.schema), key_col, "left_anti")
        )
        if not unscored_keys.isEmpty():
            table.append(
                score_deliveries(
                    feed.join(broadcast_if_small(unscored_keys), key_col, "left_semi")
                )
            )
    return table.read(scores.schema)

"""Evaluate a model on held-out rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.corpus import Corpus
from doclabel.execution import cached
from doclabel.functions.predictions import is_misclassified
from doclabel.models import Learner, TextModel, fit
from doclabel.operators.audit import preview_text
from doclabel.operators.features import Featurizer
from doclabel.operators.metrics import (
    classification_metrics,
    materialise_counts,
    confusion_counts,
    confusion_grid,
)
from doclabel.operators.mistakes import EXCERPT_LENGTH, error_counts, error_vs_support
from doclabel.operators.prepare import filter_labelled_rows
from doclabel.operators.splits import is_test, is_train, keyed_split
from doclabel.sources.outputs import Outputs

NUM_PREVIEW_MISTAKES = 10
NUM_PREVIEW_PREDICTIONS = 10


@dataclass(frozen=True, eq=False)
class Evaluation:
    """Evaluation tables, each stored under its attribute name in the output directory.

    Attributes:
        label_order: The model's classes by index.
        metrics: One row with accuracy and weighted F1, precision and recall.
        confusion_matrix: Row count ``n`` per ``label`` and ``prediction`` name, including zeros.
        error_report: Each class's share of the test rows and its share of the errors.
        mistakes: Every misclassified document, with its prediction and class probabilities.
        mistake_preview: The first few misclassified documents, with truncated text.
        prediction_preview: The first few predictions by id, whether correct or not.
    """

    label_order: DataFrame
    metrics: DataFrame
    confusion_matrix: DataFrame
    error_report: DataFrame
    mistakes: DataFrame
    mistake_preview: DataFrame
    prediction_preview: DataFrame

    def metric_columns(self, *names: str) -> list[Column]:
        """Return the named metrics as literal columns to add to each row of a report."""
        metrics_row = self.metrics.first()
        return [F.lit(metrics_row[name]).cast("double").alias(name) for name in names]


def evaluate_model(
    model: TextModel, test_df: DataFrame, corpus: Corpus, outputs: Outputs
) -> Evaluation:
    """Score the labelled rows in ``test_df`` once and publish all `Evaluation` tables."""
    label_col = corpus.label_col
    detail_struct = F.struct(*corpus.columns, "prediction", "predicted", "probability")
    # Keep text only for misclassified rows, so the cache is much smaller than the test set.
    error_detail = F.when(is_misclassified(label_col, "predicted"), detail_struct)
    prediction_cols = [corpus.id_col, label_col, "predicted", "probability"]
    predictions = model.predict(test_df).select(
        *prediction_cols, error_detail.alias("mistake")
    )
    with cached(predictions):
        counts = materialise_counts(
            confusion_counts(predictions, [], label_col, "predicted")
        )
        misclassified_df = predictions.filter(F.col("mistake").isNotNull()).select(
            "mistake.*"
        )
        preview_df = (
            predictions.select(prediction_cols)
            .orderBy(prediction_cols)
            .limit(NUM_PREVIEW_PREDICTIONS)
        )
        prediction_tables = outputs.publish_all(
            mistakes=misclassified_df, prediction_preview=preview_df
        )
    mistakes = prediction_tables["mistakes"]
    reports = outputs.publish_all(
        label_order=model.label_table(test_df.sparkSession),
        metrics=classification_metrics(counts),
        confusion_matrix=confusion_grid(counts, model.labels),
        error_report=_build_error_report(counts, label_col),
        mistake_preview=preview_text(
            mistakes,
            NUM_PREVIEW_MISTAKES,
            corpus.text_cols,
            EXCERPT_LENGTH,
            key=corpus.id_col,
        ),
    )
    return Evaluation(**prediction_tables, **reports)


def holdout_error_report(
    documents: DataFrame, corpus: Corpus, featurizer: Featurizer, learner: Learner
) -> DataFrame:
    """Split a corpus, fit a model and return only its error report, without writing outputs."""
    label_col = corpus.label_col
    split_df = keyed_split(filter_labelled_rows(documents, corpus), corpus.id_col)
    model = fit(split_df.filter(is_train()), label_col, featurizer, learner)
    predictions = model.predict(split_df.filter(is_test()))
    return _build_error_report(
        confusion_counts(predictions, [], label_col, "predicted"), label_col
    )


def _build_error_report(counts: DataFrame, label_col: str) -> DataFrame:
    errors = error_counts(counts, ["label"], n_col="n").withColumnRenamed(
        "label", label_col
    )
    return error_vs_support(errors, label_col)

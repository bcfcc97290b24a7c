"""Streaming monitoring of deployed models' predictions."""

from pyspark.sql import DataFrame

from doclabel.functions.periods import month_start
from doclabel.operators.metrics import classification_metrics, confusion_counts
from doclabel.operators.monitoring import monthly_prediction_counts, prediction_drift
from doclabel.streaming.sinks import StreamJob, publish_aggregates


def monitor_metrics(
    predictions: DataFrame,
    folder: str,
    model_col: str,
    time_col: str,
    every: str | None = None,
) -> StreamJob:
    """Maintain a table of classification metrics by model and ``month_start``.

    The state holds one confusion count per model, month and class pair, so it stays small even
    though old months are never evicted.
    """
    counts = confusion_counts(
        predictions, [model_col, month_start(time_col).alias("month_start")]
    )
    return publish_aggregates(
        counts,
        folder,
        every,
        finish=lambda totals: classification_metrics(
            totals, [model_col, "month_start"]
        ),
    )


def monitor_drift(
    predictions: DataFrame,
    folder: str,
    model_col: str,
    time_col: str,
    every: str | None = None,
) -> StreamJob:
    """Maintain a table of each model's monthly `prediction_drift`. No labels are required."""
    monthly_counts = monthly_prediction_counts(predictions, model_col, time_col)
    return publish_aggregates(
        monthly_counts,
        folder,
        every,
        lambda totals: prediction_drift(totals, model_col),
    )

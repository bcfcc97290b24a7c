"""Classification metrics, all derived from confusion counts so predictions are scanned only once.

Confusion counts have the columns ``label``, ``prediction`` and ``n``, preceded by any ``by``
grouping columns such as model or period. Classes may be names or indices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.execution import TooLargeError, materialise_bounded
from doclabel.functions.logic import sum_where
from doclabel.functions.predictions import to_array_index, index_of, string_array
from doclabel.functions.ratios import safe_ratio
from doclabel.sources.outputs import Outputs

METRICS = ("accuracy", "f1", "weighted_precision", "weighted_recall")
# Confusion counts above this row limit are written to the shared folder instead of held in memory.
MAX_LOCAL_CELLS = 1_000_000


def confusion_counts(
    predictions: DataFrame,
    by: Sequence[Column | str] = (),
    label_col: str = "label",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Count the labelled rows for each observed pair of true and predicted class."""
    class_cols = [
        F.col(label_col).alias("label"),
        F.col(prediction_col).alias("prediction"),
    ]
    labelled = predictions.filter(F.col(label_col).isNotNull())
    return labelled.groupBy(*by, *class_cols).agg(F.count("*").alias("n"))


def materialise_counts(counts: DataFrame) -> DataFrame:
    """Materialise confusion counts so downstream reports do not recompute the predictions."""
    try:
        return materialise_bounded(
            counts, MAX_LOCAL_CELLS, "the confusion table"
        ).coalesce(1)
    except TooLargeError:
        return Outputs(counts.sparkSession).publish("confusion_counts", counts)


def per_class_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, precision, recall and F1 for each ``class`` seen as a label or prediction."""
    is_label_side = F.col("side") == 0
    is_correct = is_label_side & (F.col("label") == F.col("prediction"))
    exploded = counts.select(
        "*", F.posexplode(F.array("label", "prediction")).alias("side", "class")
    )
    totals = exploded.groupBy(*by, "class").agg(
        sum_where("n", is_label_side).alias("n_true"),
        sum_where("n", ~is_label_side).alias("n_predicted"),
        sum_where("n", is_correct).alias("n_correct"),
    )
    return totals.withColumns(
        {
            "class_precision": safe_ratio("n_correct", "n_predicted"),
            "class_recall": safe_ratio("n_correct", "n_true"),
            "class_f1": safe_ratio(
                2 * F.col("n_correct"), F.col("n_true") + F.col("n_predicted")
            ),
        }
    )


def classification_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``mistakes`` and the `METRICS` per group, weighting classes by support.

    The metrics are null for groups with no predictions, e.g. from a model without training rows.
    """
    n = F.sum("n_true")
    has_predictions = F.bool_or(F.col("class").isNotNull() & (F.col("n_predicted") > 0))
    denominator = F.when(has_predictions, n)

    def weighted_average(metric_col: str) -> Column:
        # Decimal sums are order-independent, so equal counts give equal metrics, preserving ties.
        weighted_values = (F.col("n_true") * F.col(metric_col)).cast("decimal(38, 18)")
        return F.sum(weighted_values).cast("double") / denominator

    accuracy = F.sum("n_correct") / denominator
    return (
        per_class_metrics(counts, by)
        .groupBy(*by)
        .agg(
            F.coalesce(n, F.lit(0)).alias("n"),
            F.coalesce(n - F.sum("n_correct"), F.lit(0)).alias("mistakes"),
            accuracy.alias("accuracy"),
            weighted_average("class_f1").alias("f1"),
            weighted_average("class_precision").alias("weighted_precision"),
            # Support-weighted recall simplifies to accuracy.
            accuracy.alias("weighted_recall"),
        )
    )


def confusion_matrices(
    counts: DataFrame, models: DataFrame, model_col: str
) -> DataFrame:
    """Build each model's zero-filled confusion matrix from confusion counts of class indices.

    ``models`` has one row of ``class_names`` per ``model_col``. The result has a row per true
    class, with ``label_index``, ``class_name`` and the ``counts`` by predicted index.
    """
    cells = counts.select(
        model_col,
        to_array_index("label").alias("label_index"),
        to_array_index("prediction").alias("position"),
        "n",
    ).dropna()
    observed = cells.groupBy(model_col, "label_index").agg(
        F.map_from_entries(F.collect_list(F.struct("position", "n"))).alias("observed")
    )
    classes = models.select(
        model_col,
        "class_names",
        F.posexplode("class_names").alias("label_index", "class_name"),
    )
    matrix_row = F.transform(
        "class_names",
        lambda _, index: F.coalesce(F.try_element_at("observed", index), F.lit(0)),
    )
    return classes.join(observed, [model_col, "label_index"], "left").select(
        model_col, "label_index", "class_name", matrix_row.alias("counts")
    )


def confusion_grid(counts: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Zero-fill the missing pairs in one model's confusion counts of class names.

    Predictions cover ``class_names``. Labels cover those and any other labels in ``counts``.
    """
    names = string_array(class_names)
    known_labels = counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(names).alias("label")
    )
    zero_counts = known_labels.unionByName(counts.select("label")).select(
        "label", F.explode(names).alias("prediction"), F.lit(0).alias("n")
    )
    cells = counts.filter(F.col("prediction").isNotNull()).unionByName(zero_counts)
    return cells.groupBy("label", "prediction").agg(F.sum("n").alias("n"))


def confusion_table(grid: DataFrame, class_names: Sequence[str]) -> DataFrame:
    """Pivot a `confusion_grid` for display: a row per true class, a column per predicted class.

    Both follow the order of ``class_names``. Labels unknown to the model are sorted last.
    """
    pivot_cols = [sum_where("n", F.col("prediction") == name) for name in class_names]
    sort_key = index_of(class_names, "label").asc_nulls_last()
    pivoted = (
        grid.groupBy("label").agg(*pivot_cols, F.sum("n")).orderBy(sort_key, "label")
    )
    return pivoted.toDF("true class", *class_names, "all")

"""Error analysis for model predictions. Each input row has a ``label`` and a ``prediction``.

Reports first aggregate predictions with `error_counts`, so their window functions process one row
per class rather than one per document. Unlabelled rows are excluded from all counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doclabel.corpus import Corpus
from doclabel.functions.logic import sum_where
from doclabel.functions.predictions import confidence, is_misclassified
from doclabel.functions.ratios import percentage, safe_ratio
from doclabel.operators.audit import truncate_text_columns
from doclabel.operators.joins import broadcast_if_small, salted_lookup
from doclabel.operators.ordering import top_per_group

# Maximum number of characters of a misclassified text to show in a report.
EXCERPT_LENGTH = 1000


def error_counts(
    predictions: DataFrame, by: Sequence[str], n_col: str | None = None
) -> DataFrame:
    """Count the labelled rows (``n``) and misclassified rows (``mistakes``) per group.

    For pre-aggregated input such as confusion counts, ``n_col`` holds each row's prediction count.
    """
    row_weight = F.lit(1) if n_col is None else F.col(n_col)
    labelled = predictions.filter(F.col("label").isNotNull())
    return labelled.groupBy(*by).agg(
        F.sum(row_weight).alias("n"),
        sum_where(row_weight, is_misclassified()).alias("mistakes"),
    )


def error_rates(errors: DataFrame) -> DataFrame:
    """Add ``error_rate`` to `error_counts`."""
    return errors.withColumn("error_rate", F.col("mistakes") / F.col("n"))


def errors_by_attribute(
    predictions: DataFrame,
    documents: DataFrame,
    id_col: str,
    attribute_col: str,
    by: Sequence[str],
) -> DataFrame:
    """Compute `error_counts` grouped by a document attribute, which is null for missing documents.

    Predictions are pre-aggregated per document so frequently scored documents do not skew the
    join.
    """
    per_document = error_counts(predictions, [*by, id_col])
    joined = per_document.join(documents.select(id_col, attribute_col), id_col, "left")
    return joined.groupBy(*by, attribute_col).agg(
        F.sum("n").alias("n"), F.sum("mistakes").alias("mistakes")
    )


def error_share(errors: DataFrame, class_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute each class's share of its group's errors from per-class `error_counts`.

    Classes without errors are omitted.
    """
    total_errors = F.sum("mistakes").over(Window.partitionBy(*by))
    return errors.filter(F.col("mistakes") > 0).select(
        *by,
        class_col,
        F.col("mistakes").alias("mistake_count"),
        total_errors.alias("total_mistakes"),
        percentage("mistakes", total_errors).alias("mistake_percentage"),
    )


def error_vs_support(
    errors: DataFrame, class_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each class's share of the rows and of the errors from per-class `error_counts`."""
    group_window = Window.partitionBy(*by)
    return errors.select(
        *by,
        class_col,
        F.col("n").alias("test_count"),
        percentage("n", F.sum("n").over(group_window)).alias("test_percentage"),
        F.col("mistakes").alias("mistake_count"),
        percentage("mistakes", F.sum("mistakes").over(group_window)).alias(
            "mistake_percentage"
        ),
    )


def flag_weak_classes(errors: DataFrame, class_col: str, model_col: str) -> DataFrame:
    """Flag classes whose share of a model's errors exceeds their share of its test rows.

    ``errors`` holds `error_counts` per model and class. ``previous_error_rate`` is the class's
    error rate for the closest preceding ``model_col`` value that includes the class.
    """
    model_window = Window.partitionBy(model_col)
    test_share = safe_ratio("n", F.sum("n").over(model_window))
    class_error_share = safe_ratio("mistakes", F.sum("mistakes").over(model_window))
    history_window = Window.partitionBy(class_col).orderBy(model_col)
    return error_rates(errors).select(
        model_col,
        class_col,
        test_share.alias("test_share"),
        class_error_share.alias("mistake_share"),
        (class_error_share > test_share).alias("over_represented"),
        "error_rate",
        F.lag("error_rate").over(history_window).alias("previous_error_rate"),
    )


def misclassified_rows(
    predictions: DataFrame,
    documents: DataFrame,
    corpus: Corpus,
    text_len: int = EXCERPT_LENGTH,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return misclassified rows with their document's truncated texts (null if it is missing).

    Before any shuffle, texts are truncated and, if the misclassified ids can be broadcast, filtered
    to those ids. The join is salted on the ``spread_by`` columns, or on all columns by default.
    """
    texts = documents.select(corpus.id_col, *corpus.text_cols)
    misclassified = predictions.filter(is_misclassified())
    error_ids = broadcast_if_small(misclassified.select(corpus.id_col).distinct())
    excerpts = truncate_text_columns(texts, corpus.text_cols, text_len).join(
        error_ids, corpus.id_col
    )
    return salted_lookup(
        misclassified, excerpts, [corpus.id_col], spread_by or misclassified.columns
    )


def top_confident_errors(
    predictions: DataFrame, id_col: str, by: Sequence[str], k: int = 10
) -> DataFrame:
    """Return the ``k`` misclassified documents with the highest ``confidence`` in each group."""
    misclassified = predictions.filter(is_misclassified()).withColumn(
        "confidence", confidence()
    )
    prediction_struct = F.struct("label", "prediction", "confidence")
    sort_key = F.struct(-F.col("confidence"), "prediction", "label")
    per_document = (
        misclassified.filter(F.col("confidence").isNotNull())
        .groupBy(*by, id_col)
        .agg(F.min_by(prediction_struct, sort_key).alias("verdict"))
        .select(*by, id_col, "verdict.*")
    )
    return top_per_group(per_document, by, [F.desc("confidence"), id_col], k)


def unanimous_errors(
    decoded: DataFrame, id_col: str, class_col: str, model_col: str, min_models: int = 2
) -> DataFrame:
    """Return documents scored by at least ``min_models`` models, all predicting the same wrong class.

    ``decoded`` has the ``predicted`` class by name, since indices differ between models. Agreement
    between independent models suggests the document may be mislabelled. A document with any null
    ``predicted`` is excluded, because that prediction may have been correct.
    """
    all_decoded = F.every(F.col("predicted").isNotNull())
    labelled = decoded.filter(F.col(class_col).isNotNull())
    documents = labelled.groupBy(id_col, class_col).agg(
        F.min("predicted").alias("predicted"),
        (all_decoded & (F.min("predicted") == F.max("predicted"))).alias("agreed"),
        F.size(F.collect_set(model_col)).alias("n_models"),
        F.min("confidence").alias("lowest_confidence"),
    )
    is_unanimous = F.col("agreed") & (F.col("n_models") >= min_models)
    return documents.filter(
        is_unanimous & is_misclassified(class_col, "predicted")
    ).drop("agreed")

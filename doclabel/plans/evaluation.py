"""Jobs that evaluate each previous model run using its logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from doclabel.news import ARTICLES
from doclabel.operators import labels, metrics, mistakes
from doclabel.operators.ordering import rank_report_rows
from doclabel.sources.tables import read_table

BY_RUN = ["run_id"]


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by run, true class and predicted class."""
    return metrics.confusion_counts(_read_prediction_log(spark, data_dir), BY_RUN)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted F1, precision and recall for each run."""
    return metrics.classification_metrics(confusion_counts(spark, data_dir), BY_RUN)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's per-class precision, recall and F1, which weighted averages hide."""
    per_class = metrics.per_class_metrics(confusion_counts(spark, data_dir), BY_RUN)
    return per_class.withColumnRenamed("class", "class_index")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's labelled, zero-filled confusion matrix in that model's label order."""
    runs = read_table(spark, data_dir, "model_runs")
    return metrics.confusion_matrices(confusion_counts(spark, data_dir), runs, "run_id")


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map logged predictions to class names, since label indices differ between runs."""
    decoded = _read_decoded_predictions(spark, data_dir)
    return decoded.select(
        "run_id", "article_id", "prediction", "predicted", "confidence"
    )


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every misclassified row with an article excerpt for manual review."""
    articles = read_table(spark, data_dir, "articles")
    # The row index within a file is stable across reads and distinguishes duplicate rows.
    predictions = _read_prediction_log(spark, data_dir).select(
        "*", "_metadata.row_index"
    )
    misclassified = mistakes.misclassified_rows(
        predictions, articles, ARTICLES, spread_by=["row_index"]
    )
    return misclassified.select(
        "run_id", *ARTICLES.columns, "prediction", "probability"
    )


def confident_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's ten highest-confidence errors, which often indicate mislabelled data."""
    return mistakes.top_confident_errors(
        _read_prediction_log(spark, data_dir), "article_id", BY_RUN
    )


def unanimous_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles for which all runs (at least two) predicted the same incorrect leaning."""
    decoded = _read_decoded_predictions(spark, data_dir)
    return mistakes.unanimous_errors(decoded, "article_id", "leaning", "run_id")


def mistake_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's error count and each true leaning's share of those errors."""
    return mistakes.error_share(
        _count_errors_by("leaning", spark, data_dir), "leaning", BY_RUN
    )


def error_vs_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each leaning's share of errors with its share of rows, per run."""
    report = mistakes.error_vs_support(
        _count_errors_by("leaning", spark, data_dir), "leaning", BY_RUN
    )
    return rank_report_rows(report, ["leaning"], BY_RUN)


def flag_weak_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag leanings with a disproportionate share of errors and track them across runs."""
    return mistakes.flag_weak_classes(
        _count_errors_by("leaning", spark, data_dir), "leaning", "run_id"
    )


def errors_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error rate by news source."""
    return mistakes.error_rates(_count_errors_by("source", spark, data_dir))


def errors_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error rate by leaning and by category, which is not a model feature."""
    predictions = _read_prediction_log(spark, data_dir)
    articles = read_table(spark, data_dir, "articles")
    group_cols = [*BY_RUN, "leaning"]
    errors = mistakes.errors_by_attribute(
        predictions, articles, "article_id", "category", group_cols
    )
    return mistakes.error_rates(
        errors.select("run_id", "category", "leaning", "n", "mistakes")
    )


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _read_decoded_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "model_runs")
    return labels.decode_labels(
        _read_prediction_log(spark, data_dir), runs, "run_id", "article_id"
    )


def _count_errors_by(column: str, spark: SparkSession, data_dir: str) -> DataFrame:
    return mistakes.error_counts(
        _read_prediction_log(spark, data_dir), [*BY_RUN, column]
    )

"""Jobs that monitor the quality of logged predictions and experiment results."""

from pyspark.sql import DataFrame, SparkSession

from doclabel.operators import monitoring, ranking, run_logs, uncertainty
from doclabel.operators.metrics import confusion_counts
from doclabel.sources.tables import read_table


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's accuracy with its mean confidence across ten confidence bins."""
    return uncertainty.compute_calibration(
        _read_prediction_log(spark, data_dir), ["run_id"]
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's confidence quantiles for correct and incorrect predictions.

    Useful for choosing a manual review threshold.
    """
    return uncertainty.estimate_confidence_quantiles(
        _read_prediction_log(spark, data_dir), ["run_id"]
    )


def confidence_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the cost and benefit of manually reviewing each run's low-confidence predictions."""
    return uncertainty.evaluate_confidence_thresholds(
        _read_prediction_log(spark, data_dir), ["run_id"]
    )


def class_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC and average precision per run and class."""
    return ranking.ranking_quality(_read_prediction_log(spark, data_dir), ["run_id"])


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each run's accuracy and F1.

    The interval width indicates whether the test set is large enough.
    """
    counts_df = confusion_counts(_read_prediction_log(spark, data_dir), ["run_id"])
    return uncertainty.compute_bootstrap_intervals(counts_df, ["run_id"])


def paired_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of runs, count the later run's fixes and regressions on shared articles."""
    pairs_df = monitoring.paired_comparison(
        _read_prediction_log(spark, data_dir), "run_id", "article_id"
    )
    return pairs_df.withColumnsRenamed({"model_a": "run_a", "model_b": "run_b"})


def source_leaning_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predicted and labelled leaning distributions per run and news source."""
    runs_df = read_table(spark, data_dir, "model_runs")
    return monitoring.class_profile(
        _read_prediction_log(spark, data_dir), runs_df, "run_id", "source"
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in each run's prediction distribution. Does not require labels."""
    monthly_counts_df = monitoring.monthly_prediction_counts(
        _read_prediction_log(spark, data_dir), "run_id", "scored_at"
    )
    return monitoring.prediction_drift(monthly_counts_df, "run_id")


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank manually logged runs per experiment and compare each with its model's earlier runs."""
    return run_logs.build_run_leaderboard(read_table(spark, data_dir, "run_log"))


def run_log_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually logged results that are incomplete, invalid or copied from another run."""
    return run_logs.validate_run_log(read_table(spark, data_dir, "run_log"))


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")

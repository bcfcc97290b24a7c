"""Streaming jobs that process all available input and return their output table.

Rerunning a job with the same ``output_dir`` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from doclabel.execution import repartition_small_scan
from doclabel.models import ModelRegistry, NaiveBayes
from doclabel.news import ARTICLES, AUDIT_NAMES, LEANINGS, VERSION_ORDER
from doclabel.plans import inputs
from doclabel.sources.outputs import Outputs
from doclabel.sources.tables import stream_table
from doclabel.streaming import feed
from doclabel.streaming.model_updates import IncrementalModel
from doclabel.streaming.monitoring import monitor_drift, monitor_metrics


def stream_score_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each delivery once with the saved Naive Bayes model trained on the stored articles."""
    outputs = Outputs(spark, output_dir)
    registry = ModelRegistry(spark, outputs.path("baseline_registry"))
    inputs.ensure_model(registry, data_dir, NaiveBayes())
    output_path = outputs.path("feed_scores")
    return feed.score_feed(
        _read_feed_stream(spark, data_dir), registry.load(), output_path, "article_id"
    ).result()


def stream_feed_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the feed's null labels, null or blank text and late deliveries per day."""
    output_path = Outputs(spark, output_dir).path("feed_audit")
    daily_df = feed.audit_feed(
        _read_feed_stream(spark, data_dir), output_path, ARTICLES
    ).result()
    return daily_df.withColumnsRenamed(AUDIT_NAMES)


def stream_latest_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each feed article, handling late and duplicate revisions."""
    output_path = Outputs(spark, output_dir).path("latest_versions")
    job = feed.upsert_latest_versions(
        _read_feed_stream(spark, data_dir), output_path, ARTICLES, VERSION_ORDER
    )
    return job.result().drop("updated_at")


def stream_idf_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each bucket's IDF over all deliveries, reading each one only once."""
    output_path = Outputs(spark, output_dir).path("feed_idf")
    job = feed.refresh_idf(
        _read_feed_stream(spark, data_dir),
        output_path,
        inputs.featurizer(spark, data_dir),
    )
    return job.result().drop("n_documents")


def stream_model_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally train a Naive Bayes model on the latest version of every article.

    Each micro-batch's model is deployed to ``live_model/registry`` in the output directory.
    """
    output_path = Outputs(spark, output_dir).path("live_model")
    featurizer = inputs.featurizer(spark, data_dir)
    model = IncrementalModel(
        spark, output_path, ARTICLES, featurizer, LEANINGS, VERSION_ORDER
    )
    model.start_from(
        repartition_small_scan(inputs.read_articles(spark, data_dir), ARTICLES.id_col)
    )
    return model.follow(_read_feed_stream(spark, data_dir)).result()


def stream_running_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each run's monthly accuracy and weighted F1 as labelled predictions arrive."""
    output_path = Outputs(spark, output_dir).path("running_metrics")
    prediction_stream = stream_table(spark, data_dir, "prediction_log")
    monthly_df = monitor_metrics(
        prediction_stream, output_path, "run_id", "scored_at"
    ).result()
    return monthly_df.select("run_id", "month_start", "n", "mistakes", "accuracy", "f1")


def stream_prediction_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each run's monthly prediction drift as predictions are logged."""
    output_path = Outputs(spark, output_dir).path("prediction_drift")
    prediction_stream = stream_table(spark, data_dir, "prediction_log")
    return monitor_drift(prediction_stream, output_path, "run_id", "scored_at").result()


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "article_feed")

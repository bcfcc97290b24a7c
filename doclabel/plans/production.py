"""End-to-end jobs that turn stored tables into reports, predictions or deployed models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doclabel.corpus import Corpus
from doclabel.execution import repartition_small_scan
from doclabel.models import FINAL_MODEL, ModelRegistry, NaiveBayes, fit
from doclabel.news import ARTICLES, LEANINGS, VERSION_ORDER
from doclabel.operators.metrics import METRICS
from doclabel.operators.prepare import select_columns
from doclabel.operators.revisions import get_latest_versions
from doclabel.operators.splits import is_test
from doclabel.plans import inputs
from doclabel.sources.outputs import Outputs
from doclabel.sources.tables import read_table
from doclabel.workflows.corpus_updates import WorkingCorpus
from doclabel.workflows.evaluation import evaluate_model, holdout_error_report
from doclabel.workflows.label_review import review_labels
from doclabel.workflows.retraining import retrain
from doclabel.workflows.scoring import propose_labels, score_new_deliveries

DOCUMENTS_CORPUS = Corpus(id_col="doc_id", label_col="lang", text_cols=("text",))


def naive_bayes_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Naive Bayes baseline's misclassifications per leaning, relative to class size."""
    return _build_error_report(spark, data_dir, "articles", ARTICLES)


def documents_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Naive Bayes error report for language classification on the documents corpus."""
    return _build_error_report(spark, data_dir, "documents", DOCUMENTS_CORPUS)


def score_evaluate_explain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the final model's confusion matrix and metrics, and write its full `Evaluation`."""
    model, df = inputs.fit_article_model(spark, data_dir, FINAL_MODEL)
    evaluation = evaluate_model(
        model, df.filter(is_test()), ARTICLES, Outputs(spark, output_dir)
    )
    return evaluation.confusion_matrix.select(
        F.col("label").alias("leaning"),
        F.col("prediction").alias("predicted"),
        "n",
        F.sum("n").over(Window.partitionBy("label")).alias("test_count"),
        *evaluation.metric_columns(*METRICS),
    )


def label_unlabelled_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propose a leaning for each unlabelled article, using a model fitted on all labelled ones.

    Proposals are written to a separate ``proposed_labels`` table and are never merged with
    existing labels.
    """
    articles_df = inputs.read_articles_for_tokenization(spark, data_dir)
    model = fit(articles_df, "leaning", inputs.featurizer(spark, data_dir), FINAL_MODEL)
    proposals_df = propose_labels(model, articles_df, ARTICLES)
    return Outputs(spark, output_dir).publish("proposed_labels", proposals_df)


def label_review_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each article's label with the final model's out-of-fold prediction.

    High-confidence disagreements are written to the ``review_queue`` table for manual review.
    """
    articles_df = inputs.read_articles_for_tokenization(spark, data_dir)
    featurizer = inputs.featurizer(spark, data_dir)
    return review_labels(
        articles_df, ARTICLES, featurizer, FINAL_MODEL, Outputs(spark, output_dir)
    )


def score_feed_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally score feed deliveries with the saved final model.

    The model is fitted only if the output ``registry`` has no active version. Deliveries already
    in the output ``scores`` table are not rescored.
    """
    outputs = Outputs(spark, output_dir)
    registry_path = outputs.path("registry")
    inputs.ensure_model(ModelRegistry(spark, registry_path), data_dir, FINAL_MODEL)
    feed_df = repartition_small_scan(
        read_table(spark, data_dir, "article_feed"), "delivery_id"
    )
    return score_new_deliveries(
        feed_df, registry_path, outputs.path("scores"), "article_id"
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the active model with a candidate trained on both stored and new feed articles.

    The output ``registry`` retains both models. The candidate is promoted only if it scores better.
    """
    stored_df = inputs.read_articles_for_tokenization(spark, data_dir)
    feed_df = select_columns(
        read_table(spark, data_dir, "article_feed"), ARTICLES, *VERSION_ORDER
    )
    latest_df = select_columns(
        get_latest_versions(feed_df, ["article_id"], VERSION_ORDER), ARTICLES
    )
    new_df = latest_df.join(
        inputs.read_articles(spark, data_dir), "article_id", "left_anti"
    )
    return retrain(
        ModelRegistry(spark, Outputs(spark, output_dir).path("registry")),
        stored=inputs.split_labelled(stored_df, LEANINGS),
        new=inputs.split_labelled(new_df, LEANINGS),
        label_col="leaning",
        featurizer=inputs.featurizer(spark, data_dir),
        learner=FINAL_MODEL,
    )


def merge_feed_into_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and revised feed articles into the corpus in the output ``articles`` table."""
    path = Outputs(spark, output_dir).path("articles")
    working_corpus = WorkingCorpus(spark, path, ARTICLES, VERSION_ORDER)
    working_corpus.start_from(inputs.read_articles(spark, data_dir))
    working_corpus.merge(read_table(spark, data_dir, "article_feed"))
    return working_corpus.read()


def _build_error_report(
    spark: SparkSession, data_dir: str, table: str, corpus: Corpus
) -> DataFrame:
    documents_df = repartition_small_scan(
        select_columns(read_table(spark, data_dir, table), corpus), corpus.id_col
    )
    featurizer = inputs.featurizer(spark, data_dir, corpus)
    return holdout_error_report(documents_df, corpus, featurizer, NaiveBayes())

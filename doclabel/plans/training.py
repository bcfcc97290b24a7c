"""Jobs that train, tune and explain individual models on the stored articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.execution import create_local_dataframe
from doclabel.models import (
    FINAL_MODEL,
    LOGISTIC_GRID,
    Learner,
    Logistic,
    NaiveBayes,
    explain,
    parameter_grid,
    training_set,
)
from doclabel.models.learners import fit_learners, objective_history
from doclabel.news import ARTICLES
from doclabel.operators.metrics import classification_metrics, confusion_counts
from doclabel.operators.splits import is_test, is_train
from doclabel.plans import inputs
from doclabel.sources.outputs import Outputs
from doclabel.workflows.tuning import tune_and_deploy

SMOOTHING_GRID = tuple(parameter_grid(NaiveBayes(), smoothing=(0.1, 1.0, 10.0)))
# This fit reaches the convergence tolerance well before the iteration limit.
CONVERGED_LOGISTIC = Logistic(reg_param=0.01, max_iter=2000, tol=1e-10)


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Naive Bayes baseline's log prior and log likelihood per leaning and bucket."""
    model, _ = inputs.fit_article_model(spark, data_dir, NaiveBayes())
    return model.parameter_table(spark).select(
        F.col("class_name").alias("leaning"),
        "bucket",
        F.col("intercept").alias("log_prior"),
        F.col("coefficient").alias("log_likelihood"),
    )


def predict_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Naive Bayes baseline's prediction and confidence for each test article."""
    scored_df = _score_test_rows(spark, data_dir, NaiveBayes())
    return scored_df.select("article_id", "leaning", "predicted", "confidence")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the unweighted logistic baseline and return test predictions and probabilities."""
    scored_df = _score_test_rows(spark, data_dir, Logistic())
    return scored_df.select("article_id", "leaning", "predicted", "probability")


def train_weighted_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-balanced logistic regression and return test predictions and probabilities."""
    scored_df = _score_test_rows(spark, data_dir, Logistic(balanced=True))
    return scored_df.select("article_id", "leaning", "predicted", "probability")


def train_logistic_to_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularized logistic regression to convergence and return test predictions.

    Predictions at the optimum do not depend on the solver.
    """
    scored_df = _score_test_rows(spark, data_dir, CONVERGED_LOGISTIC)
    return scored_df.select("article_id", "predicted", "confidence")


def final_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's intercept, coefficient and IDF per leaning and bucket."""
    model, _ = inputs.fit_article_model(spark, data_dir, FINAL_MODEL)
    return model.parameter_table(spark).withColumnRenamed("class_name", "leaning")


def logistic_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss per iteration and regularization strength to check convergence."""
    learners = [learner for learner in LOGISTIC_GRID if learner.max_iter == 20]
    train_df = inputs.read_modelling_rows(spark, data_dir).filter(is_train())
    with training_set(
        train_df, "leaning", inputs.featurizer(spark, data_dir)
    ) as training_data:
        models = fit_learners(training_data, learners)
    rows = [
        (learner.reg_param, iteration, objective)
        for learner, model in zip(learners, models)
        for iteration, objective in enumerate(objective_history(model))
    ]
    return create_local_dataframe(
        spark, rows, "reg_param double, iteration int, objective double"
    )


def tune_naive_bayes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid search the smoothing parameter and return each candidate's validation F1.

    The best model is refitted and saved to the output ``registry``.
    """
    df = inputs.read_modelling_rows(spark, data_dir)
    featurizer = inputs.featurizer(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    return tune_and_deploy(df, "leaning", featurizer, SMOOTHING_GRID, outputs).report(
        spark
    )


def tune_weighted_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid search the regularization strength and iteration limit.

    Returns each candidate's validation F1 and the refitted best model's test F1. Writes the
    ``class_weights`` table and saves the best model to the output ``registry``.
    """
    df = inputs.read_modelling_rows(spark, data_dir)
    featurizer = inputs.featurizer(spark, data_dir)
    tuning_result = tune_and_deploy(
        df, "leaning", featurizer, LOGISTIC_GRID, Outputs(spark, output_dir)
    )
    scored_df = tuning_result.model.predict(df.filter(is_test()))
    counts_df = confusion_counts(scored_df, [], "leaning", "predicted")
    test_f1 = classification_metrics(counts_df).first().f1
    return tuning_result.report(spark).withColumn(
        "test_f1", F.when(F.col("is_best"), F.lit(test_f1).cast("double"))
    )


def top_terms_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leaning's 20 most predictive Naive Bayes buckets, with representative terms."""
    model, df = inputs.fit_article_model(spark, data_dir, NaiveBayes())
    terms_df = explain.top_terms(model, df.filter(is_train()))
    return terms_df.withColumnRenamed("class_name", "leaning")


def explain_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing terms per test article misclassified by Naive Bayes."""
    model, df = inputs.fit_article_model(spark, data_dir, NaiveBayes())
    return explain.explain_misclassifications(model, df.filter(is_test()), ARTICLES)


def explain_final_model_mistakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing terms per test article misclassified by the final model."""
    model, df = inputs.fit_article_model(spark, data_dir, FINAL_MODEL)
    return explain.explain_misclassifications(model, df.filter(is_test()), ARTICLES)


def _score_test_rows(spark: SparkSession, data_dir: str, learner: Learner) -> DataFrame:
    model, df = inputs.fit_article_model(spark, data_dir, learner)
    return model.predict(df.filter(is_test()))

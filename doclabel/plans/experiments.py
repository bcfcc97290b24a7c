"""Experiment jobs that train and compare models on the stored articles.

Regardless of model count, each job scans the text at most twice: once to train and once to test.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.functions.lots import hash_bucket
from doclabel.functions.periods import month_start
from doclabel.models import Logistic, NaiveBayes, Selection, Trial, fit, run_trials
from doclabel.news import ARTICLES
from doclabel.operators.features import Featurizer
from doclabel.operators.metrics import METRICS, classification_metrics, confusion_counts
from doclabel.operators.mistakes import error_counts
from doclabel.operators.splits import (
    TRAIN_PERCENT,
    fold_index,
    in_lowest_split_buckets,
    is_test,
    is_train,
)
from doclabel.plans import inputs
from doclabel.sources.outputs import Outputs
from doclabel.workflows.model_selection import replay_runs

# Experiment parameters, and the exclusive training cutoff date for out-of-time evaluation.
TRAIN_PERCENTS = (80, 85, 90)
LEARNING_CURVE_PERCENTS = (10, 20, 40, 70, 100)
FEATURE_WIDTHS = (5_000, 20_000, 80_000)
NUM_FOLDS = 5
TRAIN_CUTOFF_DATE = "2024-07-01"


def compare_baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline logistic regression and Naive Bayes on the same split and features."""
    train_selection = Selection(inputs.featurizer(spark, data_dir), is_train())
    trials = [
        Trial(learner, train_selection, is_test(), {"model": learner.name})
        for learner in (Logistic(), NaiveBayes())
    ]
    results = run_trials(inputs.read_modelling_rows(spark, data_dir), "leaning", trials)
    return results.report().drop("trial")


def weighting_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of class weights on logistic regression, overall and per leaning."""
    train_selection = Selection(inputs.featurizer(spark, data_dir), is_train())
    trials = [
        Trial(
            Logistic(balanced=weighted),
            train_selection,
            is_test(),
            {"weighted": weighted},
        )
        for weighted in (False, True)
    ]
    results = run_trials(inputs.read_modelling_rows(spark, data_dir), "leaning", trials)
    class_errors = error_counts(results.counts, ["trial", "label"], n_col="n")
    return class_errors.join(results.report(), "trial").select(
        "weighted",
        F.col("label").alias("leaning"),
        F.col("n").alias("test_count"),
        F.col("mistakes").alias("mistake_count"),
        *METRICS,
    )


def sweep_split_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate Naive Bayes with training splits of 80, 85 and 90 percent."""
    featurizer = inputs.featurizer(spark, data_dir)
    trials = [
        _build_holdout_trial(
            featurizer, in_lowest_split_buckets(percent), train_percent=percent
        )
        for percent in TRAIN_PERCENTS
    ]
    results = run_trials(inputs.read_modelling_rows(spark, data_dir), "leaning", trials)
    return results.report().drop("trial")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate Naive Bayes on growing training subsets to see whether more labelled data helps.

    Unlike a split ratio sweep, the test set is fixed, so only the training set size varies.
    """
    featurizer = inputs.featurizer(spark, data_dir)
    trials = [
        Trial(
            NaiveBayes(),
            Selection(
                featurizer, in_lowest_split_buckets(TRAIN_PERCENT * percent / 100)
            ),
            is_test(),
            {"percent_used": percent},
        )
        for percent in LEARNING_CURVE_PERCENTS
    ]
    return _summarize_trials(inputs.read_modelling_rows(spark, data_dir), trials)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of Naive Bayes to show how much holdout metrics vary."""
    featurizer = inputs.featurizer(spark, data_dir)
    trials = [
        _build_holdout_trial(featurizer, fold_index(NUM_FOLDS) != fold, fold=fold)
        for fold in range(NUM_FOLDS)
    ]
    return _summarize_trials(
        inputs.read_modelling_rows(spark, data_dir), trials, cache=True
    )


def feature_width_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate Naive Bayes at several hash bucket counts to measure the impact of collisions."""
    base_featurizer = inputs.featurizer(spark, data_dir)
    trials = [
        _build_holdout_trial(
            replace(
                base_featurizer,
                num_features=num_features,
                output_col=f"tf_{num_features}",
            ),
            is_train(),
            num_features=num_features,
        )
        for num_features in FEATURE_WIDTHS
    ]
    return _summarize_trials(inputs.read_modelling_rows(spark, data_dir), trials)


def title_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate Naive Bayes on the same articles using the title, the body and both."""
    base_featurizer = inputs.featurizer(spark, data_dir)
    text_variants = {
        "both": ARTICLES.text_cols,
        "title": ("clean_title",),
        "content": ("clean_content",),
    }
    trials = [
        _build_holdout_trial(
            replace(base_featurizer, text_cols=cols, output_col=f"tf_{name}"),
            is_train(),
            text_used=name,
        )
        for name, cols in text_variants.items()
    ]
    return _summarize_trials(inputs.read_modelling_rows(spark, data_dir), trials)


def stop_word_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate Naive Bayes with and without stop words, which IDF already downweights."""
    base_featurizer = inputs.featurizer(spark, data_dir)
    unfiltered_featurizer = replace(
        base_featurizer, stop_words=(), output_col="tf_unfiltered"
    )
    trials = [
        _build_holdout_trial(base_featurizer, is_train(), stop_words_removed=True),
        _build_holdout_trial(
            unfiltered_featurizer, is_train(), stop_words_removed=False
        ),
    ]
    return _summarize_trials(inputs.read_modelling_rows(spark, data_dir), trials)


def unseen_source_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Naive Bayes on splits by article and by source. A gap indicates source leakage."""
    featurizer = inputs.featurizer(spark, data_dir)
    trials = [
        _build_holdout_trial(
            featurizer,
            in_lowest_split_buckets(TRAIN_PERCENT, hash_bucket(key)),
            split_key=key,
        )
        for key in ("article_id", "source")
    ]
    articles = inputs.read_modelling_rows(spark, data_dir).filter(
        F.col("source").isNotNull()
    )
    return _summarize_trials(articles, trials)


def forward_in_time_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train Naive Bayes on articles before the cutoff and evaluate it on each subsequent month."""
    articles = inputs.read_modelling_rows(spark, data_dir, "published_at")
    is_before_cutoff = F.to_date("published_at") < F.lit(TRAIN_CUTOFF_DATE).cast("date")
    model = fit(
        articles.filter(is_before_cutoff),
        "leaning",
        inputs.featurizer(spark, data_dir),
        NaiveBayes(),
    )
    month = month_start("published_at").alias("month_start")
    counts = confusion_counts(
        model.predict(articles.filter(~is_before_cutoff)),
        [month],
        "leaning",
        "predicted",
    )
    metrics = classification_metrics(counts, ["month_start"])
    return metrics.select("month_start", F.col("n").alias("n_test"), "accuracy", "f1")


def replay_development_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay and rank the nine model development runs, resuming from the output's run log."""
    articles = inputs.read_modelling_rows(spark, data_dir)
    featurizer = inputs.featurizer(spark, data_dir)
    run_log = replay_runs(
        articles, "leaning", featurizer, Outputs(spark, output_dir).path("run_log")
    )
    return run_log.select(
        "run", "model", "train_percent", "n_train", "n_test", *METRICS, "place"
    )


def _build_holdout_trial(
    featurizer: Featurizer, train_condition: Column, **tags: object
) -> Trial:
    """Build a Naive Bayes trial that trains on ``train_condition`` rows and tests on the rest."""
    return Trial(
        NaiveBayes(), Selection(featurizer, train_condition), ~train_condition, tags
    )


def _summarize_trials(
    rows: DataFrame, trials: list[Trial], cache: bool = False
) -> DataFrame:
    report = run_trials(rows, "leaning", trials, cache).report()
    return report.drop("trial", "weighted_precision", "weighted_recall")

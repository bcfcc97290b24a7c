"""Execute a series of model-selection runs as one resumable job."""

from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.execution import run_in_parallel, create_local_dataframe
from doclabel.models import LOGISTIC_GRID, Learner, Logistic, NaiveBayes, tune_holdout
from doclabel.models.training import (
    Selection,
    TrainingSet,
    hash_labelled_rows,
    build_training_sets,
)
from doclabel.operators.features import Featurizer
from doclabel.operators.metrics import METRICS, classification_metrics, confusion_counts
from doclabel.operators.ordering import rank_report_rows
from doclabel.operators.splits import in_lowest_split_buckets, is_tuning_train
from doclabel.sources.versions import AppendTable

LOG_SCHEMA = """
    run int, model string, train_percent int, settings string, n_train bigint, n_test bigint,
    accuracy double, f1 double, weighted_precision double, weighted_recall double
"""


@dataclass(frozen=True)
class Run:
    """Configuration for one training run. Multiple ``candidates`` trigger holdout tuning."""

    number: int
    train_percent: int
    candidates: Sequence[Learner]

    @property
    def key(self) -> tuple[int, str]:
        return self.number, self.candidates[0].name


# Experiments behind the final model: both baselines at three splits, class weights, then tuning.
DEVELOPMENT_RUNS = (
    Run(1, 80, [Logistic()]),
    Run(1, 80, [NaiveBayes()]),
    Run(2, 85, [Logistic()]),
    Run(2, 85, [NaiveBayes()]),
    Run(3, 90, [Logistic()]),
    Run(3, 90, [NaiveBayes()]),
    Run(4, 85, [Logistic(balanced=True)]),
    Run(5, 90, [Logistic(balanced=True)]),
    Run(6, 85, LOGISTIC_GRID),
)


def replay_runs(
    df: DataFrame,
    label_col: str,
    featurizer: Featurizer,
    log_path: str,
    runs: Sequence[Run] = DEVELOPMENT_RUNS,
) -> DataFrame:
    """Fit and evaluate each run not yet logged, and return the full log ranked by F1.

    ``df`` must be labelled and have a ``lot`` (split bucket) column. It is hashed once for all
    runs. Each run is committed to the log on completion, so an interruption loses only unfinished
    runs.
    """
    spark = df.sparkSession
    completed_keys = {
        tuple(entry)
        for entry in read_log(spark, log_path).select("run", "model").collect()
    }
    pending_runs = [run for run in runs if run.key not in completed_keys]
    if pending_runs:
        _execute_runs(df, label_col, featurizer, log_path, pending_runs)
    return rank_report_rows(read_log(spark, log_path), [F.desc("f1"), "run", "model"])


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read the log of completed runs."""
    return AppendTable(spark, log_path).read(LOG_SCHEMA)


def _execute_runs(
    df: DataFrame,
    label_col: str,
    featurizer: Featurizer,
    log_path: str,
    runs: Sequence[Run],
) -> None:
    spark = df.sparkSession
    train_percents = sorted({run.train_percent for run in runs})
    selections = [
        Selection(featurizer, in_lowest_split_buckets(percent))
        for percent in train_percents
    ]
    # The log table does not support concurrent writers.
    append_lock = Lock()

    with hash_labelled_rows(df, label_col, [featurizer]) as hashed_df:
        training_sets = dict(
            zip(train_percents, build_training_sets(hashed_df, label_col, selections))
        )

        def run_and_log(run: Run) -> None:
            test_df = hashed_df.filter(~in_lowest_split_buckets(run.train_percent))
            entry = create_local_dataframe(
                spark,
                [_build_log_entry(run, training_sets[run.train_percent], test_df)],
                LOG_SCHEMA,
            )
            with append_lock:
                AppendTable(spark, log_path).append(entry)

        longest_first = sorted(runs, key=lambda run: -len(run.candidates))
        run_in_parallel(
            spark,
            run_and_log,
            longest_first,
            training_sets[train_percents[-1]].parallel_fits,
        )


def _build_log_entry(run: Run, training_set: TrainingSet, test_df: DataFrame) -> tuple:
    if len(run.candidates) == 1:
        learner = run.candidates[0]
        model = run.candidates[0].fit(training_set)
    else:
        tuning = tune_holdout(
            training_set, run.candidates, is_tuning_train(run.train_percent)
        )
        learner, model = tuning.best, tuning.model
    counts = confusion_counts(
        model.classify(test_df), [], training_set.label_col, "predicted"
    )
    metrics_row = classification_metrics(counts).select("n", *METRICS).first()
    return *run.key, run.train_percent, repr(learner), model.n_train, *metrics_row

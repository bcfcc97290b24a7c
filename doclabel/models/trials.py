"""Fit and evaluate multiple models with one shared counting pass and one shared scoring pass."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.execution import run_in_parallel
from doclabel.functions.logic import any_of
from doclabel.models.learners import Learner
from doclabel.models.text_model import TextModel
from doclabel.models.training import (
    Selection,
    hash_labelled_rows,
    build_training_sets,
    training_set,
)
from doclabel.operators.features import Featurizer
from doclabel.operators.metrics import (
    METRICS,
    classification_metrics,
    materialise_counts,
    confusion_counts,
)


@dataclass(frozen=True, eq=False)
class Trial:
    """Configuration for fitting and evaluating one model.

    Attributes:
        learner: The learner to fit.
        train: Training filter and featurizer. Trials that share this object reuse its counts.
        test: Condition that selects the test rows.
        tags: Report columns that identify the trial. Trials run together must use the same keys.
    """

    learner: Learner
    train: Selection
    test: Column
    tags: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True, eq=False)
class TrialResults:
    """Fitted models for a group of trials, and their confusion counts by ``trial`` index."""

    trials: Sequence[Trial]
    models: Sequence[TextModel]
    counts: DataFrame

    def report(self) -> DataFrame:
        """Return one row per ``trial`` with its tags, ``n_train``, ``n_test`` and metrics.

        The metrics are null for a trial with no training rows or no test rows.
        """
        trial_structs = [
            F.struct(
                F.lit(index).alias("trial"),
                *[F.lit(value).alias(name) for name, value in trial.tags.items()],
                F.lit(model.n_train).cast("bigint").alias("n_train"),
            )
            for index, (trial, model) in enumerate(zip(self.trials, self.models))
        ]
        single_row_df = self.counts.sparkSession.range(1, numPartitions=1)
        trials_df = single_row_df.select(F.inline(F.array(*trial_structs)))
        metrics_df = classification_metrics(self.counts, ["trial"])
        return trials_df.join(metrics_df, "trial", "left").select(
            *trials_df.columns, F.zeroifnull("n").alias("n_test"), *METRICS
        )


def fit(
    df: DataFrame, label_col: str, featurizer: Featurizer, learner: Learner
) -> TextModel:
    """Fit the label order, IDF, any class weights and a classifier on all labelled rows."""
    with training_set(
        df, label_col, featurizer, cache=learner.rereads_rows
    ) as training:
        return learner.fit(training)


def run_trials(
    df: DataFrame, label_col: str, trials: Sequence[Trial], cache: bool = False
) -> TrialResults:
    """Fit and evaluate each trial's model on the labelled rows of ``df``.

    Set ``cache`` when most rows are used for both training and testing, as in cross-validation.
    The hashed rows are always cached if any learner makes multiple passes over them.
    """
    selections = list(dict.fromkeys(trial.train for trial in trials))
    cache = cache or any(trial.learner.rereads_rows for trial in trials)
    with hash_labelled_rows(
        df, label_col, [selection.featurizer for selection in selections], cache
    ) as hashed_df:
        training_sets = dict(
            zip(selections, build_training_sets(hashed_df, label_col, selections))
        )
        models = run_in_parallel(
            df.sparkSession,
            lambda trial: trial.learner.fit(training_sets[trial.train]),
            trials,
            workers=min(training.parallel_fits for training in training_sets.values()),
        )
        counts_df = confusion_by_trial(
            hashed_df, label_col, models, [trial.test for trial in trials]
        )
        return TrialResults(
            trials, models, materialise_counts(counts_df) if cache else counts_df
        )


def confusion_by_trial(
    hashed_df: DataFrame,
    label_col: str,
    models: Sequence[TextModel],
    test_filters: Sequence[Column] | None = None,
) -> DataFrame:
    """Compute confusion counts for several models in one pass; ``trial`` is the model's index.

    ``test_filters`` selects each model's test rows. By default, all rows are used for every model.
    """
    if test_filters is not None:
        hashed_df = hashed_df.filter(any_of(test_filters))
    predictions = []
    for index, model in enumerate(models):
        output_col = f"_predicted{index}"
        hashed_df = model.with_predicted(hashed_df, output_col)
        prediction = F.struct(
            F.lit(index).alias("trial"), F.col(output_col).alias("predicted")
        )
        predictions.append(
            prediction
            if test_filters is None
            else F.when(test_filters[index], prediction)
        )
    nested_df = hashed_df.select(
        F.col(label_col).alias("label"), F.array(*predictions).alias("verdicts")
    )
    # With plain inline, Spark would score each row again just to check that the array is non-empty.
    scored_df = nested_df.select("label", F.inline_outer("verdicts")).filter(
        F.col("trial").isNotNull()
    )
    return confusion_counts(scored_df, ["trial"], prediction_col="predicted")

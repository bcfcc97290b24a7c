"""Hyperparameter search on a validation split of the training data. Test rows are never used."""

import itertools
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from doclabel.execution import create_local_dataframe
from doclabel.models.learners import Learner, Logistic, fit_learners
from doclabel.models.text_model import TextModel
from doclabel.models.training import Selection, TrainingSet, build_training_sets
from doclabel.models.trials import confusion_by_trial
from doclabel.operators.metrics import classification_metrics

_SQL_TYPES = {bool: "boolean", int: "int", float: "double"}


def parameter_grid(base: Learner, **values: Sequence) -> list[Learner]:
    """Copy ``base`` for each combination of ``values``; the last parameter varies fastest."""
    combinations = itertools.product(*values.values())
    return [
        replace(base, **dict(zip(values, combination))) for combination in combinations
    ]


# Candidate regularisation strengths and iteration limits for the final model.
LOGISTIC_GRID = tuple(
    parameter_grid(
        Logistic(balanced=True), reg_param=(0.0, 0.01, 0.1), max_iter=(10, 20)
    )
)


@dataclass(frozen=True, eq=False)
class Tuning:
    """The result of a grid search.

    Attributes:
        grid: The candidate learners.
        metric: Name of the evaluation metric.
        scores: Validation score per candidate; None if there are no training or validation rows.
        n_fit: Number of rows each candidate was fitted on.
        n_validation: Number of rows each candidate was evaluated on.
        best: The first candidate with the highest score.
        model: The best candidate, refitted along with its features on all training rows.
    """

    grid: Sequence[Learner]
    metric: str
    scores: Sequence[float | None]
    n_fit: int
    n_validation: int
    best: Learner
    model: TextModel

    @property
    def best_settings(self) -> dict[str, object]:
        """The best candidate's values for the hyperparameters that vary across the grid."""
        return {
            name: value
            for name, value in asdict(self.best).items()
            if any(getattr(learner, name) != value for learner in self.grid)
        }

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate: tuned parameters, row counts, score and ``is_best``."""
        tuned_params = [
            param for param in fields(self.best) if param.name in self.best_settings
        ]
        schema = [
            *(f"{param.name} {_SQL_TYPES[param.type]}" for param in tuned_params),
            f"n_fit bigint, n_validation bigint, validation_{self.metric} double, is_best boolean",
        ]
        rows = [
            (
                *(getattr(learner, param.name) for param in tuned_params),
                *(self.n_fit, self.n_validation, score, learner is self.best),
            )
            for learner, score in zip(self.grid, self.scores)
        ]
        return create_local_dataframe(spark, rows, ", ".join(schema))


def tune_holdout(
    training: TrainingSet,
    grid: Sequence[Learner],
    train_filter: Column,
    metric: str = "f1",
    part: TrainingSet | None = None,
) -> Tuning:
    """Fit each candidate on the rows matching ``train_filter``, then refit the best on all rows.

    The learners in ``grid`` must be of the same type. They share a label order and IDF, fitted
    without the validation rows, and are evaluated in one pass. Class weights come from the full
    training set, so the search uses the same weights as the refit. ``part`` is an optional prebuilt
    training set for the ``train_filter`` rows; building it together with ``training`` saves a pass.
    """
    label_col = training.label_col
    if part is None:
        (part,) = build_training_sets(
            training.rows, label_col, [Selection(training.featurizer, train_filter)]
        )
    weight_by_label = dict(zip(training.labels, training.class_weights))
    part = replace(
        part, class_weights=np.array([weight_by_label[label] for label in part.labels])
    )
    models = fit_learners(part, grid)

    counts_df = confusion_by_trial(
        training.rows.filter(~train_filter), label_col, models
    )
    score_by_trial = dict(
        classification_metrics(counts_df, ["trial"]).select("trial", metric).collect()
    )
    scores = [score_by_trial.get(index) for index in range(len(grid))]
    best_learner = grid[max(range(len(grid)), key=lambda index: scores[index] or 0.0)]
    return Tuning(
        grid=grid,
        metric=metric,
        scores=scores,
        n_fit=part.n_rows,
        n_validation=training.n_rows - part.n_rows,
        best=best_learner,
        model=best_learner.fit(training),
    )

"""Fit, tune, compare, explain and persist text classifiers."""

from doclabel.models.learners import FINAL_MODEL, Learner, Logistic, NaiveBayes
from doclabel.models.registry import ModelRegistry
from doclabel.models.text_model import TextModel
from doclabel.models.training import Selection, TrainingSet, training_set
from doclabel.models.trials import Trial, fit, run_trials
from doclabel.models.tuning import LOGISTIC_GRID, Tuning, parameter_grid, tune_holdout

__all__ = [
    "FINAL_MODEL",
    "LOGISTIC_GRID",
    "Learner",
    "Logistic",
    "ModelRegistry",
    "NaiveBayes",
    "Selection",
    "TextModel",
    "TrainingSet",
    "Trial",
    "Tuning",
    "fit",
    "parameter_grid",
    "run_trials",
    "training_set",
    "tune_holdout",
]

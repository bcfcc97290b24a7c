"""Naive Bayes and logistic regression learners. Each holds parameters and fits a `TextModel`."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.ml import classification
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from doclabel.execution import run_in_parallel, create_local_dataframe
from doclabel.functions.predictions import index_of
from doclabel.models.text_model import WORK_COLUMNS, Classifier, TextModel
from doclabel.models.training import TrainingSet
from doclabel.operators.features import tfidf


@dataclass(frozen=True)
class NaiveBayes:
    """Multinomial Naive Bayes on TF-IDF features.

    Attributes:
        smoothing: Additive smoothing applied to each class's row count and per-bucket sums.
        balanced: Whether to weight rows by their class weight.
    """

    smoothing: float = 1.0
    balanced: bool = False

    name: ClassVar[str] = "naive_bayes"
    rereads_rows: ClassVar[bool] = False

    def fit(self, training: TrainingSet) -> TextModel:
        """Fit from the training set's precomputed counts, without rescanning its rows.

        The model depends only on each class's total weight and feature sums, so MLlib receives
        one row per class: the mean feature vector, weighted by the class's total row weight.
        """
        if not training.labels:
            return _build_text_model(training, None)
        means = (
            training.term_counts * training.idf / training.class_counts[:, np.newaxis]
        )
        weights = training.class_counts * (
            training.class_weights if self.balanced else 1.0
        )
        class_means_df = create_local_dataframe(
            training.rows.sparkSession,
            list(zip(range(len(training.labels)), weights, means)),
            "index int, weight double, mean array<double>",
        )
        train_df = class_means_df.coalesce(1).select(
            _label_with_metadata(F.col("index"), training),
            "weight",
            array_to_vector("mean").alias("_features"),
        )
        estimator = classification.NaiveBayes(
            smoothing=self.smoothing, weightCol="weight", **WORK_COLUMNS
        )
        return _build_text_model(training, estimator.fit(train_df))


@dataclass(frozen=True)
class Logistic:
    """Multinomial logistic regression on standardised TF-IDF features, using distributed L-BFGS.

    Attributes:
        reg_param: L2 regularisation strength. Intercepts are not regularised.
        max_iter: Maximum number of iterations. Affects the result if reached before convergence.
        balanced: Whether to weight rows by their class weight.
        tol: Convergence tolerance on the relative improvement.
    """

    reg_param: float = 0.0
    max_iter: int = 20
    balanced: bool = False
    tol: float = 1e-6

    name: ClassVar[str] = "logistic"
    rereads_rows: ClassVar[bool] = True

    def fit(self, training: TrainingSet) -> TextModel:
        """Fit on the training set's rows; each iteration is one tree aggregation over them."""
        if len(training.labels) < 2:
            return _build_text_model(training, None)
        label_index = index_of(training.labels, training.label_col)
        class_weights = F.lit(training.class_weights.tolist())
        weight = F.get(class_weights, label_index) if self.balanced else F.lit(1.0)
        tfidf_df = tfidf(
            training.rows, training.idf, training.featurizer.output_col, "_features"
        )
        train_df = tfidf_df.select(
            _label_with_metadata(label_index, training),
            weight.alias("weight"),
            "_features",
        )
        estimator = classification.LogisticRegression(
            family="multinomial",
            regParam=self.reg_param,
            maxIter=self.max_iter,
            tol=self.tol,
            weightCol="weight",
            aggregationDepth=_aggregation_depth(training.useful_tasks),
            **WORK_COLUMNS,
        )
        return _build_text_model(
            training, estimator.fit(train_df.coalesce(training.useful_tasks))
        )


Learner = NaiveBayes | Logistic

# Hyperparameters chosen by model selection and used by the production jobs.
FINAL_MODEL = Logistic(reg_param=0.01, max_iter=10, balanced=True)


def fit_learners(training: TrainingSet, learners: Sequence[Learner]) -> list[TextModel]:
    """Fit several learners on one training set, up to ``training.parallel_fits`` concurrently."""
    spark = training.rows.sparkSession
    return run_in_parallel(
        spark, lambda learner: learner.fit(training), learners, training.parallel_fits
    )


def objective_history(model: TextModel) -> list[float]:
    """Return the initial and per-iteration objective values of a newly fitted logistic model."""
    if model.classifier is None:
        return [0.0] * len(model.labels)
    # Drop consecutive duplicates: a failed line search repeats the value without taking a step.
    return [
        value
        for value, _ in itertools.groupby(model.classifier.summary.objectiveHistory)
    ]


def _aggregation_depth(n_tasks: int) -> int:
    """Return a tree aggregation depth that limits fan-in to about 100 gradients per node."""
    return max(2, int(np.ceil(np.log10(n_tasks) / 2)))


def _label_with_metadata(label_index: Column, training: TrainingSet) -> Column:
    """Build the label column with the number of classes as metadata, so MLlib can skip a scan."""
    nominal_attr = {"type": "nominal", "num_vals": len(training.labels)}
    return label_index.cast("double").alias("label", metadata={"ml_attr": nominal_attr})


def _build_text_model(
    training: TrainingSet, classifier: Classifier | None
) -> TextModel:
    class_counts = tuple(training.class_counts.tolist())
    return TextModel(
        training.featurizer, training.labels, class_counts, training.idf, classifier
    )

"""Retrain on newly labelled documents and promote the new model only if it scores higher."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.execution import cached, run_in_parallel, create_local_dataframe
from doclabel.models import Learner, ModelRegistry, TextModel
from doclabel.models.training import Selection, hash_labelled_rows, build_training_sets
from doclabel.models.trials import confusion_by_trial
from doclabel.operators.features import Featurizer, hashed_tf
from doclabel.operators.metrics import classification_metrics
from doclabel.operators.splits import is_test, is_train

_REPORT_SCHEMA = """
    model string, n_train bigint, n_test bigint, accuracy double, f1 double, chosen boolean
"""


class _Score(NamedTuple):
    n: int = 0
    accuracy: float | None = None
    f1: float | None = None


def retrain(
    registry: ModelRegistry,
    stored: DataFrame,
    new: DataFrame,
    label_col: str,
    featurizer: Featurizer,
    learner: Learner,
) -> DataFrame:
    """Fit a candidate on the stored and new training rows, and promote it if it scores higher.

    ``stored`` and ``new`` must be labelled and already split. An empty registry is initialised
    with a model fitted on the stored training rows. The current and candidate models are evaluated
    on the new test rows, which neither has seen. The model with the higher weighted F1 is marked
    ``chosen``; a tie keeps the current model. The candidate is always saved, and promotion is the
    final step.
    """
    spark = stored.sparkSession
    is_first_run = registry.version_in_use() is None
    combined_df = stored.withColumn("is_stored", F.lit(True)).unionByName(
        new, allowMissingColumns=True
    )
    selections = [Selection(featurizer, F.lit(True))]
    if is_first_run:
        selections.append(Selection(featurizer, F.col("is_stored")))

    with cached(new), hash_labelled_rows(
        combined_df.filter(is_train()), label_col, [featurizer]
    ) as hashed_df:
        models = run_in_parallel(
            spark, learner.fit, build_training_sets(hashed_df, label_col, selections)
        )
        candidate = models[0]
        current = models[1] if is_first_run else registry.load()
        current_score, candidate_score = _evaluate_current_and_candidate(
            current, candidate, new.filter(is_test()), label_col
        )
    if is_first_run:
        registry.deploy(current, f"first model: {learner}")
    candidate_version = registry.save(candidate)

    should_promote = (candidate_score.f1 or 0.0) > (current_score.f1 or 0.0)
    if should_promote:
        registry.promote(
            candidate_version,
            f"F1 rose from {current_score.f1} to {candidate_score.f1}",
        )
    report = [
        ("current", current.n_train, *current_score, not should_promote),
        ("candidate", candidate.n_train, *candidate_score, should_promote),
    ]
    return create_local_dataframe(spark, report, _REPORT_SCHEMA)


def _evaluate_current_and_candidate(
    current: TextModel, candidate: TextModel, test_df: DataFrame, label_col: str
) -> list[_Score]:
    if current.featurizer != candidate.featurizer:
        current = replace(
            current, featurizer=replace(current.featurizer, output_col="_current_tf")
        )
    hashed_df = hashed_tf(test_df, [current.featurizer, candidate.featurizer])
    counts = confusion_by_trial(hashed_df, label_col, [current, candidate])
    scores = [_Score(), _Score()]
    for row in classification_metrics(counts, ["trial"]).collect():
        scores[row.trial] = _Score(row.n, row.accuracy, row.f1)
    return scores

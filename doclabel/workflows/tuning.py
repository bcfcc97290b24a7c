"""Tune hyperparameters and deploy the best model."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.execution import create_local_dataframe
from doclabel.models import Learner, ModelRegistry, Tuning, tune_holdout
from doclabel.models.training import Selection, hash_labelled_rows, build_training_sets
from doclabel.operators.features import Featurizer
from doclabel.operators.splits import TRAIN_PERCENT, is_tuning_train, is_train
from doclabel.sources.outputs import Outputs

log = logging.getLogger(__name__)


def tune_and_deploy(
    split_df: DataFrame,
    label_col: str,
    featurizer: Featurizer,
    grid: Sequence[Learner],
    outputs: Outputs,
    train_percent: float = TRAIN_PERCENT,
) -> Tuning:
    """Tune on the training rows of a keyed split and deploy the best model to ``registry``.

    ``train_percent`` must match the value used to create the split. Also publishes the ``tuning``
    report and the ``class_weights`` used for balanced fits.
    """
    spark = split_df.sparkSession
    selections = [
        Selection(featurizer, condition)
        for condition in (F.lit(True), is_tuning_train(train_percent))
    ]
    with hash_labelled_rows(
        split_df.filter(is_train()), label_col, [featurizer]
    ) as hashed_df:
        training_set, tuning_subset = build_training_sets(
            hashed_df, label_col, selections
        )
        tuning = tune_holdout(
            training_set, grid, is_tuning_train(train_percent), part=tuning_subset
        )
    weights = list(
        zip(training_set.labels, training_set.class_counts, training_set.class_weights)
    )
    outputs.publish_all(
        tuning=tuning.report(spark),
        class_weights=create_local_dataframe(
            spark, weights, "class_name string, n bigint, weight double"
        ),
    )
    if training_set.n_rows:
        ModelRegistry(spark, outputs.path("registry")).deploy(
            tuning.model, f"tuned: {tuning.best}"
        )
    else:
        log.warning("There were no training rows, so no model was saved")
    return tuning

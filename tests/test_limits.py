"""Tests that size limits affect execution but not results, unless a single model is too large."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from doclabel.execution import TooLargeError, default_setting
from doclabel.models import Logistic, training_set
from doclabel.models.training import (
    ENTRIES_PER_TASK,
    MAX_MODEL_CELLS,
    Selection,
    hash_labelled_rows,
    build_training_sets,
)
from doclabel.operators import metrics
from doclabel.operators.features import MAX_STOP_WORDS, Featurizer
from doclabel.plans import experiments, experiments_sql, inputs
from tests.support import assert_matches_sql, assert_same_rows


def test_cross_validation_applies_size_limit_per_model(spark, data_dir):
    with default_setting(spark, MAX_MODEL_CELLS.setting, 3 * 20_000):
        folds_df = experiments.cross_validate(spark, data_dir)
        assert_matches_sql(folds_df, data_dir, experiments_sql.CROSS_VALIDATE)
    with (
        default_setting(spark, MAX_MODEL_CELLS.setting, 59_999),
        pytest.raises(TooLargeError),
    ):
        experiments.cross_validate(spark, data_dir)


@pytest.mark.parametrize(("n_sets", "max_cells"), [(65, 1000), (4, 4)])
def test_counts_are_correct_for_any_number_of_training_sets(spark, n_sets, max_cells):
    featurizer = Featurizer(("text",), (), num_features=2)
    df = spark.range(70).selectExpr("id", "string(id % 2) AS kind", "'a b c' AS text")
    selections = [Selection(featurizer, F.col("id") <= n) for n in range(n_sets)]
    with (
        default_setting(spark, MAX_MODEL_CELLS.setting, max_cells),
        hash_labelled_rows(df, "kind", [featurizer]) as hashed,
    ):
        training_sets = build_training_sets(hashed, "kind", selections)
    counts = [
        (training.n_rows, training.term_counts.sum()) for training in training_sets
    ]
    assert counts == [(n, 3 * n) for n in range(1, n_sets + 1)]


def test_large_confusion_table_stays_distributed(spark, monkeypatch):
    monkeypatch.setattr(metrics, "MAX_LOCAL_CELLS", 10)
    predictions_df = spark.range(500).selectExpr(
        "id % 7 AS label", "id % 11 AS prediction"
    )
    counts_df = metrics.confusion_counts(predictions_df)
    materialised_df = metrics.materialise_counts(counts_df)
    assert materialised_df.inputFiles()
    assert_same_rows(materialised_df, counts_df)


def test_multi_task_fit_matches_single_task_fit(spark, data_dir):
    df = inputs.read_modelling_rows(spark, data_dir).repartition(6, "article_id")
    estimator = Logistic(reg_param=0.1, max_iter=5, balanced=True)
    with training_set(df, "leaning", inputs.featurizer(spark, data_dir)) as training:
        assert training.useful_tasks == 1
        single_task_params = estimator.fit(training).linear_form()
        with default_setting(spark, ENTRIES_PER_TASK.setting, 1000):
            assert training.useful_tasks >= 6
            multi_task_params = estimator.fit(training).linear_form()
    for expected, actual in zip(single_task_params, multi_task_params):
        np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_stop_word_limit_is_read_from_session_config(spark, data_dir):
    with default_setting(spark, MAX_STOP_WORDS.setting, 5):
        with pytest.raises(TooLargeError, match=MAX_STOP_WORDS.setting):
            inputs.featurizer(spark, data_dir)

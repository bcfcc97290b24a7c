"""Tests for classification metrics, error reports and uncertainty estimates."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from doclabel.execution import create_local_dataframe
from doclabel.operators import metrics, mistakes, uncertainty
from doclabel.plans import evaluation, monitoring
from doclabel.plans.shared_sql import SCORED_CTE
from tests.support import assert_same_rows, rows_of, run_sql, weighted_f1

# A three-class confusion matrix with known metrics (rows: true class, columns: predicted class).
CLASSES = ["center-left", "center", "right"]
CONFUSION_MATRIX = [[5568, 213, 24], [172, 1475, 31], [20, 30, 660]]


def make_confusion_counts_df(spark, matrix):
    cells = [
        (1, label, prediction, n)
        for label, row in zip(CLASSES, matrix)
        for prediction, n in zip(CLASSES, row)
        if n
    ]
    return create_local_dataframe(
        spark, cells, "model int, label string, prediction string, n bigint"
    )


def test_metrics_match_known_values(spark):
    assert_same_rows(
        metrics.classification_metrics(
            make_confusion_counts_df(spark, CONFUSION_MATRIX)
        ),
        [(8193, 490, 0.940193, 0.940434, 0.940747, 0.940193)],
        tolerance=1e-6,
    )


def test_error_report_matches_known_values(spark):
    errors_df = mistakes.error_counts(
        make_confusion_counts_df(spark, CONFUSION_MATRIX), ["model", "label"], n_col="n"
    )
    assert_same_rows(
        mistakes.error_vs_support(errors_df, "label"),
        [
            ("center", 1678, 20.48, 203, 41.43),
            ("center-left", 5805, 70.85, 237, 48.37),
            ("right", 710, 8.67, 50, 10.2),
        ],
    )
    flags_df = mistakes.flag_weak_classes(errors_df, "label", "model").select(
        "label", "over_represented"
    )
    assert dict(rows_of(flags_df)) == {
        "center": True,
        "center-left": False,
        "right": True,
    }


def test_perfect_model_has_empty_error_share_but_full_report(spark):
    errors_df = mistakes.error_counts(
        make_confusion_counts_df(spark, [[3], [0, 1]]), ["label"], n_col="n"
    )
    assert mistakes.error_share(errors_df, "label").isEmpty()
    assert_same_rows(
        mistakes.error_vs_support(errors_df, "label"),
        [("center-left", 3, 75.0, 0, 0.0), ("center", 1, 25.0, 0, 0.0)],
    )


def test_confusion_grid_includes_unpredicted_untested_and_unknown_classes(spark):
    grid_df = metrics.confusion_grid(
        make_confusion_counts_df(spark, [[2], [], [1]]).drop("model"), CLASSES[:2]
    )
    assert_same_rows(
        grid_df,
        [
            (label, prediction, n)
            for label, row in zip(CLASSES, [[2, 0], [0, 0], [1, 0]])
            for prediction, n in zip(CLASSES, row)
        ],
    )


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(1, 3)), min_size=1, max_size=40)
)
def test_metrics_match_mllib_evaluator(spark, pairs):
    predictions_df = create_local_dataframe(
        spark, pairs, "label double, prediction double"
    )
    actual = metrics.classification_metrics(
        metrics.confusion_counts(predictions_df)
    ).first()
    mllib_names = ["accuracy", "f1", "weightedPrecision", "weightedRecall"]
    for name, mllib_name in zip(metrics.METRICS, mllib_names):
        expected = MulticlassClassificationEvaluator(metricName=mllib_name).evaluate(
            predictions_df
        )
        assert actual[name] == pytest.approx(expected)


def test_metrics_are_identical_across_partition_counts(spark):
    counts_df = make_confusion_counts_df(spark, CONFUSION_MATRIX)
    results = {
        metrics.classification_metrics(counts_df.repartition(n)).first()
        for n in (1, 3, 9)
    }
    assert len(results) == 1


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_bootstrap_matches_row_level_resampling(spark, request, folder):
    folder = request.getfixturevalue(folder)
    intervals_df = monitoring.bootstrap_metric_intervals(spark, folder)
    exact_cols = ["run_id", "n", "accuracy", "f1"]
    assert_same_rows(
        intervals_df.select(exact_cols),
        evaluation.classification_metrics(spark, folder)[exact_cols],
    )

    _, log_rows = run_sql(
        folder, f"WITH {SCORED_CTE} SELECT run_id, label, prediction FROM scored"
    )
    rng = np.random.default_rng(0)
    for run in intervals_df.collect():
        pairs = np.array([row[1:] for row in log_rows if row[0] == run.run_id])
        samples = [rng.choice(pairs, len(pairs)) for _ in range(1000)]
        scores = {
            "accuracy": [np.mean(sample[:, 0] == sample[:, 1]) for sample in samples],
            "f1": [weighted_f1(sample.tolist()) for sample in samples],
        }
        for name, values in scores.items():
            low, high = np.percentile(values, [2.5, 97.5])
            tolerance = 0.15 * (high - low) + 1 / run.n
            assert run[f"{name}_low"] == pytest.approx(low, abs=tolerance)
            assert run[f"{name}_high"] == pytest.approx(high, abs=tolerance)


def test_bootstrap_is_deterministic_and_scales_to_trillions_of_rows(spark):
    counts_df = make_confusion_counts_df(spark, np.array(CONFUSION_MATRIX) * 10**9)
    first, second = (
        uncertainty.compute_bootstrap_intervals(
            counts_df.repartition(n), ["model"]
        ).first()
        for n in (1, 5)
    )
    assert first == second
    assert first.f1_low < first.f1 < first.f1_high < first.f1_low + 1e-5


def test_bootstrap_returns_all_ones_for_perfect_model(spark):
    intervals_df = uncertainty.compute_bootstrap_intervals(
        make_confusion_counts_df(spark, [[30], [0, 1]]), ["model"]
    )
    assert rows_of(intervals_df) == [(1, 31, *[1.0] * 6)]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_confidence_quantiles_are_within_rank_error_bound(spark, request, folder):
    folder = request.getfixturevalue(folder)
    _, groups = run_sql(
        folder,
        f"""
        WITH {SCORED_CTE} SELECT run_id, is_mistake, list(confidence ORDER BY confidence)
        FROM scored WHERE confidence IS NOT NULL GROUP BY ALL
        """,
    )
    quantiles_by_group = {
        row[:2]: row
        for row in monitoring.approx_confidence_quantiles(spark, folder).collect()
    }
    assert len(quantiles_by_group) == len(groups)
    for run_id, is_misclassified, values in groups:
        row = quantiles_by_group[run_id, is_misclassified]
        assert row.n == len(values)
        for name, quantile in uncertainty.QUANTILES.items():
            ranks = [rank for rank, value in enumerate(values, 1) if value == row[name]]
            assert (
                min(abs(rank - quantile * row.n) for rank in ranks) <= 0.001 * row.n + 1
            )

"""Tests for monitoring reports on small synthetic logs with hand-computed expected results."""

from datetime import datetime

import pytest

from doclabel.execution import create_local_dataframe
from doclabel.operators import mistakes, monitoring, run_logs, uncertainty
from doclabel.operators.labels import decode_labels
from tests.support import assert_same_rows

JANUARY = datetime(2024, 1, 15)
MARCH = datetime(2024, 3, 15)


@pytest.fixture(scope="module")
def runs(spark):
    """Return class names per run. Run 3 is omitted, so its predictions cannot be decoded."""
    rows = [(1, ["a", "b"]), (2, ["b", "a"])]
    return create_local_dataframe(spark, rows, "run int, class_names array<string>")


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        (1, 10, "north", "a", 0.0, 1.0, [0.25, 0.75], JANUARY),
        (2, 10, "north", "a", 1.0, 0.0, [0.875, 0.125], JANUARY),
        (1, 11, "north", "a", 0.0, 1.0, [0.375, 0.625], JANUARY),
        (2, 11, "north", "a", 1.0, 0.0, [1.0, 0.0], JANUARY),
        (3, 11, "north", "a", 0.0, 0.0, [1.0, 0.0], JANUARY),
        (1, 12, "north", "b", 1.0, 1.0, [0.0, 1.0], MARCH),
        (2, 12, "north", "b", 0.0, 1.0, [0.25, 0.75], MARCH),
        (1, 13, "south", None, None, 0.0, [0.5, 0.5], MARCH),
    ]
    schema = """run int, id int, source string, kind string, label double, prediction double,
        probability array<double>, at timestamp_ntz"""
    return create_local_dataframe(spark, rows, schema)


def test_unanimous_errors_exclude_ids_with_correct_or_undecoded_predictions(log, runs):
    result_df = mistakes.unanimous_errors(
        decode_labels(log, runs, "run", "id"), "id", "kind", "run"
    )
    assert_same_rows(result_df, [(10, "a", "b", 2, 0.75)])


def test_coverage_and_accuracy_per_confidence_threshold(log):
    result_df = uncertainty.evaluate_confidence_thresholds(
        log.filter("run = 1"), ["run"], [0.5, 0.75, 0.9]
    )
    expected = [
        (0.5, 3, 1.0, 1 / 3, 0.0),
        (0.75, 3, 2 / 3, 0.5, 0.5),
        (0.9, 3, 1 / 3, 1.0, 1.0),
    ]
    assert_same_rows(result_df.drop("run"), expected)


def test_paired_comparison(log):
    expected = [
        (1, 2, 3, 0, 1, 0, 2, -1 / 3),
        (1, 3, 1, 0, 0, 1, 0, 1.0),
        (2, 3, 1, 0, 0, 1, 0, 1.0),
    ]
    assert_same_rows(monitoring.paired_comparison(log, "run", "id"), expected)


def test_drift_is_relative_to_previous_non_empty_month(log):
    drift_df = monitoring.prediction_drift(
        monitoring.monthly_prediction_counts(log, "run", "at"), "run"
    )
    assert_same_rows(
        drift_df.selectExpr(
            "run", "month(month_start)", "n", "month(previous_month)", "drift"
        ),
        [
            (1, 1, 2, None, None),
            (1, 3, 2, 1, 0.5),
            (2, 1, 2, None, None),
            (2, 3, 1, 1, 1.0),
            (3, 1, 1, None, None),
        ],
    )


def test_class_profile_per_source(log, runs):
    assert_same_rows(
        monitoring.class_profile(log, runs, "run", "source"),
        [
            (1, "north", 0, "a", 3, 0.0, 2 / 3),
            (1, "north", 1, "b", 3, 1.0, 1 / 3),
            (1, "south", 0, "a", 1, 1.0, None),
            (1, "south", 1, "b", 1, 0.0, None),
            (2, "north", 0, "b", 3, 2 / 3, 1 / 3),
            (2, "north", 1, "a", 3, 1 / 3, 2 / 3),
        ],
    )


def test_validate_run_log_flags_invalid_entries(spark):
    entries = [
        (1, 7, 1, "m", 0.9, 0.8, 0.7, 0.9),
        (2, 7, 1, "m", 0.9, 0.8, 0.7, 0.9),
        (3, 7, 2, "m", 0.9, 0.8, 0.7, 0.9),
        (4, 7, 3, "m", 0.9, None, 0.7, 0.9),
        (5, 7, 4, "m", 91.0, 0.8, 0.7, 0.91),
    ]
    schema = """entry_id bigint, experiment_id bigint, run int, model string,
        accuracy double, f1 double, weighted_precision double, weighted_recall double"""
    assert_same_rows(
        run_logs.validate_run_log(create_local_dataframe(spark, entries, schema)),
        [
            (3, 7, False, False, False, 1),
            (4, 7, True, False, False, None),
            (5, 7, False, True, True, None),
        ],
    )

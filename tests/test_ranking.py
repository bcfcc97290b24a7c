"""Tests for ROC AUC and average precision against brute-force pairwise calculations."""

import math
import random
from statistics import fmean

from doclabel.execution import create_local_dataframe
from doclabel.operators.ranking import ranking_quality
from doclabel.plans.monitoring import class_ranking_quality
from tests.support import assert_same_rows

SCORES = [
    0.0,
    -0.0,
    5e-324,
    1e-300,
    0.25,
    0.5,
    math.nextafter(0.5, 1),
    0.5001,
    1 - 2**-53,
    1.0,
]
INVALID_SCORES = [None, math.nan, -0.1, 1.5]


def test_tied_adjacent_and_extreme_scores_are_ranked_exactly(spark):
    rng = random.Random(1)
    rows = [
        (1, rng.choice([0.0, 1.0, None]), [rng.choice(SCORES + INVALID_SCORES)])
        for _ in range(300)
    ]
    positives, negatives = (
        [
            score
            for _, label, (score,) in rows
            if label == class_index and score in SCORES
        ]
        for class_index in (0, 1)
    )
    roc_auc = fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    average_precision = fmean(
        sum(score >= threshold for score in positives)
        / sum(score >= threshold for score in positives + negatives)
        for threshold in positives
    )
    schema = "run long, label double, probability array<double>"
    log_df = create_local_dataframe(spark, [*rows, (2, 0.0, [0.9, 0.1])], schema)
    assert_same_rows(
        ranking_quality(log_df, ["run"]),
        [
            (1, 0, len(positives), len(negatives), roc_auc, average_precision),
            (2, 0, 1, 0, None, 1.0),
            (2, 1, 0, 1, None, None),
        ],
    )


def test_prediction_log_is_scanned_once(spark, data_dir, no_broadcasts):
    report_df = class_ranking_quality(spark, data_dir)
    report_df.collect()
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[0].count("FileScan") == 1

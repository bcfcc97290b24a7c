"""Calibration and confidence analysis for predictions, and confidence intervals for metrics."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.functions.logic import sum_where
from doclabel.functions.lots import SEED
from doclabel.functions.predictions import confidence, is_misclassified
from doclabel.operators.metrics import classification_metrics

THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99)
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000
NUM_RESAMPLES = 2000


def compute_calibration(
    predictions: DataFrame, by: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Return the count ``n``, ``mean_confidence`` and ``accuracy`` per confidence ``band``."""
    bin_index = F.least(
        F.floor(F.col("confidence") * num_bins), F.lit(num_bins - 1)
    ).cast("int")
    return (
        _filter_valid_predictions(predictions)
        .groupBy(*by, bin_index.alias("band"))
        .agg(
            F.count("*").alias("n"),
            F.avg("confidence").alias("mean_confidence"),
            (F.count_if(~F.col("is_mistake")) / F.count("*")).alias("accuracy"),
        )
    )


def evaluate_confidence_thresholds(
    predictions: DataFrame, by: Sequence[str], thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Evaluate routing predictions below each confidence ``threshold`` to manual review.

    ``coverage`` is the fraction of the ``n`` rows accepted without review, ``kept_accuracy`` is the
    accuracy on those rows, and ``mistakes_caught`` is the fraction of errors sent to review. Rows
    are aggregated by the number of thresholds they meet, so more thresholds add no shuffling.
    """
    threshold_array = F.lit(sorted(thresholds)).cast("array<double>")
    n_thresholds_met = F.size(
        F.filter(threshold_array, lambda threshold: F.col("confidence") >= threshold)
    )
    counts = (
        _filter_valid_predictions(predictions)
        .groupBy(*by, n_thresholds_met.alias("reached"), "is_mistake")
        .count()
    )
    is_accepted = F.col("at") < F.col("reached")
    is_error = F.col("is_mistake")
    n_accepted = sum_where("count", is_accepted)
    n_errors = sum_where("count", is_error)
    return (
        counts.select("*", F.posexplode(threshold_array).alias("at", "threshold"))
        .groupBy(*by, "threshold")
        .agg(
            F.sum("count").alias("n"),
            (n_accepted / F.sum("count")).alias("coverage"),
            F.try_divide(sum_where("count", is_accepted & ~is_error), n_accepted).alias(
                "kept_accuracy"
            ),
            F.try_divide(sum_where("count", is_error & ~is_accepted), n_errors).alias(
                "mistakes_caught"
            ),
        )
    )


def estimate_confidence_quantiles(
    predictions: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Estimate confidence `QUANTILES` for correct and incorrect predictions without sorting."""
    approx_quantiles = F.percentile_approx(
        "confidence", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    summary = (
        _filter_valid_predictions(predictions)
        .groupBy(*by, "is_mistake")
        .agg(F.count("*").alias("n"), approx_quantiles.alias("quantiles"))
    )
    quantile_cols = [
        F.col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)
    ]
    return summary.select(*by, "is_mistake", "n", *quantile_cols)


def compute_bootstrap_intervals(
    counts: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str] = ("accuracy", "f1"),
    confidence_level: float = 0.95,
    num_resamples: int = NUM_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute each metric and its ``_low`` and ``_high`` confidence bounds from confusion counts.

    Sampling n rows with replacement is equivalent to one multinomial draw over the confusion
    matrix cells, so this is the exact bootstrap at a cost independent of n.
    """
    scores = classification_metrics(
        _resample(counts, by, num_resamples, seed), [*by, "resample"]
    )
    is_observed = F.col("resample") == 0
    agg_exprs = [F.max("n").alias("n")]
    for name in metrics:
        bounds = F.percentile(
            F.when(~is_observed, F.col(name)),
            [(1 - confidence_level) / 2, (1 + confidence_level) / 2],
        )
        agg_exprs += [
            F.max(F.when(is_observed, F.col(name))).alias(name),
            bounds[0].alias(f"{name}_low"),
            bounds[1].alias(f"{name}_high"),
        ]
    return scores.groupBy(*by).agg(*agg_exprs)


def _resample(
    counts: DataFrame, by: Sequence[str], num_resamples: int, seed: int
) -> DataFrame:
    """Return each group's observed (``resample`` 0) and resampled (1 and up) confusion counts."""

    def resample_group(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by([("label", "ascending"), ("prediction", "ascending")])
        observed = cells["n"].to_numpy()
        total = observed.sum()
        sampled = np.random.default_rng(seed).multinomial(
            total, observed / total, size=num_resamples
        )
        resample_idx, cell_idx = np.indices(
            (num_resamples + 1, len(observed)), dtype=np.int32
        )
        return (
            cells.drop_columns("n")
            .take(cell_idx.ravel())
            .append_column("n", pa.array(np.vstack([observed, sampled]).ravel()))
            .append_column("resample", pa.array(resample_idx.ravel()))
        )

    cells = counts.select(*by, "label", "prediction", "n")
    schema = cells.withColumn("resample", F.lit(0)).schema.toNullable()
    return cells.groupBy(*by).applyInArrow(resample_group, schema)


def _filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return labelled rows with a valid ``confidence``, adding an ``is_mistake`` flag."""
    scored_df = predictions.withColumns(
        {"confidence": confidence(), "is_mistake": is_misclassified()}
    )
    return scored_df.filter(
        F.col("label").isNotNull() & F.col("confidence").isNotNull()
    )

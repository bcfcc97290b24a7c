"""Threshold-independent, one-vs-rest ranking metrics for predicted probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.functions.logic import any_of
from doclabel.operators.ordering import add_prefix_sums

# Bands per unit of log odds, from coarse to fine. Scores are sorted only within a fine band.
# Banding on log odds reduces skew when a confident model puts many scores close to 0 or 1.
BANDS_PER_LOG_ODDS = (2**8, 2**28)
# Exceeds the absolute log odds of every double strictly between 0 and 1.
MAX_LOG_ODDS = 750.0


def ranking_quality(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ``roc_auc`` and ``average_precision`` per group and ``class_index``.

    Each element of a labelled row's ``probability`` in the range [0, 1] is a score. The row counts
    towards ``n_positive`` if its ``label`` is that element's index, and ``n_negative`` otherwise.
    Tied scores get half credit in the ROC AUC, which is null unless there are both positives and
    negatives. Average precision is null without positives. Rows with a null in ``by`` are excluded.

    Tied scores are aggregated before the shuffle, and no task sorts a whole class.
    """
    group_cols = [*by, "class_index"]
    bands = {f"_band{n}": _band(F.col("score"), n) for n in BANDS_PER_LOG_ODDS}
    sort_keys = bands | {"_rank": -F.col("score")}
    score_counts = _score_counts(predictions, by).withColumns(sort_keys)
    curve = add_prefix_sums(
        score_counts, group_cols, list(sort_keys), ["positives", "negatives"]
    )

    positives = F.col("positives")
    negatives = F.col("negatives")
    positives_ahead = F.col("positives_ahead")
    true_positives = positives_ahead + positives
    precision = true_positives / (true_positives + F.col("negatives_ahead") + negatives)
    # Use decimals: pair counts can overflow a long, and decimal sums are order-independent.
    twice_u_statistic = F.sum(
        negatives.cast("decimal(19, 0)") * (positives_ahead + true_positives)
    ).cast("double")
    precision_sum = F.sum((positives * precision).cast("decimal(38, 22)")).cast(
        "double"
    )
    n_positive = F.sum(positives)
    n_negative = F.sum(negatives)
    return curve.groupBy(*group_cols).agg(
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        F.try_divide(twice_u_statistic, 2.0 * n_positive * n_negative).alias("roc_auc"),
        F.try_divide(precision_sum, n_positive).alias("average_precision"),
    )


def _score_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    is_positive = F.col("label") == F.col("class_index")
    has_null = any_of(F.col(name).isNull() for name in (*by, "label"))
    return (
        predictions.filter(~has_null)
        .select(*by, "label", F.posexplode("probability").alias("class_index", "score"))
        .filter(F.col("score").between(0, 1))
        .groupBy(*by, "class_index", "score")
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )


def _band(score: Column, bands_per_log_odds: int) -> Column:
    boundary_log_odds = F.when(score == 0, -MAX_LOG_ODDS).otherwise(MAX_LOG_ODDS)
    log_odds = F.coalesce(F.log(score) - F.log1p(-score), boundary_log_odds)
    # Keep the band non-nullable. Otherwise each join on it would push down its own null filter
    # and require a separate scan.
    return F.zeroifnull(F.floor(-log_odds * bands_per_log_odds))

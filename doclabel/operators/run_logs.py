"""Leaderboard and validation reports for an experiment run log.

The log has an ``entry_id`` in write order, an ``experiment_id``, a ``run``, a ``model`` and the
four metrics. It may be heavily skewed towards one experiment or one set of duplicated metric
values, so no step here shuffles such a group to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.functions.logic import any_of
from doclabel.operators.joins import salted_lookup
from doclabel.operators.metrics import METRICS
from doclabel.operators.ordering import (
    block_index,
    build_hot_key_condition,
    add_lag_columns,
    number_rows,
    top_per_group,
)
from doclabel.operators.revisions import get_latest_versions

DELTA_COLUMNS = {
    "accuracy": "accuracy_delta",
    "f1": "f1_delta",
    "weighted_precision": "precision_delta",
    "weighted_recall": "recall_delta",
}
# An experiment with more entries than this is ranked in blocks of runs and bands of F1.
LARGE_EXPERIMENT_THRESHOLD = 10_000
RUNS_PER_BLOCK = 1024
F1_BANDS = 10_000


def build_run_leaderboard(
    run_log: DataFrame, skew_threshold: int = LARGE_EXPERIMENT_THRESHOLD
) -> DataFrame:
    """Compare each run with its model's previous run and best earlier run, and rank it by F1.

    Only the latest entry per run and model is used. Metrics outside [0, 1] are treated as null.
    Experiment sizes are counted eagerly. Regular experiments need a single shuffle, and only those
    over ``skew_threshold`` entries incur the extra steps that split a group across tasks.
    """
    entries = run_log.select("experiment_id", "run", "model", "entry_id", *METRICS)
    is_large = build_hot_key_condition(entries, "experiment_id", skew_threshold)
    ranked_regular = _rank_runs(
        entries.filter(~is_large).repartition("experiment_id"), block_size=None
    )
    return ranked_regular.unionByName(
        _rank_runs(entries.filter(is_large), RUNS_PER_BLOCK)
    )


def validate_run_log(run_log: DataFrame) -> DataFrame:
    """Return entries whose metrics are missing, invalid or duplicates of an earlier run's.

    ``copied_from`` is the experiment's first entry with the same metrics for a different run or
    model. It always belongs to one of the first two runs to report those metrics, so only these two
    are looked up.
    """
    is_incomplete = any_of(F.col(name).isNull() for name in METRICS)
    key_cols = ["experiment_id", *METRICS]
    entries = run_log.select(
        "entry_id", *key_cols, F.struct("run", "model").alias("owner")
    )

    complete_entries = entries.filter(~is_incomplete)
    first_entries = complete_entries.groupBy(*key_cols, "owner").agg(
        F.min("entry_id").alias("at")
    )
    duplicate_sources = (
        top_per_group(first_entries, key_cols, ["at"], 2)
        .groupBy(*key_cols)
        .agg(
            F.min_by("owner", "at").alias("first_owner"),
            F.min("at").alias("first_at"),
            F.max("at").alias("second_at"),
        )
        .filter(F.col("first_at") < F.col("second_at"))
    )
    other_entry_id = F.when(
        F.col("owner") == F.col("first_owner"), F.col("second_at")
    ).otherwise(F.col("first_at"))

    flags = {
        "incomplete": is_incomplete,
        "out_of_range": any_of(~F.col(name).between(0.0, 1.0) for name in METRICS),
        "recall_mismatch": F.col("accuracy") != F.col("weighted_recall"),
    }
    with_flags = salted_lookup(
        entries, duplicate_sources, key_cols, spread_by=["entry_id"]
    ).select(
        "entry_id",
        "experiment_id",
        *[F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()],
        F.when(other_entry_id < F.col("entry_id"), other_entry_id).alias("copied_from"),
    )
    return with_flags.filter(
        any_of(map(F.col, flags)) | F.col("copied_from").isNotNull()
    )


def _rank_runs(entries: DataFrame, block_size: int | None) -> DataFrame:
    latest_entries = get_latest_versions(
        entries, ["experiment_id", "run", "model"], order_by=["entry_id"]
    )
    runs = latest_entries.drop("entry_id").withColumns(
        {name: F.when(F.col(name).between(0.0, 1.0), F.col(name)) for name in METRICS}
    )
    with_deltas = add_lag_columns(
        runs, ["experiment_id", "model"], "run", METRICS, "f1", block_size
    ).select(
        *runs.columns,
        *[
            (F.col(name) - F.col("previous")[name]).alias(delta)
            for name, delta in DELTA_COLUMNS.items()
        ],
        (F.col("f1") - F.col("best_before")).alias("f1_vs_best"),
    )
    f1_desc_key = F.coalesce(0.0 - F.col("f1"), F.lit(1.0))
    sort_keys = [F.struct(f1_desc_key, "run", "model")]
    if block_size is not None:
        band = F.floor(f1_desc_key * F1_BANDS)
        sort_keys = [
            band,
            F.struct(f1_desc_key, block_index("run", block_size)),
            *sort_keys,
        ]
    return number_rows(with_deltas, ["experiment_id"], sort_keys)

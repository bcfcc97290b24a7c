"""Train/test splits. The split is stored as a column, which avoids a shuffle or a second scan."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doclabel.functions.logic import column
from doclabel.functions.lots import NUM_HASH_BUCKETS, SEED, hash_bucket, hash_uniform
from doclabel.functions.ratios import percentage

# Default percentage of rows used for training; the rest form the test set.
TRAIN_PERCENT = 85
# Percentage of training rows used for fitting during tuning; the rest form the validation set.
FIT_PERCENT = 80


def is_train() -> Column:
    return F.col("split") == "train"


def is_test() -> Column:
    return F.col("split") == "test"


def in_lowest_split_buckets(percent: float, bucket_col: Column | str = "lot") -> Column:
    """Return whether a row's hash bucket is in the lowest ``percent`` of all buckets."""
    return column(bucket_col) < round(NUM_HASH_BUCKETS * percent / 100)


def is_tuning_train(
    train_percent: float = TRAIN_PERCENT, fit_percent: float = FIT_PERCENT
) -> Column:
    """Return whether a row of a keyed split is used for fitting during hyperparameter tuning."""
    return in_lowest_split_buckets(train_percent * fit_percent / 100)


def fold_index(num_folds: int) -> Column:
    """Return the zero-based cross-validation fold for a row's hash bucket (``lot``)."""
    return F.floor(F.col("lot") * num_folds / NUM_HASH_BUCKETS).cast("int")


def keyed_split(
    df: DataFrame, key_col: str, train_percent: float = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add the key's hash bucket (``lot``) and ``split``; both are null if the key is null.

    Assignments are stable across clusters and as the table grows.
    """
    bucketed_df = df.withColumn("lot", hash_bucket(key_col, seed))
    return bucketed_df.withColumn(
        "split", _split_name(in_lowest_split_buckets(train_percent))
    )


def random_split(
    df: DataFrame,
    train_percent: float = TRAIN_PERCENT,
    seed: int = SEED,
    id_col: str | None = None,
) -> DataFrame:
    """Add ``split`` by sampling each row independently.

    Pass ``id_col`` when available: it also seeds each row's random value, so the split is
    reproducible under any partitioning. Otherwise, reproducibility requires the same partitioning.
    """
    random_value = F.rand(seed) if id_col is None else hash_uniform(id_col, seed)
    return df.withColumn(
        "split", F.when(random_value < train_percent / 100, "train").otherwise("test")
    )


def count_labels_by_split(df: DataFrame, label_col: str) -> DataFrame:
    """Return the row count ``n`` per split and class, along with each split's ``split_total``."""
    counts = df.groupBy("split", label_col).agg(F.count("*").alias("n"))
    return counts.withColumn(
        "split_total", F.sum("n").over(Window.partitionBy("split"))
    )


def compute_label_distribution(df: DataFrame, label_col: str) -> DataFrame:
    """Return `count_labels_by_split` with each class's ``percentage`` of its split."""
    return count_labels_by_split(df, label_col).withColumn(
        "percentage", percentage("n", "split_total")
    )


def _split_name(train_condition: Column) -> Column:
    """Return "train" or "test", or null where ``train_condition`` is null."""
    return F.get(F.lit(["test", "train"]), train_condition.cast("int"))

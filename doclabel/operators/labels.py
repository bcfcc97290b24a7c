"""Label index and class weight tables, both fitted on the training rows only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doclabel.corpus import Corpus
from doclabel.functions.logic import sum_where
from doclabel.functions.predictions import to_array_index
from doclabel.operators.audit import label_counts
from doclabel.operators.joins import lookup


def class_weights(train_df: DataFrame, label_col: str) -> DataFrame:
    """Compute each class's row count ``n`` and balanced ``weight``.

    The weight is N / (K * n) for N rows in K classes.
    """
    global_window = Window.partitionBy()
    weight = F.sum("n").over(global_window) / (
        F.count("*").over(global_window) * F.col("n")
    )
    return label_counts(train_df, label_col).withColumn("weight", weight)


def attach_class_weights(
    train_df: DataFrame, weights: DataFrame, corpus: Corpus
) -> DataFrame:
    """Add ``class_weight`` to each row from a `class_weights` table."""
    weight_lookup = weights.select(
        corpus.label_col, F.col("weight").alias("class_weight")
    )
    return lookup(
        train_df, weight_lookup, [corpus.label_col], spread_by=[corpus.id_col]
    )


def label_order(df: DataFrame, label_col: str, is_train: Column) -> DataFrame:
    """Return one row per ``class_name`` with its row counts ``n`` and ``n_train`` and ``index``.

    Indices start at 0 and are ordered by descending training count, then by name. The null label
    and labels without training rows are included with a null index.
    """
    counts = df.groupBy(F.col(label_col).alias("class_name")).agg(
        F.count("*").alias("n"),
        F.count_if(is_train & F.col(label_col).isNotNull()).alias("n_train"),
    )
    class_index = (
        F.row_number().over(Window.orderBy(F.desc("n_train"), "class_name")) - 1
    )
    return counts.withColumn(
        "index", F.when(F.col("n_train") > 0, class_index.cast("double"))
    )


def unindexed_counts(label_index: DataFrame) -> DataFrame:
    """Count the rows that have no class index in a `label_order` table.

    Returns one row with ``n_null`` (null labels) and ``n_unseen`` (labels not seen in training).
    """
    is_null = F.col("class_name").isNull()
    return label_index.agg(
        F.zeroifnull(sum_where("n", is_null)).alias("n_null"),
        F.zeroifnull(sum_where("n", ~is_null & F.col("index").isNull())).alias(
            "n_unseen"
        ),
    )


def index_labels(
    df: DataFrame, label_index: DataFrame, corpus: Corpus, output_col: str = "label"
) -> DataFrame:
    """Add each row's class index from `label_order`; null for a null or unseen label."""
    index_lookup = label_index.select(
        F.col("class_name").alias(corpus.label_col), F.col("index").alias(output_col)
    )
    return lookup(df, index_lookup, [corpus.label_col], spread_by=[corpus.id_col])


def decode_labels(
    predictions: DataFrame, models: DataFrame, model_col: str, id_col: str
) -> DataFrame:
    """Add the ``predicted`` class name and its ``confidence`` to logged predictions.

    ``models`` has one row of ``class_names`` per ``model_col``. An unknown model or index gives
    null.
    """
    class_index = to_array_index("prediction")
    joined = lookup(
        predictions, models.select(model_col, "class_names"), [model_col], [id_col]
    )
    return joined.withColumns(
        {
            "predicted": F.get("class_names", class_index),
            "confidence": F.get("probability", class_index),
        }
    ).drop("class_names")

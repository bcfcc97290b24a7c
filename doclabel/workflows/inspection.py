"""Reports for manual model review: class counts, sample predictions and the confusion matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.corpus import Corpus
from doclabel.functions.logic import sum_where
from doclabel.functions.text import combined_text, truncate_text
from doclabel.models import TextModel
from doclabel.operators.metrics import confusion_counts
from doclabel.operators.ordering import first_n_by_key
from doclabel.sources.outputs import Outputs

NUM_SAMPLE_ROWS = 5
SAMPLE_TEXT_LENGTH = 500


def inspect_model(
    model: TextModel, test_df: DataFrame, corpus: Corpus, outputs: Outputs
) -> DataFrame:
    """Score the labelled rows in ``test_df``, publish these tables and return ``class_counts``.

    - ``class_counts``: each model class's ``label_index``, ``n_train``, ``test_count``, and the
      ``counts`` of its test rows by predicted index. Classes unknown to the model are excluded.
    - ``named_matrix``: the same counts with an ``<index>_<name>`` column per predicted class.
    - ``label_order``: the model's classes by index.
    - ``sample_predictions``: the first test rows by id, correct or not, with truncated text.
    """
    class_counts = outputs.publish(
        "class_counts", _count_rows_by_class(model, test_df, corpus.label_col)
    )
    count_cols = [
        F.col("counts")[index].alias(f"{index}_{name}")
        for index, name in enumerate(model.labels)
    ]
    matrix = class_counts.select("label_index", corpus.label_col, *count_cols)
    outputs.publish_all(
        named_matrix=matrix.coalesce(1).sortWithinPartitions("label_index"),
        label_order=model.label_table(test_df.sparkSession),
        sample_predictions=_sample_predictions(model, test_df, corpus),
    )
    return class_counts


def _count_rows_by_class(
    model: TextModel, test_df: DataFrame, label_col: str
) -> DataFrame:
    observed_counts = confusion_counts(
        model.predict(test_df), [], label_col, "predicted"
    )
    count_cols = [
        F.zeroifnull(sum_where("n", F.col("prediction") == name))
        for name in model.labels
    ]
    return (
        model.label_table(test_df.sparkSession)
        .join(observed_counts, F.col("class_name") == F.col("label"), "left")
        .groupBy("index", "class_name", "n_train")
        .agg(F.zeroifnull(F.sum("n")), F.array(*count_cols).cast("array<bigint>"))
        .toDF("label_index", label_col, "n_train", "test_count", "counts")
    )


def _sample_predictions(
    model: TextModel, test_df: DataFrame, corpus: Corpus
) -> DataFrame:
    text = truncate_text(combined_text(corpus.text_cols), SAMPLE_TEXT_LENGTH).alias(
        "text"
    )
    return model.predict(
        first_n_by_key(test_df, NUM_SAMPLE_ROWS, corpus.id_col)
    ).select(
        corpus.id_col, corpus.label_col, "prediction", "predicted", "probability", text
    )

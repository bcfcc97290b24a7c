"""Preprocess a wide document table into the rows and text used as model input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.corpus import Corpus
from doclabel.functions.text import combined_text, has_text


def select_columns(df: DataFrame, corpus: Corpus, *extra_cols: str) -> DataFrame:
    """Select the corpus columns and any ``extra_cols``."""
    return df.select(*corpus.columns, *extra_cols)


def drop_empty_text(df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Keep rows where at least one text column contains a character other than a space."""
    return df.filter(has_text(text_cols))


def combine_text(
    df: DataFrame, text_cols: Sequence[str], output_col: str = "text"
) -> DataFrame:
    """Concatenate the non-null texts with spaces into ``output_col``, lower-cased and trimmed."""
    return df.withColumn(output_col, combined_text(text_cols))


def prepare_text(df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Drop rows without text and replace ``text_cols`` with a combined ``text`` column."""
    combined = combine_text(drop_empty_text(df, text_cols), text_cols)
    return combined.drop(*[name for name in text_cols if name != "text"])


def filter_labelled_rows(
    df: DataFrame, corpus: Corpus, classes: Sequence[str] | None = None
) -> DataFrame:
    """Keep rows with both text and a label for training or testing, casting the label to string.

    If ``classes`` is given, rows with any other label are also dropped.
    """
    label = F.col(corpus.label_col).cast("string")
    has_valid_label = (
        label.isNotNull() if classes is None else label.isin(list(classes))
    )
    return (
        drop_empty_text(df, corpus.text_cols)
        .filter(has_valid_label)
        .withColumn(corpus.label_col, label)
    )

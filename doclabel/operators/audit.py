"""Corpus profiling: shape, missing values and class distribution. Each count takes one scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.corpus import Corpus
from doclabel.functions.logic import named
from doclabel.functions.text import any_blank, has_text, truncate_text
from doclabel.operators.ordering import first_n_by_key, rank_report_rows
from doclabel.operators.splits import is_test, is_train

# Maximum number of characters shown per text value in a preview.
PREVIEW_LENGTH = 500


def truncate_text_columns(
    df: DataFrame, text_cols: Sequence[str], max_length: int
) -> DataFrame:
    """Truncate each of ``text_cols`` to a single line of at most ``max_length`` characters."""
    return df.withColumns(
        {name: truncate_text(named(name), max_length) for name in text_cols}
    )


def preview_text(
    df: DataFrame,
    n: int = 5,
    text_cols: Sequence[str] = (),
    max_length: int = PREVIEW_LENGTH,
    key: str | None = None,
) -> DataFrame:
    """Return ``n`` rows with their text columns truncated.

    With a ``key``, return the rows with the lowest key values, ranked in ``place``. Otherwise
    return whichever rows are read first, which avoids a full scan.
    """
    preview_df = df.limit(n) if key is None else first_n_by_key(df, n, key)
    return truncate_text_columns(preview_df, text_cols, max_length)


def dataset_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.agg(*_shape_columns(df))


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return one row per column in ``cols`` with its ``null_count`` and the table's shape."""
    count_structs = [
        F.struct(
            F.lit(name).alias("column_name"), _count_nulls(name).alias("null_count")
        )
        for name in cols
    ]
    totals_df = df.agg(F.array(*count_structs).alias("entries"), *_shape_columns(df))
    return totals_df.select(F.inline("entries"), "n_rows", "n_columns")


def blank_rows(df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Return the rows where any of ``text_cols`` is empty or contains only spaces."""
    return df.filter(any_blank(text_cols))


def missing_value_flags(
    null_cols: Sequence[str], text_cols: Sequence[str]
) -> dict[str, Column]:
    """Return the audit's missing-value conditions, keyed by output column name."""
    return {
        **{f"null_{name}": F.col(name).isNull() for name in null_cols},
        "n_blank": any_blank(text_cols),
        "n_empty": ~has_text(text_cols),
    }


def audit_by_label(split_df: DataFrame, corpus: Corpus) -> DataFrame:
    """Count records, missing values and train/test split assignments per label.

    ``n_records`` is the sum of ``n_empty``, ``n_no_id``, ``n_train`` and ``n_test``.
    """
    is_non_empty = has_text(corpus.text_cols)
    flags = {
        **missing_value_flags(corpus.text_cols, corpus.text_cols),
        "n_no_id": is_non_empty & F.col(corpus.id_col).isNull(),
        "n_train": is_non_empty & is_train(),
        "n_test": is_non_empty & is_test(),
    }
    return split_df.groupBy(corpus.label_col).agg(
        F.count("*").alias("n_records"),
        *[F.count_if(flag).alias(name) for name, flag in flags.items()],
    )


def label_counts(
    df: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n``) by ``group_cols`` and label. Null labels form their own group."""
    return df.groupBy(*group_cols, label_col).agg(F.count("*").alias("n"))


def rank_labels(counts_df: DataFrame, label_col: str) -> DataFrame:
    """Rank per-label counts in ``place`` by descending ``n``, then by label with nulls last."""
    return rank_report_rows(counts_df, [F.desc("n"), F.asc_nulls_last(label_col)])


def class_distribution(df: DataFrame, corpus: Corpus) -> DataFrame:
    """Return ranked label counts before (``n_all``) and after (``n``) dropping empty texts."""
    counts_df = df.groupBy(corpus.label_col).agg(
        F.count("*").alias("n_all"), F.count_if(has_text(corpus.text_cols)).alias("n")
    )
    return rank_labels(counts_df, corpus.label_col)


def label_purity(df: DataFrame, group_col: str, label_col: str) -> DataFrame:
    """Compute each group's ``purity``: the fraction of labelled rows with its most common label."""
    counts_df = label_counts(
        df.filter(F.col(label_col).isNotNull()), label_col, [group_col]
    )
    return counts_df.groupBy(group_col).agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_labels"),
        F.min_by(label_col, F.struct(-F.col("n"), label_col)).alias("top_label"),
        F.max("n").alias("top_count"),
        (F.max("n") / F.sum("n")).alias("purity"),
    )


def _count_nulls(col_name: str) -> Column:
    return F.count_if(F.col(col_name).isNull())


def _shape_columns(df: DataFrame) -> list[Column]:
    return [F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")]

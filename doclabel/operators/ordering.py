"""Per-group top-k, row numbering and lag that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from doclabel.execution import TooLargeError, collect_bounded
from doclabel.functions.logic import column

MAX_LISTED_GROUPS = 1000


def first_n_by_key(df: DataFrame, n: int, key: str) -> DataFrame:
    """Return the ``n`` rows with the lowest non-null ``key``, numbered from 1 in ``place``.

    The cut-off is computed from the key column alone and then pushed down to the scan, so wide
    columns are decoded only for data that may contain a matching row.
    """
    lowest_keys = df.select(key).dropna().orderBy(key).limit(n)
    first_rows = (
        df.filter(F.col(key) <= lowest_keys.agg(F.max(key)).scalar())
        .orderBy(key)
        .limit(n)
    )
    return rank_report_rows(first_rows, [key])


def rank_report_rows(
    report: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the 1-based row number per ``by`` group. For reports with small groups."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    other_cols = [name for name in report.columns if name not in by]
    return report.select(*by, row_number.alias("place"), *other_cols)


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), every task limits each
    group to ``k`` rows before the shuffle.
    """
    return rank_report_rows(df, order_by, by).filter(F.col("place") <= k)


def build_hot_key_condition(df: DataFrame, key: str, max_rows: int) -> Column:
    """Eagerly count rows per ``key`` and return a predicate for keys with over ``max_rows`` rows.

    If there are too many hot keys to collect, the predicate matches all rows.
    """
    hot_key_counts = df.groupBy(key).count().filter(F.col("count") > max_rows)
    try:
        hot_keys = collect_bounded(
            hot_key_counts, MAX_LISTED_GROUPS, "the list of large groups"
        )[key]
    except TooLargeError:
        return F.lit(True)
    return F.coalesce(F.col(key).isin(hot_keys.to_pylist()), F.lit(False))


def block_index(position: Column | str, block_size: int) -> Column:
    """Return the index of the block of ``block_size`` consecutive integers holding ``position``."""
    return F.floor(column(position) / block_size)


def number_rows(
    df: DataFrame, by: Sequence[str], sort_keys: Sequence[Column]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, for groups of any size.

    ``sort_keys`` are ascending and run from coarse to fine; neither they nor ``by`` may be null.
    Rows are sorted only within window partitions defined by ``by`` and all but the last sort key.
    Each partition's offset is a prefix sum of the partition sizes, computed level by level.
    """
    sort_cols = [f"_level{depth}" for depth in range(len(sort_keys))]
    keyed = df.withColumns(dict(zip(sort_cols, sort_keys)))
    partition_cols = [*by, *sort_cols[:-1]]
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(sort_cols[-1])
    )
    if len(sort_cols) > 1:
        sizes = keyed.groupBy(*partition_cols).agg(F.count("*").alias("_size"))
        keyed = keyed.join(
            add_prefix_sums(sizes, by, sort_cols[:-1], ["_size"]),
            partition_cols,
            "left",
        )
        row_number = (F.col("_size_ahead") + row_number).cast("int")
    return keyed.select(*df.columns, row_number.alias("place"))


def add_lag_columns(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    lag_cols: Sequence[str],
    max_col: str,
    block_size: int | None = None,
) -> DataFrame:
    """Add lagged values and a running maximum over the preceding rows of each group.

    ``order_col`` is an integer column that is unique within a group. Adds ``previous``, a struct of
    the previous row's ``lag_cols``, and ``best_before``, the maximum of ``max_col`` over all
    preceding rows. With a ``block_size``, groups may be of any size: they are split into blocks by
    ``order_col``, and one summary row per block propagates both values to subsequent blocks.
    """
    lag_struct = F.struct(*lag_cols)
    rows = df
    partition_cols = list(by)
    if block_size is not None:
        rows = df.withColumn("_block", block_index(order_col, block_size))
        partition_cols = [*by, "_block"]
    row_window = Window.partitionBy(*partition_cols).orderBy(order_col)
    previous = F.lag(lag_struct).over(row_window)
    running_max = F.max(max_col).over(_preceding_rows_frame(row_window))

    if block_size is not None:
        block_window = Window.partitionBy(*by).orderBy("_block")
        block_summaries = rows.groupBy(*partition_cols).agg(
            F.lag(F.max_by(lag_struct, order_col)).over(block_window).alias("_last"),
            F.max(F.max(max_col))
            .over(_preceding_rows_frame(block_window))
            .alias("_best"),
        )
        rows = rows.join(block_summaries, partition_cols, "left")
        previous = F.coalesce(previous, "_last")
        running_max = F.greatest(running_max, "_best")
    return rows.select(
        *df.columns, previous.alias("previous"), running_max.alias("best_before")
    )


def add_prefix_sums(
    df: DataFrame,
    by: Sequence[str],
    sort_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<column>_ahead``, the exclusive prefix sum of each of ``value_cols`` within a group.

    ``sort_cols`` are ascending sort keys from coarse to fine. Together with ``by`` they must form a
    unique, non-null key. Each window partition holds only rows that share all but the last key.
    """
    partition_cols = [*by, *sort_cols[:-1]]
    window = _preceding_rows_frame(
        Window.partitionBy(*partition_cols).orderBy(sort_cols[-1])
    )
    prefix_sums = {
        f"{name}_ahead": F.zeroifnull(F.sum(name).over(window)) for name in value_cols
    }
    if len(sort_cols) > 1:
        totals = df.groupBy(*partition_cols).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )
        offsets = add_prefix_sums(totals, by, sort_cols[:-1], value_cols).drop(
            *value_cols
        )
        df = df.join(offsets, partition_cols, "left")
        prefix_sums = {
            name: local_sum + F.col(name) for name, local_sum in prefix_sums.items()
        }
    return df.withColumns(prefix_sums)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)

"""Distributed running totals that avoid moving the whole table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from doclabel.llm.staging import scratch_tables, get_shuffle_partitions, stored


def add_running_totals(
    df: DataFrame, order_cols: Sequence[str], size_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rows_before`` and ``size_before``: the count and ``size_col`` sum of preceding rows.

    Both reset for each ``by`` group. Rows are range-partitioned, summed within each partition, and
    offset by the totals of the preceding partitions. A large group or a run of tied rows can span
    many partitions. Only the totals are broadcast, at most one row per partition.
    """
    n_partitions = get_shuffle_partitions(df)
    with scratch_tables(df.sparkSession, "unsorted") as materialise:
        # Materialise the input so that sampling the range bounds does not recompute it.
        partitioned = (
            materialise(df.withColumn("_origin", F.spark_partition_id()))
            .repartitionByRange(n_partitions, *by, *order_cols, "_origin")
            .withColumn("_range", F.spark_partition_id())
            .repartitionById(n_partitions, "_range")
        )
        window = _preceding_rows_window(["_range", *by], order_cols)
        local_totals = partitioned.drop("_origin").withColumns(
            {
                "rows_before": F.count("*").over(window),
                "size_before": F.zeroifnull(F.sum(size_col).over(window)),
            }
        )
        local_totals = stored(local_totals, "running-totals")

    join_key = F.struct("_range", *by).alias("_place")
    window = _preceding_rows_window(by, ["_range"])
    partition_offsets = (
        local_totals.groupBy("_range", *by)
        .agg(F.count("*").alias("rows"), F.sum(size_col).alias("size"))
        .select(
            join_key,
            F.sum("rows").over(window).alias("_rows"),
            F.sum("size").over(window).alias("_size"),
        )
        .filter(F.col("_rows").isNotNull())
    )
    return (
        local_totals.select("*", join_key)
        .join(F.broadcast(partition_offsets), "_place", "left")
        .select(
            *df.columns,
            (F.col("rows_before") + F.zeroifnull("_rows")).alias("rows_before"),
            (F.col("size_before") + F.zeroifnull("_size")).alias("size_before"),
        )
    )


def _preceding_rows_window(
    keys: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

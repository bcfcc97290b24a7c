"""Tests that skew-handling operators match the equivalent plain window or join."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from doclabel.operators import joins, ordering, run_logs
from doclabel.plans import monitoring_sql
from doclabel.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows, rows_of


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3000 rows with tied and null values, a third of them under hot key 0."""
    return spark.range(-1500, 1500).select(
        "id",
        F.when(F.col("id") % 3 == 0, 0)
        .otherwise(F.pmod(F.hash("id"), F.lit(200)))
        .alias("key"),
        F.nullif(F.pmod(F.xxhash64("id"), F.lit(500)), F.lit(7)).alias("value"),
    )


def largest_partition_fraction(df) -> float:
    sizes = [n for _, n in rows_of(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("block_size", [None, 1, 16, 10_000])
def test_add_lag_columns_matches_single_window(skewed, block_size):
    window = Window.partitionBy("key").orderBy("id")
    expected = skewed.select(
        "id",
        F.lag("value").over(window),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    actual = ordering.add_lag_columns(
        skewed, ["key"], "id", ["value"], "value", block_size
    )
    assert_same_rows(actual.select("id", "previous.value", "best_before"), expected)


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_number_rows_matches_single_window(skewed, depth):
    value = F.coalesce("value", F.lit(-1))
    levels = [F.floor(value / 100), F.floor(value / 10), value, F.struct(value, "id")][
        -depth:
    ]
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    assert_same_rows(
        ordering.number_rows(skewed, ["key"], levels), skewed.select("*", row_number)
    )


@pytest.mark.parametrize("large_experiment", [0, 100])
def test_leaderboard_matches_sql_when_experiments_are_split_into_blocks(
    spark, odd_dir, large_experiment
):
    leaderboard_df = run_logs.build_run_leaderboard(
        read_table(spark, odd_dir, "run_log"), large_experiment
    )
    assert_matches_sql(leaderboard_df, odd_dir, monitoring_sql.RUN_LEADERBOARD)


def test_hot_key_condition_selects_hot_keys_or_falls_back_to_all_rows(skewed):
    assert_same_rows(
        skewed.filter(ordering.build_hot_key_condition(skewed, "key", 500)),
        skewed.filter("key = 0"),
    )
    assert skewed.filter(
        ordering.build_hot_key_condition(skewed, "key", 3000)
    ).isEmpty()
    assert (
        skewed.filter(
            ordering.build_hot_key_condition(skewed.filter("id > 0"), "id", 0)
        ).count()
        == 3000
    )


def test_first_n_by_key_returns_all_rows_when_fewer_than_n(spark):
    assert_same_rows(
        ordering.first_n_by_key(spark.range(9, 6, -1), 5, "id"),
        [(1, 7), (2, 8), (3, 9)],
    )


@pytest.mark.parametrize("max_broadcast_rows", [10, 1000])
def test_lookup_matches_left_join_above_and_below_broadcast_threshold(
    spark, skewed, max_broadcast_rows
):
    lookup_df = spark.range(150).select(
        F.col("id").cast("int").alias("key"), F.hex("id").alias("name")
    )
    actual = joins.lookup(skewed, lookup_df, ["key"], ["id"], max_broadcast_rows)
    assert_same_rows(actual, skewed.join(lookup_df, "key", "left"))


@pytest.mark.usefixtures("no_broadcasts")
def test_salting_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(200).select(
        F.col("id").cast("int").alias("key"), F.hex("id").alias("name")
    )
    assert largest_partition_fraction(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        largest_partition_fraction(
            joins.salted_lookup(skewed, lookup_df, ["key"], ["id"])
        )
        < 1 / 6
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_blocks_spread_hot_key_across_partitions(skewed):
    assert (
        largest_partition_fraction(
            ordering.add_lag_columns(skewed, ["key"], "id", ["id"], "id", 16)
        )
        < 1 / 6
    )

"""Tests for train/test splits, class weights, label indexing and related audits."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from doclabel import Corpus
from doclabel.execution import create_local_dataframe
from doclabel.operators import audit, labels, splits
from doclabel.plans import splits as split_jobs
from doclabel.sources.outputs import Outputs
from tests.support import assert_same_rows, compute_split_bucket, rows_of

CORPUS = Corpus("id", "kind", ("text",))


def is_plausible_split_size(n_train: int, n: int, fraction: float = 0.85) -> bool:
    return (
        abs(n_train - fraction * n) <= 4 * math.sqrt(fraction * (1 - fraction) * n) + 1
    )


def test_keyed_split_assigns_expected_buckets(spark):
    assert rows_of(splits.keyed_split(spark.range(5), "id").orderBy("id")) == [
        (0, 8935, "test"),
        (1, 7868, "train"),
        (2, 4695, "train"),
        (3, 3326, "train"),
        (4, 6447, "train"),
    ]


def test_string_keys_are_hashed_verbatim_and_null_keys_get_no_split(spark):
    keys_df = create_local_dataframe(
        spark, [("Écho",), (" écho",), (None,)], "key string"
    )
    result_df = splits.keyed_split(keys_df, "key").select("lot", F.isnull("split"))
    assert rows_of(result_df) == [
        (compute_split_bucket("Écho"), False),
        (compute_split_bucket(" écho"), False),
        (None, True),
    ]


def test_folds_and_validation_split_are_derived_from_bucket(spark):
    buckets_df = spark.range(10_000).select(F.col("id").alias("lot"))
    rows = rows_of(
        buckets_df.select("lot", splits.fold_index(5), splits.is_tuning_train())
    )
    assert all(
        (fold, is_tuning_train) == (bucket // 2000, bucket < 6800)
        for bucket, fold, is_tuning_train in rows
    )


@pytest.mark.parametrize(
    "split",
    [
        lambda df: splits.keyed_split(df, "id"),
        lambda df: splits.random_split(df, id_col="id"),
    ],
    ids=["keyed", "random"],
)
def test_split_assignment_is_stable_after_repartitioning_and_adding_rows(spark, split):
    actual_df = split(spark.range(3000).repartition(7)).filter("id < 2000")
    assert_same_rows(actual_df, split(spark.range(2000, numPartitions=1)))


@pytest.mark.parametrize("id_col", [None, "id"])
def test_random_split_respects_ratio_and_seed(spark, id_col):
    def collect_splits(seed):
        return rows_of(
            splits.random_split(spark.range(20_000), 70, seed, id_col).orderBy("id")
        )

    assert collect_splits(1) == collect_splits(1) != collect_splits(2)
    assert is_plausible_split_size(
        sum(split == "train" for _, split in collect_splits(1)), 20_000, 0.7
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_random_split_job_keeps_all_articles_and_is_label_independent(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    rows = split_jobs.random_split(spark, folder).collect()
    expected_ids_df = split_jobs.keyed_split(spark, folder).select("article_id")
    assert_same_rows([(row.article_id,) for row in rows], expected_ids_df)
    train_counts = Counter(row.leaning for row in rows if row.split == "train")
    for leaning, n in Counter(row.leaning for row in rows).items():
        assert is_plausible_split_size(train_counts[leaning], n)


def test_class_weights_sum_to_same_total_per_class(spark):
    label_values = ["a"] * 20 + ["b"] * 7 + ["c"] * 2 + ["d"]
    train_df = create_local_dataframe(
        spark, list(enumerate(label_values)), "id int, kind string"
    )
    weighted_df = labels.attach_class_weights(
        train_df, labels.class_weights(train_df, "kind"), CORPUS
    )
    assert_same_rows(
        weighted_df.groupBy("kind").sum("class_weight"),
        [(label, 7.5) for label in "abcd"],
    )


def test_label_index_breaks_ties_by_name_and_reports_unindexed_labels(spark):
    rows = [("b", True), ("b", True), ("c", True), ("a", True), (None, True)] + [
        ("z", False)
    ] * 3
    df = create_local_dataframe(spark, rows, "kind string, trains boolean")
    label_index_df = labels.label_order(df, "kind", F.col("trains"))
    indices = dict(rows_of(label_index_df.select("class_name", "index")))
    assert indices == {"b": 0.0, "a": 1.0, "c": 2.0, "z": None, None: None}
    assert rows_of(labels.unindexed_counts(label_index_df)) == [(1, 3)]


def test_indexing_job_reports_null_and_unseen_labels(spark, odd_dir, tmp_path):
    indexed_df = split_jobs.index_labels(spark, odd_dir, tmp_path)
    unindexed_counts = Outputs(spark, tmp_path).read("unindexed_labels").first()
    assert unindexed_counts.n_unseen == indexed_df.filter("label IS NULL").count() > 0
    assert (
        unindexed_counts.n_null
        == split_jobs.keyed_split(spark, odd_dir).count() - indexed_df.count()
        > 0
    )


def test_shape_label_ranking_and_unordered_preview(spark):
    df = create_local_dataframe(
        spark, list(enumerate(["b", None, "c", "a", "c"])), "id int, kind string"
    )
    assert rows_of(audit.dataset_shape(df)) == [(5, 2)]
    ranked_df = audit.rank_labels(audit.label_counts(df, "kind"), "kind")
    assert_same_rows(ranked_df, [(1, "c", 2), (2, "a", 1), (3, "b", 1), (4, None, 1)])
    assert audit.preview_text(df, 3, ["kind"]).count() == 3

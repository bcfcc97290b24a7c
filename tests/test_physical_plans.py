"""Physical plan tests for costs that results don't reveal: scans, shuffles and recomputation."""

import re

import pytest

from doclabel.execution import default_setting
from doclabel.news import ARTICLES, VERSION_ORDER
from doclabel.operators.joins import broadcast_if_small
from doclabel.operators.revisions import get_latest_versions, upsert_revisions
from doclabel.plans import (
    audit,
    evaluation,
    experiments,
    features,
    inputs,
    monitoring,
    production,
    splits,
    training,
)
from doclabel.sources.tables import read_table
from doclabel.streaming.upserts import UpsertTable
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def as_if_large(spark, no_broadcasts):
    """Simulate large tables: disable auto-broadcast and split scans into many partitions."""
    with default_setting(spark, "spark.sql.files.maxPartitionBytes", 2000):
        yield


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        audit.combine_text,
        splits.keyed_split,
        splits.random_split,
        splits.attach_class_weights,
        splits.index_labels,
        features.hashed_tf,
        features.tfidf_features,
        training.predict_naive_bayes,
        evaluation.decode_labels,
    ],
)
def test_row_wise_jobs_scan_once_without_shuffles_or_python_udfs(
    spark, data_dir, plan_of, job
):
    plan = plan_of(job(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert not re.search(r"\bExchange|Python|InArrow", plan)


@pytest.mark.parametrize(
    "job",
    [
        features.hashed_tf,
        features.fit_idf,
        features.hash_collisions,
        features.approx_vocabulary_size,
        production.naive_bayes_error_report,
        experiments.sweep_split_ratios,
        experiments.feature_width_sweep,
        experiments.forward_in_time_evaluation,
    ],
)
def test_text_is_lowercased_tokenized_and_filtered_once(spark, data_dir, plan_of, job):
    plan = plan_of(job(spark, data_dir))
    assert plan.count("lower(") == plan.count("split(") == plan.count(" INSET ") == 1


@pytest.mark.parametrize(
    "job",
    [features.hash_collisions, training.top_terms_per_class, training.explain_mistakes],
)
def test_term_hashing_udf_appears_once_in_plan(spark, data_dir, plan_of, job):
    assert plan_of(job(spark, data_dir), "formatted").count("UDF(array(") == 1


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (audit.null_counts, [{"leaning", "clean_title", "clean_content"}]),
        (audit.source_label_purity, [{"source", "leaning"}]),
        (features.hashed_tf, [{"article_id", "clean_title", "clean_content"}]),
        (evaluation.classification_metrics, [{"run_id", "label", "prediction"}]),
        (
            monitoring.paired_run_comparison,
            [{"run_id", "article_id", "label", "prediction"}],
        ),
        (
            evaluation.errors_by_category,
            [
                {"run_id", "article_id", "leaning", "label", "prediction"},
                {"article_id", "category"},
            ],
        ),
    ],
)
def test_each_table_is_scanned_once_with_column_pruning(
    spark, data_dir, plan_of, job, columns
):
    schemas = re.findall(
        r"ReadSchema: (.*)", plan_of(job(spark, data_dir), "formatted")
    )
    assert [set(re.findall(r"(\w+):", schema)) for schema in schemas] == columns


@pytest.mark.parametrize(
    "job",
    [
        evaluation.confident_mistakes,
        monitoring.run_log_checks,
        training.top_terms_per_class,
    ],
)
def test_top_k_applies_partial_limit_before_shuffle(spark, data_dir, plan_of, job):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(job(spark, data_dir)))


def test_leaderboard_ranks_typical_experiments_with_one_shuffle(
    spark, data_dir, plan_of
):
    assert plan_of(monitoring.run_leaderboard(spark, data_dir)).count("Exchange") == 1


def test_small_feed_upsert_uses_broadcast_anti_join(spark, data_dir, plan_of):
    feed_df = read_table(spark, data_dir, "article_feed")
    revisions_df = get_latest_versions(feed_df, ["article_id"], VERSION_ORDER)
    plan = plan_of(
        upsert_revisions(inputs.read_articles(spark, data_dir), revisions_df, ARTICLES)
    )
    assert re.search(r"BroadcastHashJoin .* LeftAnti", plan)


@pytest.mark.parametrize(("max_keys", "is_broadcast"), [(10, True), (9, False)])
def test_join_keys_are_broadcast_only_within_threshold(
    spark, plan_of, max_keys, is_broadcast
):
    joined_df = spark.range(99).join(
        broadcast_if_small(spark.range(10), max_keys), "id", "left_anti"
    )
    assert ("Broadcast" in plan_of(joined_df)) == is_broadcast
    assert joined_df.count() == 89


def test_article_texts_are_filtered_and_truncated_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(evaluation.misclassified_rows(spark, data_dir))
    plan_above_scan = re.split(r"FileScan parquet \[article_id#\w+,clean_title", plan)[
        0
    ]
    first_stage = plan_above_scan.rsplit("Exchange hashpartitioning", 1)[1]
    assert "BroadcastHashJoin" in first_stage
    assert "1000" in first_stage


def test_explained_rows_are_scored_once(spark, data_dir, plan_of):
    """Text is tokenized once for scoring, then again to extract terms from misclassified rows."""
    assert plan_of(training.explain_mistakes(spark, data_dir)).count("split(") == 2


def test_upsert_read_broadcasts_few_keys_and_shuffles_once_for_many(
    spark, tmp_path, plan_of
):
    table = UpsertTable(spark, tmp_path, "id", ["version"])
    for version, n_rows in enumerate([3000, 3000, 3]):
        batch_df = spark.range(n_rows, numPartitions=1)
        table.upsert(
            batch_df.selectExpr(
                "id", f"{version} AS version", "md5(string(id)) AS text"
            )
        )
    broadcast_df = table.read()
    shuffled_df = table.read(max_broadcast_keys=2)
    unchanged_plan, changed_plan = plan_of(broadcast_df).split(
        "Exchange hashpartitioning"
    )
    assert re.search(r"BroadcastHashJoin .* LeftAnti", unchanged_plan)
    assert re.search(r"BroadcastHashJoin .* LeftSemi", changed_plan)
    assert plan_of(shuffled_df).count("Exchange") == 1
    assert_same_rows(broadcast_df, shuffled_df)

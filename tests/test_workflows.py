"""Tests for logistic regression jobs: held-out performance, consistency, leakage and recovery."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from doclabel.execution import create_local_dataframe
from doclabel.models import FINAL_MODEL, Logistic, ModelRegistry, NaiveBayes, fit
from doclabel.operators.splits import is_test, is_train
from doclabel.plans import (
    deliveries,
    deliveries_sql,
    experiments,
    experiments_sql,
    inputs,
    production,
    production_sql,
    training,
)
from doclabel.plans.shared_sql import ARTICLES_CTE, FEED_CTE
from doclabel.sources.outputs import Outputs
from doclabel.sources.tables import read_table
from doclabel.workflows import model_selection
from doclabel.workflows.model_selection import Run
from doclabel.workflows.retraining import retrain
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    compute_split_bucket,
    majority_f1,
    rows_of,
    run_sql,
    weighted_f1,
)

MARGIN = 0.05
HAS_KNOWN_LABEL = "leaning IN ('center-left', 'center', 'right')"


def get_held_out_labels(input_dir: str) -> dict[int, str]:
    sql = f"WITH {ARTICLES_CTE} SELECT article_id, leaning FROM labelled WHERE split = 'test'"
    return dict(run_sql(input_dir, sql)[1])


def compute_f1(predictions_df) -> float:
    return weighted_f1(rows_of(predictions_df.select("leaning", "predicted")))


def make_split_df_from_sql(spark, input_dir: str, sql: str):
    """Return the query's ``article_id``, ``leaning`` and ``text`` with an ID-based split bucket."""
    rows = [(*row, compute_split_bucket(row[0])) for row in run_sql(input_dir, sql)[1]]
    return create_local_dataframe(
        spark, rows, "article_id bigint, leaning string, text string, lot int"
    )


def fit_on_text(input_dir: str, train_df, estimator):
    featurizer = replace(
        inputs.featurizer(train_df.sparkSession, input_dir), text_cols=("text",)
    )
    return fit(train_df, "leaning", featurizer, estimator)


@pytest.fixture(scope="module")
def good_f1(data_dir) -> float:
    """Return the F1 threshold for the sample test set: the majority baseline plus a margin."""
    return majority_f1(get_held_out_labels(data_dir).values()) + MARGIN


@pytest.mark.parametrize(
    "job", [training.train_logistic, training.train_weighted_logistic]
)
def test_logistic_models_beat_majority_baseline_on_test_set(
    spark, data_dir, good_f1, job
):
    predictions = job(spark, data_dir).collect()
    assert {row.article_id: row.leaning for row in predictions} == get_held_out_labels(
        data_dir
    )
    assert weighted_f1((row.leaning, row.predicted) for row in predictions) > good_f1
    for row in predictions:
        argmax_index = row.probability.index(max(row.probability))
        assert sum(row.probability) == pytest.approx(1.0)
        assert row.predicted == ["center-left", "center", "right"][argmax_index]


def test_logistic_and_naive_bayes_beat_majority_baseline(spark, data_dir, good_f1):
    logistic, bayes = sorted(
        experiments.compare_baseline_models(spark, data_dir).collect()
    )
    assert min(logistic.f1, bayes.f1) > good_f1


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_baselines_use_same_split_and_match_standalone_fits(spark, request, folder):
    folder = request.getfixturevalue(folder)
    logistic, bayes = sorted(
        experiments.compare_baseline_models(spark, folder).collect()
    )
    by_percent = {
        row[0]: row[1:]
        for row in run_sql(folder, experiments_sql.SWEEP_SPLIT_RATIOS)[1]
    }
    assert_same_rows([bayes], [("naive_bayes", *by_percent[85])])
    assert logistic[:3] == ("logistic", bayes.n_train, bayes.n_test)
    assert logistic.f1 == pytest.approx(
        compute_f1(training.train_logistic(spark, folder))
    )


def test_weighting_ablation_matches_standalone_fits(spark, odd_dir):
    expected = []
    standalone_jobs = {
        False: training.train_logistic,
        True: training.train_weighted_logistic,
    }
    for weighted, job in standalone_jobs.items():
        pairs = rows_of(job(spark, odd_dir).select("leaning", "predicted"))
        error_counts = Counter(
            leaning for leaning, predicted in pairs if leaning != predicted
        )
        for leaning, n in Counter(leaning for leaning, _ in pairs).items():
            expected.append(
                (weighted, leaning, n, error_counts[leaning], weighted_f1(pairs))
            )
    actual_df = experiments.weighting_ablation(spark, odd_dir)
    assert_same_rows(
        actual_df["weighted", "leaning", "test_count", "mistake_count", "f1"], expected
    )


def test_tuning_flags_and_registers_best_model(spark, data_dir, good_f1, tmp_path):
    grid = training.tune_weighted_logistic(spark, data_dir, tmp_path).collect()
    best_result = min(
        grid, key=lambda row: (-row.validation_f1, row.reg_param, row.max_iter)
    )
    assert {row[:2] for row in grid} == {
        (p, n) for p in (0.0, 0.01, 0.1) for n in (10, 20)
    }
    assert [row for row in grid if row.is_best or row.test_f1 is not None] == [
        best_result
    ]

    saved_model = ModelRegistry(spark, tmp_path / "registry").load()
    predictions_df = saved_model.predict(
        inputs.read_modelling_rows(spark, data_dir).filter(is_test())
    )
    assert best_result.test_f1 == pytest.approx(compute_f1(predictions_df))
    assert best_result.test_f1 > good_f1
    weights = Outputs(spark, tmp_path).read("class_weights").collect()
    assert sum(row.n * row.weight for row in weights) == pytest.approx(
        saved_model.n_train
    )
    assert saved_model.n_train == best_result.n_fit + best_result.n_validation


def test_held_out_rows_do_not_leak_into_tuning_or_training(spark, odd_dir, tmp_path):
    tables = odd_tables.make_edge_case_tables()
    for article in tables["articles"]:
        if compute_split_bucket(article["article_id"]) >= 8500:
            article.update(leaning="planted", clean_title="welfare border planted")
    modified_dir = odd_tables.write(tmp_path, tables)
    for job in (training.tune_weighted_logistic, training.final_model_coefficients):
        before_df, after_df = (
            job(spark, path).drop("test_f1") for path in (odd_dir, modified_dir)
        )
        assert_same_rows(before_df, after_df, tolerance=1e-8)


def test_evaluation_tables_match_predictions(spark, odd_dir, tmp_path):
    confusion_df = production.score_evaluate_explain(spark, odd_dir, tmp_path)
    model, articles_df = inputs.fit_article_model(spark, odd_dir, FINAL_MODEL)
    predictions_df = model.predict(articles_df.filter(is_test()))
    pairs = rows_of(predictions_df.select("leaning", "predicted"))
    test_counts = Counter(leaning for leaning, _ in pairs)
    assert_same_rows(
        confusion_df.select("leaning", "predicted", "n", "test_count", "f1"),
        [
            (
                leaning,
                pred,
                pairs.count((leaning, pred)),
                test_counts[leaning],
                weighted_f1(pairs),
            )
            for leaning in {*model.labels, *test_counts}
            for pred in model.labels
        ],
    )

    outputs = Outputs(spark, tmp_path)
    errors_df = outputs.read("mistakes")
    assert_same_rows(
        errors_df,
        predictions_df.filter("leaning <> predicted")[errors_df.columns],
        1e-7,
    )
    assert_same_rows(
        outputs.read("confusion_matrix"),
        confusion_df.select("leaning", "predicted", "n"),
    )
    assert_same_rows(
        outputs.read("label_order").drop("n_train"), enumerate(model.labels)
    )
    assert (
        outputs.read("error_report").agg(F.sum("mistake_count")).first()[0]
        == errors_df.count()
    )
    assert outputs.read("mistake_preview").count() == min(10, errors_df.count())


def test_end_to_end_csv_workflow_beats_majority_baseline(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.1")
    report = deliveries.classify_leaning_from_csv(spark, input_dir, tmp_path).collect()
    columns, audit = run_sql(input_dir, deliveries_sql.RECORD_AUDIT)
    n_test = {row[0]: row[columns.index("n_test")] for row in audit}
    test_counts = {row.leaning: row.test_count for row in report}
    assert test_counts == {
        leaning: n_test[leaning] for leaning in ("center-left", "center", "right")
    }
    assert report[0].f1 > majority_f1(Counter(test_counts).elements()) + MARGIN
    n_errors = sum(row.mistake_count for row in report)
    assert report[0].accuracy == pytest.approx(1 - n_errors / sum(test_counts.values()))

    outputs = Outputs(spark, tmp_path)
    assert_same_rows(outputs.read("audit"), audit)
    assert rows_of(outputs.read("shape")) == [(sum(row[1] for row in audit), 34)]
    assert outputs.read("tuning").filter("is_best").first()[:2] == report[0][5:7]
    preview_rows = outputs.read("mistake_preview").collect()
    assert len(preview_rows) == 10
    assert max(len(row.clean_content or "") for row in preview_rows) <= 1000


def test_end_to_end_csv_workflow_trains_on_exactly_the_valid_records(spark, odd_dir):
    report_df = deliveries.classify_leaning_from_csv(spark, odd_dir)
    valid_df = make_split_df_from_sql(
        spark,
        odd_dir,
        f"""
        SELECT article_id, leaning, text FROM ({deliveries_sql.PREPARED_TEXT})
        WHERE article_id IS NOT NULL AND {HAS_KNOWN_LABEL}
        """,
    )
    best_estimator = Logistic(
        *report_df.select("reg_param", "max_iter").first(), balanced=True
    )
    model = fit_on_text(odd_dir, valid_df.filter("lot < 8500"), best_estimator)
    predictions_df = model.predict(valid_df.filter("lot >= 8500"))
    expected_df = predictions_df.groupBy("leaning").agg(
        F.count("*"),
        F.expr("count_if(leaning <> predicted)"),
        F.lit(compute_f1(predictions_df)),
    )
    assert_same_rows(
        report_df.select("leaning", "test_count", "mistake_count", "f1"), expected_df
    )


def test_delivery_without_valid_records_deploys_no_model(spark, tmp_path):
    empty_data_dir = odd_tables.write(
        tmp_path / "data", dict.fromkeys(odd_tables.SCHEMAS, [])
    )
    assert deliveries.classify_leaning_from_csv(
        spark, empty_data_dir, tmp_path / "out"
    ).isEmpty()
    assert ModelRegistry(spark, tmp_path / "out" / "registry").version_in_use() is None


def test_prepared_table_contains_text_and_split_of_valid_records(
    spark, odd_dir, tmp_path
):
    deliveries.load_audit_prepare(spark, odd_dir, tmp_path)
    outputs = Outputs(spark, tmp_path)
    assert_same_rows(
        outputs.read("prepared").select(
            "article_id", "source", "leaning", "text", "split"
        ),
        [
            (*row, "train" if compute_split_bucket(row[0]) < 8500 else "test")
            for row in run_sql(odd_dir, deliveries_sql.PREPARED_TEXT)[1]
            if row[0] is not None
        ],
    )
    assert outputs.read("preview").count() == 3


def test_proposed_labels_mostly_match_source_majority_label(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.1")
    proposals = production.label_unlabelled_articles(
        spark, input_dir, tmp_path
    ).collect()
    _, source_labels = run_sql(
        input_dir,
        f"""
        WITH {ARTICLES_CTE},
        outlets AS (SELECT source, mode(leaning) AS m FROM labelled GROUP BY ALL)
        SELECT article_id, m FROM texts LEFT JOIN outlets USING (source) WHERE leaning IS NULL
        """,
    )
    source_labels = dict(source_labels)
    assert sorted(row.article_id for row in proposals) == sorted(source_labels)
    assert sum(
        row.predicted == source_labels[row.article_id] for row in proposals
    ) > 0.78 * len(source_labels)
    assert all(1 / 3 <= row.confidence <= 1 for row in proposals)
    assert_same_rows(Outputs(spark, tmp_path).read("proposed_labels"), proposals)


def test_proposed_labels_use_all_labelled_rows_and_only_text_features(spark, odd_dir):
    sql = f"WITH {ARTICLES_CTE} SELECT article_id, leaning, text FROM texts"
    articles_df = make_split_df_from_sql(spark, odd_dir, sql)
    expected_df = fit_on_text(odd_dir, articles_df, FINAL_MODEL).predict(
        articles_df.filter("leaning IS NULL")
    )
    actual_df = production.label_unlabelled_articles(spark, odd_dir).drop("source")
    assert_same_rows(actual_df, expected_df.select(actual_df.columns), tolerance=1e-7)


def test_saved_model_scores_each_delivery_once_without_refitting(
    spark, tmp_path, monkeypatch
):
    tables = odd_tables.make_edge_case_tables()
    full_dir = odd_tables.write(tmp_path / "whole", tables)
    partial_dir = odd_tables.write(
        tmp_path / "start", tables | {"article_feed": tables["article_feed"][:99]}
    )
    model, _ = inputs.fit_article_model(spark, full_dir, FINAL_MODEL)
    ids_with_text = run_sql(
        full_dir, f"WITH {FEED_CTE} SELECT delivery_id FROM deliveries WHERE text <> ''"
    )
    predictions_df = model.predict(
        read_table(spark, full_dir, "article_feed").distinct()
    )
    expected = rows_of(
        predictions_df.select("delivery_id", "article_id", "predicted", "confidence")
    )
    expected = [row for row in expected if row[:1] in ids_with_text[1]]

    assert (
        production.score_feed_with_saved_model(
            spark, partial_dir, tmp_path / "out"
        ).count()
        < 99
    )
    monkeypatch.delattr(Logistic, "fit")
    for _ in range(2):
        scores_df = production.score_feed_with_saved_model(
            spark, full_dir, tmp_path / "out"
        )
        assert_same_rows(scores_df, expected, tolerance=1e-7)


def test_feed_merge_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        merged_df = production.merge_feed_into_articles(spark, odd_dir, tmp_path)
        assert_matches_sql(merged_df, odd_dir, production_sql.MERGE_FEED_INTO_ARTICLES)
    assert len(list(tmp_path.rglob("_COMMITTED"))) == 2


def test_feed_predictions_beat_majority_baseline(spark, data_dir):
    scores_df = production.score_feed_with_saved_model(spark, data_dir)
    labels_df = read_table(spark, data_dir, "article_feed").filter(HAS_KNOWN_LABEL)
    joined_df = scores_df.join(
        labels_df.select("delivery_id", "leaning").distinct(), "delivery_id"
    )
    assert (
        compute_f1(joined_df)
        > majority_f1(row.leaning for row in joined_df.collect()) + MARGIN
    )


def test_retraining_includes_new_articles_and_deploys_selected_model(
    spark, data_root, tmp_path
):
    input_dir = str(data_root / "sf0.1")
    current, candidate = production.retrain_and_promote(
        spark, input_dir, tmp_path
    ).collect()
    _, new_rows = run_sql(
        input_dir,
        f"""
        WITH {FEED_CTE}
        SELECT article_id, leaning FROM latest ANTI JOIN articles USING (article_id)
        WHERE text <> '' AND {HAS_KNOWN_LABEL}
        """,
    )
    test_labels = [
        leaning
        for article_id, leaning in new_rows
        if compute_split_bucket(article_id) >= 8500
    ]
    assert current.n_test == candidate.n_test == len(test_labels)
    assert candidate.n_train - current.n_train == len(new_rows) - len(test_labels)
    assert min(current.f1, candidate.f1) > majority_f1(test_labels) + MARGIN
    assert candidate.chosen == (candidate.f1 > current.f1) != current.chosen
    deployed_model = ModelRegistry(spark, tmp_path / "registry").load()
    assert (
        deployed_model.n_train == (candidate if candidate.chosen else current).n_train
    )


def test_retraining_matches_standalone_fits_on_edge_cases(spark, odd_dir):
    existing_df, new_df = (
        make_split_df_from_sql(
            spark,
            odd_dir,
            f"""
            WITH {ARTICLES_CTE}, {FEED_CTE}
            SELECT article_id, leaning, text FROM {source} WHERE text <> '' AND {HAS_KNOWN_LABEL}
            """,
        )
        for source in ("texts", "latest ANTI JOIN articles USING (article_id)")
    )
    test_df = new_df.filter("lot >= 8500")
    expected = []
    for name, df in {
        "current": existing_df,
        "candidate": existing_df.union(new_df),
    }.items():
        model = fit_on_text(odd_dir, df.filter("lot < 8500"), FINAL_MODEL)
        expected.append(
            (name, model.n_train, test_df.count(), compute_f1(model.predict(test_df)))
        )
    report_df = production.retrain_and_promote(spark, odd_dir)
    assert_same_rows(report_df.select("model", "n_train", "n_test", "f1"), expected)


def test_deployed_model_is_unchanged_after_failure_or_tie(
    spark, odd_dir, tmp_path, monkeypatch
):
    articles_df = inputs.read_modelling_rows(spark, odd_dir)
    featurizer = inputs.featurizer(spark, odd_dir)
    registry = ModelRegistry(spark, tmp_path)
    existing_df = articles_df.filter("leaning = 'right'")
    new_df = articles_df.filter("leaning <> 'right'")
    small_featurizer = replace(featurizer, num_features=64)
    initial_version = registry.deploy(
        fit(existing_df.filter(is_train()), "leaning", small_featurizer, NaiveBayes()),
        "old",
    )

    def retrain_and_select() -> str:
        report_df = retrain(
            registry, existing_df, new_df, "leaning", featurizer, NaiveBayes()
        )
        return report_df.filter("chosen").first().model

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(ModelRegistry, "promote")
        retrain_and_select()
    assert registry.version_in_use() == initial_version
    assert retrain_and_select() == "candidate"
    promoted_version = registry.version_in_use()
    assert retrain_and_select() == "current"
    assert registry.version_in_use() == promoted_version != initial_version


def test_replay_ranks_nine_models_that_beat_majority_baseline(spark, data_dir):
    log_df = experiments.replay_development_runs(spark, data_dir)
    bayes_df = log_df.filter("model = 'naive_bayes'").drop("run", "model", "place")
    assert_matches_sql(bayes_df, data_dir, experiments_sql.SWEEP_SPLIT_RATIOS)
    ranked = sorted(log_df.collect(), key=lambda row: (-row.f1, row.run, row.model))
    assert [row.place for row in ranked] == list(range(1, 10))
    logistic_splits = {
        row.run: row.train_percent for row in ranked if row.model == "logistic"
    }
    assert logistic_splits == {1: 80, 2: 85, 3: 90, 4: 85, 5: 90, 6: 85}
    labels = run_sql(
        data_dir, f"WITH {ARTICLES_CTE} SELECT article_id, leaning FROM labelled"
    )[1]
    for row in ranked:
        test_labels = [
            leaning
            for article_id, leaning in labels
            if compute_split_bucket(article_id) >= 100 * row.train_percent
        ]
        assert row.f1 > majority_f1(test_labels) + MARGIN


def test_replayed_logistic_runs_match_standalone_jobs_on_edge_cases(spark, odd_dir):
    log_df = experiments.replay_development_runs(spark, odd_dir)
    assert_same_rows(
        log_df.filter("model = 'logistic' AND train_percent = 85").select("run", "f1"),
        [
            (2, compute_f1(training.train_logistic(spark, odd_dir))),
            (4, compute_f1(training.train_weighted_logistic(spark, odd_dir))),
            (
                6,
                training.tune_weighted_logistic(spark, odd_dir)
                .filter("is_best")
                .first()
                .test_f1,
            ),
        ],
    )


def test_replay_resumes_after_failure_and_skips_completed_runs(
    spark, odd_dir, tmp_path, monkeypatch
):
    runs = [Run(1, 80, [NaiveBayes()]), Run(2, 85, [Logistic(max_iter=2)])]
    articles_df = inputs.read_modelling_rows(spark, odd_dir)
    featurizer = inputs.featurizer(spark, odd_dir)
    log_path = str(tmp_path / "log")

    def replay():
        return model_selection.replay_runs(
            articles_df, "leaning", featurizer, log_path, runs
        )

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Logistic, "fit")
        replay()
    assert rows_of(model_selection.read_log(spark, log_path).select("run")) == [(1,)]
    monkeypatch.delattr(NaiveBayes, "fit")
    for _ in range(2):
        assert_same_rows(replay().select("run", "model"), [run.key for run in runs])

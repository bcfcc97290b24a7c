"""Tests that every deterministic job matches its independent DuckDB reference query."""

import itertools
from concurrent.futures import ThreadPoolExecutor

import pytest

from doclabel.plans import (
    audit,
    audit_sql,
    deliveries,
    deliveries_sql,
    evaluation,
    evaluation_sql,
    experiments,
    experiments_sql,
    features,
    features_sql,
    monitoring,
    monitoring_sql,
    production,
    production_sql,
    splits,
    splits_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests import odd_tables
from tests.support import assert_same_rows, compute_split_bucket, rows_of, run_sql

REFERENCE_SQL = {
    deliveries.read_multiline_csv: deliveries_sql.TYPED_RECORDS,
    deliveries.infer_csv_schema: deliveries_sql.COLUMN_TYPES,
    deliveries.load_audit_prepare: deliveries_sql.RECORD_AUDIT,
    deliveries.ingest_csv_validated: deliveries_sql.VERDICTS_BY_FILE,
    deliveries.stream_csv_ingest: deliveries_sql.PREPARED_TEXT,
    audit.preview_text: audit_sql.PREVIEW_TEXT,
    audit.null_counts: audit_sql.NULL_COUNTS,
    audit.blank_rows: audit_sql.BLANK_ROWS,
    audit.combine_text: audit_sql.COMBINE_TEXT,
    audit.class_distribution: audit_sql.CLASS_DISTRIBUTION,
    audit.source_label_purity: audit_sql.SOURCE_LABEL_PURITY,
    splits.keyed_split: splits_sql.KEYED_SPLIT,
    splits.split_class_shares: splits_sql.SPLIT_CLASS_SHARES,
    splits.class_weights: splits_sql.CLASS_WEIGHTS,
    splits.attach_class_weights: splits_sql.ATTACH_CLASS_WEIGHTS,
    splits.index_labels: splits_sql.INDEX_LABELS,
    features.tokenize: features_sql.TOKENIZE,
    features.remove_stop_words: features_sql.REMOVE_STOP_WORDS,
    features.hashed_tf: features_sql.HASHED_TF,
    features.fit_idf: features_sql.FIT_IDF,
    features.tfidf_features: features_sql.TFIDF_FEATURES,
    features.hash_collisions: features_sql.HASH_COLLISIONS,
    features.vocabulary_drift: features_sql.VOCABULARY_DRIFT,
    training.train_naive_bayes: training_sql.TRAIN_NAIVE_BAYES,
    training.predict_naive_bayes: training_sql.PREDICT_NAIVE_BAYES,
    training.tune_naive_bayes: training_sql.TUNE_NAIVE_BAYES,
    training.top_terms_per_class: training_sql.TOP_TERMS_PER_CLASS,
    training.explain_mistakes: training_sql.EXPLAIN_MISTAKES,
    production.naive_bayes_error_report: production_sql.NAIVE_BAYES_ERROR_REPORT,
    production.documents_error_report: production_sql.DOCUMENTS_ERROR_REPORT,
    production.merge_feed_into_articles: production_sql.MERGE_FEED_INTO_ARTICLES,
    experiments.sweep_split_ratios: experiments_sql.SWEEP_SPLIT_RATIOS,
    experiments.learning_curve: experiments_sql.LEARNING_CURVE,
    experiments.cross_validate: experiments_sql.CROSS_VALIDATE,
    experiments.feature_width_sweep: experiments_sql.FEATURE_WIDTH_SWEEP,
    experiments.title_ablation: experiments_sql.TITLE_ABLATION,
    experiments.stop_word_ablation: experiments_sql.STOP_WORD_ABLATION,
    experiments.unseen_source_evaluation: experiments_sql.UNSEEN_SOURCE_EVALUATION,
    experiments.forward_in_time_evaluation: experiments_sql.FORWARD_IN_TIME_EVALUATION,
    evaluation.confusion_counts: evaluation_sql.CONFUSION_COUNTS,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.per_class_metrics: evaluation_sql.PER_CLASS_METRICS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.decode_labels: evaluation_sql.DECODE_LABELS,
    evaluation.misclassified_rows: evaluation_sql.MISCLASSIFIED_ROWS,
    evaluation.confident_mistakes: evaluation_sql.CONFIDENT_MISTAKES,
    evaluation.unanimous_mistakes: evaluation_sql.UNANIMOUS_MISTAKES,
    evaluation.mistake_share: evaluation_sql.MISTAKE_SHARE,
    evaluation.error_vs_support: evaluation_sql.ERROR_VS_SUPPORT,
    evaluation.flag_weak_classes: evaluation_sql.FLAG_WEAK_CLASSES,
    evaluation.errors_by_source: evaluation_sql.ERRORS_BY_SOURCE,
    evaluation.errors_by_category: evaluation_sql.ERRORS_BY_CATEGORY,
    monitoring.confidence_calibration: monitoring_sql.CONFIDENCE_CALIBRATION,
    monitoring.confidence_thresholds: monitoring_sql.CONFIDENCE_THRESHOLDS,
    monitoring.class_ranking_quality: monitoring_sql.CLASS_RANKING_QUALITY,
    monitoring.paired_run_comparison: monitoring_sql.PAIRED_RUN_COMPARISON,
    monitoring.source_leaning_profile: monitoring_sql.SOURCE_LEANING_PROFILE,
    monitoring.prediction_drift: monitoring_sql.PREDICTION_DRIFT,
    monitoring.run_leaderboard: monitoring_sql.RUN_LEADERBOARD,
    monitoring.run_log_checks: monitoring_sql.RUN_LOG_CHECKS,
    streams.stream_score_feed: streams_sql.FEED_SCORES,
    streams.stream_feed_audit: streams_sql.FEED_AUDIT,
    streams.stream_latest_versions: streams_sql.LATEST_VERSIONS,
    streams.stream_idf_refresh: streams_sql.FEED_IDF,
    streams.stream_model_updates: streams_sql.CURRENT_MODEL,
    streams.stream_running_metrics: streams_sql.MONTHLY_METRICS,
    streams.stream_prediction_drift: monitoring_sql.PREDICTION_DRIFT,
}

MODEL_JOBS = [
    splits.index_labels,
    features.tfidf_features,
    training.train_naive_bayes,
    training.predict_naive_bayes,
    training.tune_naive_bayes,
    training.top_terms_per_class,
    training.explain_mistakes,
    production.naive_bayes_error_report,
    experiments.sweep_split_ratios,
]

DEGENERATE_CORPORA = {
    "one class": lambda row: row["leaning"] == "right",
    "no training rows": lambda row: compute_split_bucket(row["article_id"]) >= 8500,
    "no test rows": lambda row: compute_split_bucket(row["article_id"]) < 6800,
}

CASES = [
    *itertools.product(["sample", "awkward", "empty"], REFERENCE_SQL),
    *itertools.product(DEGENERATE_CORPORA, MODEL_JOBS),
]


@pytest.fixture(scope="module")
def folders(data_dir, odd_dir, tmp_path_factory) -> dict[str, str]:
    tables = odd_tables.make_edge_case_tables()
    variants = {
        name: tables | {"articles": list(filter(predicate, tables["articles"]))}
        for name, predicate in DEGENERATE_CORPORA.items()
    }
    variants["empty"] = dict.fromkeys(tables, [])
    variant_dirs = {
        name: odd_tables.write(tmp_path_factory.mktemp("tables"), variant)
        for name, variant in variants.items()
    }
    return {"sample": data_dir, "awkward": odd_dir, **variant_dirs}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a (columns, rows) future per selected case. Small jobs mostly wait, so run in parallel."""

    def run_job(tables, job):
        result_df = job(spark, folders[tables])
        return result_df.columns, rows_of(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["job"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "job"), CASES)
def test_job_matches_reference_sql(results, folders, tables, job):
    columns, rows = results[tables, job].result()
    expected_columns, expected_rows = run_sql(folders[tables], REFERENCE_SQL[job])
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)

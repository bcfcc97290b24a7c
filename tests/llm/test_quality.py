import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from doclabel.execution import create_local_dataframe
from doclabel.llm import queries
from doclabel.llm.quality import filter_quality, fit_likelihood_ratio, evaluate_quality
from doclabel.sources.tables import read_table
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    load_sample_texts,
    split_words,
)
from tests.support import assert_same_rows, rows_of


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def make_trusted_ids_df(spark, ids):
    return create_local_dataframe(spark, [(doc_id,) for doc_id in ids], "doc_id long")


def test_base_metrics_for_edge_cases_and_threshold_boundaries(spark):
    repeated_ngram = "a b c d e " * 2
    rows = make_edge_case_rows() + [
        (20, repeated_ngram + generate_text(1, 40)),
        (21, repeated_ngram + generate_text(1, 39)),
        (22, generate_text(2, 10)),
        (23, generate_text(2, 9)),
        (24, "a\n\n \na\n \na\r\n#|<>\n#|<>"),
        (25, "a a a a a"),
        (26, "a a a a a a"),
    ]
    docs = documents(spark, rows)
    model = fit_likelihood_ratio(docs, make_trusted_ids_df(spark, []))
    expected = [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows]
    assert_same_rows(
        evaluate_quality(docs, model), [(*row, not row[-1], 0.0) for row in expected]
    )

    filtered_df = filter_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [r for r in rows if not compute_expected_metrics(r[1])[-1]],
    )


def test_score_is_mean_log_ratio_of_unigrams_suffixes_and_bigrams(spark):
    docs = documents(spark, [(1, "good good good"), (2, "good spam"), (3, "spam")])
    model = fit_likelihood_ratio(
        docs, make_trusted_ids_df(spark, [1, 1, None, 99]), smoothing=0.5
    )

    def log_ratio(n_trusted: int, n_raw: int) -> float:
        return math.log((n_trusted + 0.5) / (n_raw * 8 / 15 + 0.5))

    # In this corpus, each suffix has the same count as its word.
    good = log_ratio(3, 4)
    spam = log_ratio(0, 2)
    good_good = log_ratio(2, 2)
    good_spam = log_ratio(0, 1)
    expected = [
        (1, (6 * good + 2 * good_good) / 8),
        (2, (2 * good + 2 * spam + good_spam) / 5),
        (3, spam),
    ]
    assert_same_rows(
        evaluate_quality(docs, model).select("doc_id", "score"), expected, 1e-5
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_predicts_held_out_labels_without_shuffle_or_python_udfs(
    spark, data_root, scale
):
    dataset_dir = str(data_root / scale)
    is_held_out = F.xxhash64("doc_id") % 3 == 0
    docs = queries.read_documents(spark, dataset_dir)
    model = fit_likelihood_ratio(
        docs, queries.read_trusted_ids(spark, dataset_dir).filter(~is_held_out)
    )
    labels_df = read_table(spark, dataset_dir, "labels").filter(is_held_out)
    predictions_df = evaluate_quality(docs.filter(is_held_out), model).filter(
        "not base_failed"
    )
    by_label = predictions_df.join(labels_df, "doc_id").groupBy("quality")
    pass_rates = dict(rows_of(by_label.agg(F.avg(F.col("kept").cast("int")))))
    assert pass_rates[1] >= 0.98
    assert pass_rates[0] <= 0.1
    plan = get_physical_plan(
        filter_quality(read_table(spark, dataset_dir, "documents"), model)
    )
    assert not re.search("Exchange|Python|Arrow", plan)


def test_empty_input(spark):
    docs = documents(spark, [])
    assert (
        evaluate_quality(
            docs, fit_likelihood_ratio(docs, make_trusted_ids_df(spark, [1]))
        ).collect()
        == []
    )


def test_query_matches_reference_on_sample_data(spark, data_dir):
    rows = rows_of(queries.quality_results(spark, data_dir))
    expected = [
        (doc_id, *compute_expected_metrics(text))
        for doc_id, text in load_sample_texts(data_dir).items()
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    assert not any(base_failed and is_kept for *_, base_failed, is_kept, _ in rows)

"""Tests for tokenization, feature hashing and IDF against known values and MLlib stages."""

import math
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from doclabel.execution import TooLargeError, create_local_dataframe
from doclabel.functions.text import any_blank, combined_text, has_text, truncate_text
from doclabel.operators import features
from doclabel.operators.features import Featurizer
from doclabel.operators.prepare import combine_text
from doclabel.plans import features as feature_jobs
from doclabel.plans import inputs
from doclabel.plans.shared_sql import ARTICLES_CTE, terms_cte
from tests.support import assert_same_rows, rows_of, run_sql

FEATURIZER = Featurizer(("text",), ("the",))


def texts(spark, *values):
    return create_local_dataframe(spark, [(value,) for value in values], "text string")


@pytest.mark.parametrize(
    ("title", "body", "text", "blank"),
    [
        ("Tax", " Vote ", "tax  vote", False),
        (None, "É", "é", False),
        (None, None, "", False),
        (None, "  ", "", True),
        ("", "x", "x", True),
        ("\n", None, "\n", False),
        ("\xa0", "\t", "\xa0 \t", False),
    ],
)
def test_blank_means_empty_or_spaces_but_not_null(spark, title, body, text, blank):
    df = create_local_dataframe(spark, [(title, body)], "title string, body string")
    actual = df.select(
        *(func(df.columns) for func in (combined_text, has_text, any_blank))
    )
    assert rows_of(actual) == [(text, text != "", blank)]


def test_truncate_text_collapses_newlines_then_counts_characters(spark):
    truncated_df = texts(spark, "a\r\n\n🙂\tbc", None).select(truncate_text("text", 4))
    assert rows_of(truncated_df) == [("a 🙂\t",), (None,)]


@pytest.mark.parametrize(
    ("text", "tokens", "kept"),
    [
        ("The  Cat, the.", ["the", "", "cat,", "the."], ["", "cat,", "the."]),
        ("\nx y\n\n", ["", "x", "y"], ["", "x", "y"]),
        ("x\r\ny\x0bx", ["x", "", "y", "x"], ["x", "", "y", "x"]),
        ("x\xa0y", ["x\xa0y"], ["x\xa0y"]),
        ("x  the", ["x", "", "the"], ["x", ""]),
        ("\n", [], []),
        (None, [], []),
    ],
)
def test_tokenize_and_remove_stop_words(spark, text, tokens, kept):
    tokens_df = features.tokenize(combine_text(texts(spark, text), ["text"]))
    assert rows_of(features.remove_stop_words(tokens_df, ["the"]).drop("text")) == [
        (tokens, kept)
    ]


def test_stop_words_support_special_characters(spark):
    # Synthetic stop words that would break out of an improperly escaped SQL string literal.
    stop_words = ["it's", "\\", "${env:path}", "');--", "é🙂", ""]
    tokens_df = features.tokenize(texts(spark, " ".join([*stop_words, "its"])))
    assert features.remove_stop_words(tokens_df, stop_words).first().filtered_words == [
        "its"
    ]


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(" \t\n\x0b\f\r\xa0\x1c\x85aAiİΣé.🙂", max_size=12),
        min_size=40,
        max_size=40,
    )
)
def test_tf_vectors_match_mllib(spark, values):
    df = texts(spark, *values).filter(has_text(["text"]))
    hashed_df = features.hashed_tf(
        df, [Featurizer(("text",), features.english_stop_words())]
    )
    mllib_df = hashed_df.withColumn("clean", combined_text(["text"]))
    for stage in (
        Tokenizer(inputCol="clean", outputCol="split"),
        StopWordsRemover(inputCol="split", outputCol="kept"),
        HashingTF(
            inputCol="kept", outputCol="expected", numFeatures=features.NUM_FEATURES
        ),
    ):
        mllib_df = stage.transform(mllib_df)
    assert all(row.tf == row.expected for row in mllib_df.collect())


def test_terms_hash_to_known_buckets(spark):
    buckets = {
        "": 13372,
        "a": 6467,
        "tax": 16587,
        "vote": 9214,
        "election": 132,
        "été": 3461,
    }
    terms_df = create_local_dataframe(
        spark, [(term,) for term in buckets], "term string"
    )
    assert dict(rows_of(features.with_bucket(terms_df, 20_000))) == buckets


def test_hash_collisions_sum_term_counts(spark):
    hashed_df = features.hashed_tf(
        texts(spark, "a b the b"), [replace(FEATURIZER, num_features=1)]
    )
    assert rows_of(features.explode_vector(hashed_df, "tf", [])) == [(0, 3.0)]


def test_hashed_tf_rejects_duplicate_output_columns(spark):
    with pytest.raises(ValueError, match="output columns"):
        features.hashed_tf(
            texts(spark, "a"), [FEATURIZER, replace(FEATURIZER, num_features=7)]
        )


def test_idf_counts_documents_without_terms_and_weights_unused_buckets_highest(spark):
    idf_df = features.fit_idf(texts(spark, "tax tax vote", "tax", "the"), FEATURIZER)
    actual = {row.bucket: (row.doc_freq, row.idf) for row in idf_df.collect()}
    assert len(actual) == 20_000
    assert actual[16587] == (2, pytest.approx(math.log(4 / 3)))
    assert actual[0] == (0, pytest.approx(math.log(4)))


def test_idf_matches_mllib(spark, odd_dir):
    df = inputs.read_modelling_rows(spark, odd_dir)
    featurizer = inputs.featurizer(spark, odd_dir)
    mllib_model = IDF(inputCol="tf").fit(features.hashed_tf(df, [featurizer]))
    assert_same_rows(
        features.fit_idf(df, featurizer).select("bucket", "doc_freq", "idf"),
        zip(range(20_000), mllib_model.docFreq, mllib_model.idf.toArray().tolist()),
    )


def test_collect_stop_words_rejects_oversized_table(spark):
    stop_words_df = spark.range(features.MAX_STOP_WORDS.default + 1).select(
        F.hex("id").alias("word")
    )
    with pytest.raises(TooLargeError):
        features.collect_stop_words(stop_words_df)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_approx_vocabulary_size_is_close_to_exact_count(spark, request, folder):
    folder = request.getfixturevalue(folder)
    _, exact_counts = run_sql(
        folder,
        f"""
        WITH {ARTICLES_CTE}, docs AS (SELECT article_id, text FROM texts), {terms_cte()}
        SELECT leaning, count(DISTINCT article_id), count(term), count(DISTINCT term)
        FROM texts LEFT JOIN terms USING (article_id) GROUP BY leaning
        """,
    )
    actual = {
        row[0]: row[1:]
        for row in rows_of(feature_jobs.approx_vocabulary_size(spark, folder))
    }
    assert actual == {
        leaning: (n_articles, n_tokens, pytest.approx(n_distinct, rel=0.03, abs=1))
        for leaning, n_articles, n_tokens, n_distinct in exact_counts
    }

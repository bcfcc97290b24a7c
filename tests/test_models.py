"""Tests for fitting, scoring, tuning and persistence against known values, MLlib and NumPy."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel, classification
from pyspark.ml.feature import IDF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from doclabel.execution import TooLargeError, create_local_dataframe
from doclabel.models import (
    FINAL_MODEL,
    Logistic,
    NaiveBayes,
    Selection,
    TextModel,
    fit,
    parameter_grid,
    training_set,
    tune_holdout,
)
from doclabel.models.training import build_training_sets
from doclabel.news import ARTICLES
from doclabel.operators.features import Featurizer, hashed_tf
from doclabel.operators.labels import attach_class_weights, class_weights
from doclabel.operators.splits import is_tuning_train, is_test, is_train
from doclabel.plans import features_sql, inputs, training
from tests.support import assert_same_rows, rows_of, run_sql, weighted_f1

FEATURIZER = Featurizer(("text",), ())
SCHEMA = "id int, kind string, text string"
FOUR_ROWS = [
    (1, "b", "tax tax vote"),
    (2, "b", "tax senate"),
    (3, "c", "vote policy"),
    (4, "a", "election vote"),
]


@pytest.fixture(scope="module")
def four_rows(spark):
    return create_local_dataframe(spark, FOUR_ROWS, SCHEMA)


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return inputs.read_modelling_rows(spark, odd_dir)


@pytest.fixture(scope="module")
def featurizer(spark, odd_dir):
    return inputs.featurizer(spark, odd_dir)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_mllib_pipeline(train_df, weight_source_df, featurizer, learner):
    """Fit a reference pipeline of MLlib estimators, each making its own pass over the data."""
    weighted_df = attach_class_weights(
        train_df, class_weights(weight_source_df, "leaning"), ARTICLES
    )
    options = {"weightCol": "class_weight"} if learner.balanced else {}
    if isinstance(learner, NaiveBayes):
        classifier = classification.NaiveBayes(smoothing=learner.smoothing, **options)
    else:
        options |= {"regParam": learner.reg_param, "maxIter": learner.max_iter}
        classifier = classification.LogisticRegression(**options)
    indexer = StringIndexer(
        inputCol=ARTICLES.label_col, outputCol=classifier.getLabelCol()
    )
    idf = IDF(inputCol=featurizer.output_col, outputCol=classifier.getFeaturesCol())
    return Pipeline(stages=[indexer, idf, classifier]).fit(
        hashed_tf(weighted_df, [featurizer])
    )


def test_training_set_statistics_match_known_values(four_rows):
    with training_set(four_rows, "kind", FEATURIZER) as train_set:
        assert train_set.labels == ("b", "a", "c")
        assert train_set.class_weights == pytest.approx([2 / 3, 4 / 3, 4 / 3])
        assert train_set.term_counts[:, 16587].tolist() == [3, 0, 0]
        assert train_set.idf[[16587, 9214, 132, 0]] == pytest.approx(
            [0.510826, 0.223144, 0.916291, 1.609438], abs=1e-6
        )


def test_naive_bayes_predictions_match_known_values(four_rows):
    model = fit(four_rows, "kind", FEATURIZER, NaiveBayes())
    scored_df = model.predict(four_rows.drop("kind"))
    assert_same_rows(
        scored_df.select("id", "prediction", "predicted", "probability"),
        [
            (1, 0.0, "b", [0.659606, 0.170197, 0.170197]),
            (2, 0.0, "b", [0.686286, 0.156857, 0.156857]),
            (3, 2.0, "c", [0.347625, 0.231770, 0.420605]),
            (4, 1.0, "a", [0.347625, 0.420605, 0.231770]),
        ],
        tolerance=1e-6,
    )


def test_prediction_ties_are_broken_by_label_sort_order(spark):
    train_df = create_local_dataframe(spark, [(1, "b", "x"), (2, "B", "y")], SCHEMA)
    no_tokens_df = train_df.select(F.lit("\n").alias("text"))
    scored_df = fit(train_df, "kind", FEATURIZER, NaiveBayes()).predict(no_tokens_df)
    assert set(rows_of(scored_df.select("predicted", "confidence"))) == {("B", 0.5)}


@pytest.mark.parametrize(
    "learner",
    [
        NaiveBayes(),
        NaiveBayes(0.1, balanced=True),
        Logistic(),
        Logistic(balanced=True),
        FINAL_MODEL,
    ],
    ids=repr,
)
def test_probabilities_match_mllib_pipeline(rows, featurizer, learner):
    train_df = rows.where(is_train())
    test_df = rows.where(is_test()).drop("leaning")
    mllib_model = fit_mllib_pipeline(train_df, train_df, featurizer, learner)
    actual_df = fit(train_df, "leaning", featurizer, learner).predict(test_df)
    expected_df = mllib_model.transform(hashed_tf(test_df, [featurizer]))
    assert_same_rows(
        actual_df.select("article_id", "probability"),
        expected_df.select("article_id", vector_to_array("probability")),
        tolerance=1e-6,
    )


def test_overlapping_training_sets_match_when_built_together_or_separately(
    rows, featurizer
):
    narrow_featurizer = replace(featurizer, num_features=50, output_col="narrow")
    selections = [
        Selection(featurizer, is_train()),
        Selection(featurizer, F.col("source") == "Hub"),
        Selection(narrow_featurizer, is_test()),
        Selection(narrow_featurizer, F.lit(False)),
    ]
    hashed_df = hashed_tf(rows, [featurizer, narrow_featurizer])
    for selection, actual in zip(
        selections, build_training_sets(hashed_df, "leaning", selections)
    ):
        selected_df = rows.where(selection.condition)
        with training_set(selected_df, "leaning", selection.featurizer) as expected:
            assert actual.labels == expected.labels
            assert np.array_equal(actual.term_counts, expected.term_counts)
            assert np.array_equal(actual.idf, expected.idf)


@pytest.mark.parametrize("learner", [NaiveBayes(), FINAL_MODEL], ids=repr)
@pytest.mark.parametrize(("n_rows", "verdict"), [(0, (None, None)), (2, ("b", 1.0))])
def test_fit_handles_fewer_than_two_classes(spark, tmp_path, learner, n_rows, verdict):
    train_df = create_local_dataframe(spark, FOUR_ROWS[:n_rows], SCHEMA)
    fit(train_df, "kind", FEATURIZER, learner).save(spark, tmp_path)
    scored_df = TextModel.load(spark, tmp_path).predict(
        create_local_dataframe(spark, FOUR_ROWS, SCHEMA)
    )
    assert set(rows_of(scored_df.select("predicted", "confidence"))) == {verdict}


def test_fit_handles_binary_numeric_labels(spark):
    train_df = create_local_dataframe(
        spark, [(n % 2, f"w{n % 2} x{n}") for n in range(20)], "kind int, text string"
    )
    scored_df = fit(train_df, "kind", FEATURIZER, FINAL_MODEL).predict(train_df)
    assert all(row.predicted == str(row.kind) for row in scored_df.collect())


def test_fit_rejects_model_too_large_to_broadcast(spark):
    unique_labels_df = spark.range(600).select("id", F.lit("word").alias("text"))
    with pytest.raises(TooLargeError, match="600 classes"):
        fit(unique_labels_df, "id", FEATURIZER, NaiveBayes())


@pytest.mark.parametrize("learner", [NaiveBayes(), FINAL_MODEL], ids=repr)
def test_save_load_round_trip_preserves_predictions(
    spark, rows, featurizer, tmp_path, learner
):
    model = fit(rows.where(is_train()), "leaning", featurizer, learner)
    model.save(spark, tmp_path)
    loaded = TextModel.load(spark, tmp_path)
    assert (loaded.featurizer, loaded.n_train) == (featurizer, model.n_train)
    assert_same_rows(loaded.predict(rows), model.predict(rows), tolerance=0)


@pytest.mark.parametrize("learner", [NaiveBayes(), FINAL_MODEL], ids=repr)
def test_mllib_export_round_trip_preserves_predictions(
    rows, featurizer, tmp_path, learner
):
    model = fit(rows.where(is_train()), "leaning", featurizer, learner)
    model.to_mllib().save(str(tmp_path / "stock"))
    mllib_scored_df = PipelineModel.load(str(tmp_path / "stock")).transform(rows)
    assert_same_rows(
        mllib_scored_df.select(
            "article_id", "predicted", vector_to_array("probability")
        ),
        model.predict(rows).select("article_id", "predicted", "probability"),
    )


def test_grid_search_matches_mllib_pipeline_for_each_candidate(spark, rows, featurizer):
    grid = parameter_grid(
        Logistic(max_iter=5, balanced=True), reg_param=(0.0, 0.1, 30.0)
    )
    train_df = rows.where(is_train())
    holdout_df = train_df.where(~is_tuning_train()).withColumnRenamed(
        "leaning", "truth"
    )
    validation_df = hashed_tf(holdout_df, [featurizer])
    expected = []
    for learner in grid:
        mllib_model = fit_mllib_pipeline(
            train_df.where(is_tuning_train()), train_df, featurizer, learner
        )
        class_names, scored_rows = (
            mllib_model.stages[0].labels,
            mllib_model.transform(validation_df).collect(),
        )
        expected.append(
            weighted_f1(
                (row.truth, class_names[int(row.prediction)]) for row in scored_rows
            )
        )

    with training_set(train_df, "leaning", featurizer) as train_set:
        tuning = tune_holdout(train_set, grid, is_tuning_train())
    assert tuning.scores == pytest.approx(expected)
    assert tuning.best is grid[np.argmax(expected)]
    assert (
        tuning.model.n_train == train_df.count() == tuning.n_fit + validation_df.count()
    )
    assert (
        tuning.report(spark).where("is_best").first().reg_param == tuning.best.reg_param
    )


def test_grid_search_selects_first_candidate_on_tie(spark):
    train_df = create_local_dataframe(
        spark, [(n, f"k{n % 2}", f"w{n % 2}") for n in range(20)], SCHEMA
    )
    grid = parameter_grid(NaiveBayes(), smoothing=(0.1, 0.2, 0.3))
    with training_set(train_df, "kind", FEATURIZER) as train_set:
        tuning = tune_holdout(train_set, grid, F.col("id") < 14, metric="accuracy")
    assert (tuning.scores, tuning.best_settings) == (
        [1.0, 1.0, 1.0],
        {"smoothing": 0.1},
    )


def test_exported_coefficients_reproduce_probabilities_and_explanations(spark, odd_dir):
    export_pdf = training.final_model_coefficients(spark, odd_dir).toPandas()
    coefficients = export_pdf.pivot(
        index="bucket", columns="leaning", values="coefficient"
    )
    intercepts = export_pdf.groupby("leaning")["intercept"].first()
    term_weights = coefficients.mul(export_pdf.groupby("bucket")["idf"].first(), axis=0)
    assert coefficients.shape == (20_000, 6)

    tf_by_article = {}
    for article_id, bucket, tf in run_sql(odd_dir, features_sql.HASHED_TF)[1]:
        tf_by_article.setdefault(article_id, {})[bucket] = tf
    model, split_df = inputs.fit_article_model(spark, odd_dir, FINAL_MODEL)
    expected = []
    for row in model.predict(split_df.where(is_test())).collect():
        article_tf = tf_by_article.get(row.article_id, {})
        contributions = term_weights.loc[list(article_tf)].mul(
            np.fromiter(article_tf.values(), float), axis=0
        )
        logits = (intercepts + contributions.sum())[list(model.labels)].to_numpy()
        assert softmax(logits) == pytest.approx(row.probability, abs=1e-7)
        if row.predicted != row.leaning and row.leaning in model.labels:
            top_contributions = (
                contributions[row.predicted] - contributions[row.leaning]
            ).nlargest(3)
            expected += [
                (row.article_id, rank, value)
                for rank, value in enumerate(top_contributions, 1)
            ]

    explanations_df = training.explain_final_model_mistakes(spark, odd_dir)
    assert expected
    assert_same_rows(
        explanations_df.select("article_id", "place", "push"), expected, tolerance=1e-7
    )


def test_converged_fit_matches_gradient_descent_optimum(spark, odd_dir, rows):
    articles_pdf = (
        rows.select("article_id", "leaning", "split").toPandas().set_index("article_id")
    )
    tfidf_rows = run_sql(odd_dir, features_sql.TFIDF_FEATURES)[1]
    x = np.zeros((len(articles_pdf), 20_000))
    for article_id, bucket, _, value in tfidf_rows:
        x[articles_pdf.index.get_loc(article_id), bucket] = value
    train_mask = (articles_pdf["split"] == "train").to_numpy()
    x = x[:, x[train_mask].std(axis=0) > 0]
    x = np.c_[
        np.ones(len(x)),
        (x - x[train_mask].mean(axis=0)) / x[train_mask].std(axis=0, ddof=1),
    ]
    class_names, label_indices = np.unique(
        articles_pdf["leaning"][train_mask], return_inverse=True
    )

    x_train = x[train_mask]
    y_train = np.eye(len(class_names))[label_indices]
    penalty = np.r_[0.0, np.full(x.shape[1] - 1, 0.01)][:, np.newaxis]
    step_size = len(x_train) / np.linalg.norm(x_train, 2) ** 2
    weights = velocity = np.zeros((x.shape[1], len(class_names)))
    for _ in range(8000):
        gradient = (
            x_train.T @ (softmax(x_train @ weights) - y_train) / len(x_train)
            + penalty * weights
        )
        velocity = 0.98 * velocity - step_size * gradient
        weights = weights + velocity
    assert np.abs(gradient).max() < 1e-8

    expected_probs = softmax(x[~train_mask] @ weights)
    assert_same_rows(
        training.train_logistic_to_convergence(spark, odd_dir),
        zip(
            articles_pdf.index[~train_mask],
            class_names[expected_probs.argmax(axis=1)],
            expected_probs.max(axis=1),
        ),
        tolerance=1e-3,
    )


def test_objective_starts_at_log_k_and_never_increases(spark, odd_dir):
    history_pdf = (
        training.logistic_loss_history(spark, odd_dir)
        .toPandas()
        .sort_values("iteration")
    )
    final_losses = {}
    for reg_param, steps in history_pdf.groupby("reg_param"):
        assert steps["iteration"].tolist() == list(range(len(steps)))
        assert 1 < len(steps) <= 21
        assert steps["objective"].iloc[0] == pytest.approx(math.log(6))
        assert steps["objective"].is_monotonic_decreasing
        final_losses[reg_param] = steps["objective"].iloc[-1]
    assert (
        0
        <= final_losses[0.0]
        < final_losses[0.01]
        < final_losses[0.1]
        < 0.8 * math.log(6)
    )

"""Detect likely label errors using high-confidence out-of-fold predictions."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.corpus import Corpus
from doclabel.execution import run_in_parallel
from doclabel.functions.text import truncate_text
from doclabel.models import Learner, TextModel
from doclabel.models.training import Selection, hash_labelled_rows, build_training_sets
from doclabel.operators.features import Featurizer
from doclabel.operators.joins import broadcast_if_small, lookup
from doclabel.operators.mistakes import EXCERPT_LENGTH
from doclabel.operators.prepare import filter_labelled_rows, select_columns
from doclabel.operators.splits import fold_index, keyed_split
from doclabel.sources.outputs import Outputs


def review_labels(
    documents: DataFrame,
    corpus: Corpus,
    featurizer: Featurizer,
    learner: Learner,
    outputs: Outputs,
    num_folds: int = 5,
) -> DataFrame:
    """Score each labelled document that has text with a model trained on the other folds.

    Returns the id, context and label columns with ``fold``, ``predicted``, ``confidence``,
    ``label_probability`` (0 for a label unseen in training) and ``suspect``; see
    `flag_suspect_labels`. Ids must be unique. Texts are hashed once for all folds.

    Publishes the scores as ``held_out_scores``, and the suspect rows with truncated text as
    ``review_queue``. Labels are not modified.
    """
    spark = documents.sparkSession
    label_col = corpus.label_col
    labelled_df = filter_labelled_rows(select_columns(documents, corpus), corpus)
    folds_df = keyed_split(labelled_df, corpus.id_col).withColumn(
        "fold", fold_index(num_folds)
    )
    fold_filters = [F.col("fold") == fold for fold in range(num_folds)]
    with hash_labelled_rows(folds_df, label_col, [featurizer]) as hashed_df:
        training_sets = build_training_sets(
            hashed_df,
            label_col,
            [Selection(featurizer, ~in_fold) for in_fold in fold_filters],
        )
        models = run_in_parallel(
            spark,
            learner.fit,
            training_sets,
            min(training_set.parallel_fits for training_set in training_sets),
        )
        fold_scores = [
            _scores(model, hashed_df.filter(in_fold), corpus)
            for model, in_fold in zip(models, fold_filters)
        ]
        scores = outputs.publish(
            "held_out_scores", reduce(DataFrame.unionByName, fold_scores)
        )
    flagged_df = flag_suspect_labels(scores, corpus)
    outputs.publish(
        "review_queue", _with_excerpts(flagged_df.filter("suspect"), documents, corpus)
    )
    return flagged_df


def flag_suspect_labels(scores: DataFrame, corpus: Corpus) -> DataFrame:
    """Add ``suspect``: true if another class is predicted at or above its confidence threshold.

    A class's threshold is the mean ``label_probability`` of the rows labelled with it, as in
    confident learning (Northcutt, Jiang and Chuang, 2021).
    """
    thresholds = scores.groupBy(F.col(corpus.label_col).alias("predicted")).agg(
        F.avg("label_probability").alias("_bar")
    )
    is_mismatch = F.col("predicted") != F.col(corpus.label_col)
    is_suspect = F.coalesce(
        is_mismatch & (F.col("confidence") >= F.col("_bar")), F.lit(False)
    )
    with_thresholds = lookup(scores, thresholds, ["predicted"], [corpus.id_col])
    return with_thresholds.select(*scores.columns, is_suspect.alias("suspect"))


def _scores(model: TextModel, hashed_df: DataFrame, corpus: Corpus) -> DataFrame:
    label_probability = F.get("probability", model.class_index(corpus.label_col))
    return model.classify(hashed_df).select(
        corpus.id_col,
        *corpus.context_cols,
        corpus.label_col,
        "fold",
        "predicted",
        "confidence",
        F.coalesce(label_probability, F.lit(0.0)).alias("label_probability"),
    )


def _with_excerpts(
    suspect_df: DataFrame, documents: DataFrame, corpus: Corpus
) -> DataFrame:
    id_col = corpus.id_col
    excerpt_cols = [
        truncate_text(name, EXCERPT_LENGTH).alias(name) for name in corpus.text_cols
    ]
    suspect_ids = broadcast_if_small(suspect_df.select(id_col))
    excerpts_df = documents.join(suspect_ids, id_col, "left_semi").select(
        id_col, *excerpt_cols
    )
    return suspect_df.drop("suspect").join(excerpts_df, id_col)

"""Input readers and model setup helpers shared by the news jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doclabel.corpus import Corpus
from doclabel.execution import repartition_small_scan
from doclabel.models import Learner, ModelRegistry, TextModel, fit
from doclabel.news import ARTICLES
from doclabel.operators.features import Featurizer, collect_stop_words
from doclabel.operators.prepare import (
    drop_empty_text,
    filter_labelled_rows,
    select_columns,
)
from doclabel.operators.splits import is_train, keyed_split
from doclabel.sources.tables import read_table


def read_articles(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    """Read all stored articles, selecting the corpus columns and any ``extra_cols``."""
    return select_columns(
        read_table(spark, data_dir, "articles"), ARTICLES, *extra_cols
    )


def read_articles_for_tokenization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read articles with non-empty text, repartitioning small scans to parallelize tokenization."""
    return drop_empty_text(
        repartition_small_scan(read_articles(spark, data_dir), ARTICLES.id_col),
        ARTICLES.text_cols,
    )


def split_labelled(df: DataFrame, classes: Sequence[str] | None = None) -> DataFrame:
    """Split labelled, non-empty articles 85/15 by id, keeping only ``classes`` if given."""
    return keyed_split(filter_labelled_rows(df, ARTICLES, classes), ARTICLES.id_col)


def read_modelling_rows(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read the labelled articles and assign each to the training or test split."""
    return split_labelled(
        repartition_small_scan(
            read_articles(spark, data_dir, *extra_cols), ARTICLES.id_col
        )
    )


def featurizer(
    spark: SparkSession, data_dir: str, corpus: Corpus = ARTICLES
) -> Featurizer:
    """Build the default hashing featurizer for a corpus, using the stop words in ``data_dir``."""
    stop_words_df = read_table(spark, data_dir, "stop_words", schema="word string")
    return Featurizer(corpus.text_cols, collect_stop_words(stop_words_df))


def fit_article_model(
    spark: SparkSession, data_dir: str, learner: Learner
) -> tuple[TextModel, DataFrame]:
    """Fit a model on the training articles and return it with the rows of both splits."""
    df = read_modelling_rows(spark, data_dir)
    model = fit(
        df.filter(is_train()), ARTICLES.label_col, featurizer(spark, data_dir), learner
    )
    return model, df


def ensure_model(registry: ModelRegistry, data_dir: str, learner: Learner) -> None:
    """Fit a model on the training articles and deploy it if the registry has no active version."""
    if registry.version_in_use() is None:
        model, _ = fit_article_model(registry.spark, data_dir, learner)
        registry.deploy(model, f"first model: {learner}")

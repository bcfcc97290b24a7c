"""Jobs that expose each stage of the TF-IDF feature pipeline and report vocabulary statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.functions.periods import week_start
from doclabel.news import ARTICLES
from doclabel.operators import features, vocabulary
from doclabel.operators.prepare import combine_text, drop_empty_text
from doclabel.operators.splits import is_train
from doclabel.plans import inputs
from doclabel.sources.tables import read_table


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's lowercase tokens in their original order."""
    return _words(spark, data_dir).select(
        "article_id", "words", F.size("words").alias("n_words")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each article's tokens and count how many were removed."""
    stop_words = inputs.featurizer(spark, data_dir).stop_words
    filtered_df = features.remove_stop_words(_words(spark, data_dir), stop_words)
    n_removed = F.size("words") - F.size("filtered_words")
    return filtered_df.select(
        "article_id", "filtered_words", n_removed.alias("n_removed")
    )


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's term frequency per non-empty hash bucket."""
    featurizer = inputs.featurizer(spark, data_dir)
    tf_df = features.hashed_tf(
        inputs.read_articles_for_tokenization(spark, data_dir), [featurizer]
    )
    entries = features.explode_vector(tf_df, featurizer.output_col, ["article_id"])
    return entries.select(
        "article_id", "bucket", F.col("value").cast("bigint").alias("tf")
    )


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's document frequency and IDF on the training set."""
    train_df = inputs.read_modelling_rows(spark, data_dir).filter(is_train())
    return features.fit_idf(train_df, inputs.featurizer(spark, data_dir)).drop(
        "n_documents"
    )


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF features for both splits, fitting the IDF on the training set only."""
    articles = inputs.read_modelling_rows(spark, data_dir)
    featurizer = inputs.featurizer(spark, data_dir)
    idf_df = features.fit_idf(articles.filter(is_train()), featurizer)
    idf = features.idf_vector(idf_df, featurizer.num_features)
    tfidf_df = features.tfidf(features.hashed_tf(articles, [featurizer]), idf)
    entries = features.explode_vector(tfidf_df, "features", ["article_id", "split"])
    return entries.select(
        "article_id", "bucket", "split", F.col("value").alias("tfidf")
    )


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of distinct terms per hash bucket, including empty buckets."""
    articles = inputs.read_articles_for_tokenization(spark, data_dir)
    return vocabulary.count_hash_collisions(
        articles, inputs.featurizer(spark, data_dir)
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate vocabulary size per leaning to help choose the number of hash buckets."""
    articles = inputs.read_articles_for_tokenization(spark, data_dir)
    featurizer = inputs.featurizer(spark, data_dir)
    vocab_sizes = vocabulary.approx_vocabulary_size(articles, featurizer, "leaning")
    return vocab_sizes.withColumnRenamed("n_documents", "n_articles")


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's weekly out-of-vocabulary token rate relative to the training set."""
    feed_df = drop_empty_text(
        read_table(spark, data_dir, "article_feed"), ARTICLES.text_cols
    )
    deliveries = feed_df.select(
        "delivery_id",
        week_start("received_at").alias("week_start"),
        *ARTICLES.text_cols
    ).dropDuplicates(["delivery_id"])
    train_df = inputs.read_modelling_rows(spark, data_dir).filter(is_train())
    featurizer = inputs.featurizer(spark, data_dir)
    weekly_oov = vocabulary.count_oov_tokens(
        deliveries, train_df, featurizer, "week_start"
    )
    return weekly_oov.withColumnRenamed("n_documents", "n_deliveries")


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    articles = inputs.read_articles_for_tokenization(spark, data_dir)
    return features.tokenize(combine_text(articles, ARTICLES.text_cols))

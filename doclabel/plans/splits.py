"""Jobs for train/test splitting, class weighting and label indexing."""

from pyspark.sql import DataFrame, SparkSession

from doclabel.news import ARTICLES
from doclabel.operators import labels, splits
from doclabel.operators.prepare import drop_empty_text, filter_labelled_rows
from doclabel.plans import inputs
from doclabel.sources.outputs import Outputs


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split articles with non-empty text 85/15, using a fixed seed."""
    split_df = splits.random_split(
        _read_articles_with_text(spark, data_dir), id_col="article_id"
    )
    return split_df.select("article_id", "leaning", "split")


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split articles 85/15 by hashed id.

    All models use this split. Assignments stay stable as the corpus grows.
    """
    split_df = splits.keyed_split(
        _read_articles_with_text(spark, data_dir), "article_id"
    )
    return split_df.select("article_id", "lot", "split")


def split_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and class distribution of the training and test sets."""
    return splits.compute_label_distribution(
        inputs.split_labelled(inputs.read_articles(spark, data_dir)), "leaning"
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that give each leaning equal total weight in the training set."""
    return labels.class_weights(_read_training_rows(spark, data_dir), "leaning")


def attach_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training article with its class weight."""
    train_df = _read_training_rows(spark, data_dir)
    weighted_df = labels.attach_class_weights(
        train_df, labels.class_weights(train_df, "leaning"), ARTICLES
    )
    return weighted_df.select("article_id", "leaning", "class_weight")


def index_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each labelled article a class index, with 0 for the most frequent training leaning.

    Writes the index to ``label_order`` and null and unseen label counts to ``unindexed_labels``.
    """
    split_df = splits.keyed_split(
        _read_articles_with_text(spark, data_dir), "article_id"
    )
    outputs = Outputs(spark, output_dir)
    label_index_df = outputs.publish(
        "label_order", labels.label_order(split_df, "leaning", splits.is_train())
    )
    outputs.publish("unindexed_labels", labels.unindexed_counts(label_index_df))
    indexed_df = labels.index_labels(
        filter_labelled_rows(split_df, ARTICLES), label_index_df, ARTICLES
    )
    return indexed_df.select("article_id", "split", "leaning", "label")


def _read_articles_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_empty_text(inputs.read_articles(spark, data_dir), ARTICLES.text_cols)


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.split_labelled(inputs.read_articles(spark, data_dir)).filter(
        splits.is_train()
    )

"""Jobs that profile the stored articles and check data quality before modelling."""

from pyspark.sql import DataFrame, SparkSession

from doclabel.news import ARTICLES
from doclabel.operators import audit
from doclabel.operators.prepare import prepare_text
from doclabel.plans import inputs
from doclabel.sources.tables import read_table


def preview_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five articles by id, truncating bodies to one line of 500 characters."""
    body_cols = ["content", "clean_content"]
    articles = read_table(spark, data_dir, "articles").select(
        "article_id", "source", "leaning", "title", *body_cols
    )
    return audit.preview_text(articles, text_cols=body_cols, key="article_id")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for labels, titles and bodies, along with the corpus size."""
    articles = read_table(spark, data_dir, "articles")
    return audit.null_counts(articles, [ARTICLES.label_col, *ARTICLES.text_cols])


def blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles whose title or body is empty or only spaces, which null counts miss."""
    return audit.blank_rows(inputs.read_articles(spark, data_dir), ARTICLES.text_cols)


def combine_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined lowercase text used as model input, dropping articles with no text."""
    return prepare_text(inputs.read_articles(spark, data_dir), ARTICLES.text_cols)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per leaning to show class imbalance, with and without empty articles."""
    return audit.class_distribution(inputs.read_articles(spark, data_dir), ARTICLES)


def source_label_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label purity per source; a model may memorise sources dominated by one leaning."""
    purity = audit.label_purity(
        inputs.read_articles(spark, data_dir), "source", "leaning"
    )
    return purity.withColumnsRenamed(
        {"n_labels": "n_leanings", "top_label": "top_leaning"}
    )

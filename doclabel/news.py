"""Columns, class labels and CSV delivery schema for the news corpus."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from doclabel.corpus import Corpus

ARTICLES = Corpus(
    id_col="article_id",
    label_col="leaning",
    text_cols=("clean_title", "clean_content"),
    context_cols=("source",),
)

# Valid political leaning labels for an article.
LEANINGS = ("center-left", "center", "right")

# Columns that order the versions of an article; greater values are newer.
VERSION_ORDER = ("updated_at", "delivery_id")

# Column aliases for the title and content null counts in audit reports.
AUDIT_NAMES = {"null_clean_title": "null_title", "null_clean_content": "null_content"}

# Schema of the delivered CSV files, with fields in file order.
ARTICLE_SCHEMA = (
    StructType()
    .add("article_id", LongType())
    .add("source", StringType())
    .add("leaning", StringType())
    .add("title", StringType())
    .add("content", StringType())
    .add("clean_title", StringType())
    .add("clean_content", StringType())
    .add("url", StringType())
    .add("lang", StringType())
    .add("published_at", TimestampNTZType())
    .add("collected_at", TimestampNTZType())
    .add("tags", StringType())
    .add("section", StringType())
    .add("author", StringType())
    .add("article_type", StringType())
    .add("title_sentiment_score", DoubleType())
    .add("title_sentiment_label", StringType())
    .add("content_sentiment_score", DoubleType())
    .add("content_sentiment_label", StringType())
    .add("content_positive", DoubleType())
    .add("content_neutral", DoubleType())
    .add("content_negative", DoubleType())
    .add("title_subjectivity", DoubleType())
    .add("content_subjectivity", DoubleType())
    .add("category", StringType())
    .add("category_score", DoubleType())
    .add("category_top3", StringType())
    .add("persons", StringType())
    .add("organizations", StringType())
    .add("locations", StringType())
    .add("flesch_reading_ease", DoubleType())
    .add("flesch_kincaid_grade", DoubleType())
    .add("bertopic_topic", IntegerType())
    .add("topic_score", DoubleType())
)

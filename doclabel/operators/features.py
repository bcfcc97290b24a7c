"""Hashed TF-IDF features. Everything runs in the JVM, and only the IDF needs a shuffle."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doclabel.execution import ConfigurableLimit, collect_bounded
from doclabel.functions.logic import sum_where
from doclabel.functions.text import combined_text, is_not_in, tokens, remove_words

# Default number of hash buckets.
NUM_FEATURES = 20_000
# Maximum size of the stop-word list, which is serialised with every task.
MAX_STOP_WORDS = ConfigurableLimit("spark.doclabel.maxStopWords", 100_000)
# Sentinel bucket added to every document, so the bucket counts also yield the document count.
ALL_DOCUMENTS_BUCKET = -1


@dataclass(frozen=True)
class Featurizer:
    """Settings for converting text to term counts. Stateless, so safe to apply before any split.

    Attributes:
        text_cols: The input text columns, in concatenation order.
        stop_words: Lower-case tokens to remove. The remaining tokens are the terms.
        num_features: The number of hash buckets. Counts of colliding terms are summed.
        output_col: The output column for the sparse term-frequency vector.
    """

    text_cols: tuple[str, ...]
    stop_words: tuple[str, ...] = field(repr=False)
    num_features: int = NUM_FEATURES
    output_col: str = "tf"

    @cached_property
    def tokens(self) -> Column:
        """Column expression for a row's tokens, including stop words."""
        return tokens(combined_text(self.text_cols))


def english_stop_words() -> tuple[str, ...]:
    """Return MLlib's default English stop words. Requires an active SparkSession."""
    return tuple(sorted(StopWordsRemover.loadDefaultStopWords("english")))


def collect_stop_words(words_df: DataFrame, word_col: str = "word") -> tuple[str, ...]:
    """Collect the distinct, lower-cased words of a stop-word table for a `Featurizer`."""
    lowercase_df = words_df.select(F.lower(word_col).alias("word")).dropna()
    description = f"the stop-word list ({MAX_STOP_WORDS.setting})"
    collected = collect_bounded(lowercase_df, MAX_STOP_WORDS.of(words_df), description)
    return tuple(sorted(set(collected["word"].to_pylist())))


def tokenize(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Tokenize a lower-case text column into ``words``."""
    return df.withColumn("words", tokens(text_col))


def remove_stop_words(df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add ``filtered_words``: ``words`` without stop words, preserving order and duplicates."""
    return df.withColumn("filtered_words", remove_words("words", stop_words))


def hashed_tf(df: DataFrame, featurizers: Iterable[Featurizer]) -> DataFrame:
    """Add a term-frequency vector for each featurizer.

    Featurizers with the same text columns and stop words share one tokenization pass.
    """
    featurizers = list(dict.fromkeys(featurizers))
    if len({featurizer.output_col for featurizer in featurizers}) < len(featurizers):
        raise ValueError("different featurizers need different output columns")
    terms_cols: dict[tuple, str] = {}
    for featurizer in featurizers:
        terms_key = (featurizer.text_cols, featurizer.stop_words)
        if terms_key not in terms_cols:
            name = terms_cols[terms_key] = f"_terms{len(terms_cols)}"
            df = df.withColumn(name, featurizer.tokens)
            df = df.withColumn(name, remove_words(name, featurizer.stop_words))
        df = _apply_hashing_tf(
            df, terms_cols[terms_key], featurizer.num_features, featurizer.output_col
        )
    return df.drop(*terms_cols.values())


def explode_terms(
    df: DataFrame, featurizer: Featurizer, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per token with ``keep_cols``, ``term`` and ``starts_document``.

    ``term`` is null for a stop word. A document without tokens still produces one row, so a
    single aggregation can count both documents (using ``starts_document``) and terms.
    """
    exploded = df.select(
        *keep_cols, F.posexplode_outer(featurizer.tokens).alias("_at", "_token")
    )
    return exploded.select(
        *keep_cols,
        F.when(is_not_in("_token", featurizer.stop_words), F.col("_token")).alias(
            "term"
        ),
        (F.coalesce("_at", F.lit(0)) == 0).alias("starts_document"),
    )


def with_bucket(terms: DataFrame, num_features: int) -> DataFrame:
    """Add the HashingTF ``bucket`` of each non-null ``term``. SQL's ``hash`` would not match it."""
    hashed = _apply_hashing_tf(
        terms.withColumn("_alone", F.array("term")), "_alone", num_features, "_hashed"
    )
    # Keep the bucket non-nullable. Otherwise a join on it would push down a null filter, which
    # would evaluate the hash for every token.
    bucket = F.coalesce(F.unwrap_udt("_hashed")["indices"][0], F.lit(0))
    return hashed.select(*terms.columns, bucket.alias("bucket"))


def explode_vector(
    df: DataFrame, vector_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode a sparse vector's stored entries into ``keep_cols``, ``bucket`` and ``value``."""
    unwrapped = df.select(*keep_cols, F.unwrap_udt(vector_col).alias("_vector"))
    entries = F.arrays_zip("_vector.indices", "_vector.values")
    return unwrapped.select(*keep_cols, F.inline(entries).alias("bucket", "value"))


def document_buckets(tf_col: str) -> Column:
    """Return a document's non-empty buckets with `ALL_DOCUMENTS_BUCKET` appended."""
    return F.array_append(F.unwrap_udt(tf_col)["indices"], ALL_DOCUMENTS_BUCKET)


def document_frequencies(df: DataFrame, buckets: Column | str) -> DataFrame:
    """Compute ``doc_freq`` for each ``bucket`` that occurs in a `document_buckets` column."""
    exploded = df.select(F.explode_outer(buckets).alias("bucket"))
    return exploded.groupBy("bucket").agg(F.count("*").alias("doc_freq"))


def idf_table(frequencies: DataFrame, num_features: int) -> DataFrame:
    """Build the IDF table from `document_frequencies`.

    Returns every ``bucket`` with its ``doc_freq``, ``idf`` and ``n_documents``. The IDF is
    ln((n_documents + 1) / (doc_freq + 1)), so unused buckets have the highest value.
    """
    zero_counts = frequencies.sparkSession.range(num_features, numPartitions=1).select(
        F.col("id").cast("int").alias("bucket"),
        F.lit(0).cast("bigint").alias("doc_freq"),
    )
    padded = frequencies.unionByName(zero_counts)
    dense = padded.groupBy("bucket").agg(F.sum("doc_freq").alias("doc_freq"))
    is_total = F.col("bucket") == ALL_DOCUMENTS_BUCKET
    n_documents = sum_where("doc_freq", is_total).over(Window.partitionBy())
    return (
        dense.withColumn("n_documents", n_documents)
        .filter(~is_total)
        .withColumn("idf", F.ln((F.col("n_documents") + 1) / (F.col("doc_freq") + 1)))
    )


def fit_idf(train_df: DataFrame, featurizer: Featurizer) -> DataFrame:
    """Compute the `idf_table` from the training data."""
    buckets = document_buckets(featurizer.output_col)
    frequencies = document_frequencies(hashed_tf(train_df, [featurizer]), buckets)
    return idf_table(frequencies, featurizer.num_features)


def idf_vector(idf_df: DataFrame, num_features: int) -> np.ndarray:
    """Collect the values of an `idf_table` in bucket order, for use with `tfidf`."""
    values = collect_bounded(
        idf_df.select("bucket", "idf"), num_features, "the IDF table"
    )
    return values.sort_by("bucket")["idf"].to_numpy()


def tfidf(
    tf_df: DataFrame, idf: np.ndarray, tf_col: str = "tf", output_col: str = "features"
) -> DataFrame:
    """Add the term counts multiplied by each bucket's IDF, without length normalisation."""
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(idf), inputCol=tf_col, outputCol=output_col
    )
    return scaler.transform(tf_df)


def _apply_hashing_tf(
    df: DataFrame, terms_col: str, num_features: int, output_col: str
) -> DataFrame:
    hasher = HashingTF(
        numFeatures=num_features, inputCol=terms_col, outputCol=output_col
    )
    return hasher.transform(df)

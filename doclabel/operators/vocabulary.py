"""Vocabulary statistics for hashed text features.

Token counts are always partially aggregated before a shuffle, so frequent terms do not cause
data skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.functions.logic import sum_where
from doclabel.functions.text import is_not_in
from doclabel.operators.features import Featurizer, explode_terms, with_bucket

# 2^14 registers give a standard error of 0.8%.
SKETCH_PRECISION = 14
MERGE_GROUPS = 256


def term_counts(df: DataFrame, featurizer: Featurizer) -> DataFrame:
    """Return each distinct ``term`` and its occurrence count ``n``, excluding stop words."""
    tokens = df.select(F.explode(featurizer.tokens).alias("term"))
    terms = tokens.filter(is_not_in("term", featurizer.stop_words))
    return terms.groupBy("term").agg(F.count("*").alias("n"))


def count_hash_collisions(df: DataFrame, featurizer: Featurizer) -> DataFrame:
    """Return a histogram (``n_buckets``) of distinct terms per bucket, including empty buckets."""
    num_features = featurizer.num_features
    term_buckets = with_bucket(term_counts(df, featurizer), num_features).select(
        "bucket", F.lit(1).alias("terms")
    )
    all_buckets = df.sparkSession.range(num_features, numPartitions=1).select(
        F.col("id").cast("int").alias("bucket"), F.lit(0).alias("terms")
    )
    bucket_sizes = (
        term_buckets.unionByName(all_buckets)
        .groupBy("bucket")
        .agg(F.sum("terms").alias("tokens_in_bucket"))
    )
    return bucket_sizes.groupBy("tokens_in_bucket").agg(F.count("*").alias("n_buckets"))


def approx_vocabulary_size(
    df: DataFrame, featurizer: Featurizer, group_col: str
) -> DataFrame:
    """Return exact ``n_documents`` and ``n_tokens`` and approximate ``distinct_tokens`` per group.

    Only HyperLogLog sketches are shuffled. They are merged in two stages so that no single task
    receives a sketch from every input partition.
    """
    terms = explode_terms(df, featurizer, [group_col])
    # Hash the terms first because the sketch ignores empty strings.
    hashed_term = F.when(F.col("term").isNotNull(), F.xxhash64("term"))
    partial_aggs = (
        terms.withColumn("_part", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy(group_col, "_part")
        .agg(
            F.count_if("starts_document").alias("n_documents"),
            F.count("term").alias("n_tokens"),
            F.hll_sketch_agg(hashed_term, SKETCH_PRECISION).alias("sketch"),
        )
    )
    return partial_aggs.groupBy(group_col).agg(
        F.sum("n_documents").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_tokens"),
    )


def count_oov_tokens(
    df: DataFrame, train_df: DataFrame, featurizer: Featurizer, group_col: str
) -> DataFrame:
    """Count out-of-vocabulary tokens (those absent from ``train_df``) per group of ``df``.

    Returns ``n_documents``, ``n_tokens``, ``n_unknown`` and ``unknown_share``. The vocabulary grows
    with the corpus, so it is joined to per-term counts instead of being broadcast.
    """
    train_vocab = term_counts(train_df, featurizer).select(
        "term", F.lit(True).alias("known")
    )
    counts = (
        explode_terms(df, featurizer, [group_col])
        .groupBy(group_col, "term")
        .agg(
            F.count_if("starts_document").alias("documents"),
            F.count("term").alias("tokens"),
        )
    )
    return (
        counts.join(train_vocab, "term", "left")
        .groupBy(group_col)
        .agg(
            F.sum("documents").alias("n_documents"),
            F.sum("tokens").alias("n_tokens"),
            sum_where("tokens", F.col("known").isNull()).alias("n_unknown"),
        )
        .withColumn("unknown_share", F.try_divide("n_unknown", "n_tokens"))
    )

"""Corpus-wide deduplication of identical and near-duplicate lines.

Lines are normalised and fingerprinted with SimHash. Lines that share enough SimHash blocks, or a
MinHash band of their character n-grams, go into the same bucket. Candidate pairs are verified by
edit distance, and the connected components of the verified pairs form clusters.

Identical lines are deduplicated before the search. Each line in a bucket is first compared with
one leader, and the edges from all buckets are merged into clusters. This captures nearly all
variants of a line. Only the lines outside a bucket's largest cluster are then compared with its
other clusters, block by block. A bucket with many variants therefore takes roughly linear time,
with no loss of connectivity.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doclabel.functions.logic import bind
from doclabel.llm.components import connected_components, relabel
from doclabel.llm.documents import select_keyed_texts, row_key
from doclabel.llm.gram_bands import band_keys
from doclabel.llm.outlines import build_line_sketch, prefilter_pairs
from doclabel.llm.shared_pieces import filter_by_shared_segments
from doclabel.llm.simhash import TOKEN, LineMatcher, fingerprint_lines, normalise_line
from doclabel.llm.staging import Store, scratch_tables, stored

BLOCK_LINES = 1024
# Bucket keys and candidate pair texts are larger than the corpus, so they are shuffled in passes.
KEY_PASSES = 10
# Text size of one pair verification pass, as a fraction of the total size of all distinct lines.
PASS_SIZE_FRACTION = 0.4
MIN_PASS_BYTES = 32 << 20
SHUFFLED_KEY_BYTES = 16
# Keys are truncated to a collision rate of about one in 2 ** SPARE_KEY_BITS. Equal keys stay
# equal, so truncation only adds candidates.
SPARE_KEY_BITS = 10
# A bucket is hot if it has at least this many lines in a one-in-SAMPLE_STEP sample.
HOT_BUCKET_SAMPLE_THRESHOLD = 3
SAMPLE_STEP = 64
COMPRESSION_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}


def remove_similar_lines(
    docs: DataFrame,
    match: LineMatcher = LineMatcher(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Keep only the first line of each cluster, ordered by document id and then line number.

    For each input row, returns ``doc_id``, the remaining ``text``, ``n_lines`` and the zero-based
    indices of the ``removed`` lines. Text is split on line feeds. Case, digits and punctuation are
    ignored in lines that contain letters. Short lines and lines without spaces are matched like any
    other. A line with digits but no letters matches only its duplicates, and a line with neither is
    always kept. Large buckets are distributed across tasks in blocks of about ``block_lines``
    lines, which does not affect the result.

    Null text is returned as an empty string, and null ids sort last. Duplicate rows count as one
    document and get the same result.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    with scratch_tables(docs.sparkSession, "lines", COMPRESSION_OPTIONS) as store:
        occurrences, lines = _extract_occurrences_and_lines(texts, store)
        clusters = _cluster_lines(lines, match, block_lines, store)
        removed_lines = (
            occurrences.join(
                store(_select_retained_occurrences(lines, clusters, store)), "digests"
            )
            .filter(F.col("place") != F.col("keeper"))
            .groupBy(F.col("place.key").alias("key"))
            .agg(F.sort_array(F.collect_set("place.number")).alias("removed"))
        )
        removed_lines = stored(removed_lines, "surplus-lines")

    def join_retained_lines(all_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "removed"
        )
        return F.concat_ws("\n", F.transform(retained_indices, lambda i: all_lines[i]))

    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(
        bind(_split_lines(), join_retained_lines)
    )
    return texts.join(removed_lines, "key", "left").select(
        F.col("key.id").alias("doc_id"),
        text.alias("text"),
        F.size(_split_lines()).cast("long").alias("n_lines"),
        F.coalesce("removed", F.array()).alias("removed"),
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _extract_occurrences_and_lines(
    texts: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return all line occurrences (``digests`` and position, ``place``) and the distinct lines.

    Each distinct line has an ``id``, ``digests``, normalised ``text`` and ``length``, its ``first``
    position and its occurrence count ``n``.
    """
    digests = F.struct(
        F.xxhash64("text").alias("one"), F.xxhash64(F.lit(1), "text").alias("two")
    )
    all_lines = (
        texts.select("key", F.posexplode(_split_lines()).alias("number", "text"))
        .withColumn("text", normalise_line(F.col("text")))
        .select(F.struct("key", "number").alias("place"), "text")
    )
    with scratch_tables(
        texts.sparkSession, "occurrences", COMPRESSION_OPTIONS
    ) as store_temp:
        non_empty_lines = store_temp(all_lines).filter(F.col("text") != "")
        lines = store(
            non_empty_lines.groupBy("text")
            .agg(F.min("place").alias("first"), F.count("*").alias("n"))
            .withColumns({"digests": digests, "length": F.length("text")})
            .withColumn("id", F.monotonically_increasing_id())
        )
        return store(non_empty_lines.select(digests.alias("digests"), "place")), lines


def _cluster_lines(
    lines: DataFrame, match: LineMatcher, block_lines: int, store: Store
) -> DataFrame:
    """Return the id (``node``) and connected ``component`` of each line with a verified match."""
    pass_bytes = PASS_SIZE_FRACTION * _sum_column(lines, "length")
    # Skip lines without letters: dates or amounts that differ by one digit are not near-duplicates.
    word_lines = lines.filter(F.col("text").rlike(TOKEN)).select("id", "text")
    fingerprints = store(
        fingerprint_lines(word_lines.select("id", F.split("text", " ").alias("words")))
    )
    members = _find_bucket_members(word_lines, fingerprints, match, store)
    sketch = build_line_sketch(F.col("line"), match).withField("id", F.col("id"))
    sketches = store(fingerprints.select("id", sketch.alias("line")))

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return _verified(pairs, lines, match, pass_bytes, store)

    def get_pair_cols(rare_line: Column, frequent_line: Column) -> list[Column]:
        return [
            rare_line.id.alias("a"),
            frequent_line.id.alias("b"),
            frequent_line.length.alias("b_length"),
        ]

    a, b = F.col("a"), F.col("b")
    leaders = store(members.groupBy("bucket").agg(F.min("id").alias("leader")))
    leader_pairs = (
        store(
            members.join(leaders, "bucket")
            .filter(F.col("id") != F.col("leader"))
            .groupBy("id", "leader")
            .count()
        )
        .join(sketches.toDF("id", "a"), "id")
        .join(sketches.toDF("leader", "b"), "leader")
    )
    leader_candidates = store(
        prefilter_pairs(leader_pairs, match).select(*get_pair_cols(a, b), "count")
    )
    clusters = connected_components(verify_pairs(leader_candidates), store)

    labelled = relabel(sketches.withColumn("group", F.col("id")), "group", clusters)
    labelled_members = store(members.join(labelled, "id").drop("id"))
    cross_pairs = prefilter_pairs(
        _find_cross_group_pairs(labelled_members, block_lines, store), match
    )
    cross_edges = verify_pairs(
        store(
            _filter_new_pairs(
                cross_pairs.select(*get_pair_cols(b, a)), leader_candidates
            )
        )
    )
    merges = connected_components(
        store(relabel(relabel(cross_edges, "a", clusters), "b", clusters)), store
    )
    return relabel(clusters, "component", merges).unionByName(merges).distinct()


def _sum_column(rows: DataFrame, name: str) -> int:
    return rows.agg(F.sum(name)).first()[0] or 0


def _run_in_passes(
    by: str, n_bytes: int, pass_bytes: float, step: Callable
) -> DataFrame:
    """Call ``step`` with each pass's filter on column ``by`` and union the results it stores."""
    n_passes = max(math.ceil(n_bytes / max(pass_bytes, MIN_PASS_BYTES)), 1)
    results = [step(F.pmod(by, F.lit(n_passes)) == i) for i in range(n_passes)]
    return reduce(DataFrame.unionByName, results)


def _find_bucket_members(
    lines: DataFrame, fingerprints: DataFrame, match: LineMatcher, store: Store
) -> DataFrame:
    """Return each line's ``id`` with every ``bucket`` that it shares with another line."""
    simhash_keys = fingerprints.select(
        "id", F.explode(match.buckets(F.col("line.simhash"))).alias("bucket")
    )
    minhash_keys = band_keys(lines, match.bands, match.min_similarity)
    n_bits = (
        fingerprints.count() * (match.bands + len(match.masks()))
    ).bit_length() + SPARE_KEY_BITS
    # Splitting a truncated key into an int and a low-cardinality column keeps storage overhead low.
    high = F.shiftright("bucket", 32).cast("int").alias("high")
    low = F.pmod("bucket", F.lit(2 ** min(max(n_bits - 32, 0), 32))).alias("low")
    bucket = (F.shiftleft(F.col("high").cast("long"), 32) + F.col("low")).alias(
        "bucket"
    )

    with scratch_tables(lines.sparkSession, "keys", COMPRESSION_OPTIONS) as store_temp:
        keys = store_temp(
            minhash_keys.unionByName(simhash_keys).select("id", high, low)
        )
        hot_buckets = store_temp(_find_hot_buckets(keys.select(bucket, "id")))

        def find_members_in_pass(is_in_pass: Column) -> DataFrame:
            return store(
                _filter_shared_buckets(
                    keys.filter(is_in_pass).select(bucket, "id"), hot_buckets
                )
            )

        n_bytes = keys.count() * SHUFFLED_KEY_BYTES
        return _run_in_passes(
            "high", n_bytes, math.ceil(n_bytes / KEY_PASSES), find_members_in_pass
        )


def _find_hot_buckets(keys: DataFrame) -> DataFrame:
    """Detect hot buckets by sampling.

    Every returned bucket has multiple lines, and nearly all with many hundreds are detected.
    """
    sample = keys.filter(F.pmod(F.xxhash64("id"), F.lit(SAMPLE_STEP)) == 0)
    return (
        sample.groupBy("bucket")
        .count()
        .filter(F.col("count") >= HOT_BUCKET_SAMPLE_THRESHOLD)
        .drop("count")
    )


def _filter_shared_buckets(keys: DataFrame, hot_buckets: DataFrame) -> DataFrame:
    """Return all rows whose ``bucket`` occurs more than once, using a single shuffle.

    Rows in ``hot_buckets`` do not need to be counted, so their keys are salted to avoid skew.
    """
    hot_bucket = F.col("crowd")
    salted_key = F.when(hot_bucket.isNull(), F.col("bucket")).otherwise(
        F.xxhash64("bucket", "id")
    )
    return (
        keys.join(hot_buckets.toDF("crowd"), F.col("bucket") == hot_bucket, "left")
        .select(salted_key.alias("spot"), "crowd", "id")
        .withColumn("count", F.count("*").over(Window.partitionBy("spot")))
        .filter(hot_bucket.isNotNull() | (F.col("count") > 1))
        .select(F.coalesce("crowd", "spot").alias("bucket"), "id")
    )


def _verified(
    pairs: DataFrame,
    lines: DataFrame,
    match: LineMatcher,
    pass_bytes: float,
    store: Store,
) -> DataFrame:
    """Return the candidate pairs that pass the similarity check.

    ``pairs`` is a stored table of id pairs with their shared bucket ``count``. The text of ``b`` is
    shuffled to the partition of ``a``, so ``a`` should be the line that appears in fewer pairs.
    """
    texts = lines.select("id", "text")
    a, b = F.col("a_text"), F.col("b_text")
    # All checks are exact. Lines that share only one or two buckets are mostly false positives.
    is_likely_match = F.col("count") > 2
    is_similar = F.when(is_likely_match, match.are_similar(a, b)).otherwise(
        match.are_within_limit(a, b)
    )
    with scratch_tables(lines.sparkSession, "pairs", COMPRESSION_OPTIONS) as store_temp:
        # A sort-merge join makes copies of the same text adjacent, so they compress well.
        with_b_text = store_temp(
            pairs.join(texts.toDF("b", "b_text").hint("merge"), "b")
        )

        def verify_pairs_in_pass(is_in_pass: Column) -> DataFrame:
            text_pairs = with_b_text.join(
                texts.toDF("a", "a_text").hint("merge"), "a"
            ).filter(is_in_pass)
            text_pairs = filter_by_shared_segments(
                text_pairs, match, is_doubtful=~is_likely_match
            )
            # Materialise the expensive predicate as a column to prevent pushdown into the join.
            return (
                store(text_pairs.select("a", "b", is_similar.alias("ok")))
                .filter("ok")
                .drop("ok")
            )

        return _run_in_passes(
            "a", _sum_column(pairs, "b_length"), pass_bytes, verify_pairs_in_pass
        )


def _find_cross_group_pairs(
    members: DataFrame, block_lines: int, store: Store
) -> DataFrame:
    """Return lines ``a`` and ``b`` that share a bucket but not a cluster, with their cluster ids.

    At least one line of each pair is outside the bucket's largest cluster, so only those lines are
    replicated to all of the bucket's blocks.
    """
    multi_cluster_buckets = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            F.ceil(F.sum("count") / block_lines).alias("n_blocks"),
            F.count("*").alias("n_groups"),
        )
        .filter(F.col("n_groups") > 1)
    )
    members = members.join(store(multi_cluster_buckets), "bucket")
    is_in_largest = F.col("group") == F.col("largest")
    replicated_lines = members.filter(~is_in_largest).select(
        "bucket",
        F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"),
        F.col("line").alias("a"),
        F.col("group").alias("a_group"),
    )
    partitioned_lines = members.select(
        "bucket",
        F.pmod("line.digest", "n_blocks").alias("block"),
        F.col("line").alias("b"),
        F.col("group").alias("b_group"),
        is_in_largest.alias("is_inside"),
    )
    return (
        replicated_lines.join(partitioned_lines, ["bucket", "block"])
        .filter(F.col("is_inside") | (F.col("a_group") < F.col("b_group")))
        .select("a", "b", "a_group", "b_group")
    )


def _filter_new_pairs(candidates: DataFrame, compared_pairs: DataFrame) -> DataFrame:
    """Return distinct unordered pairs not in ``compared_pairs``, each with its row ``count``."""
    pair_key = [F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")]
    representative_cols = [
        F.max_by(name, "a").alias(name) for name in candidates.columns
    ]
    return (
        candidates.groupBy(*pair_key)
        .agg(*representative_cols, F.count("*").alias("count"))
        .join(compared_pairs.select(*pair_key), ["low", "high"], "left_anti")
        .drop("low", "high")
    )


def _select_retained_occurrences(
    lines: DataFrame, clusters: DataFrame, store: Store
) -> DataFrame:
    """Return the position of the occurrence to keep for each duplicate or near-duplicate line."""
    clustered_lines = store(
        lines.join(clusters.withColumnRenamed("node", "id"), "id", "left")
        .filter((F.col("n") > 1) | F.col("component").isNotNull())
        .select("digests", "first", F.coalesce("component", "id").alias("group"))
    )
    first_occurrences = store(
        clustered_lines.groupBy("group").agg(F.min("first").alias("keeper"))
    )
    return clustered_lines.join(first_occurrences, "group").select("digests", "keeper")

"""Document quality filtering based on heuristic rules and similarity to trusted text.

Word unigrams, bigrams and suffixes are hashed into buckets. The bucket counts give one multinomial
for trusted documents and one for the whole raw corpus, as in importance resampling
(Xie et al., 2023). A document's score is its log-likelihood ratio under the two, divided by its
number of n-grams. Suffixes capture casing and punctuation even for words too rare to count.

Fitting shuffles only bucket counts, and evaluation needs no shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.functions.logic import bind, named
from doclabel.llm.documents import WORD, text_or_empty, words

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
SUFFIX_LENGTH = 2


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    A text equally likely under the raw and trusted models scores 0. The default ``min_score``
    leaves a margin below that for noise, so a clean corpus loses almost no documents.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_score: float = -0.3


@dataclass(frozen=True)
class LikelihoodRatio:
    """The log ratio of trusted to raw probability for each n-gram bucket."""

    weights: tuple[float, ...]

    def score(self, tokens: Column, hashes: Column) -> Column:
        """Return the mean weight of a text's n-grams, or 0 if it has none."""
        # Spark constant-folds this into one array literal; a literal per value would take minutes.
        weight_table = F.split(F.lit(",".join(map(repr, self.weights))), ",").cast(
            "array<double>"
        )
        total = F.aggregate(
            _ngram_hashes(tokens, hashes),
            F.lit(0.0),
            lambda acc, ngram: acc + weight_table[_bucket(ngram, len(self.weights))],
        )
        return total / F.greatest(3 * F.size(tokens) - 1, F.lit(1))


def fit_likelihood_ratio(
    docs: DataFrame,
    trusted_ids: DataFrame,
    n_buckets: int = 1 << 16,
    smoothing: float = 5.0,
    max_trusted: int = 100_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LikelihoodRatio:
    """Fit the model in one scan, from n-gram counts of all ``docs`` and those in ``trusted_ids``.

    Only the ``max_trusted`` trusted ids with the smallest hashes are used, which bounds the
    broadcast size; null and duplicate trusted ids are ignored. ``smoothing`` is added to each
    bucket's trusted count and to the count expected from its raw frequency, so rare buckets get
    small weights. Without trusted text all weights are 0, and only the base rules reject documents.
    """
    trusted = (
        trusted_ids.select(named(id_col).alias("id"))
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_trusted)
        .withColumn("is_trusted", F.lit(True))
    )
    # Explode to one row per word so hashing uses codegen, which higher-order functions do not.
    token = F.col("token")
    next_token = F.get("tokens", F.col("at") + 1)
    bigram = F.when(
        next_token.isNotNull(), _pair_hash(F.xxhash64(token), F.xxhash64(next_token))
    )
    ngrams = F.array(F.xxhash64(token), bigram, _suffix_hash(token))
    counts = (
        docs.select(
            named(id_col).alias("id"), words(text_or_empty(text_col)).alias("tokens")
        )
        .join(F.broadcast(trusted), "id", "left")
        .select(
            "is_trusted", "tokens", F.posexplode_outer("tokens").alias("at", "token")
        )
        .filter(token.isNotNull())
        .select("is_trusted", F.explode(ngrams).alias("ngram"))
        .filter(F.col("ngram").isNotNull())
        .groupBy(_bucket(F.col("ngram"), n_buckets))
        .agg(F.count("*").alias("n_raw"), F.count("is_trusted").alias("n_trusted"))
        .collect()
    )
    trusted_share = sum(row.n_trusted for row in counts) / max(
        sum(row.n_raw for row in counts), 1
    )
    weights = [0.0] * n_buckets
    for bucket, n_raw, n_trusted in counts:
        ratio = (n_trusted + smoothing) / (n_raw * trusted_share + smoothing)
        weights[bucket] = round(math.log(ratio), 6)
    return LikelihoodRatio(tuple(weights))


def evaluate_quality(
    docs: DataFrame,
    model: LikelihoodRatio,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and quality metrics for each input row, even with a null or duplicate id.

    - ``n_words``, ``word_chars``, ``n_symbols``: words, their code points, and `SYMBOL` matches.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by any `REPEAT_WINDOW`-word window that occurs repeatedly.
    - ``base_failed``: the text has too few words (as null text does) or too many repeated words.
    - ``kept``: the text passes the base rules and its ``score`` is at least ``rules.min_score``.
    """
    result = _evaluate_text(text_or_empty(text_col), model, rules)
    return docs.select(named(id_col).alias("doc_id"), F.inline(F.array(result)))


def filter_quality(
    docs: DataFrame,
    model: LikelihoodRatio,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
) -> DataFrame:
    """Return the input rows that `evaluate_quality` marks as ``kept``, unchanged."""
    return docs.filter(_evaluate_text(text_or_empty(text_col), model, rules)["kept"])


def _evaluate_text(text: Column, model: LikelihoodRatio, rules: QualityRules) -> Column:
    def compute_metrics(tokens: Column, hashes: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": _count_duplicates(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
            ),
            "n_repeat_words": _count_repeated_words(tokens, hashes),
        }
        count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
        return F.struct(*count_cols, model.score(tokens, hashes).alias("score"))

    def apply_rules(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        score = metrics["score"]
        is_repetitive = (
            100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        failed = (n_words < rules.min_words) | is_repetitive
        return (
            metrics.dropFields("score")
            .withField("base_failed", failed)
            .withField("kept", ~failed & (score >= rules.min_score))
            .withField("score", score)
        )

    return bind(_bind_words_and_hashes(text, compute_metrics), apply_rules)


def _bind_words_and_hashes(
    text: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to a text's words and their hashes, evaluating each only once."""

    def with_hashes(tokens: Column) -> Column:
        return bind(
            F.transform(tokens, lambda token: F.xxhash64(token)), partial(func, tokens)
        )

    return bind(words(text), with_hashes)


def _ngram_hashes(tokens: Column, hashes: Column) -> Column:
    return F.concat(
        hashes, _pair_hashes_at_gap(hashes, 1), F.transform(tokens, _suffix_hash)
    )


def _suffix_hash(token: Column) -> Column:
    """Hash a token's suffix. A separate hash function distinguishes it from an identical word."""
    return F.hash(F.substring(token, -SUFFIX_LENGTH, SUFFIX_LENGTH)).cast("long")


def _pair_hash(first: Column, second: Column) -> Column:
    return F.shiftrightunsigned(first, 7).bitwiseXOR(second)


def _pair_hashes_at_gap(hashes: Column, gap: int) -> Column:
    """Return the `_pair_hash` of each hash and the one ``gap`` positions after it."""

    def hash_pairs(values: Column) -> Column:
        n_pairs = F.greatest(F.size(values) - gap, F.lit(0))
        return F.zip_with(
            F.slice(values, 1, n_pairs), F.slice(values, 1 + gap, n_pairs), _pair_hash
        )

    return bind(hashes, hash_pairs)


def _bucket(ngram: Column, n_buckets: int) -> Column:
    return F.pmod(ngram, F.lit(n_buckets))


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return bind(items, lambda values: F.size(values) - F.size(F.array_distinct(values)))


def _count_repeated_words(tokens: Column, hashes: Column) -> Column:
    """Count the words covered by duplicate windows.

    A hash check rules out most texts. For the rest, the windows are sorted and compared exactly.
    """

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["text"].isin(
                *(F.get(sorted_windows, i + step)["text"] for step in (-1, 1))
            )

        starts = F.filter(sorted_windows, is_duplicate)["start"]
        spans = F.transform(
            starts, lambda pos: F.array(*(pos + n for n in range(REPEAT_WINDOW)))
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    def build_window(_last_word: Column, start: Column) -> Column:
        text = F.concat_ws(" ", *(tokens[start + n] for n in range(REPEAT_WINDOW)))
        return F.struct(text.alias("text"), start.alias("start"))

    windows = F.transform(F.slice(tokens, REPEAT_WINDOW, F.size(tokens)), build_window)
    width = 1
    while width < REPEAT_WINDOW:
        gap = min(width, REPEAT_WINDOW - width)
        hashes = _pair_hashes_at_gap(hashes, gap)
        width = width + gap
    may_repeat = _count_duplicates(hashes) > 0
    return F.when(
        may_repeat, bind(F.sort_array(windows), count_covered_words)
    ).otherwise(0)

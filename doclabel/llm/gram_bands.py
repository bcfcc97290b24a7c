"""Join keys for similar lines: MinHash bands of character n-grams, as Spark expressions.

A line's n-grams are sorted by hash, and a band is ``rows`` consecutive values in that order. An
edit changes only the n-grams around it, so similar lines have many in common. For two lines with
Jaccard similarity ``s``, a band of one also occurs in the other with probability about
``s ** rows``.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.functions.logic import bind


class LengthTier(NamedTuple):
    """N-gram and band sizes for pairs whose longer line has at least ``min_length`` characters."""

    min_length: int
    gram: int
    rows: int


# N-gram size grows with line length: long lines share many short n-grams by chance, while a single
# edit can change all the long n-grams of a short line.
LENGTH_TIERS = (
    LengthTier(0, 2, 3),
    LengthTier(16, 3, 3),
    LengthTier(32, 4, 3),
    LengthTier(64, 5, 4),
    LengthTier(128, 6, 4),
)
# About one in SPACING hashes starts a band, so bands rarely overlap.
SPACING = 4
# UTF-32 is fixed-width, so an n-gram can be sliced without scanning the preceding characters.
CHAR_BYTES = 4
# Number of permutations sorted outside a lambda. Inside one, Spark sorts boxed values, which is slow.
PLAIN_ORDERS = 5


def band_keys(lines: DataFrame, n_bands: int, min_similarity: float) -> DataFrame:
    """Replace ``text`` with ``bucket``, returning one row per band key.

    Each line gets about ``n_bands`` keys for its own length tier, and as many for each longer tier
    that could contain a similar line.
    """
    other_cols = [name for name in lines.columns if name != "text"]
    n_starts = n_bands * SPACING
    band_size = F.col("rows")
    hashes = F.col("order")
    band = [
        F.when(band_size > i, hashes[F.col("at") + i])
        for i in range(max(tier.rows for tier in LENGTH_TIERS))
    ]
    return (
        lines.select(
            "*", F.inline(_candidate_length_tiers(F.length("text"), min_similarity))
        )
        .select(
            *other_cols,
            "rows",
            _char_ngram_hashes(F.col("text"), F.col("gram")).alias("grams")
        )
        .select(
            *other_cols,
            "rows",
            _order_ngrams_by_hash(F.col("grams"), band_size + n_starts).alias("order")
        )
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(n_starts - 1))).alias("at"))
        # With plain equality, Spark would infer a not-null filter and recompute the sort for it.
        .filter((F.get(hashes, "at") % SPACING).eqNullSafe(0))
        .select(*other_cols, F.xxhash64(*band).alias("bucket"))
    )


def _candidate_length_tiers(length: Column, min_similarity: float) -> Column:
    tiers = []
    for tier, next_tier in zip(LENGTH_TIERS, (*LENGTH_TIERS[1:], None)):
        is_eligible = length >= int(tier.min_length * min_similarity)
        if next_tier:
            is_eligible &= length < next_tier.min_length
        sizes = F.struct(F.lit(tier.gram).alias("gram"), F.lit(tier.rows).alias("rows"))
        tiers.append(F.when(is_eligible, sizes))
    return F.array_compact(F.array(*tiers))


def _char_ngram_hashes(text: Column, ngram_size: Column) -> Column:
    """Return distinct n-gram hashes. Padding puts every character in equally many n-grams."""
    padding = F.repeat(F.lit(" "), ngram_size - 1)
    width = ngram_size * CHAR_BYTES

    def hash_ngrams(encoded: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(encoded) - width + 1, F.lit(CHAR_BYTES))
        return F.transform(
            starts, lambda start: F.xxhash64(F.substring(encoded, start, width))
        )

    return F.array_distinct(
        bind(F.encode(F.concat(padding, text, padding), "UTF-32"), hash_ngrams)
    )


def _order_ngrams_by_hash(ngrams: Column, n_required: Column) -> Column:
    """Sort n-grams by hash, concatenating independent permutations if the line has too few."""

    def permute(seed: Column) -> Column:
        return F.sort_array(F.transform(ngrams, lambda ngram: F.xxhash64(seed, ngram)))

    *seeds, next_seed = (
        F.lit(seed).cast("long") for seed in range(1, PLAIN_ORDERS + 2)
    )
    n_permutations = F.ceil(n_required / F.size(ngrams))
    permutations = [(seed, permute(seed)) for seed in seeds]
    permutations.append(
        (
            next_seed,
            F.flatten(F.transform(F.sequence(next_seed, n_permutations), permute)),
        )
    )
    return F.concat(
        *(
            F.when(n_permutations >= seed, hashes).otherwise(F.array())
            for seed, hashes in permutations
        )
    )

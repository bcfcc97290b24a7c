"""Spark expressions for SimHash fingerprints and edit similarity of lines."""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.functions.logic import bind, integer_divide
from doclabel.llm.documents import words as split_at_spaces

BITS = 64
TOKEN = r"[\p{L}\p{M}]+"
NOT_ASCII = r"\P{ASCII}"
# Matches token separators, skipping those that are already a single space.
GAP = r"(?![a-z]| [a-z])[^\p{L}\p{M}]+"
# Words are weighted by length, up to this cap, to down-weight common short words.
MAX_WEIGHT = 6
# With fewer words, one could determine every bit and put dissimilar lines in the same bucket.
# Near-duplicates of such lines are found through the character n-gram MinHash bands instead.
MIN_FEATURES = 4
# Each sum packs the votes for four bits into 16-bit lanes of a long, which caps the feature count.
LANE_BITS = 16
LANE_MASK = 0x0001_0001_0001_0001
MAX_FEATURES_PER_LANE = (2 ** (LANE_BITS - 1) - 1) // MAX_WEIGHT
# A shared word of this length is almost always a valid alignment point for two similar lines.
ANCHOR_LENGTH = 8
# Comparing fixed-length chunks takes linear time, which pays off for texts of several chunks.
PART_LENGTH = 512
LONG_LENGTH = 4 * PART_LENGTH
# Unrelated lines rarely share a segment of the shortest length at nearly the same position.
SEGMENT_LENGTHS = (4, 5, 6, 8, 12, 32)
# Shorter segments need more searches, but more of them fit in a line.
FINE_SEGMENT_LENGTHS = (2, 3, *SEGMENT_LENGTHS)
# Lines up to this length often collide, so their text is kept to reject false positives early.
SHORT_LENGTH = 64


@dataclass(frozen=True)
class LineMatcher:
    """Near-duplicate matching criteria for normalised lines.

    Two lines match if ``1 - edit_distance / longer_length`` is at least ``min_similarity``. They
    are a candidate pair if their SimHashes, split into ``blocks``, agree in all but ``radius``
    blocks, which is guaranteed within Hamming distance ``radius``. Most similar lines exceed that
    distance, so lines that share any of ``bands`` character n-gram MinHash bands are candidates too.
    The default is tuned for a similarity of 0.8. More bands improve recall but add join keys.
    """

    min_similarity: float = 0.8
    blocks: int = 4
    radius: int = 2
    bands: int = 64

    def __post_init__(self):
        if not (
            0 <= self.radius < self.blocks <= BITS and 0 <= self.min_similarity <= 1
        ):
            raise ValueError(
                "need 0 <= radius < blocks <= 64 and 0 <= min_similarity <= 1"
            )
        if self.bands < 1:
            raise ValueError("need bands >= 1")

    def masks(self) -> list[int]:
        """Return a signed long bit mask for each combination of ``blocks - radius`` blocks."""
        bounds = [BITS * block // self.blocks for block in range(self.blocks + 1)]
        block_masks = [(1 << end) - (1 << start) for start, end in pairwise(bounds)]
        masks = map(sum, combinations(block_masks, self.blocks - self.radius))
        return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]

    def buckets(self, simhash: Column) -> Column:
        """Return the join keys for a fingerprint."""
        masks = [F.lit(mask).cast("long") for mask in self.masks()]
        return F.array(*(F.xxhash64(mask, simhash.bitwiseAND(mask)) for mask in masks))

    def may_match(self, a: Column, b: Column) -> Column:
        """Prefilter a pair using only ``length`` and ``short_text``, with no false negatives."""
        limit = self.max_edits(a["length"], b["length"])
        is_long = F.greatest(a["length"], b["length"]) > SHORT_LENGTH
        lacks_text = is_long | a["short_text"].isNull() | b["short_text"].isNull()
        within_limit = (
            F.call_function("levenshtein", a["short_text"], b["short_text"], limit) >= 0
        )
        return (F.abs(a["length"] - b["length"]) <= limit) & (lacks_text | within_limit)

    def are_similar(self, a: Column, b: Column) -> Column:
        """Check whether two normalised lines meet ``min_similarity``.

        Common leading and trailing words are stripped first. An upper bound on the edit distance
        then accepts most similar pairs, and a lower bound rejects most dissimilar ones. Only the
        remaining pairs need the exact distance, which takes quadratic time.
        """

        def is_within_limit(pair: Column, limit: Column) -> Column:
            texts = [F.concat_ws("", pair[side]) for side in (0, 1)]
            return (
                F.when(_edit_bound_by_anchors(pair[0], pair[1], limit) <= limit, True)
                .when(
                    _is_long(*texts) & (_edit_bound_by_even_parts(*texts) <= limit),
                    True,
                )
                .when(
                    _has_too_many_missing_segments(*texts, limit, FINE_SEGMENT_LENGTHS),
                    False,
                )
                .otherwise(F.call_function("levenshtein", *texts, limit) >= 0)
            )

        spaced_words = [F.split(F.concat(F.lit(" "), line), "(?= )") for line in (a, b)]
        trimmed = bind(
            bind(F.array(*spaced_words), _drop_common_prefix_and_reverse),
            _drop_common_prefix_and_reverse,
        )
        max_edits = self.max_edits(F.length(a), F.length(b))
        return bind(
            max_edits, lambda limit: bind(trimmed, lambda x: is_within_limit(x, limit))
        )

    def are_within_limit(self, a: Column, b: Column) -> Column:
        """Equivalent to `are_similar`, but faster on dissimilar lines and slower on similar ones."""
        limit = self.max_edits(F.length(a), F.length(b))
        is_dissimilar = bind(
            limit, lambda n: _has_too_many_missing_segments(a, b, n, SEGMENT_LENGTHS)
        )
        return F.when(is_dissimilar, False).otherwise(self.are_similar(a, b))

    def max_edits(self, a_length: Column, b_length: Column) -> Column:
        max_edit_ratio = F.lit(1 - self.min_similarity).cast("decimal(7, 6)")
        # Use fixed-point integers to avoid slow decimal arithmetic on every pair.
        ratio_ppm = (max_edit_ratio * 10**6).cast("long")
        return integer_divide(F.greatest(a_length, b_length) * ratio_ppm, 10**6).cast(
            "int"
        )


def normalise_line(line: Column) -> Column:
    """Lowercase a line and join its runs of letters with single spaces, dropping everything else.

    Lines with digits but no letters only have their whitespace normalised.
    """
    is_numeric = ~line.rlike(TOKEN) & line.rlike(r"\p{N}")
    letter_runs = F.trim(F.regexp_replace(F.lower(line), GAP, " "))
    return F.when(is_numeric, F.concat_ws(" ", split_at_spaces(line))).otherwise(
        letter_runs
    )


def fingerprint_lines(lines: DataFrame) -> DataFrame:
    """Replace ``words`` with a ``line`` struct: ``digest``, ``simhash``, ``length``, ``short_text``.

    The features are the distinct words, or the whole line if it has fewer than `MIN_FEATURES`.
    Lines without words are dropped. The remaining columns must form a unique key.
    """
    key_cols = [name for name in lines.columns if name != "words"]
    n_features = F.size("features")
    weight = F.col("weight")
    # Lines with too few or too many features pass through the aggregation as one precomputed hash.
    precomputed_hash = F.when(n_features < MIN_FEATURES, F.col("digest")).when(
        n_features > MAX_FEATURES_PER_LANE, _simhash_bit_by_bit(F.col("features"))
    )
    features = F.when(F.col("ready").isNull(), F.col("features")).otherwise(
        F.slice("features", 1, 1)
    )
    short_text = F.when(F.col("length") <= SHORT_LENGTH, F.col("joined")).otherwise("")
    group_cols = [*key_cols, "digest", "length", "short_text"]

    # Adding this bias sets a lane's second-highest bit if and only if its votes are a majority.
    majority_bit = LANE_BITS - 2
    bias = (2**majority_bit - 1 - F.shiftright(F.sum(weight), 1)) * LANE_MASK

    def aggregate_votes(shift: int) -> Column:
        votes = F.sum(
            F.shiftrightunsigned("hash", shift).bitwiseAND(LANE_MASK) * weight
        )
        return F.shiftleft(
            F.shiftright(votes + bias, majority_bit).bitwiseAND(LANE_MASK), shift
        )

    return (
        lines.withColumn("joined", F.concat_ws(" ", "words"))
        .withColumn("features", F.array_distinct("words"))
        .withColumns({"digest": F.xxhash64("joined"), "length": F.length("joined")})
        .withColumns({"ready": precomputed_hash, "short_text": short_text})
        .select(*group_cols, "ready", F.explode(features).alias("feature"))
        .withColumn("hash", F.coalesce("ready", F.xxhash64("feature")))
        .withColumn("weight", _weight(F.col("feature")))
        .groupBy(*group_cols)
        .agg(
            reduce(_bitwise_or, map(aggregate_votes, range(LANE_BITS))).alias("simhash")
        )
        .select(
            *key_cols,
            F.struct("digest", "simhash", "length", "short_text").alias("line"),
        )
    )


def _weight(feature: Column) -> Column:
    return F.least(F.octet_length(feature), F.lit(MAX_WEIGHT)).cast("long")


def _bitwise_or(a: Column, b: Column) -> Column:
    return a.bitwiseOR(b)


def _simhash_bit_by_bit(features: Column) -> Column:
    """Compute the same SimHash one bit at a time: much slower, but with no feature count limit."""
    zero = F.lit(0).cast("long")

    def compute_bit(bit: Column) -> Column:
        def add_vote(votes: Column, feature: Column) -> Column:
            return votes + (2 * F.bit_get(F.xxhash64(feature), bit) - 1) * _weight(
                feature
            )

        is_set = F.aggregate(features, zero, add_vote) > 0
        return F.call_function("shiftleft", is_set.cast("long"), bit)

    bits = F.transform(F.sequence(F.lit(0), F.lit(BITS - 1)), compute_bit)
    return F.aggregate(bits, zero, _bitwise_or)


def _has_too_many_missing_segments(
    a: Column, b: Column, limit: Column, lengths: tuple[int, ...]
) -> Column:
    """Check if over ``limit`` disjoint segments of the longer line lack a nearby match in the other.

    ``limit`` edits bound how far a segment can shift, and each edit breaks at most one segment, so
    this is never true for lines within the limit. Each segment starts where the previous one ends
    and uses the first of ``lengths`` with no match. If every length matches, the result is false.
    """

    def search(line: Column, other: Column) -> Column:
        def skip_missing_segment(pos: Column, _: Column) -> Column:
            end = F.lit(None)
            for length in reversed(lengths):
                segment = F.substring(line, pos, length).cast("string")
                search_window = F.substring(other, pos, limit + length).cast("string")
                end = F.call_function(
                    "if", search_window.contains(segment), end, pos + length
                )
            return end

        return F.aggregate(
            F.sequence(F.lit(0), limit), F.lit(1), skip_missing_segment
        ).isNotNull()

    def search_longer(pair: Column) -> Column:
        length_diff = F.length(pair[0]) - F.length(pair[1])
        longer = pair[(length_diff < 0).cast("int")]
        shorter = pair[(length_diff >= 0).cast("int")]
        padding = F.repeat(
            F.lit("\n"), F.shiftright(limit + F.abs(length_diff), 1)
        ).cast("binary")
        return F.zip_with(F.array(longer), F.array(F.concat(padding, shorter)), search)[
            0
        ]

    return bind(
        F.array(to_single_byte_chars(a), to_single_byte_chars(b)), search_longer
    )


def to_single_byte_chars(text: Column) -> Column:
    """Cast text to binary for random-access slicing, replacing non-ASCII characters with ``?``."""
    is_ascii = F.length(text) == F.octet_length(text)
    return (
        F.when(is_ascii, text)
        .otherwise(F.regexp_replace(text, NOT_ASCII, "?"))
        .cast("binary")
    )


def _is_long(a: Column, b: Column) -> Column:
    return F.greatest(F.length(a), F.length(b)) > LONG_LENGTH


def _edit_bound_by_even_parts(a: Column, b: Column) -> Column:
    """Upper-bound the edit distance by splitting both texts evenly and summing chunk distances."""

    def sum_distances(pair: Column) -> Column:
        n_chunks = F.ceil(
            F.greatest(F.length(pair[0]), F.length(pair[1]), F.lit(1)) / PART_LENGTH
        )

        def get_chunk(text: Column, index: Column) -> Column:
            start, end = (
                integer_divide(F.length(text) * n, n_chunks) for n in (index - 1, index)
            )
            return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))

        def add_distance(acc: Column, index: Column) -> Column:
            return acc + F.levenshtein(
                get_chunk(pair[0], index), get_chunk(pair[1], index)
            )

        return F.aggregate(F.sequence(F.lit(1), n_chunks), F.lit(0), add_distance)

    return bind(F.array(a, b), sum_distances)


def _edit_bound_by_anchors(a_words: Column, b_words: Column, limit: Column) -> Column:
    """Split both lines at long shared words and sum the edit distances of corresponding chunks.

    Any choice of split points gives a valid edit sequence, so the sum is an upper bound. A chunk
    comparison exits early once it exceeds ``limit``, in which case the sum exceeds it too.
    """

    def split_chunks(words: Column, other_words: Column) -> Column:
        def mark_anchor(word: Column) -> Column:
            is_anchor = (F.octet_length(word) > ANCHOR_LENGTH) & F.array_contains(
                other_words, word
            )
            return F.when(is_anchor, F.concat(F.lit("\n"), word)).otherwise(word)

        return F.split(F.concat_ws("", F.transform(words, mark_anchor)), "\n")

    def distance(a: Column, b: Column) -> Column:
        a = F.coalesce(a, F.lit(""))
        b = F.coalesce(b, F.lit(""))
        # levenshtein returns -1 above the limit, which pmod maps to limit + 1.
        edits = F.pmod(F.call_function("levenshtein", a, b, limit), limit + 2)
        return (
            F.when(a == b, 0)
            .when(_is_long(a, b), _edit_bound_by_even_parts(a, b))
            .otherwise(edits)
        )

    distances = F.zip_with(
        split_chunks(a_words, b_words), split_chunks(b_words, a_words), distance
    )
    return F.aggregate(distances, F.lit(0), lambda acc, edits: acc + edits)


def _drop_common_prefix_and_reverse(pair: Column) -> Column:
    """Drop the common prefix of two arrays and reverse the remainder of each."""
    is_equal = F.zip_with(pair[0], pair[1], lambda a, b: a.eqNullSafe(b))
    start = F.greatest(F.array_position(is_equal, False), F.lit(1)).cast("int")
    return bind(
        start,
        lambda pos: F.transform(pair, lambda x: F.reverse(F.slice(x, pos, F.size(x)))),
    )

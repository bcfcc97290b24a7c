"""Compact line sketches for bucketing, and a candidate pair prefilter that needs only the sketches.

Short lines often collide in a bucket by chance. Each character is hashed to a few bits, and each
bit position is packed across all characters into one long, a bit plane. A few bitwise operations
on the planes then compare all character positions at once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.functions.logic import bind
from doclabel.llm.simhash import BITS, SHORT_LENGTH, LineMatcher

BIT_PLANES = ("plane_0", "plane_1", "plane_2", "plane_3")
PLANE_LENGTH = min(BITS, SHORT_LENGTH)
# Text up to this length stays in the sketch: it is no larger than its planes and cheap to compare.
SPELLED_LENGTH = 32
# Below this threshold, bit planes prune too few pairs to replace the text.
MIN_SIMILARITY = 0.75


def build_line_sketch(line: Column, matcher: LineMatcher) -> Column:
    """Reduce a fingerprinted line to its ``digest`` and the fields `prefilter_pairs` needs."""
    base_sketch = line.dropFields("simhash")
    text = line["short_text"]
    length = line["length"]
    if matcher.min_similarity < MIN_SIMILARITY:
        return base_sketch
    sketch = base_sketch.withField("short_text", F.when(length <= SPELLED_LENGTH, text))
    return sketch.withField(
        "planes", F.when(length <= PLANE_LENGTH, _encode_bit_planes(text))
    )


def prefilter_pairs(pairs: DataFrame, matcher: LineMatcher) -> DataFrame:
    """Drop pairs whose sketches ``a`` and ``b`` rule out a match, with no false negatives."""
    a, b = F.col("a"), F.col("b")
    pairs = pairs.filter(matcher.may_match(a, b))
    if matcher.min_similarity < MIN_SIMILARITY:
        return pairs

    # The threshold has six decimals of precision, so it may be rounded down.
    max_edits = int((1 - matcher.min_similarity + 1e-6) * PLANE_LENGTH)
    # With both lines centred, a character shifts by at most half the edit count, rounded up.
    n_missing = _count_missing_bigrams(reach=(max_edits + 1) // 2)
    # Each edit affects at most two bigrams.
    is_within_bound = n_missing <= 2 * matcher.max_edits(a["length"], b["length"])
    is_candidate = a["planes"].isNull() | b["planes"].isNull() | is_within_bound
    planes = {
        f"{side}_{name}": F.coalesce(F.col(side)["planes"][name], F.lit(0))
        for side in "ab"
        for name in BIT_PLANES
    }
    # A plain filter would be pushed into the join and re-extract the planes for every operation.
    explode_filter = F.explode(F.when(is_candidate, F.array(F.lit(True))))
    return (
        pairs.withColumns(planes)
        .withColumn("stays", explode_filter)
        .select(*pairs.columns)
    )


def _encode_bit_planes(text: Column) -> Column:
    """Encode a line as bit planes, centred and zero-padded on both sides."""

    def pack_plane(hashes: Column, bit_index: int) -> Column:
        def append_bit(acc: Column, char_hash: Column) -> Column:
            return F.shiftleft(acc, 1).bitwiseOR(
                F.shiftright(char_hash, bit_index).bitwiseAND(1)
            )

        bits = F.aggregate(hashes, F.lit(0).cast("long"), append_bit)
        return F.call_function(
            "shiftleft", bits, F.shiftright(BITS - F.size(hashes), 1)
        )

    positions = F.sequence(F.lit(1), F.length(text))
    hashes = F.transform(positions, lambda pos: F.xxhash64(F.substring(text, pos, 1)))
    return bind(
        hashes,
        lambda x: F.struct(
            *(pack_plane(x, n).alias(p) for n, p in enumerate(BIT_PLANES))
        ),
    )


def _count_missing_bigrams(reach: int) -> Column:
    """Count the character bigrams of ``a`` with no match in ``b`` within ``reach`` positions."""

    def mismatch_mask(offset: int) -> Column:
        shift = F.shiftleft if offset > 0 else F.shiftrightunsigned
        diffs = (
            F.col(f"a_{p}").bitwiseXOR(shift(f"b_{p}", abs(offset))) for p in BIT_PLANES
        )
        char_mask = reduce(lambda x, y: x.bitwiseOR(y), diffs)
        return char_mask.bitwiseOR(F.shiftrightunsigned(char_mask, 1))

    masks = map(mismatch_mask, range(-reach, reach + 1))
    return F.bit_count(reduce(lambda x, y: x.bitwiseAND(y), masks))

"""A lower bound on the edit distance between two lines, based on their shared segments.

The longer line is split into segments. Each edit changes at most one segment and shifts others by
at most one position. With ``n`` segments, ``k`` edits therefore leave ``n - k`` intact segments
that have no more edits than segments on either side. These appear nearby in the other line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.llm.simhash import LineMatcher, to_single_byte_chars

SEGMENT_LENGTH = 4
TEXT_COLS = ("a_text", "b_text")


def filter_by_shared_segments(
    pairs: DataFrame, matcher: LineMatcher, is_doubtful: Column
) -> DataFrame:
    """Drop ``is_doubtful`` pairs whose ``a_text`` and ``b_text`` share too few segments to match.

    The remaining columns must form a unique key. If ``pairs`` is partitioned by one of them, no
    shuffle is needed. Segments are exploded into rows because Spark uses codegen for row
    expressions but interprets higher-order array functions.
    """
    key_cols = [name for name in pairs.columns if name not in TEXT_COLS]
    max_edits, len_diff, n_segments, n_before = map(
        F.col, ("limit", "surplus", "n_pieces", "n_before")
    )
    pos = n_before * SEGMENT_LENGTH + 1
    n_after = n_segments - n_before - 1
    lookback = F.least(
        n_before, n_after + len_diff, F.shiftright(max_edits + len_diff, 1)
    )
    lookahead = F.least(
        n_before, n_after - len_diff, F.shiftright(max_edits - len_diff, 1)
    )
    segment = F.substring("longer", pos, SEGMENT_LENGTH).cast("string")
    window = F.substring(
        "shorter", pos - lookback, lookback + lookahead + SEGMENT_LENGTH
    ).cast("string")
    # Keep this non-nullable, or Spark would push down a null check that converts the texts again.
    n_needed = F.coalesce(F.when(is_doubtful, n_segments - max_edits), F.lit(0))
    last_index = F.when(F.col("n_needed") > 0, n_segments - 1).otherwise(-1)
    # A sentinel row at index -1 preserves the texts through the aggregation.
    is_sentinel = n_before < 0
    return (
        _add_length_columns(pairs, matcher)
        .withColumn("n_needed", n_needed)
        .withColumn("n_before", F.explode(F.sequence(F.lit(-1), last_index)))
        .filter(is_sentinel | window.contains(segment))
        .withColumns({name: F.when(is_sentinel, F.col(name)) for name in TEXT_COLS})
        .groupBy(*key_cols, "n_needed")
        .agg(
            (F.count("*") - 1).alias("n_found"),
            *(F.max(name).alias(name) for name in TEXT_COLS),
        )
        .filter(F.col("n_found") >= F.col("n_needed"))
        .select(*pairs.columns)
    )


def _add_length_columns(pairs: DataFrame, matcher: LineMatcher) -> DataFrame:
    a, b = F.col("a_bytes"), F.col("b_bytes")
    len_diff = F.length(a) - F.length(b)
    byte_cols = {
        f"{side}_bytes": to_single_byte_chars(F.col(f"{side}_text")) for side in "ab"
    }
    return pairs.withColumns(byte_cols).withColumns(
        {
            "longer": F.when(len_diff >= 0, a).otherwise(b),
            "shorter": F.when(len_diff >= 0, b).otherwise(a),
            "surplus": F.abs(len_diff),
            "limit": matcher.max_edits(F.length(a), F.length(b)),
            "n_pieces": (F.greatest(F.length(a), F.length(b)) / SEGMENT_LENGTH).cast(
                "int"
            ),
        }
    )

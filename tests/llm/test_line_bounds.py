import random

import pytest
from pyspark.sql import functions as F

from doclabel.execution import create_local_dataframe
from doclabel.llm.outlines import build_line_sketch, prefilter_pairs
from doclabel.llm.shared_pieces import filter_by_shared_segments
from doclabel.llm.simhash import SHORT_LENGTH, LineMatcher
from doclabel.llm.staging import scratch_tables
from tests.llm.corpora import get_physical_plan, generate_text

SCHEMA = "n int, a_text string, b_text string"


def make_pairs_near_threshold(percent: int) -> list[tuple[str, str]]:
    # The lines and their typos are synthetic test data.
    rng, pairs = random.Random(percent), []
    for length in [*range(1, 71), 100, 255]:
        line = generate_text(length, 70)[:length]
        max_edits = length * (100 - percent) // 100
        for n_edits in [max_edits, max_edits + 1] * 5:
            chars = list(line)
            for i in sorted(rng.sample(range(length), n_edits), reverse=True):
                chars[i : i + rng.randint(0, 1)] = rng.choice(
                    ["", "x", "之", "\U00020000"]
                )
            pairs.append((line, "".join(chars) or "x"))
        # Worst case for the filters: shift the text up to the edit limit and spread out the remaining edits.
        for shift in range(max_edits + 1):
            for n_appended, step in [
                (0, 2),
                (0, 4),
                (min(shift, max_edits - shift), 4),
                (max_edits - shift, 4),
            ]:
                for direction in (1, -1):
                    chars = list(line[::direction][shift:] + "x" * n_appended)
                    for i in range(max_edits - shift - n_appended):
                        chars[step * (i + 1) % len(chars)] = "y"
                    pairs.append((line, "".join(chars)[::direction]))
    return pairs + [(b, a) for a, b in pairs]


def make_pairs_df(spark, pairs):
    return create_local_dataframe(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], SCHEMA
    )


def get_ids_passing_prefilter(pairs_df, matcher: LineMatcher) -> set[int]:
    def build_sketch(col_name: str):
        length = F.length(col_name)
        short_text = (
            F.when(length <= SHORT_LENGTH, F.col(col_name))
            .otherwise("")
            .alias("short_text")
        )
        line = F.struct(F.lit(0).alias("simhash"), length.alias("length"), short_text)
        return build_line_sketch(line, matcher)

    with scratch_tables(pairs_df.sparkSession, "test") as materialize:
        sketches_df = materialize(
            pairs_df.select(
                "n", *(build_sketch(f"{side}_text").alias(side) for side in "ab")
            )
        )
        return {
            row.n for row in prefilter_pairs(sketches_df, matcher).select("n").collect()
        }


@pytest.mark.parametrize("percent", [60, 75, 80, 90, 100])
def test_filters_have_no_false_negatives(spark, percent):
    matcher = LineMatcher(percent / 100)
    pairs_df = make_pairs_df(spark, make_pairs_near_threshold(percent))
    max_length = F.greatest(F.length("a_text"), F.length("b_text"))
    is_similar = 100 * F.levenshtein("a_text", "b_text") <= (100 - percent) * max_length
    similar_pairs = set(pairs_df.filter(is_similar).collect())
    assert len(similar_pairs) > 1000
    assert {row.n for row in similar_pairs} <= get_ids_passing_prefilter(
        pairs_df, matcher
    )
    assert similar_pairs <= set(
        filter_by_shared_segments(pairs_df, matcher, F.lit(True)).collect()
    )


def test_prefilter_rejects_unrelated_short_lines(spark):
    pairs = [
        (
            generate_text(n, 20)[: 10 + n % 55],
            generate_text(n + 1000, 20)[: 10 + n % 55],
        )
        for n in range(550)
    ]
    assert (
        len(get_ids_passing_prefilter(make_pairs_df(spark, pairs), LineMatcher()))
        < len(pairs) / 50
    )


def test_segment_filter_drops_only_flagged_pairs_without_extra_shuffle(spark):
    pairs = [
        (generate_text(n, 90)[:300], generate_text(n + 1000, 90)[:300])
        for n in range(100)
    ]
    pairs_df = make_pairs_df(spark, pairs).repartition("n")
    filtered_df = filter_by_shared_segments(
        pairs_df, LineMatcher(), is_doubtful=F.col("n") >= 3
    )
    assert get_physical_plan(filtered_df).count("Exchange") == 1
    assert sorted(map(tuple, filtered_df.collect())) == [
        (n, *pairs[n]) for n in range(3)
    ]

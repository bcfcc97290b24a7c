import random

import pytest

from doclabel.llm import queries, queries_sql
from doclabel.llm.substring_dedup import WindowConfig, remove_repeated_passages
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words
from tests.support import assert_matches_sql, assert_same_rows


def brute_force_dedup(rows, width: int) -> list[tuple]:
    def get_sliding_windows(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    first_doc_id, result = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for window in get_sliding_windows(split_words(text)):
            first_doc_id.setdefault(window, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        candidates = [] if doc_id is None else enumerate(get_sliding_windows(words))
        removed_positions = {
            i + n
            for i, window in candidates
            if first_doc_id[window] < doc_id
            for n in range(width)
        }
        kept_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        result.append(
            (
                doc_id,
                kept_words,
                len(words),
                len(removed_positions),
                sorted(removed_positions),
            )
        )
    return result


def compare_with_brute_force(spark, rows, windows: WindowConfig) -> dict:
    result = remove_repeated_passages(documents(spark, rows), windows).collect()
    actual = [
        (
            doc_id,
            split_words(text),
            n_words,
            n_removed,
            [i for span in spans for i in range(*span)],
        )
        for doc_id, text, n_words, n_removed, spans in result
    ]
    assert_same_rows(actual, brute_force_dedup(rows, windows.width))
    return {row.doc_id: row for row in result}


def test_handles_edge_cases_and_passages_at_minimum_length(spark, no_broadcasts):
    passage = generate_text(20, 50)
    rows = make_edge_case_rows() + [
        (20, f"{generate_text(21, 30)} {passage} {passage}"),
        (21, f"before\n{passage.replace(' ', chr(9))}\nafter  all"),
        (22, passage.rsplit(" ", 1)[0] + " differs"),
        (23, "again " * 200),
        (6, generate_text(6, 60) + " same id"),
    ]
    result = compare_with_brute_force(spark, rows, WindowConfig())
    assert [result[doc_id].n_removed for doc_id in (20, 21, 22, 23)] == [0, 50, 0, 200]
    assert result[21].text == "before\nafter  all"


@pytest.mark.parametrize("bucket_strings", [3, 10_000])
def test_handles_hot_buckets_with_overlapping_windows(spark, bucket_strings):
    rng = random.Random(3)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 60)))) for n in range(80)]
    result = compare_with_brute_force(spark, rows, WindowConfig(8, 2, bucket_strings))
    assert any(0 < row.n_removed < row.n_words for row in result.values())


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_sql_on_sample_data(spark, data_dir):
    result = queries.repeated_passages(spark, data_dir)
    assert_matches_sql(result, data_dir, queries_sql.REPEATED_PASSAGES)

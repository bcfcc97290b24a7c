import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from doclabel.llm import exact_dedup, queries, queries_sql
from doclabel.llm.exact_dedup import (
    Chunker,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_matches_sql, assert_same_rows, rows_of

ROWS = make_edge_case_rows() + [
    *((100 + n, "a large group") for n in range(60)),
    *((200 + n, f"{n % 20}.") for n in range(30)),
    (301, "first. second."),
    (302, " second.first."),
    (303, "first. second. "),
    (304, "First. second."),
]


def compute_expected_results(rows) -> list[tuple]:
    groups, result = defaultdict(list), []
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        result += [
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        ]
    return result


def test_finds_duplicate_groups_in_edge_cases(spark, no_broadcasts):
    assert_same_rows(
        find_exact_duplicates(documents(spark, ROWS)), compute_expected_results(ROWS)
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100_000])
def test_handles_chunk_hash_collisions(
    spark, monkeypatch, no_broadcasts, broadcast_limit
):
    monkeypatch.setattr(exact_dedup, "MAX_BROADCAST_CHUNKS", broadcast_limit)
    colliding_chunker = Chunker(mean_clauses=1, hash_bits=1)
    assert_same_rows(
        find_exact_duplicates(documents(spark, ROWS), colliding_chunker),
        compute_expected_results(ROWS),
    )


def test_chunks_are_bounded_lossless_and_stable_after_insertion(spark):
    text = ". ".join(generate_text(n, 6) for n in range(400))
    texts = [
        text,
        "Put first. " + text,
        *(text or "" for _, text in make_edge_case_rows()),
    ]
    chunks_col = Chunker(mean_clauses=4, max_clauses=6).chunks(F.col("text"))
    chunks_by_doc = dict(
        rows_of(documents(spark, list(enumerate(texts))).select("doc_id", chunks_col))
    )
    assert ["".join(chunks_by_doc[n]) for n in range(len(texts))] == texts
    assert (
        max(len(chunk) for chunks in chunks_by_doc.values() for chunk in chunks)
        <= 6 * 257
    )
    assert len(chunks_by_doc[0]) > 50
    assert len(set(chunks_by_doc[1]) - set(chunks_by_doc[0])) <= 3


def test_keeps_one_full_row_per_distinct_text(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        (doc_id, digest)
        for doc_id, _, _, is_kept, digest in compute_expected_results(ROWS)
        if is_kept
    ]
    assert_same_rows(deduped_df.select("doc_id", F.sha2("text", 256)), expected)


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_sql_on_sample_data(spark, data_dir):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, data_dir),
        data_dir,
        queries_sql.EXACT_DUPLICATE_GROUPS,
    )

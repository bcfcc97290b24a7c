from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from doclabel.execution import create_local_dataframe
from doclabel.llm.sentence_pieces import DEFAULT_MODEL
from doclabel.llm.word_cache import resolve_tokenizer_path
from doclabel.sources.tables import read_table
from tests.llm.corpora import documents, make_edge_case_rows
from tests.llm.test_jaccard_join import brute_force_dedup
from tests.llm.test_quality import compute_expected_metrics
from tests.support import assert_same_rows, rows_of

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(None, DEFAULT_MODEL)
    )


def write_data_folder(spark, path, rows) -> str:
    documents(spark, rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels_df = create_local_dataframe(
        spark, [(None, 1, None)], "doc_id long, quality int, toxic int"
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path, library):
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], data_dir).write.parquet(f"{tmp_path}/{name}")
        stage_dfs.append(spark.read.parquet(f"{tmp_path}/{name}"))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed, encoded = map(rows_of, stage_dfs)

    assert (
        set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )
    assert len(filtered) > 0.8 * len(raw) and not any(
        compute_expected_metrics(row[1])[-1] for row in filtered
    )
    assert_same_rows(exact_deduped, {row[1]: row for row in sorted(filtered)}.values())
    cluster_ids = {
        cluster_id
        for _, cluster_id, _, _ in brute_force_dedup([row[:2] for row in exact_deduped])
    }
    assert sorted(row[0] for row in near_deduped) == sorted(cluster_ids)
    assert set(Counter(mixed).values()) == {1, 2}
    expected_tokens = [(row[0], library.encode(row[1])) for row in mixed]
    assert_same_rows(
        encoded, [(doc_id, tokens, len(tokens)) for doc_id, tokens in expected_tokens]
    )


def test_handles_edge_cases(spark, tmp_path, library):
    rows = [(*row, None) for row in make_edge_case_rows()]
    result = corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, rows)
    ).collect()
    expected = [make_edge_case_rows()[i] for i in (0, 4, 7, 8, 10, 17)]
    assert_same_rows(
        [(row.doc_id, library.decode(row.ids)) for row in result], expected
    )


def test_empty_input(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, []))
    assert (result.columns, result.count()) == (["doc_id", "ids", "n_tokens"], 0)

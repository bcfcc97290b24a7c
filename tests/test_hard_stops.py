"""Tests for idempotent reruns after a mid-write crash, and for out-of-order feeds."""

import shutil
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from doclabel import Corpus
from doclabel.execution import create_local_dataframe
from doclabel.models import NaiveBayes
from doclabel.plans import deliveries, deliveries_sql, inputs, production
from doclabel.workflows.corpus_updates import WorkingCorpus
from doclabel.workflows.model_selection import Run, replay_runs
from tests.support import assert_matches_sql, assert_same_rows

CORPUS = Corpus("id", "kind", ("text",))
OLDER = (1, "right", "older text", 1)
NEWER = (1, None, "newer text", 2)


@contextmanager
def killed_while_writing(folder: Path):
    """Simulate a crash between task commit and job commit on the first write under ``folder``."""

    def inject_crash(write):
        def write_then_crash(writer, path, **options):
            write(writer, path, **options)
            if Path(path).is_relative_to(folder):
                output_files = [
                    file for file in Path(path).iterdir() if "_SUCCESS" not in file.name
                ]
                task_dir = Path(
                    path, "_temporary/0/task_202501010000000000_0001_m_000000"
                )
                task_dir.mkdir(parents=True)
                for file in output_files:
                    shutil.move(file, task_dir)
                raise InterruptedError

        return write_then_crash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        for name in ("parquet", "text"):
            patch.setattr(
                DataFrameWriter, name, inject_crash(getattr(DataFrameWriter, name))
            )
        yield


def test_feed_scoring_is_idempotent_after_crash(spark, odd_dir, tmp_path):
    job = production.score_feed_with_saved_model
    with killed_while_writing(tmp_path / "scores"):
        job(spark, odd_dir, tmp_path)
    assert_same_rows(job(spark, odd_dir, tmp_path), job(spark, odd_dir), tolerance=1e-7)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (deliveries.ingest_csv_validated, deliveries_sql.VERDICTS_BY_FILE),
        (deliveries.stream_csv_ingest, deliveries_sql.PREPARED_TEXT),
    ],
    ids=["validated", "prepared"],
)
def test_csv_ingestion_is_idempotent_after_crash(spark, odd_dir, tmp_path, job, sql):
    with killed_while_writing(tmp_path / "inbox"):
        job(spark, odd_dir, tmp_path)
    assert_matches_sql(job(spark, odd_dir, tmp_path), odd_dir, sql)


def test_run_logging_is_idempotent_after_crash(spark, odd_dir, tmp_path):
    df = inputs.read_modelling_rows(spark, odd_dir)
    featurizer = inputs.featurizer(spark, odd_dir)
    args = (
        df,
        "leaning",
        featurizer,
        str(tmp_path / "log"),
        [Run(1, 80, [NaiveBayes()])],
    )
    with killed_while_writing(tmp_path / "log"):
        replay_runs(*args)
    assert_same_rows(replay_runs(*args).select("run", "model"), [(1, "naive_bayes")])


@pytest.fixture
def corpus(spark, tmp_path) -> WorkingCorpus:
    working_corpus = WorkingCorpus(spark, tmp_path, CORPUS, ["version"])
    rows = [(1, "center", "stored text"), (2, "left", "other text")]
    working_corpus.start_from(
        create_local_dataframe(spark, rows, "id int, kind string, text string")
    )
    return working_corpus


def make_feed_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "id int, kind string, text string, version int"
    )


@pytest.mark.parametrize(
    "feeds", [([OLDER], [OLDER, NEWER]), ([NEWER], [OLDER, NEWER]), ([NEWER], [OLDER])]
)
def test_merge_is_order_independent_and_preserves_original_files(
    spark, corpus, tmp_path, feeds
):
    original_files = set((tmp_path / "original").rglob("*"))
    for feed in feeds:
        corpus.merge(make_feed_df(spark, feed))
    expected = [
        (1, "center", "newer text", "updated"),
        (2, "left", "other text", "kept"),
    ]
    assert_same_rows(corpus.read(), expected)
    assert set((tmp_path / "original").rglob("*")) == original_files


def test_interrupted_merge_leaves_corpus_unchanged(spark, corpus, tmp_path):
    with killed_while_writing(tmp_path / "revisions"):
        corpus.merge(make_feed_df(spark, [NEWER]))
    assert corpus.read().filter("id = 1").first() == (
        1,
        "center",
        "stored text",
        "kept",
    )
    corpus.merge(make_feed_df(spark, [OLDER]))
    assert corpus.read().filter("id = 1").collect() == [
        (1, "right", "older text", "updated")
    ]

"""Streams give the batch result, whatever the batches, the order of arrival and the restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from doclabel.news import ARTICLE_SCHEMA, ARTICLES, AUDIT_NAMES, LEANINGS
from doclabel.plans import (
    deliveries,
    deliveries_sql,
    monitoring_sql,
    streams,
    streams_sql,
)
from doclabel.sources.tables import stream_table
from doclabel.sources.versions import VersionedTable
from doclabel.streaming import feed, ingest
from tests import odd_tables
from tests.support import assert_matches_sql, assert_same_rows

# Each job with the table that it follows and the statement of its result.
APPEND_JOBS = {
    deliveries.stream_csv_ingest: ("article_files", deliveries_sql.PREPARED_TEXT),
    deliveries.ingest_csv_validated: ("article_files", deliveries_sql.VERDICTS_BY_FILE),
    streams.stream_score_feed: ("article_feed", streams_sql.FEED_SCORES),
}
SNAPSHOT_JOBS = {
    streams.stream_feed_audit: ("article_feed", streams_sql.FEED_AUDIT),
    streams.stream_latest_versions: ("article_feed", streams_sql.LATEST_VERSIONS),
    streams.stream_idf_refresh: ("article_feed", streams_sql.FEED_IDF),
    streams.stream_running_metrics: ("prediction_log", streams_sql.MONTHLY_METRICS),
    streams.stream_prediction_drift: (
        "prediction_log",
        monitoring_sql.PREDICTION_DRIFT,
    ),
}
JOBS = APPEND_JOBS | SNAPSHOT_JOBS


class IncrementalSource:
    """A data folder in which one table arrives in parts."""

    def __init__(self, folder: Path, table: str, parts: int):
        tables = odd_tables.make_edge_case_tables()
        rows = tables.pop(table)
        self.path = odd_tables.write(folder, tables)
        self._table = table
        self._waiting = [rows[start::parts] for start in range(parts)]

    def deliver(self) -> None:
        file = Path(
            self.path, f"{self._table}.parquet", f"{len(self._waiting)}.parquet"
        )
        odd_tables.write_rows(file, self._table, self._waiting.pop())


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_restarts_take_only_what_is_new(spark, tmp_path, job):
    table, sql = JOBS[job]
    arrivals = IncrementalSource(tmp_path / "data", table, parts=3)
    for _ in range(3):
        arrivals.deliver()
        assert_matches_sql(
            job(spark, arrivals.path, tmp_path / "out"), arrivals.path, sql
        )
    assert_matches_sql(job(spark, arrivals.path, tmp_path / "out"), arrivals.path, sql)


@pytest.mark.parametrize("job", SNAPSHOT_JOBS, ids=lambda job: job.__name__)
def test_a_batch_that_was_written_but_not_committed_is_not_counted_twice(
    spark, tmp_path, monkeypatch, job
):
    table, sql = JOBS[job]
    arrivals = IncrementalSource(tmp_path / "data", table, parts=2)
    publish = VersionedTable.publish

    def publish_and_stop(*arguments):
        publish(*arguments)
        raise InterruptedError

    arrivals.deliver()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "publish", publish_and_stop)
        job(spark, arrivals.path, tmp_path / "out")
    arrivals.deliver()
    assert_matches_sql(job(spark, arrivals.path, tmp_path / "out"), arrivals.path, sql)


def test_a_running_job_keeps_only_its_two_newest_versions(spark, tmp_path):
    arrivals = IncrementalSource(tmp_path / "data", "article_feed", parts=4)
    for _ in range(4):
        arrivals.deliver()
    stream = stream_table(spark, arrivals.path, "article_feed", files_per_batch=1)
    job = feed.audit_feed(
        stream, str(tmp_path / "out"), ARTICLES, every="100 milliseconds"
    )
    job.query.processAllAvailable()
    assert job.query.isActive
    job.query.stop()
    daily = job.result().withColumnsRenamed(AUDIT_NAMES)
    assert_matches_sql(daily, arrivals.path, streams_sql.FEED_AUDIT)
    assert VersionedTable(spark, tmp_path / "out" / "table").committed() == [3, 4]


def test_rejected_records_are_kept_with_their_file_and_reason(spark, tmp_path):
    def record(**fields):
        return odd_tables.format_csv_record(
            fields.get(name) for name in ARTICLE_SCHEMA.names
        )

    # Made up for the test: one good record, then one for each reason to reject a record.
    lines = [
        odd_tables.format_csv_record(ARTICLE_SCHEMA.names),
        record(article_id=1, clean_title="kept", published_at="unknown"),
        "2,cut short",
        record(article_id="x", leaning="left", clean_title="two faults"),
        record(article_id=4, leaning="Center", clean_title="stray"),
        record(article_id=5, leaning="right", clean_title="  "),
    ]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "monday.csv").write_text("\n".join(lines))
    ingested = ingest.ingest_validated(
        spark, str(inbox), str(tmp_path / "out"), ARTICLE_SCHEMA, ARTICLES, LEANINGS
    ).result()

    accepted = ingest.get_accepted_records(ingested)
    assert accepted.schema == ARTICLE_SCHEMA
    assert_same_rows(
        accepted.select("article_id", "clean_title", "published_at"),
        [(1, "kept", None)],
    )
    rejected = ingest.get_quarantined_records(ingested)
    assert_same_rows(
        rejected.select("article_id", "reason", "malformed_record"),
        [
            (2, "malformed", "2,cut short"),
            (None, "bad_id", None),
            (4, "unknown_label", None),
            (5, "empty_text", None),
        ],
    )
    assert all(row.file_path.endswith("/monday.csv") for row in rejected.collect())

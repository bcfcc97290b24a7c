"""Streaming CSV ingestion. The checkpoint tracks processed files, so none is loaded twice."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doclabel.corpus import Corpus
from doclabel.functions.text import has_text
from doclabel.operators.prepare import prepare_text, select_columns
from doclabel.sources.csv_files import FILE_PATH_COL, MALFORMED_RECORD_COL, stream_csv
from doclabel.streaming.sinks import StreamJob, append_rows

ACCEPTED = "accepted"
# Validation verdicts in order of precedence. Each record gets the first that applies.
VERDICTS = ("malformed", "bad_id", "unknown_label", "empty_text", ACCEPTED)


def ingest_prepared_text(
    spark: SparkSession,
    csv_path: str,
    folder: str,
    schema: StructType,
    corpus: Corpus,
    every: str | None = None,
) -> StreamJob:
    """Append each record that has text to a table, with its text columns combined."""
    records = select_columns(stream_csv(spark, csv_path, schema), corpus)
    return append_rows(prepare_text(records, corpus.text_cols), folder, every)


def ingest_validated(
    spark: SparkSession,
    csv_path: str,
    folder: str,
    schema: StructType,
    corpus: Corpus,
    classes: Sequence[str],
    every: str | None = None,
) -> StreamJob:
    """Validate typed records and append them to a table partitioned by ``verdict``.

    All partitions are written in one pass and committed atomically, so a failure cannot leave a
    file's records in only some of them. Use `get_accepted_records` and `get_quarantined_records`
    to split the result.
    """
    records = stream_csv(spark, csv_path, schema, provenance=True)
    validated = records.withColumn("verdict", _validation_verdict(corpus, classes))
    return append_rows(validated, folder, every, partition_by=["verdict"])


def get_accepted_records(ingested: DataFrame) -> DataFrame:
    """Return the typed records that passed validation, without the ingestion metadata columns."""
    return ingested.filter(F.col("verdict") == ACCEPTED).drop(
        "verdict", FILE_PATH_COL, MALFORMED_RECORD_COL
    )


def get_quarantined_records(ingested: DataFrame) -> DataFrame:
    """Return the rejected records, each with its ``file_path`` and ``reason``."""
    return ingested.filter(F.col("verdict") != ACCEPTED).withColumnRenamed(
        "verdict", "reason"
    )


def count_verdicts_by_file(ingested: DataFrame) -> DataFrame:
    """Return ``n_records`` and a count per verdict for each ``file_path`` that has records."""
    return ingested.groupBy(FILE_PATH_COL).agg(
        F.count("*").alias("n_records"),
        *[
            F.count_if(F.col("verdict") == verdict).alias(f"n_{verdict}")
            for verdict in VERDICTS
        ],
    )


def _validation_verdict(corpus: Corpus, classes: Sequence[str]) -> Column:
    return (
        F.when(F.col(MALFORMED_RECORD_COL).isNotNull(), "malformed")
        .when(F.col(corpus.id_col).isNull(), "bad_id")
        .when(~F.col(corpus.label_col).isin(list(classes)), "unknown_label")
        .when(~has_text(corpus.text_cols), "empty_text")
        .otherwise(ACCEPTED)
    )

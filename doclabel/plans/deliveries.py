"""Jobs that process the raw CSV files archived in the ``article_files`` table, one file per row.

Each job first unpacks the archive into a shared directory, then reads it as a regular input
directory.
"""

from pyspark.sql import DataFrame, SparkSession

from doclabel.execution import materialise_bounded, repartition_small_scan
from doclabel.news import ARTICLE_SCHEMA, ARTICLES, AUDIT_NAMES, LEANINGS
from doclabel.plans import inputs
from doclabel.sources import archives, csv_files
from doclabel.sources.folders import new_shared_folder, scratch_folder
from doclabel.sources.outputs import Outputs
from doclabel.sources.tables import limit_listing_parallelism, read_table
from doclabel.streaming import ingest
from doclabel.workflows.csv_corpus import (
    audit_and_prepare,
    classify_csv,
    compare_csv,
    inspect_csv,
)


def read_multiline_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV records using the article schema."""
    folder = _unpack_article_files(
        spark, data_dir, new_shared_folder(spark, "csv").path
    )
    return csv_files.read_csv(spark, folder, ARTICLE_SCHEMA)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column names and types from the CSV files."""
    with scratch_folder(spark, "csv") as folder:
        column_types = csv_files.infer_column_types(
            spark, _unpack_article_files(spark, data_dir, folder)
        )
        return materialise_bounded(column_types, csv_files.MAX_COLUMNS, "the header")


def load_audit_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count records and missing values per leaning; write the ``prepared`` train/test text."""
    with scratch_folder(spark, "csv") as folder:
        records = csv_files.read_csv(
            spark, _unpack_article_files(spark, data_dir, folder), ARTICLE_SCHEMA
        )
        tables = audit_and_prepare(records, ARTICLES, Outputs(spark, output_dir))
    return tables["audit"].withColumnsRenamed(AUDIT_NAMES)


def classify_leaning_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a tuned, class-weighted classifier on the CSV files and report errors by leaning."""
    stop_words = inputs.featurizer(spark, data_dir).stop_words
    with scratch_folder(spark, "csv") as folder:
        _unpack_article_files(spark, data_dir, folder)
        return classify_csv(spark, folder, output_dir, stop_words=stop_words)


def compare_baselines_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline logistic regression and Naive Bayes on the CSVs at three split ratios."""
    stop_words = inputs.featurizer(spark, data_dir).stop_words
    with scratch_folder(spark, "csv") as folder:
        report = compare_csv(
            spark, _unpack_article_files(spark, data_dir, folder), stop_words=stop_words
        )
    return report.withColumn("train_percent", report["train_percent"].cast("int"))


def inspect_model_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the final model's confusion counts on the CSV files, in label order.

    Also writes the blank records, the label mapping, five predictions and the labelled matrix.
    """
    stop_words = inputs.featurizer(spark, data_dir).stop_words
    with scratch_folder(spark, "csv") as folder:
        _unpack_article_files(spark, data_dir, folder)
        return inspect_csv(spark, folder, output_dir, stop_words=stop_words)


def ingest_csv_validated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each CSV file once and count accepted and rejected records per file."""
    outputs = Outputs(spark, output_dir)
    archive = read_table(spark, data_dir, "article_files")
    with limit_listing_parallelism(spark):
        inbox = _stage_new_files(archive, outputs)
        folder = outputs.path("ingested")
        files = inbox.files()
        job = ingest.ingest_validated(
            spark, files, folder, ARTICLE_SCHEMA, ARTICLES, LEANINGS
        )
        counts = ingest.count_verdicts_by_file(job.result())
    counts_by_name = counts.withColumn(
        "file_name", archives.file_name(csv_files.FILE_PATH_COL)
    )
    counts_by_id = (
        inbox.manifest()
        .join(counts_by_name, "file_name")
        .drop("file_name", csv_files.FILE_PATH_COL)
    )
    return archive.select("file_id").join(counts_by_id, "file_id", "left").fillna(0)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new CSV files as a stream and return the prepared text table."""
    outputs = Outputs(spark, output_dir)
    archive = read_table(spark, data_dir, "article_files")
    with limit_listing_parallelism(spark):
        files = _stage_new_files(archive, outputs).files()
        folder = outputs.path("prepared_text")
        return ingest.ingest_prepared_text(
            spark, files, folder, ARTICLE_SCHEMA, ARTICLES
        ).result()


def _unpack_article_files(spark: SparkSession, data_dir: str, folder: str) -> str:
    archive = repartition_small_scan(
        read_table(spark, data_dir, "article_files"), "file_id"
    )
    archives.unpack_files(archive, "csv_text", folder)
    return folder


def _stage_new_files(archive: DataFrame, outputs: Outputs) -> archives.Inbox:
    inbox = archives.Inbox(archive.sparkSession, outputs.path("inbox"))
    inbox.deliver(repartition_small_scan(archive, "file_id"), "csv_text", "file_id")
    return inbox

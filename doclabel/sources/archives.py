"""Extract text files from tables that store one whole file per row.

Executors write the files through Spark's commit protocol, so a failed task leaves no partial file.
Each file is UTF-8 encoded and gets a trailing line feed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doclabel.operators.joins import broadcast_if_small
from doclabel.sources.versions import VersionedFolder


def unpack_files(archive: DataFrame, text_col: str, path: str) -> None:
    """Write each row as a separate file in the new folder ``path``."""
    archive.select(text_col).write.option("maxRecordsPerFile", 1).text(path)


def file_name(file_path: Column | str) -> Column:
    """Return the basename of a path, which is unique across unpacked files."""
    return F.substring_index(file_path, "/", -1)


class Inbox:
    """A landing zone where each archived file is unpacked once for a stream to read.

    Each delivery is a new folder with files and a manifest, committed only when both are written.
    Partial output from an interrupted run is never read; the next delivery includes those files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._deliveries = VersionedFolder(spark, path)

    def deliver(self, archive: DataFrame, text_col: str, id_col: str) -> None:
        """Unpack the rows whose ids have not been delivered yet."""
        files = archive.select(id_col, text_col)
        if self._deliveries.current() is not None:
            new_ids = archive.select(id_col).join(self.manifest(), id_col, "left_anti")
            if new_ids.isEmpty():
                return
            files = files.join(broadcast_if_small(new_ids), id_col, "left_semi")
        with self._deliveries.writing() as path:
            unpack_files(files, text_col, f"{path}/files")
            written_files = self.spark.read.load(f"{path}/files", format="binaryFile")
            file_names = _match_files_by_content(
                written_files, F.col("content"), file_name("path"), "file_name"
            )
            ids = _match_files_by_content(
                files, F.concat(text_col, F.lit("\n")), F.col(id_col), id_col
            )
            manifest = ids.join(file_names, ["digest", "copy"]).select(
                id_col, "file_name"
            )
            manifest.write.parquet(f"{path}/manifest")

    def files(self) -> str:
        """Return a glob matching the files of all committed deliveries."""
        return self._glob("files")

    def manifest(self) -> DataFrame:
        """Return the id and ``file_name`` of every committed file."""
        return self.spark.read.parquet(self._glob("manifest"))

    def _glob(self, subfolder: str) -> str:
        folders = map(self._deliveries.location, self._deliveries.committed())
        folder_names = ",".join(folder.path.rsplit("/", 1)[1] for folder in folders)
        return f"{self._deliveries.folder.path}/{{{folder_names}}}/{subfolder}"


def _match_files_by_content(
    df: DataFrame, content: Column, value: Column, output_col: str
) -> DataFrame:
    """Return ``value`` with a join key of content hash (``digest``) and duplicate index (``copy``).

    Spark generates the file names, so files are matched by content. Duplicates are interchangeable.
    """
    digests = df.select(F.sha2(content, 256).alias("digest"), value.alias(output_col))
    duplicate_index = F.row_number().over(
        Window.partitionBy("digest").orderBy(output_col)
    )
    return digests.withColumn("copy", duplicate_index)

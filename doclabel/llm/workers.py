"""Run this package's Python code on executors over size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import doclabel
from doclabel.sources.folders import new_shared_folder

BATCH_BYTES = 4 << 20
ARCHIVE = "doclabel-sources.zip"
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, unless it was submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(doclabel.__file__).parent
    with _ship_lock:
        if package_dir.is_dir() and not any(
            file.endswith(ARCHIVE) for file in sc.listFiles
        ):
            sc.addPyFile(
                new_shared_folder(spark, "code").write(
                    ARCHIVE, _zip_package(package_dir)
                )
            )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches until each fits in `BATCH_BYTES` or has one row, preserving row order."""
    for batch in batches:
        if batch.nbytes > BATCH_BYTES and batch.num_rows > 1:
            half = batch.num_rows // 2
            yield from split_batches([batch.slice(0, half), batch.slice(half)])
        elif batch.num_rows:
            yield batch


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each Arrow batch of ``df``, limiting batch size with `split_batches`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: map(func, split_batches(batches)), schema)


def extend_schema(df: DataFrame, columns: Iterable[str], extra_ddl: str) -> StructType:
    """Build a schema from the given ``columns`` of ``df`` followed by the ``extra_ddl`` fields."""
    return StructType(
        [df.schema[name] for name in columns] + StructType.fromDDL(extra_ddl).fields
    )


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()

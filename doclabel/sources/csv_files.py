"""Readers for CSV files with headers. Quoted fields may contain commas, doubled quotes and newlines.

Multiline CSV files are not splittable, so read parallelism is limited by the number of files.
Convert data to Parquet if it is read more than once.

Spark uses one line separator per file and merges records when LF and CRLF are mixed. This module
therefore always splits on LF and strips the leftover CR from each record's last field before
casting. Spark's warning about the header of a CRLF file is harmless.
"""

import csv
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.streaming import DataStreamReader

from doclabel.execution import create_local_dataframe
from doclabel.functions.logic import named
from doclabel.functions.parsing import parse_as
from doclabel.sources.tables import FILES_PER_BATCH, create_file_stream_reader

# RFC 4180 quoting: a quote is escaped by doubling it, and a backslash is an ordinary character.
QUOTE_OPTIONS = {"quote": '"', "escape": '"'}
FILE_LAYOUT_OPTIONS = {
    "header": True,
    "multiLine": True,
    "lineSep": "\n",
    "recursiveFileLookup": True,
}
# Treat empty CRLF lines as comments so they are skipped, even before the header.
SKIP_EMPTY_LINES_OPTIONS = {"comment": "\r"}

# Candidate types for schema inference, narrowest first. The fallback is string.
INFERRED_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampNTZType(),
}

# Maximum number of fields per record in Spark's CSV parser.
MAX_COLUMNS = 20_480

FILE_PATH_COL = "file_path"
MALFORMED_RECORD_COL = "malformed_record"


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file, or all files under a folder, into a typed DataFrame.

    Fields match ``schema`` by position. Empty, missing and unparseable values become null, extra
    fields are ignored and nothing is trimmed. If omitted, the schema is inferred in an extra pass.
    """
    if schema is None:
        schema = infer_schema(spark, path)
    return _cast_to_schema(
        _read_raw_records(spark.read.schema(build_string_schema(schema.names)), path),
        schema,
    )


def stream_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    provenance: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new files from a folder, parsing them like `read_csv`.

    With ``provenance``, add a ``file_path`` column and a ``malformed_record`` column that holds
    the raw text of records with too few or too many fields.
    """
    raw_schema = build_string_schema(
        [*schema.names, MALFORMED_RECORD_COL] if provenance else schema.names
    )
    records = _read_raw_records(
        create_file_stream_reader(spark, raw_schema, files_per_batch), path
    )
    if provenance:
        records = records.withColumn(FILE_PATH_COL, F.col("_metadata.file_path"))
    return _cast_to_schema(records, schema)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Read the column names from the first record of one file. Quoted names may span lines.

    As in Spark's own reader, empty and duplicate names are disambiguated by column index.
    """
    lines = spark.read.text(path, recursiveFileLookup=True)
    names = []
    for n_lines in (8, MAX_COLUMNS):
        reader = csv.reader(f"{line.value}\n" for line in lines.take(n_lines))
        names = next(filter(None, reader), [])
        if reader.line_num < n_lines:
            break
    name_counts = Counter(name.lower() for name in names)
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{index}"
        for index, name in enumerate(names)
    ]


def build_string_schema(names: Sequence[str]) -> StructType:
    """Build a schema with one string field per name."""
    return StructType([StructField(name, StringType()) for name in names])


def infer_column_types(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``ordinal``, ``column_name`` and inferred ``data_type`` of each header column.

    The type is the narrowest that fits all of the column's values. Each task aggregates its records
    into a few flags per column, so the result is independent of file order and file count.
    """
    names = read_header(spark, path)
    positional_cols = [f"field_{index}" for index in range(max(len(names), 1))]
    values = read_csv(spark, path, build_string_schema(positional_cols)).select(
        F.posexplode(F.array(*positional_cols)).alias("position", "value")
    )
    value = F.col("value")
    # Signs and digits sort before the colon, which rules out most text without parsing it.
    type_checks = [
        F.every((value < ":") & parse_as(value, data_type).isNotNull()).alias(name)
        for name, data_type in INFERRED_TYPES.items()
    ]
    type_flags = values.filter(value.isNotNull()).groupBy("position").agg(*type_checks)
    header = create_local_dataframe(
        spark, list(enumerate(names)), "position int, column_name string"
    )
    narrowest_type = F.coalesce(
        *[F.when(F.col(name), name) for name in INFERRED_TYPES], F.lit("string")
    )
    return header.join(type_flags, "position", "left").select(
        (F.col("position") + 1).alias("ordinal"),
        "column_name",
        narrowest_type.alias("data_type"),
    )


def infer_schema(spark: SparkSession, path: str) -> StructType:
    """Build a schema for `read_csv` from the result of `infer_column_types`."""
    return StructType(
        [
            StructField(
                row.column_name, INFERRED_TYPES.get(row.data_type, StringType())
            )
            for row in sorted(infer_column_types(spark, path).collect())
        ]
    )


def _read_raw_records(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    reader = reader.options(
        **QUOTE_OPTIONS, **FILE_LAYOUT_OPTIONS, **SKIP_EMPTY_LINES_OPTIONS
    )
    return reader.csv(path, columnNameOfCorruptRecord=MALFORMED_RECORD_COL)


def _cast_to_schema(records: DataFrame, schema: StructType) -> DataFrame:
    """Strip trailing CRs and cast the columns in ``schema``, leaving other columns unchanged."""
    carriage_return = F.lit("\r")
    cleaned_cols, typed_cols = {}, {}
    for field in schema:
        column = named(field.name)
        stripped = F.when(column != carriage_return, F.rtrim(column, carriage_return))
        cleaned_cols[field.name] = F.when(
            column.endswith(carriage_return), stripped
        ).otherwise(column)
        typed_cols[field.name] = parse_as(column, field.dataType)
    return records.withColumns(cleaned_cols).withColumns(typed_cols)

"""Store a tokenized corpus in Parquet list columns, optimised for selective reads.

A token dataset has two tables. ``tokens`` has one row per document, sorted by id within and across
files. ``index`` has one row per file with its global token offset, and is written last. Small row
groups and pages, with statistics and page indexes, enable data skipping by document or position.
Metadata can be read without scanning the token ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doclabel.llm.byte_bpe import text_encoder
from doclabel.llm.documents import select_keyed_texts
from doclabel.llm.staging import get_shuffle_partitions, write_parquet
from doclabel.llm.word_cache import resolve_tokenizer_path
from doclabel.llm.workers import extend_schema, ship_package, split_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding for token ids, and the row group and page sizes used for data skipping.

    Dictionary encoding suits vocabulary ids. Delta encoding avoids a dictionary page per row group.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 512

    def options(self) -> dict[str, object]:
        """Return the options for Spark's Parquet writer."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    layout: TokenFileLayout = TokenFileLayout(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text in full, append ``end_id``, and write a new token dataset to ``path``.

    ``tokenizer_path`` is a ``tokenizers`` library file and defaults to `DEFAULT_TOKENIZER` in
    ``TOKENIZER_DIR``. Text is shuffled once, giving one file per shuffle partition, and token ids
    are never shuffled. All rows are written, including duplicates. Null document ids sort last,
    null text produces only ``end_id``, and invalid UTF-8 is replaced with U+FFFD.
    """
    definition = Path(
        resolve_tokenizer_path(tokenizer_path, DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    # Use the input partition id as a tiebreaker so that rows with the same key can span files.
    sorted_docs = (
        select_keyed_texts(docs, id_col, text_col)
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(docs), "key", "origin")
        .sortWithinPartitions("key")
        .select(
            F.col("key.id").alias("doc_id"),
            F.spark_partition_id().alias("file"),
            F.make_valid_utf8("text").cast("binary").alias("text"),
        )
    )
    schema = extend_schema(
        sorted_docs, ["doc_id", "file"], "begin long, end long, ids array<int>"
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in split_batches(batches):
            ids = _append_end_token(
                text_encoder(definition).encode(batch["text"].to_pylist()), end_id
            )
            offsets = token_offset + ids.offsets.to_numpy().astype(np.int64)
            token_offset = offsets[-1]
            columns = [batch["doc_id"], batch["file"], offsets[:-1], offsets[1:], ids]
            yield pa.record_batch(columns, names=schema.names)

    ship_package(docs.sparkSession)
    write_parquet(
        sorted_docs.mapInArrow(encode_partition, schema),
        f"{path}/tokens",
        layout.options(),
    )

    file_stats = (
        docs.sparkSession.read.parquet(f"{path}/tokens")
        .groupBy("file")
        .agg(F.count("*").alias("n_documents"), F.max("end").alias("file_tokens"))
    )
    file_start = F.sum("file_tokens").over(Window.orderBy("file")) - F.col(
        "file_tokens"
    )
    write_parquet(file_stats.withColumn("file_start", file_start), f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` skip row groups and pages, and the ``ids`` column is pruned if unused.
    """
    return _add_global_offsets(
        spark.read.parquet(f"{path}/tokens"), spark.read.parquet(f"{path}/index")
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Like `read_token_files`, but read only the tokens at global offsets ``[start, end)``."""
    index = spark.read.parquet(f"{path}/index")
    file_start = F.col("file_start")
    file = F.col("file")
    files_in_range = index.filter(
        (file_start < end) & (file_start + F.col("file_tokens") > start)
    )
    first, last = files_in_range.agg(
        *(f(F.struct(file, file_start)) for f in (F.min, F.max))
    ).first()
    overlaps_range = F.lit(False)
    if first and start < end:
        overlaps_range = (
            file.between(first.file, last.file)
            & ((file > first.file) | (F.col("end") > start - first.file_start))
            & ((file < last.file) | (F.col("begin") < end - last.file_start))
        )
    docs = _add_global_offsets(
        spark.read.parquet(f"{path}/tokens").filter(overlaps_range), files_in_range
    )
    begin = F.greatest("start", F.lit(start))
    n_tokens = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - begin
    ids = F.slice("ids", begin - F.col("start") + 1, n_tokens)
    return docs.select(
        "doc_id", begin.alias("start"), n_tokens.alias("n_tokens"), ids.alias("ids")
    )


def _add_global_offsets(tokens: DataFrame, file_index: DataFrame) -> DataFrame:
    return tokens.join(F.broadcast(file_index), "file").select(
        "doc_id",
        (F.col("file_start") + F.col("begin")).alias("start"),
        (F.col("end") - F.col("begin")).alias("n_tokens"),
        "ids",
    )


def _append_end_token(token_ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = token_ids.offsets.to_numpy()
    values = np.insert(token_ids.values.to_numpy(), offsets[1:], end_id)
    return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), values)

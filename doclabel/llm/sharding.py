"""Split a corpus, ordered by id, into contiguous shards of roughly equal byte size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.functions.logic import integer_divide
from doclabel.llm.documents import (
    document_key,
    fetch_rows_by_key,
    text_or_empty,
    whole_row_hash,
)
from doclabel.llm.prefix_sums import add_running_totals


def assign_shards(
    docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return a manifest of each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A row's size is its text's UTF-8 byte length plus one for a separator. The total byte range is
    split into ``n_shards`` equal intervals, and each row is assigned by its midpoint. A shard thus
    deviates from its target size by at most the largest row, and may be empty if there are few
    rows. Slots are numbered from 0 within each shard. No text is shuffled.

    Every row gets its own slot, including duplicates. Null ids sort last, and null text has
    size 1 and checksum 0.
    """
    doc_metadata = docs.select(
        document_key(id_col, text_col).alias("key"),
        _row_size(text_col),
        F.crc32(text_or_empty(text_col).cast("binary")).alias("text_crc32"),
    )
    return _add_shard_and_slot(doc_metadata, n_shards).select(
        F.col("key.id").alias("doc_id"), "size", "text_crc32", "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Write the rows to new ``path/shard=<n>`` directories, as assigned by `assign_shards`.

    Multiple tasks can write to one shard; its files are in ``slot`` order when sorted by task
    number. Input columns named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    key = F.struct(document_key(id_col, text_col), whole_row_hash(docs))
    assignments = _add_shard_and_slot(
        docs.select(key.alias("key"), _row_size(text_col)), n_shards
    )
    (
        fetch_rows_by_key(assignments, docs, key)
        .select("row.*", "shard", "slot")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def _row_size(text_col: str) -> Column:
    return (F.octet_length(text_or_empty(text_col)).cast("long") + 1).alias("size")


def _add_shard_and_slot(df: DataFrame, n_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to a DataFrame with ``key`` and ``size`` columns."""
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    running_totals = add_running_totals(df, ["key"], "size")
    total_size = running_totals.agg(F.sum("size")).first()[0] or 1
    twice_midpoint = (2 * F.col("size_before") + F.col("size")).cast("decimal(20, 0)")
    shard = integer_divide(twice_midpoint * n_shards, 2 * total_size).cast("int")
    sharded = running_totals.withColumn("shard", shard)
    shard_offsets = sharded.groupBy("shard").agg(F.min("rows_before").alias("first"))
    return sharded.join(F.broadcast(shard_offsets), "shard").select(
        *df.columns, "shard", (F.col("rows_before") - F.col("first")).alias("slot")
    )

"""Exact text deduplication using chunk signatures (ordered lists of chunk identifiers).

Texts are split by content-defined chunking, so identical spans produce identical chunks. Each
distinct chunk is shuffled once and compared byte by byte with all others that have the same hash.
Each text is then reduced to a short list of collision-free identifiers, so equal signatures
guarantee equal texts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.functions.logic import bind
from doclabel.llm.documents import document_key, fetch_rows_by_key, select_keyed_texts
from doclabel.llm.staging import scratch_tables, stored
from doclabel.operators.joins import broadcast_if_small

# Matches up to 256 characters, through the next newline, full stop or comma. No text is skipped.
CLAUSE = r"[^\n.,]{1,256}+[\n.,]?|[\n.,]"
MAX_BROADCAST_CHUNKS = 1000


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker that splits about every ``mean_clauses`` clauses, by clause hash.

    A chunk has at most ``max_clauses`` clauses. ``hash_bits`` affects only the hash collision rate.
    """

    mean_clauses: int = 32
    max_clauses: int = 128
    hash_bits: int = 64

    def chunks(self, text: Column) -> Column:
        """Split text into chunks that concatenate back to it. Empty text gives one empty chunk."""
        # Regex matching would corrupt invalid UTF-8 bytes, so such texts are kept as one chunk.
        is_splittable = F.is_valid_utf8(text) & (text != "")
        chunks = bind(F.regexp_extract_all(text, F.lit(CLAUSE), 0), self._join_clauses)
        return F.when(is_splittable, chunks).otherwise(F.array(text))

    def hash(self, chunk: Column | str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - self.hash_bits)

    def _join_clauses(self, clauses: Column) -> Column:
        def get_boundary(clause: Column, index: Column) -> Column:
            is_last = index == F.size(clauses) - 1
            return F.when(
                (F.xxhash64(clause) % self.mean_clauses == 0) | is_last, index + 1
            )

        def build_chunk(start: Column, end: Column) -> Column:
            last = F.least(start + self.max_clauses, end) - 1
            return F.concat_ws(
                "", F.transform(F.sequence(start, last), lambda i: clauses[i])
            )

        def split_at_boundaries(boundaries: Column) -> Column:
            def split_segment(end: Column, index: Column) -> Column:
                first = F.coalesce(F.get(boundaries, index - 1), F.lit(0))
                starts = F.sequence(first, end - 1, F.lit(self.max_clauses))
                return F.transform(starts, lambda start: build_chunk(start, end))

            return F.flatten(F.transform(boundaries, split_segment))

        return bind(
            F.array_compact(F.transform(clauses, get_boundary)), split_at_boundaries
        )


def find_exact_duplicates(
    docs: DataFrame,
    chunker: Chunker = Chunker(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Rows are grouped by identical text, treating null as empty. Each group keeps exactly one row,
    even if that row is itself duplicated: the one with the largest id, with null ranked lowest.
    """
    return _flag_duplicates(select_keyed_texts(docs, id_col, text_col), chunker).select(
        F.col("key.id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    chunker: Chunker = Chunker(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all input columns."""
    retained_keys = (
        _flag_duplicates(select_keyed_texts(docs, id_col, text_col), chunker)
        .filter("kept")
        .select("key")
    )
    return fetch_rows_by_key(
        retained_keys, docs, document_key(id_col, text_col)
    ).select("row.*")


def _flag_duplicates(texts: DataFrame, chunker: Chunker) -> DataFrame:
    with scratch_tables(texts.sparkSession, "chunks") as store:
        collisions = store(_find_hash_collisions(texts, chunker))
        signatures = stored(
            _build_chunk_signatures(texts, chunker, collisions), "recipes"
        )
    priority = F.struct(F.col("key.id").alias("id"), "origin")
    groups = signatures.groupBy("recipe").agg(
        F.max(priority).alias("keeper"), F.sum("n_rows").alias("group_size")
    )
    # Spark can split a skewed join partition only if no aggregation shares that shuffle.
    return (
        signatures.join(stored(groups, "equal-texts"), "recipe")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "n_rows")))
        .withColumn("keep_id", F.col("keeper.id"))
        .withColumn("kept", (priority == F.col("keeper")) & (F.col("copy") == 1))
    )


def _find_hash_collisions(texts: DataFrame, chunker: Chunker) -> DataFrame:
    """Return distinct chunks whose hashes collide, each with a disambiguating ``variant`` index."""
    return (
        texts.select(F.explode(chunker.chunks(F.col("text"))).alias("chunk"))
        .groupBy(chunker.hash("chunk"))
        .agg(F.sort_array(F.collect_set("chunk")).alias("chunks"))
        .filter(F.size("chunks") > 1)
        .select(F.posexplode("chunks").alias("variant", "chunk"))
    )


def _build_chunk_signatures(
    texts: DataFrame, chunker: Chunker, collisions: DataFrame
) -> DataFrame:
    """Return each document's chunk signature (``recipe``) and its row count per input partition."""
    chunk_entry = F.struct("position", chunker.hash("chunk").alias("hash"), "variant")
    return (
        texts.withColumns(
            {"origin": F.spark_partition_id(), "text_sha256": F.sha2("text", 256)}
        )
        .select(
            "*", F.posexplode(chunker.chunks(F.col("text"))).alias("position", "chunk")
        )
        .join(broadcast_if_small(collisions, MAX_BROADCAST_CHUNKS), "chunk", "left")
        .groupBy("key", "text_sha256", "origin")
        .agg(
            F.sort_array(F.collect_set(chunk_entry)).alias("recipe"),
            F.count_if(F.col("position") == 0).alias("n_rows"),
        )
    )

"""Queries that run the corpus operators with default settings on the tables in a data directory."""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.execution import repartition_small_scan
from doclabel.llm import sentence_pieces
from doclabel.llm.documents import words
from doclabel.llm.exact_dedup import find_exact_duplicates
from doclabel.llm.jaccard_join import jaccard_join
from doclabel.llm.line_dedup import remove_similar_lines
from doclabel.llm.mixing import mix_sources
from doclabel.llm.quality import fit_likelihood_ratio, evaluate_quality
from doclabel.llm.sharding import assign_shards
from doclabel.llm.substring_dedup import remove_repeated_passages
from doclabel.llm.token_files import read_token_files, write_token_files
from doclabel.llm.workers import extend_schema, map_batches
from doclabel.sources.folders import new_shared_folder
from doclabel.sources.tables import read_table

N_SHARDS = 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning it across all cores if it has very few files."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents that ``labels`` marks as good and does not flag as toxic."""
    is_trusted = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    return read_table(spark, data_dir, "labels").filter(is_trusted).select("doc_id")


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    model = sentence_pieces.PieceModel.load()
    return sentence_pieces.encode(
        read_documents(spark, data_dir), model, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 contiguous shards balanced by byte size."""
    return assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics, similarity to trusted text, and ``kept`` flag."""
    docs = read_documents(spark, data_dir)
    return evaluate_quality(
        docs, fit_likelihood_ratio(docs, read_trusted_ids(spark, data_dir))
    )


def line_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier corpus lines removed."""
    return remove_similar_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        F.size("removed").cast("long").alias("n_removed"),
        "removed",
        "text",
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read them back and return each document's offset and checksum."""
    path = new_shared_folder(spark, "token-files").path
    write_token_files(read_table(spark, data_dir, "documents"), path)
    tokens = read_token_files(spark, path)
    keep_cols = ["doc_id", "start", "n_tokens"]

    def add_checksums(batch: pa.RecordBatch) -> pa.RecordBatch:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch["ids"]
        ]
        return batch.select(keep_cols).append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )

    return map_batches(
        tokens, add_checksums, extend_schema(tokens, keep_cols, "ids_crc32 long")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of the rest."""
    remaining_text = F.concat_ws(" ", words(F.col("text")))
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document retained from it."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(read_documents(spark, data_dir))


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture, balancing sources as evenly as a 1.25-epoch limit allows."""
    mixture = mix_sources(read_documents(spark, data_dir))
    return mixture.draws.withColumn("exponent", F.lit(mixture.exponent))

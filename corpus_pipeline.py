"""Pipeline from raw documents to training token ids: filter, deduplicate, mix and encode.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve the input columns. See `doclabel.llm.documents` for how edge-case rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.llm import sentence_pieces
from doclabel.llm.exact_dedup import drop_exact_duplicates
from doclabel.llm.jaccard_join import drop_near_duplicates
from doclabel.llm.mixing import mix_sources
from doclabel.llm.quality import filter_quality, fit_likelihood_ratio
from doclabel.llm.queries import read_documents, read_trusted_ids
from doclabel.llm.staging import write_parquet
from doclabel.sources.folders import new_shared_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, empty and repetitive texts, and those unlike the trusted set in ``labels``."""
    return filter_quality(
        docs, fit_likelihood_ratio(docs, read_trusted_ids(spark, sf_dir))
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows with identical text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% Jaccard similarity on word 5-grams)."""
    return drop_near_duplicates(docs)


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, targeting the same total word count."""
    return mix_sources(docs).documents


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, the SentencePiece ``ids`` and ``n_tokens`` for every row."""
    encoded = sentence_pieces.encode(docs, sentence_pieces.PieceModel.load())
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("jaccard_join", keep_one_near_copy),
    ("mix_sources", even_out_sources),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, staging outputs as Parquet in the cluster's shared folder.

    Each intermediate table is deleted once the next is written. The last one is kept and returned.
    """
    workspace = new_shared_folder(spark, "pipeline")
    docs = read_documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = workspace.new_child(name)
        write_parquet(stage(spark, docs, sf_dir), stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs

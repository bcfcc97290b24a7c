"""Cross-document substring deduplication using super-k-mer partitioning.

A window's minimiser is the smallest hash among its short n-grams, so identical windows have the
same minimiser, and adjacent windows usually share one. Each run of such windows (a super-k-mer)
is shuffled to its minimiser's bucket as one string, without repeating the overlapping words. It is
then exploded into windows, which are sorted by text to find duplicates. Minimiser hashes only
determine partitioning; windows are compared by their exact text.
"""

import re
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doclabel.llm.documents import select_keyed_texts, words
from doclabel.llm.hashing import ngram_hashes
from doclabel.llm.staging import Store, scratch_tables, get_shuffle_partitions, stored
from doclabel.llm.workers import extend_schema, map_batches
from doclabel.operators.joins import lookup

# Longer runs are split so that a run's window bitmask fits in a single long.
MAX_RUN_WINDOWS = 62
_SPACED_WORD = re.compile(rb"\S+\s*")
_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


@dataclass(frozen=True)
class WindowConfig:
    """Settings for sliding windows of ``width`` words. The other fields only affect performance.

    Minimisers are computed over n-grams of ``minimiser_words`` words. A bucket with more than
    ``bucket_strings`` distinct super-k-mers is salted by the hash of the full window.
    """

    width: int = 50
    minimiser_words: int = 12
    bucket_strings: int = 1024

    def __post_init__(self):
        if not 1 <= self.minimiser_words <= self.width or self.bucket_strings < 1:
            raise ValueError(
                "need 1 <= minimiser_words <= width and a positive bucket_strings"
            )


def remove_repeated_passages(
    docs: DataFrame,
    windows: WindowConfig = WindowConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, the remaining ``text`` with its whitespace,
    ``n_words``, ``n_removed``, and the ``removed`` spans as zero-based, end-exclusive word offsets.
    Windows are matched against the original input. Duplicates within a document, or across rows
    with the same id, are kept. Rows with a null id are excluded from matching, and null text is
    returned as an empty string.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    with scratch_tables(docs.sparkSession, "super-k-mers") as store:
        runs = store(_packed(_find_shared_runs(texts, windows, store), texts, windows))
        duplicate_masks = store(_flag_duplicate_windows(runs, windows, store))
        all_windows_mask = _bit_mask(F.col("n_windows")) - 1
        is_duplicate_run = F.col("key.id") > F.col("first_id")
        duplicates = (
            runs.join(duplicate_masks, "digest")
            .withColumn(
                "mask",
                F.when(is_duplicate_run, all_windows_mask).otherwise(F.col("mask")),
            )
            .filter(F.col("mask") != 0)
            .groupBy("key")
            .agg(F.collect_set(F.array("start", "mask")).alias("repeats"))
        )
        duplicates = stored(duplicates, "repeated-windows")
    flagged_texts = texts.join(duplicates, "key", "left").select(
        F.col("key.id").alias("doc_id"), F.col("text").cast("binary"), "repeats"
    )
    added_fields = "text string, n_words long, n_removed long, removed array<struct<start:int,end:int>>"
    schema = extend_schema(flagged_texts, ["doc_id"], added_fields)
    return map_batches(
        flagged_texts, partial(_remove_spans_batch, width=windows.width), schema
    )


def _find_shared_runs(
    texts: DataFrame, windows: WindowConfig, store: Store
) -> DataFrame:
    """Return runs whose minimiser occurs under multiple ids. Only their text needs shuffling."""
    binary_texts = texts.filter(~F.col("key.has_no_id")).withColumn(
        "text", F.col("text").cast("binary")
    )
    schema = extend_schema(
        binary_texts, ["key"], "minimiser long, start long, n_windows long"
    )
    runs = store(
        map_batches(binary_texts, partial(_extract_runs_batch, windows=windows), schema)
    )
    shared_minimisers = (
        runs.groupBy("minimiser")
        .agg((F.min("key.id") < F.max("key.id")).alias("is_shared"))
        .filter("is_shared")
    )
    return runs.join(store(shared_minimisers.select("minimiser")), "minimiser")


def _packed(runs: DataFrame, texts: DataFrame, windows: WindowConfig) -> DataFrame:
    """Add each run's words as a single ``packed`` string, along with its SHA-256 ``digest``."""
    run_cols = ["minimiser", "start", "n_windows"]
    runs_by_document = runs.groupBy("key").agg(
        F.collect_set(F.struct(*run_cols)).alias("runs")
    )
    run_words = F.slice(
        "words", F.col("start") + 1, F.col("n_windows") + windows.width - 1
    )
    return (
        texts.join(runs_by_document, "key")
        .withColumn("words", words(F.col("text")))
        .select("key", "words", F.inline("runs"))
        .select("key", *run_cols, F.concat_ws(" ", run_words).alias("packed"))
        .withColumn("digest", F.unhex(F.sha2("packed", 256)))
    )


def _flag_duplicate_windows(
    runs: DataFrame, windows: WindowConfig, store: Store
) -> DataFrame:
    """Return each distinct string's ``first_id`` and a ``mask`` of windows seen under a smaller id."""
    strings = store(
        runs.groupBy("minimiser", "digest", "n_windows", "packed").agg(
            F.min("key.id").alias("first_id")
        )
    )
    skewed_buckets = (
        strings.groupBy("minimiser")
        .agg(F.ceil(F.count("*") / windows.bucket_strings).alias("n_salts"))
        .filter(F.col("n_salts") > 1)
    )
    strings = lookup(
        strings, skewed_buckets, ["minimiser"], spread_by=["digest"]
    ).fillna({"n_salts": 1})

    # In a skewed bucket, replicate each string once per distinct salt among its windows.
    offsets = F.sequence(F.lit(0), F.col("n_windows").cast("int") - 1)
    salts = F.array_distinct(
        F.transform(offsets, lambda offset: _salt(_window_text(offset, windows)))
    )
    salts = F.when(F.col("n_salts") > 1, salts).otherwise(F.array(F.lit(0)))
    window_spec = Window.partitionBy("minimiser", "salt", "window")
    is_duplicate = F.col("oldest_id") < F.col("first_id")
    return (
        _unpack_words(strings)
        .select(*strings.columns, F.explode(salts).alias("salt"))
        .repartition(get_shuffle_partitions(runs), "minimiser", "salt")
        .transform(_unpack_words)
        .withColumn("offset", F.explode(offsets))
        .withColumn("window", _window_text(F.col("offset"), windows))
        .filter((F.col("n_salts") == 1) | (_salt(F.col("window")) == F.col("salt")))
        .withColumn("oldest_id", F.min("first_id").over(window_spec))
        .groupBy("digest", "first_id")
        .agg(
            F.bit_or(
                F.when(is_duplicate, _bit_mask(F.col("offset"))).otherwise(0)
            ).alias("mask")
        )
    )


def _unpack_words(strings: DataFrame) -> DataFrame:
    return strings.withColumn("words", F.split("packed", " "))


def _window_text(offset: Column, windows: WindowConfig) -> Column:
    return F.concat_ws(" ", F.slice("words", offset + 1, windows.width))


def _salt(window_text: Column) -> Column:
    return F.pmod(F.xxhash64(window_text), F.col("n_salts"))


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def _extract_runs_batch(batch: pa.RecordBatch, windows: WindowConfig) -> pa.RecordBatch:
    runs = [_extract_runs(text.split(), windows) for text in batch["text"].to_pylist()]
    keys = batch["key"].take(
        np.repeat(np.arange(len(runs)), [doc_runs.shape[1] for doc_runs in runs])
    )
    column_names = ["key", "minimiser", "start", "n_windows"]
    return pa.record_batch([keys, *np.hstack(runs)], names=column_names)


def _extract_runs(tokens: list[bytes], windows: WindowConfig) -> np.ndarray:
    """Return a ``(3, n_runs)`` array of each run's minimiser, start offset and window count."""
    if len(tokens) < windows.width:
        return np.empty((3, 0), np.int64)
    minimisers = ngram_hashes(tokens, windows.minimiser_words).view(np.int64)
    ngrams_covered = 1
    ngrams_per_window = windows.width - windows.minimiser_words + 1
    while ngrams_covered < ngrams_per_window:
        step = min(ngrams_covered, ngrams_per_window - ngrams_covered)
        minimisers = np.minimum(minimisers[:-step], minimisers[step:])
        ngrams_covered += step
    positions = np.arange(len(minimisers))
    last_change_positions = np.maximum.accumulate(
        positions * (minimisers != np.roll(minimisers, 1))
    )
    starts = np.flatnonzero((positions - last_change_positions) % MAX_RUN_WINDOWS == 0)
    return np.stack(
        [minimisers[starts], starts, np.diff(starts, append=len(minimisers))]
    )


def _remove_spans_batch(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    rows = zip(batch["text"].to_pylist(), batch["repeats"].to_pylist())
    texts, n_words, spans = zip(
        *(_remove_spans(text, duplicates, width) for text, duplicates in rows)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": n_words,
            "n_removed": [
                sum(end - start for start, end in doc_spans) for doc_spans in spans
            ],
            "removed": pa.array(spans, _SPANS),
        }
    )


def _remove_spans(
    text: bytes, duplicates: list[list[int]] | None, width: int
) -> tuple[bytes, int, list]:
    """Return the deduplicated text, the original word count and the removed spans."""
    if not duplicates:
        return text, len(text.split()), []
    tokens = _SPACED_WORD.findall(text)
    starts, masks = np.array(duplicates).T
    run_indices, offsets = np.nonzero(masks[:, None] >> np.arange(MAX_RUN_WINDOWS) & 1)
    window_start_counts = np.bincount(
        starts[run_indices] + offsets, minlength=len(tokens) + 1
    )
    is_removed = (
        np.cumsum(window_start_counts - np.roll(window_start_counts, width)) > 0
    )
    span_boundaries = np.flatnonzero(np.diff(is_removed, prepend=False)).tolist()
    deduplicated_text = b"".join(compress(tokens, (~is_removed).tolist()))
    return (
        deduplicated_text,
        len(tokens),
        list(zip(span_boundaries[::2], span_boundaries[1::2])),
    )

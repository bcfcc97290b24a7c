"""Streaming jobs on a document feed in which a delivery may be repeated as an exact duplicate.

Duplicates can arrive arbitrarily late, so deduplication must retain every delivery id. The state
store holds only those ids, not the payloads, and each job reduces the text to the values it needs
before the deduplication shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.corpus import Corpus
from doclabel.functions.text import combined_text
from doclabel.models.text_model import TextModel
from doclabel.operators import features
from doclabel.operators.audit import missing_value_flags
from doclabel.operators.prepare import drop_empty_text
from doclabel.streaming.sinks import (
    StreamJob,
    append_rows,
    publish_aggregates,
    upsert_rows,
)

DELIVERY_ID_COL = "delivery_id"
LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)


def deduplicate_deliveries(feed: DataFrame, id_col: str = DELIVERY_ID_COL) -> DataFrame:
    """Deduplicate a stream by delivery id.

    Streaming ``dropDuplicates`` has no map-side step, so a heavily duplicated id would send all its
    rows to one task. Each Arrow batch is deduplicated before the shuffle to limit that skew.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[id_col].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return feed.mapInArrow(deduplicate_within_batches, feed.schema).dropDuplicates(
        [id_col]
    )


def score_feed(
    feed: DataFrame,
    model: TextModel,
    folder: str,
    id_col: str,
    every: str | None = None,
) -> StreamJob:
    """Score each delivery that has text and append ``predicted`` and ``confidence`` to a table."""
    scored = model.predict(drop_empty_text(feed, model.featurizer.text_cols))
    predictions = scored.select(DELIVERY_ID_COL, id_col, "predicted", "confidence")
    return append_rows(deduplicate_deliveries(predictions), folder, every)


def audit_feed(
    feed: DataFrame, folder: str, corpus: Corpus, every: str | None = None
) -> StreamJob:
    """Maintain daily counts of deliveries (``n``), missing values and late arrivals (``n_late``).

    Deliveries are grouped by the date of ``updated_at``, falling back to ``received_at``.
    """
    flags = {
        **missing_value_flags([corpus.label_col, *corpus.text_cols], corpus.text_cols),
        "n_late": F.col("received_at")
        > F.col("updated_at") + F.lit(LATE_ARRIVAL_THRESHOLD),
    }
    deliveries = feed.select(
        DELIVERY_ID_COL,
        F.to_date(F.coalesce("updated_at", "received_at")).alias("audit_date"),
        *[flag.alias(name) for name, flag in flags.items()],
    )
    daily_counts = (
        deduplicate_deliveries(deliveries)
        .groupBy("audit_date")
        .agg(F.count("*").alias("n"), *[F.count_if(name).alias(name) for name in flags])
    )
    return publish_aggregates(daily_counts, folder, every)


def refresh_idf(
    feed: DataFrame,
    folder: str,
    featurizer: features.Featurizer,
    every: str | None = None,
) -> StreamJob:
    """Maintain the `idf_table` over all deliveries that have text, reading each only once."""
    hashed = features.hashed_tf(
        drop_empty_text(feed, featurizer.text_cols), [featurizer]
    )
    buckets = features.document_buckets(featurizer.output_col)
    documents = deduplicate_deliveries(
        hashed.select(DELIVERY_ID_COL, buckets.alias("buckets"))
    )
    return publish_aggregates(
        features.document_frequencies(documents, "buckets"),
        folder,
        every,
        finish=lambda frequencies: features.idf_table(
            frequencies, featurizer.num_features
        ),
    )


def upsert_latest_versions(
    feed: DataFrame,
    folder: str,
    corpus: Corpus,
    version_order: Sequence[str],
    every: str | None = None,
) -> StreamJob:
    """Upsert each document's latest version, with its text columns combined into ``text``.

    A latest version without text is stored as a tombstone: it supersedes older versions that arrive
    late, and the document is filtered out on read.
    """
    versions = feed.select(
        corpus.id_col,
        *version_order,
        *corpus.context_cols,
        corpus.label_col,
        combined_text(corpus.text_cols).alias("text"),
    )
    job = upsert_rows(versions, folder, corpus.id_col, version_order, every)
    return replace(job, read=lambda: job.read().filter(F.col("text") != ""))

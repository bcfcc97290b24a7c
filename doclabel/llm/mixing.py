"""Temperature-based source mixing: weights are proportional to token shares raised to a power.

An exponent of 1 preserves the corpus distribution, and 0 weights all sources equally.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.functions.logic import named, integer_divide
from doclabel.llm.documents import fetch_rows_by_key, row_key, text_or_empty, words
from doclabel.llm.prefix_sums import add_running_totals
from doclabel.llm.staging import stored
from doclabel.operators.joins import lookup

BISECTION_STEPS = 50


@dataclass(frozen=True)
class TemperatureConfig:
    """Settings for temperature sampling across sources.

    The source distribution is flattened until its normalised entropy reaches ``target_entropy`` or
    a source would exceed ``max_epochs`` epochs, whichever comes first. ``budget`` is the number of
    tokens to sample and defaults to the corpus size.
    """

    target_entropy: float = 1.0
    max_epochs: float = 1.25
    budget: int | None = None
    block_tokens: int = 1 << 15
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must be between 0 and 1")
        if self.block_tokens < 1 or (self.budget is not None and self.budget < 1):
            raise ValueError("block_tokens and budget must be positive")

    def exponent(self, sizes: np.ndarray, counts: np.ndarray) -> float:
        """Compute the exponent, given that ``counts[i]`` sources have ``sizes[i]`` tokens each."""
        total = counts @ sizes
        budget = self.budget or total
        if budget > self.max_epochs * total:
            raise ValueError(
                f"{budget:,.0f} tokens are more than {self.max_epochs} epochs"
            )

        def weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (counts @ sizes**exponent)

        def is_within_entropy_target(exponent: float) -> bool:
            entropy = -counts @ (weights(exponent) * np.log(weights(exponent)))
            return self.target_entropy == 1 or entropy <= self.target_entropy * np.log(
                counts.sum()
            )

        def is_within_epoch_limit(exponent: float) -> bool:
            return (weights(exponent) * budget / sizes).max() <= self.max_epochs

        return max(
            _bisect_min_exponent(is_within_entropy_target),
            _bisect_min_exponent(is_within_epoch_limit),
        )


@dataclass(frozen=True)
class Mixture:
    """The sampling plan for a data mixture.

    ``sources`` has each ``source``'s ``tokens``, ``weight`` and token ``quota``. ``draws`` has one
    row each time a document is sampled: ``doc_id``, ``source``, ``n_tokens``, ``epoch``, ``block``,
    its token ``position`` within the source's samples, and its block's ``progress`` through the
    quota. Sorting by progress, source and position interleaves the sources' blocks evenly.
    ``documents`` has the input row for each sample and is the only output that shuffles text.
    """

    exponent: float
    sources: DataFrame
    draws: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    temperature: TemperatureConfig = TemperatureConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    tokens_col: str | None = None,
) -> Mixture:
    """Sample from each source until its token quota is met, to within half a document.

    Each source's documents are ordered by id and split into blocks of about ``block_tokens``. Each
    epoch reads all blocks in a new seeded order, so no document repeats until all have been used.

    A document's size is its word count, or ``tokens_col`` with null as 0, plus an end token. Null
    is treated as a regular source. Duplicate rows and rows with a null id are sampled individually.
    """
    text = text_or_empty(text_col)
    source = named(source_col)
    length = named(tokens_col) if tokens_col else F.size(words(text))
    n_tokens = F.greatest(length, F.lit(0)).cast("long") + 1
    key = row_key(named(id_col), F.xxhash64(text, source))
    # Wrap the source in a struct to make it a null-safe join key.
    doc_sizes = docs.select(
        key.alias("key"),
        F.struct(source.alias("name")).alias("source"),
        n_tokens.alias("n_tokens"),
    )
    doc_offsets = add_running_totals(
        doc_sizes, ["key"], "n_tokens", by=["source"]
    ).select(
        *doc_sizes.columns,
        F.col("size_before").alias("offset"),
        integer_divide("size_before", temperature.block_tokens).alias("block"),
    )
    exponent, quotas = _compute_quotas(doc_offsets, temperature)
    position = F.col("offset") + F.col("shift")
    sampled = (
        doc_offsets.join(
            _permute_blocks(doc_offsets, quotas, temperature.seed), ["source", "block"]
        )
        .withColumn("position", position)
        .filter(2 * position + F.col("n_tokens") <= 2 * F.col("quota"))
    )
    source_name = F.col("source.name").alias("source")
    sample_cols = ["n_tokens", "epoch", "block", "position", "progress"]
    return Mixture(
        exponent,
        quotas.select(source_name, "tokens", "weight", "quota"),
        sampled.select(F.col("key.id").alias("doc_id"), source_name, *sample_cols),
        fetch_rows_by_key(sampled.select("key"), docs, key).select("row.*"),
    )


def _bisect_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent satisfying a monotonic predicate; return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return low if predicate(low) else high


def _compute_quotas(
    doc_offsets: DataFrame, temperature: TemperatureConfig
) -> tuple[float, DataFrame]:
    sources = stored(
        doc_offsets.groupBy("source").agg(F.sum("n_tokens").alias("tokens")), "sources"
    )
    # Safe to collect: sources totalling n tokens have fewer than sqrt(2 n) distinct sizes.
    histogram = sources.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    exponent = temperature.exponent(sizes, counts) if len(sizes) else 1.0
    budget = temperature.budget or int(counts @ sizes)
    weight = F.pow("tokens", exponent) / float(counts @ sizes**exponent)
    quota = F.round(weight * budget).cast("long")
    return exponent, sources.withColumns({"weight": weight, "quota": quota})


def _permute_blocks(doc_offsets: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Permute blocks per epoch and compute the ``shift`` from source offset to mixture position."""
    blocks = doc_offsets.groupBy("source", "block").agg(
        F.min("offset").alias("first"), F.sum("n_tokens").alias("length")
    )
    epoch_blocks = (
        lookup(blocks, quotas, ["source"], spread_by=["block"])
        .withColumn("epoch", F.explode(_epochs(F.col("quota"), F.col("tokens"))))
        .withColumn("lot", F.xxhash64(F.lit(seed), "source", "epoch", "block"))
    )
    start = F.col("size_before")
    quota = F.col("quota")
    end = F.least(start + F.col("length"), quota)
    return (
        add_running_totals(
            epoch_blocks, ["epoch", "lot", "block"], "length", by=["source"]
        )
        .filter(start < quota)
        .withColumns(
            {"shift": start - F.col("first"), "progress": (start + end) / (2 * quota)}
        )
        .select("source", "block", "epoch", "quota", "shift", "progress")
    )


def _epochs(quota: Column, tokens: Column) -> Column:
    return F.sequence(
        F.lit(0), integer_divide(F.greatest(quota - 1, F.lit(0)), tokens).cast("int")
    )

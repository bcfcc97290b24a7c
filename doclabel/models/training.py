"""Training sets: hashed rows and the aggregate counts needed to fit a model.

The label order, class weights, IDF and an entire Naive Bayes model can be derived from the term
and document counts per class and bucket. A single aggregation computes these for multiple
overlapping training sets, such as cross-validation folds. The grouping key includes the bucket,
which avoids skew from large classes, and the result scales with model size rather than data size.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.execution import ConfigurableLimit, TooLargeError, cached, collect_bounded
from doclabel.functions.logic import any_of
from doclabel.operators.features import ALL_DOCUMENTS_BUCKET, Featurizer, hashed_tf

# Maximum model size (classes times buckets), limited because every task holds a copy.
MAX_MODEL_CELLS = ConfigurableLimit("spark.doclabel.maxModelCells", 10_000_000)
# A row's training set membership is encoded as a bitmask in a signed 64-bit integer.
SELECTIONS_PER_PASS = 63
# Below this many vector entries, an iterative solver's task startup overhead exceeds its run time.
ENTRIES_PER_TASK = ConfigurableLimit("spark.doclabel.entriesPerTask", 1_000_000)
# Each running solver caches its own copy of the vectors. The number of concurrent fits is chosen
# to keep all copies within this per-core budget, then clamped to the PARALLEL_FITS range.
ENTRIES_PER_CORE = 15_000_000
PARALLEL_FITS = (2, 8)


@dataclass(frozen=True, eq=False)
class Selection:
    """A featurizer and a training row filter. The filter must not reference the text columns."""

    featurizer: Featurizer
    condition: Column


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Hashed training rows and their counts, for K classes and D buckets.

    Attributes:
        rows: Training rows, with the text columns replaced by the featurizer's output vector.
        label_col: Name of the label column.
        featurizer: The featurizer used to hash the rows.
        labels: The K class names, ordered by descending row count, then by name.
        class_counts: Number of rows per class.
        class_weights: Per-class row weights for a balanced fit.
        term_counts: K by D matrix of summed term counts.
        doc_freq: Document frequency of each of the D buckets.
    """

    rows: DataFrame
    label_col: str
    featurizer: Featurizer
    labels: tuple[str, ...]
    class_counts: np.ndarray
    class_weights: np.ndarray
    term_counts: np.ndarray
    doc_freq: np.ndarray

    @property
    def n_rows(self) -> int:
        return int(self.class_counts.sum())

    @property
    def idf(self) -> np.ndarray:
        return np.log((self.n_rows + 1) / (self.doc_freq + 1))

    @property
    def useful_tasks(self) -> int:
        """Maximum number of tasks for a pass over the vectors before task overhead dominates."""
        return max(1, math.ceil(self.doc_freq.sum() / ENTRIES_PER_TASK.of(self.rows)))

    @property
    def parallel_fits(self) -> int:
        """Number of fits to run concurrently, so one can use the cores another leaves idle."""
        entry_budget = (
            self.rows.sparkSession.sparkContext.defaultParallelism * ENTRIES_PER_CORE
        )
        return int(np.clip(entry_budget // max(self.doc_freq.sum(), 1), *PARALLEL_FITS))


def hash_labelled_rows(
    rows: DataFrame,
    label_col: str,
    featurizers: Sequence[Featurizer],
    cache: bool = True,
) -> AbstractContextManager[DataFrame]:
    """Return a context manager yielding labelled rows with text replaced by term count vectors.

    With ``cache``, the vectors are cached on the executors until the context exits. This pays off
    as soon as a row is read twice, since tokenizing and hashing dominate the cost.
    """
    text_cols = {name for featurizer in featurizers for name in featurizer.text_cols}
    hashed_df = hashed_tf(rows.where(F.col(label_col).isNotNull()), featurizers).drop(
        *text_cols
    )
    return cached(hashed_df) if cache else nullcontext(hashed_df)


@contextmanager
def training_set(
    rows: DataFrame, label_col: str, featurizer: Featurizer, cache: bool = True
) -> Iterator[TrainingSet]:
    """Yield a training set of all labelled ``rows``. See `hash_labelled_rows` for caching."""
    with hash_labelled_rows(rows, label_col, [featurizer], cache) as hashed_df:
        yield build_training_sets(
            hashed_df, label_col, [Selection(featurizer, F.lit(True))]
        )[0]


def build_training_sets(
    hashed_df: DataFrame, label_col: str, selections: Sequence[Selection]
) -> list[TrainingSet]:
    """Build one training set per selection from rows that are already hashed.

    Each pass handles up to `SELECTIONS_PER_PASS` sets. `MAX_MODEL_CELLS` applies per set.
    """
    training_sets = []
    for start in range(0, len(selections), SELECTIONS_PER_PASS):
        batch = selections[start : start + SELECTIONS_PER_PASS]
        cells_per_set = _collect_cells(
            _count_cells(hashed_df, label_col, batch), len(batch)
        )
        for cells, selection in zip(cells_per_set, batch, strict=True):
            selected_df = hashed_df.where(selection.condition)
            training_sets.append(
                _assemble_training_set(
                    cells, selected_df, label_col, selection.featurizer
                )
            )
    return training_sets


def training_set_from_counts(
    counts_df: DataFrame, featurizer: Featurizer
) -> TrainingSet:
    """Build a training set with no rows, for learners that need only aggregate counts.

    ``counts_df`` holds ``terms`` and ``documents`` per ``label`` and ``bucket``. A class's row
    count is its ``documents`` value in `ALL_DOCUMENTS_BUCKET`.
    """
    description = f"the table of counts ({MAX_MODEL_CELLS.setting})"
    cells = collect_bounded(
        counts_df, 2 * MAX_MODEL_CELLS.of(counts_df), description
    ).to_pandas()
    return _assemble_training_set(cells, counts_df.limit(0), "label", featurizer)


def _collect_cells(counts_df: DataFrame, n_sets: int) -> Iterator[pd.DataFrame]:
    """Yield each set's counts, using a single collect if they fit within `MAX_MODEL_CELLS`."""
    limit = MAX_MODEL_CELLS.of(counts_df)
    description = f"the table of counts ({MAX_MODEL_CELLS.setting})"
    try:
        cells = collect_bounded(counts_df, limit, description).to_pandas()
    except TooLargeError:
        with cached(counts_df):
            for bit in range(n_sets):
                grouped = counts_df.where(F.bit_get("sets", F.lit(bit)) == 1).groupBy(
                    "label", "bucket"
                )
                sums_df = grouped.agg(
                    *(F.sum(name).alias(name) for name in ("terms", "documents"))
                )
                # Double the limit to allow for the extra totals row per class.
                yield collect_bounded(sums_df, 2 * limit, description).to_pandas()
    else:
        yield from (cells[(cells["sets"] & (1 << bit)) != 0] for bit in range(n_sets))


def _count_cells(
    hashed_df: DataFrame, label_col: str, selections: Sequence[Selection]
) -> DataFrame:
    """Count terms and documents per class, bucket and membership bitmask (``sets``)."""
    bitmasks: dict[Featurizer, Column] = {}
    for bit, selection in enumerate(selections):
        flag = F.when(selection.condition, F.lit(1 << bit).cast("bigint")).otherwise(0)
        bitmasks[selection.featurizer] = flag + bitmasks.get(selection.featurizer, 0)
    vector_structs = [
        F.struct(
            bitmask.alias("sets"), F.unwrap_udt(featurizer.output_col).alias("vector")
        )
        for featurizer, bitmask in bitmasks.items()
    ]
    selected_df = hashed_df.where(
        any_of(selection.condition for selection in selections)
    )
    vectors_df = selected_df.select(
        F.col(label_col).cast("string").alias("label"),
        F.inline(F.array(*vector_structs)),
    ).where(F.col("sets") != 0)
    buckets = F.array_append("vector.indices", ALL_DOCUMENTS_BUCKET)
    entries_df = vectors_df.select(
        "sets",
        "label",
        F.inline(F.arrays_zip(buckets, "vector.values")).alias("bucket", "terms"),
    )
    return entries_df.groupBy("sets", "label", "bucket").agg(
        F.sum("terms").alias("terms"), F.count("*").alias("documents")
    )


def _assemble_training_set(
    cells: pd.DataFrame, rows: DataFrame, label_col: str, featurizer: Featurizer
) -> TrainingSet:
    is_total = cells["bucket"] == ALL_DOCUMENTS_BUCKET
    class_sizes = cells[is_total].groupby("label")["documents"].sum().to_dict()
    labels = tuple(sorted(class_sizes, key=lambda label: (-class_sizes[label], label)))
    shape = (len(labels), featurizer.num_features)
    if math.prod(shape) > MAX_MODEL_CELLS.of(rows):
        model_size = f"{shape[0]:,} classes by {shape[1]:,} buckets"
        raise TooLargeError(
            f"a model of {model_size} is over {MAX_MODEL_CELLS.setting}"
        )

    entries = cells[~is_total]
    indices = (
        pd.Index(labels).get_indexer(entries["label"]),
        entries["bucket"].to_numpy(),
    )
    term_counts = np.zeros(shape)
    doc_counts = np.zeros(shape, dtype=np.int64)
    np.add.at(term_counts, indices, entries["terms"].to_numpy())
    np.add.at(doc_counts, indices, entries["documents"].to_numpy())
    class_counts = np.array([class_sizes[label] for label in labels], dtype=np.int64)
    return TrainingSet(
        rows=rows,
        label_col=label_col,
        featurizer=featurizer,
        labels=labels,
        class_counts=class_counts,
        class_weights=class_counts.sum() / (len(labels) * class_counts),
        term_counts=term_counts,
        doc_freq=doc_counts.sum(axis=0),
    )

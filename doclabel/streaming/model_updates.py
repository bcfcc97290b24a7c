"""Incremental Naive Bayes updates as documents are added, revised and relabelled.

The model and its IDF are derived from integer counts per class and bucket, so a superseded version
can be retracted exactly by subtracting its term counts. Those counts are stored instead of its text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.corpus import Corpus
from doclabel.execution import cached
from doclabel.functions.text import has_text
from doclabel.models import ModelRegistry, NaiveBayes
from doclabel.models.training import training_set_from_counts
from doclabel.operators.features import ALL_DOCUMENTS_BUCKET, Featurizer, hashed_tf
from doclabel.operators.joins import broadcast_if_small
from doclabel.operators.revisions import get_latest_versions
from doclabel.sources.folders import Folder
from doclabel.sources.versions import VersionedTable
from doclabel.streaming.sinks import StreamJob, start_foreach_batch
from doclabel.streaming.upserts import UpsertTable


class IncrementalModel:
    """A model trained on each document's current version and deployed to the folder's ``registry``.

    The current version is the latest delivery by ``version_order``, falling back to the original
    row. A delivery without a label inherits the original row's label. A version is used for
    training if it has text and its label is in ``classes``. Resuming from a folder requires the
    same featurizer and classes that it was created with.

    Each batch commits the counts (marked with the batch id), then the revisions, then the model.
    Each commit is atomic, so a batch replayed after a failure only completes the remaining steps.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        corpus: Corpus,
        featurizer: Featurizer,
        classes: Sequence[str],
        version_order: Sequence[str],
        learner: NaiveBayes = NaiveBayes(),
    ):
        self.spark = spark
        self.folder = folder
        self.corpus = corpus
        self.featurizer = featurizer
        self.classes = classes
        self.learner = learner
        self.version_order = version_order
        self.registry = ModelRegistry(spark, f"{folder}/registry")
        self._original = VersionedTable(spark, f"{folder}/original")
        self._revisions = UpsertTable(
            spark, f"{folder}/revisions", corpus.id_col, ["_version"]
        )
        self._counts = VersionedTable(spark, f"{folder}/counts")

    def start_from(self, original: DataFrame) -> None:
        """Train and deploy a model on the original documents, skipping steps already completed."""
        if self._original.current() is None:
            label = F.col(self.corpus.label_col).alias("_stored_label")
            examples = self._with_example(original).select(
                self.corpus.id_col, label, "_example"
            )
            self._original.publish(examples)
        if self._counts.current() is None:
            self._counts.publish(
                _sum_count_deltas(
                    _compute_count_deltas(self._original.read(), F.col("_example"), 1)
                )
            )
        if self.registry.version_in_use() is None:
            self._deploy("the stored documents")

    def follow(self, feed: DataFrame, every: str | None = None) -> StreamJob:
        """Deploy an updated model after each micro-batch. Reading the job returns `parameters`."""
        return StreamJob(
            start_foreach_batch(feed, self._update, self.folder, every), self.parameters
        )

    def parameters(self) -> DataFrame:
        """Return the deployed model's parameters, one row per class and bucket."""
        model = self.registry.load()
        class_counts = F.lit(list(model.class_counts)).cast("array<bigint>")
        return model.parameter_table(self.spark).select(
            F.col("class_name").alias(self.corpus.label_col),
            "bucket",
            F.get(class_counts, model.class_index("class_name")).alias("n_train"),
            F.col("intercept").alias("log_prior"),
            F.col("coefficient").alias("log_likelihood"),
        )

    def _update(self, batch: DataFrame, batch_id: int) -> None:
        id_col = self.corpus.id_col
        version = F.struct(*self.version_order).alias("_version")
        versions = batch.select(
            id_col, self.corpus.label_col, *self.corpus.text_cols, version
        )
        with (
            cached(get_latest_versions(versions, [id_col], ["_version"])) as incoming,
            cached(self._changes(incoming)) as changes,
        ):
            if changes.count():
                self._count_once(changes, f"_BATCH_{batch_id}")
                self._revisions.upsert(changes.drop("_superseded"))
        self._deploy(f"batch {batch_id} of the feed")

    def _changes(self, incoming: DataFrame) -> DataFrame:
        """Return new or newer ``incoming`` versions, with their new and superseded examples."""
        id_col = self.corpus.id_col
        label_col = self.corpus.label_col
        incoming_ids = broadcast_if_small(incoming.select(id_col))
        original = self._original.read().join(incoming_ids, id_col, "left_semi")
        changes = incoming.join(
            original.withColumnRenamed("_example", "_superseded"), id_col, "left"
        )
        if self._revisions.exists():
            revisions = self._revisions.read().join(incoming_ids, id_col, "left_semi")
            previous_versions = revisions.select(
                id_col, F.struct("_version", "_example").alias("_held")
            )
            previous = F.col("_held")
            superseded = F.when(previous.isNull(), F.col("_superseded")).otherwise(
                previous["_example"]
            )
            changes = (
                changes.join(previous_versions, id_col, "left")
                .filter(previous.isNull() | (F.col("_version") > previous["_version"]))
                .withColumn("_superseded", superseded)
            )
        labelled = changes.withColumn(label_col, F.coalesce(label_col, "_stored_label"))
        return self._with_example(labelled).select(
            id_col, "_version", "_example", "_superseded"
        )

    def _with_example(self, df: DataFrame) -> DataFrame:
        """Add ``_example``: the row's label and term counts, or null if excluded from training."""
        label = F.col(self.corpus.label_col).cast("string")
        vector = F.unwrap_udt(self.featurizer.output_col)
        example = F.struct(
            label.alias("label"),
            vector["indices"].alias("buckets"),
            vector["values"].cast("array<int>").alias("terms"),
        )
        is_valid_example = label.isin(list(self.classes)) & has_text(
            self.corpus.text_cols
        )
        return hashed_tf(df, [self.featurizer]).withColumn(
            "_example", F.when(is_valid_example, example)
        )

    def _count_once(self, changes: DataFrame, batch_marker: str) -> None:
        if (Folder(self.spark, self._counts.current_path()) / batch_marker).exists():
            return
        additions = _compute_count_deltas(changes, F.col("_example"), 1)
        retractions = _compute_count_deltas(changes, F.col("_superseded"), -1)
        counts = _sum_count_deltas(
            self._counts.read().unionByName(additions).unionByName(retractions)
        )
        with self._counts.writing() as path:
            counts.write.parquet(path)
            Folder(self.spark, path).touch(batch_marker)
        self._counts.discard_before(self._counts.current())

    def _deploy(self, reason: str) -> None:
        training_set = training_set_from_counts(self._counts.read(), self.featurizer)
        self.registry.deploy(self.learner.fit(training_set), reason)


def _compute_count_deltas(df: DataFrame, example: Column, sign: int) -> DataFrame:
    """Return each ``example``'s count deltas by class and bucket. A negative sign retracts it."""
    bucket_counts = F.arrays_zip(
        F.array_append(example["buckets"], ALL_DOCUMENTS_BUCKET), example["terms"]
    )
    exploded = df.select(
        example["label"].alias("label"),
        F.inline(bucket_counts).alias("bucket", "terms"),
    )
    return exploded.withColumns(
        {"terms": sign * F.zeroifnull("terms"), "documents": F.lit(sign)}
    )


def _sum_count_deltas(deltas: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("terms", "documents")]
    return deltas.groupBy("label", "bucket").agg(*sums).filter(F.col("documents") != 0)

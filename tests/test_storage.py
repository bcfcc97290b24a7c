"""Tests that outputs are crash-safe and that a run deletes only what it created."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from doclabel.execution import (
    cached,
    default_setting,
    run_in_parallel,
    create_local_dataframe,
    repartition_small_scan,
)
from doclabel.models import ModelRegistry, NaiveBayes, fit
from doclabel.operators.features import Featurizer
from doclabel.sources.folders import Folder, scratch_folder, shared_root
from doclabel.sources.versions import VersionedTable
from doclabel.streaming.upserts import UpsertTable
from tests.support import assert_same_rows


def make_stub_session(master: str, conf: dict[str, str]):
    """Build a minimal SparkSession stub for testing `shared_root`."""
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_shared_root_uses_checkpoint_dir_and_requires_it_on_cluster():
    assert (
        shared_root(make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///c"}))
        == "hdfs:///c"
    )
    assert Path(shared_root(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_stub_session("yarn", {}))


def test_scratch_folder_is_deleted_on_context_exit(spark):
    with scratch_folder(spark, "test") as path:
        spark.range(1).write.parquet(path)
    assert not Path(urlparse(path).path).exists()


def test_preexisting_folder_cannot_be_removed(spark, tmp_path):
    (tmp_path / "kept").mkdir()
    with pytest.raises(PermissionError):
        (Folder(spark, tmp_path) / "kept").remove()
    with pytest.raises(FileExistsError):
        Folder(spark, tmp_path).new_child("kept")
    assert (tmp_path / "kept").is_dir()


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(spark.range(3))
    with pytest.raises(InterruptedError), table.writing() as path:
        spark.range(99).write.parquet(path)
        raise InterruptedError
    assert table.read().count() == 3
    table.publish(table.read().select((F.col("id") + 10).alias("id")))
    assert_same_rows(table.read(), [(10,), (11,), (12,)])


def test_only_versions_from_current_run_are_discarded(spark, tmp_path):
    VersionedTable(spark, tmp_path).publish(spark.range(1))
    table = VersionedTable(spark, tmp_path)
    for size in (2, 3):
        table.publish(spark.range(size))
    table.discard_before(3)
    assert table.committed() == [1, 3]


def test_upsert_keeps_latest_row_across_replays_restarts_and_compaction(
    spark, tmp_path
):
    rng = random.Random(3)
    batch_sizes = [4000, 5, 5, 0, 5, 3000, 3000, 5]
    batches = [
        [(rng.randrange(5000), rng.random()) for _ in range(n)] for n in batch_sizes
    ]
    latest_versions = {}
    table = UpsertTable(spark, tmp_path, "id", ["version"])
    for batch_id, batch in enumerate([*batches, batches[2], batches[0]]):
        if batch_id == 3:
            table = UpsertTable(spark, tmp_path, "id", ["version"])
            compacted_paths = sorted((tmp_path / "stored").iterdir())
        table.upsert(create_local_dataframe(spark, batch, "id int, version double"))
        for key, version in batch:
            latest_versions[key] = max(version, latest_versions.get(key, 0.0))
        assert_same_rows(table.read(), latest_versions.items(), tolerance=0)
        if batch_id == 4:
            assert sorted((tmp_path / "stored").iterdir()) == compacted_paths
    assert sorted((tmp_path / "stored").iterdir()) != compacted_paths


def test_registry_switches_only_on_promotion_and_can_roll_back(spark, tmp_path):
    def fit_single_class_model(label):
        train_df = create_local_dataframe(
            spark, [(label, "word")], "kind string, text string"
        )
        return fit(
            train_df, "kind", Featurizer(("text",), (), num_features=8), NaiveBayes()
        )

    registry = ModelRegistry(spark, tmp_path)
    with pytest.raises(LookupError):
        registry.load()
    old_version = registry.deploy(fit_single_class_model("old"), "first")
    new_version = registry.save(fit_single_class_model("new"))
    assert registry.load().labels == ("old",)
    registry.promote(new_version, "better")
    assert registry.load().labels == ("new",)
    registry.promote(old_version, "roll back")
    assert registry.version_in_use() == old_version
    with pytest.raises(LookupError):
        registry.promote(9, "never saved")


def test_cached_unpersists_on_failure_and_preserves_existing_cache(spark):
    df = spark.range(7)
    with pytest.raises(InterruptedError), cached(df):
        assert df.storageLevel.useMemory
        with cached(df):
            pass
        assert df.storageLevel.useMemory
        raise InterruptedError
    assert not df.storageLevel.useMemory


def test_default_setting_respects_session_config_and_is_unset_on_exit(spark):
    with default_setting(spark, "spark.sql.shuffle.partitions", 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    with default_setting(spark, "spark.sql.pivotMaxValues", 3):
        assert spark.conf.get("spark.sql.pivotMaxValues") == "3"
    assert spark.conf.get("spark.sql.pivotMaxValues", None) is None


def test_run_in_parallel_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "news")
    results = run_in_parallel(
        spark, lambda n: (n, sc.getLocalProperty("team")), range(4)
    )
    sc.setLocalProperty("team", None)
    assert results == [(n, "news") for n in range(4)]


def test_only_scans_with_few_or_skewed_partitions_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_scan(
            spark.range(9, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == cores
    )
    many_partitions_df = spark.range(1, numPartitions=cores + 1)
    balanced_df = spark.range(10 * cores, numPartitions=cores)
    skewed_df = balanced_df.filter("id < 10")
    assert repartition_small_scan(many_partitions_df, "id") is many_partitions_df
    assert repartition_small_scan(balanced_df, "id") is balanced_df
    assert (repartition_small_scan(skewed_df, "id") is skewed_df) == (cores <= 2)

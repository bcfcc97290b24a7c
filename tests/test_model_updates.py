"""Tests that streaming model updates match a full refit, regardless of batching or failures."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from doclabel.models import ModelRegistry
from doclabel.plans.streams import stream_model_updates
from doclabel.plans.streams_sql import CURRENT_MODEL
from doclabel.streaming.upserts import UpsertTable
from tests.support import assert_matches_sql
from tests.test_streaming import IncrementalSource


def test_partially_committed_batch_is_applied_exactly_once_after_restart(
    spark, tmp_path, monkeypatch
):
    def inject_failure(*_):
        raise OSError("stopped for the test")

    source = IncrementalSource(tmp_path / "data", "article_feed", parts=3)
    output_dir = tmp_path / "out"
    registry = ModelRegistry(spark, f"{output_dir}/live_model/registry")
    source.deliver()
    stream_model_updates(spark, source.path, output_dir)
    for failure_point in [(UpsertTable, "upsert"), (ModelRegistry, "promote")]:
        previous_model = registry.load()
        source.deliver()
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(*failure_point, inject_failure)
            stream_model_updates(spark, source.path, output_dir)
        assert np.array_equal(registry.load().idf, previous_model.idf)
        resumed_df = stream_model_updates(spark, source.path, output_dir)
        assert_matches_sql(resumed_df, source.path, CURRENT_MODEL)
        assert not np.array_equal(registry.load().idf, previous_model.idf)

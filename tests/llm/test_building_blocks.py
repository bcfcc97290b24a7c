import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from doclabel.execution import create_local_dataframe
from doclabel.llm import workers
from doclabel.llm.components import SMALL_GRAPH_MAX_EDGES, connected_components
from doclabel.llm.prefix_sums import add_running_totals
from doclabel.llm.staging import scratch_tables, stored
from doclabel.sources.folders import Folder, shared_root
from tests.llm.corpora import find_connected_components
from tests.support import assert_same_rows, rows_of


def test_running_totals_reset_per_group_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, f"g{n % 9}"]), n, n % 7) for n in range(600)
    ]
    rows += [("hot", 300, 300 % 7)] * 300
    counts, sizes, expected = Counter(), Counter(), []
    for group, position, size in sorted(rows, key=lambda row: row[1]):
        expected.append((group, position, size, counts[group], sizes[group]))
        counts[group] += 1
        sizes[group] += size
    df = create_local_dataframe(spark, rows, "g string, at long, size long")
    assert_same_rows(add_running_totals(df, ["at"], "size", by=["g"]), expected)


@pytest.mark.parametrize("few_links", [0, 30, SMALL_GRAPH_MAX_EDGES])
def test_connected_components_of_long_path_star_and_loops(spark, few_links):
    edges = [(n, n + 1) for n in range(120)] + [(500, n) for n in range(501, 700)]
    edges += [(800, 801), (801, 800), (900, 900)]
    edges_df = create_local_dataframe(spark, edges, "a long, b long")
    with scratch_tables(spark, "test") as store:
        actual = rows_of(connected_components(edges_df, store, few_links))
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(node for node, _ in actual) == sorted(set(expected) - {900})
    assert all(component in expected[node] for node, component in actual)
    assert len({component for _, component in actual}) == 3


def test_connected_components_of_random_graph_with_struct_nodes(spark):
    rng = random.Random(2)
    edges = [tuple(rng.sample(range(3000), 2)) for _ in range(SMALL_GRAPH_MAX_EDGES)]
    endpoint_cols = [
        F.struct(F.col(name).alias("n"), F.lit("x").alias("tag")).alias(name)
        for name in "ab"
    ]
    edges_df = create_local_dataframe(spark, edges, "a long, b long").select(
        *endpoint_cols
    )
    with scratch_tables(spark, "test") as store:
        actual = rows_of(
            connected_components(edges_df, store).select("node.n", "component.n")
        )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(node for node, _ in actual) == sorted(expected)
    assert all(component in expected[node] for node, component in actual)
    assert len({component for _, component in actual}) == len(
        set(map(min, expected.values()))
    )


def test_scratch_tables_are_deleted_and_stored_tables_persist(spark):
    root = Folder(spark, shared_root(spark))
    names_before = set(root.names())
    conf_before = spark.conf.getAll
    with scratch_tables(spark, "test") as store:
        stored_df = stored(
            store(spark.range(5)).select(F.sum("id").alias("total")), "total"
        )
    assert rows_of(stored_df) == [(10,)]
    assert len(set(root.names()) - names_before) == 1
    assert spark.conf.getAll == conf_before


def test_batches_are_split_by_byte_size_and_preserve_order():
    sizes = [1, 3 << 20, 2, 9 << 20, 3 << 20, 3]
    batches = list(
        workers.split_batches([pa.record_batch({"t": ["x" * n for n in sizes]})])
    )
    assert [len(text) for batch in batches for text in batch["t"].to_pylist()] == sizes
    assert all(
        batch.nbytes <= workers.BATCH_BYTES or batch.num_rows == 1 for batch in batches
    )

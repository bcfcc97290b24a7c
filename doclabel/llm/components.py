"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.functions.logic import bind
from doclabel.llm.staging import Store

# Reseeding the node order keeps the expected number of steps logarithmic in the node count.
# Reusing each seed for a few steps lets a star graph contract in two.
STEPS_PER_SEED = 4
# Merging edges sequentially is quadratic in the edge count, but takes under a second at this size.
SMALL_GRAPH_MAX_EDGES = 2048


def connected_components(
    edges: DataFrame, store: Store, edge_threshold: int = SMALL_GRAPH_MAX_EDGES
) -> DataFrame:
    """Map each ``node`` in the materialised edges ``(a, b)`` to its ``component``'s representative.

    Each step merges every node into the minimum of itself and its neighbours, in hash order.
    Steps use aggregations and joins, so no task collects a node's adjacency list. Once at most
    ``edge_threshold`` edges remain, one final step merges them all, avoiding several tiny steps.
    Nodes that have only self-loops are excluded.
    """
    edges = edges.select("a", "b").filter(F.col("a") != F.col("b"))
    mappings = []
    while (n_edges := edges.count()) > edge_threshold:
        mapping = store(
            _find_min_neighbours(edges, seed=len(mappings) // STEPS_PER_SEED)
        )
        edges = store(_contract_edges(edges, mapping))
        mappings.append(mapping)
    if n_edges:
        mappings.append(store(_small_graph_components(edges)))
    if len(mappings) < 2:
        return mappings[0] if mappings else edges.toDF("node", "component")
    # Compose the mappings in reverse, so that only the final join is as large as the graph.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = relabel(mapping, "component", components)
    return store(components)


def relabel(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their components. Unmatched nodes are unchanged."""
    labels = components.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    joined = df.join(labels, node_col, "left")
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).select(
        *df.columns
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    sort_keys = [
        F.struct(F.xxhash64(F.lit(seed), col), F.col(col).alias("node")) for col in "ab"
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*sort_keys).alias("first"),
        )
        .groupBy("node")
        .agg(F.min("first")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        relabel(relabel(edges, "a", mapping), "b", mapping)
        .filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _small_graph_components(edges: DataFrame) -> DataFrame:
    """Compute a small graph's components with quick-find, merging labels one edge at a time."""

    def merge_labels(labels: Column, edge: Column) -> Column:
        def replace_label(pair: Column) -> Column:
            return F.transform(
                labels, lambda old: F.when(old == pair[0], pair[1]).otherwise(old)
            )

        return bind(F.transform(edge, lambda i: F.element_at(labels, i)), replace_label)

    def label_nodes(nodes: Column) -> Column:
        def to_node_indices(edge: Column) -> Column:
            return F.transform(
                edge, lambda node: F.array_position(nodes, node).cast("int")
            )

        def build_row(node: Column, label: Column) -> Column:
            return F.struct(
                node.alias("node"), F.element_at(nodes, label).alias("component")
            )

        initial_labels = F.sequence(F.lit(1), F.size(nodes))
        labels = F.aggregate(
            F.transform("links", to_node_indices), initial_labels, merge_labels
        )
        return F.zip_with(nodes, labels, build_row)

    edge_list = edges.agg(
        F.sort_array(F.collect_list(F.array("a", "b"))).alias("links")
    )
    return edge_list.select(
        F.inline(bind(F.array_distinct(F.flatten("links")), label_nodes))
    )

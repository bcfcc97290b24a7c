"""Corpus self-join on the Jaccard similarity of word n-grams, using MinHash LSH.

Texts with identical n-gram sets are first deduplicated into one node. Nodes that share a band hash
go into the same bucket, where their full sets are compared. Candidate pairs are never materialised:
each bucket is partitioned into blocks, and a task compares one pair of blocks and emits at most one
row per node.

Buckets with several blocks are searched in two passes. The first compares nodes within each block,
which merges most near-duplicates into one cluster. The second compares only the nodes outside the
bucket's largest cluster with all others. Clustering therefore takes roughly linear time on a large
group of near-duplicates, without skipping any candidate pair that could merge two clusters.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from doclabel.llm.components import connected_components, relabel
from doclabel.llm.documents import document_key, fetch_rows_by_key, select_keyed_texts
from doclabel.llm.minhash import JaccardSimilarity, reduce_to_spanning_edges
from doclabel.llm.staging import Store, scratch_tables, get_shuffle_partitions, stored
from doclabel.llm.workers import extend_schema, map_batches

BLOCK_NODES = 512
# A node uses one block slot (``places``) per this many n-grams, so blocks hold fewer long texts.
NGRAMS_PER_PLACE = 1024


def jaccard_join(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    count_links: bool = True,
    block_nodes: int = BLOCK_NODES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each input row.

    Rows are clustered into connected components of the similarity graph. ``class_id`` is the
    cluster's smallest id, or null if all its ids are null. ``n_links`` is the number of other rows
    that meet the similarity threshold with this one. Computing it compares all distinct texts in a
    cluster, block by block, which is quadratic in cluster size; ``count_links=False`` omits it.

    A text with fewer words than the n-gram size matches only texts with exactly the same words, so
    null, empty and blank texts form one cluster. Duplicate rows match each other.
    """
    clustered = _assign_clusters(
        select_keyed_texts(docs, id_col, text_col), similarity, block_nodes, count_links
    )
    return clustered.select(
        F.col("key.id").alias("doc_id"),
        F.col("first.id").alias("class_id"),
        "class_size",
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_nodes: int = BLOCK_NODES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return exactly one unchanged row per `jaccard_join` cluster: the one with the smallest id."""
    clustered = _assign_clusters(
        select_keyed_texts(docs, id_col, text_col), similarity, block_nodes, False
    )
    retained_keys = clustered.select(F.col("first").alias("key")).distinct()
    return fetch_rows_by_key(
        retained_keys, docs, document_key(id_col, text_col)
    ).select("row.*")


def _assign_clusters(
    texts: DataFrame, similarity: JaccardSimilarity, block_nodes: int, count_links: bool
) -> DataFrame:
    """Return each row's ``key`` with its cluster's smallest key (``first``) and ``class_size``.

    Also returns ``n_links`` if ``count_links`` is set.
    """
    texts = texts.withColumn("text", F.col("text").cast("binary"))
    with scratch_tables(texts.sparkSession, "jaccard") as store:
        sketches = store(_compute_sketches(texts, similarity))
        nodes = store(
            sketches.groupBy("node", "places").agg(
                F.min("key").alias("key"),
                F.count("*").alias("n_rows"),
                F.first("bands").alias("bands"),
            )
        )
        search = _CandidateSearch(nodes, texts, similarity, block_nodes, store)
        unlabelled = nodes.drop("bands").withColumn("class", F.col("node"))
        labelled = store(relabel(unlabelled, "class", search.classes()))
        clusters = store(
            labelled.groupBy("class").agg(
                F.min("key").alias("first"),
                F.sum("n_rows").alias("class_size"),
                F.count("*").alias("n_nodes"),
                F.sum("places").alias("all_places"),
            )
        )
        labelled = labelled.drop("key").join(clusters, "class")
        output_cols = ["node", "first", "class_size"]
        if count_links:
            link_counts = search.linked_rows(labelled.filter(F.col("n_nodes") > 1))
            labelled = labelled.join(link_counts, "node", "left")
            output_cols.append(
                (F.col("n_rows") - 1 + F.zeroifnull("linked_rows")).alias("n_links")
            )
        assignments = store(labelled.select(*output_cols))
        return stored(
            sketches.select("key", "node").join(assignments, "node").drop("node"),
            "classes",
        )


def _compute_sketches(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = [similarity.shingles(text) for text in batch["text"].to_pylist()]
        return pa.record_batch(
            {
                "key": batch["key"],
                "node": [
                    xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
                ],
                "places": [
                    len(shingles) // NGRAMS_PER_PLACE + 1 for shingles in shingle_sets
                ],
                "bands": [
                    similarity.band_hashes(shingles) for shingles in shingle_sets
                ],
            }
        )

    schema = extend_schema(
        texts, ["key"], "node binary, places long, bands array<long>"
    )
    return map_batches(texts, sketch_batch, schema)


class _CandidateSearch:
    """Compares candidate nodes by their texts, using the LSH buckets with at least two nodes."""

    def __init__(
        self,
        nodes: DataFrame,
        texts: DataFrame,
        similarity: JaccardSimilarity,
        block_nodes: int,
        store: Store,
    ):
        self.similarity = similarity
        self.block_nodes = block_nodes
        self.store = store
        node_buckets = nodes.select(
            "node", "places", F.explode("bands").alias("bucket")
        )
        # Near-duplicates share many bands, so deduplicate buckets that have the same members.
        buckets = (
            node_buckets.groupBy("bucket")
            .agg(
                F.count("*").alias("n_nodes"),
                F.sum("places").alias("all_places"),
                F.bit_xor(F.xxhash64("node")).alias("membership"),
            )
            .filter(F.col("n_nodes") > 1)
            .groupBy("membership", "all_places")
            .agg(F.min("bucket").alias("bucket"))
        )
        self.members = store(
            node_buckets.join(store(buckets.drop("membership")), "bucket")
        )
        candidates = nodes.join(self.members.select("node").distinct(), "node")
        candidate_texts = candidates.select("key", "node", "n_rows").join(texts, "key")
        self.texts = store(candidate_texts.drop("key").dropDuplicates(["node"]))

    def classes(self) -> DataFrame:
        """Return the connected ``component`` of each ``node`` that has at least one edge."""
        members = self.members.withColumn("class", F.col("node"))
        blocks = members.withColumn(
            "block", _assign_block(self._n_blocks(F.col("all_places")))
        )
        clusters = self._merged(blocks.withColumn("other", F.col("block")))

        multi_block_members = members.filter(F.col("all_places") > self.block_nodes)
        if multi_block_members.isEmpty():
            return clusters
        multi_block_members = self.store(
            relabel(multi_block_members, "class", clusters)
        )
        merges = self._merged(self._outsiders_with_all(multi_block_members))
        if merges.isEmpty():
            return clusters
        return relabel(clusters, "component", merges).unionByName(merges).distinct()

    def linked_rows(self, nodes: DataFrame) -> DataFrame:
        """Return the total row count of each node's neighbours in the similarity graph."""

        def count_linked_rows(
            tile: pa.Table, left: np.ndarray, right: np.ndarray
        ) -> pa.Table:
            n_rows = tile["n_rows"].to_numpy()
            src = np.append(left, right)
            dst = np.append(right, left)
            link_counts = np.bincount(src, n_rows[dst], len(n_rows)).astype(np.int64)
            return pa.table({"node": tile["node"], "rows": link_counts}).filter(
                link_counts > 0
            )

        n_blocks = self._n_blocks(F.col("all_places"))
        block_pairs = (
            nodes.select("node", "class", "all_places", F.col("class").alias("bucket"))
            .withColumn("block", _assign_block(n_blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        )
        counts = self._compare(block_pairs, count_linked_rows, "node binary, rows long")
        return counts.groupBy("node").agg(F.sum("rows").alias("linked_rows"))

    def _n_blocks(self, n_slots: Column) -> Column:
        return F.ceil(n_slots / self.block_nodes)

    def _outsiders_with_all(self, members: DataFrame) -> DataFrame:
        """Assign block pairs that compare nodes outside a bucket's largest cluster with all others.

        The largest cluster gets its own blocks, which are not compared with each other.
        """
        largest_clusters = (
            members.groupBy("bucket", "class")
            .agg(F.sum("places").alias("places"))
            .groupBy("bucket")
            .agg(
                F.max(F.struct("places", "class"))["class"].alias("largest"),
                self._n_blocks(F.max("places")).alias("n_inside"),
                self._n_blocks(F.sum("places") - F.max("places")).alias("n_outside"),
            )
            .filter(F.col("n_outside") > 0)
        )
        is_in_largest = F.col("class") == F.col("largest")
        n_inside = F.col("n_inside")
        n_outside = F.col("n_outside")
        block = F.when(is_in_largest, n_outside + _assign_block(n_inside)).otherwise(
            _assign_block(n_outside)
        )
        n_paired_blocks = F.when(is_in_largest, n_outside).otherwise(
            n_outside + n_inside
        )
        return (
            members.join(self.store(largest_clusters), "bucket")
            .withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        )

    def _merged(self, block_pairs: DataFrame) -> DataFrame:
        """Merge clusters into connected components using the edges found in ``block_pairs``."""

        def build_spanning_edges(
            tile: pa.Table, left: np.ndarray, right: np.ndarray
        ) -> pa.Table:
            nodes, roots = reduce_to_spanning_edges(left, right, tile.num_rows)
            return pa.table(
                {"a": tile["class"].take(nodes), "b": tile["class"].take(roots)}
            )

        edges = self._compare(block_pairs, build_spanning_edges, "a binary, b binary")
        return connected_components(self.store(edges.distinct()), self.store)

    def _compare(
        self,
        block_pairs: DataFrame,
        aggregate_edges: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Compare each ``block`` of a ``bucket`` with the block given in its ``other`` column.

        ``aggregate_edges`` receives both blocks' rows and the row indices of each edge's endpoints.
        """
        similarity = self.similarity

        def compare_blocks(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node")
            shingle_sets = [
                similarity.shingles(text) for text in tile["text"].to_pylist()
            ]
            block = tile["block"].to_numpy()
            other_block = tile["other"].to_numpy()
            if block[0] == other_block[0]:
                return aggregate_edges(
                    tile,
                    *np.nonzero(
                        np.triu(similarity.are_linked(shingle_sets, shingle_sets))
                    ),
                )
            left = np.flatnonzero(block < other_block)
            right = np.flatnonzero(block > other_block)
            adjacency = similarity.are_linked(
                [shingle_sets[i] for i in left], [shingle_sets[i] for i in right]
            )
            left_indices, right_indices = np.nonzero(adjacency)
            return aggregate_edges(tile, left[left_indices], right[right_indices])

        tiles = (
            block_pairs.select("node", "class", "bucket", "block", "other")
            .join(self.texts, "node")
            .withColumns(
                {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
            )
            .repartition(get_shuffle_partitions(block_pairs), "bucket", "low", "high")
        )
        return tiles.groupBy("bucket", "low", "high").applyInArrow(
            compare_blocks, schema
        )


def _assign_block(n_blocks: Column) -> Column:
    """Hash a node to a block, salted by bucket so that blocks overlap and connect across buckets."""
    return F.pmod(F.xxhash64("bucket", "node"), n_blocks)

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from doclabel.llm import queries
from doclabel.llm.jaccard_join import drop_near_duplicates, jaccard_join
from doclabel.llm.minhash import JaccardSimilarity
from tests.llm.corpora import (
    documents,
    add_typos,
    find_connected_components,
    id_order,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
    split_words,
)
from tests.support import assert_same_rows


def brute_force_dedup(rows) -> list[tuple]:
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row_idx, (_, text) in enumerate(rows):
        words = split_words(text)
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(row_idx)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 9 * n >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    clusters = find_connected_components(range(len(rows)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (
            rows[row_idx][0],
            min((rows[i][0] for i in cluster), key=id_order),
            len(cluster),
            degrees[row_idx],
        )
        for row_idx, cluster in clusters.items()
    ]


def make_near_duplicates() -> list[tuple]:
    """Build a large cluster, a transitive chain, texts sharing only a passage, and pairs near the threshold."""
    base = generate_text(30, 150)
    chain = generate_text(31, 400).split()
    passage = generate_text(32, 120)
    at_threshold = generate_text(33, 104).split()
    below_threshold = generate_text(34, 104).split()
    texts = [add_typos(base, n, n % 6) for n in range(90)]
    texts += [" ".join(chain[i : i + 104]) for i in range(0, 200, 8)]
    texts += [
        f"{passage} {add_typos(generate_text(40 + n // 2, 30), n, 1)}"
        for n in range(40)
    ]
    texts += map(
        " ".join,
        [at_threshold, at_threshold[:84], below_threshold, below_threshold[:83]],
    )
    return list(enumerate(texts, 100))


def test_banding_uses_longest_bands_that_meet_target_recall():
    bands, rows_per_band = JaccardSimilarity().banding
    assert (bands, rows_per_band) == (31, 6)
    assert (
        1 - (1 - 0.8**rows_per_band) ** bands
        >= 0.9999
        > 1 - (1 - 0.8**rows_per_band) ** (bands - 1)
    )
    with pytest.raises(ValueError):
        JaccardSimilarity(threshold=0.01)


def test_band_collisions_match_binomial_mean_and_variance():
    similarity = JaccardSimilarity()
    collision_counts = []
    for seed in range(1000):
        words = generate_text(seed, 104).encode().split()
        a, b = (similarity.shingles(b" ".join(part)) for part in (words, words[:84]))
        collision_counts.append(
            (similarity.band_hashes(a) == similarity.band_hashes(b)).sum()
        )
    collision_prob = 0.8**6
    assert np.mean(collision_counts) == pytest.approx(31 * collision_prob, rel=0.05)
    assert np.var(collision_counts) == pytest.approx(
        31 * collision_prob * (1 - collision_prob), rel=0.2
    )


@pytest.mark.parametrize("block_nodes", [2, 512])
def test_clusters_and_degrees_match_brute_force(spark, block_nodes):
    rows = make_edge_case_rows() + make_near_duplicates()
    actual = jaccard_join(documents(spark, rows), block_nodes=block_nodes)
    assert_same_rows(actual, brute_force_dedup(rows))


def test_keeps_one_full_row_per_cluster(spark):
    rows = make_edge_case_rows() + [
        (20 + n, add_typos(generate_text(1, 80), n, 1)) for n in range(3)
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [-9, 1, 2, 5, 6, 6, 11, 12, 13, 14, 15, None]
    actual = deduped_df.select("doc_id", "text").collect()
    assert sorted((row.doc_id for row in actual), key=id_order) == expected
    assert set(map(tuple, actual)) <= set(rows)


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    expected = brute_force_dedup(list(load_sample_texts(data_dir).items()))
    assert_same_rows(queries.near_duplicate_clusters(spark, data_dir), expected)

import random
from itertools import combinations

import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from doclabel.execution import create_local_dataframe
from doclabel.llm import line_dedup, queries, staging
from doclabel.llm.line_dedup import _find_cross_group_pairs, remove_similar_lines
from doclabel.llm.simhash import MAX_FEATURES_PER_LANE, LineMatcher, fingerprint_lines
from doclabel.llm.staging import scratch_tables
from doclabel.sources import folders
from tests.llm.corpora import (
    documents,
    add_typos,
    find_connected_components,
    id_order,
    make_edge_case_rows,
    generate_text,
    load_sample_texts,
)
from tests.support import assert_same_rows


def normalise_line(line: str) -> str:
    words = regex.findall(r"[\p{L}\p{M}]+", line.lower())
    return " ".join(
        line.split() if not words and regex.search(r"\p{N}", line) else words
    )


def simhash(line: str) -> int:
    features = set(line.encode().split())
    features = features if len(features) >= 4 else {line.encode()}
    hashes = [
        (xxh64_intdigest(feature, 42), min(len(feature), 6)) for feature in features
    ]
    votes = (
        sum(w if value >> bit & 1 else -w for value, w in hashes) for bit in range(64)
    )
    return sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def is_similar(a: str, b: str) -> bool:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for y, diagonal, upper in zip(b, prev_costs, prev_costs[1:]):
            costs.append(min(diagonal + (x != y), upper + 1, costs[-1] + 1))
    return 5 * costs[-1] <= max(len(a), len(b))


def brute_force_dedup(rows) -> list[tuple]:
    """Compute the expected result by comparing all pairs of lines on edit similarity alone."""
    lines = {
        normalise_line(line) for _, text in rows for line in (text or "").split("\n")
    } - {""}
    trigrams = {line: set(zip(line, line[1:], line[2:])) for line in lines}

    def is_match(a: str, b: str) -> bool:
        # An edit removes at most three trigrams, so this lower bound saves time without changing the result.
        min_edits = max(len(trigrams[a] - trigrams[b]) // 3, abs(len(a) - len(b)))
        return 5 * min_edits <= max(len(a), len(b)) and is_similar(a, b)

    clusters = find_connected_components(
        lines, (pair for pair in combinations(lines, 2) if is_match(*pair))
    )
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: id_order(row[0])):
        kept_lines, removed = [], []
        for line_idx, line in enumerate((text or "").split("\n")):
            if normalise_line(line) in seen:
                removed.append(line_idx)
            else:
                kept_lines.append(line)
                seen |= clusters.get(normalise_line(line), set())
        results[doc_id, text] = (
            doc_id,
            "\n".join(kept_lines),
            len(kept_lines) + len(removed),
            removed,
        )
    return [results[row] for row in rows]


def test_deduplicates_edge_cases_and_boilerplate_variants(spark):
    boilerplate = generate_text(50, 60)
    rows = make_edge_case_rows() + [
        (20, "Page 1 of 7\n\n---\nOwn words\nown words!"),
        (21, f"{boilerplate}\n\n---\nPAGE 2 of 7.\r"),
        *(
            (100 + n, f"{generate_text(100 + n, 8)}\n{add_typos(boilerplate, n, 1)}")
            for n in range(8)
        ),
    ]
    expected = brute_force_dedup(rows)
    assert_same_rows(remove_similar_lines(documents(spark, rows)), expected)
    removed = {row[0]: row[3] for row in expected}
    assert (removed[20], removed[21]) == ([4], [3])
    assert sum(removed[100 + n] == [1] for n in range(8)) == 8


def test_finds_similar_lines_regardless_of_simhash_distance(spark):
    pairs = []
    for seed, n_words in enumerate([10, 20, 40, 60, 90] * 4):
        words = generate_text(seed, n_words).split()
        for i in random.Random(seed).sample(range(n_words), n_words // 7):
            words[i] = generate_text(1000 + 100 * seed + i, 1)
        pairs.append((generate_text(seed, n_words), " ".join(words)))
        line = generate_text(100 + seed, n_words)
        pairs.append((line, add_typos(line, seed, n_words // 4)))
    # Add one pair exactly at the similarity threshold and one just below it.
    pairs += [
        (f"{generate_text(n, 40)[:119]}q", f"{generate_text(n, 40)[:119]}q{'z' * n}")
        for n in (30, 31)
    ]
    assert sum((simhash(a) ^ simhash(b)).bit_count() > 12 for a, b in pairs) > 10
    rows = [(n, "\n".join(pair)) for n, pair in enumerate(pairs)]
    expected = brute_force_dedup(rows)
    assert [removed for *_, removed in expected] == [[1]] * 41 + [[]]
    assert_same_rows(remove_similar_lines(documents(spark, rows)), expected)


def test_removes_near_duplicates_of_short_and_unspaced_lines(spark):
    # All lines and their typos are synthetic test data.
    cjk_text = "".join(map(chr, random.Random(1).sample(range(0x4E00, 0x9F00), 150)))
    similar = [
        ("All rights reserved", "All right reserved"),
        ("Share", "Shore"),
        ("版权所有不得转载", "版权所有不可转载"),
        ("この記事の無断転載を禁じます。", "この写真の無断転載を禁じます。"),
        ("สงวนลิขสิทธิ์ทั้งหมด", "สงวนลิขสิทธิทั้งหมด"),
        (cjk_text, f"{cjk_text[:40]}之{cjk_text[41:90]}{cjk_text[95:]}"),
        *(
            (cjk_text[n : n + 5], cjk_text[n : n + 5].replace(cjk_text[n + 2], "之"))
            for n in (0, 9, 18)
        ),
        *((cjk_text[-n:], cjk_text[-n - n // 4 :]) for n in (15, 31, 63)),
    ]
    dissimilar = [("Home", "Hose"), ("Next page", "Last page")]
    rows = [(n, "\n".join(pair)) for n, pair in enumerate(similar + dissimilar)]
    expected = brute_force_dedup(rows)
    assert [removed for *_, removed in expected] == [[1]] * len(similar) + [[]] * len(
        dissimilar
    )
    assert_same_rows(remove_similar_lines(documents(spark, rows)), expected)


def test_removes_duplicate_numeric_lines_and_keeps_distinct_numbers(spark):
    # The phone numbers and dates are synthetic test data.
    rows = [
        (1, "+1 555-0100\n2024-01-05\n1.5 | 20\n---\n٢٠٢٤"),
        (2, "+1 555-0100\r\n2024-01-06\n-1.5 | 20\n---\n٢٠٢٤\n2024-01-05\n+1 555-0101"),
    ]
    deduped_text = "2024-01-06\n-1.5 | 20\n---\n+1 555-0101"
    expected = [(*rows[0], 5, []), (2, deduped_text, 7, [0, 4, 5])]
    assert_same_rows(remove_similar_lines(documents(spark, rows)), expected)


def test_clusters_lines_that_do_not_match_bucket_representative(spark):
    """Short keys put unrelated lines in the same bucket, so most matches don't involve its representative."""
    matcher = LineMatcher(blocks=16, radius=15)
    rows = [(n, add_typos(generate_text(n % 25, 5), n, n % 4)) for n in range(150)]
    expected = brute_force_dedup(rows)
    assert_same_rows(
        remove_similar_lines(documents(spark, rows), matcher, block_lines=4), expected
    )
    assert sum(not removed for *_, removed in expected) < 60


def test_large_group_is_paired_only_with_other_groups_in_its_bucket(spark):
    rows = [(1, n, min(n, 2)) for n in range(3000)] + [
        (2, n, 2) for n in range(2, 3000)
    ]
    members_df = create_local_dataframe(
        spark, rows, "bucket long, digest long, group long"
    )
    members_df = members_df.select("bucket", F.struct("digest").alias("line"), "group")
    with scratch_tables(spark, "test") as materialize:
        pairs_df = _find_cross_group_pairs(members_df, 100, materialize).select(
            "a.digest", "b.digest"
        )
        assert_same_rows(pairs_df, [(a, b) for a in (0, 1) for b in range(a + 1, 3000)])


def test_edit_similarity_matches_reference_levenshtein(spark):
    rng = random.Random(5)

    def make_line(n_words: int) -> str:
        return " ".join(rng.choices(["a", "ab", "aé", "abab"], k=n_words))

    pairs = [
        (make_line(rng.randint(1, 9)), make_line(rng.randint(1, 9)))
        for _ in range(1500)
    ]
    pairs += [(make_line(70), make_line(70)) for _ in range(10)]
    pairs += [
        (generate_text(1, 40), add_typos(generate_text(1, 40), 1, n))
        for n in (0, 20, 40)
    ]
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
    actual = pairs_df.withColumn(
        "ok", LineMatcher().are_similar(F.col("a"), F.col("b"))
    )
    assert_same_rows(actual, [(a, b, is_similar(a, b)) for a, b in pairs])


def test_early_exit_rejects_only_dissimilar_lines(spark):
    # The lines and their typos are synthetic test data.
    rng, pairs = random.Random(6), []
    for seed in range(1200):
        line = generate_text(seed, rng.randint(1, 9))
        chars = list(line)
        for _ in range(len(line) // 5 + rng.randint(0, 2)):
            i = rng.randrange(len(chars) + 1)
            chars[i : i + rng.randint(0, 1)] = rng.choice(["", "x", "之", "\U00020000"])
        pairs.append((line, "".join(chars)))
    # Add pairs shifted up to or beyond the edit limit, and pairs with evenly spaced edits.
    line = generate_text(1, 30)[:100]
    for n in (10, 11, 20, 21):
        pairs += [
            (line, variant) for variant in (line[n:], line[:-n], line[n:] + "x" * n)
        ]
    for n in (4, 5):
        pairs.append((line, "".join(x if i % n else "x" for i, x in enumerate(line))))
    pairs += [(b, a) for a, b in pairs]
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
    actual = pairs_df.withColumn(
        "ok", LineMatcher().are_within_limit(F.col("a"), F.col("b"))
    )
    assert_same_rows(actual, [(a, b, is_similar(a, b)) for a, b in pairs])


def test_long_line_similarity_matches_full_levenshtein(spark):
    # The lines and their typos are synthetic test data.
    line = generate_text(1, 600)[:2500]
    repetitive_line = "löng live the king " * 130
    pairs = [
        (repetitive_line, repetitive_line.replace("king", word))
        for word in ("kings", "之", "emperor")
    ]
    pairs += [(line, generate_text(2, 600)[:2500]), (line, line[1250:] + line[:1250])]
    for n in (250, 251, 500, 501):
        pairs += [
            (line, line[n:]),
            (line, line[n:] + "之" * n),
            (line[:-n] + "之" * n, line),
        ]
    for n in (4, 5):
        pairs.append((line, "".join(x if i % n else "之" for i, x in enumerate(line))))
    matcher = LineMatcher()
    a = F.col("a")
    b = F.col("b")
    expected = 5 * F.levenshtein(a, b) <= F.greatest(F.length(a), F.length(b))
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
    result = pairs_df.select(
        expected, matcher.are_similar(a, b), matcher.are_within_limit(a, b)
    )
    assert set(map(tuple, result.collect())) == {
        (True, True, True),
        (False, False, False),
    }


def test_each_pair_is_verified_at_most_once(spark, monkeypatch):
    compared_pairs = []
    original_verify = line_dedup._verified

    def record_and_verify(pairs_df, *args):
        compared_pairs.extend(
            frozenset(pair) for pair in pairs_df.select("a", "b").collect()
        )
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", record_and_verify)
    rows = [(n, f"{generate_text(100, 30)} {generate_text(n, 25)}") for n in range(12)]
    assert_same_rows(
        remove_similar_lines(documents(spark, rows)), brute_force_dedup(rows)
    )
    assert len(rows) < len(compared_pairs) == len(set(compared_pairs))


def test_most_random_collisions_are_pruned_before_edit_distance_check(
    spark, monkeypatch
):
    random_collisions = set()
    checked_pairs = set()
    original_write = staging.write_parquet

    def write_and_record(df, path, *args):
        original_write(df, path, *args)
        if "b_text" in df.columns:
            pairs_df = spark.read.parquet(path).filter(F.col("count") <= 2)
            random_collisions.update(pairs_df.select("a", "b").collect())
        if "ok" in df.columns:
            checked_pairs.update(spark.read.parquet(path).select("a", "b").collect())

    monkeypatch.setattr(staging, "write_parquet", write_and_record)
    rows = [(n, add_typos(generate_text(n % 60, 30), n, 2)) for n in range(65)]
    result = remove_similar_lines(
        documents(spark, rows), LineMatcher(blocks=16, radius=15)
    )
    assert_same_rows(result, brute_force_dedup(rows))
    assert len(random_collisions) > 500
    assert len(checked_pairs & random_collisions) < len(random_collisions) / 20


def test_finds_all_shared_buckets_and_spreads_hot_bucket_across_partitions(
    spark, no_broadcasts
):
    shared_rows = [(-1, n) for n in range(2000)] + [(n // 2, n) for n in range(200)]
    singleton_rows = [(n, n) for n in range(1000, 2000)]
    keys_df = create_local_dataframe(
        spark, shared_rows + singleton_rows, "bucket long, id long"
    )
    actual = line_dedup._filter_shared_buckets(
        keys_df, line_dedup._find_hot_buckets(keys_df)
    )
    assert_same_rows(actual, shared_rows)
    partition_sizes = [
        n for _, n in actual.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < len(shared_rows) / 4


def test_peak_scratch_disk_usage_stays_close_to_input_size(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(folders, "shared_root", lambda _: str(tmp_path))
    rows = [(n, generate_text(n, 55)) for n in range(5000)]
    root = folders.Folder(spark, tmp_path)
    original_write = staging.write_parquet
    sizes = [root.size()]

    def write_and_measure(*args):
        original_write(*args)
        sizes.append(root.size())

    monkeypatch.setattr(staging, "write_parquet", write_and_measure)
    result = remove_similar_lines(documents(spark, rows))
    assert_same_rows(result, [(*row, 1, []) for row in rows])
    assert max(sizes) - sizes[0] < 1.8 * sum(len(text.encode()) for _, text in rows)


def test_multi_pass_dedup_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MIN_PASS_BYTES", 1)
    rows = [(n, add_typos(generate_text(n % 10, 20), n, 2)) for n in range(40)]
    expected = brute_force_dedup(rows)
    assert sum(not removed for *_, removed in expected) == 10
    assert_same_rows(remove_similar_lines(documents(spark, rows)), expected)


def test_fingerprints_match_reference_simhash_for_any_line_length(spark):
    word_counts = [1, 3, 4, 50, MAX_FEATURES_PER_LANE, MAX_FEATURES_PER_LANE + 1]
    rows = [(n, [f"{i:06d}" for i in range(n)]) for n in word_counts]
    actual = fingerprint_lines(
        create_local_dataframe(spark, rows, "n int, words array<string>")
    ).collect()
    expected = {n: simhash(" ".join(words)) for n, words in rows}
    assert {row.n: row.line.simhash % 2**64 for row in actual} == expected


def test_fingerprints_within_hamming_radius_share_a_bucket_key():
    for matcher in (LineMatcher(), LineMatcher(blocks=6, radius=3)):
        masks = matcher.masks()
        for flipped_bits in combinations(range(64), matcher.radius):
            assert any(
                mask & sum(1 << bit for bit in flipped_bits) == 0 for mask in masks
            )


def test_empty_input(spark):
    assert remove_similar_lines(documents(spark, [])).collect() == []


def test_query_removes_exact_and_near_duplicate_lines(spark, data_dir):
    texts = load_sample_texts(data_dir)
    result = queries.line_deduplicated_texts(spark, data_dir).collect()
    assert sorted(row.doc_id for row in result) == list(texts)
    for row in result:
        lines = enumerate(texts[row.doc_id].split("\n"))
        assert row.text == "\n".join(line for i, line in lines if i not in row.removed)
    kept_lines = [
        normalise_line(line)
        for row in result
        for line in row.text.split("\n")
        if normalise_line(line)
    ]
    distinct_lines = {
        normalise_line(line) for text in texts.values() for line in text.split("\n")
    } - {""}
    assert (
        0.9 * len(distinct_lines)
        < len(set(kept_lines))
        == len(kept_lines)
        < len(distinct_lines)
    )

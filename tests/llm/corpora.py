"""Synthetic test documents and pure-Python reference implementations of shared operator logic."""

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doclabel.execution import create_local_dataframe

# Names that the operators use for their internal and output columns.
COLLIDING_COLUMN_NAMES = [
    *(
        "key",
        "row",
        "id",
        "ids",
        "size",
        "shard",
        "slot",
        "kept",
        "score",
        "words",
        "line",
    ),
    *("node", "class", "chunk", "origin", "block", "epoch", "start", "a.b", "_range"),
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text with almost no word overlap between seeds."""
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstuwé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(n_words)
    )


def add_typos(text: str, seed: int, n_edits: int) -> str:
    """Append a letter to ``n_edits`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] += rng.choice("xyz")
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows with nulls, duplicates, ties, blanks, special characters and long text."""
    long_text = "\n".join(generate_text(1000 + n, 150) + "." for n in range(200))
    return [
        (1, generate_text(1, 80)),
        (2, None),
        (3, ""),
        (4, " \t\r\n\x0b\x0c "),
        (5, generate_text(5, 70)),
        (5, generate_text(5, 70)),
        (5, generate_text(5, 70)),
        (6, generate_text(6, 60)),
        (6, generate_text(7, 60)),
        (None, generate_text(1, 80)),
        (None, generate_text(8, 55)),
        (None, None),
        (-9, "one"),
        (10, "one"),
        (
            11,
            "日本語のテキスト \N{SLIGHTLY SMILING FACE}\x00nul\xa0no\x85break\N{EM SPACE}em",
        ),
        (
            12,
            "  two  spaces \N{LOWER ONE EIGHTH BLOCK}mark <s> <|endoftext|> it's\r\n\r\nend ",
        ),
        (13, long_text),
        (2**62, long_text),
        (14, "x" * 5000),
        (15, "again " * 300),
    ]


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding a map column and columns with colliding names."""
    extra_cols = [F.lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES]
    tags = F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    return create_local_dataframe(spark, rows, schema).select("*", *extra_cols, tags)


def load_sample_texts(data_dir: str) -> dict[int, str]:
    """Load the texts of the ``documents`` table in ``data_dir``, keyed by id."""
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    return {doc_id: text or "" for doc_id, text in zip(table["doc_id"], table["text"])}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

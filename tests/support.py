"""Assertion helpers and pure-Python reference implementations of the library's Spark logic."""

import hashlib
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def rows_of(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert two DataFrames or row lists match in any order, with floats within ``tolerance``."""
    actual, expected = (
        sorted(
            rows_of(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df, rows)


def compute_split_bucket(key) -> int:
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 10_000


def weighted_f1(pairs) -> float:
    """Compute the weighted F1 score of (label, prediction) pairs."""
    pairs = [tuple(pair) for pair in pairs]
    label_counts, prediction_counts = (Counter(values) for values in zip(*pairs))
    true_positives = Counter(
        label for label, prediction in pairs if label == prediction
    )
    total = sum(
        n * 2 * true_positives[name] / (n + prediction_counts[name])
        for name, n in label_counts.items()
    )
    return total / len(pairs)


def majority_f1(labels) -> float:
    """Compute the weighted F1 score of a baseline that always predicts the majority class."""
    labels = list(labels)
    majority_label = Counter(labels).most_common(1)[0][0]
    return weighted_f1((label, majority_label) for label in labels)


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, (tuple, list)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 5))
    return (1, value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected

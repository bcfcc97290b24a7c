"""Shared input conventions and helpers for the corpus operators.

- Null text is treated as an empty string. Texts are never truncated.
- Ids may be null or duplicated. A document is identified by its id and text together, so rows that
  match on both are the same document. Ordering is by id, nulls last, with ties broken by text hash.
- Only the specified columns are read, so other columns may have any name. Functions that return
  input rows preserve the input columns.
- An empty input produces an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclabel.functions.logic import named

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text_col: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(named(text_col), F.lit(""))


def words(text: Column) -> Column:
    """Tokenise text on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def row_key(row_id: Column, fingerprint: Column) -> Column:
    """Build a sortable composite row key. It is never null, so it is safe as a join key."""
    return F.struct(
        row_id.isNull().alias("has_no_id"),
        row_id.alias("id"),
        fingerprint.alias("fingerprint"),
    )


def document_key(id_col: str, text_col: str) -> Column:
    """Build a document's `row_key` from its id and text hash."""
    return row_key(named(id_col), F.xxhash64(text_or_empty(text_col)))


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the document ``key`` and ``text`` of each row."""
    return docs.select(
        document_key(id_col, text_col).alias("key"),
        text_or_empty(text_col).alias("text"),
    )


def whole_row_hash(df: DataFrame) -> Column:
    """Hash all columns of a row, regardless of data type."""
    values = [named(name).cast("string") for name in df.columns]
    return F.xxhash64(*values, *(value.isNull() for value in values))


def fetch_rows_by_key(
    lookup_keys: DataFrame, docs: DataFrame, key: Column
) -> DataFrame:
    """Join ``lookup_keys`` to ``docs`` on ``key``, adding the matching row as the struct ``row``.

    ``docs`` is deduplicated by key deterministically and is shuffled once.
    """
    keyed_docs = docs.select(
        key.alias("key"),
        F.struct(*map(named, docs.columns)).alias("row"),
        whole_row_hash(docs).alias("choice"),
    )
    return (
        keyed_docs.groupBy("key")
        .agg(F.min_by("row", "choice").alias("row"))
        .join(lookup_keys, "key")
    )

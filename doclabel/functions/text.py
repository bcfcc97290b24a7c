"""Column expressions for text processing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from doclabel.functions.logic import any_of

# Token separators other than the space: tab, LF, vertical tab, form feed and CR.
OTHER_SEPARATORS = r"[\t-\r]"
# Consecutive line breaks, which previews collapse to a single space.
LINE_BREAKS = r"[\r\n]+"


def combined_text(text_cols: Sequence[str]) -> Column:
    """Concatenate the non-null texts with spaces, then lowercase and trim. Never returns null."""
    return F.trim(F.lower(F.concat_ws(" ", *text_cols)))


def has_text(text_cols: Sequence[str]) -> Column:
    """Return whether `combined_text` would be non-empty, without concatenating or lowercasing."""
    return F.coalesce(any_of(F.trim(name) != "" for name in text_cols), F.lit(False))


def any_blank(text_cols: Sequence[str]) -> Column:
    """Return whether any text column is empty or only spaces. Nulls do not count as blank."""
    return F.coalesce(any_of(F.trim(name) == "" for name in text_cols), F.lit(False))


def tokens(text: Column | str) -> Column:
    """Tokenize ``text`` by splitting on every ASCII whitespace character.

    As with MLlib's ``Tokenizer``, adjacent separators produce empty tokens and only the trailing
    ones are dropped. Null or empty text returns an empty array.
    """
    normalised = F.rtrim(F.regexp_replace(text, OTHER_SEPARATORS, " "))
    return F.coalesce(F.split(F.nullif(normalised, F.lit("")), " "), F.array())


def is_not_in(word_col: str, stop_words: Sequence[str]) -> Column:
    """Return whether the word in ``word_col`` is absent from ``stop_words``."""
    return F.expr(_not_in_sql(f"`{word_col}`", stop_words))


def remove_words(words_col: str, stop_words: Sequence[str]) -> Column:
    """Remove ``stop_words`` from an array, preserving the order and duplicates of other words."""
    return F.expr(f"filter(`{words_col}`, word -> {_not_in_sql('word', stop_words)})")


def truncate_text(text: Column | str, length: int) -> Column:
    """Collapse ``text`` to one line and truncate it to ``length`` characters for display."""
    return F.left(F.regexp_replace(text, LINE_BREAKS, " "), F.lit(length))


def _not_in_sql(expr: str, values: Sequence[str]) -> str:
    """Build a SQL ``NOT IN`` predicate, avoiding the several JVM calls per value of ``~isin``.

    Values are written as UTF-8 hex literals, so they need no escaping.
    """
    literals = ", ".join(
        f"CAST(X'{value.encode().hex()}' AS STRING)" for value in values
    )
    return f"{expr} NOT IN ({literals})" if literals else "true"

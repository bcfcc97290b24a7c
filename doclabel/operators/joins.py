"""Join helpers that broadcast to avoid a shuffle where possible, and otherwise salt against skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doclabel.execution import TooLargeError, materialise_bounded

MAX_SALTS = 1024
# Broadcast limits for narrow lookup tables and for key-only DataFrames (a few hundred MB).
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_KEYS = 5_000_000


def broadcast_if_small(
    keys_df: DataFrame, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Eagerly count a derived DataFrame of keys and add a broadcast hint if within ``max_keys``.

    Without the hint, Spark learns the size only after it has also shuffled the other side.
    """
    return F.broadcast(keys_df) if keys_df.count() <= max_keys else keys_df


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, salting the join keys to handle skew. Both may be large.

    Each key's rows are distributed over up to `MAX_SALTS` tasks by a hash of ``spread_by``. Lookup
    rows are replicated only for the salts their key has in ``df``, so unmatched ones drop out early.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(MAX_SALTS)))
    salted_keys = salted_df.select(*join_keys, "_salt").distinct()
    salted_lookup_df = salted_keys.join(lookup_df, list(join_keys))
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], "left").drop("_salt")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join ``df`` to a derived lookup table that is probably small, e.g. one row per class.

    The table is materialised first and broadcast if small enough, which avoids shuffling ``df``.
    Larger tables fall back to `salted_lookup`.
    """
    try:
        materialised_df = materialise_bounded(
            lookup_df, max_broadcast_rows, "the lookup table"
        )
    except TooLargeError:
        return salted_lookup(df, lookup_df, join_keys, spread_by)
    return df.join(F.broadcast(materialised_df), list(join_keys), "left")

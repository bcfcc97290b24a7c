"""Seeded key hashing for deterministic sampling, independent of partitioning and row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doclabel.functions.logic import column

# The seed for all splits and resampling, and the number of buckets that keys are hashed into.
SEED = 42
NUM_HASH_BUCKETS = 10_000


def hash_bucket(key: Column | str, seed: int = SEED) -> Column:
    """Return the first eight hex digits of MD5("<seed>:<key>"), modulo `NUM_HASH_BUCKETS`.

    The bucket is reproducible in any tool that supports MD5. A null key returns null.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), column(key).cast("string")))
    return (
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % NUM_HASH_BUCKETS
    ).cast("int")


def hash_uniform(key: Column | str, seed: int = SEED) -> Column:
    """Hash ``key`` to a uniform pseudo-random number in [0, 1), with full double precision."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)

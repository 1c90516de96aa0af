"""Deterministic hash-based bucketing and sampling, independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key: Column, num_buckets: int) -> Column:
    """Return the key's MD5 digest, read as a 128-bit integer, modulo `num_buckets`."""
    digest = F.md5(key)
    remainder = _digest_word(digest, 0) % num_buckets
    for word_index in (1, 2, 3):
        remainder = (
            F.shiftleft(remainder, 32) + _digest_word(digest, word_index)
        ) % num_buckets
    return remainder.cast("int")


def uniform_hash(key: Column, seed: int) -> Column:
    """Hash a key and seed to a pseudo-random number in [0, 1)."""
    return _digest_word(F.md5(F.concat(F.lit(f"{seed}:"), key)), 0) / 2**32


def tie_breaker(*columns: Column | str) -> Column:
    """Return a hash in [0, 1) that can be added to a count to break ties arbitrarily."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 32) / 2**32


def is_held_out(key: Column) -> Column:
    """Check whether a key is in the holdout set, the 3/16 of keys reserved for testing."""
    return F.substring(F.md5(key), 1, 1).isin("0", "1", "2")


def _digest_word(digest: Column, index: int) -> Column:
    """Extract the 32-bit word at `index` from a hexadecimal digest."""
    return F.conv(F.substring(digest, 8 * index + 1, 8), 16, 10).cast("long")

"""Repeatable hash buckets for sampling and splitting.

``randomSplit`` and ``sample`` depend on partitioning and run order.  A bucket
computed from the key instead gives the same answer on every run and every
engine: the first 8 hex digits of MD5(seed + ':' + key), read as an unsigned
32-bit integer and divided by 2^32, a number in [0, 1).  All rows of one key
land in the same bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_hash(key: Column | str, seed: str) -> Column:
    """A repeatable pseudo-uniform number in [0, 1) for each key value."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(seed + ":"), key_col))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def bucket_of(key: Column | str, seed: str, n: int) -> Column:
    """The hash bucket ``floor(unit_hash * n)`` in ``0 .. n-1``."""
    return F.floor(unit_hash(key, seed) * F.lit(n)).cast("int")

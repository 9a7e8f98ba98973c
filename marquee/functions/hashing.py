"""Portable seeded hashes: the same value in Spark and in any SQL engine with MD5.

Splits and shuffles built on them depend only on the seed and the key, never on
partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_md5(key: Column | str, seed: int) -> Column:
    """Lower-case hex MD5 of the UTF-8 text ``'<seed>:' || key``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))


def unit_hash(key: Column | str, seed: int) -> Column:
    """The first 8 hex digits of the seeded MD5 as an unsigned number divided by 2**32: a value in [0, 1)."""
    digits = F.substring(seeded_md5(key, seed), 1, 8)
    return F.conv(digits, 16, 10).cast("bigint").cast("double") / F.lit(4294967296.0)

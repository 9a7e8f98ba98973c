"""Joins whose keys may be very unevenly frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000


def join_per_key(rows: DataFrame, values: DataFrame, key: str, share: int = SHARE) -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row per ``key``; rows whose key it lacks are dropped.

    Keys of at least one ``share``-th of the rows are at most ``share`` many, so their values are broadcast and the rows
    stay where they are.  The others are joined by a shuffle in which no key is a burden on its task.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    frequent = F.broadcast(counts.where(F.col("_n") * share >= rows.count()).select(key))
    hot = rows.join(F.broadcast(values.join(frequent, key, "left_semi")), key)
    return hot.unionByName(rows.join(frequent, key, "left_anti").join(values, key))

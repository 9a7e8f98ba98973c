"""Keyed merge of a batch into a table: insert new keys, update a key only with newer data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_newer(target: DataFrame | None, updates: DataFrame, keys: list[str], version: list[str]) -> DataFrame:
    """The merged table: keys only in ``updates`` are inserted; a key in both takes the
    update only when its ``version`` columns compare greater.

    ``updates`` must hold one row per key.  The result has the columns of
    ``updates``; it is a full outer join on the keys, so each key is one task's
    work regardless of how many keys there are.
    """
    if target is None:
        return updates
    cols = [c for c in updates.columns if c not in keys]
    t = target.select(*keys, F.struct(*[F.col(c) for c in cols]).alias("_t"))
    u = updates.select(*keys, F.struct(*[F.col(c) for c in cols]).alias("_u"))
    joined = t.join(u, keys, "full")
    newer = F.struct(*[F.col("_u")[c] for c in version]) > F.struct(*[F.col("_t")[c] for c in version])
    take_update = F.col("_t").isNull() | (F.col("_u").isNotNull() & newer)
    chosen = F.when(take_update, F.col("_u")).otherwise(F.col("_t"))
    return joined.select(*keys, *[chosen[c].alias(c) for c in cols])

"""Keyed operators: latest row per key, null-safe left joins, ordered lists, dense indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import work_dir


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per key: the row greatest in ``order`` (NULL lowest), with the ``keep`` columns.

    A ``max`` over a struct is a plain aggregate: it combines partially before
    the shuffle, so a key holding a large share of the rows costs no more than
    any other, and no window sorts a whole key group.
    """
    keep = keep if keep is not None else [c for c in df.columns if c not in keys]
    fields = list(dict.fromkeys(order + keep))
    best = F.max(F.struct(*fields)).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col("_best")[c].alias(c) for c in keep])


def left_join_on_keys(left: DataFrame, right: DataFrame, left_keys: list[Column], right_keys: list[str]) -> DataFrame:
    """Left outer equi-join that keeps rows with a NULL key out of the shuffle.

    A NULL key can never match, yet hashing sends every such row to one
    partition.  Those rows bypass the join and come back with NULL right-hand
    columns.  ``right`` must have at most one row per key for the row count to
    stay that of ``left``.
    """
    names = [f"_jk{i}" for i in range(len(left_keys))]
    keyed = left.select("*", *[k.alias(n) for k, n in zip(left_keys, names)])
    has_key = F.lit(True)
    for n in names:
        has_key = has_key & F.col(n).isNotNull()
    r = right.select(*[F.col(k).alias(n) for k, n in zip(right_keys, names)], *[c for c in right.columns if c not in right_keys])
    extra = [c for c in r.columns if c not in names]
    matched = keyed.where(has_key).join(r, on=names, how="left")
    unmatched = keyed.where(~has_key).select("*", *[F.lit(None).cast(r.schema[c].dataType).alias(c) for c in extra])
    return matched.unionByName(unmatched).drop(*names)


def ordered_list(df: DataFrame, key: str, order: str, value: str, alias: str) -> DataFrame:
    """Per key, the values ordered by ``order``; repeats and NULL values kept, NULL keys dropped."""
    entries = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.transform(entries, lambda e: e["v"]).alias(alias))


def dense_index(df: DataFrame, order: list[Column], name: str = "pos", partitions: int | None = None) -> DataFrame:
    """A 0-based gap-free position in a total order, computed without a single-partition window.

    Rows are range-partitioned and sorted on the order, numbered in one pass
    within each partition, and shifted by the row counts of the partitions
    before it.  The numbered rows are checkpointed to the session's checkpoint
    folder first: range boundaries come from a sample, so numbering and counting
    must read the same materialised partitions, also after an executor loss.
    ``order`` must be a total order (break every tie).
    """
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    # One row per range partition: a bounded table, safe to order in one task and broadcast.
    before = F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", "_first", F.coalesce(before, F.lit(0)).alias("_off"))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first")).cast("bigint"))
        .drop("_part", "_mid", "_first", "_off")
    )

"""Compare distributions and match values by distance, with sorts that are spread over all tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import work_dir


def running_sums(df: DataFrame, group: str, order: str, values: list[str]) -> DataFrame:
    """``df`` with each of ``values`` summed up over the rows of the same ``group`` up to and including this one.

    ``order`` must differ between the rows of a group.  Rows are dealt to ranges of (group, order).  Sums run within each range
    and start from the totals of the ranges before it, so a group may be of any size.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ranges come from a sample, so both steps below must read the same ones, also after an executor is lost.
    ranged = df.repartitionByRange(n, group, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy(group, "_range").agg(*[F.sum(v).alias(v) for v in values])
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range and the groups in it.
    starts = totals.select(group, "_range", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_{v}") for v in values])
    within = Window.partitionBy("_range", group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumns({v: F.sum(v).over(within) for v in values}).join(starts, ["_range", group])
    return summed.withColumns({v: F.col(v) + F.col(f"_{v}") for v in values}).drop("_range", *[f"_{v}" for v in values])


def distribution_distances(values: DataFrame, name: str, value: str, part: str, base: str, others: list[str]) -> DataFrame:
    """(name, part, distance): how far the distribution of ``value`` in each other part is from that in part ``base``.

    The distance is the greatest difference, over all x, between the shares of values that are at most x (the Kolmogorov-Smirnov
    statistic).  NULL and NaN values count for nothing; it is NULL where either part has none left.
    """
    parts = [base, *others]
    known = values.where(F.col(value).isNotNull() & ~F.isnan(F.col(value).cast("double")))
    counts = known.groupBy(name, value).agg(*[F.count_if(F.col(part) == p).alias(f"n{i}") for i, p in enumerate(parts)])
    columns = [f"n{i}" for i in range(len(parts))]
    summed = running_sums(counts, name, value, columns)
    sizes = summed.groupBy(name).agg(*[F.max(c).alias(f"all_{c}") for c in columns])
    share = lambda c: F.try_divide(F.col(c), F.col(f"all_{c}"))
    # One row for each name.
    apart = [F.max(F.abs(share(c) - share("n0"))).alias(p) for c, p in zip(columns[1:], others)]
    return summed.join(F.broadcast(sizes), name).groupBy(name).agg(*apart).unpivot(name, others, part, "distance")


def nearest_gaps(values: DataFrame, points: DataFrame, key: str, value: str) -> DataFrame:
    """``values`` with ``gap``, their value minus the nearest of ``points`` with the same key; rows whose key has no point are dropped.

    If a lower and a higher point are equally near, the lower counts.  Both tables are sorted together by key and
    value, each value looks at the last point before and the first after it, and no pairs are made.  ``values`` should hold each key and value once,
    with a count, so that a frequent key has no more rows than it has different values.
    """
    marked = values.withColumn("_point", F.lit(None).cast(values.schema[value].dataType))
    rows = marked.unionByName(points.select(key, value).distinct().withColumn("_point", F.col(value)), allowMissingColumns=True)
    # At equal values points come first, so a point at the value itself is the last one before it.
    order = Window.partitionBy(key).orderBy(value, F.col("_point").isNull())
    below = F.last("_point", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    above = F.first("_point", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    found = rows.withColumns({"_below": F.col(value) - below, "_above": F.col(value) - above}).where("_point is null")
    gap = F.when(F.col("_above").isNull() | (F.col("_below") <= -F.col("_above")), F.col("_below")).otherwise(F.col("_above"))
    return found.withColumn("gap", gap).where("gap is not null").drop("_point", "_below", "_above")

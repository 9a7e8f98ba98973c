"""Tie rows identified by position (line n of a file) back to keyed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.keyed import dense_index


def positions_within(df: DataFrame, group: str, order: list[str], name: str = "line") -> DataFrame:
    """0-based position of each row within its group in ``order``, without a per-group window.

    A global dense index over (group, order) minus each group's first index; a
    group as large as a third of the table still spreads over all tasks.
    """
    indexed = dense_index(df, [F.col(group), *[F.col(c) for c in order]], "_g")
    starts = indexed.groupBy(group).agg(F.min("_g").alias("_start"))
    return indexed.join(starts, group).withColumn(name, F.col("_g") - F.col("_start")).drop("_g", "_start")


class LengthMismatch(ValueError):
    """A positional file and the rows it was made from differ in length."""


def positional_join(rows: DataFrame, lines: DataFrame, group: str, order: list[str], line: str = "line") -> DataFrame:
    """Join ``lines`` (group, line, ...) to ``rows`` by position within each group.

    Raises ``LengthMismatch`` when any group has a different number of lines than
    rows, instead of returning misaligned rows.
    """
    left_counts = rows.groupBy(group).agg(F.count(F.lit(1)).alias("a"))
    right_counts = lines.groupBy(group).agg(F.count(F.lit(1)).alias("b"))
    bad = left_counts.join(right_counts, group, "full").where(
        F.coalesce(F.col("a"), F.lit(0)) != F.coalesce(F.col("b"), F.lit(0))
    ).limit(5).collect()
    if bad:
        raise LengthMismatch(f"line counts differ from row counts: {[r.asDict() for r in bad]}")
    positioned = positions_within(rows, group, order, line)
    return positioned.join(lines, [group, line], "inner")

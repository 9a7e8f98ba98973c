"""Profiling operators: column profiles, histograms and correlations as tables."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: stored type, non-NULL count and row count, from one aggregate."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("type_name"),
                F.col(f"_nn{i}").alias("non_null"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    out = counts.select(F.inline(entries), F.col("_rows").alias("rows"))
    return out.orderBy("ordinal").drop("ordinal")


def equal_width_histogram(values: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Counts in ``bins`` equal-width bins between min and max; the maximum lands in the last bin.

    Bin membership uses integer arithmetic on integral values, so edges are exact.
    Only the minimum and maximum reach the driver.
    """
    spark = values.sparkSession
    lo, hi = values.agg(F.min(col), F.max(col)).first()
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("int").alias("min_len"), F.lit(None).cast("int").alias("max_len"))
    x = F.col(col).cast("long")
    if hi == lo:
        b = F.lit(1)
    else:
        b = F.least(F.floor((x - F.lit(lo)) * F.lit(bins) / F.lit(hi - lo)).cast("int") + 1, F.lit(bins))
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, "bin", "left").select(
        "bin", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.lit(lo).cast("int").alias("min_len"), F.lit(hi).cast("int").alias("max_len")
    )


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL for under two rows or a constant side."""
    both = x.isNotNull() & y.isNotNull()
    xm, ym = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    r = F.try_divide(F.covar_samp(xm, ym), F.stddev_samp(xm) * F.stddev_samp(ym))
    return clamp_unit(r)


def clamp_unit(r: Column) -> Column:
    """Clamp rounding excursions into [-1, 1]; NULL stays NULL (``greatest`` alone would skip it)."""
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per ordered pair of columns with their pairwise Pearson correlation.

    All pairs come from one aggregate pass; each unordered pair is computed once
    and mirrored.
    """
    pairs = list(combinations_with_replacement(range(len(cols)), 2))
    agg = df.agg(*[pearson(F.col(cols[i]), F.col(cols[j])).alias(f"_r{i}_{j}") for i, j in pairs])
    entries = []
    for i, j in pairs:
        entries.append(F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"), F.col(f"_r{i}_{j}").alias("r")))
        if i != j:
            entries.append(F.struct(F.lit(cols[j]).alias("col_a"), F.lit(cols[i]).alias("col_b"), F.col(f"_r{i}_{j}").alias("r")))
    return agg.select(F.inline(F.array(*entries)))


def binary_correlations(rows: DataFrame, tags: str, label: str, candidates: DataFrame) -> DataFrame:
    """Pearson correlation of each candidate tag's 0/1 indicator with a 0/1 label.

    Computed from per-tag counts (lines with the tag, positives with the tag)
    after one explode and one grouped aggregate: no pivot to one column per tag,
    so the vocabulary can be any size.  NULL when the indicator or the label is
    constant.
    """
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("double")).alias("ypos")).first()
    n, ypos = float(totals["n"]), float(totals["ypos"] or 0.0)
    per_tag = (
        rows.select(F.explode(F.array_distinct(tags)).alias("tag"), F.col(label).cast("double").alias("y"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).cast("double").alias("nt"), F.sum("y").alias("pt"))
    )
    joined = candidates.join(per_tag, "tag", "left").fillna({"nt": 0.0, "pt": 0.0})
    num = F.lit(n) * F.col("pt") - F.col("nt") * F.lit(ypos)
    den = F.sqrt((F.lit(n) * F.col("nt") - F.col("nt") * F.col("nt")) * F.lit(n * ypos - ypos * ypos))
    r = F.when(den > 0, num / den)
    return joined.select("tag", clamp_unit(r).alias("r"))


def top_k_by_abs(scores: DataFrame, k: int, value: str = "r", name: str = "tag") -> DataFrame:
    """The ``k`` rows with the largest absolute value, ties by name; NULL values never chosen."""
    top = scores.where(F.col(value).isNotNull()).orderBy(F.abs(value).desc(), F.col(name).asc()).limit(k)
    # At most k rows remain, so this ordering window is bounded.
    rank = F.row_number().over(Window.orderBy(F.abs(value).desc(), F.col(name).asc()))
    return top.select(rank.cast("int").alias("rank"), name, value)

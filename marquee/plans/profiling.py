"""Profiling jobs: column profile, length distributions, approximate sizes, correlations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import fold, word_tokens
from marquee.operators.lines import train_lines
from marquee.operators.profile import binary_correlations, correlation_matrix as pairwise_correlations
from marquee.operators.profile import equal_width_histogram, null_profile as column_profile, top_k_by_abs
from marquee.plans.features import TAG_COLUMNS, prepared
from marquee.plans.services import consolidate_generations
from marquee.sources.tables import read_table

QUANTILES = [0.5, 0.9, 0.95, 0.99]


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-NULL count and row count of each column of the title table, in table order."""
    return column_profile(read_table(spark, data_dir, "movies"))


def train_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept plots of the titles that have a train line, NULL plots left out."""
    titles = train_lines(read_table(spark, data_dir, "movies")).select("tconst").distinct()
    plots = consolidate_generations(titles, read_table(spark, data_dir, "generations"))
    return plots.where(F.col("plot").isNotNull())


def length_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Plot length of train titles in characters: min, max and counts in equal-width bins."""
    lengths = train_plots(spark, data_dir).select(F.length("plot").alias("len"))
    return equal_width_histogram(lengths, "len", bins)


def approx_length_quantiles(spark: SparkSession, data_dir: str, cut: int = 126) -> DataFrame:
    """Approximate quantiles of plot length in word tokens and the exact share longer than the cut."""
    lengths = train_plots(spark, data_dir).select(F.size(word_tokens("plot")).alias("len"))
    stats = lengths.agg(
        F.percentile_approx("len", QUANTILES, 10000).alias("qs"),
        F.avg((F.col("len") > cut).cast("double")).alias("share"),
    )
    entries = F.array(*[F.struct(F.lit(q).alias("q"), F.col("qs")[i].cast("int").alias("length")) for i, q in enumerate(QUANTILES)])
    return stats.select(F.inline(entries), F.col("share").alias("share_over_126"))


def approx_distinct_values(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of genres, folded titles and writers (NULLs never counted)."""
    wiki = read_table(spark, data_dir, "wiki_films")
    movies = read_table(spark, data_dir, "movies")
    writing = read_table(spark, data_dir, "writing")
    parts = [
        wiki.agg(F.approx_count_distinct("genre", rsd).alias("e")).select(F.lit("wiki_films.genre").alias("measure"), "e"),
        wiki.agg(F.approx_count_distinct(fold("title"), rsd).alias("e")).select(F.lit("wiki_films.title").alias("measure"), "e"),
        movies.agg(F.approx_count_distinct(fold("primaryTitle"), rsd).alias("e")).select(F.lit("movies.title").alias("measure"), "e"),
        writing.agg(F.approx_count_distinct("writer", rsd).alias("e")).select(F.lit("writing.writer").alias("measure"), "e"),
    ]
    return reduce(DataFrame.unionByName, parts).select("measure", F.col("e").cast("double").alias("estimate"))


CORRELATED_COLUMNS = ["label", "runtime", "votes", "year", "awards"] + TAG_COLUMNS


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns on labelled train lines, NULLs skipped per pair."""
    _, feats = prepared(spark, data_dir)
    rows = feats.where((F.col("split") == "train") & F.col("label").isNotNull())
    titles = rows.select("tconst").distinct()
    awards = consolidate_generations(titles, read_table(spark, data_dir, "generations")).select("tconst", "awards")
    table = rows.join(awards, "tconst", "left").select(
        F.col("label").cast("int").alias("label"),
        F.col("runtime_raw").alias("runtime"),
        F.col("numVotes").alias("votes"),
        "year",
        "awards",
        *TAG_COLUMNS,
    )
    return pairwise_correlations(table, CORRELATED_COLUMNS)


def top_k_correlated(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """The k vocabulary tags whose indicators correlate most (by absolute value) with the label."""
    model, feats = prepared(spark, data_dir)
    candidates = [s for s in model.stages if type(s).__name__ == "MultiHotModel"][0].vocabulary_table(spark)
    rows = feats.where((F.col("split") == "train") & F.col("label").isNotNull()).select("tags", F.col("label").cast("int").alias("y"))
    return top_k_by_abs(binary_correlations(rows, "tags", "y", candidates), k)

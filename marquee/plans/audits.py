"""Checks before joining and before applying a trained model: year distances, drifting features and leaked labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.numbers import lenient_int, repaired_year, truncate_int
from marquee.functions.text import fold
from marquee.operators.distributions import distribution_distances, nearest_gaps
from marquee.operators.keyed import left_join_on_keys
from marquee.operators.lines import distinct_lines, split_of
from marquee.plans.services import consolidate_generations
from marquee.sources.tables import read_table

DRIFT_FEATURES = ["year", "runtime", "votes", "plot_length"]


def lookup_year_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many title lines lie how many years from the nearest lookup row of their title, and how many a tolerance would match.

    Only lines with a year and a title that the lookup has are counted.  Lines are counted by title and year
    first, so a very frequent title has one row for each of its years.
    """
    lines = distinct_lines(read_table(spark, data_dir, "movies"), "primaryTitle", "startYear", "endYear")
    years = lines.select(fold("primaryTitle").alias("title"), repaired_year().cast("bigint").alias("year")).where("title is not null and year is not null")
    films = read_table(spark, data_dir, "wiki_films").select(fold("title").alias("title"), F.col("release_year").alias("year")).where("title is not null and year is not null")
    gaps = nearest_gaps(years.groupBy("title", "year").agg(F.count(F.lit(1)).alias("n")), films, "title", "year")
    # One row for each difference of two years.
    counted = gaps.groupBy("gap").agg(F.sum("n").alias("lines"))
    within = F.sum("lines").over(Window.orderBy(F.abs("gap")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return counted.select("gap", "lines", (within / F.sum("lines").over(Window.partitionBy())).alias("within_share"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw numeric feature and hidden split: the shares of missing values, there and in train, and how far the distributions are apart."""
    movies = read_table(spark, data_dir, "movies")
    plots = consolidate_generations(movies.select("tconst").distinct(), read_table(spark, data_dir, "generations"))
    lines = distinct_lines(movies, "tconst", "startYear", "endYear", "runtimeMinutes", "numVotes").join(plots.select("tconst", "plot"), "tconst", "left")
    numbers = [repaired_year(), lenient_int("runtimeMinutes"), truncate_int("numVotes"), F.length("plot")]
    values = lines.select(split_of().alias("split"), *[c.cast("long").alias(name) for name, c in zip(DRIFT_FEATURES, numbers)])
    values = values.unpivot("split", DRIFT_FEATURES, "feature", "value")
    missing = values.groupBy("feature", "split").agg(F.avg(F.col("value").isNull().cast("int")).alias("null_share"))
    train = missing.where("split = 'train'").select("feature", F.col("null_share").alias("train_null_share"))
    distances = distribution_distances(values, "feature", "value", "split", "train", ["validation", "test"]).withColumnRenamed("distance", "drift")
    hidden = missing.where("split != 'train'").join(train, "feature", "left").join(distances, ["feature", "split"], "left")
    return hidden.select("feature", "split", "null_share", "train_null_share", "drift")


def overlapping_lines(hidden: DataFrame, labelled: DataFrame) -> DataFrame:
    """Lines of ``hidden`` whose film stands in ``labelled`` too, by its id or else by its title and year.

    Both have (tconst, film, year); rows without a film or year match by id alone.  ``match`` names the way, ``train_lines`` counts
    the labelled lines that match in it, and ``known_label`` is their label where they agree.  Labelled lines are summed up per key before they
    are joined, so no pairs of lines are made.
    """

    def with_known(lines: DataFrame, keys: list[str], match: str) -> DataFrame:
        agreed = F.when(F.min("label") == F.max("label"), F.min("label"))
        summed = F.struct(F.lit(match).alias("match"), F.count(F.lit(1)).alias("train_lines"), agreed.alias("known_label"))
        return left_join_on_keys(lines, labelled.groupBy(*keys).agg(summed.alias(f"by_{match}")), [F.col(k) for k in keys], keys)

    found = with_known(with_known(hidden, ["tconst"], "id"), ["film", "year"], "film")
    found = found.withColumn("found", F.coalesce("by_id", "by_film"))
    return found.where("found is not null").select(*hidden.columns, "found.*")


def train_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test lines whose film has a labelled train line, with the label that is thereby known."""
    lines = distinct_lines(read_table(spark, data_dir, "movies"), "tconst", "primaryTitle", "startYear", "endYear", "label")
    lines = lines.select("tconst", "source_file", "_c0", split_of().alias("split"), F.trim(fold("primaryTitle")).alias("film"), repaired_year().alias("year"), "label")
    hidden = lines.where("split != 'train'").drop("label")
    found = overlapping_lines(hidden, lines.where("split = 'train' and label is not null"))
    return found.select("tconst", "source_file", "_c0", "split", "match", "train_lines", "known_label")

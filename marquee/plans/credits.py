"""Credit jobs: writer and director lists per title, credit union, key audits, shard shapes."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import char_substitute
from marquee.functions.text import fold
from marquee.operators.keyed import ordered_list
from marquee.operators.lines import distinct_lines, split_of
from marquee.session import scratch_path
from marquee.sources.tables import read_table, stored_by_split

log = logging.getLogger(__name__)


def group_to_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directors of each movie in credit-file order; repeats and NULL directors kept."""
    directing = read_table(spark, data_dir, "directing")
    lists = ordered_list(directing, "movie", "seq", "director", "directors")
    return lists.select("movie", "directors", F.size("directors").alias("n"))


def credit_lists(titles: DataFrame, credits: DataFrame, person: str, alias: str) -> DataFrame:
    """Per title of ``titles``, its credited people in file order; NULL when it has none.

    Credits are aggregated to one row per movie before the join, so the join is
    one-to-one and never changes the row count of ``titles``.  Credits of titles
    absent from ``titles`` are dropped by the semi-join.
    """
    known = credits.join(titles.select(F.col("tconst").alias("movie")).distinct(), "movie", "left_semi")
    lists = ordered_list(known, "movie", "seq", person, alias).withColumnRenamed("movie", "tconst")
    return lists


def list_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title with its writers in file order and its number of distinct writers."""
    titles = read_table(spark, data_dir, "movies").select("tconst").distinct()
    writers = credit_lists(titles, read_table(spark, data_dir, "writing"), "writer", "writers")
    joined = titles.join(writers, "tconst", "left")
    distinct_people = F.size(F.array_distinct(F.filter("writers", lambda w: w.isNotNull())))
    return joined.select("tconst", "writers", F.coalesce(distinct_people, F.lit(0)).cast("bigint").alias("n_writers"))


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writer and director credits as one table, matched by column name, every row kept."""
    parts = [
        read_table(spark, data_dir, "writing").select("seq", "movie", F.col("writer").alias("person"), F.lit("writer").alias("role")),
        read_table(spark, data_dir, "directing").select("seq", "movie", F.col("director").alias("person"), F.lit("director").alias("role")),
    ]
    return reduce(DataFrame.unionByName, parts)


CREDIT_ROLES = ["writer", "director"]


def credit_hot_values(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per role, the k people with the most credit rows, with their shares of rows and of credited titles.

    One person can hold a large share of a credit table (a house writer), which
    makes them a hot value for any job keyed on people; this report finds them
    before such a job is sized.  Repeated (person, movie) pairs are combined
    first and people counted after, both as aggregates that combine before the
    shuffle, so a hot person costs no more than any other.  Each role's top k is
    a distributed ordered limit.  Rows without a person credit nobody and are
    left out; a row without a movie counts as a row but not as a title.
    """
    credits = union_all(spark, data_dir).where(F.col("person").isNotNull())
    pairs = credits.groupBy("role", "person", "movie").agg(F.count(F.lit(1)).alias("n"))
    people = pairs.groupBy("role", "person").agg(F.sum("n").alias("rows"), F.count("movie").alias("titles"))
    totals = credits.groupBy("role").agg(F.count(F.lit(1)).alias("role_rows"), F.count_distinct("movie").alias("role_titles"))
    order = [F.col("rows").desc(), F.col("person").asc()]
    top = reduce(DataFrame.unionByName, [people.where(F.col("role") == r).orderBy(*order).limit(k) for r in CREDIT_ROLES])
    # At most k rows per role and one totals row per role: small enough to rank in one task and to broadcast.
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy("role").orderBy(*order)))
    out = ranked.join(F.broadcast(totals), "role")
    return out.select(
        "role",
        F.col("rank").cast("bigint").alias("rank"),
        "person",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("titles").cast("bigint").alias("titles"),
        F.try_divide(F.col("rows").cast("double"), F.col("role_rows")).alias("row_share"),
        F.try_divide(F.col("titles").cast("double"), F.col("role_titles")).alias("title_share"),
    )


def key_counts(df: DataFrame, keys: list) -> DataFrame:
    """Total rows and distinct key values (NULL counted as a value) in one pass plus one shuffle."""
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total"), F.count(F.lit(1)).cast("bigint").alias("distinct"))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total against distinct key values per table and key, to find duplicates and join fan-out."""
    movies = read_table(spark, data_dir, "movies")
    wiki = read_table(spark, data_dir, "wiki_films").withColumn("title_key", fold("title"))
    checks = [
        ("movies.tconst", movies, ["tconst"]),
        ("movies.line", movies, ["source_file", "_c0"]),
        ("writing.movie", read_table(spark, data_dir, "writing"), ["movie"]),
        ("directing.movie", read_table(spark, data_dir, "directing"), ["movie"]),
        ("wiki_films.title", wiki, ["title_key"]),
        ("wiki_films.title_year", wiki, ["title_key", "release_year"]),
    ]
    parts = [key_counts(df, keys).select(F.lit(name).alias("check_name"), "total", "distinct") for name, df, keys in checks]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("duplicated", F.col("total") - F.col("distinct"))


def shard_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns per training shard, and a total row for their union."""
    movies = read_table(spark, data_dir, "movies")
    shards = movies.where(F.col("source_file").startswith("train-") & F.col("source_file").endswith(".csv"))
    per = shards.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    per_shard = per.select("source_file", F.lit(1).cast("bigint").alias("n_files"), "n_rows", F.lit(9).alias("n_columns"))
    total = per.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"), F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")
    ).select(F.lit(None).cast("string").alias("source_file"), "n_files", "n_rows", F.lit(8).alias("n_columns"))
    return per_shard.unionByName(total)


ASSEMBLED_COLUMNS = [
    "tconst", "source_file", "_c0", "split", "primaryTitle", "originalTitle", "startYear", "endYear",
    "runtimeMinutes", "numVotes", "label", "writers", "directors",
]


def audited_join(lines: DataFrame, lists: DataFrame) -> DataFrame:
    """``lines`` with the list of each title; total and distinct titles are counted on both sides of the join.

    Raises if the join changed the number of lines, as it does when ``lists`` repeats a title.
    """
    joined = lines.join(lists, "tconst", "left")
    before, after = key_counts(lines, ["tconst"]).first(), key_counts(joined, ["tconst"]).first()
    log.info("key audit: %s before the join, %s after", before, after)
    if before["total"] != after["total"]:
        raise RuntimeError(f"a credit join changed the row count from {before['total']} to {after['total']}")
    return joined


def assemble_credits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct title lines with cleaned titles and writer and director lists.

    Each join is audited: a changed row count raises.  The lines are written as a new table
    partitioned by split, in the work folder unless ``out_dir`` is given.
    """
    movies = read_table(spark, data_dir, "movies")
    lines = distinct_lines(movies).withColumn("split", split_of())
    lines = lines.withColumns(
        {"primaryTitle": char_substitute("primaryTitle"), "originalTitle": char_substitute("originalTitle")}
    )
    titles = movies.select("tconst").distinct()
    writers = credit_lists(titles, read_table(spark, data_dir, "writing"), "writer", "writers")
    directors = credit_lists(titles, read_table(spark, data_dir, "directing"), "director", "directors")
    out = audited_join(audited_join(lines, writers), directors).select(*ASSEMBLED_COLUMNS)
    return stored_by_split(out, out_dir or scratch_path(spark, "assembled-credits"))

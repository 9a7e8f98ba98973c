"""Encyclopedia lookup jobs: genre rules, tags, the deduplicated lookup and its joins to title lines."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.genres import KEPT_TAGS, genre_tags, rewrite_genre, tag_slots as slot_columns
from marquee.functions.numbers import repaired_year
from marquee.functions.text import fold
from marquee.operators.keyed import latest_per_key, left_join_on_keys
from marquee.operators.lines import distinct_lines, split_of
from marquee.operators.stages import GenreTagger, MultiHotEncoder, TagIndicators
from marquee.session import scratch_path
from marquee.sources.tables import read_table, stored_by_split

LINE_ID = ["tconst", "source_file", "_c0"]


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encyclopedia list under the title table's column names, tagged with its source."""
    wiki = read_table(spark, data_dir, "wiki_films")
    renamed = wiki.withColumnsRenamed({"title": "primaryTitle", "release_year": "startYear", "genre": "Genre"})
    return renamed.select("primaryTitle", "startYear", "Genre", F.lit("encyclopedia").alias("source"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw genre value with its row count, NULL included as one value."""
    return read_table(spark, data_dir, "wiki_films").groupBy("genre").agg(F.count(F.lit(1)).alias("n"))


def _distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wiki_films").select("genre").distinct()


def rewrite_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct genre value with its canonical rewritten text."""
    return _distinct_genres(spark, data_dir).select("genre", rewrite_genre("genre").alias("rewritten"))


def split_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct genre value with its tag array."""
    return _distinct_genres(spark, data_dir).select("genre", genre_tags("genre").alias("tags"))


def tag_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct genre value with its kept tags spread over seven slots."""
    tags = _distinct_genres(spark, data_dir).select("genre", genre_tags("genre").alias("tags"))
    return tags.select("genre", *slot_columns("tags"))


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tag with the number of encyclopedia rows carrying it (tags are distinct within a row)."""
    wiki = read_table(spark, data_dir, "wiki_films")
    return (
        wiki.select(F.explode(genre_tags("genre")).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def title_lookup(wiki: DataFrame) -> DataFrame:
    """One row per folded title: the latest release year, then greatest page, then greatest genre."""
    keyed = wiki.select(fold("title").alias("title_key"), "release_year", "wiki_page", "genre")
    return latest_per_key(keyed, ["title_key"], ["release_year", "wiki_page", "genre"], ["release_year", "genre"])


def title_year_lookup(wiki: DataFrame) -> DataFrame:
    """One row per folded title and release year: greatest page, then greatest genre."""
    keyed = wiki.select(fold("title").alias("title_key"), "release_year", "wiki_page", "genre")
    return latest_per_key(keyed, ["title_key", "release_year"], ["wiki_page", "genre"], ["genre"])


def lookup_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joinable lookup: folded title, its kept release year and genre."""
    lookup = title_lookup(read_table(spark, data_dir, "wiki_films"))
    return lookup.select(
        F.col("title_key").alias("primaryTitle"), F.col("release_year").alias("startYear"), F.col("genre").alias("Genre")
    )


def _keyed_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("title", fold("primaryTitle")).withColumn("year", repaired_year())


def genre_by_title(lines: DataFrame, wiki: DataFrame) -> DataFrame:
    """Title lines with folded ``title``, repaired ``year`` and ``genre`` from the title lookup.

    The genre counts only when the kept lookup row's year equals the line's year.
    """
    return genre_from_lookup(lines, title_lookup(wiki))


def genre_from_lookup(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """The same with a ``title_lookup`` that is already made."""
    keyed = _keyed_lines(lines)
    return left_join_on_keys(
        keyed, lookup, [F.col("title"), F.col("year").cast("bigint")], ["title_key", "release_year"]
    )


def genre_by_title_year(lines: DataFrame, wiki: DataFrame) -> DataFrame:
    """Title lines with ``genre`` from the lookup deduplicated on title and year."""
    lookup = title_year_lookup(wiki).select("title_key", "release_year", F.col("genre").alias("genre"))
    keyed = _keyed_lines(lines)
    return left_join_on_keys(
        keyed, lookup, [F.col("title"), F.col("year").cast("bigint")], ["title_key", "release_year"]
    )


MATCHED = ["tconst", "primaryTitle", "startYear", "endYear"]


def _lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return distinct_lines(read_table(spark, data_dir, "movies"), *columns)


def attach_genre(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each title line with its genre from the title-deduplicated lookup.

    The joined lines, with all their columns, are written as one new table partitioned
    by split, in the work folder unless ``out_dir`` is given.
    """
    joined = genre_by_title(_lines(spark, data_dir), read_table(spark, data_dir, "wiki_films"))
    stored = stored_by_split(joined.withColumn("split", split_of()), out_dir or scratch_path(spark, "genre-lines"))
    return stored.select(*LINE_ID, "title", "year", "genre")


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title line with its genre from the lookup deduplicated on title and year."""
    joined = genre_by_title_year(_lines(spark, data_dir, *MATCHED), read_table(spark, data_dir, "wiki_films"))
    return joined.select(*LINE_ID, "title", "year", "genre")


def lookup_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: lines, lines matched by each lookup variant, lines without a year."""
    lines = _lines(spark, data_dir, *MATCHED)
    wiki = read_table(spark, data_dir, "wiki_films")
    by_title = genre_by_title(lines, wiki).select("source_file", "_c0", "year", F.col("genre").alias("g1"))
    by_year = genre_by_title_year(lines, wiki).select("source_file", "_c0", F.col("genre").alias("g2"))
    both = by_title.join(by_year, ["source_file", "_c0"])
    return both.groupBy(split_of().alias("split")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("g1").alias("matched_title"),
        F.count("g2").alias("matched_title_year"),
        F.count_if(F.col("year").isNull()).alias("no_year"),
    )


def tagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct title lines with split, year, genre and genre tags."""
    joined = genre_by_title(_lines(spark, data_dir, *MATCHED), read_table(spark, data_dir, "wiki_films"))
    return GenreTagger(inputCol="genre", outputCol="tags").transform(joined.withColumn("split", split_of()))


def multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's tags present in the vocabulary learned on train lines, sorted."""
    lines = tagged_lines(spark, data_dir)
    model = MultiHotEncoder(inputCol="tags", outputCol="present").fit(lines.where(F.col("split") == "train"))
    return model.transform(lines).select(*LINE_ID, "present")


def genre_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, how many title lines carry genre tags that the train vocabulary lacks.

    The multi-hot features only know tags seen on train lines, so a tag that
    appears first in validation or test is silently dropped.  Per split:
    ``lines``, ``lines_with_unseen`` (at least one tag outside the vocabulary),
    ``lines_without_known`` (no tag inside it, so every tag indicator is 0) and
    ``unseen_share`` = lines_with_unseen / lines.
    """
    lines = tagged_lines(spark, data_dir)
    model = MultiHotEncoder(inputCol="tags", outputCol="present").fit(lines.where(F.col("split") == "train"))
    encoded = model.transform(lines)
    unseen = F.size(F.array_distinct("tags")) > F.size("present")
    counts = encoded.groupBy("split").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(unseen).alias("lines_with_unseen"),
        F.count_if(F.size("present") == 0).alias("lines_without_known"),
    )
    return counts.select(
        "split",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("lines_with_unseen").cast("bigint").alias("lines_with_unseen"),
        F.col("lines_without_known").cast("bigint").alias("lines_without_known"),
        (F.col("lines_with_unseen") / F.col("lines")).alias("unseen_share"),
    )


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven kept tag indicators, in fixed order, for every split."""
    lines = tagged_lines(spark, data_dir)
    out = Pipeline(stages=[TagIndicators(inputCol="tags", tags=KEPT_TAGS)]).fit(lines).transform(lines)
    return out.select(*LINE_ID, "t_drama", "t_horror", "t_biography", "t_noir", "t_comedy", "t_unknown", "t_scifi")

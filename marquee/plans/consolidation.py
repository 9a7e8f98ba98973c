"""One best record per title, merged from the title files, the encyclopedia and both services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numbers import lenient_int, repaired_year
from marquee.functions.records import is_good_body, parse_body
from marquee.functions.text import fold
from marquee.operators.keyed import latest_per_key, left_join_on_keys
from marquee.plans.services import consolidate_generations
from marquee.session import scratch_path
from marquee.sources.tables import read_table

RECORD_VALUES = [(name, name.lower()) for name in ("Year", "Runtime", "Genre", "Plot")]


def present(text: Column, *absent: str) -> Column:
    """The text unless it is empty, 'N/A' or, in any case of letters, one of ``absent``."""
    missing = text.isin("", "N/A") | F.lower(text).isin(*absent) if absent else text.isin("", "N/A")
    return F.when(~missing, text)


def by_priority(name: str, sources: dict[str, Column]) -> list[Column]:
    """The first value that is not NULL, as ``name``, and the name of its source, as ``name``_source."""
    origin = F.coalesce(*[F.when(value.isNotNull(), F.lit(source)) for source, value in sources.items()])
    return [F.coalesce(*sources.values()).alias(name), origin.alias(f"{name}_source")]


def consolidated(movies: DataFrame, wiki: DataFrame, records: DataFrame, generations: DataFrame) -> DataFrame:
    """Per title its year, runtime, genre and plot, each from the first source that has it, with that source's name.

    A title is described by its line with the most votes and by its latest good metadata record.  The encyclopedia is
    looked up by folded title and the merged year, so a year that only the record knows can still lead to a genre.
    """
    line = latest_per_key(movies, ["tconst"], ["numVotes", "source_file", "_c0"], ["primaryTitle", "startYear", "endYear", "runtimeMinutes"])
    good = records.where((F.col("status") == 200) & is_good_body("body"))
    record = latest_per_key(good, ["tconst"], ["fetched_at", "body"], ["body"]).select("tconst", parse_body("body", RECORD_VALUES).alias("record"))
    texts = consolidate_generations(line.select("tconst"), generations).select("tconst", F.col("plot").alias("text"))
    titles = line.join(record, "tconst", "left").join(texts, "tconst", "left")

    runtime = F.regexp_replace("record.Runtime", " min$", "")
    titles = titles.select(
        "tconst", fold("primaryTitle").alias("title"), "record", "text",
        *by_priority("year", {"titles": repaired_year(), "records": lenient_int("record.Year")}),
        *by_priority("runtime", {"titles": lenient_int("runtimeMinutes"), "records": lenient_int(runtime)}),
    )
    films = latest_per_key(wiki.withColumn("title", fold("title")), ["title", "release_year"], ["wiki_page", "genre", "plot"], ["genre", "plot"])
    found = left_join_on_keys(titles, films, [F.col("title"), F.col("year").cast("long")], ["title", "release_year"])
    return found.select(
        "tconst", "year", "year_source", "runtime", "runtime_source",
        *by_priority("genre", {"encyclopedia": present(F.col("genre"), "unknown"), "records": present(F.col("record.Genre"), "unknown")}),
        *by_priority("plot", {"encyclopedia": present(F.col("plot")), "records": present(F.col("record.Plot")), "text": present(F.col("text"))}),
    )


def consolidate_titles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The merged record of every title, written as a new table in the work folder unless ``out_dir`` is given."""
    tables = [read_table(spark, data_dir, name) for name in ("movies", "wiki_films", "record_responses", "generations")]
    merged = consolidated(*tables)
    path = out_dir or scratch_path(spark, "consolidated-titles")
    merged.write.parquet(path)
    return spark.read.schema(merged.schema).parquet(path)

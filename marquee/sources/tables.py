"""Declared schemas of the input tables and a reader for a folder of them.

Schemas are declared rather than inferred: inference costs an extra pass over
every file and lets each file pick its own types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from marquee.session import scratch_path

MOVIES = StructType(
    [
        StructField("tconst", StringType()),
        StructField("source_file", StringType()),
        StructField("_c0", IntegerType()),
        StructField("primaryTitle", StringType()),
        StructField("originalTitle", StringType()),
        StructField("startYear", StringType()),
        StructField("endYear", StringType()),
        StructField("runtimeMinutes", StringType()),
        StructField("numVotes", DoubleType()),
        StructField("label", BooleanType()),
    ]
)

WRITING = StructType(
    [StructField("seq", LongType()), StructField("movie", StringType()), StructField("writer", StringType())]
)

DIRECTING = StructType(
    [StructField("seq", LongType()), StructField("movie", StringType()), StructField("director", StringType())]
)

WIKI_FILMS = StructType(
    [
        StructField("release_year", LongType()),
        StructField("title", StringType()),
        StructField("origin_ethnicity", StringType()),
        StructField("director", StringType()),
        StructField("cast_names", StringType()),
        StructField("genre", StringType()),
        StructField("wiki_page", StringType()),
        StructField("plot", StringType()),
    ]
)

RECORD_RESPONSES = StructType(
    [
        StructField("tconst", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
    ]
)

GENERATIONS = StructType(
    [
        StructField("tconst", StringType()),
        StructField("kind", StringType()),
        StructField("response", StringType()),
        StructField("error", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("chunk", IntegerType()),
    ]
)

SCHEMAS = {
    "movies": MOVIES,
    "writing": WRITING,
    "directing": DIRECTING,
    "wiki_films": WIKI_FILMS,
    "record_responses": RECORD_RESPONSES,
    "generations": GENERATIONS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new table in the work folder, for steps that read it again and again."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by_split(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a new table at ``path``, partitioned by its ``split``, and read back from there."""
    df.write.partitionBy("split").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


class Tables:
    """Lazy access to the input tables of one data folder: ``Tables(spark, d).movies``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

"""Split jobs over the labelled titles: seeded shuffle, exact holdout, hash split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.lines import labelled_titles
from marquee.operators.splits import hash_parts, holdout_parts, seeded_order
from marquee.sources.tables import read_table

SHUFFLE_SEED = 420
SPLIT_SEED = 42
HOLDOUT_FRACTION = 0.8
TEST_FRACTION = 0.33


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_titles(read_table(spark, data_dir, "movies"))


def seeded_shuffle(spark: SparkSession, data_dir: str, seed: int = SHUFFLE_SEED) -> DataFrame:
    """Labelled titles with their 0-based position in the seeded permutation."""
    return seeded_order(_labelled(spark, data_dir).select("tconst"), "tconst", seed).select("tconst", "pos")


def holdout_split(spark: SparkSession, data_dir: str, seed: int = SHUFFLE_SEED, fraction: float = HOLDOUT_FRACTION) -> DataFrame:
    """The first floor(0.8 n) titles of the seeded permutation train; the rest are held out."""
    ordered = seeded_order(_labelled(spark, data_dir).select("tconst"), "tconst", seed)
    return holdout_parts(ordered, fraction).select("tconst", "part")


def random_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Labelled titles split by seeded hash: a third to 'test', the rest to 'train'."""
    return hash_parts(_labelled(spark, data_dir).select("tconst"), "tconst", seed, test_fraction).select("tconst", "part")

"""Title lines: one row per (source_file, _c0), and the split a line belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_KEY = ["source_file", "_c0"]
TRAIN_PREFIX = "train-"


def split_of(source_file: Column | str = "source_file") -> Column:
    """'train' for train-* files, 'validation' for validation* files, else 'test'."""
    s = F.col(source_file) if isinstance(source_file, str) else source_file
    return (
        F.when(s.startswith(TRAIN_PREFIX), F.lit("train"))
        .when(s.startswith("validation"), F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def distinct_lines(movies: DataFrame, *columns: str) -> DataFrame:
    """One row per line key; exact repeats of a line (same file and index) count once.

    Repeats of one line are identical rows, so a whole-row ``distinct`` keeps
    exactly one row per key.  Unlike keeping the first row per key, which needs
    a sort-based aggregate over string buffers, it is a hash aggregate that
    combines partially per partition, so a line repeated many times never
    gathers in one task.  With ``columns`` only these and the line key are read and
    shuffled.
    """
    lines = movies.select(*dict.fromkeys([*LINE_KEY, *columns])) if columns else movies
    return lines.distinct()


def with_split(lines: DataFrame) -> DataFrame:
    return lines.withColumn("split", split_of("source_file"))


def train_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("source_file").startswith(TRAIN_PREFIX))


def labelled_titles(lines: DataFrame) -> DataFrame:
    """Distinct tconst having a train line with a label, with that label.

    Re-exported lines of a title may disagree; the line with the greatest
    (source_file, _c0) decides.
    """
    return (
        train_lines(lines)
        .where(F.col("label").isNotNull())
        .groupBy("tconst")
        .agg(F.max(F.struct("source_file", "_c0", "label"))["label"].alias("label"))
    )

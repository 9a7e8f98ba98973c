"""Reading input tables, and tables written to the shared work folder to cut lineage."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import hadoop_path, scratch_path

# Keys are marked in bitmaps of 4 KB, each for 32,768 neighbouring ones; so many bitmaps are broadcast at most.
BITMAPS = 8192

# Folders that ``written`` made inside the innermost running ``settled`` or stage, and those that the last stage left.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)
_left: ContextVar[tuple[str, ...]] = ContextVar("left", default=())


def _note(path: str) -> None:
    if (passing := _passing.get()) is not None:
        passing.append(path)


def _delete(spark: SparkSession, made: list[str]) -> None:
    for path in made:
        folder, files = hadoop_path(spark, path)
        files.delete(folder, True)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once to the shared work folder and read from there.

    Later steps read the same rows however often they run, also after an
    executor is lost, and never repeat the work that made them.
    """
    path = scratch_path(df.sparkSession, name)
    _note(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """The table that ``make`` returns, written; the tables written on the way to it are deleted."""
    passing: list[str] = []
    token = _passing.set(passing)
    try:
        result = make()
        spark = result.sparkSession
        path = scratch_path(spark, name)
        result.write.parquet(path)
    finally:
        _passing.reset(token)
    _delete(spark, passing)
    _note(path)
    return spark.read.schema(result.schema).parquet(path)


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose whole number ``key`` is among ``keys``, a table with a column of that name.

    Large rows stay where they are: the keys come to them, one bit for each.  Only if the keys are scattered over too
    many bitmaps are the rows shuffled to them.
    """

    def bitmap(of: DataFrame) -> Column:
        return F.shiftright(of[key].cast("long"), 15)

    if keys.select(bitmap(keys)).distinct().count() > BITMAPS:
        return rows.join(keys, key, "left_semi").select(rows.columns)
    place = rows[key].cast("long").bitwiseAND(F.lit(32767))
    marked = keys.where(keys[key].isNotNull()).groupBy(bitmap(keys).alias("_bitmap"))
    marked = marked.agg(F.bitmap_construct_agg(keys[key].cast("long").bitwiseAND(F.lit(32767))).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_marked = F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1
    return rows.join(F.broadcast(marked), (bitmap(rows) == F.col("_bitmap")) & is_marked).select(rows.columns)


def stage(step: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A step of a row of stages, each working on the written result of the one before.

    When it starts, the working tables of the stage before are deleted, except those that its documents are still read from.
    """

    @wraps(step)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        name = lambda path: path.rsplit("/", 1)[-1]
        read = {part for file in docs.inputFiles() for part in file.split("/")} if _left.get() else set()
        kept = [path for path in _left.get() if name(path) in read]
        _delete(spark, [path for path in _left.get() if name(path) not in read])
        token = _passing.set(kept)
        try:
            return step(spark, docs, data_dir)
        finally:
            _left.set(tuple(kept))
            _passing.reset(token)

    return run

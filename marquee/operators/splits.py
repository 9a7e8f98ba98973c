"""Reproducible splits keyed by a seeded hash, independent of partitioning and row order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.hashing import seeded_md5, unit_hash
from marquee.operators.keyed import dense_index


def seeded_order(df: DataFrame, key: str, seed: int, name: str = "pos") -> DataFrame:
    """Rows numbered 0..n-1 by the seeded MD5 of their key, ties by the key itself."""
    hashed = df.withColumn("_h", seeded_md5(key, seed))
    return dense_index(hashed, [F.col("_h"), F.col(key)], name).drop("_h")


def holdout_parts(ordered: DataFrame, fraction: float = 0.8, pos: str = "pos", name: str = "part") -> DataFrame:
    """'train' for the first floor(fraction * n) positions, 'holdout' for the rest."""
    n = ordered.count()
    cut = int(fraction * n)
    return ordered.withColumn(name, F.when(F.col(pos) < F.lit(cut), F.lit("train")).otherwise(F.lit("holdout")))


def hash_parts(df: DataFrame, key: str, seed: int, test_fraction: float, name: str = "part") -> DataFrame:
    """'test' when the seeded unit hash of the key is below the fraction, else 'train'."""
    return df.withColumn(name, F.when(unit_hash(key, seed) < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train")))


def hash_folds(df: DataFrame, key: str, seed: int, k: int, name: str = "fold") -> DataFrame:
    """Fold 1..k from the seeded unit hash of the key."""
    return df.withColumn(name, (F.floor(unit_hash(key, seed) * F.lit(k)) + 1).cast("int"))


def hash_subsample(df: DataFrame, key: str, seed: int, fraction: float) -> DataFrame:
    """The rows whose seeded unit hash falls below the fraction."""
    return df.where(unit_hash(key, seed) < F.lit(fraction))

"""Weighted blending of model scores with half-to-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the four text-model scores and the tree-model score, in summation order.
TEXT_WEIGHT = 0.125
TREE_WEIGHT = 0.5


def weighted_sum(cols: list[str], weights: list[float]) -> Column:
    """sum(w_i * c_i), added left to right in the given order."""
    total = None
    for c, w in zip(cols, weights):
        term = F.lit(float(w)) * F.col(c).cast("double")
        total = term if total is None else total + term
    return total


def blend(text_cols: list[str], tree_col: str, text_weight: float = TEXT_WEIGHT, tree_weight: float = TREE_WEIGHT) -> Column:
    return weighted_sum(text_cols + [tree_col], [text_weight] * len(text_cols) + [tree_weight])


def rounded_label(score: Column) -> Column:
    """'True' when the score rounded half to even is 1, so exactly 0.5 is 'False'."""
    return F.when(F.bround(score, 0) >= 1, F.lit("True")).otherwise(F.lit("False"))

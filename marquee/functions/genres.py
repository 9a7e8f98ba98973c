"""Free-text genre descriptions to canonical tags.

The rules are data: an ordered list of literal substring replacements applied
to the lower-cased text, folded into one nested ``replace`` expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered literal replacements, each applied to every occurrence, before NULL handling.
REWRITES_BEFORE_NULL = [
    ("film ", ""),
    (" in ", " "),
    (" of ", " "),
    (".", ""),
    ("world war ii", "war"),
    ("biopic", "biography"),
    ("kung fu", "kungfu"),
    ("3-d", "3d"),
    ("neo-noir", "noir"),
]

# Ordered literal replacements after NULL became 'unknown': separators to commas.
REWRITES_AFTER_NULL = [
    ("/", ", "),
    (" ,", ","),
    (", ", ","),
    ("-", " "),
    ("sci fi", "sci-fi"),
    (" ", ","),
    ("martial,arts", "martial arts"),
]

UNKNOWN = "unknown"

# Tokens that are never tags.
STOP_TOKENS = ["", " ", "&", "on", "the", "i", "sf", "jidaigeki", "drama[not", "given]"]

# The seven tags used as model features, in feature order.
KEPT_TAGS = ["drama", "horror", "biography", "noir", "comedy", "unknown", "sci-fi"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _apply(expr: Column, rules) -> Column:
    for old, new in rules:
        expr = F.replace(expr, F.lit(old), F.lit(new))
    return expr


def rewrite_genre(c: Column | str) -> Column:
    """Canonical comma-separated genre text; NULL becomes 'unknown'."""
    text = _apply(F.lower(_col(c)), REWRITES_BEFORE_NULL)
    text = F.coalesce(text, F.lit(UNKNOWN))
    return _apply(text, REWRITES_AFTER_NULL)


def split_tags(rewritten: Column | str, stop=STOP_TOKENS) -> Column:
    """Distinct tags in first-seen order, stop tokens removed."""
    parts = F.split(_col(rewritten), ",")
    return F.array_except(parts, F.array(*[F.lit(s) for s in stop]))


def genre_tags(c: Column | str) -> Column:
    """Tags of a raw genre text: rewrite, split, drop stop tokens."""
    return split_tags(rewrite_genre(c))


def kept_tags(tags: Column | str, keep=KEPT_TAGS) -> Column:
    """Tags on the keep-list, in their order within the tag array."""
    keep_arr = F.array(*[F.lit(t) for t in keep])
    return F.filter(_col(tags), lambda t: F.array_contains(keep_arr, t))


def tag_slots(tags: Column | str, keep=KEPT_TAGS) -> list[Column]:
    """One column per slot: the i-th kept tag, NULL when there are fewer."""
    kept = kept_tags(tags, keep)
    return [F.get(kept, i).alias(f"slot_{i + 1}") for i in range(len(keep))]


def tag_column_name(tag: str) -> str:
    """Column name of a tag indicator: ``t_`` plus the tag with non-alphanumerics removed."""
    return "t_" + "".join(ch for ch in tag if ch.isalnum())


def tag_indicators(tags: Column | str, keep=KEPT_TAGS) -> list[Column]:
    """One 0/1 column per kept tag."""
    arr = _col(tags)
    return [F.array_contains(arr, F.lit(t)).cast("int").alias(tag_column_name(t)) for t in keep]

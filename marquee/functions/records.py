"""Metadata-service response bodies: validity checks and field extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Response fields and the output column each one becomes, in output order.
RECORD_FIELDS = [
    ("Genre", "genre"),
    ("Plot", "plot"),
    ("Actors", "actors"),
    ("Language", "language"),
    ("Country", "country"),
    ("Awards", "awards"),
    ("BoxOffice", "boxoffice"),
    ("userRating", "rating"),
    ("Type", "entry_type"),
    ("Production", "production"),
    ("userVotes", "user_votes"),
    ("Year", "release_year"),
]

RECORD_COLUMNS = [out for _, out in RECORD_FIELDS]


def record_schema(fields=RECORD_FIELDS) -> StructType:
    names = [f for f, _ in fields] + ["Response"]
    return StructType([StructField(n, StringType()) for n in dict.fromkeys(names)])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def body_keys(body: Column | str) -> Column:
    """Keys of a complete JSON object; NULL for NULL, truncated or non-object text."""
    return F.json_object_keys(_col(body))


def parse_body(body: Column | str, fields=RECORD_FIELDS) -> Column:
    """The body parsed into a struct of string fields; NULL unless it is a complete JSON object."""
    b = _col(body)
    return F.when(body_keys(b).isNotNull(), F.from_json(b, record_schema(fields)))


def is_good_body(body: Column | str) -> Column:
    """True for a complete JSON object whose Response is 'True'."""
    parsed = parse_body(body)
    return F.coalesce(parsed["Response"] == F.lit("True"), F.lit(False))


def has_all_fields(body: Column | str, fields=RECORD_FIELDS) -> Column:
    """True when the object has every listed key."""
    keys = body_keys(body)
    conds = [F.array_contains(keys, F.lit(f)) for f, _ in fields]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return F.coalesce(out, F.lit(False))


def record_columns(parsed: Column, keep: Column | None = None, fields=RECORD_FIELDS) -> list[Column]:
    """One output column per field; all NULL where ``keep`` is false."""
    cols = []
    for field, out in fields:
        value = parsed[field]
        if keep is not None:
            value = F.when(keep, value)
        cols.append(value.alias(out))
    return cols

"""Lenient numeric casts and sentinel handling.

Raw title files store numbers as text with the sentinel ``\\N`` and stray values
such as ``95 min``.  These helpers turn them into integers without ever raising,
whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTINEL = "\\N"
# Digits with an optional sign, decimal point and exponent; type suffixes, hexadecimal and NaN are no decimal numbers.
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: Column | str) -> Column:
    """Text read as a decimal number (surrounding spaces allowed); NULL when unreadable."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL), text).try_cast("double")


def lenient_int(c: Column | str) -> Column:
    """Text read as a decimal number and truncated toward zero; NULL when unreadable or out of int range."""
    return lenient_double(c).try_cast("int")


def truncate_int(c: Column | str) -> Column:
    """A double truncated toward zero to int; NULL stays NULL, out-of-range values give NULL."""
    return _col(c).try_cast("int")


def sentinel_null(c: Column | str, sentinel: str = SENTINEL) -> Column:
    """NULL when the text is exactly the sentinel."""
    return F.nullif(_col(c), F.lit(sentinel))


def coalesce_sentinel(*cols: Column | str, sentinel: str = SENTINEL) -> Column:
    """The first text that is neither NULL nor the sentinel."""
    return F.coalesce(*[sentinel_null(c, sentinel) for c in cols])


def repaired_year(start: Column | str = "startYear", end: Column | str = "endYear") -> Column:
    """Start year, falling back to end year only when the start is NULL or the sentinel, as int."""
    return lenient_int(coalesce_sentinel(start, end))


def number_from_money(c: Column | str) -> Column:
    """A money text such as ``$1,234,567`` read as a bigint; NULL when unreadable."""
    cleaned = F.translate(_col(c), "$,", "")
    return lenient_double(cleaned).try_cast("bigint")

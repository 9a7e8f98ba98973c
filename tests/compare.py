"""Compare a Spark result with rows from another engine as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, Decimal):
        return norm(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if hasattr(v, "toArray"):
        return tuple(norm(float(x), places) for x in v.toArray())
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(got, want, limit=10):
    cg, cw = Counter(got), Counter(want)
    if cg == cw:
        return
    only_got = list((cg - cw).elements())[:limit]
    only_want = list((cw - cg).elements())[:limit]
    raise AssertionError(
        f"rows differ: {len(got)} got vs {len(want)} want\nonly in result: {only_got}\nonly in oracle: {only_want}"
    )

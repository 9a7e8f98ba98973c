"""Approximate profiles within their bounds; streaming jobs survive a stop and restart."""

import os

import pyarrow.parquet as pq
import pytest

from marquee.plans import profiling
from tests.conftest import duck

FOLD = (
    "lower(replace(replace(replace(replace(replace(replace(strip_accents(replace(replace(replace(replace(replace(replace(replace(replace({x},"
    "'ß','ss'),'ẞ','SS'),'œ','oe'),'Œ','OE'),'æ','ae'),'Æ','AE'),'þ','th'),'Þ','TH')),'ø','o'),'Ø','O'),'ł','l'),'Ł','L'),'đ','d'),'Đ','D'))"
)


def test_approx_distinct_within_five_percent(spark, sf):
    got = {r["measure"]: r["estimate"] for r in profiling.approx_distinct_values(spark, sf).collect()}
    con = duck(sf)
    exact = {
        "wiki_films.genre": con.execute("SELECT count(DISTINCT genre) FROM wiki_films").fetchall()[0][0],
        "wiki_films.title": con.execute(f"SELECT count(DISTINCT {FOLD.format(x='title')}) FROM wiki_films").fetchall()[0][0],
        "movies.title": con.execute(f"SELECT count(DISTINCT {FOLD.format(x='primaryTitle')}) FROM movies").fetchall()[0][0],
        "writing.writer": con.execute("SELECT count(DISTINCT writer) FROM writing").fetchall()[0][0],
    }
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_approx_quantiles_rank_error(spark, sf):
    from marquee.functions.text import word_tokens
    from pyspark.sql import functions as F

    lengths = sorted(r[0] for r in profiling.train_plots(spark, sf).select(F.size(word_tokens("plot"))).collect())
    n = len(lengths)
    rows = profiling.approx_length_quantiles(spark, sf).collect()
    assert sorted(r["q"] for r in rows) == [0.5, 0.9, 0.95, 0.99]
    for r in rows:
        share = sum(1 for x in lengths if x <= r["length"]) / n
        assert r["length"] in lengths and abs(share - r["q"]) <= 0.01 + 1 / n
        assert r["share_over_126"] == pytest.approx(sum(1 for x in lengths if x > 126) / n)


def _split_table(src, dst_dir, parts):
    """Write a table as ``parts`` Parquet files in row order, returning their paths."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(dst_dir, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths

"""Sharding: shares by weight, few moves when weights change, and whole, gapless shards."""

import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from marquee.llm.sharding import Shard, cluster, place, shard_documents, write_shards

KEYS = 40_000


def placed(spark, *clusters):
    return spark.range(KEYS).select(*[place(F.col("id"), c) for c in clusters]).collect()


def test_shares_follow_weights(spark):
    shards = [Shard(0, 0, 0, 1), Shard(0, 0, 1, 3), Shard(0, 1, 2, 2), Shard(1, 2, 3, 4), Shard(1, 2, 4, 0)]
    got = Counter(r[0] for r in placed(spark, shards))
    assert set(got) == {0, 1, 2, 3}
    for s in shards[:4]:
        p = s.weight / 10
        assert abs(got[s.shard] - KEYS * p) < 5 * math.sqrt(KEYS * p)


def test_only_branches_with_changed_weights_exchange_keys(spark):
    shards = [Shard(i // 4, i // 2, i) for i in range(12)]
    heavier = [replace(s, weight=3) if s.shard == 5 else s for s in shards]
    region = {s.shard: s.region for s in shards}
    rack = {s.shard: s.rack for s in shards}
    moves = [(a, b) for a, b in placed(spark, shards, heavier) if a != b]
    assert moves
    for a, b in moves:
        assert region[b] == 1, "only the heavier region gains keys"
        assert region[a] != 1 or rack[b] == 2, "within it only the heavier rack does"
        assert region[a] != 1 or rack[a] != 2 or b == 5, "and in that rack only the heavier shard"


@pytest.mark.parametrize("n", [1, 3, 8, 11])
def test_each_added_shard_takes_keys_only_into_itself(spark, n):
    got = placed(spark, cluster(n), cluster(n, added=1), cluster(n, added=2))
    for before, after in ((0, 1), (1, 2)):
        shard = n + before
        assert {r[before] for r in got} == set(range(shard))
        assert {r[after] for r in got if r[before] != r[after]} == {shard}
        assert abs(sum(r[after] == shard for r in got) - KEYS / (shard + 1)) < 5 * math.sqrt(KEYS / (shard + 1))


def test_documents_fill_gapless_slots(spark):
    texts = {0: None, 1: "", 2: "né", 3: "x" * 100_000}
    rows = [(i, texts.get(i, f"text {i % 7}"), "clash") for i in range(500)] + [(5, "text 5", "x"), (5, "other", "x"), (None, "a", "x"), (None, None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = shard_documents(table).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    slots, shards = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        shards[r["doc_id"]].add(r["shard"])
        assert r["law"] == "key" and r["grown_shard"] in (r["shard"], 8)
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    assert sorted(map(str, shard_documents(table.repartition(5)).collect())) == sorted(map(str, got))
    assert shard_documents(table.limit(0)).count() == 0


def test_written_shards_hold_whole_documents(spark, tmp_path):
    table = spark.createDataFrame([(i, f"text {i}", "clash") for i in range(60)], "doc_id long, text string, shard string")
    write_shards(table, str(tmp_path / "out"), cluster(3))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert {(r["doc_id"], r["text"]) for r in back.collect()} == {(i, f"text {i}") for i in range(60)}
    assert back.where(F.col("shard") != place(F.col("doc_id"), cluster(3))).count() == 0

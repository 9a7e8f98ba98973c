"""Source mixing: targets against a plain redistribution loop, and the words taken of each source."""

import math
from collections import defaultdict

from marquee.llm.mixing import mix_sources, split_quotas


def plain_targets(sizes, most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > most * sizes[s]}
        for s in over or open_:
            target[s] = most * sizes[s] if over else share[s]
            left -= target[s]
        open_ -= over or set(open_)
    return target


def test_sources_meet_their_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), ["b", "a", None, "c", "é"][min(i % 9, 4)], "clash") for i in range(900)]
    rows += [(1000, "one two", "tiny", "x"), (1001, None, "a", "x"), (1002, " \n", "blank", "x"), (1003, "  x\x0by", "b", "x"), (5, "w " * 36, "é", "clash"), (None, "p q", "c", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mix_sources(table, ["doc_id", "source"]).select("row.*", "size", "source_size", "target", "taken", "shards").collect()
    assert len(got) == len(rows)
    size, taken = defaultdict(int), defaultdict(int)
    for r in got:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
        assert len(r["shards"]) == (math.ceil(r["taken"] / r["size"]) if r["size"] else 0)
    want = plain_targets(size)
    assert {r["doc_id"]: r["size"] for r in got}[1003] == 3
    for r in got:
        assert r["source_size"] == size[r["source"]] and math.isclose(r["target"], want[r["source"]], abs_tol=1e-6)
    assert all(abs(taken[s] - want[s]) <= 1 for s in size)


def test_reruns_and_partitioning_change_nothing(spark):
    rows = [(i, "w " * (i % 40), f"s{i % 4}") for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    once = sorted(map(str, mix_sources(table, ["doc_id"]).collect()))
    assert once == sorted(map(str, mix_sources(table.repartition(7, "source"), ["doc_id"]).collect()))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string"), ["doc_id"]).count() == 0


def test_split_is_exact_and_unbiased(spark):
    quotas = {0: 700, 1: 0, 2: 90, 3: 1}
    got = split_quotas(spark.createDataFrame(list(quotas.items()), "source_no int, quota long"), 7, seed=5).collect()
    total, of_shard = defaultdict(int), defaultdict(int)
    for r in got:
        total[r["source_no"]] += r["n_blocks"]
        of_shard[r["shard"]] += r["n_blocks"]
        if r["source_no"] == 2:  # mean 12.9, standard deviation 3.1
            assert 1 <= r["n_blocks"] <= 28
    assert total == quotas and len(of_shard) == 7 and max(of_shard.values()) - min(of_shard.values()) <= 2

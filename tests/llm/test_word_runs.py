"""Repeated passages: runs against a plain search for every period, and the collapsed texts."""

import random

from pyspark.sql import functions as F

from marquee.llm.word_runs import all_runs, find_runs, run_summaries, runs_of


def plain_runs(words, shortest):
    """Every stretch of words equal to those q later, for each q; the smallest period of a stretch counts."""
    found, n = {}, len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i >= q and j - i + q >= shortest:
                found.setdefault((i, j - i + q), []).append(q)
            i = j + 1
    kept = [(start, length, min(periods)) for (start, length), periods in found.items()]
    return sorted(kept, key=lambda r: (r[0], r[2]))


def texts(rng, n):
    for _ in range(n):
        size, kinds = rng.randint(0, 60), rng.choice([1, 2, 3, 6])
        words = [str(rng.randint(1, kinds)) for _ in range(size)]
        if size > 4 and rng.random() < 0.5:
            first, period = rng.randrange(size), rng.randint(1, size // 3)
            words = [w if i < first else words[first + (i - first) % period] for i, w in enumerate(words)]
        yield words


def test_runs_are_those_of_a_plain_search():
    for words in texts(random.Random(1), 1500):
        for shortest in (2, 12):
            assert [tuple(r) for r in runs_of(words, shortest).tolist()] == plain_runs(words, shortest)


def test_trees_of_whole_texts_find_the_same_runs():
    for words in texts(random.Random(2), 500):
        assert [tuple(r) for r in all_runs([int(w) for w in words]).tolist()] == plain_runs(words, 2)


def test_runs_of_texts(spark):
    line = "one two three four five six seven"
    rows = [
        (1, f" {line}\n{line}\x0b{line} end", [(0, 21, 7)], line + " end"),
        (2, "ha " * 11, [], "ha " * 10 + "ha"),
        (3, "ha " * 12 + "so", [(0, 12, 1)], "ha so"),
        (4, "", [], ""), (5, None, [], ""), (6, " \n ", [], ""), (1, "ha " * 12, [(0, 12, 1)], "ha"),
        (None, "x\u00a0y " * 50_000, [(0, 50_000, 1)], "x\u00a0y"),
    ]
    table = spark.createDataFrame([(r[0], r[1], "clash") for r in rows], "doc_id long, text string, period string")
    found = table.select("*", find_runs(F.col("text")).alias("found")).select("doc_id", "text", "found.*").collect()
    got = {(r["doc_id"], r["text"]): (list(zip(r["start"], r["length"], r["period"])), r["collapsed"]) for r in found}
    assert got == {(r[0], r[1]): (r[2], r[3]) for r in rows}
    assert run_summaries(table.limit(0)).count() == 0
    longest = {r["doc_id"]: (r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in run_summaries(table.where("doc_id != 1")).collect()}
    assert longest == {2: (0, *[None] * 4), 3: (1, 0, 12, 1, 12000), 4: (0, *[None] * 4), 5: (0, *[None] * 4), 6: (0, *[None] * 4)}

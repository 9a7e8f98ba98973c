"""Near-duplicate groups against a brute-force comparison of all pairs of small, made-up documents."""

import random

import numpy as np
import pyarrow as pa

from corpus_pipeline import one_of_each_group
from marquee.llm.components import connected_components
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.shingles import shingle_sets
from marquee.llm.slices import SLICE, for_each_text, sliced

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "ta") for b in ("r", "s", "n", "lek", "vo", "du", "pi", "x")]


def sets(text):
    words = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c.lower() if c.isascii() else c for c in text or "").split(" ") if w]
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    found, root = [sets(t) for _, t in rows], {i: i for i, _ in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for x, (i, _) in enumerate(rows):
        for y, (j, _) in enumerate(rows[:x]):
            common = len(found[x] & found[y])
            if found[x] and 100 * common >= 75 * len(found[x] | found[y]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(s), top(i)) for s, (i, _) in zip(found, rows)}


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def test_groups_are_those_of_all_pairs(spark):
    rng, texts = random.Random(3), []
    for _ in range(12):
        base = [rng.choice(WORDS) for _ in range(rng.choice([6, 40, 150]))]
        texts += [edited(rng, base, rng.randrange(5)) for _ in range(12)]
    texts += [None, "", " \n\t", "One", "one", "one two", "TWO one", "a b c d", "A b\nC d", "É b c d e", "é b c d e", "x " * 3000, "x " * 4000]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=5))
    table = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, component string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(table).collect()}
    assert got == brute_force(rows)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "p q"), (2, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got)) == [(0, 0, True), (0, 1, False), (1, 1, True), (1, 1, True), (2, 2, True)]


def test_documents_with_missing_or_reused_ids_stay(spark):
    rows = [(None, "a b c d e f"), (None, "p q r s t u"), (3, "k l m n o p"), (3, "v w x y z a"), (2, "v w x y z a"), (None, "k l m n o p")]
    got = one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[0], rows[1], rows[2], rows[4]], key=str)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_shingles_do_not_depend_on_the_batch():
    texts = ["a b c d e f g", "x" * 3_000_000, None, "b c d e f g h"]
    together = list(shingle_sets(texts))
    assert all((next(shingle_sets([t])) == s).all() for t, s in zip(texts, together))
    assert len(np.intersect1d(together[0], together[3])) == 2


def test_texts_of_a_large_batch_are_held_slice_by_slice():
    sizes = []

    def step(parts):
        for part in parts:
            sizes.append(len(part))
            yield part[["a"]]

    batch = pa.RecordBatch.from_pydict({"a": list(range(3 * SLICE + 1)), "text": ["word"] * (3 * SLICE + 1)})
    out = [a for part in sliced(step)(iter([batch])) for a in part.column("a").to_pylist()]
    assert out == list(range(3 * SLICE + 1)) and max(sizes) == SLICE


def test_texts_are_looked_at_a_few_at_a_time(spark):
    look = for_each_text(lambda text: {"n": len(text or "")}, "n long")
    parts = [part.to_pylist() for part in look.func(iter([pa.array(["ab", None] * SLICE), pa.array(["c"])]))]
    assert [len(part) for part in parts] == [SLICE, SLICE, 1]
    assert [row["n"] for part in parts for row in part] == [2, 0] * SLICE + [1]

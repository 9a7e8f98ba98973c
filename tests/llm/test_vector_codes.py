"""Vector codes: the trees against a comparison of everything, and whole runs against a plain k-means."""

import math

import numpy as np

from marquee.llm.vector_codes import Tree, assign, compress_vectors, cuts, decompress, with_group_sum


def plain_nearest(rows, entries):
    return np.array([[sum((int(x) - int(y)) ** 2 for x, y in zip(r, e)) for e in entries] for r in rows])


def plain_codes(vectors, parts, entries, rounds):
    whole = np.array([[math.floor(1024 * x) for x in v] for v in vectors])
    codes, errors, books = [""] * len(whole), [0] * len(whole), []
    for rows in np.split(whole, parts, axis=1):
        book = [r.tolist() for r in rows[:entries]]
        for _ in range(rounds):
            nearest = plain_nearest(rows, book).argmin(axis=1)
            for e in range(len(book)):
                own = rows[nearest == e]
                if len(own):
                    book[e] = [int(s) // len(own) for s in own.sum(axis=0)]
        away = plain_nearest(rows, book)
        for i, e in enumerate(away.argmin(axis=1)):
            codes[i] += f"{e:02x}"
            errors[i] += int(away[i, e])
        books.append(book)
    return codes, errors, books


def test_trees_find_the_nearest_entry_of_every_row():
    rng = np.random.default_rng(1)
    for n, m, size, spread in ((1, 1, 1, 5), (3, 7, 2, 3), (500, 37, 2, 40), (700, 64, 3, 4), (900, 128, 8, 1000), (300, 50, 2, 1 << 28)):
        rows, entries = rng.integers(-spread, spread, (n, size)), rng.integers(-spread, spread, (m, size))
        rows[: n // 3], whole = rows[0], 0
        tree, found = Tree(rows, 8), np.full(n, -1)
        for level, nodes, entry in assign(tree, Tree(entries, 1)):
            bounds = np.arange(n + 1) if level < 0 else cuts(n, level)
            for node, e in zip(nodes, entry):
                own = slice(bounds[node], bounds[node + 1])
                assert (found[tree.order[own]] == -1).all()
                found[tree.order[own]] = e
                whole += level >= 0
                assert level < 0 or (tree.total[level][node] == tree.rows[own].sum(axis=0)).all()
        assert (found == plain_nearest(rows, entries).argmin(axis=1)).all()
        assert whole or n <= 300


def test_codes_are_those_of_a_plain_k_means(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 8)) * 0.1 + rng.integers(0, 3, size=(400, 1))
    vectors[100:250] = vectors[99]
    vectors = [v.tolist() for v in vectors]
    codes, errors, books = plain_codes(vectors, 4, 30, 4)
    odd = [(900, None), (901, []), (902, [1.0] * 7 + [None]), (903, [1.0] * 7 + [float("nan")]), (904, [float("inf")] * 8), (905, [1.0] * 4)]
    table = spark.createDataFrame([(i, v, "clash") for i, v in [*enumerate(vectors), *odd]], "vec_id long, embedding array<double>, code string")
    got, found = compress_vectors(table.repartition(5), ["vec_id", "code"], entries=30)
    assert found.tolist() == books
    assert {(r["row"]["vec_id"], r["code"], r["error"]) for r in got.collect()} == {*zip(range(400), codes, errors), (905, None, None)}
    whole = np.floor(1024 * np.array(vectors[7]))
    assert ((decompress(codes[7], found) - whole) ** 2).sum() == errors[7]


def test_repeated_missing_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    table = spark.createDataFrame([(1, [0.5] * 4), (1, [0.5] * 4), (1, [-0.5] * 4), (None, [0.25] * 4)], schema)
    got, books = compress_vectors(table, ["vec_id"])
    assert books.shape == (4, 4, 1) and {r["error"] for r in got.collect()} == {0}
    assert sorted(r["code"] for r in got.collect()) == ["00000000", "01010101", "01010101", "03030303"]
    assert compress_vectors(table.limit(0), ["vec_id"])[0].count() == 0


def test_sums_of_frequent_and_rare_groups(spark):
    rows = [(None if i % 3 else i // 9, i) for i in range(5000)]
    got = with_group_sum(spark.createDataFrame(rows, "label int, error long"), "label", "error", "all").collect()
    want = {}
    for label, error in rows:
        want[label] = want.get(label, 0) + error
    assert sorted((r["error"], r["all"]) for r in got) == [(e, want[label]) for label, e in rows]

"""Secrets, licences, page texts and similar vectors; all credentials and pages here are made up for the tests."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from marquee.llm.licenses import TEXTS, scan_licences
from marquee.llm.secrets import KINDS, redacted, scan_secrets
from marquee.llm.similar_vectors import link_vectors


def test_secrets_are_found_and_masked(spark):
    rng = random.Random(1)
    # Invented credentials.
    key = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40))
    cases = [
        ('é PassWord = "abc123XYZ" end', [("assign", 2, 23)], 'é [secret]" end'),
        ("token: short", [], "token: short"),
        ("AKIAABCDEFGHIJKL AKIASHORT", [("access", 0, 16)], "[secret] AKIASHORT"),
        ("secret=" + "0f" * 20, [("assign", 0, 47), ("hex", 7, 47)], "[secret]"),
        (f"see {key}.", [("random", 4, 44)], "see [secret]."),
        ("Donaudampfschifffahrtsgesellschaft some-long-name-of-a-thing", [], None),
        (None, [], None),
        ("", [], ""),
    ]
    table = spark.createDataFrame([(i, c[0], "clash") for i, c in enumerate(cases)], "doc_id long, text string, spans string")
    found = scan_secrets(table, ["doc_id", "text"]).withColumn("masked", redacted(F.col("row.text"), F.col("spans")))
    got = {r["row"]["doc_id"]: r for r in found.collect()}
    for i, (text, spans, masked) in enumerate(cases):
        assert [(KINDS[s["kind"]], s["start"], s["end"]) for s in got[i]["spans"]] == spans
        assert got[i]["masked"] == (masked if masked is not None else text)
    assert scan_secrets(table.limit(0), ["doc_id"]).count() == 0


def test_random_keys_in_one_case_are_told_from_words(spark):
    rng = random.Random(3)
    small, capitals = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = "the of and station river mountain letters written reading another garden winter summer people because thought country question".split()
    prose = [" ".join(rng.choice(words) for _ in range(200)) for _ in range(100)]
    prose += [" ".join(rng.choice(words) for _ in range(200)).upper() for _ in range(20)]
    # Invented keys.
    keys = ["".join(rng.choice(letters) for _ in range(40)) for letters in (small, capitals) for _ in range(30)]
    long_words = ["".join(rng.choice(words) for _ in range(6)) for _ in range(60)] + ["-".join(words), "_".join(words[:6]), "/".join(words), "".join(map(str.title, words[:6])), "z" * 50, "=" * 30]
    texts = prose + [f"see {k} here" for k in keys] + [f"see {w} here" for w in long_words] + ["x" * 1_000_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["row"]["doc_id"] for r in scan_secrets(table, ["doc_id"]).where(F.size("spans") > 0).collect()}
    first = len(prose)
    assert len(found & set(range(first, first + len(keys)))) >= 0.95 * len(keys)
    assert not found - set(range(first, first + len(keys)))


def test_licences_are_found_and_inherited(spark):
    files = [
        (1, "a/LICENSE", "Some words.\nReleased under the MIT License."), (2, "a/b/c/x.py", "code"), (3, "a/b/COPYING.txt", "Licensed under the Apache License, Version 2.0."),
        (4, "a/y.py", None), (5, "z/y.py", ""), (6, "a/b/own.py", "# Licensed under CC BY-NC 4.0.\ncode"), (7, None, "x"), (8, "top.txt", "my driving licence was lost"), (2, "a/b/c/x.py", "code"),
    ]
    got = scan_licences(spark.createDataFrame(files, "file_id long, path string, text string")).collect()
    assert len(got) == len(files)
    want = {1: ("MIT", None), 2: ("Apache-2.0", "a/b"), 3: ("Apache-2.0", None), 4: ("MIT", "a"), 5: (None, None), 6: ("CC-BY-NC-4.0", None), 7: (None, None), 8: (None, None)}
    assert {r["file_id"]: (r["license"], r["inherited_from"]) for r in got} == want


def test_an_unknown_licence_file_ends_inheritance(spark):
    files = [
        (1, "LICENSE", "Released under the MIT License.", "x"), (2, "vendor/LICENSE", "You may look at this code, but never run or copy it.", "x"), (3, "vendor/a.py", "code", "x"),
        (4, "vendor/deep/b.py", None, "x"), (5, "other/LICENSE", " ", "x"), (6, "other/c.py", "", "x"), (7, "vendor/own.py", "# Released under the MIT License.", "x"), (8, "long.py", "word " * 200_000, "x"),
    ]
    table = spark.createDataFrame(files, "file_id long, path string, text string, license string")
    got = {r["file_id"]: (r["license"], r["inherited_from"]) for r in scan_licences(table).collect()}
    assert got == {1: ("MIT", None), 2: ("unknown", None), 3: ("unknown", "vendor"), 4: ("unknown", "vendor"), 5: ("MIT", ""), 6: ("MIT", ""), 7: ("MIT", None), 8: ("MIT", "")}
    assert scan_licences(table.limit(0)).count() == 0


def test_whole_licence_texts_and_headers_are_recognised(spark):
    full = {path.name.removesuffix(".txt"): path.read_text() for path in TEXTS.glob("*.txt")}
    # Invented holders.
    files = [(f"{name}/LICENSE", "Copyright (c) 2020, Ann Example.\nAll rights reserved.\n\n" + text, name) for name, text in full.items()]
    files += [(f"{name}/src/code.py", "code", name) for name in full]
    files += [
        ("head/a.c", "/*\n * Copyright 2021 Ann Example\n *\n" + "".join(f" * {line}\n" for line in full["BSD-3-Clause"].split("\n")) + " */\n\nint main;", "BSD-3-Clause"),
        ("head/b.py", "# GNU GENERAL PUBLIC LICENSE\n# Version 2, June 1991\nimport os", "GPL-2.0"), ("head/c.py", "# GNU GENERAL PUBLIC LICENSE\n# Version 3, 29 June 2007\nimport os", "GPL-3.0"),
        ("head/d.py", "# All rights reserved.\nimport os", "Proprietary"), ("head/e.py", "import os", None),
    ]
    table = spark.createDataFrame([(i, *f[:2]) for i, f in enumerate(files)], "file_id long, path string, text string")
    got = {r["file_id"]: r["license"] for r in scan_licences(table).collect()}
    assert {files[i][0]: name for i, name in got.items()} == {path: name for path, _, name in files}


def test_similar_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = [rng.normal(size=16) for _ in range(150)]
    for spread, n in ((0.05, 60), (0.11, 60), (0.16, 40)):
        centre = rng.normal(size=16)
        rows += [centre / np.linalg.norm(centre) + spread * rng.normal(size=16) for _ in range(n)]
    rows += [rows[0], rows[0] * 3]
    unit = np.stack([r / np.linalg.norm(r) for r in rows])
    linked = unit @ unit.T >= 0.9
    label = np.arange(len(rows))
    for _ in rows:
        label = np.where(linked, label[None, :], len(rows)).min(axis=1)
    table = [(i, r.tolist()) for i, r in enumerate(rows)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (None, [1.0])]
    got = link_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()
    assert len(got) == len(table)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got}
    assert all(found[i] == (0, i) for i in (900, 901, 902, 903))
    assert [found[i] for i in range(len(rows))] == [(int(n) - 1, int(c)) for n, c in zip(linked.sum(axis=1), label)]


def test_dense_groups_of_similar_vectors_are_joined(spark):
    rng = np.random.default_rng(4)
    one, other = np.eye(16)[0], 0.92 * np.eye(16)[0] + np.sqrt(1 - 0.92**2) * np.eye(16)[1]
    third = np.eye(16)[5]
    equal = [one] * 40 + [other] * 40
    close = [third + 1e-4 * rng.normal(size=16) for _ in range(40)] + [0.92 * third + np.sqrt(1 - 0.92**2) * np.eye(16)[9] + 1e-4 * rng.normal(size=16) for _ in range(40)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(equal + close)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in link_vectors(table).collect()}
    assert got == {i: (79, 0 if i < 80 else 80) for i in range(160)}

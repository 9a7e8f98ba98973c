"""Operators on small hand-built tables, compared with brute-force Python."""

import random

import pytest
from pyspark.sql import functions as F

from marquee.operators import metrics
from marquee.operators.ensemble import blend, rounded_label
from marquee.operators.keyed import dense_index, latest_per_key, left_join_on_keys, ordered_list
from marquee.operators.merge import merge_newer
from marquee.operators.positional import LengthMismatch, positional_join, positions_within
from marquee.operators.profile import binary_correlations, correlation_matrix, equal_width_histogram
from marquee.operators.splits import hash_parts, holdout_parts, seeded_order
from marquee.operators.stages import MeanImputer, MinImputer, RangeIndicators, ZScaler
from marquee.operators.tokens import encode, fit_vocabulary, token_ids


def test_dense_index_is_gap_free_with_a_hot_key(spark):
    # A third of the rows share one key, the rest are spread; ties broken by id.
    rows = [("hot", i) for i in range(300)] + [(f"k{i % 37}", i) for i in range(300, 900)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "k string, id int").repartition(7)
    got = {(r["k"], r["id"]): r["pos"] for r in dense_index(df, [F.col("k"), F.col("id")], partitions=5).collect()}
    want = {key: i for i, key in enumerate(sorted(rows))}
    assert got == want


def test_seeded_order_independent_of_partitioning(spark):
    keys = [(f"tt{i:010d}",) for i in range(200)]
    a = {r[0]: r[1] for r in seeded_order(spark.createDataFrame(keys, "t string").repartition(3), "t", 420).collect()}
    b = {r[0]: r[1] for r in seeded_order(spark.createDataFrame(keys[::-1], "t string").repartition(11), "t", 420).collect()}
    assert a == b and sorted(a.values()) == list(range(200))


def test_holdout_eleven_titles(spark):
    df = seeded_order(spark.createDataFrame([(f"t{i}",) for i in range(11)], "t string"), "t", 420)
    parts = [r["part"] for r in holdout_parts(df).collect()]
    assert parts.count("train") == 8 and parts.count("holdout") == 3


def test_hash_parts_stable(spark):
    df = spark.createDataFrame([(f"tt{i}",) for i in range(500)], "t string")
    a = {r[0]: r[1] for r in hash_parts(df, "t", 42, 0.33).collect()}
    b = {r[0]: r[1] for r in hash_parts(df.repartition(9), "t", 42, 0.33).collect()}
    assert a == b and 0.2 < list(a.values()).count("test") / 500 < 0.46


def test_latest_per_key_null_lowest(spark):
    rows = [("a", None, "x"), ("a", 1.0, "y"), ("a", 1.0, "z"), ("b", None, "w"), (None, 5.0, "n")]
    df = spark.createDataFrame(rows, "k string, v double, f string")
    got = {r["k"]: (r["v"], r["f"]) for r in latest_per_key(df, ["k"], ["v", "f"]).collect()}
    assert got == {"a": (1.0, "z"), "b": (None, "w"), None: (5.0, "n")}


def test_left_join_keeps_null_keys_and_counts(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, "a")], "id int, k string")
    right = spark.createDataFrame([("a", 10), ("c", 30)], "k2 string, v int")
    out = left_join_on_keys(left, right, [F.col("k")], ["k2"])
    got = sorted((r["id"], r["v"]) for r in out.collect())
    assert got == [(1, 10), (2, None), (3, 30), (4, 10)]


def test_ordered_list_keeps_repeats_and_nulls(spark):
    rows = [(3, "m", "b"), (1, "m", "a"), (2, "m", None), (4, "m", "a"), (5, None, "z"), (6, "n", "q")]
    df = spark.createDataFrame(rows, "seq long, movie string, person string")
    got = {r["movie"]: r["people"] for r in ordered_list(df, "movie", "seq", "person", "people").collect()}
    assert got == {"m": ["a", None, "b", "a"], "n": ["q"]}


def test_positional_join_and_mismatch(spark):
    rows = spark.createDataFrame([("f", 5, "x"), ("f", 2, "y"), ("g", 1, "z")], "file string, n int, t string")
    lines = spark.createDataFrame([("f", 0, 0.1), ("f", 1, 0.2), ("g", 0, None)], "file string, line long, s double")
    got = sorted((r["t"], r["s"]) for r in positional_join(rows, lines, "file", ["n"]).collect())
    assert got == [("x", 0.2), ("y", 0.1), ("z", None)]
    short = lines.where("line = 0")
    with pytest.raises(LengthMismatch):
        positional_join(rows, short, "file", ["n"])


def test_positions_within_groups(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 7), ("a", 2)], "g string, o int")
    got = sorted((r["g"], r["o"], r["line"]) for r in positions_within(df, "g", ["o"]).collect())
    assert got == [("a", 1, 0), ("a", 2, 1), ("a", 3, 2), ("b", 7, 0)]


def test_imputers_and_scaler_fixture(spark):
    train = spark.createDataFrame([(90, 10), (101, 40), (None, None)], "r int, v int")
    m = MeanImputer(inputCol="r", outputCol="r2").fit(train)
    assert [x[0] for x in m.transform(train).select("r2").collect()] == [90, 101, 95]
    filled = MinImputer(inputCol="v", outputCol="v2").fit(train).transform(train)
    assert [x[0] for x in filled.select("v2").collect()] == [10, 40, 10]
    scaled = ZScaler(inputCol="v2", outputCol="z").fit(filled).transform(filled)
    assert [round(x[0], 6) for x in scaled.select("z").collect()] == [-0.57735, 1.154701, -0.57735]


def test_scaler_constant_and_single_row(spark):
    for rows in ([(5,), (5,)], [(7,)]):
        df = spark.createDataFrame(rows, "v int")
        z = ZScaler(inputCol="v", outputCol="z").fit(df).transform(df)
        assert all(r[0] == 0.0 for r in z.select("z").collect())


def test_range_indicators_edges(spark):
    years = [1914, 1915, 1929, 1930, 2023, 2024, None]
    df = RangeIndicators(inputCol="y").transform(spark.createDataFrame([(y,) for y in years], "y int"))
    cols = [c for c in df.columns if c.startswith("y_")]
    got = [[c for c in cols if r[c] == 1] for r in df.collect()]
    assert got == [[], ["y_1915_1929"], ["y_1915_1929"], ["y_1930_1939"], ["y_2020_2023"], [], []]


def test_histogram_max_in_last_bin_and_constant(spark):
    df = spark.createDataFrame([(v,) for v in [0, 5, 10, 10, 19, 20]], "len int")
    got = {r["bin"]: r["n"] for r in equal_width_histogram(df, "len", 20).collect()}
    assert got[1] == 1 and got[6] == 1 and got[11] == 2 and got[20] == 2 and sum(got.values()) == 6
    const = equal_width_histogram(spark.createDataFrame([(3,), (3,)], "len int"), "len", 20).collect()
    assert {r["bin"]: r["n"] for r in const}[1] == 2


def test_correlation_guards(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, None, 5.0), (4.0, 8.3, 5.0)], "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["r"] for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "c")] is None and got[("c", "c")] is None
    assert got[("a", "b")] == pytest.approx(got[("b", "a")]) and -1 <= got[("a", "b")] <= 1
    assert got[("a", "a")] == pytest.approx(1.0)


def test_binary_correlations_match_pearson(spark):
    rnd = random.Random(3)
    rows = [([t for t in ["x", "y", "z"] if rnd.random() < 0.4], rnd.randint(0, 1)) for _ in range(200)]
    df = spark.createDataFrame(rows, "tags array<string>, y int")
    cands = spark.createDataFrame([("x",), ("y",), ("z",), ("never",)], "tag string")
    got = {r["tag"]: r["r"] for r in binary_correlations(df, "tags", "y", cands).collect()}
    import statistics

    ys = [y for _, y in rows]
    for t in ["x", "y", "z"]:
        xs = [1 if t in tags else 0 for tags, _ in rows]
        assert got[t] == pytest.approx(statistics.correlation(xs, ys), abs=1e-9)
    assert got["never"] is None


def test_vocabulary_and_encoding(spark):
    docs = spark.createDataFrame([("d1", ["b", "a", "b"]), ("d2", ["c", "b"]), ("d3", [])], "k string, tokens array<string>")
    vocab = {r["token"]: r["id"] for r in fit_vocabulary(docs).collect()}
    assert vocab == {"b": 4, "a": 5, "c": 6}
    enc = {r["k"]: (r["ids"], r["mask"]) for r in encode(docs, fit_vocabulary(docs.where("k = 'd1'")), "k", width=6).collect()}
    assert enc["d1"] == ([1, 4, 5, 4, 2, 0], [1, 1, 1, 1, 1, 0])
    assert enc["d2"] == ([1, 3, 4, 2, 0, 0], [1, 1, 1, 1, 0, 0])
    assert enc["d3"] == ([1, 2, 0, 0, 0, 0], [1, 1, 0, 0, 0, 0])


def test_token_ids_head_and_tail_match_plain_join(spark):
    long_word = "x" * 60
    words = ["the"] * 30 + ["a"] * 10 + ["rare", long_word, long_word, "once", None, ""]
    docs = spark.createDataFrame([("d1", words), ("d2", ["the", "unseen", long_word, "a"]), ("d3", [])], "k string, tokens array<string>")
    vocab = fit_vocabulary(docs.where("k = 'd1'"))
    exploded = docs.select("k", F.posexplode("tokens").alias("p", "token"))
    plain = exploded.join(vocab, "token", "left").select("k", "p", F.coalesce("id", F.lit(3)).alias("id"))
    want = sorted(tuple(r) for r in plain.collect())
    for head in (0, 1, 2, 1000):
        got = sorted(tuple(r) for r in token_ids(exploded, vocab, head_tokens=head).select("k", "p", "id").collect())
        assert got == want, head
    assert len(want) == len(words) + 4


def test_confusion_and_report_with_missing_class(spark):
    df = spark.createDataFrame([(True, True), (True, True), (False, True)], "label boolean, pred boolean")
    cm = {(r[0], r[1]): r[2] for r in metrics.confusion_matrix(df, "label", "pred").collect()}
    assert cm == {(False, False): 0, (False, True): 1, (True, False): 0, (True, True): 2}
    rep = {r["row_name"]: r for r in metrics.classification_report(df, "label", "pred").collect()}
    assert rep["False"]["precision"] == 0.0 and rep["False"]["f1"] == 0.0
    assert rep["True"]["precision"] == pytest.approx(2 / 3) and rep["accuracy"]["f1"] == pytest.approx(2 / 3)
    assert rep["accuracy"]["precision"] is None


def test_accuracy_empty_is_null(spark):
    df = spark.createDataFrame([], "label boolean, pred boolean")
    r = metrics.accuracy(df, "label", "pred").first()
    assert r["n"] == 0 and r["accuracy"] is None


def test_blend_half_to_even(spark):
    df = spark.createDataFrame([(0.5, 0.5, 0.5, 0.5, 0.5), (1.0, 1.0, 1.0, 1.0, 0.25), (0.0, 0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double, e double")
    b = blend(["a", "b", "c", "d"], "e")
    got = [(r[0], r[1]) for r in df.select(b, rounded_label(b)).collect()]
    assert got == [(0.5, "False"), (0.625, "True"), (0.5, "False")]


def test_merge_newer_inserts_and_updates_only_newer(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 5, "y")], "k string, t int, v string")
    updates = spark.createDataFrame([("a", 2, "x2"), ("b", 4, "old"), ("c", 1, "new")], "k string, t int, v string")
    got = {r["k"]: (r["t"], r["v"]) for r in merge_newer(target, updates, ["k"], ["t", "v"]).collect()}
    assert got == {"a": (2, "x2"), "b": (5, "y"), "c": (1, "new")}


def test_multi_hot_table_vocabulary_matches_literal(spark):
    from marquee.operators.stages import MultiHotEncoder

    train = spark.createDataFrame(
        [(["drama", "war"],), (["comedy"],), (["drama", "drama"],), ([],), (None,)], "tags array<string>"
    )
    rows = spark.createDataFrame(
        [(1, ["war", "drama", "war"]), (2, ["horror"]), (3, []), (4, None), (5, ["comedy", "horror", "drama"]), (6, ["drama", "war"])],
        "k int, tags array<string>",
    )
    literal = MultiHotEncoder(inputCol="tags", outputCol="present").fit(train)
    table = MultiHotEncoder(inputCol="tags", outputCol="present", maxLiteralTags=1).fit(train)
    assert literal.getVocabulary() == ["comedy", "drama", "war"]
    assert table.vocabulary_size() == 3 and sorted(r["tag"] for r in table.vocabulary_table(spark).collect()) == ["comedy", "drama", "war"]
    want = {1: ["drama", "war"], 2: [], 3: [], 4: None, 5: ["comedy", "drama"], 6: ["drama", "war"]}
    for model in (literal, table):
        got = {r["k"]: r["present"] for r in model.transform(rows).select("k", "present").collect()}
        assert got == want


def test_calibration_matches_brute_force(spark):
    import math

    rows = [
        ("a", 1.0, 0.0), ("a", 0.0, 0.0), ("a", 0.3, 1.0), ("a", 0.1, 0.0), ("a", 0.95, 1.0), ("a", 0.99, 0.0),
        ("a", None, 1.0), ("a", 0.5, None), ("b", 0.7, 1.0), ("b", 0.7, 0.0), ("b", 0.29999, 1.0), ("b", 0.2, 1.0),
    ]
    df = spark.createDataFrame(rows, "model string, p double, y double")
    got = {(r["model"], r["bin"]): (r["n"], r["mean_probability"], r["positive_rate"]) for r in metrics.calibration(df, "model", "y", "p", 10).collect()}
    want = {}
    for m, p, y in rows:
        if p is None or y is None:
            continue
        b = min(math.floor(p * 10) + 1, 10)
        want.setdefault((m, b), []).append((p, y))
    assert set(got) == set(want)
    for k, vals in want.items():
        n, mp, pr = got[k]
        assert n == len(vals)
        assert mp == pytest.approx(sum(v[0] for v in vals) / len(vals))
        assert pr == pytest.approx(sum(v[1] for v in vals) / len(vals))


def test_text_fit_with_persisted_tokens_equals_pipeline_fit(spark, tmp_path):
    from pyspark.ml import PipelineModel

    from marquee.operators.models import fit_text_persisted, score, text_pipeline

    # Made-up plots for the test: one planted word per class, plus a NULL and an empty text.
    rows = [(f"d{i}", ("a brave hero wins" if i % 2 else "a dull story fails") + f" w{i % 7}", float(i % 2)) for i in range(40)]
    rows += [("n1", None, 0.0), ("n2", "", 1.0)]
    docs = spark.createDataFrame(rows, "tconst string, plot string, y double")
    plain = text_pipeline(text_col="plot", label_col="y").fit(docs)
    persisted = fit_text_persisted(text_pipeline(text_col="plot", label_col="y"), docs)
    path = str(tmp_path / "text-model")
    persisted.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    got = {}
    for name, model in (("plain", plain), ("persisted", persisted), ("loaded", loaded)):
        got[name] = {r["tconst"]: r["p"] for r in score(model, docs, "p").select("tconst", "p").collect()}
    for k, p in got["plain"].items():
        assert got["persisted"][k] == pytest.approx(p, abs=1e-9)
        assert got["loaded"][k] == got["persisted"][k]

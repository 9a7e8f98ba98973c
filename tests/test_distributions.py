"""Running sums, distribution distances, nearest values and skewed joins against plain loops on small and odd rows."""

import random

from pyspark.sql import functions as F

from marquee.operators.distributions import distribution_distances, nearest_gaps, running_sums
from marquee.operators.frequent import join_per_key
from marquee.operators.splits import hash_folds
from marquee.plans.credit_features import credit_features


def test_running_sums_over_many_ranges(spark):
    rng = random.Random(1)
    rows = [(g, x, rng.randint(-5, 9)) for g, n in (("a", 700), ("b", 1), ("c", 60)) for x in rng.sample(range(10_000), n)]
    got = running_sums(spark.createDataFrame(rows, "g string, x int, n long"), "g", "x", ["n"]).collect()
    assert {(r["g"], r["x"]): r["n"] for r in got} == {(g, x): sum(m for h, y, m in rows if h == g and y <= x) for g, x, _ in rows}


def test_distances_of_distributions(spark):
    rows = [("t", x, "train") for x in (1.0, 2.0, 3.0, 4.0)] + [("t", x, "test") for x in (3.0, 4.0)] + [("t", x, "same") for x in (1.0, 2.0, 3.0, 4.0) * 3]
    rows += [("t", None, "test"), ("t", float("nan"), "same"), ("u", None, "train"), ("u", 1.0, "test")]
    got = distribution_distances(spark.createDataFrame(rows, "name string, x double, part string"), "name", "x", "part", "train", ["test", "same"]).collect()
    assert {(r["name"], r["part"]): r["distance"] for r in got} == {("t", "test"): 0.5, ("t", "same"): 0.0, ("u", "test"): None, ("u", "same"): None}


def test_nearest_values_with_ties(spark):
    rng = random.Random(2)
    values = sorted({(rng.choice("abc"), rng.randint(0, 60)) for _ in range(90)} | {("lonely", 1)})
    points = [(rng.choice("abd"), rng.randint(0, 60)) for _ in range(12)] + [("c", 5)] * 3
    got = nearest_gaps(spark.createDataFrame([(*v, 2) for v in values], "k string, y long, n int"), spark.createDataFrame(points, "k string, y long"), "k", "y").collect()
    want = {(k, y): y - min((p for j, p in points if j == k), key=lambda p: (abs(y - p), p)) for k, y in values if k in "abc" and any(j == k for j, _ in points)}
    assert {(r["k"], r["y"]): r["gap"] for r in got} == want and {r["n"] for r in got} == {2}


def test_frequent_and_rare_keys_join_alike(spark):
    rows = spark.range(6000).select(F.when(F.col("id") % 3 > 0, F.lit(-1)).otherwise(F.floor(F.col("id") / 6)).alias("k"), "id")
    values = spark.range(-1, 900).select(F.col("id").alias("k"), (F.col("id") * 7).alias("v"))
    got = join_per_key(rows, values, "k", share=100)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, rows.join(values, "k").collect()))
    assert join_per_key(rows.limit(0), values, "k").count() == 0


def test_labels_say_nothing_about_their_own_fold(spark):
    rng = random.Random(3)
    titles = spark.createDataFrame([(f"tt{i}",) for i in range(60)], "tconst string")
    labels = hash_folds(titles.where("tconst < 'tt5'").withColumn("label", F.crc32("tconst") % 2 == 0), "tconst", 5, 5)
    credits = [(f"tt{rng.randrange(60)}", f"nm{rng.randrange(8)}") for _ in range(300)] + [(None, "nm1"), ("tt1", None)]
    writing = spark.createDataFrame(credits, "movie string, writer string")
    directing = spark.createDataFrame(credits[:20] * 2, "movie string, director string")

    def features(labels):
        return {r["tconst"]: tuple(r)[1:] for r in credit_features(titles, writing, directing, labels).collect()}

    fold = {r["tconst"]: r["fold"] for r in labels.collect()}
    changed = labels.withColumn("label", F.col("label") != (F.col("fold") == 2))
    before, after = features(labels), features(changed)
    assert all(before[t] == after[t] for t, f in fold.items() if f == 2)
    assert before != after

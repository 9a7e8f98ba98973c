"""Values at the edges of what the cleaning functions and readers accept, worked out by hand."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.functions.numbers import lenient_int
from marquee.functions.text import fold, lower_each
from marquee.operators.models import score
from marquee.plans.credits import key_counts
from marquee.plans.modelling import fit_tree
from marquee.sources.csv import read_shards


def column(spark, values, f):
    table = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["w"] for r in table.select("i", f("v").alias("w")).orderBy("i").collect()]


def test_only_decimal_numbers_are_numbers(spark):
    values = {" 97.0 ": 97, "-3.9": -3, "1e3": 1000, ".5": 0, "5.": 5, "95d": None, "3D": None, "2f": None, "0x1p3": None, "NaN": None, "Infinity": None, "1,5": None, "": None, "9e99": None}
    assert column(spark, values, lenient_int) == list(values.values())


def test_latin_letters_fold_to_ascii(spark):
    values = {"ÉớñčåŁØß": "eoncaloss", "ıðħŧǽǿ": "idhtaeo", "ĐÞŒÆŦ": "dthoeaet", "éä": "ea", "Ж é!": "Ж e!".lower(), "漢": "漢"}
    assert column(spark, values, fold) == list(values.values())


def test_lower_case_goes_letter_by_letter(spark):
    values = {"ΟΔΟΣ": "οδοσ", "ÉA ß": "éa ß"}
    assert column(spark, values, lower_each) == list(values.values())


def test_an_empty_table_has_no_rows_and_no_keys(spark):
    assert tuple(key_counts(spark.createDataFrame([], "k int"), ["k"]).first()) == (0, 0)


def test_shards_are_read_by_header_names(spark, tmp_path):
    (tmp_path / "train-1.csv").write_text(',title,votes\n0,"a, b",1\n1,c,\n', encoding="utf-8")
    (tmp_path / "train-2.csv").write_text('votes,extra,title\n2,x,d\n', encoding="utf-8")
    (tmp_path / "train-3.csv").write_text('_c0,title\n7,"e\nf"\n', encoding="utf-8")
    (tmp_path / "other.csv").write_text("title\nz\n", encoding="utf-8")
    schema = StructType([StructField("_c0", StringType()), StructField("title", StringType()), StructField("votes", StringType())])
    got = read_shards(spark, str(tmp_path), "train-*.csv", schema)
    assert sorted(map(tuple, got.collect()), key=str) == [("a, b", "1"), ("c", None), ("d", "2"), ("e\nf", None)]
    assert read_shards(spark, str(tmp_path), "none-*.csv", schema).count() == 0


@pytest.mark.parametrize("kind", ["gbt", "rf"])
def test_trees_do_not_depend_on_partitions_or_order(spark, kind):
    rng = random.Random(4)
    rows = [(f"tt{i}", "train-1.csv", i, rng.gauss(0, 1), rng.random()) for i in range(12_000)]
    table = spark.createDataFrame(rows, "tconst string, source_file string, _c0 int, a double, b double")
    table = table.withColumn("y", (F.col("a") + F.col("b") > 0.4).cast("double"))
    scores = []
    for n in (3, 11):
        model = fit_tree(table.repartition(n, F.rand(n)), features=["a", "b"], kind=kind, rounds=3, depth=3)
        scored = score(model, table.limit(500)).select("tconst", "probability").collect()
        scores.append({r["tconst"]: r["probability"] for r in scored})
    assert max(abs(scores[0][t] - scores[1][t]) for t in scores[0]) < 1e-9

"""The stages of corpus preparation, one by one and in a row."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import tables
from marquee.llm.mixing import mix_sources
from marquee.llm.tables import rows_with_keys, settled, stage, written
from marquee.session import work_dir
from tests.conftest import data_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def folders(spark):
    return set(os.listdir(work_dir(spark).removeprefix("file:")))


def test_tables_on_the_way_are_deleted(spark):
    before = folders(spark)

    def steps():
        first = written(spark.range(5), "first")
        inner = settled(lambda: written(first, "inner").where("id > 0"), "second")
        return inner.where("id > 1")

    got = settled(steps, "result")
    assert sorted(r[0] for r in got.collect()) == [2, 3, 4]
    left = folders(spark) - before
    assert len(left) == 1 and left.pop().startswith("result")


def test_stages_delete_what_the_one_before_left(spark):
    before = folders(spark)
    step = stage(lambda spark, docs, data_dir: written(docs, "step").where("id > 0"))
    first = step(spark, spark.range(4), "")
    second = step(spark, first, "")
    assert second.count() == 3 and len(folders(spark) - before) == 2, "what is still read stays"
    result = written(second, "result")
    assert step(spark, result, "").count() == 3
    assert sorted(f.split("-")[0] for f in folders(spark) - before) == ["result", "step"]


@pytest.mark.parametrize("bitmaps", [0, tables.BITMAPS])
def test_rows_with_keys(spark, monkeypatch, bitmaps):
    monkeypatch.setattr(tables, "BITMAPS", bitmaps)
    ids = [None, 0, 7, 8, -1, -32768, -32769, 32767, 32768, 2**63 - 1, -(2**63), *range(100, 160), 7, 100]
    keys = [None, 0, 8, 8, -32768, 32768, -(2**63), *range(100, 160, 3), 5]
    rows = spark.createDataFrame([(f"text {i}", i) for i in ids], "text string, id long")
    got = rows_with_keys(rows, spark.createDataFrame([(k,) for k in keys], "id long"), "id")
    assert got.columns == rows.columns
    assert Counter(map(tuple, got.collect())) == Counter((f"text {i}", i) for i in ids if i is not None and i in keys)


def shuffled_joins(df):
    """The first key of each join that shuffles both of its sides."""
    return set(re.findall(r"SortMergeJoin \[(\w+)#", df._jdf.queryExecution().executedPlan().toString()))


def test_texts_are_not_shuffled_to_keys_or_plans(spark):
    docs = spark.createDataFrame([(i, f"a b c d e {i % 20}", "en", "ab"[i % 2], 11) for i in range(60)], DOCUMENTS)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # no table counts as small
    try:
        assert shuffled_joins(corpus_pipeline.one_of_each_group(spark, docs, "")) == set()
        # Of each source, only the block in which its target ends is joined row by row.
        assert shuffled_joins(corpus_pipeline.weighted_mix(spark, docs, "")) == {"at"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_languages_are_told_once_for_each_text(spark):
    docs = spark.createDataFrame([(i, ["one two three", "uno dos tres"][i % 2], ["en", "es"][i % 2], "a", 13) for i in range(20)], DOCUMENTS)
    known = corpus_pipeline.known_language(spark, docs, "")
    assert known._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_mix_repeats_documents_as_planned(spark):
    rows = [(i % 90, "w " * (i % 9), "en", "abc"[min(i % 10, 2)], 1) for i in range(200)] + [(None, "a b", "en", None, 3), (7, None, None, "a", None)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    got = Counter(tuple(r) for r in corpus_pipeline.weighted_mix(spark, docs, "").collect())
    plan = mix_sources(docs, docs.columns).select("row.*", F.size("shards").alias("copies")).collect()
    want = Counter()
    for r in plan:
        want[tuple(r)[:-1]] += r["copies"]
    assert got == +want and max(got.values()) > 1
    assert corpus_pipeline.weighted_mix(spark, docs.limit(0), "").count() == 0


def test_secrets_are_masked_and_all_documents_stay(spark):
    # An invented password.
    rows = [(1, "x password=hunter2hunter2 y", "en", "a", 0), (2, "clean", None, None, 5), (None, None, "en", "a", None)]
    got = corpus_pipeline.without_secrets(spark, spark.createDataFrame(rows, DOCUMENTS), "").collect()
    assert {(r["doc_id"], r["text"], r["n_chars"]) for r in got} == {(1, "x [secret] y", 12), (2, "clean", 5), (None, None, None)}


def test_whole_run(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    known = written(stages["language"](spark, docs, folder), "known")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert known.count() >= 0.95 * sum(any(c.isalpha() for c in t or "") for t in texts.values())
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in pieces} <= set(texts)
    used = Counter()
    for r in pieces:
        used[r["sequence_id"]] += r["length"]
    assert max(used.values()) <= 1024 and sum(used.values()) > 900 * (len(used) - 1)

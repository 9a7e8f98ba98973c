"""Whole JSON documents are read by many tasks, wherever their text is cut."""

import json

import pytest

from marquee.sources.json_files import _small_documents, read_whole_json

# Invented credits with everything that could be taken for the end of a value.
VALUES = ["a,b", 'say "x", {y', "\\", '\\",', None, "", "[1,2]", "é, 映画}", "}}],", "line\nend"]


def rows_of(n):
    return [(i, VALUES[i % len(VALUES)], VALUES[(i * 7 + 3) % len(VALUES)]) for i in range(n)]


def documents(rows, **style):
    by_record = [{"movie": m, "other": {"a": [1, 2], "b": m}, "writer": w} for _, m, w in rows]
    by_column = {"a,b": {"0": 1, "1": {"x": 1, "y": 2}}, "movie": {str(i): m for i, m, _ in rows}, "none": {}, "writer": {str(i): w for i, _, w in rows}}
    return json.dumps(by_record, **style), json.dumps(by_column, **style)


@pytest.fixture
def small_splits(spark):
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.execution.arrow.maxRecordsPerBatch")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    for k, v in kept.items():
        spark.conf.set(k, v)


def read(spark, path, **how):
    return sorted((tuple(r) for r in read_whole_json(spark, str(path), ["movie", "writer"], **how).collect()), key=lambda r: r[0])


@pytest.mark.parametrize("style", [{}, {"indent": 1, "ensure_ascii": False}])
def test_one_document_in_many_splits(spark, tmp_path, small_splits, style):
    rows = rows_of(60)
    for k, text in enumerate(documents(rows, **style)):
        (tmp_path / f"{k}.json").write_text(text)
        assert spark.read.text(str(tmp_path / f"{k}.json")).rdd.getNumPartitions() > 5
        assert read(spark, tmp_path / f"{k}.json") == rows


def test_one_document_in_part_files(spark, tmp_path, small_splits):
    rows = rows_of(60)
    for k, text in enumerate(documents(rows, indent=1)):
        folder, lines = tmp_path / str(k), text.splitlines(keepends=True)
        folder.mkdir()
        for i, at in enumerate(range(0, len(lines), 40)):
            (folder / f"part-{i:05d}").write_text("".join(lines[at : at + 40]) + "\n")
        assert read(spark, folder, in_parts=True) == rows


def test_many_documents(spark, tmp_path):
    rows = rows_of(3)
    for k, text in enumerate(documents(rows)):
        (tmp_path / f"{k}.json").write_text("\n " + text + "\n")
    (tmp_path / "empty.json").write_text("")
    (tmp_path / "none.json").write_text("[]")
    assert sorted(read(spark, tmp_path), key=str) == sorted(rows * 2, key=str)


def test_no_task_reads_a_whole_document(spark, tmp_path, small_splits):
    for k, text in enumerate(documents(rows_of(60))):
        (tmp_path / f"{k}.json").write_text(text)
        longest = max(len(r["text"]) for r in _small_documents(spark, str(tmp_path / f"{k}.json"), "auto", False).collect())
        assert longest < len(text) / 5

"""Jobs write their tables, read only what they need, and stop when a join would repeat lines."""

import pytest

from marquee.plans import credits, features
from marquee.sources.tables import stored_by_split


def test_a_repeated_title_fails_the_join_audit(spark):
    lines = spark.createDataFrame([("tt1", 0), ("tt2", 1)], "tconst string, _c0 int")
    once = spark.createDataFrame([("tt1", ["nm1"])], "tconst string, writers array<string>")
    assert sorted(map(tuple, credits.audited_join(lines, once).collect())) == [("tt1", 0, ["nm1"]), ("tt2", 1, None)]
    with pytest.raises(RuntimeError, match="from 2 to 3"):
        credits.audited_join(lines, once.unionByName(once))


def test_features_are_written_by_split(spark, sf, tmp_path):
    out = features.prepare_features(spark, sf, str(tmp_path / "features"))
    assert out.columns == features.FEATURE_COLUMNS
    assert sorted(p.name for p in (tmp_path / "features").glob("split=*")) == ["split=test", "split=train", "split=validation"]
    assert spark.read.parquet(str(tmp_path / "features")).count() == out.count() > 0


def test_an_empty_table_is_written_and_read_back(spark, tmp_path):
    empty = spark.createDataFrame([], "tconst string, split string, n int")
    out = stored_by_split(empty, str(tmp_path / "empty"))
    assert out.columns == empty.columns and out.count() == 0


def test_an_existing_folder_is_left_alone(spark, tmp_path):
    (tmp_path / "mine").mkdir()
    (tmp_path / "mine" / "notes.txt").write_text("keep")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        stored_by_split(spark.createDataFrame([("train", 1)], "split string, n int"), str(tmp_path / "mine"))
    assert (tmp_path / "mine" / "notes.txt").read_text() == "keep"

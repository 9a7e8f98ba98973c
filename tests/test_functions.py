"""Column functions on small hand-built rows, checked against expected values."""


import pytest
from pyspark.sql import functions as F

from marquee.functions.genres import genre_tags, rewrite_genre, tag_slots
from marquee.functions.hashing import unit_hash
from marquee.functions.numbers import lenient_int, repaired_year, truncate_int
from marquee.functions.prompts import awards_prompt, plot_prompt
from marquee.functions.text import char_substitute, flatten_newlines, fold, word_tokens


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_repaired_year_falls_back_only_on_sentinel(spark):
    rows = [("\\N", "1999"), ("2001", "2005"), ("\\N", "\\N"), (None, "1987"), ("abc", "1990"), (" 1975 ", None)]
    got = _one(spark, repaired_year("s", "e"), rows, "s string, e string")
    assert got == [1999, 2001, None, 1987, None, 1975]


def test_lenient_int(spark):
    rows = [("12",), ("12.7",), ("abc",), (None,), ("",), ("95 min",), ("97.0",), ("-3.9",), ("99999999999",), ("\\N",)]
    assert _one(spark, lenient_int("s"), rows, "s string") == [12, 12, None, None, None, None, 97, -3, None, None]


def test_truncate_double(spark):
    rows = [(10.9,), (None,), (-2.5,), (1e12,)]
    assert _one(spark, truncate_int("d"), rows, "d double") == [10, None, -2, None]


def test_fold_examples_and_laws(spark):
    # Made-up titles covering accents, expansions and non-Latin characters.
    rows = [("Amélie",), ("Straße",), ("ớ",), (None,), ("ØRSTED Œuvre Æther Łódź Đà Þór",), ("ÅNGSTRÖM čas",), ("Δέλτα 東京 !?",)]
    got = _one(spark, fold("s"), rows, "s string")
    assert got[:4] == ["amelie", "strasse", "o", None]
    assert got[4] == "orsted oeuvre aether lodz da thor"
    assert got[5] == "angstrom cas"
    assert got[6] == "δέλτα 東京 !?"  # non-Latin letters are only lower-cased
    again = _one(spark, fold(fold("s")), rows, "s string")
    assert again == got
    for x, y in zip(rows[:6], got[:6]):
        if y is not None:
            assert y.isascii()


def test_char_substitute_only_listed(spark):
    rows = [("ÁÉớÚ íöß",), (None,)]
    assert _one(spark, char_substitute("s"), rows, "s string") == ["aeou íöß", None]


def test_flatten_newlines_keeps_length(spark):
    rows = [("\n\nA\r\nb\tc  ",)]
    got = _one(spark, flatten_newlines("s"), rows, "s string")[0]
    assert got == "  A\r b\tc  " and len(got) == len(rows[0][0])


TAG_CASES = [
    (None, ["unknown"]),
    ("drama", ["drama"]),
    ("Comedy/Drama", ["comedy", "drama"]),
    ("Sci-Fi, Horror", ["sci-fi", "horror"]),
    ("science fiction", ["science", "fiction"]),
    ("film noir", ["noir"]),
    ("neo-noir", ["noir"]),
    ("horror film", ["horror", "film"]),
    ("World War II biopic", ["war", "biography"]),
    ("martial arts / kung fu", ["martial arts", "kungfu"]),
    ("coming of age", ["coming", "age"]),
    ("3-D action & adventure", ["3d", "action", "adventure"]),
    ("drama[not in citation given]", ["citation"]),
    ("", []),
    ("Drama, drama", ["drama"]),
]


def test_genre_tags(spark):
    rows = [(g,) for g, _ in TAG_CASES]
    got = _one(spark, genre_tags("g"), rows, "g string")
    assert got == [t for _, t in TAG_CASES]


def test_rewrite_examples(spark):
    rows = [("Comedy/Drama",), ("Sci-Fi, Horror",), ("martial arts / kung fu",)]
    assert _one(spark, rewrite_genre("g"), rows, "g string") == ["comedy,drama", "sci-fi,horror", "martial arts,,kungfu"]


def test_tag_slots(spark):
    df = spark.createDataFrame([("Horror/Comedy, western",), (None,)], "g string").select(genre_tags("g").alias("t"))
    got = [tuple(r) for r in df.select(*tag_slots("t")).collect()]
    assert got[0] == ("horror", "comedy", None, None, None, None, None)
    assert got[1] == ("unknown", None, None, None, None, None, None)


def test_word_tokens(spark):
    rows = [("Hello, WORLD! 42 times—Ünïcode_x",), (None,)]
    got = _one(spark, word_tokens("s"), rows, "s string")
    assert got == [["hello", "world", "42", "times", "ünïcode", "x"], []]


def test_unit_hash_matches_python_md5(spark):
    import hashlib

    keys = ["tt0000000001", "tt0000000002", "ttx"]
    got = _one(spark, unit_hash("k", 42), [(k,) for k in keys], "k string")
    want = [int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) / 4294967296 for k in keys]
    assert got == pytest.approx(want, abs=0)


def test_prompts_fall_back_and_write_none(spark):
    rows = [(None, "Orig", "\\N", None)]
    schema = "primaryTitle string, originalTitle string, startYear string, runtimeMinutes string"
    df = spark.createDataFrame(rows, schema)
    plot, awards = df.select(plot_prompt(), awards_prompt()).first()
    assert plot == "Give me a roughly 100 words plot of the None from \\N that has a duration of None minutes"
    assert awards.startswith("Did the movie Orig from \\N with a runtime of None win any awards?")


def test_scale_settings_partitions_follow_input_size():
    from marquee.session import scale_settings

    small = scale_settings(1 << 30)
    assert small["spark.sql.shuffle.partitions"] == "200"
    large = scale_settings(100 * 10**12)
    assert large["spark.sql.shuffle.partitions"] == "372530"
    mid = scale_settings(10 * 10**12)
    assert int(mid["spark.sql.shuffle.partitions"]) == -(-10 * 10**12 // (256 << 20))
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert large["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_letters_that_stand_for_two_and_capitals_fold(spark):
    pairs = [("Ǆ ǅ ǆ", "dz dz dz"), ("Ĳssel", "ijssel"), ("ŉ", "n"), ("ΟΔΟΣ", "οδοσ"), ("οδοσ", "οδοσ"), ("İẛ", "is"), ("Ɓ Ⱥ Ɗ", "b a d"), ("ẞæŒ", "ssaeoe")]
    got = spark.createDataFrame([(a,) for a, _ in pairs], "x string").select("x", fold("x").alias("f"), fold(fold("x")).alias("again")).collect()
    assert {r["x"]: r["f"] for r in got} == dict(pairs) and all(r["f"] == r["again"] for r in got)

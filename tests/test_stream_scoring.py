"""Scores from a stream are those of the same models in one batch, whatever the order, batch size or number of stops."""

from pyspark.sql import functions as F

from marquee.operators.lines import distinct_lines
from marquee.sources.tables import MOVIES, read_table
from marquee.streaming.scoring import load_scorer, save_scorer, score_stream


def test_stream_scores_equal_batch_scores(spark, odd, tmp_path):
    scorer, folder, work = f"{tmp_path}/scorer", f"{tmp_path}/arriving", f"{tmp_path}/work"
    save_scorer(spark, odd, scorer)
    movies = read_table(spark, odd, "movies")
    hidden = distinct_lines(movies).where(~F.col("source_file").startswith("train-"))
    want = {(r["source_file"], r["_c0"]): tuple(r) for r in load_scorer(spark, scorer)(hidden).collect()}
    assert want and all(0 <= r[3] <= 1 and r[4] == (r[3] > 0.5) for r in want.values())

    # The lines come in shuffled files, some of them twice, with a stop in between.
    part = F.pmod(F.xxhash64("source_file", "_c0"), F.lit(3))
    for step, arriving in enumerate((part == 0, part != 2, part != 0)):
        movies.where(arriving).orderBy(F.xxhash64("_c0")).repartition(2).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(MOVIES).option("maxFilesPerTrigger", 1 + step).parquet(folder)
        got = score_stream(stream, scorer, work).collect()
    assert len(got) == len(want) and {(r["source_file"], r["_c0"]): tuple(r) for r in got} == want

"""Features from credits: how the other titles of a title's writers and directors are rated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.frequent import join_per_key
from marquee.operators.lines import labelled_titles
from marquee.operators.splits import hash_folds
from marquee.session import work_dir
from marquee.sources.tables import read_table

FOLDS = 5
FOLD_SEED = 5


def track_record(credits: DataFrame, labels: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Per credited title: over its people, the labelled titles they have in other folds, and how many of these are positive.

    ``credits`` has (tconst, person), ``labels`` has (tconst, label, fold).  Titles of a labelled title's own fold count for nothing, itself
    included, so no label has a part in the features of its fold.  A title shared with two people counts twice; repeated credits count once.
    Each person's counts per fold are summed up first and then joined to all their titles, so a
    person credited for a tenth of all titles makes no pairs of titles.
    """
    work_dir(credits.sparkSession)
    pairs = credits.where("tconst is not null and person is not null").select("tconst", "person").distinct().checkpoint()
    positive = F.col("label").cast("int")
    in_fold = lambda count: F.array(*[F.coalesce(F.sum(F.when(F.col("fold") == f, count)), F.lit(0)) for f in range(1, folds + 1)])
    known = pairs.join(labels, "tconst").groupBy("person").agg(
        F.count(F.lit(1)).alias("titles"), F.sum(positive).alias("positive"), in_fold(F.lit(1)).alias("fold_titles"), in_fold(positive).alias("fold_positive")
    )
    placed = join_per_key(pairs, known, "person").join(labels.select("tconst", "fold"), "tconst", "left")
    others = lambda every, own: F.sum(F.col(every) - F.coalesce(F.get(own, F.col("fold") - 1), F.lit(0)))
    return placed.groupBy("tconst").agg(others("titles", "fold_titles").alias("titles"), others("positive", "fold_positive").alias("positive"))


def credit_features(titles: DataFrame, writing: DataFrame, directing: DataFrame, labels: DataFrame) -> DataFrame:
    """Per title of ``titles``, for writers and directors, the number of their other labelled titles and the share of positive ones."""
    out = titles
    for credits, role in ((writing, "writer"), (directing, "director")):
        record = track_record(credits.select(F.col("movie").alias("tconst"), F.col(role).alias("person")), labels)
        rate = F.try_divide(F.col("positive"), F.col("titles"))
        out = out.join(record.select("tconst", F.col("titles").alias(f"{role}_titles"), rate.alias(f"{role}_rate")), "tconst", "left")
    return out.fillna(0, ["writer_titles", "director_titles"])


def credit_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title with the track record of its writers and directors, free of the labels of its own fold."""
    movies = read_table(spark, data_dir, "movies")
    labels = hash_folds(labelled_titles(movies), "tconst", FOLD_SEED, FOLDS)
    return credit_features(movies.select("tconst").distinct(), read_table(spark, data_dir, "writing"), read_table(spark, data_dir, "directing"), labels)

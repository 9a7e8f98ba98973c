"""Score title lines as they arrive, with models saved by an earlier training run."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.models import score, with_model_features
from marquee.plans.features import fit_features, genre_lines, with_raw_numbers
from marquee.plans.genres import genre_from_lookup, title_lookup
from marquee.plans.modelling import LINE_ID, feature_lines, fit_tree, labelled_lines, title_texts
from marquee.session import path_exists, scratch_path
from marquee.sources.tables import read_table
from marquee.streaming.sinks import run_available, upsert_by_batch
from marquee.streaming.sources import stream_table

SCORED = "tconst string, source_file string, _c0 int, probability double, prediction boolean"


def save_scorer(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the preparation and the boosted trees on all labelled lines, and save them at ``path`` with what scoring looks up.

    The genre of each title and the awards flag of each title are stored as tables, so no batch of a stream makes them again.
    """
    lines = genre_lines(spark, data_dir)
    preparation = fit_features(labelled_lines(lines))
    model = fit_tree(labelled_lines(feature_lines(spark, data_dir, preparation.transform(lines))))
    title_lookup(read_table(spark, data_dir, "wiki_films")).write.parquet(f"{path}/genres")
    title_texts(spark, data_dir).where("awards is not null").select("tconst", "awards").write.parquet(f"{path}/awards")
    preparation.write().save(f"{path}/preparation")
    # The trees come last: where they are, the scorer is complete.
    model.write().save(f"{path}/trees")


def load_scorer(spark: SparkSession, path: str):
    """A function that scores a table of title lines with the models and lookups saved at ``path``."""
    preparation, model = PipelineModel.load(f"{path}/preparation"), PipelineModel.load(f"{path}/trees")
    genres, awards = spark.read.parquet(f"{path}/genres"), spark.read.parquet(f"{path}/awards")

    def score_lines(lines: DataFrame) -> DataFrame:
        known = genre_from_lookup(with_raw_numbers(lines), genres).join(awards, "tconst", "left").fillna(0, ["awards"])
        scored = score(model, with_model_features(preparation.transform(known), model))
        return scored.select(*LINE_ID, "probability", (F.col("probability") > 0.5).alias("prediction"))

    return score_lines


def score_stream(lines: DataFrame, scorer: str, work: str) -> DataFrame:
    """Score the validation and test lines of a stream with the models saved at ``scorer``; returns all lines scored so far.

    The checkpoint in ``work`` remembers which lines have come, so a repeated line is scored once. A batch that is
    run again after a stop replaces what it had written.
    """
    spark = lines.sparkSession
    score_lines, write = load_scorer(spark, scorer), upsert_by_batch(f"{work}/scores")
    hidden = lines.where(~F.col("source_file").startswith("train-")).dropDuplicates(["source_file", "_c0"])
    run_available(hidden.writeStream.foreachBatch(lambda batch, number: write(score_lines(batch), number)), f"{work}/checkpoint")
    if not path_exists(spark, f"{work}/scores"):
        return spark.createDataFrame([], SCORED)
    return spark.read.schema(SCORED).parquet(f"{work}/scores").drop("_batch")


def score_title_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Every validation and test line scored from a stream of title lines; nothing is fitted once the stream runs.

    With the same ``work`` folder the saved models are used again and only new lines are scored.
    """
    work = work or scratch_path(spark, "title-scores")
    if not path_exists(spark, f"{work}/scorer/trees"):
        save_scorer(spark, data_dir, f"{work}/scorer")
    return score_stream(stream_table(spark, data_dir, "movies"), f"{work}/scorer", work)

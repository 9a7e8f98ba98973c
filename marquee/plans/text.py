"""Text jobs: training table, token encoding and the generated-plot inputs of text models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import word_tokens
from marquee.operators.lines import labelled_titles, train_lines
from marquee.operators.tokens import encode, fit_vocabulary
from marquee.plans.services import consolidate_generations
from marquee.sources.tables import read_table


def title_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title with its kept generated plot (NULL when none) and its word tokens."""
    titles = read_table(spark, data_dir, "movies").select("tconst").distinct()
    plots = consolidate_generations(titles, read_table(spark, data_dir, "generations")).select("tconst", "plot", "awards")
    return plots.withColumn("tokens", word_tokens("plot"))


def token_encode(spark: SparkSession, data_dir: str, width: int = 128) -> DataFrame:
    """Every title's plot as ``width`` token ids and an attention mask, over a vocabulary fitted on train titles."""
    docs = title_plots(spark, data_dir)
    train_titles = train_lines(read_table(spark, data_dir, "movies")).select("tconst").distinct()
    vocab = fit_vocabulary(docs.join(train_titles, "tconst", "left_semi"))
    return encode(docs, vocab, "tconst", width=width)


def text_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled titles with their plot (NULL kept) and integer label."""
    labels = labelled_titles(read_table(spark, data_dir, "movies"))
    plots = title_plots(spark, data_dir).select("tconst", "plot")
    return labels.join(plots, "tconst", "left").select("tconst", "plot", F.col("label").cast("int").alias("label"))

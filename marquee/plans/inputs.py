"""The one model-input table every model reads: features, generated text, service box office."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numbers import number_from_money
from marquee.plans.features import TAG_COLUMNS, YEAR_COLUMNS, prepared
from marquee.plans.services import consolidate_generations, metadata_records
from marquee.session import scratch_path
from marquee.sources.tables import read_table, stored_by_split

MODEL_INPUT_COLUMNS = (
    ["tconst", "source_file", "_c0", "split", "label", "runtime", "votes"] + YEAR_COLUMNS + TAG_COLUMNS + ["plot", "awards", "boxoffice"]
)


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared features joined with plot, awards and box office; each join is one-to-one on tconst."""
    _, feats = prepared(spark, data_dir)
    titles = read_table(spark, data_dir, "movies").select("tconst").distinct()
    text = consolidate_generations(titles, read_table(spark, data_dir, "generations")).select("tconst", "plot", "awards")
    records = metadata_records(titles, read_table(spark, data_dir, "record_responses")).select(
        "tconst", number_from_money("boxoffice").alias("boxoffice")
    )
    return feats.join(text, "tconst", "left").join(records, "tconst", "left").select(*MODEL_INPUT_COLUMNS)


def model_input_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model-input table of every split, written partitioned by split to ``out_dir`` or the work folder."""
    return stored_by_split(model_inputs(spark, data_dir), out_dir or scratch_path(spark, "model-inputs"))

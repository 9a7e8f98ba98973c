"""Feature jobs: imputation, scaling, year and tag indicators, fitted once on train lines.

The preparation is a pyspark.ml Pipeline fitted on the train lines and applied
unchanged to every split, so all splits share statistics and one schema.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.genres import KEPT_TAGS, tag_column_name
from marquee.functions.numbers import lenient_int, truncate_int
from marquee.operators.lines import distinct_lines, split_of
from marquee.operators.stages import (
    GenreTagger,
    MeanImputer,
    MinImputer,
    MultiHotEncoder,
    RangeIndicators,
    TagIndicators,
    ZScaler,
    year_range_columns,
)
from marquee.plans.genres import genre_by_title
from marquee.session import scratch_path
from marquee.sources.tables import read_table, stored_by_split

LINE_ID = ["tconst", "source_file", "_c0"]
YEAR_COLUMNS = year_range_columns()
TAG_COLUMNS = [tag_column_name(t) for t in KEPT_TAGS]
FEATURE_COLUMNS = ["tconst", "source_file", "_c0", "split", "year", "runtime", "votes", "label"] + YEAR_COLUMNS + TAG_COLUMNS


def raw_numeric_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct lines with split, lenient runtime, truncated votes and the further ``columns``."""
    return with_raw_numbers(distinct_lines(read_table(spark, data_dir, "movies"), "tconst", "runtimeMinutes", "numVotes", *columns))


def with_raw_numbers(lines: DataFrame) -> DataFrame:
    """``lines`` with their split, lenient runtime and truncated votes."""
    return lines.withColumns(
        {"split": split_of(), "runtime_raw": lenient_int("runtimeMinutes"), "votes_raw": truncate_int("numVotes")}
    )


def feature_pipeline() -> Pipeline:
    """The preparation stages, in order; statistics are learned by ``fit``."""
    return Pipeline(
        stages=[
            MeanImputer(inputCol="runtime_raw", outputCol="runtime"),
            MinImputer(inputCol="votes_raw", outputCol="votes_filled"),
            ZScaler(inputCol="votes_filled", outputCol="votes"),
            RangeIndicators(inputCol="year"),
            GenreTagger(inputCol="genre", outputCol="tags"),
            MultiHotEncoder(inputCol="tags", outputCol="present"),
            TagIndicators(inputCol="tags", tags=KEPT_TAGS),
        ]
    )


def genre_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines with numeric raw columns, repaired year and genre from the title lookup."""
    lines = raw_numeric_lines(spark, data_dir, "primaryTitle", "startYear", "endYear", "label")
    return genre_by_title(lines, read_table(spark, data_dir, "wiki_films"))


def fit_features(lines: DataFrame) -> PipelineModel:
    """Fit the preparation on the train lines; the columns fitted on are cached across the stage fits."""
    train = lines.where(F.col("split") == "train").select("runtime_raw", "votes_raw", "year", "genre").persist()
    try:
        return feature_pipeline().fit(train)
    finally:
        train.unpersist()


def prepared(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    """The fitted preparation model and every split's lines transformed by it."""
    lines = genre_lines(spark, data_dir)
    model = fit_features(lines)
    return model, model.transform(lines)


def prepare_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flagship: the feature table of every split, statistics and vocabulary fitted on train lines.

    The features are written as one new table partitioned by split, in the work folder
    unless ``out_dir`` is given.
    """
    _, feats = prepared(spark, data_dir)
    return stored_by_split(feats.select(*FEATURE_COLUMNS), out_dir or scratch_path(spark, "features"))


def _fit_one(spark: SparkSession, data_dir: str, stage, column: str) -> DataFrame:
    lines = raw_numeric_lines(spark, data_dir)
    model = stage.fit(lines.where(F.col("split") == "train"))
    return model.transform(lines).select(*LINE_ID, column)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runtime with NULLs filled by the truncated mean runtime of the train lines."""
    return _fit_one(spark, data_dir, MeanImputer(inputCol="runtime_raw", outputCol="runtime"), "runtime")


def impute_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes with NULLs filled by the minimum votes of the train lines."""
    return _fit_one(spark, data_dir, MinImputer(inputCol="votes_raw", outputCol="votes"), "votes")


def _scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = raw_numeric_lines(spark, data_dir)
    model = Pipeline(
        stages=[
            MeanImputer(inputCol="runtime_raw", outputCol="runtime"),
            MinImputer(inputCol="votes_raw", outputCol="votes_filled"),
            ZScaler(inputCol="votes_filled", outputCol="scaled"),
        ]
    ).fit(lines.where(F.col("split") == "train"))
    return model.transform(lines)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-imputed votes as z-scores with the train mean and sample deviation."""
    return _scaled(spark, data_dir).select(*LINE_ID, "scaled")


def vector_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed runtime and scaled votes packed into one vector per line, and its first element."""
    scaled = _scaled(spark, data_dir).withColumn("runtime_d", F.col("runtime").cast("double"))
    assembled = VectorAssembler(inputCols=["runtime_d", "scaled"], outputCol="vec", handleInvalid="skip").transform(scaled)
    arr = vector_to_array("vec")
    return assembled.select(*LINE_ID, arr.alias("features"), arr[0].alias("first"))


def fit_feature_stages(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The fitted parameters of the preparation stages, after saving and reloading the model.

    The model is saved as one PipelineModel.  The reloaded one prepares the lines of every
    split, which are written partitioned by split; ``n_train_lines`` counts those it was fitted on.
    """
    lines = genre_lines(spark, data_dir)
    model = fit_features(lines)
    path = model_dir or scratch_path(spark, "feature-stages")
    model.write().save(path)
    loaded = PipelineModel.load(path)
    st = {type(s).__name__: s for s in loaded.stages}
    features = stored_by_split(loaded.transform(lines).select(*FEATURE_COLUMNS), scratch_path(spark, "features"))
    n_train = features.where(F.col("split") == "train").count()
    params = [
        ("runtime_mean", st["MeanImputerModel"].fitted_value()),
        ("votes_min", st["MinImputerModel"].fitted_value()),
        ("votes_mean", st["ZScalerModel"]._get(st["ZScalerModel"].mean)),
        ("votes_sd", st["ZScalerModel"]._get(st["ZScalerModel"].sd)),
        ("n_train_lines", n_train),
        ("vocabulary_size", st["MultiHotModel"].vocabulary_size()),
    ]
    rows = [(k, None if v is None else float(v)) for k, v in params]
    return spark.createDataFrame(rows, "param string, value double")

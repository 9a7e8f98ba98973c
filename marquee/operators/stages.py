"""Feature stages as pyspark.ml Estimators and Transformers.

Every statistic is learned in ``fit`` with one aggregate and stored in a Param,
so a fitted ``PipelineModel`` can be saved, reloaded and applied unchanged to
every split.  ``transform`` only adds native expressions with literals.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.genres import KEPT_TAGS, genre_tags, tag_column_name

# Closed year ranges of the year indicators.
YEAR_RANGES = [(1915, 1929)] + [(y, y + 9) for y in range(1930, 2020, 10)] + [(2020, 2023)]


def year_range_columns(ranges=YEAR_RANGES) -> list[str]:
    return [f"y_{lo}_{hi}" for lo, hi in ranges]


class _Stage(HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    pass


class _FittedValue(Params):
    value = Param(Params._dummy(), "value", "fitted fill value, NULL when there was nothing to fit", TypeConverters.identity)


class MeanImputer(Estimator, _Stage):
    """Fill NULLs with the mean of the fitting rows, truncated toward zero to int."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MeanImputerModel":
        mean = df.agg(F.avg(F.col(self.getInputCol()))).first()[0]
        value = None if mean is None else int(mean)
        return self._copyValues(MeanImputerModel(value=value))


class MinImputer(Estimator, _Stage):
    """Fill NULLs with the minimum of the fitting rows."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MinImputerModel":
        low = df.agg(F.min(F.col(self.getInputCol()))).first()[0]
        return self._copyValues(MinImputerModel(value=low))


class _FillModel(Model, _Stage, _FittedValue):
    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, value=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def fitted_value(self):
        return self.getOrDefault(self.value) if self.isSet(self.value) else None

    def _transform(self, df: DataFrame) -> DataFrame:
        col = F.col(self.getInputCol())
        v = self.fitted_value()
        filled = col if v is None else F.coalesce(col, F.lit(v).cast(df.schema[self.getInputCol()].dataType))
        return df.withColumn(self.getOutputCol(), filled)


class MeanImputerModel(_FillModel):
    pass


class MinImputerModel(_FillModel):
    pass


class ZScaler(Estimator, _Stage):
    """z-score with the mean and sample standard deviation of the fitting rows.

    A zero or undefined deviation (one row, or none) scales every value to 0.0.
    """

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ZScalerModel":
        x = F.col(self.getInputCol()).cast("double")
        row = df.agg(F.avg(x).alias("mu"), F.stddev_samp(x).alias("sd")).first()
        return self._copyValues(ZScalerModel(mean=row["mu"], sd=row["sd"]))


class ZScalerModel(Model, _Stage):
    mean = Param(Params._dummy(), "mean", "fitted mean", TypeConverters.identity)
    sd = Param(Params._dummy(), "sd", "fitted sample standard deviation", TypeConverters.identity)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, mean=None, sd=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _get(self, p):
        return self.getOrDefault(p) if self.isSet(p) else None

    def _transform(self, df: DataFrame) -> DataFrame:
        mu, sd = self._get(self.mean), self._get(self.sd)
        x = F.col(self.getInputCol()).cast("double")
        if mu is None or sd is None or sd == 0 or sd != sd:
            scaled = F.lit(0.0)
        else:
            scaled = (x - F.lit(float(mu))) / F.lit(float(sd))
        return df.withColumn(self.getOutputCol(), scaled)


class RangeIndicators(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """One 0/1 column per closed range; NULL or out-of-range values give all zeros."""

    ranges = Param(Params._dummy(), "ranges", "closed [lo, hi] ranges", TypeConverters.identity)

    @keyword_only
    def __init__(self, inputCol=None, ranges=None):
        super().__init__()
        self._setDefault(ranges=[list(r) for r in YEAR_RANGES])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        y = F.col(self.getInputCol())
        cols = {
            f"y_{lo}_{hi}": F.coalesce(y.between(lo, hi), F.lit(False)).cast("int")
            for lo, hi in self.getOrDefault(self.ranges)
        }
        return df.withColumns(cols)


class GenreTagger(Transformer, _Stage):
    """Raw genre text to its tag array (rewrite rules, comma split, stop tokens removed)."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), genre_tags(self.getInputCol()))


class MultiHotEncoder(Estimator, _Stage):
    """Learn the tag vocabulary of the fitting rows; encode each row's tags against it.

    The vocabulary is the distinct tags, found with a distributed aggregate.  Up
    to ``maxLiteralTags`` tags reach the driver and become a literal array in
    the plan.  A larger vocabulary is never collected: it is written as a table
    to the session's work folder and applied by a join, so it may be any size.
    """

    maxLiteralTags = Param(Params._dummy(), "maxLiteralTags", "largest vocabulary kept as a literal", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, maxLiteralTags=10_000):
        super().__init__()
        self._setDefault(maxLiteralTags=10_000)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MultiHotModel":
        from marquee.session import scratch_path

        bound = self.getOrDefault(self.maxLiteralTags)
        tags = df.select(F.explode(F.col(self.getInputCol())).alias("tag")).distinct()
        first = tags.limit(bound + 1).collect()
        if len(first) <= bound:
            vocab = sorted(r["tag"] for r in first)
            model = MultiHotModel(vocabulary=vocab, vocabularyPath="", vocabularySize=len(vocab))
        else:
            path = scratch_path(df.sparkSession, "tag-vocabulary")
            tags.write.parquet(path)
            size = df.sparkSession.read.parquet(path).count()
            model = MultiHotModel(vocabulary=[], vocabularyPath=path, vocabularySize=size)
        return self._copyValues(model)


class MultiHotModel(Model, _Stage):
    vocabulary = Param(Params._dummy(), "vocabulary", "sorted tag vocabulary, when kept as a literal", TypeConverters.toListString)
    vocabularyPath = Param(Params._dummy(), "vocabularyPath", "folder of the vocabulary table, when too large for a literal", TypeConverters.toString)
    vocabularySize = Param(Params._dummy(), "vocabularySize", "number of tags in the vocabulary", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, vocabulary=None, vocabularyPath="", vocabularySize=None):
        super().__init__()
        self._setDefault(vocabularyPath="")
        self._set(**self._input_kwargs)

    def getVocabulary(self) -> list[str]:
        """The literal vocabulary; raises when the vocabulary is kept as a table."""
        if self.getOrDefault(self.vocabularyPath):
            raise ValueError("the vocabulary is kept as a table; use vocabulary_table")
        return self.getOrDefault(self.vocabulary)

    def vocabulary_size(self) -> int:
        return self.getOrDefault(self.vocabularySize)

    def vocabulary_table(self, spark) -> DataFrame:
        """The vocabulary as a one-column (tag) table, whichever way it is kept."""
        path = self.getOrDefault(self.vocabularyPath)
        if path:
            return spark.read.parquet(path)
        return spark.createDataFrame([(t,) for t in self.getVocabulary()], "tag string")

    def _transform(self, df: DataFrame) -> DataFrame:
        src, out = self.getInputCol(), self.getOutputCol()
        if not self.getOrDefault(self.vocabularyPath):
            vocab = F.array(*[F.lit(t) for t in self.getVocabulary()]).cast("array<string>")
            return df.withColumn(out, F.array_sort(F.array_intersect(F.col(src), vocab)))
        # Encode each distinct tag array once, then attach the result to the rows carrying it.
        arrays = df.select(F.col(src).alias("_mh_tags")).where(F.col("_mh_tags").isNotNull()).distinct()
        hits = arrays.select("_mh_tags", F.explode(F.array_distinct("_mh_tags")).alias("tag"))
        hits = hits.join(self.vocabulary_table(df.sparkSession), "tag", "left_semi")
        present = hits.groupBy("_mh_tags").agg(F.array_sort(F.collect_list("tag")).alias("_mh_present"))
        joined = df.join(present, F.col(src) == F.col("_mh_tags"), "left")
        encoded = F.when(F.col(src).isNull(), F.lit(None)).otherwise(F.coalesce("_mh_present", F.array().cast("array<string>")))
        return joined.withColumn(out, encoded).drop("_mh_tags", "_mh_present")


class TagIndicators(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """One 0/1 column per chosen tag, always the same columns in the same order."""

    tags = Param(Params._dummy(), "tags", "tags to indicate", TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol=None, tags=None):
        super().__init__()
        self._setDefault(tags=list(KEPT_TAGS))
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        arr = F.col(self.getInputCol())
        return df.withColumns(
            {tag_column_name(t): F.coalesce(F.array_contains(arr, F.lit(t)), F.lit(False)).cast("int") for t in self.getOrDefault(self.tags)}
        )

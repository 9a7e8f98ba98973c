"""Classifiers on Spark ML: a text model over word tokens and tree models over named features.

Every model is a ``PipelineModel`` whose first stages hold the feature
definition (token window, feature names), so a saved model scores new data
the same way it was trained.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import word_tokens

TEXT_WINDOW = 126


class WordTokenizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Text to its first ``maxTokens`` lower-cased word tokens; NULL text gives no tokens."""

    maxTokens = Param(Params._dummy(), "maxTokens", "tokens kept from the start of the text", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, maxTokens=TEXT_WINDOW):
        super().__init__()
        self._setDefault(maxTokens=TEXT_WINDOW)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        toks = F.slice(word_tokens(self.getInputCol()), 1, self.getOrDefault(self.maxTokens))
        return df.withColumn(self.getOutputCol(), toks)


def text_pipeline(
    text_col: str = "plot",
    label_col: str = "label",
    max_tokens: int = TEXT_WINDOW,
    num_features: int = 1 << 16,
    reg_param: float = 1.0,
    max_iter: int = 40,
) -> Pipeline:
    """Tokens of the text window, hashed term frequencies, IDF weights, logistic regression.

    Hashing needs no vocabulary on the driver, so the feature space does not grow
    with the corpus.
    """
    return Pipeline(
        stages=[
            WordTokenizer(inputCol=text_col, outputCol="_tokens", maxTokens=max_tokens),
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features),
            IDF(inputCol="_tf", outputCol="_features"),
            LogisticRegression(
                featuresCol="_features", labelCol=label_col, regParam=reg_param, elasticNetParam=0.0,
                maxIter=max_iter, probabilityCol="_probability", predictionCol="_prediction", rawPredictionCol="_raw",
            ),
        ]
    )


def tree_pipeline(
    features: list[str],
    label_col: str = "label",
    kind: str = "gbt",
    rounds: int = 30,
    depth: int = 5,
    learning_rate: float = 0.1,
    trees: int = 50,
    seed: int = 42,
) -> Pipeline:
    """Named features assembled into a vector, then boosted trees or a random forest."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    common = dict(featuresCol="_features", labelCol=label_col, predictionCol="_prediction", seed=seed)
    if kind == "gbt":
        clf = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=learning_rate, **common)
    elif kind == "rf":
        clf = RandomForestClassifier(numTrees=trees, maxDepth=depth, **common)
    else:
        raise ValueError(f"unknown tree model {kind!r}")
    clf.setProbabilityCol("_probability").setRawPredictionCol("_raw")
    return Pipeline(stages=[assembler, clf])


def family_pipeline(family: str, features: list[str], label_col: str = "label", seed: int = 42) -> Pipeline:
    """One classifier family of the leaderboard on the same assembled features."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    cols = dict(featuresCol="_features", labelCol=label_col, predictionCol="_prediction")
    clf = {
        "logistic": lambda: LogisticRegression(maxIter=100, regParam=0.01, **cols),
        "linear_svm": lambda: LinearSVC(maxIter=100, regParam=0.01, **cols),
        "naive_bayes": lambda: NaiveBayes(modelType="gaussian", **cols),
        "decision_tree": lambda: DecisionTreeClassifier(maxDepth=5, seed=seed, **cols),
        "random_forest": lambda: RandomForestClassifier(numTrees=50, maxDepth=5, seed=seed, **cols),
        "boosted_trees": lambda: GBTClassifier(maxIter=30, maxDepth=5, seed=seed, **cols),
    }[family]()
    return Pipeline(stages=[assembler, clf])


def fit_text_persisted(pipeline: Pipeline, docs: DataFrame) -> PipelineModel:
    """Fit a text pipeline with its tokenised, hashed training set persisted once.

    The transformer stages before the first estimator (tokens, hashed term
    frequencies) run once into a persisted table; the estimators (IDF, then the
    classifier) fit on it in order.  The result is the same four-stage model a
    plain ``Pipeline.fit`` gives, so it scores raw text after saving and loading.
    """
    stages = pipeline.getStages()
    first_estimator = next(i for i, st in enumerate(stages) if not isinstance(st, Transformer))
    prepared = docs
    for st in stages[:first_estimator]:
        prepared = st.transform(prepared)
    cached = prepared.persist()
    try:
        fitted, current = list(stages[:first_estimator]), cached
        rest = stages[first_estimator:]
        for i, st in enumerate(rest):
            model = st if isinstance(st, Transformer) else st.fit(current)
            fitted.append(model)
            if i < len(rest) - 1:
                current = model.transform(current)
        return PipelineModel(stages=fitted)
    finally:
        cached.unpersist()


def positive_probability(col: str = "_probability") -> Column:
    """Probability of class 1 from a probability vector."""
    return vector_to_array(col)[1]


def feature_names(model: PipelineModel) -> list[str]:
    """The feature names stored in a fitted tree pipeline."""
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            return list(stage.getInputCols())
    raise ValueError("model has no feature assembler")


def with_model_features(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add any stored feature column the table lacks as 0, so every split fits the model."""
    missing = [c for c in feature_names(model) if c not in df.columns]
    return df.withColumns({c: F.lit(0) for c in missing}) if missing else df


def score(model: PipelineModel, df: DataFrame, name: str = "probability") -> DataFrame:
    """``df`` with the model's probability of class 1; the model's working columns dropped."""
    out = model.transform(df).withColumn(name, positive_probability())
    return out.drop(*[c for c in out.columns if c.startswith("_") and c not in df.columns])

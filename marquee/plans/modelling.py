"""Model jobs: text models on generated plots, tree models on prepared features, evaluation.

Inputs are keyed tables (title or line); splits come from seeded hashes of the
title id, so every result is independent of partitioning and row order.
"""

from __future__ import annotations

import logging
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import metrics
from marquee.operators.lines import distinct_lines, labelled_titles, split_of
from marquee.operators.models import (
    TEXT_WINDOW,
    family_pipeline,
    fit_text_persisted,
    score,
    text_pipeline,
    tree_pipeline,
    with_model_features,
)
from marquee.operators.splits import hash_folds, hash_parts, hash_subsample, holdout_parts, seeded_order
from marquee.plans.features import TAG_COLUMNS, YEAR_COLUMNS, prepared
from marquee.plans.services import consolidate_generations
from marquee.session import scratch_path
from marquee.sources.tables import read_table, stored

log = logging.getLogger(__name__)

LINE_ID = ["tconst", "source_file", "_c0"]
TREE_PARTITION = 100_000
SCORED_TOKENS = 128
PREPARED_FEATURES = ["runtime", "votes"] + YEAR_COLUMNS + TAG_COLUMNS
TREE_FEATURES = PREPARED_FEATURES + ["awards"]
SHUFFLE_SEED = 420
LEADERBOARD_SEED = 42
LEADERBOARD_FAMILIES = ["logistic", "linear_svm", "naive_bayes", "decision_tree", "random_forest", "boosted_trees"]
REPLICA_FRACTION = 0.8
OOF_SEED = 5
OOF_FOLDS = 5


# ---------------------------------------------------------------- inputs


def title_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title with its kept plot and awards flag, from the text-service log."""
    titles = read_table(spark, data_dir, "movies").select("tconst").distinct()
    return consolidate_generations(titles, read_table(spark, data_dir, "generations")).select("tconst", "plot", "awards")


def labelled_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled titles: tconst, plot (NULL when none), label as boolean and as 0/1 double ``y``."""
    labels = labelled_titles(read_table(spark, data_dir, "movies"))
    docs = labels.join(title_texts(spark, data_dir), "tconst", "left")
    return docs.select("tconst", "plot", "label", F.col("label").cast("double").alias("y"))


def scoring_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (tconst, split) of validation and test lines with the title's plot."""
    lines = read_table(spark, data_dir, "movies").withColumn("split", split_of())
    pairs = lines.where(F.col("split") != "train").select("tconst", "split").distinct()
    return pairs.join(title_texts(spark, data_dir), "tconst", "left")


def holdout_assignment(spark: SparkSession, data_dir: str, fraction: float = 0.8) -> DataFrame:
    """tconst, part: the first floor(fraction n) labelled titles of the seeded shuffle train."""
    labels = labelled_titles(read_table(spark, data_dir, "movies")).select("tconst")
    return holdout_parts(seeded_order(labels, "tconst", SHUFFLE_SEED), fraction).select("tconst", "part")


def feature_lines(spark: SparkSession, data_dir: str, prep: DataFrame | None = None) -> DataFrame:
    """Every distinct line with prepared features, awards (NULL as 0) and label.

    ``prep`` is the prepared line table when the caller has already fitted the preparation.
    """
    feats = prep if prep is not None else prepared(spark, data_dir)[1]
    titles = read_table(spark, data_dir, "movies").select("tconst").distinct()
    awards = consolidate_generations(titles, read_table(spark, data_dir, "generations")).select("tconst", "awards")
    out = feats.join(awards, "tconst", "left").withColumn("awards", F.coalesce("awards", F.lit(0)))
    return out.select(*LINE_ID, "split", "label", "tags", *TREE_FEATURES).withColumn("y", F.col("label").cast("double"))


def labelled_lines(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("split") == "train") & F.col("label").isNotNull())


# ---------------------------------------------------------------- text models


def fit_text_model(docs: DataFrame, max_tokens: int = TEXT_WINDOW) -> PipelineModel:
    """Fit the text pipeline on (plot, y), with the tokenised training set persisted while fitting."""
    return fit_text_persisted(text_pipeline(text_col="plot", label_col="y", max_tokens=max_tokens), docs.select("tconst", "plot", "y"))


def text_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit on the seeded-shuffle train part, save the model, score the held-out titles."""
    docs = labelled_docs(spark, data_dir)
    parts = holdout_assignment(spark, data_dir)
    train = docs.join(parts.where(F.col("part") == "train"), "tconst", "left_semi")
    hold = docs.join(parts.where(F.col("part") == "holdout"), "tconst", "left_semi")
    model = fit_text_model(train)
    model.write().save(model_dir or scratch_path(spark, "text-model"))
    return score(model, hold, "score").select("tconst", "label", "score")


def text_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all labelled titles and score every validation and test title."""
    model = fit_text_model(labelled_docs(spark, data_dir))
    scored = score(model, scoring_docs(spark, data_dir), "score")
    return scored.select("tconst", "split", "score", (F.col("score") > 0.5).cast("int").alias("prediction"))


def replica_scores(spark: SparkSession, data_dir: str, replicas: int = 4, fraction: float = REPLICA_FRACTION, max_tokens: int = TEXT_WINDOW) -> DataFrame:
    """(replica, tconst, split, score): replica r fitted on the labelled titles of its seeded subsample, on the first ``max_tokens`` words."""
    docs = stored(labelled_docs(spark, data_dir), "labelled-plots")
    targets = stored(scoring_docs(spark, data_dir), "plots-to-score")
    parts = []
    for r in range(1, replicas + 1):
        model = fit_text_model(hash_subsample(docs, "tconst", r, fraction), max_tokens)
        parts.append(score(model, targets, "score").select(F.lit(r).alias("replica"), "tconst", "split", "score"))
    return reduce(DataFrame.unionByName, parts)


def model_replicas(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Four text models differing only by their seeded subsample; each one's scores kept as a keyed table."""
    out = out_dir or scratch_path(spark, "replica-scores")
    replica_scores(spark, data_dir).write.partitionBy("replica").parquet(out)
    return spark.read.parquet(out).select(F.col("replica").cast("int").alias("replica"), "tconst", "split", "score")


def out_of_fold_scores(docs: DataFrame, folds: int = OOF_FOLDS, seed: int = OOF_SEED, max_tokens: int = TEXT_WINDOW) -> DataFrame:
    """(tconst, fold, oof_score): each fold scored by a text model fitted on the other folds."""
    with_fold = stored(hash_folds(docs, "tconst", seed, folds), "folds-of-plots")
    parts = []
    for f in range(1, folds + 1):
        model = fit_text_model(with_fold.where(F.col("fold") != f), max_tokens)
        held = with_fold.where(F.col("fold") == f)
        parts.append(score(model, held, "oof_score").select("tconst", "fold", "oof_score"))
    return reduce(DataFrame.unionByName, parts)


def stacked_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold text scores for the labelled titles: no title scored by a model that saw it."""
    return out_of_fold_scores(labelled_docs(spark, data_dir))


def text_model_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Holdout check of the text model, refit on all labelled titles, scores for validation and test.

    Holdout log loss and accuracy are logged; the scores are also written as one
    ordered headerless file folder per split, one value per line in _c0 order.
    """
    from marquee.plans.files import write_score_files

    docs = labelled_docs(spark, data_dir)
    parts = holdout_assignment(spark, data_dir)
    train = docs.join(parts.where(F.col("part") == "train"), "tconst", "left_semi")
    hold = docs.join(parts.where(F.col("part") == "holdout"), "tconst", "left_semi")
    check = score(fit_text_model(train, SCORED_TOKENS), hold, "p").select(F.lit("text").alias("model"), "y", "p")
    report = metrics.log_loss(check, "model", "y", "p").first()
    log.info("text model holdout: n=%s loss=%.4f accuracy=%.4f", report["n"], report["loss"], report["accuracy"])
    final = fit_text_model(docs, SCORED_TOKENS)
    keyed = score(final, scoring_docs(spark, data_dir), "score").select("tconst", "split", "score")
    # Written once: the score files and the returned table share one scoring pass.
    table = scratch_path(spark, "text-scores")
    keyed.write.parquet(table)
    scores = spark.read.parquet(table)
    lines = distinct_lines(read_table(spark, data_dir, "movies"), "tconst").withColumn("split", split_of()).where(F.col("split") != "train")
    per_line = lines.select("tconst", "split", "source_file", "_c0").join(scores, ["tconst", "split"])
    write_score_files(per_line, out_dir or scratch_path(spark, "text-score-files"), "split", ["source_file", "_c0"], "score")
    return scores


# ---------------------------------------------------------------- tree models


def fit_tree(lines: DataFrame, features=TREE_FEATURES, kind: str = "gbt", rounds: int = 30, depth: int = 5, learning_rate: float = 0.1, seed: int = 42) -> PipelineModel:
    """Fit a tree model that does not depend on how ``lines`` are partitioned or ordered.

    Split points and bootstraps are drawn partition by partition, so rows are first dealt by title into a
    number of partitions that follows from their count, and sorted there.
    """
    return fit_trees(lines, [dict(kind=kind, rounds=rounds, depth=depth, learning_rate=learning_rate, seed=seed)], features)[0]


def fit_trees(lines: DataFrame, settings: list[dict], features=TREE_FEATURES) -> list[PipelineModel]:
    """One tree model for each of ``settings``, all fitted at the same time on the same rows, which are dealt out once.

    A fit is a long row of short jobs, which leave cores idle when they run one after another.
    """
    rows = lines.select(*LINE_ID, "y", *features).persist()
    dealt = in_fixed_order(rows).persist()
    dealt.count()
    rows.unpersist()
    fit = inheritable_thread_target(lines.sparkSession)(lambda params: tree_pipeline(features, label_col="y", **params).fit(dealt))
    try:
        with ThreadPool(len(settings)) as pool:
            return pool.map(fit, settings)
    finally:
        dealt.unpersist()


def in_fixed_order(lines: DataFrame) -> DataFrame:
    """``lines`` dealt by title into partitions of about ``TREE_PARTITION`` rows, each sorted by line."""
    partitions = 1 + lines.count() // TREE_PARTITION
    return lines.repartition(partitions, "tconst").sortWithinPartitions(*LINE_ID)


def _tree_holdout(spark, data_dir, kind, **params) -> DataFrame:
    lines = labelled_lines(feature_lines(spark, data_dir))
    parts = holdout_assignment(spark, data_dir)
    train = lines.join(parts.where(F.col("part") == "train"), "tconst", "left_semi")
    hold = lines.join(parts.where(F.col("part") == "holdout"), "tconst", "left_semi")
    model = fit_tree(train, kind=kind, **params)
    scored = score(model, hold)
    return scored.select(*LINE_ID, "label", "probability", (F.col("probability") > 0.5).alias("prediction"))


def gbt_classifier(spark: SparkSession, data_dir: str, rounds: int = 30, depth: int = 5, learning_rate: float = 0.1) -> DataFrame:
    """Boosted trees on the 21 named features, fitted on the holdout-split train titles' lines, scoring the held-out lines."""
    return _tree_holdout(spark, data_dir, "gbt", rounds=rounds, depth=depth, learning_rate=learning_rate)


def rf_classifier(spark: SparkSession, data_dir: str, depth: int = 5, seed: int = 42) -> DataFrame:
    """A seeded random forest on the same features and split as the boosted trees."""
    return _tree_holdout(spark, data_dir, "rf", depth=depth, seed=seed)


def tabular_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees fitted on all labelled lines score every validation and test line."""
    lines = feature_lines(spark, data_dir)
    model = fit_tree(labelled_lines(lines))
    targets = with_model_features(lines.where(F.col("split") != "train"), model)
    scored = score(model, targets)
    return scored.select(*LINE_ID, "probability", (F.col("probability") > 0.5).alias("prediction"))


def holdout_refit(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Holdout accuracy of the boosted trees, then a refit on every labelled line, saved for scoring."""
    lines = labelled_lines(feature_lines(spark, data_dir)).persist()
    parts = holdout_assignment(spark, data_dir)
    train = lines.join(parts.where(F.col("part") == "train"), "tconst", "left_semi")
    hold = lines.join(parts.where(F.col("part") == "holdout"), "tconst", "left_semi")
    scored = score(fit_tree(train), hold).withColumn("pred", F.col("probability") > 0.5)
    acc = metrics.accuracy(scored, "label", "pred").first()
    n_train = train.count()
    refit = fit_tree(lines)
    refit.write().save(model_dir or scratch_path(spark, "tree-model"))
    n_all = lines.count()
    lines.unpersist()
    rows = [("holdout", n_train, acc["n"], acc["accuracy"]), ("refit", n_all, 0, None)]
    return spark.createDataFrame(rows, "stage string, n_train bigint, n_eval bigint, accuracy double")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six classifier families on one seeded split of the line features, with holdout metrics."""
    lines = labelled_lines(feature_lines(spark, data_dir))
    split = hash_parts(lines, "tconst", LEADERBOARD_SEED, 0.33).select(*LINE_ID, "label", "y", "part", *TREE_FEATURES).persist()
    train, test = split.where(F.col("part") == "train"), split.where(F.col("part") == "test")
    train = in_fixed_order(train).persist()
    rows = []
    for family in LEADERBOARD_FAMILIES:
        model = family_pipeline(family, TREE_FEATURES, label_col="y").fit(train)
        pred = model.transform(test).select("label", (F.col("_prediction") == 1.0).alias("pred"))
        m = metrics.balanced_accuracy(pred, "label", "pred").first()
        rows.append((family, m["accuracy"], m["balanced_accuracy"], m["f1"], m["n_test"]))
    train.unpersist()
    split.unpersist()
    return spark.createDataFrame(rows, "model string, accuracy double, balanced_accuracy double, f1 double, n_test bigint")


def score_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Holdout calibration of the text model and the boosted trees, in ``bins`` equal-width probability bins.

    Both models are fitted on the seeded-shuffle train part and score the
    held-out part: the text model per title, the trees per line.  Per model and
    bin: rows, mean predicted probability and observed positive rate, showing
    whether a 0.5 cut-off and the ensemble weights treat both models' scores alike.
    """
    docs = labelled_docs(spark, data_dir)
    parts = holdout_assignment(spark, data_dir)
    train = docs.join(parts.where(F.col("part") == "train"), "tconst", "left_semi")
    hold = docs.join(parts.where(F.col("part") == "holdout"), "tconst", "left_semi")
    text = score(fit_text_model(train), hold, "p").select(F.lit("text").alias("model"), "y", "p")
    trees = _tree_holdout(spark, data_dir, "gbt").select(
        F.lit("boosted_trees").alias("model"), F.col("label").cast("double").alias("y"), F.col("probability").alias("p")
    )
    table = metrics.calibration(text.unionByName(trees), "model", "y", "p", bins)
    return table.select("model", F.col("bin").cast("int").alias("bin"), F.col("n").cast("bigint").alias("n"), "mean_probability", "positive_rate")


def model_roundtrip(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train boosted trees on the prepared features, save them with their feature names,
    reload them in a separate session and score the same lines with both.
    """
    lines = feature_lines(spark, data_dir)
    model = fit_tree(labelled_lines(lines), features=PREPARED_FEATURES)
    path = model_dir or scratch_path(spark, "roundtrip-model")
    model.write().save(f"{path}/model")
    targets = lines.where(F.col("split") != "train").select(*LINE_ID, *PREPARED_FEATURES)
    targets.write.parquet(f"{path}/targets")
    saved_p = score(model, spark.read.parquet(f"{path}/targets"), "p_saved").select(*LINE_ID, "p_saved")
    other = spark.newSession()
    loaded = PipelineModel.load(f"{path}/model")
    later = other.read.parquet(f"{path}/targets")
    loaded_p = score(loaded, with_model_features(later, loaded), "p_loaded").select(*LINE_ID, "p_loaded")
    loaded_p.write.parquet(f"{path}/loaded_scores")
    return saved_p.join(spark.read.parquet(f"{path}/loaded_scores"), LINE_ID)

"""Submission jobs: from raw tables to one True/False line per validation and test line.

* ``numeric_baseline_submission``: boosted trees on numeric metadata and box office.
* ``stacked_submission``: boosted trees on prepared features plus an out-of-fold text score.
* ``blended_submission``: four text-model replicas and one tree model, weighted and rounded.
* ``end_to_end_submission``: the blended flow as one restartable run with its
  intermediate tables written stage by stage.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.genres import tag_column_name
from marquee.functions.numbers import lenient_int, number_from_money, repaired_year, truncate_int
from marquee.operators import metrics
from marquee.operators.ensemble import blend, rounded_label
from marquee.operators.lines import distinct_lines, labelled_titles, split_of
from marquee.operators.models import score, with_model_features
from marquee.operators.profile import binary_correlations, top_k_by_abs
from marquee.operators.splits import hash_parts, hash_subsample
from marquee.plans.features import YEAR_COLUMNS, prepared
from marquee.plans.files import submission_value, write_score_files, write_submission_files
from marquee.plans.modelling import (
    LINE_ID,
    SCORED_TOKENS,
    TREE_FEATURES,
    feature_lines,
    fit_text_model,
    fit_tree,
    labelled_docs,
    labelled_lines,
    out_of_fold_scores,
    replica_scores,
    scoring_docs,
    title_texts,
)
from marquee.plans.services import metadata_records
from marquee.session import path_exists, scratch_path
from marquee.sources.tables import read_table

log = logging.getLogger(__name__)

BASELINE_FEATURES = ["year", "runtime", "votes", "boxoffice"]
BASELINE_SEED = 42
STACK_SEED = 7
STACK_TAGS = 7


def _report(scored: DataFrame, name: str) -> None:
    """Log the holdout confusion matrix and per-class report."""
    cm = {(r["label"], r["predicted"]): r["n"] for r in metrics.confusion_matrix(scored, "label", "pred").collect()}
    rep = {r["row_name"]: (r["precision"], r["recall"], r["f1"], r["support"]) for r in metrics.classification_report(scored, "label", "pred").collect()}
    log.info("%s holdout confusion %s report %s", name, cm, rep)


def _materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back.

    The submission files and the returned table then share one computation of
    the scores, and the lineage behind them is cut.
    """
    df.write.parquet(path)
    return spark.read.parquet(path)


def _write_submission(lines: DataFrame, out_dir: str | None, spark: SparkSession, name: str) -> DataFrame:
    """Keep the keyed predictions as a table, write the ordered True/False files from it, return the table."""
    keyed = _materialise(spark, lines.select(*LINE_ID, "split", "prediction_flag"), scratch_path(spark, f"{name}-lines"))
    path = out_dir or scratch_path(spark, name)
    write_submission_files(keyed, path, "split", ["source_file", "_c0"], "prediction_flag")
    return keyed


# ---------------------------------------------------------------- numeric baseline


def baseline_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines with the baseline's numeric features, NULLs filled with constants."""
    lines = distinct_lines(read_table(spark, data_dir, "movies"), "tconst", "startYear", "endYear", "runtimeMinutes", "numVotes", "label").withColumn("split", split_of())
    titles = lines.select("tconst").distinct()
    box = metadata_records(titles, read_table(spark, data_dir, "record_responses")).select(
        "tconst", number_from_money("boxoffice").alias("boxoffice")
    )
    out = lines.join(box, "tconst", "left").select(
        *LINE_ID, "split", "label", F.col("label").cast("double").alias("y"),
        F.coalesce(repaired_year(), F.lit(2012)).alias("year"),
        F.coalesce(lenient_int("runtimeMinutes"), F.lit(0)).alias("runtime"),
        F.coalesce(truncate_int("numVotes"), F.lit(0)).alias("votes"),
        F.coalesce(F.col("boxoffice"), F.lit(0)).alias("boxoffice"),
    )
    return out


def numeric_baseline_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Boosted trees on year, runtime, votes and box office; a seeded third held out for the report."""
    lines = baseline_lines(spark, data_dir)
    train_all = hash_parts(labelled_lines(lines), "tconst", BASELINE_SEED, 0.33)
    model = fit_tree(train_all.where(F.col("part") == "train"), features=BASELINE_FEATURES)
    held = score(model, train_all.where(F.col("part") == "test")).withColumn("pred", F.col("probability") > 0.5)
    _report(held, "numeric baseline")
    targets = score(model, lines.where(F.col("split") != "train"))
    out = targets.withColumn("prediction_flag", (F.col("probability") > 0.5).cast("int"))
    done = _write_submission(out, out_dir, spark, "baseline-submission")
    return done.select(*LINE_ID, submission_value("prediction_flag").alias("prediction"))


# ---------------------------------------------------------------- stacked


def stacked_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Boosted trees on prepared features, tags chosen on the training part, and a leak-free text score."""
    model_fit, feats = prepared(spark, data_dir)
    lines = feature_lines(spark, data_dir, feats)
    docs = labelled_docs(spark, data_dir)
    oof = out_of_fold_scores(docs, max_tokens=SCORED_TOKENS).select("tconst", F.col("oof_score").alias("text_score"))
    full_text = fit_text_model(docs, SCORED_TOKENS)
    others = score(full_text, scoring_docs(spark, data_dir), "text_score").select("tconst", "split", "text_score")

    labelled = labelled_lines(lines).join(oof, "tconst", "left")
    parts = hash_parts(labelled, "tconst", STACK_SEED, 0.2)
    train = parts.where(F.col("part") == "train").persist()

    candidates = [s for s in model_fit.stages if type(s).__name__ == "MultiHotModel"][0].vocabulary_table(spark)
    chosen = [r["tag"] for r in top_k_by_abs(binary_correlations(train.select("tags", "y"), "tags", "y", candidates), STACK_TAGS).collect()]
    tag_cols = {f"tag{i}_{tag_column_name(t)[2:]}": F.coalesce(F.array_contains("tags", F.lit(t)), F.lit(False)).cast("int") for i, t in enumerate(chosen)}
    features = ["runtime", "votes"] + YEAR_COLUMNS + list(tag_cols) + ["awards", "text_score"]
    log.info("stacked model tags chosen on the training part: %s", chosen)

    model = fit_tree(train.withColumns(tag_cols), features=features)
    held = score(model, parts.where(F.col("part") == "test").withColumns(tag_cols)).withColumn("pred", F.col("probability") > 0.5)
    _report(held, "stacked")
    train.unpersist()

    targets = lines.where(F.col("split") != "train").join(others, ["tconst", "split"], "left").withColumns(tag_cols)
    out = score(model, targets).withColumn("prediction_flag", (F.col("probability") > 0.5).cast("int"))
    done = _write_submission(out, out_dir, spark, "stacked-submission")
    return done.select(*LINE_ID, submission_value("prediction_flag").alias("prediction"))


# ---------------------------------------------------------------- blended


def blend_lines(replicas: DataFrame, tree_scores: DataFrame) -> DataFrame:
    """Per validation or test line: 0.125 of each replica's title score plus 0.5 of the line's tree score."""
    wide = replicas.groupBy("tconst", "split").pivot("replica", [1, 2, 3, 4]).agg(F.first("score"))
    wide = wide.select("tconst", "split", *[F.col(str(r)).alias(f"p{r}") for r in range(1, 5)])
    joined = tree_scores.join(wide, ["tconst", "split"], "left")
    b = blend(["p1", "p2", "p3", "p4"], "q")
    return joined.select(*LINE_ID, "split", b.alias("blend"), rounded_label(b).alias("prediction"))


def _tree_line_scores(spark: SparkSession, lines: DataFrame, model_path: str) -> DataFrame:
    """Fit the tree model on all labelled lines, save it, and score validation and test lines with the reloaded copy."""
    # A run stopped after saving the model fits it again, so the unfinished stage's model is replaced.
    fit_tree(labelled_lines(lines)).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    targets = with_model_features(lines.where(F.col("split") != "train"), model)
    return score(model, targets, "q").select(*LINE_ID, "split", "q")


def blended_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Four text-model replicas and one tree model blended with weights 0.125 and 0.5, half-to-even rounding."""
    out = out_dir or scratch_path(spark, "blended")
    replica_scores(spark, data_dir, max_tokens=SCORED_TOKENS).write.partitionBy("replica").parquet(f"{out}/replica_scores")
    replicas = spark.read.parquet(f"{out}/replica_scores")
    tree = _tree_line_scores(spark, feature_lines(spark, data_dir), f"{out}/tree_model")
    blended = _materialise(spark, blend_lines(replicas, tree), f"{out}/blend")
    flags = blended.withColumn("prediction_flag", (F.col("prediction") == "True").cast("int"))
    write_submission_files(flags, f"{out}/submission", "split", ["source_file", "_c0"], "prediction_flag")
    return blended.select(*LINE_ID, "blend", "prediction")


# ---------------------------------------------------------------- end to end


def _stage(spark: SparkSession, path: str, build) -> DataFrame:
    """Read a finished stage's table, or build and write it first; a rerun resumes after the last finished stage."""
    marker = f"{path}/_SUCCESS"
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(marker)
    if not p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def end_to_end_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One run from the raw tables to the blended submission files, restartable stage by stage.

    Stages, each written under ``out_dir``: ``features`` (prepared lines),
    ``enrichment`` (plot and awards per title, taken once from the answer log),
    ``replica_scores``, ``tree_scores`` (with ``tree_model``), ``blend`` and the
    ``submission`` and ``scores`` files.  A stage whose table is complete is read
    back instead of recomputed.
    """
    out = (out_dir or scratch_path(spark, "end-to-end")).rstrip("/")
    enrichment = _stage(spark, f"{out}/enrichment", lambda: title_texts(spark, data_dir))

    def build_features():
        _, feats = prepared(spark, data_dir)
        return feats.join(enrichment.select("tconst", "awards"), "tconst", "left").withColumn("awards", F.coalesce("awards", F.lit(0))).select(
            *LINE_ID, "split", "label", F.col("label").cast("double").alias("y"), *TREE_FEATURES
        )

    features = _stage(spark, f"{out}/features", build_features)

    def build_replicas():
        lines = distinct_lines(read_table(spark, data_dir, "movies"), "tconst", "label").withColumn("split", split_of())
        labels = labelled_titles(lines)
        docs = labels.join(enrichment, "tconst", "left").select("tconst", "plot", F.col("label").cast("double").alias("y"))
        targets = lines.where(F.col("split") != "train").select("tconst", "split").distinct().join(enrichment, "tconst", "left")
        parts = []
        for r in range(1, 5):
            model = fit_text_model(hash_subsample(docs, "tconst", r, 0.8), SCORED_TOKENS)
            parts.append(score(model, targets, "score").select(F.lit(r).alias("replica"), "tconst", "split", "score"))
        return reduce(DataFrame.unionByName, parts)

    replicas = _stage(spark, f"{out}/replica_scores", build_replicas)
    tree = _stage(spark, f"{out}/tree_scores", lambda: _tree_line_scores(spark, features, f"{out}/tree_model"))
    blended = _stage(spark, f"{out}/blend", lambda: blend_lines(replicas, tree))
    flags = blended.withColumn("prediction_flag", (F.col("prediction") == "True").cast("int"))
    if not path_exists(spark, f"{out}/submission/_SUCCESS"):
        write_submission_files(flags, f"{out}/submission", "split", ["source_file", "_c0"], "prediction_flag")
    if not path_exists(spark, f"{out}/scores/_SUCCESS"):
        write_score_files(blended, f"{out}/scores", "split", ["source_file", "_c0"], "blend")
    return blended.select(*LINE_ID, "blend", "prediction")

"""Choose the tree model's settings: cross-validation, loss per boosting round, and what each group of features adds."""

from __future__ import annotations

from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import metrics
from marquee.operators.lines import labelled_titles
from marquee.operators.models import score
from marquee.operators.splits import hash_folds
from marquee.plans.credit_features import FOLD_SEED, FOLDS, credit_features
from marquee.plans.features import TAG_COLUMNS, YEAR_COLUMNS
from marquee.plans.modelling import LINE_ID, TREE_FEATURES, feature_lines, fit_text_model, fit_tree, fit_trees, holdout_assignment, labelled_docs, labelled_lines, out_of_fold_scores
from marquee.session import scratch_path
from marquee.sources.tables import read_table, stored

DEPTHS, LEARNING_RATES = (3, 5), (0.1, 0.3)
TUNING_FOLDS = 3
TUNING_ROUNDS = 10
CREDIT_FEATURES = ["writer_titles", "writer_rate", "director_titles", "director_rate"]
FEATURE_GROUPS = {
    "year": YEAR_COLUMNS, "genre": TAG_COLUMNS, "runtime": ["runtime"], "votes": ["votes"], "awards": ["awards"], "text": ["text_score"], "credits": CREDIT_FEATURES,
}
SMALLEST = 1e-15


def accuracy_of(model: PipelineModel, lines: DataFrame) -> float:
    scored = score(model, lines).select("label", (F.col("probability") > 0.5).alias("prediction"))
    return metrics.accuracy(scored, "label", "prediction").first()["accuracy"]


def tune_tree_model(spark: SparkSession, data_dir: str, model_dir: str | None = None, rounds: int = TUNING_ROUNDS) -> DataFrame:
    """Cross-validated accuracy of each combination of depth and learning rate, the best one marked as chosen.

    Folds are drawn by title, so lines of one title are never on both sides.  The chosen model is fitted again on all
    labelled lines and saved, with its feature names, in the work folder unless ``model_dir`` is given.
    """
    lines = labelled_lines(feature_lines(spark, data_dir)).select(*LINE_ID, "label", "y", *TREE_FEATURES)
    lines = stored(hash_folds(lines, "tconst", TUNING_FOLDS, TUNING_FOLDS), "tuning-lines")
    combinations, accuracies = list(product(DEPTHS, LEARNING_RATES)), []
    for f in range(1, TUNING_FOLDS + 1):
        models = fit_trees(lines.where(F.col("fold") != f), [dict(rounds=rounds, depth=depth, learning_rate=rate) for depth, rate in combinations])
        accuracies.append([accuracy_of(model, lines.where(F.col("fold") == f)) for model in models])
    found = [(depth, rate, sum(of_folds) / len(of_folds), max(of_folds) - min(of_folds)) for (depth, rate), of_folds in zip(combinations, zip(*accuracies))]
    depth, rate, *_ = best = min(found, key=lambda r: (-r[2], r[0], r[1]))
    fit_tree(lines, rounds=rounds, depth=depth, learning_rate=rate).write().save(model_dir or scratch_path(spark, "tuned-trees"))
    return spark.createDataFrame([(*r, r is best) for r in found], "depth int, learning_rate double, accuracy double, spread double, chosen boolean")


def losses_by_round(model: PipelineModel, lines: DataFrame, part: str) -> DataFrame:
    """(part, round, loss, accuracy): how well the first trees of a boosted model do on ``lines`` (label, the model's features and ``part``).

    Each tree is applied once.  Its weighted answers are summed up along the rounds within each line, so the
    work grows with the number of trees and not with its square.
    """
    assembler, boosted = model.stages
    scored = assembler.transform(lines)
    for i, tree in enumerate(boosted.trees):
        scored = tree.setFeaturesCol("_features").setPredictionCol(f"_tree{i}").transform(scored)
    weighted = F.array(*[F.col(f"_tree{i}") * w for i, w in enumerate(boosted.treeWeights)])
    running = F.aggregate(weighted, F.array().cast("array<double>"), lambda sums, x: F.array_append(sums, F.coalesce(F.try_element_at(sums, F.lit(-1)), F.lit(0.0)) + x))
    rounds = scored.select(part, "label", F.posexplode(running).alias("round", "margin"))
    p = 1 / (1 + F.exp(-2 * F.col("margin")))
    of_label = F.when(F.col("label"), p).otherwise(1 - p)
    loss = -F.log(F.greatest(F.lit(SMALLEST), F.least(F.lit(1 - SMALLEST), of_label)))
    return rounds.groupBy(part, (F.col("round") + 1).alias("round")).agg(F.avg(loss).alias("loss"), F.avg(((p > 0.5) == F.col("label")).cast("int")).alias("accuracy"))


def boosting_round_loss(spark: SparkSession, data_dir: str, rounds: int = 30, depth: int = 5, learning_rate: float = 0.1) -> DataFrame:
    """Loss on the training and the held-out lines, and accuracy on the latter, after each boosting round of the tree model."""
    lines = labelled_lines(feature_lines(spark, data_dir)).join(holdout_assignment(spark, data_dir), "tconst").select(*LINE_ID, "label", "y", "part", *TREE_FEATURES)
    lines = stored(lines, "round-lines")
    model = fit_tree(lines.where("part = 'train'"), rounds=rounds, depth=depth, learning_rate=learning_rate)
    losses = losses_by_round(model, lines, "part")
    of_part = lambda part, column: F.max(F.when(F.col("part") == part, F.col(column)))
    table = losses.groupBy("round").agg(of_part("train", "loss").alias("train_loss"), of_part("holdout", "loss").alias("holdout_loss"), of_part("holdout", "accuracy").alias("holdout_accuracy"))
    # One row for each round.
    best = F.row_number().over(Window.orderBy(F.col("holdout_loss").asc_nulls_last(), "round")) == 1
    return table.select("round", "train_loss", "holdout_loss", "holdout_accuracy", best.alias("best"))


def grouped_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled lines with their holdout part and all features, those from labels included, in one stored table.

    The text score and the credit features of a title in the train part come from the other folds of that part, those of a held-out title
    from the whole train part.  A share without titles behind it is the overall share of positive titles in the train part.
    """
    parts = stored(holdout_assignment(spark, data_dir), "holdout-parts")
    train = parts.where("part = 'train'").select("tconst")
    docs = stored(labelled_docs(spark, data_dir), "labelled-plots")
    learned = docs.join(train, "tconst", "left_semi")
    held = score(fit_text_model(learned), docs.join(train, "tconst", "left_anti"), "text_score").select("tconst", "text_score")
    texts = out_of_fold_scores(learned).select("tconst", F.col("oof_score").alias("text_score")).unionByName(held)
    movies = read_table(spark, data_dir, "movies")
    labels = hash_folds(labelled_titles(movies).join(train, "tconst", "left_semi"), "tconst", FOLD_SEED, FOLDS)
    credits = credit_features(parts.select("tconst"), read_table(spark, data_dir, "writing"), read_table(spark, data_dir, "directing"), labels)
    usual = learned.agg(F.avg("y")).first()[0] or 0.0
    credits = credits.fillna(usual, ["writer_rate", "director_rate"])
    lines = labelled_lines(feature_lines(spark, data_dir)).join(parts, "tconst").join(texts, "tconst").join(credits, "tconst")
    return stored(lines.select(*LINE_ID, "label", "y", "part", *[c for group in FEATURE_GROUPS.values() for c in group]), "grouped-features")


def feature_group_ablation(spark: SparkSession, data_dir: str, rounds: int = TUNING_ROUNDS, depth: int = min(DEPTHS)) -> DataFrame:
    """Holdout accuracy of the tree model with all features, and without each group of them in turn.

    ``gain`` is what a group adds: the accuracy with it minus the accuracy without it.  The trees are shallow, so that
    a group of weak features is not learned by heart.
    """
    lines = grouped_features(spark, data_dir)
    train, hold = lines.where("part = 'train'"), lines.where("part = 'holdout'")
    n_eval, found = hold.count(), {}
    for removed in ("none", *FEATURE_GROUPS):
        features = [c for name, group in FEATURE_GROUPS.items() if name != removed for c in group]
        found[removed] = len(features), accuracy_of(fit_tree(train, features, rounds=rounds, depth=depth), hold)
    every = found["none"][1]
    rows = [(removed, n, n_eval, accuracy, None if accuracy is None else every - accuracy) for removed, (n, accuracy) in found.items()]
    return spark.createDataFrame(rows, "removed string, features int, n_eval long, accuracy double, gain double")

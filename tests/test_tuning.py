"""Tuning jobs: one choice better than the majority, losses per round that end in the whole model's, and gains of feature groups."""

import math

from pyspark.ml import PipelineModel

from marquee.operators.models import feature_names
from marquee.plans.modelling import LINE_ID, TREE_FEATURES, fit_tree, fit_trees, gbt_classifier
from marquee.plans.tuning import boosting_round_loss, feature_group_ablation, tune_tree_model
from marquee.sources.tables import read_table


def majority(labels):
    labels = list(labels)
    return max(sum(labels), len(labels) - sum(labels)) / len(labels)


def test_one_combination_is_chosen_and_saved(spark, sf, tmp_path):
    rows = tune_tree_model(spark, sf, model_dir=f"{tmp_path}/model", rounds=3).collect()
    assert {(r["depth"], r["learning_rate"]) for r in rows} == {(3, 0.1), (3, 0.3), (5, 0.1), (5, 0.3)}
    [chosen] = [r for r in rows if r["chosen"]]
    assert chosen == min(rows, key=lambda r: (-r["accuracy"], r["depth"], r["learning_rate"]))
    labels = read_table(spark, sf, "movies").where("label is not null").distinct().select("label").collect()
    assert chosen["accuracy"] > majority(r[0] for r in labels) and all(0 <= r["spread"] <= 1 for r in rows)
    saved = PipelineModel.load(f"{tmp_path}/model")
    assert feature_names(saved) == TREE_FEATURES and saved.stages[-1].getMaxDepth() == chosen["depth"]


def test_models_fitted_together_are_those_fitted_alone(spark):
    features = ["votes", "runtime"]
    rows = [(f"tt{i}", "train-1.csv", i, float(i % 7 > 2), i % 7, i % 5) for i in range(300)]
    lines = spark.createDataFrame(rows, "tconst string, source_file string, _c0 int, y double, votes int, runtime int").select(*LINE_ID, "y", *features)
    settings = [dict(rounds=2, depth=2), dict(rounds=3, depth=1)]
    alone = [fit_tree(lines, features, **s).stages[-1].toDebugString for s in settings]
    strip = lambda text: text.split("\n", 1)[1]
    assert [strip(m.stages[-1].toDebugString) for m in fit_trees(lines, settings, features)] == [strip(t) for t in alone]


def test_last_round_is_the_whole_model(spark, sf):
    rows = sorted(boosting_round_loss(spark, sf, rounds=6).collect(), key=lambda r: r["round"])
    assert [r["round"] for r in rows] == [1, 2, 3, 4, 5, 6]
    held = gbt_classifier(spark, sf, rounds=6).collect()
    loss = -sum(math.log(r["probability"] if r["label"] else 1 - r["probability"]) for r in held) / len(held)
    assert math.isclose(rows[-1]["holdout_loss"], loss, rel_tol=1e-9)
    assert math.isclose(rows[-1]["holdout_accuracy"], sum(r["prediction"] == r["label"] for r in held) / len(held))
    assert rows[-1]["train_loss"] <= rows[0]["train_loss"]
    assert [r["round"] for r in rows if r["best"]] == [min(rows, key=lambda r: (r["holdout_loss"], r["round"]))["round"]]


def test_feature_groups(spark, sf):
    rows = {r["removed"]: r for r in feature_group_ablation(spark, sf).collect()}
    assert {k: r["features"] for k, r in rows.items()} == {"none": 26, "year": 15, "genre": 19, "runtime": 25, "votes": 25, "awards": 25, "text": 25, "credits": 22}
    assert rows["none"]["gain"] == 0 and len({r["n_eval"] for r in rows.values()}) == 1
    assert all(math.isclose(r["gain"], rows["none"]["accuracy"] - r["accuracy"]) for r in rows.values())
    held = gbt_classifier(spark, sf, rounds=1).collect()
    assert rows["none"]["accuracy"] > majority(r["label"] for r in held) and rows["none"]["n_eval"] == len(held)

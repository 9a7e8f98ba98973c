"""Model jobs: probabilities in range, accuracy above the majority share, no leakage, exact reloads."""

import pytest
from pyspark.sql import functions as F

from marquee.operators.lines import distinct_lines
from marquee.plans import modelling, submissions


def _majority(labels):
    labels = list(labels)
    pos = sum(1 for x in labels if x)
    return max(pos, len(labels) - pos) / len(labels)


def test_text_classifier_beats_majority(spark, sf, tmp_path):
    rows = modelling.text_classifier(spark, sf, model_dir=str(tmp_path / "m")).collect()
    assert rows and all(0.0 <= r["score"] <= 1.0 for r in rows)
    acc = sum((r["score"] > 0.5) == r["label"] for r in rows) / len(rows)
    assert acc > _majority(r["label"] for r in rows)
    assert (tmp_path / "m" / "metadata").exists()


@pytest.mark.parametrize("job", [modelling.gbt_classifier, modelling.rf_classifier])
def test_tree_holdout_beats_majority(spark, sf, job):
    rows = job(spark, sf).collect()
    assert all(0.0 <= r["probability"] <= 1.0 and r["prediction"] == (r["probability"] > 0.5) for r in rows)
    acc = sum(r["prediction"] == r["label"] for r in rows) / len(rows)
    assert acc > _majority(r["label"] for r in rows)


def test_random_forest_is_reproducible(spark, sf):
    a = {(r["source_file"], r["_c0"]): r["probability"] for r in modelling.rf_classifier(spark, sf).collect()}
    b = {(r["source_file"], r["_c0"]): r["probability"] for r in modelling.rf_classifier(spark, sf).collect()}
    assert a == b


def test_roundtrip_scores_identical(spark, sf, tmp_path):
    rows = modelling.model_roundtrip(spark, sf, model_dir=str(tmp_path / "rt")).collect()
    assert rows and all(r["p_saved"] == r["p_loaded"] and 0 <= r["p_saved"] <= 1 for r in rows)


def test_replicas_four_per_title_and_differ(spark, sf, tmp_path):
    rows = modelling.model_replicas(spark, sf, out_dir=str(tmp_path / "rep")).collect()
    per = {}
    for r in rows:
        per.setdefault((r["tconst"], r["split"]), {})[r["replica"]] = r["score"]
    assert all(sorted(v) == [1, 2, 3, 4] for v in per.values())
    assert any(len(set(v.values())) > 1 for v in per.values())


def test_out_of_fold_scores(spark, sf):
    oof = modelling.stacked_classifier(spark, sf)
    docs = modelling.labelled_docs(spark, sf)
    rows = oof.join(docs, "tconst").collect()
    assert len(rows) == docs.count() == oof.select("tconst").distinct().count()
    assert {r["fold"] for r in rows} <= {1, 2, 3, 4, 5}
    acc = sum((r["oof_score"] > 0.5) == r["label"] for r in rows) / len(rows)
    assert acc > _majority(r["label"] for r in rows)


def test_leaderboard_laws(spark, sf):
    rows = modelling.model_leaderboard(spark, sf).collect()
    assert {r["model"] for r in rows} == {"logistic", "linear_svm", "naive_bayes", "decision_tree", "random_forest", "boosted_trees"}
    assert len({r["n_test"] for r in rows}) == 1
    assert all(0 <= r[k] <= 1 for r in rows for k in ("accuracy", "balanced_accuracy", "f1"))
    assert max(r["accuracy"] for r in rows) > 0.5


def test_blended_submission_laws(spark, sf, tmp_path):
    out = submissions.blended_submission(spark, sf, out_dir=str(tmp_path / "b"))
    rows = out.collect()
    lines = spark.read.parquet(f"{sf}/movies.parquet").where(~F.col("source_file").startswith("train-")).select("source_file", "_c0").distinct().count()
    assert len(rows) == lines
    assert all(0 <= r["blend"] <= 1 and (r["prediction"] == "True") == (r["blend"] > 0.5) for r in rows)
    files = spark.read.text(str(tmp_path / "b" / "submission")).collect()
    assert len(files) == lines and {r["value"] for r in files} <= {"True", "False"}


def test_end_to_end_resumes_from_finished_stages(spark, sf, tmp_path):
    import shutil

    first = str(tmp_path / "run1")
    a = {(r["source_file"], r["_c0"]): (r["blend"], r["prediction"]) for r in submissions.end_to_end_submission(spark, sf, first).collect()}
    # Simulate a stop after the first stages: a new run folder holding only their tables.
    second = tmp_path / "run2"
    second.mkdir()
    for stage in ["enrichment", "features", "replica_scores"]:
        shutil.copytree(f"{first}/{stage}", second / stage)
    b = {(r["source_file"], r["_c0"]): (r["blend"], r["prediction"]) for r in submissions.end_to_end_submission(spark, sf, str(second)).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k][0] - b[k][0]) < 1e-9 and a[k][1] == b[k][1] for k in a)


def test_numeric_baseline_values(spark, sf, tmp_path):
    rows = submissions.numeric_baseline_submission(spark, sf, out_dir=str(tmp_path / "nb")).collect()
    assert rows and {r["prediction"] for r in rows} <= {"True", "False"}


def _scoring_lines(spark, sf):
    movies = spark.read.parquet(f"{sf}/movies.parquet").where(~F.col("source_file").startswith("train-"))
    return movies.select("tconst", "source_file", "_c0").distinct()


def test_text_score_prediction_agrees_with_score(spark, sf):
    rows = modelling.text_score(spark, sf).collect()
    want = _scoring_lines(spark, sf).select(
        "tconst", F.when(F.col("source_file").startswith("validation"), "validation").otherwise("test").alias("split")
    ).distinct().count()
    assert len(rows) == want == len({(r["tconst"], r["split"]) for r in rows})
    assert all(0.0 <= r["score"] <= 1.0 and r["prediction"] == int(r["score"] > 0.5) for r in rows)


def test_tabular_score_same_features_same_probability(spark, sf):
    from marquee.plans.modelling import TREE_FEATURES, feature_lines

    scored = modelling.tabular_score(spark, sf)
    rows = scored.collect()
    assert len(rows) == _scoring_lines(spark, sf).count() == len({(r["source_file"], r["_c0"]) for r in rows})
    assert all(0.0 <= r["probability"] <= 1.0 and r["prediction"] == (r["probability"] > 0.5) for r in rows)
    feats = feature_lines(spark, sf).select("source_file", "_c0", F.array(*[F.col(c).cast("double") for c in TREE_FEATURES]).alias("x"))
    per_vector = scored.join(feats, ["source_file", "_c0"]).groupBy("x").agg(F.countDistinct("probability").alias("n"))
    assert per_vector.where("n > 1").count() == 0


def test_score_calibration_laws(spark, sf):
    rows = modelling.score_calibration(spark, sf).collect()
    assert {r["model"] for r in rows} == {"text", "boosted_trees"}
    assert all(1 <= r["bin"] <= 10 and r["n"] > 0 for r in rows)
    assert all(0 <= r["positive_rate"] <= 1 and (r["bin"] - 1) / 10 <= r["mean_probability"] <= r["bin"] / 10 for r in rows)
    hold_lines = modelling.gbt_classifier(spark, sf).count()
    assert sum(r["n"] for r in rows if r["model"] == "boosted_trees") == hold_lines


def test_holdout_refit_uses_every_labelled_line(spark, sf, tmp_path):
    stages = {r["stage"]: r for r in modelling.holdout_refit(spark, sf, str(tmp_path / "refit")).collect()}
    lines = distinct_lines(spark.read.parquet(f"{sf}/movies.parquet")).where("source_file like 'train-%' and label is not null")
    n, positive = lines.count(), lines.where("label").count()
    assert stages["refit"]["n_train"] == n == stages["holdout"]["n_train"] + stages["holdout"]["n_eval"]
    assert stages["holdout"]["accuracy"] > max(positive, n - positive) / n
    assert (tmp_path / "refit" / "stages").is_dir()

"""Classification metrics over any (label, prediction[, probability]) table, as aggregates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = [False, True]


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, correct, accuracy (NULL when there are no rows)."""
    hit = (F.col(label) == F.col(prediction)).cast("int")
    return df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(hit), F.lit(0)).cast("bigint").alias("correct")).select(
        "n", "correct", F.try_divide(F.col("correct").cast("double"), F.col("n").cast("double")).alias("accuracy")
    )


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction", classes=CLASSES) -> DataFrame:
    """Counts per (label, predicted) pair; every pair of the class grid appears, empty ones with 0."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], f"label boolean, predicted boolean")
    counts = df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["label", "predicted"], "left").select("label", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction", classes=CLASSES) -> DataFrame:
    """Precision, recall, F1 and support per class, then macro and weighted averages and accuracy.

    A ratio with a zero denominator is 0, never an error.  All figures come from
    one aggregate of the confusion counts.
    """
    y, p = F.col(label), F.col(prediction)
    aggs = [F.count(F.lit(1)).alias("total"), F.count_if(y == p).alias("hits")]
    for i, c in enumerate(classes):
        aggs += [
            F.count_if((y == F.lit(c)) & (p == F.lit(c))).alias(f"tp{i}"),
            F.count_if(p == F.lit(c)).alias(f"pp{i}"),
            F.count_if(y == F.lit(c)).alias(f"sup{i}"),
        ]
    stats = df.agg(*aggs)
    rows = []
    per = []
    for i, c in enumerate(classes):
        prec = _ratio(F.col(f"tp{i}"), F.col(f"pp{i}"))
        rec = _ratio(F.col(f"tp{i}"), F.col(f"sup{i}"))
        f1 = _ratio(F.lit(2.0) * prec * rec, prec + rec)
        per.append((prec, rec, f1, F.col(f"sup{i}")))
        rows.append(F.struct(F.lit(str(c)).alias("row_name"), prec.alias("precision"), rec.alias("recall"), f1.alias("f1"), F.col(f"sup{i}").cast("bigint").alias("support")))
    k = float(len(classes))
    total = F.col("total")
    macro = [reduce(lambda a, b: a + b, [x[j] for x in per]) / F.lit(k) for j in range(3)]
    weighted = [_ratio(reduce(lambda a, b: a + b, [x[j] * x[3] for x in per]), total) for j in range(3)]
    rows.append(F.struct(F.lit("macro avg").alias("row_name"), macro[0].alias("precision"), macro[1].alias("recall"), macro[2].alias("f1"), total.cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("row_name"), weighted[0].alias("precision"), weighted[1].alias("recall"), weighted[2].alias("f1"), total.cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("accuracy").alias("row_name"), F.lit(None).cast("double").alias("precision"), F.lit(None).cast("double").alias("recall"), _ratio(F.col("hits"), total).alias("f1"), total.cast("bigint").alias("support")))
    return stats.select(F.inline(F.array(*rows)))


def log_loss(df: DataFrame, model: str = "model", y: str = "y", p: str = "p", eps: float = 1e-15) -> DataFrame:
    """Per model: rows, mean cross-entropy over rows with clipped probabilities, accuracy of p > 0.5."""
    pc = F.greatest(F.lit(eps), F.least(F.lit(1.0 - eps), F.col(p).cast("double")))
    yy = F.col(y).cast("double")
    loss = -(yy * F.ln(pc) + (F.lit(1.0) - yy) * F.ln(F.lit(1.0) - pc))
    hit = ((F.col(p) > 0.5) == (F.col(y).cast("int") == 1)).cast("double")
    return df.groupBy(model).agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("loss"), F.avg(hit).alias("accuracy"))


def threshold_label(p: str = "p", cutoff: float = 0.89):
    """Positive when the probability reaches the cut-off (equal counts as positive)."""
    return F.col(p) >= F.lit(cutoff)


def balanced_accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy, balanced accuracy (mean recall of both classes), weighted F1 and n in one row."""
    rep = classification_report(df, label, prediction)
    wide = rep.groupBy().pivot("row_name", ["False", "True", "weighted avg", "accuracy"]).agg(
        F.first(F.struct("precision", "recall", "f1", "support"))
    )
    return wide.select(
        F.col("accuracy")["f1"].alias("accuracy"),
        ((F.col("False")["recall"] + F.col("True")["recall"]) / 2).alias("balanced_accuracy"),
        F.col("`weighted avg`")["f1"].alias("f1"),
        F.col("accuracy")["support"].alias("n_test"),
    )


def calibration(df: DataFrame, model: str = "model", y: str = "y", p: str = "p", bins: int = 10) -> DataFrame:
    """Per model and equal-width probability bin: rows, mean predicted probability, observed positive rate.

    Bin b (1 to ``bins``) holds probabilities in [(b - 1) / bins, b / bins); the
    last bin also holds 1.0.  Rows with a NULL probability or label are left
    out, and bins without rows are absent.  A well-calibrated model has
    ``mean_probability`` close to ``positive_rate`` in every bin.
    """
    scored = df.where(F.col(p).isNotNull() & F.col(y).isNotNull())
    b = F.least(F.floor(F.col(p).cast("double") * F.lit(bins)).cast("int") + F.lit(1), F.lit(bins))
    return scored.groupBy(F.col(model), b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(p).cast("double")).alias("mean_probability"),
        F.avg(F.col(y).cast("double")).alias("positive_rate"),
    )

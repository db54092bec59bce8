"""Classification metrics of scored rows (label, prediction), as small DataFrames."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(scored: DataFrame) -> DataFrame:
    """(n, accuracy)."""
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """(actual, predicted, n) for all four cells, empty cells included."""
    cells = scored.agg(*[
        F.count_if((F.col("label") == a) & (F.col("prediction") == p)).alias(f"c{a}{p}")
        for a in (0, 1) for p in (0, 1)])
    return cells.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(f"c{a}{p}").alias("n"))
        for a in (0, 1) for p in (0, 1)])).alias("s")).select(
        F.col("s.actual").cast("int").alias("actual"), F.col("s.predicted").cast("int").alias("predicted"),
        F.col("s.n").cast("bigint").alias("n"))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(scored: DataFrame, positive: str = "top30", negative: str = "rest") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted rows.

    Any 0/0 ratio is 0.  Class 1 is the positive (top finisher) class.
    """
    c = scored.agg(
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("fp"),
        F.count_if((F.col("label") == 1) & (F.col("prediction") == 0)).alias("fn"),
        F.count_if((F.col("label") == 0) & (F.col("prediction") == 0)).alias("tn"))
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    n = tp + fp + fn + tn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1 = _ratio(2 * p1 * r1, p1 + r1)
    f1_0 = _ratio(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    acc = _ratio(tp + tn, n)

    def w(a, b):
        return _ratio(a * s1 + b * s0, n)
    def row(name, precision, recall, f1, support):
        return F.struct(F.lit(name).alias("class"), precision.alias("precision"),
                        recall.alias("recall"), f1.alias("f1"), support.alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row(positive, p1, r1, f1_1, s1),
        row(negative, p0, r0, f1_0, s0),
        row("accuracy", none, none, acc, n),
        row("macro avg", (p1 + p0) / 2, (r1 + r0) / 2, (f1_1 + f1_0) / 2, n),
        row("weighted avg", w(p1, p0), w(r1, r0), w(f1_1, f1_0), n))
    return c.select(F.explode(rows).alias("r")).select(
        F.col("r.class").alias("class"), F.col("r.precision").alias("precision"),
        F.col("r.recall").alias("recall"), F.col("r.f1").alias("f1"),
        F.col("r.support").cast("bigint").alias("support"))


def precision_against_target(scored: DataFrame, positive: str, target: float) -> DataFrame:
    """(precision, recall, auc, target, meets_target) of the positive class; ``scored`` has ``p1``."""
    auc = BinaryClassificationEvaluator(rawPredictionCol="p1", labelCol="_label").evaluate(
        scored.withColumn("_label", F.col("label").cast("double")))
    return classification_report(scored, positive).where(F.col("class") == positive).select(
        "precision", "recall", F.lit(float(auc)).alias("auc"), F.lit(target).alias("target"),
        (F.col("precision") >= target).alias("meets_target"))

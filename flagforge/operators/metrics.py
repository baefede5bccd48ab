"""Evaluation of scored rows ``(by..., label, score[, prediction])``.

Curve metrics share one table: rows grouped by distinct score, with positives and negatives
per score, and running totals in descending score order (``tp``, ``fp``). Running totals are
computed per ordered bucket of scores (see ``functions.ordered``), so a model group with many
distinct scores is never sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagforge.functions.ordered import running_totals
from flagforge.functions.stats import ratio_or_zero, safe_ratio

DEFAULT_CUT = 0.5


def with_prediction(scored: DataFrame, score: str = "score", cut: float = DEFAULT_CUT) -> DataFrame:
    """prediction = 1 when score > cut, else 0."""
    return scored.withColumn("prediction", (F.col(score) > F.lit(cut)).cast("int"))


def confusion_cells(label: Column, prediction: Column) -> list[Column]:
    return [F.count_if((label == 0) & (prediction == 0)).alias("tn"),
            F.count_if((label == 0) & (prediction == 1)).alias("fp"),
            F.count_if((label == 1) & (prediction == 0)).alias("fn"),
            F.count_if((label == 1) & (prediction == 1)).alias("tp")]


def confusion_matrix(scored: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    return scored.groupBy(*by).agg(*confusion_cells(F.col(label), F.col(prediction)))


def rates(cm: DataFrame) -> DataFrame:
    """Accuracy, balanced accuracy, precision, recall and F1 from confusion cells (0 for 0/0)."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    tpr = ratio_or_zero(tp, tp + fn)
    tnr = ratio_or_zero(tn, tn + fp)
    return cm.select(
        "*", ratio_or_zero(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        ((tpr + tnr) / 2).alias("balanced_acc"), ratio_or_zero(tp, tp + fp).alias("precision"),
        tpr.alias("recall"), ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"))


def accuracy(scored: DataFrame, by: list[str], label: str = "label") -> DataFrame:
    return rates(confusion_matrix(scored, by, label)).select(*by, "accuracy", "balanced_acc")


def precision_recall_f1(scored: DataFrame, by: list[str], label: str = "label") -> DataFrame:
    return rates(confusion_matrix(scored, by, label)).select(*by, "precision", "recall", "f1")


def classification_report(scored: DataFrame, by: list[str], label: str = "label") -> DataFrame:
    """Per class precision, recall, F1 and support; accuracy, macro and weighted rows."""
    cm = confusion_matrix(scored, by, label)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)

    def f1(p: Column, r: Column) -> Column:
        return ratio_or_zero(2 * p * r, p + r)

    s0, s1 = (tn + fp), (tp + fn)
    acc = ratio_or_zero(tp + tn, n)

    def entry(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(F.lit(name).alias("entry"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("long").alias("support"))

    w0, w1 = safe_ratio(s0, n), safe_ratio(s1, n)
    entries = F.array(
        entry("0", p0, r0, f1(p0, r0), s0), entry("1", p1, r1, f1(p1, r1), s1),
        entry("accuracy", acc, acc, acc, n),
        entry("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1(p0, r0) + f1(p1, r1)) / 2, n),
        entry("weighted avg", F.coalesce(w0 * p0 + w1 * p1, F.lit(0.0)), F.coalesce(w0 * r0 + w1 * r1, F.lit(0.0)),
              F.coalesce(w0 * f1(p0, r0) + w1 * f1(p1, r1), F.lit(0.0)), n))
    return cm.select(*by, F.inline(entries))


def score_table(scored: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """One row per (group, distinct score): ``pos``, ``neg`` at that score, running ``tp``, ``fp``
    over scores >= it, its 1-based ``rank`` in descending order, and group totals ``P``, ``N``."""
    per = scored.groupBy(*by, score).agg(F.count_if(F.col(label) == 1).alias("pos"),
                                         F.count_if(F.col(label) == 0).alias("neg"))
    per = per.withColumn("_desc", -F.col(score)).withColumn("_one", F.lit(1).cast("long"))
    r = running_totals(per, by, ["_desc"], ["pos", "neg", "_one"], prefix="cum_")
    totals = per.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    r = r.join(totals, by) if by else r.crossJoin(totals)
    return r.select(*by, F.col(score).alias("threshold"), "pos", "neg", F.col("cum_pos").alias("tp"),
                    F.col("cum_neg").alias("fp"), F.col("cum__one").alias("rank"), "P", "N")


def roc_points(table: DataFrame, by: list[str], drop_intermediate: bool = True) -> DataFrame:
    """ROC points per group with both classes: one per distinct score, interior collinear points
    dropped (the next score adds the same positives and negatives), plus the (+inf, 0, 0) start."""
    t = table.filter((F.col("P") > 0) & (F.col("N") > 0))
    if drop_intermediate:
        nxt = t.select(*by, (F.col("rank") - 1).alias("rank"), F.col("pos").alias("_npos"),
                       F.col("neg").alias("_nneg"))
        t = t.join(nxt, by + ["rank"], "left")
        collinear = (F.col("_npos") == F.col("pos")) & (F.col("_nneg") == F.col("neg")) & (F.col("rank") > 1)
        t = t.filter(~F.coalesce(collinear, F.lit(False))).drop("_npos", "_nneg")
    start = (t.select(*by, "P", "N").dropDuplicates(by)
             .select(*by, F.lit(float("inf")).alias("threshold"), F.lit(0).cast("long").alias("tp"),
                     F.lit(0).cast("long").alias("fp"), "P", "N"))
    pts = t.select(*by, "threshold", "tp", "fp", "P", "N").unionByName(start)
    return pts


def roc_curve(table: DataFrame, by: list[str]) -> DataFrame:
    pts = roc_points(table, by)
    return pts.select(*by, "threshold", (F.col("fp") / F.col("N")).alias("fpr"), (F.col("tp") / F.col("P")).alias("tpr"))


def roc_auc(table: DataFrame, by: list[str]) -> DataFrame:
    """P(positive scores above negative), ties counting one half; NULL for a one-class group."""
    area = F.sum(F.col("neg") * ((F.col("tp") - F.col("pos")) + F.col("pos") / 2.0))
    g = table.groupBy(*by).agg(area.alias("_a"), F.first("P").alias("P"), F.first("N").alias("N"))
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    return g.select(*by, F.when(ok, F.col("_a") / (F.col("P").cast("double") * F.col("N"))).alias("roc_auc"))


def average_precision(table: DataFrame, by: list[str]) -> DataFrame:
    """Sum over distinct scores of (recall step) * precision; NULL without positives."""
    term = (F.col("pos") / F.col("P")) * (F.col("tp") / (F.col("tp") + F.col("fp")))
    g = table.groupBy(*by).agg(F.sum(F.when(F.col("pos") > 0, term).otherwise(0.0)).alias("_ap"),
                               F.first("P").alias("P"))
    return g.select(*by, F.when(F.col("P") > 0, F.col("_ap")).alias("pr_auc"))


def pr_curve(table: DataFrame, by: list[str]) -> DataFrame:
    t = table.filter(F.col("P") > 0)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.col("tp") / F.col("P")
    return t.select(*by, "threshold", precision.alias("precision"), recall.alias("recall")).withColumn(
        "f1", 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(1e-10)))


def best_f1_threshold(curve: DataFrame, by: list[str]) -> DataFrame:
    """Threshold of highest F1 per group; ties go to the lowest threshold."""
    best = F.max_by(F.struct("threshold", "f1"), F.struct(F.col("f1"), -F.col("threshold")))
    return curve.groupBy(*by).agg(best.alias("_b")).select(*by, "_b.threshold", "_b.f1")


def cost_curve(table: DataFrame, by: list[str], c_fn: float = 10, c_fp: float = 1) -> DataFrame:
    pts = roc_points(table, by)
    fn = (F.col("P") - F.col("tp")).cast("long")
    cost = F.lit(c_fn) * fn + F.lit(c_fp) * F.col("fp")
    if float(c_fn).is_integer() and float(c_fp).is_integer():
        cost = cost.cast("long")
    return pts.select(*by, "threshold", fn.alias("fn"), F.col("fp").cast("long").alias("fp"), cost.alias("cost"))


def best_cost_threshold(costs: DataFrame, by: list[str]) -> DataFrame:
    """Threshold of lowest cost per group; ties go to the highest threshold (+inf flags nothing)."""
    best = F.min_by(F.struct("threshold", "cost"), F.struct(F.col("cost"), -F.col("threshold")))
    return costs.groupBy(*by).agg(best.alias("_b")).select(*by, "_b.threshold", "_b.cost")


def apply_threshold(scored: DataFrame, thresholds: DataFrame, by: list[str], label: str = "label",
                    score: str = "score") -> DataFrame:
    """Confusion cells with prediction = score >= the group's threshold."""
    d = scored.join(thresholds.select(*by, "threshold"), by)
    pred = (F.col(score) >= F.col("threshold")).cast("int")
    return d.groupBy(*by, "threshold").agg(*confusion_cells(F.col(label), pred))


def brier_score(scored: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    return scored.groupBy(*by).agg(F.avg((F.col(score) - F.col(label)) ** 2).alias("brier"))


def calibration_bin(score: Column, bins: int = 10) -> Column:
    """Uniform bins on [0, 1], closed on the right (0 in bin 0): inner edges strictly below."""
    edges = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    return F.size(F.filter(edges, lambda e: e < score)).cast("int")


def calibration_curve(scored: DataFrame, by: list[str], bins: int = 10, label: str = "label",
                      score: str = "score") -> DataFrame:
    d = scored.withColumn("bin", calibration_bin(F.col(score), bins))
    return d.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("rows"), F.avg(score).alias("mean_score"),
                                     F.avg(F.col(label).cast("double")).alias("positive_rate"))

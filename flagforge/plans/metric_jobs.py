"""Evaluation, threshold tuning and monitoring jobs over persisted model scores.

Scored rows are the distinct ``model_scores`` rows (a restarted task's repeated rows count
once) with a score; the default prediction is ``score > 0.5``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagforge.operators import metrics as M
from flagforge.operators.drift import ks_statistic
from flagforge.plans.extract_file_jobs import output_folder
from flagforge.sources import delimited as D
from flagforge.session import stage_table
from flagforge.sources import tables as T

GROUP = ["run_id", "model", "iteration"]


def scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = T.model_scores(spark, tables_dir).dropDuplicates(["score_id"]).filter(F.col("score").isNotNull())
    return M.with_prediction(s)


def test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_rows(spark, tables_dir).filter(F.col("split") == "test")


def curve_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.score_table(stage_table(test_rows(spark, tables_dir), "test_scores"), GROUP)


SCORED_CTE = """
sc AS (SELECT DISTINCT * FROM model_scores),
s AS (SELECT run_id, model, iteration, split, label, score, scored_at,
             CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction FROM sc WHERE score IS NOT NULL),
t AS (SELECT * FROM s WHERE split = 'test'),
cm AS (SELECT run_id, model, iteration,
              count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
              count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
              count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
              count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
       FROM t GROUP BY 1, 2, 3),
st AS (SELECT run_id, model, iteration, score AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
              count(*) FILTER (WHERE label = 0) AS neg FROM t GROUP BY 1, 2, 3, 4),
ct AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w AS rank,
              lead(pos) OVER w AS npos, lead(neg) OVER w AS nneg,
              sum(pos) OVER g AS P, sum(neg) OVER g AS N
       FROM st
       WINDOW w AS (PARTITION BY run_id, model, iteration ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING),
              g AS (PARTITION BY run_id, model, iteration)),
roc AS (
  SELECT run_id, model, iteration, threshold, tp, fp, P, N FROM ct
  WHERE P > 0 AND N > 0 AND NOT coalesce(rank > 1 AND npos = pos AND nneg = neg, false)
  UNION ALL
  SELECT DISTINCT run_id, model, iteration, CAST('inf' AS DOUBLE), 0, 0, P, N FROM ct WHERE P > 0 AND N > 0),
prc AS (
  SELECT run_id, model, iteration, threshold, tp / (tp + fp) AS precision, tp / P AS recall
  FROM ct WHERE P > 0),
pr AS (SELECT *, 2 * precision * recall / (precision + recall + 1e-10) AS f1 FROM prc),
bf AS (SELECT run_id, model, iteration, arg_max(threshold, (f1, -threshold)) AS threshold, max(f1) AS f1
       FROM pr GROUP BY 1, 2, 3),
cc AS (SELECT run_id, model, iteration, threshold, CAST(P - tp AS BIGINT) AS fn, CAST(fp AS BIGINT) AS fp,
              CAST(10 * (P - tp) + fp AS BIGINT) AS cost FROM roc),
bc AS (SELECT run_id, model, iteration, arg_min(threshold, (cost, -threshold)) AS threshold, min(cost) AS cost
       FROM cc GROUP BY 1, 2, 3)"""


def _ratio0(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE ({a}) / ({b}) END"


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.confusion_matrix(test_rows(spark, tables_dir), GROUP)


CONFUSION_MATRIX_SQL = f"WITH {SCORED_CTE} SELECT * FROM cm"


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.accuracy(scored_rows(spark, tables_dir), GROUP + ["split"])


ACCURACY_SQL = f"""WITH {SCORED_CTE},
c AS (SELECT run_id, model, iteration, split,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM s GROUP BY 1, 2, 3, 4)
SELECT run_id, model, iteration, split, (tp + tn) / (tp + tn + fp + fn) AS accuracy,
       ({_ratio0('tp', 'tp + fn')} + {_ratio0('tn', 'tn + fp')}) / 2 AS balanced_acc
FROM c
"""


def precision_recall_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.precision_recall_f1(test_rows(spark, tables_dir), GROUP)


PRECISION_RECALL_F1_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, model, iteration, {_ratio0('tp', 'tp + fp')} AS precision, {_ratio0('tp', 'tp + fn')} AS recall,
       {_ratio0('2 * tp', '2 * tp + fp + fn')} AS f1
FROM cm
"""


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.classification_report(test_rows(spark, tables_dir), GROUP)


CLASSIFICATION_REPORT_SQL = f"""WITH {SCORED_CTE},
k AS (SELECT *, tn + fp + fn + tp AS n, {_ratio0('tp', 'tp + fp')} AS p1, {_ratio0('tp', 'tp + fn')} AS r1,
             {_ratio0('tn', 'tn + fn')} AS p0, {_ratio0('tn', 'tn + fp')} AS r0 FROM cm),
f AS (SELECT *, {_ratio0('2 * p0 * r0', 'p0 + r0')} AS f0, {_ratio0('2 * p1 * r1', 'p1 + r1')} AS f1,
             (tp + tn) / n AS acc, (tn + fp) / n AS w0, (tp + fn) / n AS w1 FROM k)
SELECT run_id, model, iteration, '0' AS entry, p0 AS precision, r0 AS recall, f0 AS f1, tn + fp AS support FROM f
UNION ALL SELECT run_id, model, iteration, '1', p1, r1, f1, tp + fn FROM f
UNION ALL SELECT run_id, model, iteration, 'accuracy', acc, acc, acc, n FROM f
UNION ALL SELECT run_id, model, iteration, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT run_id, model, iteration, 'weighted avg', w0 * p0 + w1 * p1, w0 * r0 + w1 * r1, w0 * f0 + w1 * f1, n
FROM f
"""


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.roc_curve(curve_table(spark, tables_dir), GROUP)


ROC_CURVE_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, model, iteration, threshold, fp / N AS fpr, tp / P AS tpr FROM roc
"""


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.roc_auc(curve_table(spark, tables_dir), GROUP)


ROC_AUC_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, model, iteration,
       CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * ((tp - pos) + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc
FROM ct GROUP BY 1, 2, 3
"""


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.average_precision(curve_table(spark, tables_dir), GROUP)


AVERAGE_PRECISION_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, model, iteration,
       CASE WHEN max(P) > 0 THEN sum(CASE WHEN pos > 0 THEN (pos / P) * (tp / (tp + fp)) ELSE 0 END) END AS pr_auc
FROM ct GROUP BY 1, 2, 3
"""


def evaluation_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = stage_table(scored_rows(spark, tables_dir), "scores")
    train = M.accuracy(s.filter(F.col("split") == "train"), GROUP).select(*GROUP, F.col("accuracy").alias("train_accuracy"))
    test = M.rates(M.confusion_matrix(s.filter(F.col("split") == "test"), GROUP))
    table = M.score_table(s.filter(F.col("split") == "test"), GROUP)
    d = (test.join(train, GROUP, "left").join(M.roc_auc(table, GROUP), GROUP, "left")
         .join(M.average_precision(table, GROUP), GROUP, "left"))
    return d.select(*GROUP, "train_accuracy", F.col("accuracy").alias("test_accuracy"), "roc_auc", "precision",
                    "recall", "pr_auc", "f1", "balanced_acc")


def evaluate_model(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One result row per stored model and iteration; also written as ',' CSV with a header."""
    result = evaluation_table(spark, tables_dir)
    out = os.path.join(output_folder(spark, "evaluation", output_dir), "results")
    D.write_delimited(result.coalesce(1), out, sep=",")
    return D.read_delimited(spark, out, sep=",", schema=result.schema)


EVALUATE_MODEL_SQL = f"""WITH {SCORED_CTE},
tr AS (SELECT run_id, model, iteration, count(*) FILTER (WHERE label = prediction) / count(*) AS train_accuracy
       FROM s WHERE split = 'train' GROUP BY 1, 2, 3),
auc AS (SELECT run_id, model, iteration,
          CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * ((tp - pos) + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc,
          CASE WHEN max(P) > 0 THEN sum(CASE WHEN pos > 0 THEN (pos / P) * (tp / (tp + fp)) ELSE 0 END) END AS pr_auc
        FROM ct GROUP BY 1, 2, 3)
SELECT cm.run_id, cm.model, cm.iteration, tr.train_accuracy, (tp + tn) / (tp + tn + fp + fn) AS test_accuracy,
       auc.roc_auc, {_ratio0('tp', 'tp + fp')} AS precision, {_ratio0('tp', 'tp + fn')} AS recall, auc.pr_auc,
       {_ratio0('2 * tp', '2 * tp + fp + fn')} AS f1,
       ({_ratio0('tp', 'tp + fn')} + {_ratio0('tn', 'tn + fp')}) / 2 AS balanced_acc
FROM cm LEFT JOIN tr USING (run_id, model, iteration) LEFT JOIN auc USING (run_id, model, iteration)
"""


def brier_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.brier_score(test_rows(spark, tables_dir), GROUP)


BRIER_SCORE_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, model, iteration, avg((score - label) * (score - label)) AS brier FROM t GROUP BY 1, 2, 3
"""


def calibration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.calibration_curve(test_rows(spark, tables_dir), GROUP)


CALIBRATION_CURVE_SQL = f"""WITH {SCORED_CTE},
b AS (SELECT *, CAST(len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9], lambda e: e < score)) AS INTEGER)
             AS bin FROM t)
SELECT run_id, model, iteration, bin, count(*) AS rows, avg(score) AS mean_score, avg(label) AS positive_rate
FROM b GROUP BY 1, 2, 3, 4
"""


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.pr_curve(curve_table(spark, tables_dir), GROUP)


PR_CURVE_SQL = f"WITH {SCORED_CTE} SELECT * FROM pr"


def best_f1_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.best_f1_threshold(M.pr_curve(curve_table(spark, tables_dir), GROUP), GROUP)


BEST_F1_THRESHOLD_SQL = f"WITH {SCORED_CTE} SELECT * FROM bf"


def cost_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.cost_curve(curve_table(spark, tables_dir), GROUP)


COST_CURVE_SQL = f"WITH {SCORED_CTE} SELECT * FROM cc"


def best_cost_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.best_cost_threshold(M.cost_curve(curve_table(spark, tables_dir), GROUP), GROUP)


BEST_COST_THRESHOLD_SQL = f"WITH {SCORED_CTE} SELECT * FROM bc"


def apply_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = stage_table(test_rows(spark, tables_dir), "test_scores")
    best = M.best_f1_threshold(M.pr_curve(M.score_table(t, GROUP), GROUP), GROUP)
    return M.apply_threshold(t, best, GROUP)


APPLY_THRESHOLD_SQL = f"""WITH {SCORED_CTE}
SELECT t.run_id, t.model, t.iteration, bf.threshold,
       count(*) FILTER (WHERE label = 0 AND score < bf.threshold) AS tn,
       count(*) FILTER (WHERE label = 0 AND score >= bf.threshold) AS fp,
       count(*) FILTER (WHERE label = 1 AND score < bf.threshold) AS fn,
       count(*) FILTER (WHERE label = 1 AND score >= bf.threshold) AS tp
FROM t JOIN bf USING (run_id, model, iteration) GROUP BY 1, 2, 3, 4
"""


def threshold_tuning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics at the default cut, the best-F1 threshold and the lowest-cost threshold."""
    t = stage_table(test_rows(spark, tables_dir), "test_scores")
    table = stage_table(M.score_table(t, GROUP), "score_curve")
    best_f1 = M.best_f1_threshold(M.pr_curve(table, GROUP), GROUP).select(*GROUP, "threshold",
                                                                         F.lit("best_f1").alias("rule"))
    best_cost = M.best_cost_threshold(M.cost_curve(table, GROUP), GROUP).select(*GROUP, "threshold",
                                                                               F.lit("min_cost").alias("rule"))
    default = M.confusion_matrix(t, GROUP).select(*GROUP, F.lit(0.5).alias("threshold"),
                                                 F.lit("default").alias("rule"), "tn", "fp", "fn", "tp")
    rules = best_f1.unionByName(best_cost)
    d = t.join(rules, GROUP)
    pred = (F.col("score") >= F.col("threshold")).cast("int")
    tuned = d.groupBy(*GROUP, "rule", "threshold").agg(*M.confusion_cells(F.col("label"), pred))
    r = M.rates(default.unionByName(tuned))
    return r.select(*GROUP, "rule", "threshold", "precision", "recall", "f1",
                    (10 * F.col("fn") + F.col("fp")).cast("long").alias("cost"))


THRESHOLD_TUNING_REPORT_SQL = f"""WITH {SCORED_CTE},
rules AS (SELECT run_id, model, iteration, 'best_f1' AS rule, threshold FROM bf
          UNION ALL SELECT run_id, model, iteration, 'min_cost', threshold FROM bc),
c AS (
  SELECT run_id, model, iteration, 'default' AS rule, 0.5 AS threshold, tn, fp, fn, tp FROM cm
  UNION ALL
  SELECT t.run_id, t.model, t.iteration, r.rule, r.threshold,
         count(*) FILTER (WHERE label = 0 AND score < r.threshold), count(*) FILTER (WHERE label = 0 AND score >= r.threshold),
         count(*) FILTER (WHERE label = 1 AND score < r.threshold), count(*) FILTER (WHERE label = 1 AND score >= r.threshold)
  FROM t JOIN rules r USING (run_id, model, iteration) GROUP BY 1, 2, 3, 4, 5)
SELECT run_id, model, iteration, rule, threshold, {_ratio0('tp', 'tp + fp')} AS precision,
       {_ratio0('tp', 'tp + fn')} AS recall, {_ratio0('2 * tp', '2 * tp + fp + fn')} AS f1,
       CAST(10 * fn + fp AS BIGINT) AS cost
FROM c
"""


def score_monitoring_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scoring run and model, pooled over iterations: rows, positive rate, mean score,
    ROC AUC and Brier score."""
    t = stage_table(test_rows(spark, tables_dir), "test_scores")
    by = ["run_id", "model"]
    base = t.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col("label").cast("double")).alias("positive_rate"),
                              F.avg("score").alias("mean_score"),
                              F.avg((F.col("score") - F.col("label")) ** 2).alias("brier"))
    runs = T.model_scores(spark, tables_dir).groupBy("run_id")
    month = runs.agg(F.date_trunc("month", F.min("scored_at")).cast("timestamp_ntz").alias("scored_month"))
    auc = M.roc_auc(M.score_table(t, by), by)
    d = base.join(month, "run_id").join(auc, by, "left")
    return d.select("run_id", "model", "scored_month", "rows", "positive_rate", "mean_score", "roc_auc", "brier")


SCORE_MONITORING_BY_RUN_SQL = f"""WITH {SCORED_CTE},
st2 AS (SELECT run_id, model, score AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
               count(*) FILTER (WHERE label = 0) AS neg FROM t GROUP BY 1, 2, 3),
ct2 AS (SELECT *, sum(pos) OVER w AS tp, sum(pos) OVER g AS P, sum(neg) OVER g AS N FROM st2
        WINDOW w AS (PARTITION BY run_id, model ORDER BY threshold DESC ROWS UNBOUNDED PRECEDING),
               g AS (PARTITION BY run_id, model)),
auc AS (SELECT run_id, model,
          CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * ((tp - pos) + pos / 2.0)) / (max(P) * max(N)) END AS roc_auc
        FROM ct2 GROUP BY 1, 2),
mon AS (SELECT run_id, date_trunc('month', min(scored_at)) AS scored_month FROM sc GROUP BY 1)
SELECT run_id, model, scored_month, count(*) AS rows, avg(label) AS positive_rate, avg(score) AS mean_score,
       any_value(auc.roc_auc) AS roc_auc, avg((score - label) * (score - label)) AS brier
FROM t JOIN mon USING (run_id) LEFT JOIN auc USING (run_id, model)
GROUP BY run_id, model, scored_month
"""


def score_drift_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KS drift of each model's test scores between the earliest run (by its first scoring
    time) and every later run."""
    t = stage_table(test_rows(spark, tables_dir), "test_scores")
    base_run = T.model_scores(spark, tables_dir).groupBy("run_id").agg(F.min("scored_at").alias("_first")).agg(
        F.min_by("run_id", "_first").alias("_base"))
    d = t.crossJoin(F.broadcast(base_run))
    base = d.filter(F.col("run_id") == F.col("_base")).select("model", F.col("score").alias("x"), F.lit(0).alias("_side"))
    others = d.filter(F.col("run_id") != F.col("_base")).select("model", "run_id").distinct()
    cur = d.filter(F.col("run_id") != F.col("_base")).select("model", "run_id", F.col("score").alias("x"),
                                                            F.lit(1).alias("_side"))
    # Each later run is compared with the base run of the same model.
    long = base.join(others, "model").select("model", "run_id", "x", "_side").unionByName(cur)
    ks = ks_statistic(long, ["model", "run_id"])
    return ks.select("model", "run_id", "statistic", "p_value", (F.col("p_value") < 0.05).alias("drift_flag"))

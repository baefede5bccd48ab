import math

import pytest
from pyspark.sql import functions as F
from flagforge.functions.masks import md5_token, vin_token_keep_evidence
from flagforge.operators import metrics as M
from flagforge.sources import extract_lines as X

SCORES = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 0), (0.5, 1), (0.3, 0), (0.1, 0), (0.1, 0)]


@pytest.fixture
def scored(spark):
    df = spark.createDataFrame(SCORES, "score double, label int").withColumn("g", F.lit(1))
    return M.with_prediction(df)


def test_curve_metrics(scored):
    table = M.score_table(scored, ["g"])
    assert M.roc_auc(table, ["g"]).first()["roc_auc"] == pytest.approx(0.833333, abs=1e-6)
    assert M.average_precision(table, ["g"]).first()["pr_auc"] == pytest.approx(0.755556, abs=1e-6)
    assert M.brier_score(scored, ["g"]).first()["brier"] == pytest.approx(0.17625)
    best = M.best_f1_threshold(M.pr_curve(table, ["g"]), ["g"]).first()
    assert (best["threshold"], round(best["f1"], 6)) == (0.5, 0.75)
    cost = M.best_cost_threshold(M.cost_curve(table, ["g"]), ["g"]).first()
    assert (cost["threshold"], cost["cost"]) == (0.5, 2)


def test_roc_points_drop_collinear(spark):
    rows = [(0.9, 1), (0.8, 1), (0.7, 1), (0.2, 0)]
    df = spark.createDataFrame(rows, "score double, label int").withColumn("g", F.lit(1))
    pts = sorted(r["threshold"] for r in M.roc_curve(M.score_table(df, ["g"]), ["g"]).collect())
    assert pts == [0.2, 0.7, 0.9, math.inf]


def test_one_class_group_has_no_auc(spark):
    df = spark.createDataFrame([(0.2, 0), (0.3, 0)], "score double, label int").withColumn("g", F.lit(1))
    t = M.score_table(df, ["g"])
    assert M.roc_auc(t, ["g"]).first()["roc_auc"] is None
    assert M.roc_curve(t, ["g"]).count() == 0


def test_calibration_bins(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,)], "score double")
    assert [r[0] for r in df.select(M.calibration_bin(F.col("score"))).collect()] == [0, 4, 9]


def test_masks(spark):
    df = spark.createDataFrame([("C1", None), (None, None)], "c string, w string")
    got = [r[0] for r in df.select(md5_token(F.col("c"))).collect()]
    assert got == ["a2ddc2db4xyddc2db469z", None]
    v = spark.createDataFrame([("1ABCD23EFGO456789", "Warning Prio 2/VIN holds the letters I, O or Q"),
                               ("1ABCD23EFGO456789", None)], "v string, w string")
    got = [r[0] for r in v.select(vin_token_keep_evidence(F.col("v"), F.col("w"))).collect()]
    assert got == ["a048cd9abO48cd9abbez", "a048cd9abxy48cd9abbez"]


def test_csv_lines_are_padded_and_dropped(spark):
    # made-up extract file lines for the test
    lines = spark.createDataFrame([("f", 1, "a;b;c"), ("f", 2, "1;NA;x"), ("f", 3, "2;y"), ("f", 4, "3;p;q;r"),
                                   ("f", 5, '4;;"z;""q"""')], "file_name string, line_number int, line string")
    got = X.merged_text(lines, ["a", "b", "c"]).orderBy("line_number").collect()
    assert [(r["a"], r["b"], r["c"]) for r in got] == [("1", None, "x"), ("2", "y", None), ("4", None, 'z;"q"')]
    bad = X.bad_lines(lines).orderBy("line_number").collect()
    assert [(r["line_number"], r["action"]) for r in bad] == [(3, "padded"), (4, "dropped")]


def test_dates(spark):
    df = spark.createDataFrame([("2024-01-31",), ("junk",), (None,), ("2024-13-01",), ("2024-01-31 10:00:00",),
                                ("31.12.2024",)], "t string")
    got = [r[0] for r in df.select(X.parse_timestamp(F.col("t"))).collect()]
    assert got[0] is not None and got[4] is not None
    assert got[1] is None and got[2] is None and got[3] is None and got[5] is None

"""Statistics recomputed from class counts and confusion matrices of two earlier training runs
(50,550 and 5,055 rows), compared with the values those runs reported."""

import pytest
from pyspark.sql import functions as F
from flagforge.operators import metrics as M

RUNS = [
    # negatives, positives, ratio, prevalence, wilson low, wilson high, standard error
    (50215, 335, 149.8955223880597, 0.006627101879327399, 0.0059563230214087805, 0.007372861059875738,
     0.000360875498778133),
    (5021, 34, 147.6764705882353, 0.006726013847675569, 0.004817300212341197, 0.009383868060175026,
     0.0011496160788123943),
]

MATRICES = [
    # tn, fp, fn, tp, accuracy, precision, recall, f1, balanced accuracy
    (10043, 0, 67, 0, 0.993373, 0.0, 0.0, 0.0, 0.5),
    (10029, 14, 66, 1, 0.992087, 0.066667, 0.014925, 0.024390, 0.506766),
    (9871, 172, 58, 9, 0.977250, 0.049724, 0.134328, 0.072581, 0.558601),
    (9872, 171, 58, 9, 0.977349, 0.05, 0.134328, 0.072874, 0.558651),
]


def _labels(spark, neg, pos):
    return spark.range(neg + pos).select((F.col("id") >= neg).cast("int").alias("y"), F.lit("all").alias("g"))


@pytest.mark.parametrize("m", MATRICES)
def test_metrics_from_confusion_matrix(spark, m):
    tn, fp, fn, tp, acc, prec, rec, f1, bal = m
    cm = spark.createDataFrame([("x", tn, fp, fn, tp)], "g string, tn long, fp long, fn long, tp long")
    r = M.rates(cm).first()
    assert r["accuracy"] == pytest.approx(acc, abs=5e-7)
    assert r["precision"] == pytest.approx(prec, abs=5e-7)
    assert r["recall"] == pytest.approx(rec, abs=5e-7)
    assert r["f1"] == pytest.approx(f1, abs=5e-7)
    assert r["balanced_acc"] == pytest.approx(bal, abs=5e-7)

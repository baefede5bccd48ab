import os

import pytest

from flagforge.plans import drift_jobs as DJ
from flagforge.plans import metric_jobs as MJ
from tests.conftest import data_root
from tests.oracle import assert_same, duck_connection

CASES = [
    (MJ.confusion_matrix, MJ.CONFUSION_MATRIX_SQL),
    (MJ.accuracy, MJ.ACCURACY_SQL),
    (MJ.precision_recall_f1, MJ.PRECISION_RECALL_F1_SQL),
    (MJ.classification_report, MJ.CLASSIFICATION_REPORT_SQL),
    (MJ.roc_curve, MJ.ROC_CURVE_SQL),
    (MJ.roc_auc, MJ.ROC_AUC_SQL),
    (MJ.average_precision, MJ.AVERAGE_PRECISION_SQL),
    (MJ.evaluate_model, MJ.EVALUATE_MODEL_SQL),
    (MJ.brier_score, MJ.BRIER_SCORE_SQL),
    (MJ.calibration_curve, MJ.CALIBRATION_CURVE_SQL),
    (MJ.pr_curve, MJ.PR_CURVE_SQL),
    (MJ.best_f1_threshold, MJ.BEST_F1_THRESHOLD_SQL),
    (MJ.cost_curve, MJ.COST_CURVE_SQL),
    (MJ.best_cost_threshold, MJ.BEST_COST_THRESHOLD_SQL),
    (MJ.apply_threshold, MJ.APPLY_THRESHOLD_SQL),
    (MJ.threshold_tuning_report, MJ.THRESHOLD_TUNING_REPORT_SQL),
    (MJ.score_monitoring_by_run, MJ.SCORE_MONITORING_BY_RUN_SQL),
    (DJ.pvalue_histogram, DJ.PVALUE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck_connection(sf_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, job, sql):
    odd = os.path.join(data_root(), "odd")
    assert_same(job(spark, odd), duck_connection(odd), sql)


def test_ks_statistic_matches_sql(spark, sf_dir):
    got = DJ.ks_drift(spark, sf_dir).select("feature", "statistic", "n_base", "n_current")
    assert_same(got, duck_connection(sf_dir), DJ.KS_STATISTIC_SQL)

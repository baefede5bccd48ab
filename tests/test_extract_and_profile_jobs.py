import os

import pytest

from flagforge.plans import extract_file_jobs as XJ
from flagforge.plans import profile_jobs as PJ
from tests.conftest import data_root
from tests.oracle import assert_same, duck_connection

CASES = [
    (XJ.read_extract_csv, XJ.READ_EXTRACT_CSV_SQL),
    (XJ.extract_bad_lines, XJ.EXTRACT_BAD_LINES_SQL),
    (XJ.coerce_reporting_date, XJ.COERCE_REPORTING_DATE_SQL),
    (PJ.table_shape, PJ.TABLE_SHAPE_SQL),
    (PJ.column_profile, PJ.COLUMN_PROFILE_SQL),
    (PJ.constant_columns, PJ.CONSTANT_COLUMNS_SQL),
    (PJ.high_cardinality_columns, PJ.HIGH_CARDINALITY_COLUMNS_SQL),
    (PJ.duplicate_rows, PJ.DUPLICATE_ROWS_SQL),
    (PJ.label_contradictions, PJ.LABEL_CONTRADICTIONS_SQL),
    (PJ.class_imbalance, PJ.CLASS_IMBALANCE_SQL),
    (PJ.prevalence, PJ.PREVALENCE_SQL),
    (PJ.required_sample_size, PJ.REQUIRED_SAMPLE_SIZE_SQL),
    (PJ.wilson_interval, PJ.WILSON_INTERVAL_SQL),
    (PJ.split_distribution, PJ.SPLIT_DISTRIBUTION_SQL),
    (PJ.balanced_weights, PJ.BALANCED_WEIGHTS_SQL),
    (PJ.describe_numeric, PJ.DESCRIBE_NUMERIC_SQL),
    (PJ.missingness_map, PJ.MISSINGNESS_MAP_SQL),
    (PJ.profile_extract_report, PJ.PROFILE_EXTRACT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, job, sql):
    assert_same(job(spark, sf_dir), duck_connection(sf_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, job, sql):
    odd = os.path.join(data_root(), "odd")
    assert_same(job(spark, odd), duck_connection(odd), sql)

import os

import pytest

from flagforge.operators import features as Fe
from flagforge.plans import feature_jobs as FJ
from tests.conftest import data_root
from tests.oracle import assert_same, duck_connection

CASES = [
    (FJ.target_correlation, FJ.TARGET_CORRELATION_SQL),
    (FJ.drop_uninformative, FJ.DROP_UNINFORMATIVE_SQL),
    (FJ.correlation_pairs, FJ.CORRELATION_PAIRS_SQL),
    (FJ.prune_correlated, FJ.PRUNE_CORRELATED_SQL),
    (FJ.impute_median, FJ.IMPUTE_MEDIAN_SQL),
    (FJ.standard_scale, FJ.STANDARD_SCALE_SQL),
    (FJ.impute_mode, FJ.IMPUTE_MODE_SQL),
    (FJ.one_hot_encode, FJ.ONE_HOT_ENCODE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same(job(spark, d), duck_connection(d), sql)


def test_hand_cases(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (4.0, None), (10.0, "b"), (None, None)], "x double, c string")
    med = Fe.medians(df, ["x"]).collect()
    assert med[0]["median"] == 3.0
    s = Fe.scale_stats(spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double"), ["a", "b"])
    got = {r["column"]: (r["mean"], r["scale"]) for r in s.collect()}
    assert got == {"a": (2.0, 1.0), "b": (5.0, 1.0)}
    modes = Fe.modes(spark.createDataFrame([("b",), ("a",)], "c string"), ["c"]).collect()
    assert modes[0]["mode"] == "a"


def test_constant_and_single_valued(spark):
    df = spark.createDataFrame([(1, 1, None), (1, None, None)], "a int, b int, c int")
    dropped = {r["column"] for r in Fe.drop_uninformative(df, leakage=[], keep=[]).collect()}
    assert dropped == {"a", "b"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_select_features_and_layout(spark, folder):
    d = os.path.join(data_root(), folder)
    roles = {r["column"]: r["role"] for r in FJ.select_features(spark, d).collect()}
    assert "anomaly_flag" not in roles and "anomaly_description" not in roles
    assert roles.get("reporting_date") in (None, "ignored")
    layout = FJ.preprocess_features(spark, d).orderBy("position").collect()
    assert [r["position"] for r in layout] == list(range(len(layout)))
    numerics = [r["source"] for r in layout if r["category"] is None]
    assert numerics == [c for c in roles if roles[c] == "numeric"][: len(numerics)]
    cats = [(r["source"], r["category"]) for r in layout if r["category"] is not None]
    for src in {s for s, _ in cats}:
        values = [c for s, c in cats if s == src]
        assert values == sorted(values, key=lambda v: v.encode("utf-8"))

import math
import os

import numpy as np
import pytest
from flagforge.plans import drift_jobs as DJ
from tests.conftest import data_root
from tests.oracle import duck_connection


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prevalence_drift_brute_force(spark, folder):
    d = os.path.join(data_root(), folder)
    con = duck_connection(d)
    want = con.execute("""
        SELECT run_id, iteration, count(*) FILTER (WHERE split = 'train'), count(*) FILTER (WHERE split = 'train' AND label = 1),
               count(*) FILTER (WHERE split = 'test'), count(*) FILTER (WHERE split = 'test' AND label = 1)
        FROM (SELECT DISTINCT * FROM model_scores) WHERE model = 'logistic' GROUP BY 1, 2""").fetchall()
    got = {(r["run_id"], r["iteration"]): r for r in DJ.prevalence_drift(spark, d).collect()}
    for run, it, n1, k1, n2, k2 in want:
        r = got[(run, it)]
        p1, p2, p = k1 / n1, k2 / n2, (k1 + k2) / (n1 + n2)
        den = math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
        if den == 0:
            assert r["z"] is None and r["p_value"] is None
            continue
        z = (p1 - p2) / den
        assert r["z"] == pytest.approx(z, rel=1e-9)
        assert r["p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=1e-9)
        assert r["abs_diff"] == pytest.approx(abs(p1 - p2), abs=1e-12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_report_is_the_smallest_p_values(spark, folder):
    d = os.path.join(data_root(), folder)
    ks = [(r["feature"], r["p_value"]) for r in DJ.ks_drift(spark, d).collect()]
    chi = [(r["feature"], r["p_value"]) for r in DJ.chi2_drift(spark, d).collect()]
    allp = sorted(ks + chi, key=lambda t: (t[1], t[0]))[:10]
    rep = sorted(DJ.drift_report(spark, d).collect(), key=lambda r: r["rank"])
    assert [(r["feature"], r["p_value"]) for r in rep] == allp
    assert all(r["drift_flag"] == (r["p_value"] < 0.05) for r in rep)

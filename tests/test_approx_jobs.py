import os

import pytest

from flagforge.plans import profile_jobs as PJ
from flagforge.plans import warning_jobs as WJ
from flagforge.plans.sql_snippets import PAYLOAD_KEY_SQL, VIN_WARNINGS_SQL
from flagforge.sources.tables import CONTRACT_COLUMNS
from tests.conftest import data_root
from tests.oracle import duck_connection


def _ok(approx, exact):
    return approx == exact if exact <= 100 else abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_column_profile(spark, folder):
    d = os.path.join(data_root(), folder)
    con = duck_connection(d)
    got = {r["column"]: (r["missing"], r["approx_distinct"]) for r in PJ.approx_column_profile(spark, d).collect()}
    assert set(got) == set(CONTRACT_COLUMNS)
    for c in CONTRACT_COLUMNS:
        missing, distinct = con.execute(f"SELECT count(*) - count({c}), count(DISTINCT {c}) FROM contract_history").fetchall()[0]
        assert got[c][0] == missing
        assert _ok(got[c][1], distinct), (c, got[c][1], distinct)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_describe_numeric_rank_error(spark, folder):
    d = os.path.join(data_root(), folder)
    con = duck_connection(d)
    for r in PJ.approx_describe_numeric(spark, d).collect():
        c = r["column"]
        n, mean, mn, mx = con.execute(f"SELECT count({c}), avg({c}), min({c}), max({c}) FROM contract_history").fetchall()[0]
        assert (r["count"], r["min"], r["max"]) == (n, mn, mx)
        assert r["mean"] == pytest.approx(mean, rel=1e-9)
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            below, upto = con.execute(f"SELECT count(*) FILTER (WHERE {c} < {v}), count(*) FILTER (WHERE {c} <= {v}) "
                                      f"FROM contract_history WHERE {c} IS NOT NULL").fetchall()[0]
            target = q * (n - 1)
            assert below - 0.01 * n <= target <= upto + 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_distinct_warned_contracts(spark, folder):
    d = os.path.join(data_root(), folder)
    con = duck_connection(d)
    exact = dict(con.execute(f"""
        SELECT r.table_key, count(DISTINCT {PAYLOAD_KEY_SQL}) FROM dq_log l JOIN entity_registry r
          ON ends_with(l.FwkEntityId, r.table_key || '_pd_contract')
        WHERE l.Description IN {VIN_WARNINGS_SQL} GROUP BY 1""").fetchall())
    got = {r["table_key"]: r["approx_contracts"] for r in WJ.approx_distinct_warned_contracts(spark, d).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert _ok(got[k], v)

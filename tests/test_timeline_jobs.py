import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flagforge.functions.ordered import as_of_join
from flagforge.operators import contract_sketches as S
from flagforge.operators import timelines as L
from flagforge.plans import timeline_jobs as TJ
from tests.conftest import data_root
from tests.oracle import assert_same, duck_connection, run_folder

CASES = [
    (TJ.warning_snapshots, TJ.WARNING_SNAPSHOTS_SQL),
    (TJ.vin_correction_times, TJ.VIN_CORRECTION_TIMES_SQL),
    (TJ.double_financed_vehicles, TJ.DOUBLE_FINANCED_VEHICLES_SQL),
    (TJ.layer_differences, TJ.LAYER_DIFFERENCES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    d = os.path.join(data_root(), folder)
    assert_same(job(spark, d), duck_connection(d), sql)


def moment(n: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=n)


def test_as_of_join_matches_search(spark):
    rng = random.Random(4)
    keys = ["hot"] * 8 + ["a", "b", "c", None]
    states = [(rng.choice(keys[:10]), moment(rng.randrange(2000)), f"v{i}") for i in range(300)] + [("b", None, "x"), (None, moment(1), "y")]
    events = [(i, rng.choice(keys), moment(rng.randrange(-50, 2000))) for i in range(3000)] + [(9000, "hot", None), (9001, "never", moment(5))]
    left = spark.createDataFrame(events, "id int, k string, t timestamp_ntz").repartition(5)
    right = spark.createDataFrame(states, "k string, since timestamp_ntz, v string")
    got = {r["id"]: (r["state"] and tuple(r["state"]), r["key_known"]) for r in as_of_join(left, right, "k", "t", "since").collect()}
    want = {}
    for i, k, t in events:
        mine = [(s, v) for other, s, v in states if other == k and k is not None and s is not None]
        want[i] = (max((x for x in mine if t is not None and x[0] <= t), default=None), bool(mine))
    assert got == want


def test_as_of_join_spreads_a_hot_key(spark):
    rows = spark.range(40_000).select(F.lit("hot").alias("k"), F.lit(moment(5)).cast("timestamp_ntz").alias("t"), "id")
    states = spark.createDataFrame([("hot", moment(1), 7)], "k string, since timestamp_ntz, v int")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = as_of_join(rows, states, "k", "t", "since").groupBy(F.spark_partition_id()).agg(F.count_if(F.col("state.v") == 7).alias("n")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert sum(r["n"] for r in found) == 40_000 and max(r["n"] for r in found) < 30_000


def test_each_overlap_appears_once(spark):
    rng = random.Random(8)
    periods = []
    for i in range(400):
        start = datetime(2015, 1, 1) + timedelta(days=rng.randrange(3000))
        periods.append((rng.choice(["hot", "hot", "x", "y"]), f"c{i % 90}", start, start + timedelta(days=rng.choice([0, 3, 400, 1500]))))
    df = spark.createDataFrame(periods, "vin string, c string, start timestamp_ntz, end timestamp_ntz")
    want = sorted((v, min(a, b), max(a, b), max(s, s2), min(e, e2)) for i, (v, a, s, e) in enumerate(periods)
                  for v2, b, s2, e2 in periods[:i] if v == v2 and a != b and max(s, s2) <= min(e, e2))
    assert sorted(map(tuple, L.overlapping_pairs(df, "vin", "c").collect())) == want


EXACT_SQL = """
WITH k AS (SELECT ctt_delivering_entity AS e, ctt_cms_contract_number AS c, year(ctt_reporting_date) AS y
           FROM (SELECT * FROM contract_current UNION ALL SELECT * FROM contract_history)
           WHERE ctt_cms_contract_number <> '000000000000' AND ctt_reporting_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT DISTINCT e, c, y FROM k
"""


def test_contracts_by_period_are_close_to_exact(spark, tmp_path):
    d = os.path.join(data_root(), "sf0.1")
    years = {}
    for e, c, y in duck_connection(d).execute(EXACT_SQL).fetchall():
        years.setdefault(e, {}).setdefault(y, set()).add(c)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in TJ.contracts_by_period(spark, d, str(tmp_path)).collect()}
    assert set(got) == {(e, a, b) for e, of in years.items() for a in range(min(of), max(of) + 1) for b in range(a, max(of) + 1)}
    for (e, a, b), (contracts, kept) in got.items():
        of = {y: years[e].get(y, set()) for y in range(a, b + 1)}
        exact = len(set().union(*of.values()))
        assert abs(contracts - exact) <= 0.05 * exact
        assert abs(kept - len(of[a] & of[b])) <= 0.05 * len(of[a] | of[b])
    stored = spark.read.parquet(os.path.join(run_folder(str(tmp_path)), "monthly_sketches"))
    one_year = {r["delivering_entity"]: r["contracts"] for r in S.contracts_between(stored, "2020-01-01", "2020-12-01").collect()}
    assert one_year == {e: n for (e, a, b), (n, _) in got.items() if a == b == 2020 and n}


def test_sketch_error_beyond_the_exact_range(spark):
    rows = spark.range(300_000).select(F.col("id").cast("string").alias("ctt_cms_contract_number"), F.lit("1").alias("ctt_delivering_entity"),
                                       F.when(F.col("id") % 3 == 0, "2020-01-31").otherwise("2021-03-31").cast("timestamp_ntz").alias("ctt_reporting_date"))
    again = rows.withColumn("ctt_reporting_date", F.lit("2021-05-31").cast("timestamp_ntz")).filter("ctt_cms_contract_number < '5'")
    got = {tuple(r)[1:3]: tuple(r)[3:] for r in S.contracts_by_years(S.monthly_sketches(rows, again)).collect()}
    assert got[2020, 2021][0] == pytest.approx(300_000, rel=0.05)
    kept = again.filter("cast(ctt_cms_contract_number AS int) % 3 = 0").count()
    assert abs(got[2020, 2021][1] - kept) < 0.05 * 300_000

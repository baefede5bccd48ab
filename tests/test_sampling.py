import math
import os
import re

import pytest
from pyspark.sql import functions as F
from flagforge.plans import sampling_jobs as SJ
from tests.conftest import data_root


def _half_even(x):
    return int(round(x))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_sample_counts(spark, folder, tmp_path):
    d = os.path.join(data_root(), folder)
    ext = SJ.keyed_extract(spark, d).filter(F.col("anomaly_flag").isNotNull())
    sizes = {r[0]: r[1] for r in ext.groupBy("anomaly_flag").count().collect()}
    got = SJ.stratified_extract_sample(spark, d, output_dir=str(tmp_path / "s"))
    counts = {r[0]: r[1] for r in got.groupBy("anomaly_flag").count().collect()}
    for flag, n in sizes.items():
        assert counts.get(flag, 0) == _half_even(0.01 * n)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approximate_sample_size_is_within_four_deviations(spark, folder):
    d = os.path.join(data_root(), folder)
    rows = SJ.keyed_extract(spark, d).filter(F.col("anomaly_flag").isNotNull()).drop("row_key")
    sizes = {r[0]: r[1] for r in rows.groupBy("anomaly_flag").count().collect()}
    got = SJ.approx_stratified_sample(spark, d)
    counts = {r[0]: r[1] for r in got.groupBy("anomaly_flag").count().collect()}
    assert set(counts) <= set(sizes)
    for flag, n in sizes.items():
        assert abs(counts.get(flag, 0) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert got.exceptAll(rows.select(got.columns)).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeated_splits_are_complete_and_disjoint(spark, folder):
    d = os.path.join(data_root(), folder)
    s = SJ.repeated_splits(spark, d)
    n = SJ.keyed_extract(spark, d).filter(F.col("anomaly_flag").isNotNull()).count()
    per = s.groupBy("iteration").agg(F.count("*").alias("c"), F.count_distinct("row_key").alias("k"),
                                     F.count_if(F.col("split") == "test").alias("t")).collect()
    assert len(per) == 5
    for r in per:
        assert r["c"] == n and r["k"] == n and r["t"] in (math.ceil(0.2 * n), math.ceil(n / 5))
    tests = [set(x[0] for x in s.filter((F.col("iteration") == i) & (F.col("split") == "test")).select("row_key").collect())
             for i in (1, 2)]
    assert tests[0] != tests[1]


def test_expand_copies_spreads_large_counts(spark):
    from flagforge.functions.ordered import expand_copies
    df = spark.createDataFrame([("a", 10), ("b", 2), ("c", 1)], "v string, n long")
    got = {r[0]: r[1] for r in expand_copies(df, "n", chunk=3).groupBy("v").count().collect()}
    assert got == {"a": 10, "b": 2, "c": 1}


def assert_not_gathered(taken, group, n):
    assert not re.search(rf"SortMergeJoin \[{group}#", taken._jdf.queryExecution().executedPlan().toString())
    assert taken.count() == n

import numpy as np
import pandas as pd
import pytest

from flagforge.functions.ordered import running_totals, split_at_quota, take_first_per_group, uniform_hash
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(3)
    n = 20000
    g = np.where(rng.random(n) < 0.9, "hot", rng.choice(["a", "b", "c"], size=n))
    x = rng.integers(0, 500, size=n).astype(float)  # many ties
    v = rng.integers(0, 5, size=n)
    pdf = pd.DataFrame({"g": g, "x": x, "v": v})
    agg = pdf.groupby(["g", "x"], as_index=False)["v"].sum()
    return spark.createDataFrame(agg), agg


@pytest.mark.parametrize("parts", [1, 13])
def test_running_totals_match_cumsum(spark, skewed, parts):
    df, agg = skewed
    got = running_totals(df.repartition(parts), ["g"], ["x"], ["v"]).toPandas()
    want = agg.sort_values(["g", "x"]).assign(cum_v=lambda d: d.groupby("g")["v"].cumsum())
    merged = want.merge(got, on=["g", "x"], suffixes=("", "_got"))
    assert len(merged) == len(want) == len(got)
    assert (merged["cum_v"] == merged["cum_v_got"]).all()


def test_first_k_per_group_is_exact_and_stable(spark):
    df = spark.range(0, 30000).withColumn("g", F.when(F.col("id") % 10 < 8, "hot").otherwise("cold"))
    df = df.withColumn("q", F.when(F.col("g") == "hot", 1234).otherwise(5000)).withColumn("h", uniform_hash(7, F.col("id")))
    a = take_first_per_group(df.repartition(3), ["g"], "h", ["id"], "q").filter("_take > 0")
    b = take_first_per_group(df.repartition(11), ["g"], "h", ["id"], "q").filter("_take > 0")
    counts = {r[0]: r[1] for r in a.groupBy("g").count().collect()}
    assert counts == {"hot": 1234, "cold": 5000}
    assert sorted(r[0] for r in a.select("id").collect()) == sorted(r[0] for r in b.select("id").collect())


def test_ranking_only_where_a_quota_runs_out_takes_the_same_rows(spark):
    sizes = {"hot": 1234, "all": 10**6, "exact": 3000, "none": 0, "unknown": None}
    names = F.array(*[F.lit(g) for g in [*sizes, None]])
    quotas = spark.createDataFrame([*sizes.items()], "g string, q long")
    df = spark.range(0, 18000).select("id", F.get(names, (F.col("id") % 6).cast("int")).alias("g"))
    df = df.withColumn("h", uniform_hash(7, F.floor(F.col("id") / 12)))  # each hash belongs to two rows of a group
    want = take_first_per_group(df.join(quotas, "g"), ["g"], "h", ["id"], "q").filter("_take > 0")
    whole, last = split_at_quota(df, quotas, "g", "h", "q")
    got = whole.select("id").union(take_first_per_group(last, ["g"], "h", ["id"], "q").filter("_take > 0").select("id"))
    assert want.count() == 1234 + 3000 + 3000
    assert sorted(r[0] for r in got.collect()) == sorted(r[0] for r in want.select("id").collect())
    assert 0 < last.count() < 100
    assert [part.count() for part in split_at_quota(df.limit(0), quotas, "g", "h", "q")] == [0, 0]


def test_running_totals_with_a_million_keys(spark):
    """More keys than Spark reads to choose range bounds, beside another column."""
    df = spark.range(0, 1_000_000, numPartitions=8).select(
        F.lit("a").alias("g"), ((F.col("id") * 7919) % 1_000_003).alias("x"), (F.col("id") % 5).alias("v"),
        F.concat(F.lit("row "), "id").alias("note"))
    got = running_totals(df, ["g"], ["x"], ["v"]).select("x", "v", "cum_v", "note").toPandas().sort_values("x")
    assert len(got) == 1_000_000
    assert (got["v"].cumsum() == got["cum_v"]).all()

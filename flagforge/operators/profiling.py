"""Column and table profiles: shape, missing values, distinct counts, duplicates, quantiles.

Per-column statistics are computed in one pass over an unpivoted ``(column, value)`` view:
a first aggregate per (column, value) with map-side combining collapses hot values, and a
second aggregate per column derives missing and distinct counts. Profiles of all columns
therefore cost one shuffle, not one job per column and statistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flagforge.functions.ordered import running_totals

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType, T.DecimalType)


def type_name(dt: T.DataType) -> str:
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return dt.simpleString()


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def _long_values(df: DataFrame) -> DataFrame:
    """Unpivot every column to ``(column, value)`` text; distinct texts are distinct values."""
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in df.columns]
    return df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.column", "_p.value")


def value_stats(df: DataFrame) -> DataFrame:
    """Per column: rows, missing and distinct non-NULL counts."""
    per_value = _long_values(df).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"),
        F.count("value").alias("distinct"),
    )


def _types(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    rows = [(f.name, type_name(f.dataType), is_numeric(f.dataType), i) for i, f in enumerate(df.schema.fields)]
    return F.broadcast(spark.createDataFrame(rows, "column string, dtype string, numeric boolean, ord int"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, missing count, missing % (2 dp, half-even) and distinct non-NULL count."""
    stats = value_stats(df)
    types = _types(df)
    # A table with no rows has no values to unpivot; its columns still get a row.
    d = types.join(stats, "column", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    missing = F.coalesce(F.col("missing"), F.lit(0)).cast("long")
    return d.select("column", "dtype", missing.alias("missing"),
                    F.bround(F.try_divide(missing * 100.0, rows), 2).alias("missing_pct"),
                    F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct"))


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns with at most one value, NULL counting as a value."""
    p = column_profile(df)
    values = (F.col("distinct") + F.when(F.col("missing") > 0, 1).otherwise(0)).cast("long")
    return p.select("column", values.alias("values")).filter(F.col("values") <= 1)


def high_cardinality_columns(df: DataFrame, threshold: int = 100) -> DataFrame:
    """String and timestamp columns with more than ``threshold`` distinct non-NULL values."""
    p = column_profile(df)
    return (p.filter(F.col("dtype").isin("string", "timestamp") & (F.col("distinct") > threshold))
            .select("column", "distinct"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows beyond the first of each group of identical rows (NULLs equal)."""
    g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return g.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                 F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicates"))


def label_contradictions(df: DataFrame, vin: str = "ctt_vin", text: str = "anomaly_description",
                         phrase: str = "No anomaly detected") -> DataFrame:
    """Rows with a missing VIN that are nevertheless described as normal."""
    return df.filter(F.col(vin).isNull() & F.col(text).contains(phrase))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count, share and rank (count descending, value ascending) of each non-NULL value.

    Ranks come from running counts over range-partitioned buckets, not one global window."""
    c = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    total = c.agg(F.sum("count").alias("_total"))
    c = c.crossJoin(F.broadcast(total)).withColumn("share", F.col("count") / F.col("_total"))
    c = c.withColumn("_neg", -F.col("count")).withColumn("_one", F.lit(1).cast("long")).withColumn("_g", F.lit(0))
    r = running_totals(c, ["_g"], ["_neg", "value"], ["_one"])
    return r.select("value", "count", "share", F.col("cum__one").cast("int").alias("rank"))


def missingness_map(df: DataFrame, date_col: str = "ctt_reporting_date") -> DataFrame:
    """Share of NULLs per column and monthly bucket of ``date_col`` (NULL dates a bucket)."""
    cols = df.columns
    agg = df.groupBy(F.date_trunc("month", F.col(date_col)).cast("timestamp_ntz").alias("bucket")).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"_null_{i}") for i, c in enumerate(cols)])
    pairs = [F.struct(F.lit(c).alias("column"), F.col(f"_null_{i}").alias("nulls")) for i, c in enumerate(cols)]
    return agg.select("bucket", "_rows", F.explode(F.array(*pairs)).alias("_p")).select(
        "bucket", "_p.column", (F.col("_p.nulls") / F.col("_rows")).alias("null_share"))


def approx_column_profile(df: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Exact NULL counts and HyperLogLog++ distinct estimates per column.

    Sketches merge map-side, so the pass is one cheap aggregate. Columns whose estimate is
    small are recounted exactly (cheap, as they have few values), which keeps small counts exact.
    """
    long = _long_values(df)
    approx = long.groupBy("column").agg(F.count_if(F.col("value").isNull()).alias("missing"),
                                        F.approx_count_distinct("value", rsd).alias("_approx"))
    small = approx.filter(F.col("_approx") <= exact_below).select("column")
    exact = (long.join(F.broadcast(small), "column", "left_semi").filter(F.col("value").isNotNull())
             .groupBy("column", "value").agg(F.lit(1).alias("_one"))
             .groupBy("column").agg(F.count(F.lit(1)).alias("_exact")))
    d = approx.join(exact, "column", "left")
    return d.select("column", F.col("missing").cast("long"),
                    F.when(F.col("_approx") <= exact_below, F.coalesce(F.col("_exact"), F.lit(0)))
                    .otherwise(F.col("_approx")).cast("long").alias("approx_distinct"))


def _numeric_long(df: DataFrame, cols: list[str]) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in cols]
    return df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.column", "_p.x").filter(F.col("x").isNotNull())


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float], stage=None) -> DataFrame:
    """Linear-interpolation quantiles of each column, computed exactly: x_i + (h - i)(x_(i+1) - x_i)
    with h = q(n - 1) and i = floor(h).

    Values are counted per distinct value, ranked by running counts over ordered buckets, and
    only the order statistics the quantiles need are picked out, so no task sorts a column.
    ``stage`` (e.g. a write-and-read-back) is applied to the per-value counts, which several
    branches read."""
    long = _numeric_long(df, cols)
    counts = long.groupBy("column", "x").agg(F.count(F.lit(1)).alias("c"))
    if stage is not None:
        counts = stage(counts)
    ranked = running_totals(counts, ["column"], ["x"], ["c"])
    n = counts.groupBy("column").agg(F.sum("c").alias("n"))
    specs = F.array(*[F.struct(F.lit(j).alias("j"), F.lit(q).alias("q")) for j, q in enumerate(probs)])
    want = n.select("column", "n", F.explode(specs).alias("s")).select(
        "column", "s.j", (F.col("s.q") * (F.col("n") - 1)).alias("h"))
    want = want.select("column", "j", F.floor("h").cast("long").alias("ri"), (F.col("h") - F.floor("h")).alias("frac"),
                       ).withColumn("rj", F.col("ri") + F.when(F.col("frac") > 0, 1).otherwise(0))
    ranks = want.select("column", F.explode(F.array("ri", "rj")).alias("r")).groupBy("column").agg(
        F.collect_set("r").alias("_ranks"))
    def inside(r):
        return (r >= F.col("cum_c") - F.col("c")) & (r < F.col("cum_c"))

    values = (ranked.join(F.broadcast(ranks), "column")
              .select("column", "x", F.explode(F.filter("_ranks", inside)).alias("r")))
    vi = values.select("column", F.col("r").alias("ri"), F.col("x").alias("xi"))
    vj = values.select("column", F.col("r").alias("rj"), F.col("x").alias("xj"))
    res = want.join(vi, ["column", "ri"]).join(vj, ["column", "rj"])
    return res.select("column", "j", (F.col("xi") + F.col("frac") * (F.col("xj") - F.col("xi"))).alias("q"))


def describe_numeric(df: DataFrame, cols: list[str], exact: bool = True, accuracy: int = 10000,
                     stage=None) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per numeric column, NULLs ignored."""
    long = _numeric_long(df, cols)
    basic = long.groupBy("column").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"),
        *([] if exact else [F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy).alias("_pq")]))
    if exact:
        q = exact_quantiles(df, cols, [0.25, 0.5, 0.75], stage).groupBy("column").pivot("j", [0, 1, 2]).agg(F.first("q"))
        d = basic.join(q, "column", "left").select(
            "column", "count", "mean", "std", "min", F.col("0").alias("p25"), F.col("1").alias("p50"),
            F.col("2").alias("p75"), "max")
    else:
        d = basic.select("column", "count", "mean", "std", "min", F.col("_pq")[0].alias("p25"),
                         F.col("_pq")[1].alias("p50"), F.col("_pq")[2].alias("p75"), "max")
    return d.select("column", F.col("count").cast("long"), "mean", "std", *[F.col(c).cast("double") for c in
                                                                           ("min", "p25", "p50", "p75", "max")])

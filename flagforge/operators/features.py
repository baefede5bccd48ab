"""Feature selection and preprocessing statistics.

Every statistic is fitted on training rows with distributed aggregates: correlations from
``regr_*`` sums (pairwise-complete rows, NULL instead of an error for constant columns),
exact medians from running counts, modes from per-value counts, and category positions from
ordered ranks. Only the fitted values - one small row per column or category - are used to
transform rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flagforge.functions.ordered import running_totals
from flagforge.operators.profiling import column_profile, exact_quantiles, is_numeric

IDENTIFIER_COLUMNS = ["ctt_cms_contract_number", "ctt_vin"]
LEAKAGE_COLUMNS = ["anomaly_description"]


def abs_pearson(x: Column, y: Column) -> Column:
    """|Pearson r| over rows where both are non-NULL; NULL for fewer than two rows or a
    constant side (never NaN)."""
    den = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    r = F.when((F.regr_count(y, x) >= 2) & (den > 0), F.regr_sxy(y, x) / den)
    return F.abs(r)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def target_correlation(df: DataFrame, target: str, cols: list[str]) -> DataFrame:
    """|r| of each column with the target, ranked descending (NULLs last, ties by name)."""
    y = F.col(target).cast("double")
    agg = df.agg(*[abs_pearson(F.col(c).cast("double"), y).alias(f"_r{i}") for i, c in enumerate(cols)])
    pairs = [F.struct(F.lit(c).alias("column"), F.col(f"_r{i}").alias("abs_r")) for i, c in enumerate(cols)]
    long = agg.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.column", "_p.abs_r")
    w = Window.orderBy(F.col("abs_r").desc_nulls_last(), F.col("column").asc())
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def correlation_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """|r| of every pair (left earlier than right in ``cols``)."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    if not pairs:
        return df.sparkSession.createDataFrame([], "left string, right string, abs_r double")
    agg = df.agg(*[abs_pearson(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"_r{i}")
                   for i, (a, b) in enumerate(pairs)])
    structs = [F.struct(F.lit(a).alias("left"), F.lit(b).alias("right"), F.col(f"_r{i}").alias("abs_r"))
               for i, (a, b) in enumerate(pairs)]
    return agg.select(F.explode(F.array(*structs)).alias("_p")).select("_p.left", "_p.right", "_p.abs_r")


def prune_correlated(df: DataFrame, cols: list[str], threshold: float = 0.95) -> DataFrame:
    """Columns dropped because an earlier column has |r| above the threshold with them, with
    the earliest such partner; a column is dropped even if its partner is dropped too."""
    order = {c: i for i, c in enumerate(cols)}
    spark = df.sparkSession
    ranks = F.broadcast(spark.createDataFrame(list(order.items()), "name string, pos int"))
    p = correlation_pairs(df, cols).filter(F.col("abs_r") > threshold)
    p = p.join(ranks, p["left"] == ranks["name"]).drop("name")
    best = p.groupBy(F.col("right").alias("column")).agg(F.min_by(F.struct("left", "abs_r"), F.col("pos")).alias("_b"))
    return best.select("column", F.col("_b.left").alias("partner"), F.col("_b.abs_r").alias("abs_r"))


def drop_uninformative(df: DataFrame, leakage: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Columns dropped as single-valued (exactly one distinct non-NULL value) or as leakage;
    protected columns are never dropped."""
    leakage = LEAKAGE_COLUMNS if leakage is None else leakage
    keep = IDENTIFIER_COLUMNS if keep is None else keep
    prof = column_profile(df)
    reason = F.when(F.col("distinct") == 1, "single_valued").when(F.col("column").isin(leakage or [""]), "leakage")
    out = prof.select("column", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return out.filter(~F.col("column").isin(keep or [""]))


def feature_roles(df: DataFrame, target: str, leakage: list[str] | None = None,
                  keep: list[str] | None = None, threshold: float = 0.95) -> list[tuple[str, str]]:
    """(column, role) for the columns left after dropping uninformative, correlated and target
    columns; role is 'numeric' (int, double), 'categorical' (string) or 'ignored'."""
    dropped = {r["column"] for r in drop_uninformative(df, leakage, keep).collect()}
    remaining = [c for c in df.columns if c not in dropped]
    numeric = [c for c in remaining if c != target and is_numeric(df.schema[c].dataType)]
    pruned = {r["column"] for r in prune_correlated(df, numeric, threshold).collect()}
    roles = []
    for c in remaining:
        if c == target or c in pruned:
            continue
        dt = df.schema[c].dataType
        role = "numeric" if is_numeric(dt) else "categorical" if isinstance(dt, T.StringType) else "ignored"
        roles.append((c, role))
    return roles


def medians(train: DataFrame, cols: list[str], stage=None) -> DataFrame:
    """Exact training median per column (mean of the middle pair for even counts); NULL for a
    column that is all NULL in training."""
    q = exact_quantiles(train, cols, [0.5], stage).select("column", F.col("q").alias("median"))
    names = train.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _ord int")
    return F.broadcast(names).join(q, "column", "left").orderBy("_ord").drop("_ord")


def modes(train: DataFrame, cols: list[str]) -> DataFrame:
    """Most frequent non-NULL training value per column, ties to the smallest value."""
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols]
    long = train.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.column", "_p.value").filter(
        F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy("column").agg(F.max("n").alias("n"))
    best = counts.join(top, ["column", "n"]).groupBy("column").agg(F.min("value").alias("mode"))
    names = train.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return F.broadcast(names).join(best, "column", "left")


def apply_fill(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit(fills[c])).alias(c) if fills.get(c) is not None else F.col(c)
                       for c in df.columns])


def scale_stats(train: DataFrame, cols: list[str]) -> DataFrame:
    """Training mean and population std per column (1 when the std is 0)."""
    agg = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(cols)],
                    *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(cols)])
    pairs = [F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("mean"),
                      F.when(F.col(f"_s{i}") == 0, 1.0).otherwise(F.col(f"_s{i}")).alias("scale"))
             for i, c in enumerate(cols)]
    return agg.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.column", "_p.mean", "_p.scale")


def category_positions(train: DataFrame, cols: list[str]) -> DataFrame:
    """(column, category, index): distinct non-NULL training values of each column sorted by
    code point, 0-based. Ranks come from running counts over range-partitioned buckets."""
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols]
    long = train.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.column", "_p.value").filter(
        F.col("value").isNotNull())
    cats = long.groupBy("column", "value").agg(F.lit(1).cast("long").alias("_one"))
    r = running_totals(cats, ["column"], ["value"], ["_one"])
    return r.select("column", F.col("value").alias("category"), (F.col("cum__one") - 1).cast("int").alias("index"))

"""Feature selection and preprocessing jobs over the parsed extract and the history layer.

Training rows of the extract are the rows with a label and a reporting date before 2025;
every fitted statistic uses training rows only, and is applied to all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagforge.operators import features as Fe
from flagforge.plans.extract_file_jobs import parsed
from flagforge.plans.extract_sql import PARSED_CTE
from flagforge.sources import tables as T

TARGET = "anomaly_flag"
TRAIN_BEFORE = "2025-01-01 00:00:00"
NUMERIC = ["ctt_financed_amount", "ctt_term_months"]
CATEGORICAL = ["layer_name", "ctt_asset_type_segment", "entity_name"]


def labelled(spark: SparkSession, tables_dir: str, keep_source: bool = False) -> DataFrame:
    return parsed(spark, tables_dir, keep_source, staged=True).filter(F.col(TARGET).isNotNull())


def training(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reporting_date") < F.lit(TRAIN_BEFORE).cast("timestamp_ntz"))


def target_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fe.target_correlation(parsed(spark, tables_dir), TARGET, NUMERIC + [TARGET])


def _abs_r_sql(x: str, y: str) -> str:
    return (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 "
            f"THEN abs(regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))) END")


TARGET_CORRELATION_SQL = f"""WITH {PARSED_CTE},
r AS ({' UNION ALL '.join(f"SELECT '{c}' AS column, {_abs_r_sql(f'CAST({c} AS DOUBLE)', 'CAST(anomaly_flag AS DOUBLE)')} AS abs_r FROM parsed" for c in NUMERIC + [TARGET])})
SELECT "column", abs_r, CAST(row_number() OVER (ORDER BY abs_r DESC NULLS LAST, "column") AS INTEGER) AS rank FROM r
""".replace("AS column,", 'AS "column",')


def drop_uninformative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fe.drop_uninformative(parsed(spark, tables_dir))


def correlation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Fe.correlation_pairs(T.contract_history(spark, tables_dir), NUMERIC)


CORRELATION_PAIRS_SQL = f"""
SELECT 'ctt_financed_amount' AS "left", 'ctt_term_months' AS "right",
       {_abs_r_sql('CAST(ctt_financed_amount AS DOUBLE)', 'CAST(ctt_term_months AS DOUBLE)')} AS abs_r
FROM contract_history
"""


def prune_correlated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric history columns (with a doubled amount column appended) dropped for |r| > 0.95
    with an earlier column."""
    h = T.contract_history(spark, tables_dir).withColumn("amount_copy", 2 * F.col("ctt_financed_amount"))
    return Fe.prune_correlated(h, NUMERIC + ["amount_copy"])


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final feature list of the extract with each column's role."""
    roles = Fe.feature_roles(parsed(spark, tables_dir, staged=True), TARGET)
    return spark.createDataFrame(roles, "column string, role string")


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = labelled(spark, tables_dir)
    med = Fe.medians(training(data), NUMERIC)
    filled = data.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in NUMERIC])
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).alias("filled")) for c in NUMERIC]
    f = filled.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.column", "_p.filled")
    return med.join(f, "column").select("column", "median", "filled")


_DATA_CTE = f"""{PARSED_CTE},
d AS (SELECT * FROM parsed WHERE anomaly_flag IS NOT NULL),
tr AS (SELECT * FROM d WHERE reporting_date < TIMESTAMP '2025-01-01')"""

IMPUTE_MEDIAN_SQL = f"""WITH {_DATA_CTE}
{' UNION ALL '.join(f'''SELECT '{c}' AS "column", (SELECT median({c}) FROM tr) AS median,
  (SELECT count(*) - count({c}) FROM d) AS filled''' for c in NUMERIC)}
"""


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    tr = training(labelled(spark, tables_dir))
    med = {r["column"]: r["median"] for r in Fe.medians(tr, NUMERIC).collect()}
    kept = [c for c in NUMERIC if med.get(c) is not None]
    return Fe.scale_stats(Fe.apply_fill(tr, {c: med[c] for c in kept}), kept)


STANDARD_SCALE_SQL = f"""WITH {_DATA_CTE},
m AS (SELECT {', '.join(f'median({c}) AS m_{c}' for c in NUMERIC)} FROM tr),
f AS (SELECT {', '.join(f'coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}' for c in NUMERIC)} FROM tr, m)
{' UNION ALL '.join(f'''SELECT '{c}' AS "column", avg({c}) AS mean,
  CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM f
  WHERE (SELECT m_{c} FROM m) IS NOT NULL''' for c in NUMERIC)}
"""


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = labelled(spark, tables_dir)
    mo = Fe.modes(training(data), CATEGORICAL)
    filled = data.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in CATEGORICAL])
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).alias("filled")) for c in CATEGORICAL]
    f = filled.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.column", "_p.filled")
    return mo.join(f, "column").select("column", "mode", "filled")


IMPUTE_MODE_SQL = f"""WITH {_DATA_CTE},
c AS ({' UNION ALL '.join(f"SELECT '{c}' AS col, {c} AS value, count(*) AS n FROM tr WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATEGORICAL)}),
b AS (SELECT col, value FROM (SELECT *, row_number() OVER (PARTITION BY col ORDER BY n DESC, value) AS r FROM c) WHERE r = 1)
{' UNION ALL '.join(f'''SELECT '{c}' AS "column", (SELECT value FROM b WHERE col = '{c}') AS mode,
  (SELECT count(*) - count({c}) FROM d) AS filled''' for c in CATEGORICAL)}
"""


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator position of each categorical value seen in the data; NULL when unseen in training."""
    data = labelled(spark, tables_dir)
    tr = training(data)
    mo = {r["column"]: r["mode"] for r in Fe.modes(tr, CATEGORICAL).collect()}
    fills = {c: v for c, v in mo.items() if v is not None}
    pos = Fe.category_positions(Fe.apply_fill(tr, fills), CATEGORICAL)
    filled = Fe.apply_fill(data, fills)
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in CATEGORICAL]
    values = filled.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.column", "_p.value").filter(
        F.col("value").isNotNull()).distinct()
    j = values.join(pos.withColumnRenamed("category", "value"), ["column", "value"], "left")
    return j.select("column", "value", F.col("index").alias("position"))


ONE_HOT_ENCODE_SQL = f"""WITH {_DATA_CTE},
c AS ({' UNION ALL '.join(f"SELECT '{c}' AS col, {c} AS value, count(*) AS n FROM tr WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATEGORICAL)}),
b AS (SELECT col, value FROM (SELECT *, row_number() OVER (PARTITION BY col ORDER BY n DESC, value) AS r FROM c) WHERE r = 1),
trv AS ({' UNION ALL '.join(f"SELECT DISTINCT '{c}' AS col, coalesce({c}, (SELECT value FROM b WHERE col = '{c}')) AS value FROM tr" for c in CATEGORICAL)}),
cats AS (SELECT col, value, CAST(row_number() OVER (PARTITION BY col ORDER BY value) - 1 AS INTEGER) AS position
         FROM trv WHERE value IS NOT NULL),
dv AS ({' UNION ALL '.join(f"SELECT DISTINCT '{c}' AS col, coalesce({c}, (SELECT value FROM b WHERE col = '{c}')) AS value FROM d" for c in CATEGORICAL)})
SELECT dv.col AS "column", dv.value, cats.position FROM dv LEFT JOIN cats USING (col, value) WHERE dv.value IS NOT NULL
"""


def preprocess_layout(df: DataFrame, train: DataFrame, roles: list[tuple[str, str]]) -> DataFrame:
    """Design-matrix positions: numerics (not all NULL in training) first, then each
    categorical's training categories by code point. Category ranks and per-column offsets are
    computed distributedly, so wide identifier vocabularies stay on the executors."""
    spark = df.sparkSession
    numeric = [c for c, r in roles if r == "numeric"]
    categorical = [c for c, r in roles if r == "categorical"]
    med = {r["column"]: r["median"] for r in Fe.medians(train, numeric).collect()} if numeric else {}
    kept = [c for c in numeric if med.get(c) is not None]
    num_rows = [(i, c, None) for i, c in enumerate(kept)]
    out = spark.createDataFrame(num_rows, "position int, source string, category string")
    if categorical:
        mo = {r["column"]: r["mode"] for r in Fe.modes(train, categorical).collect()}
        filled = Fe.apply_fill(train, {c: v for c, v in mo.items() if v is not None})
        pos = Fe.category_positions(filled, categorical)
        order = spark.createDataFrame([(c, i) for i, c in enumerate(categorical)], "column string, _ord int")
        sizes = pos.groupBy("column").agg(F.count(F.lit(1)).alias("_k")).join(F.broadcast(order), "column")
        from pyspark.sql import Window
        w = Window.orderBy("_ord").rowsBetween(Window.unboundedPreceding, -1)
        offs = sizes.withColumn("_off", F.coalesce(F.sum("_k").over(w), F.lit(0)) + F.lit(len(kept)))
        cat_rows = pos.join(F.broadcast(offs.select("column", "_off")), "column").select(
            (F.col("_off") + F.col("index")).cast("int").alias("position"), F.col("column").alias("source"), "category")
        out = out.unionByName(cat_rows)
    return out


def preprocess_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout of the design matrix of the extract's selected features."""
    p = parsed(spark, tables_dir, staged=True)
    roles = Fe.feature_roles(p, TARGET)
    return preprocess_layout(p, training(p.filter(F.col(TARGET).isNotNull())), roles)


def _drop_uninformative_sql() -> str:
    from flagforge.plans.profile_jobs import PROFILE_CTE_SQL
    return f"""{PROFILE_CTE_SQL}
SELECT "column", CASE WHEN "distinct" = 1 THEN 'single_valued' ELSE 'leakage' END AS reason FROM prof
WHERE ("distinct" = 1 OR "column" = 'anomaly_description')
  AND "column" NOT IN ('ctt_cms_contract_number', 'ctt_vin')
"""


DROP_UNINFORMATIVE_SQL = _drop_uninformative_sql()

_PRUNE_COLS = ["ctt_financed_amount", "ctt_term_months", "amount_copy"]

PRUNE_CORRELATED_SQL = f"""
WITH h AS (SELECT CAST(ctt_financed_amount AS DOUBLE) AS ctt_financed_amount,
                  CAST(ctt_term_months AS DOUBLE) AS ctt_term_months,
                  2 * ctt_financed_amount AS amount_copy FROM contract_history),
p AS ({' UNION ALL '.join(f"SELECT '{a}' AS l, {i} AS li, '{b}' AS r, {_abs_r_sql(a, b)} AS abs_r FROM h"
                           for i, a in enumerate(_PRUNE_COLS) for b in _PRUNE_COLS[i + 1:])})
SELECT r AS "column", arg_min(l, li) AS partner, arg_min(abs_r, li) AS abs_r FROM p WHERE abs_r > 0.95 GROUP BY r
"""

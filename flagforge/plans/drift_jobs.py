"""Drift jobs: label-rate drift between stored splits and feature drift of the history layer
between two reporting years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagforge.operators import drift as Dr
from flagforge.plans.profile_jobs import distinct_scores
from flagforge.sources import tables as T

NUMERIC_FEATURES = ["ctt_financed_amount", "ctt_term_months"]
CATEGORICAL_FEATURES = ["ctt_asset_type_segment", "ctt_analysis_entity", "ctt_delivering_entity"]


def prevalence_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-proportion z-test between the train and test label rates of each logistic split."""
    s = distinct_scores(spark, tables_dir).filter(F.col("model") == "logistic")
    return Dr.prevalence_drift(s, "split", "label", ["run_id", "iteration"], "train", "test").select(
        "run_id", "iteration", "base_rate", "current_rate", "abs_diff", "z", "p_value")


def year_slices(spark: SparkSession, tables_dir: str, base_year: int = 2024,
                current_year: int = 2025) -> tuple[DataFrame, DataFrame]:
    h = T.contract_history(spark, tables_dir)
    date, kind = F.col("ctt_reporting_date"), h.schema["ctt_reporting_date"].dataType

    def year(y: int) -> DataFrame:
        # A range of dates, unlike a function of them, lets the scan skip row groups.
        return h.filter((date >= F.lit(f"{y}-01-01").cast(kind)) & (date < F.lit(f"{y + 1}-01-01").cast(kind)))

    return year(base_year), year(current_year)


def ks_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, cur = year_slices(spark, tables_dir)
    return Dr.ks_drift(base, cur, NUMERIC_FEATURES)


KS_STATISTIC_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS feature, max(abs(c0 / n0 - c1 / n1)) AS statistic, any_value(n0) AS n_base, any_value(n1) AS n_current
FROM (SELECT sum(b) OVER w AS c0, sum(1 - b) OVER w AS c1, sum(b) OVER () AS n0, sum(1 - b) OVER () AS n1
      FROM (SELECT CAST({c} AS DOUBLE) AS x, CASE WHEN year(ctt_reporting_date) = 2024 THEN 1 ELSE 0 END AS b
            FROM contract_history WHERE year(ctt_reporting_date) IN (2024, 2025) AND {c} IS NOT NULL)
      WINDOW w AS (ORDER BY x RANGE UNBOUNDED PRECEDING))""" for c in NUMERIC_FEATURES)


def chi2_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, cur = year_slices(spark, tables_dir)
    return Dr.chi2_drift(base, cur, CATEGORICAL_FEATURES)


def drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten smallest drift p-values across history columns, flagged below 0.05."""
    base, cur = year_slices(spark, tables_dir)
    return Dr.drift_report(Dr.ks_drift(base, cur, NUMERIC_FEATURES), Dr.chi2_drift(base, cur, CATEGORICAL_FEATURES))


def pvalue_histogram(spark: SparkSession, tables_dir: str, column: str = "ctt_financed_amount",
                     bins: int = 20) -> DataFrame:
    """Counts of a column's values in equal-width bins from its minimum to its maximum."""
    return Dr.value_histogram(T.contract_history(spark, tables_dir), column, bins)


PVALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(ctt_financed_amount AS DOUBLE) AS x FROM contract_history WHERE ctt_financed_amount IS NOT NULL),
r AS (SELECT min(x) AS m, max(x) AS mx FROM v),
b AS (SELECT CASE WHEN mx = m THEN 0 ELSE least(CAST(floor((x - m) / ((mx - m) / 20)) AS INTEGER), 19) END AS bin
      FROM v, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(0, 20))
SELECT g.bin, m + g.bin * ((mx - m) / 20) AS low, m + g.bin * ((mx - m) / 20) + (mx - m) / 20 AS high,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g CROSS JOIN r LEFT JOIN c ON g.bin = c.bin
"""

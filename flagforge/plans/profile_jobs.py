"""Profiling and class-statistics jobs over the parsed extract, the history layer and the
persisted model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagforge.functions.stats import required_total, standard_error, wilson_bounds, z_for_confidence
from flagforge.operators import classes as C
from flagforge.operators import profiling as P
from flagforge.plans.extract_file_jobs import parsed
from flagforge.plans.extract_sql import PARSED_CTE
from flagforge.session import stage_table
from flagforge.sources import tables as T

NUMERIC_HISTORY_COLUMNS = ["ctt_financed_amount", "ctt_term_months"]
Z95 = z_for_confidence(0.95)


def distinct_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model scores with a restarted task's repeated rows counted once."""
    return T.model_scores(spark, tables_dir).dropDuplicates(["score_id"])


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.table_shape(parsed(spark, tables_dir))


TABLE_SHAPE_SQL = f"WITH {PARSED_CTE} SELECT count(*) AS rows, CAST(10 AS INTEGER) AS columns FROM parsed"


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.column_profile(parsed(spark, tables_dir))


def _profile_sql() -> str:
    specs = [("layer_name", "string"), ("ctt_cms_contract_number", "string"), ("ctt_vin", "string"),
             ("ctt_asset_type_segment", "string"), ("entity_name", "string"), ("reporting_date", "timestamp"),
             ("anomaly_description", "string"), ("anomaly_flag", "int"), ("ctt_financed_amount", "double"),
             ("ctt_term_months", "int")]
    parts = [f"SELECT '{c}' AS \"column\", '{t}' AS dtype, count(*) - count({c}) AS missing, "
             f"round_even(100.0 * (count(*) - count({c})) / count(*), 2) AS missing_pct, "
             f"count(DISTINCT {c}) AS \"distinct\" FROM parsed" for c, t in specs]
    return f"WITH {PARSED_CTE}, prof AS ({' UNION ALL '.join(parts)})"


PROFILE_CTE_SQL = _profile_sql()
COLUMN_PROFILE_SQL = f"{PROFILE_CTE_SQL} SELECT * FROM prof"


def constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.constant_columns(parsed(spark, tables_dir))


CONSTANT_COLUMNS_SQL = f"""{PROFILE_CTE_SQL}
SELECT "column", "distinct" + CASE WHEN missing > 0 THEN 1 ELSE 0 END AS "values" FROM prof
WHERE "distinct" + CASE WHEN missing > 0 THEN 1 ELSE 0 END <= 1
"""


def high_cardinality_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.high_cardinality_columns(parsed(spark, tables_dir))


HIGH_CARDINALITY_COLUMNS_SQL = f"""{PROFILE_CTE_SQL}
SELECT "column", "distinct" FROM prof WHERE dtype IN ('string', 'timestamp') AND "distinct" > 100
"""


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.duplicate_rows(parsed(spark, tables_dir))


DUPLICATE_ROWS_SQL = f"""WITH {PARSED_CTE},
g AS (SELECT count(*) AS n FROM parsed GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS duplicates FROM g
""".replace("ALL_COLUMNS_PLACEHOLDER", "layer_name, ctt_cms_contract_number, ctt_vin, ctt_asset_type_segment, "
            "entity_name, reporting_date, anomaly_description, anomaly_flag, ctt_financed_amount, ctt_term_months")


def label_contradictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.label_contradictions(parsed(spark, tables_dir))


LABEL_CONTRADICTIONS_SQL = f"""WITH {PARSED_CTE}
SELECT * FROM parsed WHERE ctt_vin IS NULL AND contains(anomaly_description, 'No anomaly detected')
"""


def class_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.class_imbalance(parsed(spark, tables_dir), "anomaly_flag", ["layer_name"])


CLASS_COUNTS_CTE = f"""{PARSED_CTE},
cc AS (SELECT layer_name, count(*) FILTER (WHERE anomaly_flag = 0) AS negatives,
              count(*) FILTER (WHERE anomaly_flag = 1) AS positives
       FROM parsed WHERE anomaly_flag IS NOT NULL GROUP BY layer_name)"""

CLASS_IMBALANCE_SQL = f"""WITH {CLASS_COUNTS_CTE}
SELECT layer_name, negatives, positives, greatest(negatives, positives) AS majority,
       least(negatives, positives) AS minority,
       CASE WHEN least(negatives, positives) = 0 THEN NULL
            ELSE greatest(negatives, positives) / least(negatives, positives) END AS ratio,
       negatives <> positives AS imbalanced
FROM cc
"""


def prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.prevalence(parsed(spark, tables_dir), "anomaly_flag", ["layer_name"])


PREVALENCE_SQL = f"""WITH {CLASS_COUNTS_CTE}
SELECT layer_name, negatives + positives AS n, positives, positives / (negatives + positives) AS prevalence,
       sqrt((positives / (negatives + positives)) * (1 - positives / (negatives + positives)) / (negatives + positives))
         AS standard_error
FROM cc
"""


def required_sample_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.required_sample_size(parsed(spark, tables_dir), "anomaly_flag", ["layer_name"])


REQUIRED_SAMPLE_SIZE_SQL = f"""WITH {PARSED_CTE}
SELECT layer_name, CAST({required_total()} AS BIGINT) AS total,
       CAST(ceil({required_total()} * avg(anomaly_flag)) AS BIGINT) AS positives,
       CAST({required_total()} - ceil({required_total()} * avg(anomaly_flag)) AS BIGINT) AS negatives
FROM parsed WHERE anomaly_flag IS NOT NULL GROUP BY layer_name
"""


def wilson_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95% Wilson interval of the positive rate of each run's logistic test labels."""
    s = distinct_scores(spark, tables_dir).filter((F.col("model") == "logistic") & (F.col("split") == "test"))
    return C.wilson_interval(s, "label", ["run_id", "iteration"])


def _wilson_sql(k: str, n: str, sign: str) -> str:
    z = repr(Z95)
    return (f"(({k} / {n}) + {z}*{z} / (2.0 * {n}) {sign} {z} * sqrt(({k} / {n}) * (1 - {k} / {n}) / {n} "
            f"+ {z}*{z} / (4.0 * {n} * {n}))) / (1 + {z}*{z} / {n})")


DISTINCT_SCORES_CTE = "ds AS (SELECT DISTINCT * FROM model_scores)"

WILSON_INTERVAL_SQL = f"""WITH {DISTINCT_SCORES_CTE},
c AS (SELECT run_id, iteration, count(*) AS n, count(*) FILTER (WHERE label = 1) AS positives
      FROM ds WHERE model = 'logistic' AND split = 'test' GROUP BY 1, 2)
SELECT run_id, iteration, n, positives, {_wilson_sql('positives', 'n', '-')} AS wilson_low,
       {_wilson_sql('positives', 'n', '+')} AS wilson_high
FROM c
"""


def split_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = distinct_scores(spark, tables_dir).filter(F.col("model") == "logistic")
    return C.split_distribution(s, "label", ["run_id", "iteration", "split"])


SPLIT_DISTRIBUTION_SQL = f"""WITH {DISTINCT_SCORES_CTE}
SELECT run_id, iteration, split, count(*) AS size, count(*) FILTER (WHERE label = 0) AS negatives,
       count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 1) / count(*) AS positive_rate
FROM ds WHERE model = 'logistic' GROUP BY 1, 2, 3
"""


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights n / (2 n_c) of each logistic training set."""
    from flagforge.operators.models import balanced_weights as bw
    s = distinct_scores(spark, tables_dir).filter((F.col("model") == "logistic") & (F.col("split") == "train"))
    return bw(s, "label", ["run_id", "iteration"]).select("run_id", "iteration", "label", "rows", "weight")


BALANCED_WEIGHTS_SQL = f"""WITH {DISTINCT_SCORES_CTE},
c AS (SELECT run_id, iteration, label, count(*) AS rows FROM ds WHERE model = 'logistic' AND split = 'train' GROUP BY 1, 2, 3)
SELECT run_id, iteration, label, rows, sum(rows) OVER (PARTITION BY run_id, iteration) / (2.0 * rows) AS weight FROM c
"""


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.describe_numeric(T.contract_history(spark, tables_dir), NUMERIC_HISTORY_COLUMNS,
                              stage=lambda d: stage_table(d, "value_counts"))


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
    CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
    quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM contract_history"""
    for c in NUMERIC_HISTORY_COLUMNS)


def approx_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.describe_numeric(T.contract_history(spark, tables_dir), NUMERIC_HISTORY_COLUMNS, exact=False)


def approx_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_column_profile(T.contract_history(spark, tables_dir))


def missingness_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.missingness_map(T.contract_history(spark, tables_dir))


MISSINGNESS_MAP_SQL = " UNION ALL ".join(
    f"""SELECT date_trunc('month', ctt_reporting_date) AS bucket, '{c}' AS "column",
    (count(*) - count({c})) / count(*) AS null_share FROM contract_history GROUP BY 1"""
    for c in T.CONTRACT_COLUMNS)


def profile_extract_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profiling stage of a training run as one row."""
    df = parsed(spark, tables_dir, staged=True)
    shape = P.table_shape(df)
    dups = P.duplicate_rows(df).select("duplicates")
    contra = P.label_contradictions(df).agg(F.count(F.lit(1)).alias("contradictions"))
    counts = C.class_counts(df.withColumn("_all", F.lit(1)), "anomaly_flag", ["_all"]).drop("_all")
    n = F.col("negatives") + F.col("positives")
    p = F.try_divide(F.col("positives").cast("double"), n.cast("double"))
    low, high = wilson_bounds(F.col("positives"), n, Z95)
    total = required_total()
    req_pos = F.ceil(F.lit(float(total)) * p).cast("long")
    stats = counts.select(
        "negatives", "positives",
        F.try_divide(F.greatest("negatives", "positives").cast("double"),
                     F.least("negatives", "positives").cast("double")).alias("ratio"),
        p.alias("prevalence"), standard_error(p, n).alias("standard_error"),
        low.alias("wilson_low"), high.alias("wilson_high"),
        F.lit(total).cast("long").alias("required_total"), req_pos.alias("required_positives"),
        (F.lit(total) - req_pos).cast("long").alias("required_negatives"))
    return shape.crossJoin(dups).crossJoin(contra).crossJoin(stats)


PROFILE_EXTRACT_REPORT_SQL = f"""WITH {PARSED_CTE},
c AS (SELECT count(*) FILTER (WHERE anomaly_flag = 0) AS negatives, count(*) FILTER (WHERE anomaly_flag = 1) AS positives
      FROM parsed),
p AS (SELECT *, positives / (negatives + positives) AS pr, negatives + positives AS n FROM c)
SELECT (SELECT count(*) FROM parsed) AS rows, CAST(10 AS INTEGER) AS columns,
       (SELECT CAST(sum(n - 1) AS BIGINT) FROM (SELECT count(*) AS n FROM parsed GROUP BY layer_name,
          ctt_cms_contract_number, ctt_vin, ctt_asset_type_segment, entity_name, reporting_date, anomaly_description,
          anomaly_flag, ctt_financed_amount, ctt_term_months)) AS duplicates,
       (SELECT count(*) FROM parsed WHERE ctt_vin IS NULL AND contains(anomaly_description, 'No anomaly detected'))
         AS contradictions,
       negatives, positives,
       CASE WHEN least(negatives, positives) = 0 THEN NULL
            ELSE greatest(negatives, positives) / least(negatives, positives) END AS ratio,
       pr AS prevalence, sqrt(pr * (1 - pr) / n) AS standard_error,
       {_wilson_sql('positives', 'n', '-')} AS wilson_low, {_wilson_sql('positives', 'n', '+')} AS wilson_high,
       CAST({required_total()} AS BIGINT) AS required_total,
       CAST(ceil({required_total()} * pr) AS BIGINT) AS required_positives,
       CAST({required_total()} - ceil({required_total()} * pr) AS BIGINT) AS required_negatives
FROM p
"""

"""Jobs that follow contracts through time: snapshots at warnings, correction times, vehicles held twice,
differences between the layers, and contract numbers of any period."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flagforge.operators import contract_sketches as S
from flagforge.operators import timelines as L
from flagforge.plans.extract_file_jobs import output_folder
from flagforge.plans.sql_snippets import CONTRACT_WARNINGS_CTE, VIN_WARNINGS_SQL
from flagforge.sources import tables as T

SNAPSHOTS_CTE = """
snap AS (
  SELECT ctt_cms_contract_number AS c, ctt_reporting_date AS d, ctt_vin AS vin
  FROM (SELECT 0 AS layer, * FROM contract_current UNION ALL SELECT 1 AS layer, * FROM contract_history)
  WHERE ctt_cms_contract_number IS NOT NULL AND ctt_reporting_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY c, d ORDER BY layer, load_ts DESC NULLS LAST, ctt_vin NULLS FIRST,
    ctt_asset_type_segment NULLS FIRST, ctt_delivering_entity NULLS FIRST, ctt_term_months NULLS FIRST) = 1)"""

WARNING_SNAPSHOTS_CTE = f"""{CONTRACT_WARNINGS_CTE}, {SNAPSHOTS_CTE},
w AS (SELECT cw.log_id, cw.contract_number, cw.Description, l.logged_at FROM cw JOIN dq_log l ON cw.log_id = l.log_id
      WHERE cw.contract_number IS NOT NULL),
latest AS (SELECT w.log_id, max(CASE WHEN snap.d <= w.logged_at THEN snap.d END) AS d, count(snap.c) AS n
           FROM w LEFT JOIN snap ON snap.c = w.contract_number GROUP BY w.log_id),
at_warning AS (
  SELECT w.log_id, w.contract_number, w.logged_at,
         CASE WHEN latest.d IS NOT NULL THEN 'matched' WHEN latest.n > 0 THEN 'too_early' ELSE 'unknown_contract' END AS status,
         latest.d AS reporting_date, snap.vin AS ctt_vin, w.Description
  FROM w JOIN latest ON w.log_id = latest.log_id
  LEFT JOIN snap ON snap.c = w.contract_number AND snap.d = latest.d)"""


def _layers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return T.contract_current(spark, tables_dir), T.contract_history(spark, tables_dir)


def warning_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contract warning with the contract's latest snapshot when it was logged."""
    return L.warning_snapshots(T.dq_log(spark, tables_dir), *_layers(spark, tables_dir))


WARNING_SNAPSHOTS_SQL = f"""WITH {WARNING_SNAPSHOTS_CTE}
SELECT log_id, contract_number, logged_at, status, reporting_date, ctt_vin FROM at_warning
"""


def vin_correction_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of VIN findings that are still open, by months since the warning."""
    return L.vin_correction_times(T.dq_log(spark, tables_dir), *_layers(spark, tables_dir))


VIN_CORRECTION_TIMES_SQL = f"""WITH {WARNING_SNAPSHOTS_CTE},
f AS (SELECT * FROM at_warning WHERE status = 'matched' AND contract_number <> '000000000000' AND Description IN {VIN_WARNINGS_SQL}
      QUALIFY row_number() OVER (PARTITION BY contract_number, Description ORDER BY logged_at, log_id) = 1),
e AS (SELECT f.log_id, f.Description AS description, f.reporting_date AS s,
             min(CASE WHEN snap.vin IS DISTINCT FROM f.ctt_vin THEN snap.d END) AS corrected, max(snap.d) AS last
      FROM f JOIN snap ON snap.c = f.contract_number AND snap.d >= f.reporting_date GROUP BY 1, 2, 3),
m AS (SELECT description, corrected, CAST((year(coalesce(corrected, last)) - year(s)) * 12
             + month(coalesce(corrected, last)) - month(s) AS INTEGER) AS months FROM e),
g AS (SELECT description, months, count(corrected) AS corrected FROM m GROUP BY 1, 2),
r AS (SELECT g.description, g.months, count(*) AS at_risk, any_value(g.corrected) AS corrected
      FROM g JOIN m ON m.description = g.description AND m.months >= g.months GROUP BY 1, 2)
SELECT r.description, r.months, r.at_risk, r.corrected, product(1 - b.corrected / b.at_risk) AS open_share
FROM r JOIN r b ON b.description = r.description AND b.months <= r.months GROUP BY 1, 2, 3, 4
"""


def double_financed_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles that two contracts finance at the same time."""
    return L.double_financed_vehicles(*_layers(spark, tables_dir))


DOUBLE_FINANCED_VEHICLES_SQL = f"""WITH {SNAPSHOTS_CTE},
v AS (SELECT c, d, upper(trim(vin, ' ')) AS x FROM snap WHERE c <> '000000000000'),
l AS (SELECT c, d, CASE WHEN regexp_full_match(x, '[A-HJ-NPR-Z0-9]{{17}}') AND x <> repeat(x[1], 17) THEN x END AS vin FROM v),
s AS (SELECT *, CASE WHEN vin IS DISTINCT FROM lag(vin) OVER (PARTITION BY c ORDER BY d) THEN 1 ELSE 0 END AS starts FROM l),
n AS (SELECT *, sum(starts) OVER (PARTITION BY c ORDER BY d) AS run FROM s),
r AS (SELECT c, vin, run, min(d) AS f, max(d) AS t FROM n WHERE vin IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.vin, a.c AS contract_a, b.c AS contract_b, greatest(a.f, b.f) AS overlap_from, least(a.t, b.t) AS overlap_to
FROM r a JOIN r b ON a.vin = b.vin AND a.c < b.c AND a.f <= b.t AND b.f <= a.t
"""


def layer_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What loading the current layer's snapshots into the history would change."""
    return L.layer_differences(*_layers(spark, tables_dir))


_SETS_SQL = ", ".join(f"list_sort(list(DISTINCT coalesce(CAST({c} AS VARCHAR), 'no value'))) AS {n}" for n, c in L.COMPARED.items())
LAYER_DIFFERENCES_SQL = f"""
WITH r AS (
  SELECT 1 AS cur, * FROM contract_current UNION ALL
  SELECT 0 AS cur, * FROM contract_history WHERE (ctt_delivering_entity, ctt_reporting_date) IN (
    SELECT (ctt_delivering_entity, ctt_reporting_date) FROM contract_current WHERE ctt_cms_contract_number <> '000000000000')),
g AS (SELECT ctt_delivering_entity AS e, ctt_reporting_date AS d, ctt_cms_contract_number AS c, cur, {_SETS_SQL}
      FROM r WHERE ctt_cms_contract_number <> '000000000000' AND ctt_reporting_date IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT coalesce(a.e, b.e) AS delivering_entity, coalesce(a.d, b.d) AS reporting_date,
       count(*) FILTER (WHERE a.c IS NOT NULL AND b.c IS NOT NULL) AS in_both, count(*) FILTER (WHERE b.c IS NULL) AS only_current,
       count(*) FILTER (WHERE a.c IS NULL) AS only_history,
       {", ".join(f"count(*) FILTER (WHERE a.{n} <> b.{n}) AS {n}" for n in L.COMPARED)}
FROM (SELECT * FROM g WHERE cur = 1) a FULL JOIN (SELECT * FROM g WHERE cur = 0) b ON a.e = b.e AND a.d = b.d AND a.c = b.c
GROUP BY 1, 2
"""


def contracts_by_period(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Estimated distinct and lasting contracts of every entity and span of years.

    Writes one sketch per entity and month to ``monthly_sketches`` and answers from that table alone;
    ``contract_sketches.contracts_between`` answers other ranges of months from it."""
    path = os.path.join(output_folder(spark, "contract_sketches", output_dir), "monthly_sketches")
    S.monthly_sketches(*_layers(spark, tables_dir)).write.parquet(path)
    return S.contracts_by_years(spark.read.parquet(path))

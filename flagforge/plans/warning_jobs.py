"""Jobs over the DQ warning log and the contract layers it refers to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagforge.operators import layers as L
from flagforge.operators import warnings as W
from flagforge.plans.sql_snippets import (CONTRACT_WARNINGS_CTE, PAYLOAD_KEY_SQL, VIN_WARNINGS_SQL,
                                          md5_token_sql, vin_token_sql)
from flagforge.sources import tables as T

CONTRACT_COLS = T.CONTRACT_COLUMNS


def parse_warning_log(spark: SparkSession, tables_dir: str, table_key: str = "nl14") -> DataFrame:
    """Contract warnings of one entity with the contract number from their payload."""
    return W.parse_warning_log(T.dq_log(spark, tables_dir), table_key)


PARSE_WARNING_LOG_SQL = f"""
SELECT log_id, FwkEntityId, Description, {PAYLOAD_KEY_SQL} AS contract_number
FROM dq_log WHERE ends_with(FwkEntityId, 'nl14_pd_contract')
"""


def attach_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current contract rows left-joined to their warnings through the payload key."""
    cur = T.contract_current(spark, tables_dir).select(
        "ctt_cms_contract_number", "ctt_delivering_entity", "ctt_reporting_date", "ctt_vin")
    return W.attach_warnings(cur, T.dq_log(spark, tables_dir))


ATTACH_WARNINGS_SQL = f"""
WITH {CONTRACT_WARNINGS_CTE}
SELECT c.ctt_cms_contract_number, c.ctt_delivering_entity, c.ctt_reporting_date, c.ctt_vin,
       cw.log_id, cw.Description AS warning
FROM contract_current c LEFT JOIN cw ON c.ctt_cms_contract_number = cw.contract_number
"""


def attach_warnings_gated(spark: SparkSession, tables_dir: str, gate_entity: str = "14",
                          gate_table_key: str = "nl14") -> DataFrame:
    """History rows joined to warnings only when the row's entity passes the gate."""
    hist = T.contract_history(spark, tables_dir).select(
        "ctt_cms_contract_number", "ctt_delivering_entity", "ctt_reporting_date")
    return W.attach_warnings_gated(hist, T.dq_log(spark, tables_dir), gate_entity, gate_table_key)


ATTACH_WARNINGS_GATED_SQL = f"""
WITH {CONTRACT_WARNINGS_CTE}
SELECT h.ctt_cms_contract_number, h.ctt_delivering_entity, h.ctt_reporting_date,
       cw.log_id, cw.Description AS warning
FROM contract_history h LEFT JOIN cw
  ON h.ctt_cms_contract_number = cw.contract_number AND h.ctt_delivering_entity = '14'
 AND ends_with(cw.FwkEntityId, 'nl14_pd_contract')
"""


def history_only_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows of contracts absent from the current layer."""
    return L.history_only(T.contract_history(spark, tables_dir), T.contract_current(spark, tables_dir))


HISTORY_ONLY_CONTRACTS_SQL = """
SELECT * FROM contract_history h WHERE NOT EXISTS (
  SELECT 1 FROM contract_current c WHERE c.ctt_cms_contract_number = h.ctt_cms_contract_number)
"""


def distinct_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history layer projected to the extract's columns, tagged and deduplicated."""
    return L.distinct_layer(T.contract_history(spark, tables_dir), "History")


DISTINCT_LAYER_SQL = """
SELECT DISTINCT 'History' AS layer_name, ctt_cms_contract_number, ctt_vin, ctt_asset_type_segment,
       ctt_delivering_entity AS entity_name, ctt_reporting_date AS reporting_date
FROM contract_history
"""


def merge_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current layer plus history of contracts absent from it."""
    return L.merge_layers(T.contract_current(spark, tables_dir), T.contract_history(spark, tables_dir))


MERGE_LAYERS_CTE = """
a AS (SELECT DISTINCT 'Standard' AS layer_name, ctt_cms_contract_number, ctt_vin, ctt_asset_type_segment,
             ctt_delivering_entity AS entity_name, ctt_reporting_date AS reporting_date FROM contract_current),
b AS (SELECT DISTINCT 'History' AS layer_name, ctt_cms_contract_number, ctt_vin, ctt_asset_type_segment,
             ctt_delivering_entity AS entity_name, ctt_reporting_date AS reporting_date FROM contract_history),
merged AS (
  SELECT * FROM a
  UNION
  SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.ctt_cms_contract_number = b.ctt_cms_contract_number)
)"""

MERGE_LAYERS_SQL = f"WITH {MERGE_LAYERS_CTE} SELECT * FROM merged"


def stack_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both layers stacked with a layer column, duplicates kept."""
    return L.stack_layers(T.contract_current(spark, tables_dir), T.contract_history(spark, tables_dir))


STACK_LAYERS_SQL = """
SELECT 'Standard' AS layer_name, * FROM contract_current
UNION ALL
SELECT 'History' AS layer_name, * FROM contract_history
"""


def mask_entity_code(spark: SparkSession, tables_dir: str, code: str = "XX00") -> DataFrame:
    """Current rows with the delivering entity overwritten by one fixed code."""
    return L.mask_constant(T.contract_current(spark, tables_dir), "ctt_delivering_entity", code)


MASK_ENTITY_CODE_SQL = """
SELECT ctt_cms_contract_number, ctt_vin, ctt_asset_type_segment, ctt_analysis_entity,
       'XX00' AS ctt_delivering_entity, ctt_reporting_date, ctt_financed_amount, ctt_term_months, load_ts
FROM contract_current
"""


def mask_contract_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct current contract numbers with their masked tokens."""
    return L.mask_contract_numbers(T.contract_current(spark, tables_dir))


MASK_CONTRACT_NUMBERS_SQL = f"""
SELECT ctt_cms_contract_number, {md5_token_sql('ctt_cms_contract_number')} AS masked
FROM (SELECT DISTINCT ctt_cms_contract_number FROM contract_current WHERE ctt_cms_contract_number IS NOT NULL)
"""


def _distinct_contract_warnings(log: DataFrame) -> DataFrame:
    return (W.contract_warnings(log).filter(F.col("contract_number").isNotNull())
            .select("contract_number", F.col("Description").alias("warning")).distinct())


def mask_vin_keep_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (VIN, warning) pairs of history rows with the evidence-keeping VIN mask.

    Both sides are reduced to distinct pairs before the join, so the hot placeholder contract
    does not multiply rows."""
    hist = (T.contract_history(spark, tables_dir).filter(F.col("ctt_vin").isNotNull())
            .select("ctt_cms_contract_number", "ctt_vin").distinct())
    w = _distinct_contract_warnings(T.dq_log(spark, tables_dir))
    pairs = hist.join(w, hist["ctt_cms_contract_number"] == w["contract_number"], "left")
    return L.mask_vin_keep_evidence(pairs.select("ctt_vin", "warning"))


MASK_VIN_KEEP_EVIDENCE_SQL = f"""
WITH {CONTRACT_WARNINGS_CTE},
pairs AS (
  SELECT DISTINCT h.ctt_vin, cw.Description AS warning
  FROM contract_history h LEFT JOIN cw ON h.ctt_cms_contract_number = cw.contract_number
  WHERE h.ctt_vin IS NOT NULL
)
SELECT ctt_vin, warning, {vin_token_sql('ctt_vin', 'warning')} AS masked FROM pairs
"""


def label_from_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row's anomaly description and 0/1 flag."""
    return W.label_from_warnings(T.dq_log(spark, tables_dir))


LABEL_FROM_WARNINGS_SQL = f"""
SELECT log_id,
  CASE WHEN coalesce(Description IN {VIN_WARNINGS_SQL}, false) THEN Description ELSE 'No anomaly detected for VIN' END AS anomaly_description,
  CAST(CASE WHEN coalesce(Description IN {VIN_WARNINGS_SQL}, false) THEN 1 ELSE 0 END AS INTEGER) AS anomaly_flag
FROM dq_log
"""


def warning_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract warnings whose payload yields no contract number, with the reason."""
    return W.warning_log_rejects(T.dq_log(spark, tables_dir))


WARNING_LOG_REJECTS_SQL = f"""
WITH {CONTRACT_WARNINGS_CTE}
SELECT log_id, FwkEntityId,
  CASE WHEN Output IS NULL THEN 'no_payload' WHEN NOT json_valid(Output) THEN 'invalid_json' ELSE 'no_key' END AS reason
FROM cw WHERE contract_number IS NULL
"""


def unmatched_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract warnings naming contracts that occur in neither layer."""
    return W.unmatched_warnings(T.dq_log(spark, tables_dir), T.contract_current(spark, tables_dir),
                                T.contract_history(spark, tables_dir))


UNMATCHED_WARNINGS_SQL = f"""
WITH {CONTRACT_WARNINGS_CTE}
SELECT log_id, FwkEntityId, Description, contract_number FROM cw
WHERE contract_number IS NOT NULL
  AND contract_number NOT IN (SELECT ctt_cms_contract_number FROM contract_current WHERE ctt_cms_contract_number IS NOT NULL)
  AND contract_number NOT IN (SELECT ctt_cms_contract_number FROM contract_history WHERE ctt_cms_contract_number IS NOT NULL)
"""


def warning_summary_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning rows and distinct warned contracts per entity table key and warning text."""
    return W.warning_summary_by_entity(T.dq_log(spark, tables_dir), T.entity_registry(spark, tables_dir))


WARNING_SUMMARY_BY_ENTITY_SQL = f"""
WITH {CONTRACT_WARNINGS_CTE}
SELECT r.table_key, cw.Description AS description, count(*) AS warnings,
       count(DISTINCT cw.contract_number) AS contracts,
       coalesce(cw.Description IN {VIN_WARNINGS_SQL}, false) AS is_vin_warning
FROM cw JOIN entity_registry r ON ends_with(cw.FwkEntityId, r.table_key || '_pd_contract')
GROUP BY 1, 2
"""


def approx_distinct_warned_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct contracts with a VIN warning per table key (exact when small)."""
    return W.approx_distinct_warned_contracts(T.dq_log(spark, tables_dir), T.entity_registry(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency, share and rank of each warning description in the log."""
    from flagforge.operators.profiling import value_counts as vc
    return vc(T.dq_log(spark, tables_dir), "Description")


VALUE_COUNTS_SQL = """
WITH c AS (SELECT Description AS value, count(*) AS count FROM dq_log WHERE Description IS NOT NULL GROUP BY 1)
SELECT value, count, count / sum(count) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count DESC, value ASC) AS INTEGER) AS rank
FROM c
"""


def filter_entities(spark: SparkSession, tables_dir: str,
                    allowed: tuple[str, ...] = ("14", "27", "33", "45", "72")) -> DataFrame:
    """History rows of the listed delivering entities."""
    return T.contract_history(spark, tables_dir).filter(F.col("ctt_delivering_entity").isin(list(allowed)))


FILTER_ENTITIES_SQL = """
SELECT * FROM contract_history WHERE ctt_delivering_entity IN ('14', '27', '33', '45', '72')
"""


def scan_entity_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows of registered entities, tagged with their table key."""
    from flagforge.functions.joins import broadcast_if_small
    reg = broadcast_if_small(T.entity_registry(spark, tables_dir)
                             .select(F.col("delivering_entity").alias("ctt_delivering_entity"),
                                     F.col("table_key").alias("table_name")))
    cur = T.contract_current(spark, tables_dir)
    return cur.join(reg, "ctt_delivering_entity", "inner").select("table_name", *CONTRACT_COLS)


SCAN_ENTITY_TABLES_SQL = """
SELECT r.table_key AS table_name, c.* FROM contract_current c
JOIN entity_registry r ON c.ctt_delivering_entity = r.delivering_entity
"""

"""Operators over the DQ framework's warning log.

A log row belongs to a contract table when its ``FwkEntityId`` ends with
``<table_key>_pd_contract``; its record key is the top-level contract number of the JSON
``Output`` payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagforge.functions.joins import broadcast_if_small
from flagforge.functions.labels import anomaly_description, anomaly_flag, is_vin_warning
from flagforge.functions.payload import is_contract_warning, is_json, payload_contract_number

KEY = "ctt_cms_contract_number"


def contract_warnings(log: DataFrame, table_key: str | None = None) -> DataFrame:
    """Log rows of contract tables (of one table key, or any), with ``contract_number``."""
    return (log.filter(is_contract_warning(F.col("FwkEntityId"), table_key))
            .withColumn("contract_number", payload_contract_number(F.col("Output"))))


def parse_warning_log(log: DataFrame, table_key: str) -> DataFrame:
    """Contract warnings of one entity table key, one row per log row."""
    return contract_warnings(log, table_key).select("log_id", "FwkEntityId", "Description", "contract_number")


def warnings_by_table_key(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Contract warnings tagged with the registry table key their source name ends with.

    "Ends with ``<key>_pd_contract``" is turned into equi-joins: for each distinct key length
    L in the registry (a handful), the last L characters before the suffix are a candidate key
    and are joined to the registry by equality. The join cost does not grow with the registry
    size, and the registry (size-checked) is broadcast when small.
    """
    suffix = len("_pd_contract")
    lengths = sorted(r[0] for r in registry.select(F.length("table_key")).distinct().collect() if r[0])
    keys = broadcast_if_small(registry.select("table_key", "delivering_entity"))
    cw = contract_warnings(log)
    prefix = F.expr(f"substring(FwkEntityId, 1, length(FwkEntityId) - {suffix})")
    cands = F.array(*[F.when(F.length(prefix) >= n, F.substring(prefix, -n, n)) for n in lengths]) if lengths \
        else F.array().cast("array<string>")
    tagged = cw.withColumn("_cand", F.explode(F.array_distinct(cands))).filter(F.col("_cand").isNotNull())
    return tagged.join(keys, tagged["_cand"] == keys["table_key"], "inner").drop("_cand")


def label_from_warnings(log: DataFrame) -> DataFrame:
    """Each log row's anomaly description and 0/1 training flag."""
    d = F.col("Description")
    return log.select("log_id", anomaly_description(d).alias("anomaly_description"),
                      anomaly_flag(d).alias("anomaly_flag"))


def _keyed_warnings(log: DataFrame) -> DataFrame:
    return (contract_warnings(log).filter(F.col("contract_number").isNotNull())
            .select("contract_number", "log_id", F.col("Description").alias("warning")))


def attach_warnings(records: DataFrame, log: DataFrame, key: str = KEY) -> DataFrame:
    """Left join of records to contract warnings on exact key text; one row per match.

    A hot key (the placeholder contract number) is split by adaptive skew-join handling.
    """
    w = _keyed_warnings(log)
    return records.join(w, records[key] == w["contract_number"], "left").drop("contract_number")


def attach_warnings_gated(records: DataFrame, log: DataFrame, gate_entity: str, gate_table_key: str,
                          key: str = KEY, entity_col: str = "ctt_delivering_entity") -> DataFrame:
    """As ``attach_warnings``, with a left-side gate inside the join condition: rows of other
    entities stay in the output, unmatched."""
    w = (contract_warnings(log, gate_table_key).filter(F.col("contract_number").isNotNull())
         .select("contract_number", "log_id", F.col("Description").alias("warning")))
    cond = (records[key] == w["contract_number"]) & (records[entity_col] == F.lit(gate_entity))
    return records.join(w, cond, "left").drop("contract_number")


def warning_log_rejects(log: DataFrame) -> DataFrame:
    """Contract warnings without a usable contract number, with the reason."""
    out = F.col("Output")
    reason = F.when(out.isNull(), "no_payload").when(~is_json(out), "invalid_json").otherwise("no_key")
    return (contract_warnings(log).filter(F.col("contract_number").isNull())
            .select("log_id", "FwkEntityId", reason.alias("reason")))


def unmatched_warnings(log: DataFrame, *layers: DataFrame, key: str = KEY) -> DataFrame:
    """Contract warnings whose contract number occurs in none of the given layers."""
    known = None
    for layer in layers:
        k = layer.select(F.col(key).alias("contract_number"))
        known = k if known is None else known.unionByName(k)
    known = known.filter(F.col("contract_number").isNotNull()).distinct()
    cw = parse_warning_log_all(log).filter(F.col("contract_number").isNotNull())
    return cw.join(known, "contract_number", "left_anti").select("log_id", "FwkEntityId", "Description",
                                                                 "contract_number")


def parse_warning_log_all(log: DataFrame) -> DataFrame:
    return contract_warnings(log).select("log_id", "FwkEntityId", "Description", "contract_number")


def warning_summary_by_entity(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Per (table key, warning text): warning rows and distinct warned contract numbers."""
    tagged = warnings_by_table_key(log, registry)
    return (tagged.groupBy("table_key", F.col("Description").alias("description"))
            .agg(F.count(F.lit(1)).alias("warnings"),
                 F.count_distinct("contract_number").alias("contracts"))
            .withColumn("is_vin_warning", is_vin_warning(F.col("description"))))


def approx_distinct_warned_contracts(log: DataFrame, registry: DataFrame, rsd: float = 0.01,
                                     exact_below: int = 1000) -> DataFrame:
    """Per table key: VIN-warning rows and an estimate of distinct warned contracts.

    The estimate is a HyperLogLog++ sketch; keys whose estimate is small are recounted exactly
    (cheap, since their distinct values are few), so small counts are exact.
    """
    vin = warnings_by_table_key(log, registry).filter(is_vin_warning(F.col("Description")))
    approx = vin.groupBy("table_key").agg(F.count(F.lit(1)).alias("warnings"),
                                          F.approx_count_distinct("contract_number", rsd).alias("_approx"))
    small = approx.filter(F.col("_approx") <= exact_below).select("table_key")
    exact = (vin.join(small, "table_key", "left_semi").groupBy("table_key")
             .agg(F.count_distinct("contract_number").alias("_exact")))
    return (approx.join(exact, "table_key", "left")
            .select("table_key", "warnings", F.coalesce("_exact", "_approx").cast("long").alias("approx_contracts")))


def finding_digest() -> Column:
    """Tells findings apart: rows of the log that agree in source, text and payload (exact text, NULLs equal)."""
    return F.sha2(F.to_json(F.struct("FwkEntityId", "Description", "Output")), 256)


def warning_reruns(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Per table key and month: contract warnings, those that a rerun logged again, and the hours
    between both. A rerun repeats a finding of the run just before it.

    Findings are compared by a digest, so that long payloads don't travel through the shuffles."""
    rows = warnings_by_table_key(log, registry.dropDuplicates(["table_key"])).select(
        "table_key", finding_digest().alias("finding"), "run_id", "logged_at")
    originals = rows.groupBy("table_key", "finding", (F.col("run_id") + 1).alias("run_id")).agg(
        F.min("logged_at").alias("first_logged_at"))
    hours = (F.expr("cast(cast(logged_at - first_logged_at as interval second) as decimal(18, 6))").cast("double") / 3600)
    month = F.trunc(F.col("logged_at").cast("date"), "month").cast("timestamp_ntz")
    return (rows.join(originals, ["table_key", "finding", "run_id"], "left").groupBy("table_key", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("warnings"), F.count("first_logged_at").alias("reruns"),
                 F.avg(hours).alias("mean_delay_hours"), F.max(hours).alias("max_delay_hours"))
            .filter(F.col("reruns") > 0))

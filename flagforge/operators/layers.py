"""Contract layers: current ("Standard") and history, projected, merged and stacked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagforge.functions.masks import md5_token, vin_token_keep_evidence

KEY = "ctt_cms_contract_number"
EXTRACT_LAYER_COLUMNS = ["layer_name", KEY, "ctt_vin", "ctt_asset_type_segment", "entity_name", "reporting_date"]


def distinct_layer(df: DataFrame, layer: str) -> DataFrame:
    """Project to the extract's columns, tag with the layer name, drop duplicates (NULLs equal)."""
    return df.select(
        F.lit(layer).alias("layer_name"), KEY, "ctt_vin", "ctt_asset_type_segment",
        F.col("ctt_delivering_entity").alias("entity_name"), F.col("ctt_reporting_date").alias("reporting_date"),
    ).distinct()


def history_only(history: DataFrame, current: DataFrame, key: str = KEY) -> DataFrame:
    """History rows whose key is absent from the current layer (NOT EXISTS; NULL keys survive).

    The current side is reduced to distinct keys first, which also collapses a hot key."""
    keys = current.select(key).filter(F.col(key).isNotNull()).distinct()
    return history.join(keys, key, "left_anti")


def merge_layers(current: DataFrame, history: DataFrame, key: str = KEY) -> DataFrame:
    """Current layer plus history rows of contracts absent from it; current wins per contract."""
    a = distinct_layer(current, "Standard")
    b = history_only(distinct_layer(history, "History"), a, key)
    return a.unionByName(b)


def stack_layers(current: DataFrame, history: DataFrame) -> DataFrame:
    """Both layers with a ``layer_name`` column; duplicates kept (UNION ALL)."""
    return (current.select(F.lit("Standard").alias("layer_name"), "*")
            .unionByName(history.select(F.lit("History").alias("layer_name"), "*"), allowMissingColumns=True))


def mask_constant(df: DataFrame, col: str, value: str) -> DataFrame:
    """Overwrite a column with one fixed code (NULLs too)."""
    return df.withColumn(col, F.lit(value).cast("string"))


def mask_contract_numbers(df: DataFrame, key: str = KEY) -> DataFrame:
    """Distinct non-NULL contract numbers with their masked token."""
    return (df.select(key).filter(F.col(key).isNotNull()).distinct()
            .withColumn("masked", md5_token(F.col(key))))


def mask_vin_keep_evidence(vin_warnings: DataFrame, vin: str = "ctt_vin", warning: str = "warning") -> DataFrame:
    """Distinct (VIN, warning) pairs with the evidence-keeping VIN token."""
    return (vin_warnings.select(vin, warning).filter(F.col(vin).isNotNull()).distinct()
            .withColumn("masked", vin_token_keep_evidence(F.col(vin), F.col(warning))))

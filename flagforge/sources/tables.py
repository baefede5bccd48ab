"""Load the input tables of a folder by name (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CONTRACT_COLUMNS = [
    "ctt_cms_contract_number", "ctt_vin", "ctt_asset_type_segment", "ctt_analysis_entity",
    "ctt_delivering_entity", "ctt_reporting_date", "ctt_financed_amount", "ctt_term_months", "load_ts",
]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def contract_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "contract_current")


def contract_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "contract_history")


def dq_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "dq_log")


def entity_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "entity_registry")


def extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "extract_lines")


def dq_config_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "dq_config_docs")


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "model_scores")

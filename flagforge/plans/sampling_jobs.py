"""Sampling and splitting jobs over the parsed extract."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagforge.operators import sampling as S
from flagforge.plans.extract_file_jobs import output_folder, parsed
from flagforge.sources import delimited as D
from flagforge.sources.extract_lines import PARSED_COLUMNS, row_key

LABEL = "anomaly_flag"


def keyed_extract(spark: SparkSession, tables_dir: str, staged: bool = True) -> DataFrame:
    """Parsed extract with ``row_key`` = source file and line, unique and stable per row; ``staged``
    as in ``parsed``."""
    p = parsed(spark, tables_dir, keep_source=True, staged=staged)
    return p.withColumn("row_key", row_key(F.col("file_name"), F.col("line_number"))).drop("file_name", "line_number")


def stratified_extract_sample(spark: SparkSession, tables_dir: str, frac: float = 0.01, seed: int = 42,
                              output_dir: str | None = None) -> DataFrame:
    """Exactly 1% of the parsed extract per label value, written as the ';' training input."""
    s = S.stratified_sample(keyed_extract(spark, tables_dir), LABEL, "row_key", frac, seed).select(*PARSED_COLUMNS)
    out = os.path.join(output_folder(spark, "training_sample", output_dir), "sample")
    D.write_delimited(s, out, sep=";")
    return D.read_delimited(spark, out, sep=";", schema=s.schema)


def approx_stratified_sample(spark: SparkSession, tables_dir: str, frac: float = 0.01, seed: int = 42) -> DataFrame:
    """Per-row Bernoulli sample at 1% of rows with a label; stratum sizes are only approximate."""
    d = keyed_extract(spark, tables_dir, staged=False).filter(F.col(LABEL).isNotNull())
    return S.bernoulli_sample(d, "row_key", frac, seed).select(*PARSED_COLUMNS)


def stratified_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """One stratified 80/20 train/test split of the parsed extract."""
    s = S.stratified_split(keyed_extract(spark, tables_dir), LABEL, "row_key", test_size, seed)
    return s.select("row_key", LABEL, "split")


def repeated_splits(spark: SparkSession, tables_dir: str, n_splits: int = 5, test_size: float = 0.2,
                    seed: int = 42) -> DataFrame:
    """Five independent stratified 80/20 splits of the parsed extract."""
    s = S.repeated_splits(keyed_extract(spark, tables_dir), LABEL, "row_key", n_splits, test_size, seed)
    return s.select("iteration", "row_key", LABEL, "split")

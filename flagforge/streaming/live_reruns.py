"""Match warnings that a rerun logs again to their first logging, as both arrive in the DQ log stream.

The stream is joined with itself on the finding and the run just before. A finding waits for its rerun only
as long as ``within`` says, so the join's state doesn't grow with the age of the stream. Rows that arrive more
than ``within`` behind the newest one may be passed over; the batch job of warning reruns counts those too.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagforge.operators.warnings import finding_digest, warnings_by_table_key

WITHIN = "7 days"
MATCHES = ("log_id bigint, table_key string, run_id bigint, logged_at timestamp_ntz, original_id bigint, "
           "first_logged_at timestamp_ntz")


def match_reruns(log_stream: DataFrame, registry: DataFrame, within: str = WITHIN) -> DataFrame:
    """Each warning with every equal one of the run before that was logged at most ``within`` apart."""
    rows = warnings_by_table_key(log_stream, registry.dropDuplicates(["table_key"])).select(
        "log_id", "table_key", finding_digest().alias("finding"), "run_id", "logged_at",
        F.col("logged_at").cast("timestamp").alias("time")).withWatermark("time", within)
    earlier = rows.select(F.col("log_id").alias("original_id"), F.col("table_key").alias("original_key"),
                          F.col("finding").alias("original_finding"), (F.col("run_id") + 1).alias("next_run_id"),
                          F.col("logged_at").alias("first_logged_at"), F.col("time").alias("original_time"))
    near = F.expr(f"time BETWEEN original_time - INTERVAL {within} AND original_time + INTERVAL {within}")
    same = (F.col("table_key") == F.col("original_key")) & (F.col("finding") == F.col("original_finding"))
    return rows.join(earlier, same & (F.col("run_id") == F.col("next_run_id")) & near).select(
        "log_id", "table_key", "run_id", "logged_at", "original_id", "first_logged_at")


def start(log_stream: DataFrame, registry: DataFrame, state_dir: str, checkpoint_dir: str, within: str = WITHIN,
          available_now: bool = True):
    w = (match_reruns(log_stream, registry, within).writeStream.format("parquet").outputMode("append")
         .option("path", os.path.join(state_dir, "matches")).option("checkpointLocation", checkpoint_dir))
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def reruns(spark: SparkSession, state_dir: str) -> DataFrame:
    """The matched warnings, each with the earliest of its originals and the hours between both."""
    found = spark.read.schema(MATCHES).parquet(os.path.join(state_dir, "matches"))
    first = found.groupBy("log_id", "table_key", "run_id", "logged_at").agg(
        F.min(F.struct("first_logged_at", "original_id")).alias("first"))
    seconds = F.expr("cast(cast(logged_at - first.first_logged_at as interval second) as decimal(18, 6))").cast("double")
    return first.select("log_id", "table_key", "run_id", "logged_at", "first.original_id", (seconds / 3600).alias("delay_hours"))

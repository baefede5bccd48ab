"""Warnings per table key over time, kept up to date from a DQ log stream: rolling 30-day counts and bursts.

Both views come from one summary per table key and hour: the first and last logging time and the numbers of
warnings. Summaries of different micro-batches combine, so rows may arrive in any order; a late row changes the
hour it belongs to, and with it every window and burst that holds this hour. The warnings of one hour always
belong to the same windows and the same burst, which is why hours are enough. The contracts of each hour are
kept beside them, since distinct contracts can't be added up.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagforge.functions.labels import is_vin_warning
from flagforge.operators.warnings import warnings_by_table_key
from flagforge.streaming.batch_tables import BatchTable, run_batches

HOURS = "table_key string, hour timestamp_ntz, first timestamp_ntz, last timestamp_ntz, warnings bigint, vin_warnings bigint"
CONTRACTS = "table_key string, hour timestamp_ntz, contract_number string"


def _hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("table_key", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                                 F.sum("warnings").alias("warnings"), F.sum("vin_warnings").alias("vin_warnings"))


def rolling_counts(hours: DataFrame, days: int = 30) -> DataFrame:
    """Per table key and midnight ``window_end``: the warnings of the ``days`` days before it, if any."""
    daily = hours.groupBy("table_key", F.window("hour", "1 day")["start"].alias("day")).agg(
        F.sum("warnings").alias("warnings"), F.sum("vin_warnings").alias("vin_warnings"))
    return daily.groupBy("table_key", F.window("day", f"{days} days", "1 day")["end"].alias("window_end")).agg(
        F.sum("warnings").alias("warnings"), F.sum("vin_warnings").alias("vin_warnings"))


def bursts(hours: DataFrame, contracts: DataFrame, gap: str = "6 hours") -> DataFrame:
    """Runs of a table key's warnings in which none is logged more than ``gap`` (at least an hour) after the one
    before. The windows run over one row an hour."""
    by_hour = Window.partitionBy("table_key").orderBy("hour")
    starts = F.coalesce(F.col("first") > F.lag("last").over(by_hour) + F.expr(f"INTERVAL {gap}"), F.lit(True))
    numbered = hours.withColumn("starts", starts.cast("int")).withColumn("burst", F.sum("starts").over(by_hour))
    named = (numbered.join(contracts, ["table_key", "hour"]).groupBy("table_key", "burst")
             .agg(F.count_distinct("contract_number").alias("contracts")))
    found = numbered.groupBy("table_key", "burst").agg(
        F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("warnings").alias("warnings"),
        F.sum("vin_warnings").alias("vin_warnings"))
    return found.join(named, ["table_key", "burst"], "left").select(
        "table_key", "burst_start", "burst_end", "warnings", "vin_warnings", F.coalesce("contracts", F.lit(0)).cast("long").alias("contracts"))


class WarningActivity:
    """The stored summaries; ``with_contracts`` also keeps the contracts of each hour, which bursts need."""

    def __init__(self, registry: DataFrame, state_dir: str, with_contracts: bool = False):
        self.registry = registry.dropDuplicates(["table_key"])
        self.hours = BatchTable(os.path.join(state_dir, "hours"), HOURS, _hourly)
        self.contracts = BatchTable(os.path.join(state_dir, "contracts"), CONTRACTS, DataFrame.distinct) if with_contracts else None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = warnings_by_table_key(batch, self.registry).withColumn("hour", F.window("logged_at", "1 hour")["start"])
        vin = is_vin_warning(F.col("Description")).cast("long")
        self.hours.add(rows.groupBy("table_key", "hour").agg(
            F.min("logged_at").alias("first"), F.max("logged_at").alias("last"), F.count(F.lit(1)).alias("warnings"),
            F.sum(vin).alias("vin_warnings")), batch_id)
        if self.contracts:
            self.contracts.add(rows.filter(F.col("contract_number").isNotNull())
                               .select("table_key", "hour", "contract_number").distinct(), batch_id)

    def rolling_counts(self, spark: SparkSession) -> DataFrame:
        return rolling_counts(self.hours.table(spark))

    def bursts(self, spark: SparkSession) -> DataFrame:
        return bursts(self.hours.table(spark), self.contracts.table(spark))


def start(log_stream: DataFrame, registry: DataFrame, state_dir: str, checkpoint_dir: str, with_contracts: bool = False,
          available_now: bool = True):
    activity = WarningActivity(registry, state_dir, with_contracts)
    return run_batches(log_stream, activity.process, checkpoint_dir, available_now), activity

"""One ticket per finding, kept up to date from a DQ log stream.

A run of the DQ framework that repeats the finding of the run before it extends the ticket; after a run without
the finding, the next one opens a new ticket. Micro-batches keep one summary per finding and run. They combine in
any order, so a late row can join two tickets into one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagforge.functions.payload import is_contract_warning
from flagforge.operators.warnings import finding_digest
from flagforge.streaming.batch_tables import BatchTable, run_batches

RUNS = ("finding string, run_id bigint, FwkEntityId string, Description string, log_id bigint, opened_at timestamp_ntz, "
        "last_logged_at timestamp_ntz, warnings bigint")


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.min("FwkEntityId").alias("FwkEntityId"), F.min("Description").alias("Description"), F.min("log_id").alias("log_id"),
        F.min("opened_at").alias("opened_at"), F.max("last_logged_at").alias("last_logged_at"), F.sum("warnings").alias("warnings"),
        F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"))


def _per_run(rows: DataFrame) -> DataFrame:
    return _summed(rows, "finding", "run_id").drop("first_run_id", "last_run_id")


def tickets(runs: DataFrame) -> DataFrame:
    """Tickets from one row per finding and run."""
    by_run = Window.partitionBy("finding").orderBy("run_id")
    opens = F.coalesce(F.col("run_id") > F.lag("run_id").over(by_run) + 1, F.lit(True)).cast("int")
    numbered = runs.withColumn("opens", opens).withColumn("ticket", F.sum("opens").over(by_run))
    return _summed(numbered, "finding", "ticket").select(
        F.col("log_id").alias("ticket_id"), "FwkEntityId", "Description", "first_run_id", "last_run_id", "opened_at",
        "last_logged_at", "warnings")


class TicketSink:
    def __init__(self, state_dir: str):
        self.runs = BatchTable(os.path.join(state_dir, "runs"), RUNS, _per_run)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(is_contract_warning(F.col("FwkEntityId"))).select(
            finding_digest().alias("finding"), "run_id", "FwkEntityId", "Description", "log_id", F.col("logged_at").alias("opened_at"),
            F.col("logged_at").alias("last_logged_at"), F.lit(1).cast("long").alias("warnings"))
        self.runs.add(_per_run(rows), batch_id)

    def table(self, spark: SparkSession) -> DataFrame:
        return tickets(self.runs.table(spark))


def start(log_stream: DataFrame, state_dir: str, checkpoint_dir: str, available_now: bool = True):
    sink = TicketSink(state_dir)
    return run_batches(log_stream, sink.process, checkpoint_dir, available_now), sink

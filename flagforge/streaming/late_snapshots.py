"""Alerts for months in which an entity's contract snapshot did not arrive on time.

Both contract layers are read as streams. Micro-batches keep the earliest and latest load of every entity and
month; the months that are owed, and those that are late, follow from this small table. The stream's clock is the
latest load seen so far. When it passes a deadline without a snapshot, one notice is written, and one more if rows
that arrive later prove that the snapshot was on time after all.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagforge.operators.contracts import DATE, ENTITY, KEY, PLACEHOLDER, month_start
from flagforge.streaming.batch_tables import BatchTable, run_batches

MONTHS = "delivering_entity string, month timestamp_ntz, first_loaded timestamp_ntz, last_loaded timestamp_ntz"
NOTICES = "delivering_entity string, month timestamp_ntz, notice string, at_batch bigint"
MONTH = ["delivering_entity", "month"]
RAISED, WITHDRAWN = "raised", "withdrawn"
DAYS_TO_DELIVER = 9  # after the month's last day; the deadline is the end of the last of them


def _per_month(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*MONTH).agg(F.min("first_loaded").alias("first_loaded"), F.max("last_loaded").alias("last_loaded"))


def late_months(months: DataFrame) -> DataFrame:
    """Owed months without a load by their deadline. An entity owes every month from its own first one to the
    latest month of any entity."""
    latest = months.agg(F.max("month").alias("latest"))
    owed = F.transform(F.expr("sequence(cast(first as date), cast(latest as date), interval 1 month)"), lambda m: m.cast("timestamp_ntz"))
    owed = months.groupBy("delivering_entity").agg(F.min("month").alias("first")).crossJoin(F.broadcast(latest)).select(
        "delivering_entity", F.explode(owed).alias("month"))
    deadline = F.col("month") + F.expr("INTERVAL 1 MONTH") + F.expr(f"INTERVAL {DAYS_TO_DELIVER} DAYS")
    late = F.col("first_loaded").isNull() | (F.col("first_loaded") > F.col("deadline"))
    return (owed.join(months, MONTH, "left").withColumn("deadline", deadline).filter(late)
            .select(*MONTH, "deadline", "first_loaded"))


class LateSnapshotSink:
    def __init__(self, state_dir: str, merge_every: int = 50):
        self.months = BatchTable(os.path.join(state_dir, "months"), MONTHS, _per_month, merge_every)
        self.log = BatchTable(os.path.join(state_dir, "notices"), NOTICES, DataFrame.distinct, merge_every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter((F.col(KEY) != PLACEHOLDER) & F.col(DATE).isNotNull()).select(
            F.col(ENTITY).alias("delivering_entity"), month_start(F.col(DATE)).alias("month"), F.col("load_ts").alias("first_loaded"),
            F.col("load_ts").alias("last_loaded"))
        self.months.add(_per_month(rows), batch_id)
        spark = batch.sparkSession
        months = self.months.table(spark)
        clock = months.agg(F.max("last_loaded").alias("clock"))
        due = late_months(months).crossJoin(F.broadcast(clock)).filter(F.col("deadline") < F.col("clock")).select(*MONTH)
        # A batch that runs again decides by the notices of earlier batches only, and so comes to the same ones.
        last = (self.notices(spark).filter(F.col("at_batch") < batch_id).groupBy(*MONTH).agg(F.max_by("notice", "at_batch").alias("notice"))
                .filter(F.col("notice") == RAISED).select(*MONTH))
        new = due.join(last, MONTH, "left_anti").withColumn("notice", F.lit(RAISED)).unionByName(
            last.join(due, MONTH, "left_anti").withColumn("notice", F.lit(WITHDRAWN)))
        self.log.add(new.withColumn("at_batch", F.lit(batch_id).cast("long")), batch_id)

    def notices(self, spark: SparkSession) -> DataFrame:
        """Every notice written so far: ``raised`` or ``withdrawn``, and in which micro-batch."""
        return self.log.table(spark)

    def table(self, spark: SparkSession) -> DataFrame:
        """All late months, once their deadlines have passed."""
        return late_months(self.months.table(spark))


def start(rows_stream: DataFrame, state_dir: str, checkpoint_dir: str, available_now: bool = True):
    sink = LateSnapshotSink(state_dir)
    return run_batches(rows_stream, sink.process, checkpoint_dir, available_now), sink

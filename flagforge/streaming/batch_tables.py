"""Tables maintained by streaming micro-batches, safe to replay.

Each micro-batch writes only what it adds, to a new folder ``<root>/batch_id=<n>/attempt=<id>``; the
table combines what all batches added, whatever their order. A batch that is re-run after a failure or
restart writes a new attempt with the same content, and readers take the newest attempt of every batch,
so nothing is counted twice and nothing is deleted. Files of a write that did not commit are never
visible. The stream's own checkpoint records which batches are committed.

Now and then a batch also writes what it and all earlier ones add up to, so that readers open a bounded
number of batches, however long the stream runs.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MERGE_EVERY = 50  # batches


class BatchTable:
    """Rows of ``schema``. ``combine`` reduces rows of any batches to those of the table; it must give the
    same for rows that it has combined before."""

    def __init__(self, root: str, schema: str, combine: Callable[[DataFrame], DataFrame], merge_every: int = MERGE_EVERY):
        self.root, self.schema, self.combine, self.merge_every = root, schema, combine, merge_every

    def add(self, rows: DataFrame, batch_id: int) -> None:
        self._write(rows, self.root, batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            # Written anew from what earlier merges and batches hold, also when this batch runs again.
            self._write(self._combined(rows.sparkSession, batch_id - 1, batch_id), f"{self.root}-merged", batch_id)

    def table(self, spark: SparkSession) -> DataFrame:
        """What all batches add up to; empty before the first one."""
        return self._combined(spark)

    def _combined(self, spark: SparkSession, last_merge: int | None = None, last_batch: int | None = None) -> DataFrame:
        """The newest merge, up to ``last_merge``, and the batches after it, up to ``last_batch``."""
        merged, added = self._read(spark, f"{self.root}-merged"), self._read(spark, self.root)
        if last_batch is not None:
            merged, added = merged.filter(F.col("batch_id") <= last_merge), added.filter(F.col("batch_id") <= last_batch)
        start = merged.agg(F.max("batch_id")).first()[0]
        if start is None:
            return self.combine(self._newest(added).drop("batch_id", "attempt"))
        parts = self._newest(merged.filter(F.col("batch_id") == start)).unionByName(self._newest(added.filter(F.col("batch_id") > start)))
        return self.combine(parts.drop("batch_id", "attempt"))

    def _write(self, rows: DataFrame, root: str, batch_id: int) -> None:
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(os.path.join(root, f"batch_id={batch_id}", f"attempt={attempt}"))

    def _read(self, spark: SparkSession, root: str) -> DataFrame:
        schema = f"{self.schema}, batch_id bigint, attempt string"
        try:
            return spark.read.schema(schema).parquet(root)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        newest = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
        return rows.join(F.broadcast(newest), ["batch_id", "attempt"], "left_semi")


class BatchCounts(BatchTable):
    """Counts in column ``value`` per combination of the other columns of ``schema``."""

    def __init__(self, root: str, schema: str, value: str):
        def add_up(rows: DataFrame) -> DataFrame:
            return rows.groupBy(*[c for c in rows.columns if c != value]).agg(F.sum(value).cast("long").alias(value))

        super().__init__(root, schema, add_up)

    def totals(self, spark: SparkSession) -> DataFrame:
        return self.table(spark)


def run_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool = True):
    """Start a streaming query that hands every micro-batch to ``process``."""
    w = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()

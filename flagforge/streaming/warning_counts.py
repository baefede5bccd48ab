"""Warning counts per entity table key and warning text, kept up to date from a DQ log
stream.

Rows may arrive in any order and late; none is dropped (there is no watermark, as the
logging time is not a cut-off). Two streaming queries share the tagged log stream:

* every row adds to its key's warning count;
* a streaming de-duplication on (table key, warning, contract) - held in Spark's state store,
  so each batch only looks up its own keys - passes on the first sighting of each contract,
  which adds to the key's distinct-contract count.

Each query writes what a micro-batch adds per key to a folder of its own (replay-safe); the output
table joins the totals of both.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagforge.functions.joins import null_safe_join
from flagforge.functions.labels import is_vin_warning
from flagforge.operators.warnings import warnings_by_table_key
from flagforge.streaming.batch_tables import BatchCounts

KEYS = ["table_key", "description"]


class WarningCountsSink:
    def __init__(self, state_dir: str):
        self.rows = BatchCounts(os.path.join(state_dir, "warnings"),
                                "table_key string, description string, warnings bigint", "warnings")
        self.contracts = BatchCounts(os.path.join(state_dir, "contracts"),
                                     "table_key string, description string, contracts bigint", "contracts")

    def add_rows(self, batch: DataFrame, batch_id: int) -> None:
        self.rows.add(batch.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("warnings")), batch_id)

    def add_first_sightings(self, batch: DataFrame, batch_id: int) -> None:
        self.contracts.add(batch.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("contracts")), batch_id)

    def table(self, spark: SparkSession) -> DataFrame:
        t = null_safe_join(self.rows.totals(spark), self.contracts.totals(spark), KEYS, "left")
        return t.select(*KEYS, "warnings", F.coalesce("contracts", F.lit(0)).cast("long").alias("contracts"),
                        is_vin_warning(F.col("description")).alias("is_vin_warning"))


def start(log_stream: DataFrame, registry: DataFrame, state_dir: str, checkpoint_dir: str,
          available_now: bool = True):
    """Start both streaming queries; returns them and the sink holding the output table."""
    sink = WarningCountsSink(state_dir)
    tagged = warnings_by_table_key(log_stream, registry).select(
        "table_key", F.col("Description").alias("description"), "contract_number")
    firsts = tagged.filter(F.col("contract_number").isNotNull()).dropDuplicates(KEYS + ["contract_number"])
    queries = []
    for name, stream, fn in (("warnings", tagged, sink.add_rows), ("contracts", firsts, sink.add_first_sightings)):
        w = (stream.writeStream.foreachBatch(fn).outputMode("append")
             .option("checkpointLocation", os.path.join(checkpoint_dir, name)))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        queries.append(w.start())
    return queries, sink


def await_all(queries) -> None:
    for q in queries:
        q.awaitTermination()

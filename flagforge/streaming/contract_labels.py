"""Per-contract VIN-anomaly labels for the current layer, upserted as warnings stream in.

Each micro-batch of log rows is matched to the current contracts (a stream-static join on the
exact payload contract number) and counted per contract; only these counts are written. The label
table adds them up: a contract's flag turns to 1 with its first VIN warning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagforge.functions.labels import is_vin_warning
from flagforge.operators.warnings import contract_warnings
from flagforge.streaming.batch_tables import BatchCounts

KEY = "ctt_cms_contract_number"
LABEL_SCHEMA = "ctt_cms_contract_number string, vin_warnings bigint"


class ContractLabelSink:
    def __init__(self, contracts: DataFrame, state_dir: str):
        self.contracts = contracts.select(KEY).filter(F.col(KEY).isNotNull()).distinct()
        self.labels = BatchCounts(os.path.join(state_dir, "labels"), LABEL_SCHEMA, "vin_warnings")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        w = (contract_warnings(batch).filter(F.col("contract_number").isNotNull() & is_vin_warning(F.col("Description")))
             .groupBy(F.col("contract_number").alias(KEY)).agg(F.count(F.lit(1)).alias("vin_warnings")))
        self.labels.add(w.join(self.contracts, KEY, "left_semi"), batch_id)

    def table(self, spark: SparkSession) -> DataFrame:
        counts = self.labels.totals(spark)
        d = self.contracts.join(counts, KEY, "left")
        n = F.coalesce(F.col("vin_warnings"), F.lit(0)).cast("long")
        return d.select(KEY, n.alias("vin_warnings"), F.when(n > 0, 1).otherwise(0).cast("int").alias("anomaly_flag"))


def start(log_stream: DataFrame, contracts: DataFrame, state_dir: str, checkpoint_dir: str,
          available_now: bool = True):
    sink = ContractLabelSink(contracts, state_dir)
    w = log_stream.writeStream.foreachBatch(sink.process).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start(), sink

"""Spark session settings for the jobs, and the checkpoint folder they cut lineage into."""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_STAGED = threading.local()  # folders that stage_table wrote in this thread, oldest first


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "flagforge",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew-join splitting on.

    Adaptive execution re-plans joins at runtime: a side whose measured shuffle output is
    below the adaptive broadcast threshold becomes a broadcast, and partitions far above
    the median are split, which is how hot join keys (such as the placeholder contract
    number) are spread over several tasks.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs read the setting from the session. Where it is unset, a local session gets a fresh folder
    under the system temporary directory; on a cluster that is an error, since machines would
    write to disks that the others cannot read.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = os.path.join(os.environ.get("TMPDIR", "/tmp"), f"flagforge-checkpoints-{uuid.uuid4().hex}")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once as Parquet under the shared checkpoint folder and read
    it back.

    Jobs that make several passes over an expensive input read the staged copy instead of
    recomputing it, and a lost executor re-reads the staged files instead of recomputing the
    upstream plan (the lineage is cut). Unlike ``DataFrame.checkpoint``, the input is computed
    only once."""
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "stages", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    _staged().append(path)
    return spark.read.parquet(path)


def _staged() -> list[str]:
    if not hasattr(_STAGED, "folders"):
        _STAGED.folders = []
    return _STAGED.folders


def stage_result(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage what ``build`` returns, then remove the tables that were staged on the way to it.

    Only folders written by this call are removed; DataFrames that ``build`` made must not be used
    afterwards."""
    before = len(_staged())
    result = stage_table(build(), name)
    *on_the_way, kept = _staged()[before:]
    for folder in on_the_way:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _staged()[before:] = [kept]
    return result

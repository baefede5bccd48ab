import os
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from flagforge.plans import streaming_jobs as StJ
from flagforge.plans import warning_jobs as WJ
from flagforge.sources import tables as T
from flagforge.streaming import contract_labels, warning_counts
from flagforge.streaming.batch_tables import BatchCounts
from tests.conftest import data_root
from tests.oracle import assert_same, duck_connection


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))


def _split_log(spark, d, src, parts, seed):
    """Write the log as shuffled chunks (arrival order is random, late rows included)."""
    log = T.dq_log(spark, d).withColumn("_r", F.rand(seed))
    log = log.withColumn("_part", (F.col("_r") * parts).cast("int"))
    chunks = [log.filter(F.col("_part") == i).drop("_r", "_part") for i in range(parts)]
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    return chunks, order


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_warning_counts_survive_restart(spark, tmp_path, folder):
    d = os.path.join(data_root(), folder)
    src = str(tmp_path / "src")
    chunks, order = _split_log(spark, d, src, 4, 7)
    schema = T.dq_log(spark, d).schema
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    reg = T.entity_registry(spark, d)
    for step, i in enumerate(order):
        chunks[i].write.mode("overwrite").parquet(os.path.join(src, f"part{step}"))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(os.path.join(src, "*"))
        # each start is a restart that resumes from the checkpoint
        qs, sink = warning_counts.start(stream, reg, state, ckpt)
        warning_counts.await_all(qs)
    got = sink.table(spark)
    want = WJ.warning_summary_by_entity(spark, d)
    cols = ["table_key", "description", "warnings", "contracts", "is_vin_warning"]
    assert _rows(got, cols) == _rows(want, cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_contract_labels_match_batch(spark, tmp_path, folder):
    d = os.path.join(data_root(), folder)
    src = str(tmp_path / "src")
    chunks, order = _split_log(spark, d, src, 3, 11)
    schema = T.dq_log(spark, d).schema
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    for step, i in enumerate(order):
        chunks[i].write.mode("overwrite").parquet(os.path.join(src, f"part{step}"))
        stream = spark.readStream.schema(schema).parquet(os.path.join(src, "*"))
        q, sink = contract_labels.start(stream, T.contract_current(spark, d), state, ckpt)
        q.awaitTermination()
    assert_same(sink.table(spark), duck_connection(d), StJ.STREAMING_CONTRACT_LABELS_SQL)


def test_registered_streaming_jobs(spark, tmp_path):
    d = os.path.join(data_root(), "sf0.01")
    got = StJ.streaming_warning_counts(spark, d, str(tmp_path / "a"))
    assert got.count() == WJ.warning_summary_by_entity(spark, d).count()
    scores = StJ.streaming_contract_scoring(spark, d, str(tmp_path / "b"))
    assert scores.count() == T.contract_current(spark, d).count()
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_replayed_batch_counts_once(spark, tmp_path):
    d = os.path.join(data_root(), "sf0.001")
    sink = warning_counts.WarningCountsSink(str(tmp_path / "state"))
    rows = WJ.warning_summary_by_entity(spark, d).select("table_key", "description")
    batch = rows.unionByName(rows)
    sink.add_rows(batch, 0)
    sink.add_rows(batch, 0)  # the same micro-batch run again after a restart
    sink.add_rows(rows, 1)
    got = {(r["table_key"], r["description"]): r["warnings"] for r in sink.rows.totals(spark).collect()}
    assert got and all(v == 3 for v in got.values())


def test_jobs_resume_with_new_log_rows(spark, small_dir, tmp_path):
    tables, out = tmp_path / "tables", str(tmp_path / "out")
    tables.mkdir()
    for name in ("contract_current", "entity_registry"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), tables / f"{name}.parquet")
    log, arrived = T.dq_log(spark, small_dir), str(tables / "dq_log.parquet")
    for part in (0, 1):
        log.filter(F.pmod("log_id", F.lit(2)) == part).write.mode("append").parquet(arrived)
        counts = StJ.streaming_warning_counts(spark, str(tables), out)
        labels = StJ.streaming_contract_labels(spark, str(tables), out)
    cols = ["table_key", "description", "warnings", "contracts", "is_vin_warning"]
    assert _rows(counts, cols) == _rows(WJ.warning_summary_by_entity(spark, small_dir), cols)
    assert_same(labels, duck_connection(small_dir), StJ.STREAMING_CONTRACT_LABELS_SQL)


def test_unreadable_state_is_an_error(spark, tmp_path):
    counts = BatchCounts(str(tmp_path / "none"), "k string, n bigint", "n")
    assert counts.totals(spark).isEmpty()
    broken = BatchCounts(str(tmp_path), "k string, k string, n bigint", "n")
    with pytest.raises(AnalysisException):
        broken.totals(spark).collect()

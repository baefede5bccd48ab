"""Streams whose rows arrive shuffled, in several files and with restarts in between."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from flagforge.plans import streaming_jobs as StJ
from flagforge.sources import tables as T
from flagforge.streaming import late_snapshots
from flagforge.streaming.batch_tables import BatchCounts
from tests.conftest import data_root
from tests.oracle import assert_same, duck_connection

JOBS = [
    (StJ.streaming_warning_trend, StJ.STREAMING_WARNING_TREND_SQL),
    (StJ.streaming_warning_bursts, StJ.STREAMING_WARNING_BURSTS_SQL),
    (StJ.streaming_warning_tickets, StJ.STREAMING_WARNING_TICKETS_SQL),
    (StJ.late_snapshot_alerts, StJ.LATE_SNAPSHOT_ALERTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_late_rows_and_restarts_change_nothing(spark, tmp_path, folder, job, sql):
    d, tables, out = os.path.join(data_root(), folder), tmp_path / "tables", str(tmp_path / "out")
    tables.mkdir()
    os.symlink(os.path.join(d, "entity_registry.parquet"), tables / "entity_registry.parquet")
    names = ["contract_current", "contract_history"] if job is StJ.late_snapshot_alerts else ["dq_log"]
    for part in (1, 0, 2):
        for name in names:
            rows = T.load_table(spark, d, name)
            rows.filter(F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == part).write.mode("append").parquet(str(tables / f"{name}.parquet"))
        result = job(spark, str(tables), out)
    assert_same(result, duck_connection(d), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reruns_are_matched_across_restarts(spark, tmp_path, folder):
    d, tables, out = os.path.join(data_root(), folder), tmp_path / "tables", str(tmp_path / "out")
    tables.mkdir()
    os.symlink(os.path.join(d, "entity_registry.parquet"), tables / "entity_registry.parquet")
    log = T.dq_log(spark, d)
    # Cut in the middle of a delay, so that an original and its rerun arrive on either side of a restart.
    pair = duck_connection(d).execute(f"SELECT logged_at, delay_hours FROM ({StJ.STREAMING_WARNING_RERUNS_SQL}) ORDER BY log_id").fetchone()
    cut = F.lit(str(pair[0] - timedelta(hours=pair[1] / 2))).cast("timestamp_ntz")
    for part in (F.col("logged_at") < cut, F.col("logged_at") >= cut):
        log.filter(part).coalesce(1).write.mode("append").parquet(str(tables / "dq_log.parquet"))
        result = StJ.streaming_warning_reruns(spark, str(tables), out)
    assert_same(result, duck_connection(d), StJ.STREAMING_WARNING_RERUNS_SQL)


def test_readers_open_a_bounded_number_of_batches(spark, tmp_path):
    counts = BatchCounts(str(tmp_path / "counts"), "k string, n bigint", "n")
    counts.merge_every = 3
    one = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n bigint")
    for batch in range(7):
        counts.add(one, batch)
    counts.add(one, 5)  # runs again after a restart, and merges again
    assert {tuple(r) for r in counts.totals(spark).collect()} == {("a", 7), ("b", 14)}
    plan = counts.totals(spark)._jdf.queryExecution().executedPlan().toString()
    assert "batch_id" in plan and "> 5" in plan


def test_notices_are_raised_once_and_withdrawn(spark, tmp_path):
    def rows(*values):
        return spark.createDataFrame([(c, e, datetime(2024, m, 28), loaded) for c, e, m, loaded in values],
                                     "ctt_cms_contract_number string, ctt_delivering_entity string, ctt_reporting_date timestamp_ntz, load_ts timestamp_ntz")

    sink = late_snapshots.LateSnapshotSink(str(tmp_path))
    batches = [
        rows(("1", "14", 1, datetime(2024, 2, 3)), ("2", "27", 1, datetime(2024, 2, 10))),  # both in time, the second just so
        rows(("1", "14", 3, datetime(2024, 4, 20)), ("000000000000", "27", 2, datetime(2024, 3, 1))),
        rows(("9", "14", 2, datetime(2024, 3, 2))),  # arrives late, but was loaded in time
        rows(("2", "27", 2, datetime(2024, 5, 1))),
    ]
    for n, batch in enumerate(batches):
        sink.process(batch, n)
    sink.process(batches[3], 3)  # the same micro-batch after a restart
    got = sorted((r["delivering_entity"], r["month"].month, r["notice"], r["at_batch"]) for r in sink.notices(spark).collect())
    assert got == [("14", 2, "raised", 1), ("14", 2, "withdrawn", 2), ("14", 3, "raised", 1), ("27", 2, "raised", 1), ("27", 3, "raised", 1)]
    late = {(r["delivering_entity"], r["month"].month): r["first_loaded"] for r in sink.table(spark).collect()}
    assert late == {("14", 3): datetime(2024, 4, 20), ("27", 2): datetime(2024, 5, 1), ("27", 3): None}


def test_reruns_are_found_whatever_file_holds_them(spark, small_dir, tmp_path):
    key = T.entity_registry(spark, small_dir).first()["table_key"]
    (tmp_path / "entity_registry.parquet").symlink_to(os.path.join(small_dir, "entity_registry.parquet"))
    for n, year in enumerate((2024, 2020, 2022)):  # each file is years away from the one before it
        rows = [(10 * n + run, run, f"dqf_std_{key}_pd_contract", "a warning", f'{{"ctt_cms_contract_number":"{n}"}}', datetime(year, 5, run))
                for run in (1, 2)]
        spark.createDataFrame(rows, T.dq_log(spark, small_dir).schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "dq_log.parquet"))
    found = StJ.streaming_warning_reruns(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert {(r["log_id"], r["original_id"], r["delay_hours"]) for r in found} == {(2, 1, 24.0), (12, 11, 24.0), (22, 21, 24.0)}


@pytest.mark.parametrize("job,names", [
    (StJ.streaming_warning_counts, ["dq_log"]),
    (StJ.late_snapshot_alerts, ["contract_current", "contract_history"]),
], ids=["streaming_warning_counts", "late_snapshot_alerts"])
def test_files_that_lie_ready_make_one_batch(spark, small_dir, tmp_path, job, names):
    (tmp_path / "entity_registry.parquet").symlink_to(os.path.join(small_dir, "entity_registry.parquet"))
    for name in names:
        T.load_table(spark, small_dir, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    job(spark, str(tmp_path), str(tmp_path / "out"))
    assert {p.name for p in (tmp_path / "out").glob("*/state/*/batch_id=*")} == {"batch_id=0"}

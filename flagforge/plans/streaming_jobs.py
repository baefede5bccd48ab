"""Streaming jobs run to completion over the tables of a folder (each table file is read as
a stream source), returning the maintained output table.

State and stream checkpoints lie in ``output_dir``: a later call with the same folder goes on where
the last one stopped and reads only what has arrived since. Without ``output_dir`` each call starts
anew."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flagforge.plans.extract_file_jobs import output_folder
from flagforge.plans.sql_snippets import PAYLOAD_KEY_SQL, VIN_WARNINGS_SQL
from flagforge.sources import tables as T
from flagforge.streaming import (contract_labels, contract_scoring, late_snapshots, live_reruns, warning_activity,
                                 warning_counts, warning_tickets)


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table's Parquet files read as a stream source.

    Each run takes all files that have arrived as one batch, unless ``files_per_batch`` cuts them up: every
    batch has a fixed cost, however small its files, and its newest rows decide which later ones are too late."""
    static = T.load_table(spark, tables_dir, name)
    path = T.table_path(tables_dir, name)
    reader = spark.readStream.schema(static.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        # A single-file table is matched by a glob over its folder, since a file stream
        # source watches a folder or a pattern, not one file.
        path = path[:-1] + f"[{path[-1]}]"
    return reader.parquet(path)


def _stream_folder(spark: SparkSession, job: str, output_dir: str | None) -> str:
    return os.path.join(output_dir, job) if output_dir else output_folder(spark, job)


def streaming_warning_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Warning counts per table key and text, maintained from the DQ log read as a stream."""
    out = _stream_folder(spark, "warning_counts_stream", output_dir)
    qs, sink = warning_counts.start(table_stream(spark, tables_dir, "dq_log"), T.entity_registry(spark, tables_dir),
                                    os.path.join(out, "state"), os.path.join(out, "checkpoint"))
    warning_counts.await_all(qs)
    return sink.table(spark)


def streaming_contract_labels(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-contract VIN-anomaly labels of the current layer, upserted from the streamed log."""
    out = _stream_folder(spark, "contract_labels_stream", output_dir)
    q, sink = contract_labels.start(table_stream(spark, tables_dir, "dq_log"), T.contract_current(spark, tables_dir),
                                    os.path.join(out, "state"), os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return sink.table(spark)


def streaming_contract_scoring(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Scores of current-layer contract rows as they arrive, from the plain logistic model
    fitted once on the extract's training rows and kept in the stream's folder."""
    from flagforge.operators import models as Mo
    from flagforge.plans.feature_jobs import TARGET
    from flagforge.plans.model_jobs import _fitted

    def fit():
        _, train, prep = _fitted(spark, tables_dir)
        return prep, Mo.fit_logistic(prep.transform(train), TARGET, False)

    out = _stream_folder(spark, "contract_scores_stream", output_dir)
    prep, model = contract_scoring.stored_model(spark, os.path.join(out, "model"), fit)
    sink = os.path.join(out, "scores")
    q = contract_scoring.start(table_stream(spark, tables_dir, "contract_current"), prep, model, sink,
                               os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(sink)


STREAMING_CONTRACT_LABELS_SQL = """
WITH cw AS (
  SELECT CASE WHEN json_valid(Output) THEN json_extract_string(Output, '$.ctt_cms_contract_number') END AS k, Description
  FROM dq_log WHERE ends_with(FwkEntityId, '_pd_contract')),
c AS (SELECT DISTINCT ctt_cms_contract_number FROM contract_current WHERE ctt_cms_contract_number IS NOT NULL)
SELECT c.ctt_cms_contract_number,
       CAST(count(cw.k) FILTER (WHERE cw.Description IN ('Warning Prio 2/VIN is used by more than one contract',
         'Warning Prio 1/VIN missing or not valid', 'Warning Prio 2/VIN holds special characters',
         'Warning Prio 2/VIN holds the letters I, O or Q', 'Warning Prio 2/VIN not found in the vehicle master lookup'))
         AS BIGINT) AS vin_warnings,
       CAST(CASE WHEN count(cw.k) FILTER (WHERE cw.Description IN ('Warning Prio 2/VIN is used by more than one contract',
         'Warning Prio 1/VIN missing or not valid', 'Warning Prio 2/VIN holds special characters',
         'Warning Prio 2/VIN holds the letters I, O or Q', 'Warning Prio 2/VIN not found in the vehicle master lookup'))
         > 0 THEN 1 ELSE 0 END AS INTEGER) AS anomaly_flag
FROM c LEFT JOIN cw ON c.ctt_cms_contract_number = cw.k GROUP BY 1
"""


def _warning_activity(spark: SparkSession, tables_dir: str, job: str, output_dir: str | None, with_contracts: bool):
    out = _stream_folder(spark, job, output_dir)
    q, activity = warning_activity.start(table_stream(spark, tables_dir, "dq_log"), T.entity_registry(spark, tables_dir),
                                         os.path.join(out, "state"), os.path.join(out, "checkpoint"), with_contracts)
    q.awaitTermination()
    return activity


def streaming_warning_trend(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Warnings of the last 30 days per table key, day by day, maintained from the streamed log."""
    return _warning_activity(spark, tables_dir, "warning_trend_stream", output_dir, False).rolling_counts(spark)


TABLE_KEY_WARNINGS_CTE = f"""
r AS (SELECT k.table_key, l.logged_at, {PAYLOAD_KEY_SQL} AS contract_number,
             CASE WHEN Description IN {VIN_WARNINGS_SQL} THEN 1 ELSE 0 END AS vin
      FROM dq_log l JOIN (SELECT DISTINCT table_key FROM entity_registry) k ON ends_with(l.FwkEntityId, k.table_key || '_pd_contract'))"""

STREAMING_WARNING_TREND_SQL = f"""WITH {TABLE_KEY_WARNINGS_CTE}
SELECT table_key, CAST(date_trunc('day', logged_at) AS TIMESTAMP) + to_days(CAST(d AS INTEGER)) AS window_end, count(*) AS warnings,
       CAST(sum(vin) AS BIGINT) AS vin_warnings
FROM r, range(1, 31) t(d) GROUP BY 1, 2
"""


def streaming_warning_bursts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Warnings of each table key in bursts without a pause of over six hours, maintained from the streamed log."""
    return _warning_activity(spark, tables_dir, "warning_bursts_stream", output_dir, True).bursts(spark)


STREAMING_WARNING_BURSTS_SQL = f"""WITH {TABLE_KEY_WARNINGS_CTE},
s AS (SELECT *, CASE WHEN logged_at <= lag(logged_at) OVER (PARTITION BY table_key ORDER BY logged_at) + INTERVAL 6 HOUR
                     THEN 0 ELSE 1 END AS starts FROM r),
b AS (SELECT *, sum(starts) OVER (PARTITION BY table_key ORDER BY logged_at, starts DESC ROWS UNBOUNDED PRECEDING) AS burst FROM s)
SELECT table_key, min(logged_at) AS burst_start, max(logged_at) AS burst_end, count(*) AS warnings, CAST(sum(vin) AS BIGINT) AS vin_warnings,
       count(DISTINCT contract_number) AS contracts
FROM b GROUP BY table_key, burst
"""


def streaming_warning_tickets(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One ticket per finding of consecutive runs, maintained from the streamed log."""
    out = _stream_folder(spark, "warning_tickets_stream", output_dir)
    q, sink = warning_tickets.start(table_stream(spark, tables_dir, "dq_log"), os.path.join(out, "state"),
                                    os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return sink.table(spark)


STREAMING_WARNING_TICKETS_SQL = """
WITH s AS (SELECT *, CASE WHEN run_id <= lag(run_id) OVER (PARTITION BY FwkEntityId, Description, Output ORDER BY run_id, log_id) + 1
                          THEN 0 ELSE 1 END AS opens FROM dq_log WHERE ends_with(FwkEntityId, '_pd_contract')),
t AS (SELECT *, sum(opens) OVER (PARTITION BY FwkEntityId, Description, Output ORDER BY run_id, log_id) AS ticket FROM s)
SELECT min(log_id) AS ticket_id, FwkEntityId, Description, min(run_id) AS first_run_id, max(run_id) AS last_run_id,
       min(logged_at) AS opened_at, max(logged_at) AS last_logged_at, count(*) AS warnings
FROM t GROUP BY FwkEntityId, Description, Output, ticket
"""


def streaming_warning_reruns(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Warnings that a rerun logged again within a week, matched to their first logging in the streamed log."""
    out = _stream_folder(spark, "warning_reruns_stream", output_dir)
    state = os.path.join(out, "state")
    live_reruns.start(table_stream(spark, tables_dir, "dq_log"), T.entity_registry(spark, tables_dir), state,
                      os.path.join(out, "checkpoint")).awaitTermination()
    return live_reruns.reruns(spark, state)


STREAMING_WARNING_RERUNS_SQL = """
WITH r AS (SELECT k.table_key, l.* FROM dq_log l JOIN (SELECT DISTINCT table_key FROM entity_registry) k
           ON ends_with(l.FwkEntityId, k.table_key || '_pd_contract'))
SELECT r.log_id, r.table_key, r.run_id, r.logged_at, arg_min(o.log_id, (o.logged_at, o.log_id)) AS original_id,
       epoch_us(r.logged_at - min(o.logged_at)) / 3600000000.0 AS delay_hours
FROM r JOIN dq_log o ON r.run_id = o.run_id + 1 AND r.FwkEntityId = o.FwkEntityId
     AND r.Description IS NOT DISTINCT FROM o.Description AND r.Output IS NOT DISTINCT FROM o.Output
     AND r.logged_at BETWEEN o.logged_at - INTERVAL 7 DAY AND o.logged_at + INTERVAL 7 DAY
GROUP BY 1, 2, 3, r.logged_at
"""


def late_snapshot_alerts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Months in which an entity's snapshot did not arrive on time, maintained from both streamed layers."""
    out = _stream_folder(spark, "late_snapshots_stream", output_dir)
    both = table_stream(spark, tables_dir, "contract_current").unionByName(table_stream(spark, tables_dir, "contract_history"))
    q, sink = late_snapshots.start(both, os.path.join(out, "state"), os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return sink.table(spark)


LATE_SNAPSHOT_ALERTS_SQL = """
WITH m AS (
  SELECT ctt_delivering_entity AS e, CAST(date_trunc('month', ctt_reporting_date) AS TIMESTAMP) AS month, min(load_ts) AS first_loaded
  FROM (SELECT * FROM contract_current UNION ALL SELECT * FROM contract_history)
  WHERE ctt_cms_contract_number <> '000000000000' AND ctt_reporting_date IS NOT NULL GROUP BY 1, 2),
g AS (SELECT e, unnest(generate_series(min(month), (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS month FROM m GROUP BY e)
SELECT g.e AS delivering_entity, g.month, g.month + INTERVAL 1 MONTH + INTERVAL 9 DAY AS deadline, m.first_loaded
FROM g LEFT JOIN m ON m.e = g.e AND m.month = g.month
WHERE m.first_loaded IS NULL OR m.first_loaded > g.month + INTERVAL 1 MONTH + INTERVAL 9 DAY
"""

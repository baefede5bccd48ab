"""Jobs over the raw lines of the chunked labelled-extract CSV files."""

from __future__ import annotations

import os
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagforge.plans.extract_sql import MERGED_CTE, PARSE_DATE_SQL, FIELD_COUNTS_CTE, PARSED_CTE
from flagforge.session import checkpoint_root, stage_table
from flagforge.sources import delimited as D
from flagforge.sources import extract_lines as X
from flagforge.sources import tables as T


def output_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """A fresh folder for one run of a job: ``<output_dir>/run-<time>-<id>``, or one under the
    shared checkpoint root. Runs never delete earlier output; ``newest_output`` finds the run that
    supersedes the others."""
    run = f"run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    if output_dir:
        return os.path.join(output_dir, run)
    return os.path.join(checkpoint_root(spark), "outputs", job, run)


def newest_output(spark: SparkSession, output_dir: str, part: str) -> str:
    """Path of the newest complete output ``part`` (such as ``merged`` or ``history_layer``) that a
    job wrote under ``output_dir``. Unfinished runs are passed over."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(output_dir, "run-*", part, "_SUCCESS"))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    done = sorted(str(f.getPath().getParent().toString()) for f in found or [])
    if not done:
        raise FileNotFoundError(f"no finished run of {part} under {output_dir}")
    return done[-1]


def parsed(spark: SparkSession, tables_dir: str, keep_source: bool = False, staged: bool = False) -> DataFrame:
    """The parsed extract; ``staged`` writes it once for jobs that make several passes."""
    df = X.parsed_extract(T.extract_lines(spark, tables_dir), keep_source)
    return stage_table(df, "parsed_extract") if staged else df


def merge_extract_chunks(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stack every chunk file by column name, drop over-long lines, write one ';' text with one header.

    Returns the merged rows read back from the written parts, so the result is what was written;
    the count of dropped lines is written beside it."""
    lines = T.extract_lines(spark, tables_dir)
    out = output_folder(spark, "merged_extract", output_dir)
    D.write_splittable(X.merged_text(lines), os.path.join(out, "merged"))
    dropped = X.bad_lines(lines).filter(F.col("action") == "dropped").agg(F.count(F.lit(1)).alias("dropped_lines"))
    D.write_delimited(dropped, os.path.join(out, "dropped_count"), sep=";")
    return read_merged(spark, os.path.join(out, "merged"))


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The merged extract's rows from the text that a job wrote to ``path``."""
    text = D.read_splittable(spark, path, ["file_name", "line_number", *X.EXTRACT_TEXT_COLUMNS])
    return text.withColumn("line_number", F.col("line_number").cast("int"))


MERGE_EXTRACT_CHUNKS_SQL = f"WITH {MERGED_CTE} SELECT * FROM merged"


def read_extract_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed extract with a fixed schema and typed values."""
    return parsed(spark, tables_dir)


READ_EXTRACT_CSV_SQL = f"WITH {PARSED_CTE} SELECT * FROM parsed"


def extract_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines whose field count differs from their header's."""
    return X.bad_lines(T.extract_lines(spark, tables_dir))


EXTRACT_BAD_LINES_SQL = f"""
WITH {FIELD_COUNTS_CTE}
SELECT file_name, line_number, CAST(expected AS INTEGER) AS expected_fields, CAST(found AS INTEGER) AS found_fields,
       CASE WHEN found > expected THEN 'dropped' ELSE 'padded' END AS action, line
FROM dat WHERE found <> expected
"""


def coerce_reporting_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting-date text next to its parsed timestamp (NULL when not a valid date)."""
    m = X.merged_text(T.extract_lines(spark, tables_dir))
    return m.select("file_name", "line_number", F.col("reporting_date").alias("raw"),
                    X.parse_timestamp(F.col("reporting_date")).alias("parsed"))


COERCE_REPORTING_DATE_SQL = f"""
WITH {MERGED_CTE}
SELECT file_name, line_number, reporting_date AS raw, {PARSE_DATE_SQL.format(x='reporting_date')} AS parsed
FROM merged
"""


def write_extract_chunks(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         chunk_size: int = 50000) -> DataFrame:
    """Write the parsed extract as ';' files of at most ``chunk_size`` rows; one row per file."""
    out = os.path.join(output_folder(spark, "extract_chunks", output_dir), "chunks")
    df = parsed(spark, tables_dir)
    D.write_delimited(df, out, sep=";", max_records_per_file=chunk_size)
    back = D.read_delimited(spark, out, sep=";", schema=df.schema).withColumn("file", F.input_file_name())
    return back.groupBy("file").agg(F.count(F.lit(1)).alias("rows"))


def load_merged_extract(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the merged extract as one delimited text with a single header, load it back and account
    for every source line, per source file.

    The text lies in ordered part files of which the first holds the header, so that many tasks write
    and read it; the parts joined in order are one ``;`` file. Line breaks inside fields are escaped,
    which lets readers split the text anywhere between lines."""
    lines = T.extract_lines(spark, tables_dir)
    out = output_folder(spark, "loaded_extract", output_dir)
    D.write_splittable(X.merged_text(lines), os.path.join(out, "merged"))
    return X.account_for_lines(lines, read_merged(spark, newest_output(spark, os.path.dirname(out), "merged")))


LOAD_MERGED_EXTRACT_SQL = f"""
WITH {MERGED_CTE},
lines AS (SELECT file_name, count(*) FILTER (WHERE line_number > 1) AS data_lines FROM extract_lines GROUP BY 1),
dropped AS (SELECT file_name, count(*) AS dropped_lines FROM dat WHERE found > expected GROUP BY 1),
loaded AS (SELECT file_name, count(*) AS loaded_rows,
                  count(*) FILTER (WHERE reporting_date IS NOT NULL AND ({PARSE_DATE_SQL.format(x='reporting_date')}) IS NULL) AS bad_dates
           FROM merged GROUP BY 1)
SELECT file_name, data_lines, coalesce(dropped_lines, 0) AS dropped_lines, coalesce(loaded_rows, 0) AS loaded_rows,
       coalesce(bad_dates, 0) AS bad_dates, CAST(0 AS BIGINT) AS changed_rows
FROM lines LEFT JOIN dropped USING (file_name) LEFT JOIN loaded USING (file_name)
"""

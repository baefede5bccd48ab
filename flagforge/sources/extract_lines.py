"""Parse raw lines of ';'-separated labelled-extract CSV files.

Input rows are ``(file_name, line_number, line)``; line 1 of each file is its header. A field
is either double-quoted (it may then hold ';' and doubled quotes, standing for one quote) or
runs to the next ';'. Columns are matched to the header by name, so files may order columns
differently or lack some. A data line with more fields than its header is dropped, one with
fewer gets NULL for the missing trailing columns, and empty fields and ``NA`` are NULL.

Files hold at most 50,000 data lines, so joining data lines to their header by file name has
no hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagforge.functions.joins import broadcast_if_small
from flagforge.session import stage_table

EXTRACT_TEXT_COLUMNS = [
    "layer_name", "ctt_cms_contract_number", "ctt_vin", "ctt_asset_type_segment", "ctt_financed_amount",
    "ctt_term_months", "entity_name", "reporting_date", "anomaly_description", "anomaly_flag",
]
PARSED_COLUMNS = [
    "layer_name", "ctt_cms_contract_number", "ctt_vin", "ctt_asset_type_segment", "entity_name",
    "reporting_date", "anomaly_description", "anomaly_flag", "ctt_financed_amount", "ctt_term_months",
]
NULL_TOKENS = ["", "NA"]
# Possessive quantifiers keep the matcher's stack flat, however long a quoted field is.
FIELD_PATTERN = ';("[^"]*+(?:""[^"]*+)*+"|[^;]*)'
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
INTEGER_PATTERN = r"^[+-]?\d+$"


def split_fields(line: Column) -> Column:
    """Array of raw (still quoted) fields of a ';'-separated line."""
    return F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def _null_token(v: Column) -> Column:
    return F.when(~v.isin(NULL_TOKENS), v)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read delimited text files as ``(file_name, line_number, line)``.

    Large files are split over tasks. Lines are numbered from their place in a split and the number
    of lines in the splits before it, so no file passes through one task. The lines are staged with
    their places, since another read may split the files otherwise (splits depend on the number of
    running executors)."""
    place = ["file_name", "split_start"]
    rows = stage_table(spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line")), "text-lines")
    splits = rows.groupBy(*place).agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(*place, "first_row", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("row") - F.col("first_row") + 1
    return rows.join(broadcast_if_small(stage_table(splits, "file-splits")), place).select(
        "file_name", number.cast("int").alias("line_number"), "line")


def field_counts(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Data lines with ``_values`` (fields unquoted, NULL tokens as NULL), ``expected`` and
    ``found`` field counts, and per column the 1-based position of that column in the file's
    header (``_pos_<i>``, 0 when absent). Header positions are computed once per file."""
    cols = columns or EXTRACT_TEXT_COLUMNS
    header = F.transform(split_fields(F.col("line")), unquote)
    headers = (lines.filter(F.col("line_number") == 1)
               .select("file_name", header.alias("_header"))
               .select("file_name", F.size("_header").alias("expected"),
                       *[F.array_position("_header", c).cast("int").alias(f"_pos_{i}") for i, c in enumerate(cols)]))
    data = lines.filter(F.col("line_number") > 1).withColumn("_fields", split_fields(F.col("line")))
    return (data.join(headers, "file_name", "inner")
            .withColumn("found", F.size("_fields"))
            .withColumn("_values", F.transform("_fields", lambda f: _null_token(unquote(f)))))


def bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their header's: over-long lines are dropped,
    short ones padded."""
    d = field_counts(lines).filter(F.col("expected") != F.col("found"))
    return d.select("file_name", "line_number", F.col("expected").cast("int").alias("expected_fields"),
                    F.col("found").cast("int").alias("found_fields"),
                    F.when(F.col("found") > F.col("expected"), "dropped").otherwise("padded").alias("action"),
                    "line")


def merged_text(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Kept data lines with every column as text, matched to the header by name."""
    cols = columns or EXTRACT_TEXT_COLUMNS
    d = field_counts(lines, cols).filter(F.col("found") <= F.col("expected"))
    out = []
    for i, c in enumerate(cols):
        pos = F.col(f"_pos_{i}")
        out.append(F.when((pos > 0) & (pos <= F.col("found")), F.element_at(F.col("_values"), pos)).alias(c))
    return d.select("file_name", "line_number", *out)


def parse_timestamp(text: Column) -> Column:
    """'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS' naming a valid date and time, else NULL."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("timestamp_ntz"))


def parse_typed(merged: DataFrame, keep_source: bool = False) -> DataFrame:
    """Typed extract: timestamps, 0/1 flag, double amount and integer term; bad values NULL."""
    flag = F.when(F.col("anomaly_flag") == "0", 0).when(F.col("anomaly_flag") == "1", 1).cast("int")
    amount = F.when(F.col("ctt_financed_amount").rlike(DECIMAL_PATTERN),
                    F.col("ctt_financed_amount").try_cast("double"))
    term = F.when(F.col("ctt_term_months").rlike(INTEGER_PATTERN), F.col("ctt_term_months").try_cast("int"))
    typed = merged.select(
        *(["file_name", "line_number"] if keep_source else []),
        "layer_name", "ctt_cms_contract_number", "ctt_vin", "ctt_asset_type_segment", "entity_name",
        parse_timestamp(F.col("reporting_date")).alias("reporting_date"), "anomaly_description",
        flag.alias("anomaly_flag"), amount.alias("ctt_financed_amount"), term.alias("ctt_term_months"),
    )
    return typed


def parsed_extract(lines: DataFrame, keep_source: bool = False) -> DataFrame:
    """The parsed extract: one typed row per kept data line, repeats kept."""
    return parse_typed(merged_text(lines), keep_source)


def account_for_lines(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per source file: data lines, dropped lines, rows of ``loaded`` (the merged text as read back),
    dates that are present but not valid, and loaded rows that differ from the source line's values.

    Both sides are counted per distinct row instead of joined, so repeated lines compare rightly."""
    typed = parse_typed(loaded, keep_source=True)
    source = parsed_extract(lines, keep_source=True)
    sides = typed.withColumn("_n", F.lit(1)).unionByName(source.withColumn("_n", F.lit(-1)))
    changed = sides.groupBy(*source.columns).agg(F.sum("_n").alias("_n")).filter(F.col("_n") > 0).select(
        "file_name", F.col("_n").alias("changed_rows"))
    bad_date = F.col("reporting_date").isNotNull() & parse_timestamp(F.col("reporting_date")).isNull()
    parts = [lines.select("file_name", (F.col("line_number") > 1).cast("long").alias("data_lines")),
             bad_lines(lines).select("file_name", (F.col("action") == "dropped").cast("long").alias("dropped_lines")),
             loaded.select("file_name", F.lit(1).cast("long").alias("loaded_rows"), bad_date.cast("long").alias("bad_dates")),
             changed]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    names = ["data_lines", "dropped_lines", "loaded_rows", "bad_dates", "changed_rows"]
    return stacked.groupBy("file_name").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in names])


def row_key(file_name: Column, line_number: Column) -> Column:
    """Stable unique key of an extract row: its source file and line."""
    return F.concat(file_name, F.lit(":"), line_number.cast("string"))

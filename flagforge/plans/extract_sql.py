"""DuckDB SQL for parsing the raw extract lines, shared by the expected-result queries."""

from flagforge.sources.extract_lines import EXTRACT_TEXT_COLUMNS

_FIELDS = "regexp_extract_all(';' || line, ';(\"(?:[^\"]|\"\")*\"|[^;]*)', 1)"
_UNQUOTE = ("CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
            "THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END")


def _col(c: str) -> str:
    pos = f"coalesce(list_position(header, '{c}'), 0)"
    raw = f"(CASE WHEN {pos} BETWEEN 1 AND len(fields) THEN fields[{pos}] END)"
    unq = _UNQUOTE.format(f=raw)
    return f"(CASE WHEN ({unq}) IN ('', 'NA') THEN NULL ELSE ({unq}) END) AS {c}"


# Data lines with their header fields and the two field counts.
FIELD_COUNTS_CTE = f"""
hdr AS (
  SELECT file_name, list_transform({_FIELDS}, lambda f: {_UNQUOTE.format(f='f')}) AS header
  FROM extract_lines WHERE line_number = 1),
dat AS (
  SELECT l.file_name, l.line_number, l.line, {_FIELDS} AS fields, h.header,
         len(h.header) AS expected, len({_FIELDS}) AS found
  FROM extract_lines l JOIN hdr h ON l.file_name = h.file_name WHERE l.line_number > 1)"""

# Kept lines, every column as text.
MERGED_CTE = f"""{FIELD_COUNTS_CTE},
merged AS (
  SELECT file_name, line_number, {', '.join(_col(c) for c in EXTRACT_TEXT_COLUMNS)}
  FROM dat WHERE found <= expected)"""

PARSE_DATE_SQL = ("CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?') "
                  "THEN try_cast({x} AS TIMESTAMP) END")

# The typed, parsed extract (10 columns) plus its source file and line.
PARSED_CTE = f"""{MERGED_CTE},
parsed_src AS (
  SELECT file_name, line_number, layer_name, ctt_cms_contract_number, ctt_vin, ctt_asset_type_segment, entity_name,
         {PARSE_DATE_SQL.format(x='reporting_date')} AS reporting_date,
         anomaly_description,
         CAST(CASE WHEN anomaly_flag = '0' THEN 0 WHEN anomaly_flag = '1' THEN 1 END AS INTEGER) AS anomaly_flag,
         CASE WHEN regexp_full_match(ctt_financed_amount, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)')
              THEN try_cast(ctt_financed_amount AS DOUBLE) END AS ctt_financed_amount,
         CASE WHEN regexp_full_match(ctt_term_months, '[+-]?\\d+')
              THEN try_cast(ctt_term_months AS INTEGER) END AS ctt_term_months
  FROM merged),
parsed AS (
  SELECT layer_name, ctt_cms_contract_number, ctt_vin, ctt_asset_type_segment, entity_name, reporting_date,
         anomaly_description, anomaly_flag, ctt_financed_amount, ctt_term_months
  FROM parsed_src)"""

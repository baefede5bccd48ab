"""Shared DuckDB SQL fragments of the expected-result queries that sit beside the jobs."""

# Top-level contract number of a JSON payload: NULL for invalid JSON, absent keys and JSON null.
PAYLOAD_KEY_SQL = ("CASE WHEN json_valid(Output) "
                   "THEN json_extract_string(Output, '$.ctt_cms_contract_number') END")

# The five VIN warning texts, as a SQL list.
VIN_WARNINGS_SQL = ("('Warning Prio 2/VIN is used by more than one contract', "
                    "'Warning Prio 1/VIN missing or not valid', "
                    "'Warning Prio 2/VIN holds special characters', "
                    "'Warning Prio 2/VIN holds the letters I, O or Q', "
                    "'Warning Prio 2/VIN not found in the vehicle master lookup')")

CONTRACT_WARNINGS_CTE = f"""
cw AS (
  SELECT log_id, FwkEntityId, Description, Output, {PAYLOAD_KEY_SQL} AS contract_number
  FROM dq_log WHERE ends_with(FwkEntityId, '_pd_contract')
)"""


def md5_token_sql(value: str, sep: str = "'xy'") -> str:
    h = f"md5(CAST({value} AS VARCHAR))"
    return (f"CASE WHEN {value} IS NULL THEN NULL ELSE "
            f"'a' || substr({h}, 3, 8) || {sep} || substr({h}, 4, 9) || 'z' END")


def vin_token_sql(vin: str, warning: str) -> str:
    sep = (f"CASE WHEN {warning} = 'Warning Prio 2/VIN holds the letters I, O or Q' "
           f"AND regexp_matches({vin}, '[^A-HJ-NPR-Z0-9]') "
           f"THEN regexp_extract({vin}, '([^A-HJ-NPR-Z0-9])', 1) ELSE 'xy' END")
    return md5_token_sql(vin, sep)


def half_up_ratio_sql(num: str, den: str) -> str:
    """round(num/den) half-up for non-negative integers, exact."""
    return f"CAST((CAST({num} AS HUGEINT) * 2 + {den}) // (CAST({den} AS HUGEINT) * 2) AS BIGINT)"


def percent_2dp_sql(num: str, den: str) -> str:
    return f"CAST(CAST({half_up_ratio_sql(f'CAST({num} AS HUGEINT) * 10000', den)} AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))"


def percent_label_sql(num: str, den: str) -> str:
    h = half_up_ratio_sql(f"CAST({num} AS HUGEINT) * 10000", den)
    return f"(CAST({h} // 100 AS VARCHAR) || '.' || lpad(CAST({h} % 100 AS VARCHAR), 2, '0') || '% / 100.00%')"

"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _sort_key(r):
    return tuple((x is None, str(type(x)), f"{x:.6g}" if isinstance(x, float) else str(x)) for x in r)


def _rows(rows, digits):
    out = [tuple(_norm(v, 17) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def _close(a, b, rel: float) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
            if not math.isclose(x, float(y), rel_tol=rel, abs_tol=1e-12):
                return False
        elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
            if not math.isclose(float(x), y, rel_tol=rel, abs_tol=1e-12):
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_df, con, sql: str, digits: int = 9, rel: float = 1e-9):
    got_cols = spark_df.columns
    exp = con.execute(sql)
    exp_cols = [d[0] for d in exp.description]
    exp_rows = exp.fetchall()
    assert got_cols == exp_cols, f"columns differ: {got_cols} vs {exp_cols}"
    got = _rows([tuple(r) for r in spark_df.collect()], digits)
    want = _rows(exp_rows, digits)
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    for a, b in zip(got, want):
        assert _close(a, b, rel), f"first difference: {a} vs {b}"


def run_folder(output_dir: str) -> str:
    """The newest run folder a job wrote under ``output_dir``."""
    runs = sorted(d for d in os.listdir(output_dir) if d.startswith("run-"))
    assert runs, f"no run folder under {output_dir}"
    return os.path.join(output_dir, runs[-1])

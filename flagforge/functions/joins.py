"""Join helpers: NULL-safe key equality and broadcasting of size-checked dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bounds on a dimension we are willing to ship to every executor.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the output keeps one copy of each key column."""
    if not keys:
        return left.crossJoin(right)
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    out = left.join(r, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return out
    for k in keys:
        out = out.withColumn(k, F.coalesce(F.col(k), F.col(f"__r_{k}"))) if how in ("right", "full", "outer") else out
    return out.drop(*[f"__r_{k}" for k in keys])


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of a plan (from file sizes and projections), if any."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                       max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Broadcast hint for a dimension only after checking its size; otherwise leave the join
    strategy to the optimizer (shuffle join, or an adaptive broadcast at runtime).

    The check uses the optimizer's size estimate when there is one (no job is run), else a
    bounded row count."""
    size = estimated_bytes(df)
    if size is not None:
        return F.broadcast(df) if size <= max_bytes else df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

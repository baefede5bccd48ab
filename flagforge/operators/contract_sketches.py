"""Numbers of distinct contracts over any range of months, from one small stored sketch a month.

A sketch keeps a bounded sample of hashed contract numbers (a theta sketch). Sketches of several months
can be united or intersected, so questions about any range are answered without the contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagforge.operators.contracts import DATE, ENTITY, KEY, known_contracts, month_start

SKETCH_BITS = 13  # a sketch holds up to 2^13 hashes (64 KB); its standard error is 1.1%, and 0 below that number


def monthly_sketches(current: DataFrame, history: DataFrame) -> DataFrame:
    """``delivering_entity, month, sketch``: the contracts of both layers with a row in that month."""
    rows = known_contracts(current, history, [ENTITY, DATE]).filter(F.col(DATE).isNotNull())
    return rows.groupBy(F.col(ENTITY).alias("delivering_entity"), month_start(F.col(DATE)).alias("month")).agg(
        F.theta_sketch_agg(KEY, SKETCH_BITS).alias("sketch"))


def contracts_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """``delivering_entity, contracts``: estimated contracts with a row from month ``first`` to ``last``."""
    inside = F.col("month").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"))
    united = sketches.filter(inside).groupBy("delivering_entity").agg(F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    return united.select("delivering_entity", F.theta_sketch_estimate("sketch").alias("contracts"))


def contracts_by_years(sketches: DataFrame) -> DataFrame:
    """Every span of years of every entity: ``contracts`` with a row in the span, and those ``kept``, which
    have rows in both its first and its last year. Both are estimates."""
    years = sketches.groupBy("delivering_entity", F.year("month").alias("year")).agg(
        F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    spans = (years.groupBy("delivering_entity").agg(F.min("year").alias("first"), F.max("year").alias("last"))
             .select("delivering_entity", "last", F.explode(F.sequence("first", "last")).alias("from_year"))
             .select("delivering_entity", "from_year", F.explode(F.sequence("from_year", "last")).alias("to_year")))
    begin, end = (years.select("delivering_entity", F.col("year").alias(f"{n}_year"), F.col("sketch").alias(n)) for n in ("from", "to"))
    spans = spans.join(begin, ["delivering_entity", "from_year"], "left").join(end, ["delivering_entity", "to_year"], "left")
    growing = Window.partitionBy("delivering_entity", "from_year").orderBy("to_year")
    united = F.theta_union_agg("to", SKETCH_BITS).over(growing)
    both = F.when(F.col("from").isNotNull() & F.col("to").isNotNull(), F.theta_intersection("from", "to"))
    return spans.select("delivering_entity", "from_year", "to_year", F.theta_sketch_estimate(united).alias("contracts"),
                        F.coalesce(F.theta_sketch_estimate(both), F.lit(0)).cast("long").alias("kept"))

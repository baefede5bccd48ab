"""What happened to a contract, and when: the snapshot that a warning is about, how long its finding
stayed open, which vehicles two contracts held at once, and what a refresh of the history changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagforge.functions.joins import broadcast_if_small
from flagforge.functions.labels import is_vin_warning
from flagforge.functions.ordered import as_of_join
from flagforge.operators.contracts import DATE, ENTITY, KEY, PLACEHOLDER, contract_snapshots, linking_vin
from flagforge.operators.warnings import contract_warnings
from flagforge.session import stage_table

COMPARED = {"vin_changed": "ctt_vin", "segment_changed": "ctt_asset_type_segment",
            "analysis_entity_changed": "ctt_analysis_entity", "amount_changed": "ctt_financed_amount",
            "term_changed": "ctt_term_months"}


def warning_snapshots(log: DataFrame, current: DataFrame, history: DataFrame) -> DataFrame:
    """Each contract warning that names a contract, with the contract's latest snapshot when it was logged.

    ``status`` is ``matched``, ``too_early`` (the contract has only later snapshots) or
    ``unknown_contract``."""
    return _snapshots_at_warnings(log, contract_snapshots(current, history, placeholder=True)).drop("Description")


def _snapshots_at_warnings(log: DataFrame, snapshots: DataFrame) -> DataFrame:
    warnings = contract_warnings(log).filter(F.col("contract_number").isNotNull()).select(
        "log_id", "contract_number", "logged_at", "Description")
    states = snapshots.select(F.col(KEY).alias("contract_number"), F.col(DATE).alias("reporting_date"), "data.ctt_vin")
    found = as_of_join(warnings, states, "contract_number", "logged_at", "reporting_date")
    status = (F.when(F.col("state").isNotNull(), "matched").when(F.col("key_known"), "too_early")
              .otherwise("unknown_contract"))
    return found.select("log_id", "contract_number", "logged_at", status.alias("status"), "state.reporting_date",
                        "state.ctt_vin", "Description")


def _months_between(start: Column, end: Column) -> Column:
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")


def vin_correction_times(log: DataFrame, current: DataFrame, history: DataFrame) -> DataFrame:
    """How long VIN findings stay open, per warning text and months since the warning.

    A finding is a contract's first warning of a kind that has a snapshot. It ends with the first later
    snapshot that has another VIN; without one it is watched until the contract's last snapshot.
    ``open_share`` estimates the share still open after so many months from all findings, also those
    that were watched for a shorter time (the Kaplan-Meier estimate)."""
    snapshots = stage_table(contract_snapshots(current, history, placeholder=True), "contract-snapshots")
    warned = _snapshots_at_warnings(log, snapshots).filter(
        (F.col("status") == "matched") & is_vin_warning(F.col("Description")) & (F.col("contract_number") != PLACEHOLDER))
    first = F.min(F.struct("logged_at", "log_id", "reporting_date", "ctt_vin")).alias("first")
    findings = warned.groupBy(F.col("contract_number").alias(KEY), F.col("Description").alias("description")).agg(first).select(
        KEY, "description", F.col("first.reporting_date").alias("start"), F.col("first.ctt_vin").alias("vin"))
    later = findings.join(snapshots, KEY).filter(F.col(DATE) >= F.col("start"))
    changed = F.when(~F.col("data.ctt_vin").eqNullSafe(F.col("vin")), F.col(DATE))
    ends = later.groupBy(KEY, "description", "start").agg(F.min(changed).alias("corrected"), F.max(DATE).alias("last"))
    months = _months_between(F.col("start"), F.coalesce("corrected", "last"))
    counts = ends.groupBy("description", months.alias("months")).agg(
        F.count(F.lit(1)).alias("ended"), F.count("corrected").alias("corrected"))
    of_text = Window.partitionBy("description")
    counts = counts.withColumn("at_risk", F.sum("ended").over(of_text.orderBy(F.col("months").desc())))
    kept = F.collect_list(1 - F.col("corrected") / F.col("at_risk")).over(of_text.orderBy("months"))  # one value a month
    return counts.select("description", "months", "at_risk", "corrected",
                         F.aggregate(kept, F.lit(1.0), lambda share, k: share * k).alias("open_share"))


def overlapping_pairs(periods: DataFrame, key: str, owner: str) -> DataFrame:
    """``key, a, b, overlap_from, overlap_to`` of every two periods of one key and different owners that
    share a moment; ``periods`` has ``start`` and ``end``, both included, and ``a`` is the smaller owner.

    Periods meet only in the years they cover, so a key with many periods is spread over tasks and old
    periods aren't compared with new ones. A pair is reported in the year in which its overlap begins."""
    owners = periods.groupBy(key).agg(F.min(owner).alias("_first"), F.max(owner).alias("_last")).filter("_first < _last")
    yearly = periods.join(owners, key, "left_semi").withColumn("year", F.explode(F.sequence(F.year("start"), F.year("end"))))
    a, b = (yearly.select(key, "year", F.col(owner).alias(n), F.col("start").alias(f"{n}_start"), F.col("end").alias(f"{n}_end"))
            for n in ("a", "b"))
    overlap_from, overlap_to = F.greatest("a_start", "b_start"), F.least("a_end", "b_end")
    return (a.join(b, [key, "year"]).filter((F.col("a") < F.col("b")) & (overlap_from <= overlap_to) & (F.year(overlap_from) == F.col("year")))
            .select(key, "a", "b", overlap_from.alias("overlap_from"), overlap_to.alias("overlap_to")))


def double_financed_vehicles(current: DataFrame, history: DataFrame) -> DataFrame:
    """Vehicles that two contracts held at the same time, and the period in which they did.

    A contract holds a vehicle from the first to the last of its snapshots in a row with the same VIN;
    VINs are compared in the form in which they link contracts."""
    snapshots = contract_snapshots(current, history).select(KEY, DATE, linking_vin(F.col("data.ctt_vin")).alias("vin"))
    by_date = Window.partitionBy(KEY).orderBy(DATE)
    changed = ~F.col("vin").eqNullSafe(F.lag("vin").over(by_date))
    runs = (snapshots.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(by_date))
            .filter(F.col("vin").isNotNull()).groupBy(KEY, "vin", "run").agg(F.min(DATE).alias("start"), F.max(DATE).alias("end")))
    pairs = overlapping_pairs(stage_table(runs, "vehicle-periods"), "vin", KEY)
    return pairs.withColumnsRenamed({"a": "contract_a", "b": "contract_b"})


def layer_differences(current: DataFrame, history: DataFrame) -> DataFrame:
    """Per snapshot of the current layer: contracts in both layers or in one, and how many of those in both
    have other values in the history. Values are compared as sets, so repeated rows change nothing."""
    def named(layer: DataFrame) -> DataFrame:
        return layer.filter((F.col(KEY) != PLACEHOLDER) & F.col(DATE).isNotNull()).select(ENTITY, DATE, KEY, *COMPARED.values())

    new, old = named(current), named(history)
    loaded = broadcast_if_small(stage_table(new.select(ENTITY, DATE).distinct(), "snapshots"))
    rows = new.withColumn("new", F.lit(True)).unionByName(old.join(loaded, [ENTITY, DATE], "left_semi").withColumn("new", F.lit(False)))

    def differs(column: str) -> Column:
        # Wrapped in a struct, NULL is collected like any other value.
        new_values, old_values = (F.sort_array(F.collect_set(F.when(side, F.struct(column)))) for side in (F.col("new"), ~F.col("new")))
        return new_values != old_values

    contracts = rows.groupBy(ENTITY, DATE, KEY).agg(
        F.bool_or("new").alias("in_new"), F.bool_or(~F.col("new")).alias("in_old"), *[differs(c).alias(n) for n, c in COMPARED.items()])
    both = F.col("in_new") & F.col("in_old")
    return contracts.groupBy(F.col(ENTITY).alias("delivering_entity"), F.col(DATE).alias("reporting_date")).agg(
        F.count_if(both).alias("in_both"), F.count_if(~F.col("in_old")).alias("only_current"),
        F.count_if(~F.col("in_new")).alias("only_history"), *[F.count_if(both & F.col(n)).alias(n) for n in COMPARED])

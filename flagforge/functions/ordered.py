"""Running totals and exact first-k selection over ordered groups, without hot tasks.

A window ``partitionBy(group).orderBy(key)`` puts a whole group in one task; with a label that
is 0 for 99% of rows, or one entity holding a third of all rows, that task holds most of the
data. Instead, each group is cut into ordered buckets - range partitions of (group, key), whose
bounds Spark samples to balance sizes, or the top bits of a uniform hash - bucket totals are
prefix-summed on the small bucket table, and the ordered window runs only inside each
(group, bucket) slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagforge.functions.joins import broadcast_if_small, null_safe_join
from flagforge.session import stage_table

HASH_BITS = 60
HASH_BUCKET_BITS = 16
QUOTA_SLICE_BITS = 10  # a group's rows are counted in 1,024 slices to find where its quota runs out


def uniform_hash(seed: int, *cols: Column) -> Column:
    """Non-negative 60-bit hash of the seed and the columns; independent of partitioning."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 64 - HASH_BITS)


def hash_bucket(h: Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Order-preserving bucket of a 60-bit hash: its top ``bits`` bits."""
    return F.shiftright(h, HASH_BITS - bits).cast("int")


def running_totals(df: DataFrame, group_cols: list[str], order_cols: list[str], value_cols: list[str],
                   bucket_col: str | None = None, prefix: str = "cum_") -> DataFrame:
    """Add inclusive running sums ``<prefix><v>`` of ``value_cols`` in ascending ``order_cols``
    order within each group.

    Buckets come from ``bucket_col`` when given (it must be non-decreasing in the order). Else
    the rows are range-partitioned on (group, order) - Spark samples the keys to balance partition
    sizes, and merges neighbouring partitions of small tables - and staged with the partition
    number as their bucket: within a group, later partitions hold later keys.
    """
    if bucket_col is None:
        # Range bounds are sampled anew whenever the exchange is planned, so the numbered rows are
        # written once: bucket totals and rows below must agree on every row's bucket.
        ordered = df.repartitionByRange(*group_cols, *order_cols)
        df = stage_table(ordered.withColumn("_bkt", F.spark_partition_id()), "ordered-buckets")
        bucket_col = "_bkt"
    totals = df.groupBy(*group_cols, bucket_col).agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, bucket_col,
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in value_cols],
    )
    joined = null_safe_join(df, offsets, group_cols + [bucket_col])
    inside = (Window.partitionBy(*group_cols, bucket_col).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    result = joined.select(
        "*", *[(F.col(f"_o_{v}") + F.sum(v).over(inside)).alias(f"{prefix}{v}") for v in value_cols]
    )
    drop = [f"_o_{v}" for v in value_cols] + (["_bkt"] if bucket_col == "_bkt" else [])
    return result.drop(*drop)


def as_of_join(events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str) -> DataFrame:
    """Every event with the latest state of its key at or before the event's time.

    Adds ``state``, a struct of the other columns of ``states`` that begins with ``state_time`` and is NULL
    where no state is that old, and ``key_known``, whether the key has any state at all. Of states with equal
    key and time the one with the greatest values counts. Events without a key or a time match nothing.

    Events and states are range-partitioned together by key and time. Each slice of a key carries its own
    latest state forward, and what earlier slices hand on is read from a table of one row per slice, so a
    hot key is spread over tasks."""
    state = F.struct(state_time, *[c for c in states.columns if c not in (key, state_time)])
    known = states.filter(F.col(key).isNotNull() & F.col(state_time).isNotNull())
    rows = known.select(F.col(key).alias("_key"), F.col(state_time).alias("_time"), F.lit(0).alias("_kind"), state.alias("_state"))
    rows = rows.unionByName(events.select(F.col(key).alias("_key"), F.col(event_time).alias("_time"), F.lit(1).alias("_kind"),
                                          F.struct("*").alias("_event")), allowMissingColumns=True)
    # Events of one moment are told apart by a hash, so that they need not share a slice.
    rows = rows.repartitionByRange("_key", "_time", "_kind", F.xxhash64("_event"))
    rows = stage_table(rows.withColumn("_slice", F.spark_partition_id()), "as-of-rows")
    of_key = Window.partitionBy("_key")
    earlier = of_key.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("_key", "_slice").agg(F.max("_state").alias("_last")).select(
        "_key", "_slice", F.max("_last").over(earlier).alias("_carried"), F.max("_last").over(of_key).isNotNull().alias("_known"))
    inside = Window.partitionBy("_key", "_slice").orderBy("_time", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("_own", F.max("_state").over(inside)).filter("_kind = 1").join(slices, ["_key", "_slice"], "left")
    return found.select("_event.*", F.when(F.col("_time").isNotNull(), F.coalesce("_own", "_carried")).alias("state"),
                        F.coalesce("_known", F.lit(False)).alias("key_known"))


def take_first_per_group(df: DataFrame, group_cols: list[str], hash_col: str, tie_cols: list[str],
                         quota_col: str, weight_col: str | None = None, take_col: str = "_take") -> DataFrame:
    """Mark the first ``quota_col`` rows of each group in (hash, ties) order.

    ``take_col`` is how many copies of the row are taken: 0 or 1, or up to ``weight_col`` when
    rows stand for several identical copies. Works per (group, hash bucket), so no task holds
    more than a slice of one group.
    """
    w = weight_col or "_w1"
    d = df if weight_col else df.withColumn("_w1", F.lit(1).cast("long"))
    d = d.withColumn("_hb", hash_bucket(F.col(hash_col)))
    d = running_totals(d, group_cols, [hash_col, *tie_cols], [w], bucket_col="_hb", prefix="_cum_")
    before = F.col(f"_cum_{w}") - F.col(w)
    take = F.least(F.col(w), F.greatest(F.lit(0), F.col(quota_col).cast("long") - before))
    out = d.withColumn(take_col, take.cast("long")).drop("_hb", f"_cum_{w}")
    return out.drop("_w1") if not weight_col else out


def split_at_quota(df: DataFrame, quotas: DataFrame, group_col: str, hash_col: str,
                   quota_col: str) -> tuple[DataFrame, DataFrame]:
    """The rows that can be among the first ``quota_col`` of their group in hash order, in two parts.

    Every row of the first part is taken. The quota runs out among the rows of the second part, and their
    ``quota_col`` is what the first part leaves of it, so only they have to be ranked (``take_first_per_group``).
    Slices of the hash are counted per group to tell the parts apart; the rows themselves are not shuffled.
    ``quotas`` has one row per group; groups without one give no rows. ``df`` is read three times.
    """
    sliced = df.withColumn("_slice", hash_bucket(F.col(hash_col), QUOTA_SLICE_BITS))
    sizes = sliced.groupBy(group_col, "_slice").agg(F.count(F.lit(1)).alias("_rows")).join(quotas, group_col)
    earlier = Window.partitionBy(group_col).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    left = F.greatest(F.lit(0), F.col(quota_col)) - F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    runs_out = (F.col("_left") >= 0) & (F.col("_left") < F.col("_rows"))  # true of one slice at most
    ends = sizes.withColumn("_left", left).groupBy(group_col).agg(
        F.max(F.when(runs_out, F.col("_slice"))).alias("_end"), F.max(F.when(runs_out, F.col("_left"))).alias(quota_col))
    # One row per group; staged, so that the join knows how few they are.
    placed = sliced.join(broadcast_if_small(stage_table(ends, "quota-ends")), group_col)
    whole = placed.filter(F.col("_end").isNull() | (F.col("_slice") < F.col("_end")))
    last = placed.filter(F.col("_slice") == F.col("_end"))
    return whole.select(*df.columns), last.select(*df.columns, quota_col)


def expand_copies(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Turn a row with ``count_col`` = k into k identical rows.

    Large counts are first split into chunks that are spread over tasks, so one heavily
    repeated row does not make a single task emit all of its copies.
    """
    cols = [c for c in df.columns if c != count_col]
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(count_col) - 1) / chunk))))
    chunks = chunks.withColumn(
        "_n", F.least(F.lit(chunk).cast("long"), F.col(count_col) - F.col("_chunk") * chunk)
    )
    big = chunks.filter(F.col(count_col) > chunk).repartition("_chunk", *cols[:1])
    small = chunks.filter(F.col(count_col) <= chunk)
    both = small.unionByName(big)
    return both.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy")).drop("_copy")

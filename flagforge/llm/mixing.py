"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words. What a target holds of whole copies of its source is
certain: each document is taken that often. The rest is a sample without replacement. A document's
inclusion probability is the share that is still to be taken of the documents that fit into it; one
that is longer than the rest has none. Documents are ranked by their random odds divided by their
inclusion odds, and the first ones are taken until the words are spent, so the size of the sample is
fixed and not left to chance. Where a gap remains that no document fits into, the shortest one left is
taken as well if that brings the source nearer to its target.

Everything is a DataFrame plan. Running totals are taken within slices of a source's ranking, so a
source that holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagforge.functions.joins import broadcast_if_small, null_safe_join
from flagforge.functions.ordered import HASH_BITS, hash_bucket, running_totals, uniform_hash
from flagforge.session import stage_table

WORD = r"[^\x20\x09-\x0D]+"
TOLERANCE = 0.01  # share of a source's target that may stay open while more documents would fit
SLICE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words, which are runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source, weight``: the sources in code point order, null last, weigh as the cycle repeats."""
    ordered = running_totals(sources.select("source", F.lit(1).cast("long").alias("place")), [],
                             [F.col("source").asc_nulls_last()], ["place"])
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return ordered.select("source", F.element_at(weights, ((F.col("cum_place") - 1) % len(cycle) + 1).cast("int"))
                          .alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_repeats: int) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size`` and ``source, weight``.

    Targets share the sum of all sizes by weight. None exceeds ``max_repeats`` times its source's size;
    what is above is shared again by weight among the others. A source without a weight gets nothing."""
    limit = F.col("source_size") * float(max_repeats)
    rows = null_safe_join(sizes, weights, ["source"]).filter(F.col("weight") > 0).withColumn("limit", limit)
    # Sources reach their limits in the order of limit by weight, so those at their limit come first.
    rows = stage_table(running_totals(rows.withColumn("fill", F.col("limit") / F.col("weight")), [],
                                      [F.col("fill"), F.col("source").asc_nulls_last()], ["limit", "weight"]), "source-limits")
    words = sizes.agg(F.sum("source_size")).first()[0] or 0
    all_weights = rows.agg(F.sum("weight")).first()[0] or 0.0
    open_words = words - (F.col("cum_limit") - F.col("limit"))
    open_weight = all_weights - (F.col("cum_weight") - F.col("weight"))
    full = F.col("limit") * open_weight <= F.col("weight") * open_words
    taken, weight = rows.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
    level = (words - (taken or 0.0)) / weight if weight else 0.0
    target = F.when(full, F.col("limit")).otherwise(F.least("limit", F.col("weight") * F.lit(level)))
    found = rows.select("source", target.alias("target"))
    return null_safe_join(sizes, found, ["source"], "left").select(
        "source", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"))


def _close_gaps(rows: DataFrame) -> DataFrame:
    """Take the shortest document left of each source that is short of words, if it exceeds the gap by less
    than the gap itself."""
    nearer = (F.col("extra") == 0) & (F.col("size") > 0) & (F.col("size") < 2 * F.col("rest"))
    nearer &= F.col("rest") > TOLERANCE * F.col("goal")
    last = rows.filter(nearer).groupBy("source").agg(F.min(F.struct("size", "place", "row")).alias("last"))
    last = stage_table(last.select("last.row", F.lit(1).alias("more")), "last-documents")
    return rows.join(broadcast_if_small(last), "row", "left").withColumn("extra", F.coalesce("more", "extra")).drop("more")


def sample_rest(rows: DataFrame, seed: int) -> DataFrame:
    """Add ``extra``, 1 for documents that the sample takes once more, to ``doc_id, source, size, rest``.

    ``rest`` is the number of words that the document's source still has to get. A document that would
    exceed it is passed over, and the next ones in rank that fit are taken instead. At most the last one
    taken exceeds it."""
    fitting = rows.filter(F.col("size") <= F.col("rest")).groupBy("source").agg(F.sum("size").alias("fitting"))
    rows = null_safe_join(rows, broadcast_if_small(stage_table(fitting, "fitting-sizes")), ["source"], "left")
    chance = F.least(F.lit(1.0), F.col("rest") / F.greatest("fitting", F.lit(1)))
    u = (uniform_hash(seed, F.col("doc_id"), F.col("size")) + F.lit(0.5)) / F.lit(2.0 ** HASH_BITS)
    # Random odds over inclusion odds, r, as r / (1 + r): a number below 1, whose leading bits cut ranks into slices.
    ranked_by = u * (1 - chance) / (u * (1 - chance) + (1 - u) * chance)
    place = F.floor(F.when(chance < 1, ranked_by).otherwise(u) * F.lit(2.0 ** HASH_BITS - 2.0 ** 8)).cast("long")
    rows = stage_table(rows.withColumn("place", place).drop("fitting").withColumn("extra", F.lit(0))
                       .withColumn("goal", F.col("rest")).withColumn("row", F.monotonically_increasing_id()), "ranked-documents")
    while True:
        open_ = (F.col("extra") == 0) & (F.col("size") > 0) & (F.col("size") <= F.col("rest"))
        open_ &= F.col("rest") > TOLERANCE * F.col("goal")
        if rows.filter(open_).isEmpty():
            return _close_gaps(rows).drop("place", "rest", "goal", "row")
        ranked = running_totals(rows.filter(open_).withColumn("slice", hash_bucket(F.col("place"), SLICE_BITS)), ["source"],
                                ["place", "doc_id", "size"], ["size"], bucket_col="slice")
        ranked = ranked.withColumn("extra", (F.col("cum_size") <= F.col("rest")).cast("int")).drop("slice", "cum_size")
        rows = stage_table(ranked.unionByName(rows.filter(~open_)), "sampled-documents")
        spent = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("extra")).alias("spent"))
        rows = null_safe_join(rows, broadcast_if_small(stage_table(spent, "spent-words")), ["source"]).withColumn(
            "rest", F.col("goal") - F.col("spent")).drop("spent")


def mix(docs: DataFrame, weigh: Callable[[DataFrame], DataFrame] = cyclic_weights, max_repeats: int = 3, seed: int = 0,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken`` for every row: how often the mix takes it.

    ``weigh`` turns the table of sources (``source, source_size``) into ``source, weight``. Sizes are
    words; ``taken`` is ``copies`` times the document's size and adds up to nearly the source's target. A
    null source is a source of its own. Null and empty texts have size 0 and take part with 0 words.
    Rows that repeat an id are sampled as documents of their own, identical ones together in any order.
    Other columns are ignored; runs with the same seed agree."""
    sized = stage_table(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size")), "document-sizes")
    sizes = stage_table(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = stage_table(source_targets(sizes, weigh(sizes), max_repeats), "source-targets")
    rows = null_safe_join(sized, broadcast_if_small(targets), ["source"])
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rows = rows.withColumn("whole", whole.cast("long")).withColumn(
        "rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
    copies = (F.col("whole") + F.col("extra")).cast("int")
    return sample_rest(rows, seed).select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                                          (copies * F.col("size")).alias("taken"))

"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Every positive asks for the best negatives in a window of scores that ends at its own score, and the
windows of an anchor overlap. The positives' scores are therefore taken as upper limits that cut the
scores into disjoint slots. One pass keeps the best few negatives of every slot; the answer for a
positive is the start of its own slot and those below it, one after another.

Vectors are dealt into groups of bounded size, in the order of their labels. A task holds one group
and streams the anchors past it, so positives are looked for only in groups that hold the anchor's
label.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagforge.session import stage_table

GROUP_VALUES = 8_000_000  # vector components that a task holds, at most about
SCORES_AT_ONCE = 4_000_000
EXACT_DOUBLE = 2.0 ** 53
ROW = "group int, anchor boolean, vec_id long, label long, v array<double>, limits array<long>"


def _integer_scores(anchors: np.ndarray, vectors: np.ndarray, longest: float) -> np.ndarray:
    """Inner products of whole numbers; doubles hold them exactly while the vectors are short enough."""
    if np.sqrt((anchors ** 2).sum(1).max()) * longest < EXACT_DOUBLE:
        return (anchors @ vectors.T).astype(np.int64)
    return anchors.astype(np.int64) @ vectors.astype(np.int64).T


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _search(frames, pick):
    """Stream rows sorted by group, its vectors first, and call ``pick`` for each anchor.

    ``pick(anchor row, scores, ids, labels)`` yields ``(slot, places)``."""
    group, held, vectors = None, [], None
    for f in frames:
        for (g, anchor), rows in f.groupby(["group", "anchor"], sort=True):
            if g != group:
                group, held, vectors = g, [], None
            if not anchor:
                held.append((np.vstack(rows["v"].to_numpy()), rows["vec_id"].to_numpy(), rows["label"].to_numpy()))
                continue
            if vectors is None:
                if not held:
                    continue
                vectors, ids, labels = (np.concatenate(c) for c in zip(*held, strict=True))
                held, longest = [], float(np.sqrt((vectors ** 2).sum(1).max()))
            step, found = max(1, SCORES_AT_ONCE // len(ids)), []
            for at in range(0, len(rows), step):
                some = rows.iloc[at:at + step]
                scores = _integer_scores(np.vstack(some["v"].to_numpy()), vectors, longest)
                for row, s in zip(some.itertuples(), scores, strict=True):
                    found += [(row.vec_id, slot, ids[p], s[p]) for slot, p in pick(row, s, ids, labels)]
            if found:
                n = [len(x[2]) for x in found]
                yield pd.DataFrame({"anchor_id": np.repeat([x[0] for x in found], n), "slot": np.repeat([x[1] for x in found], n),
                                    "vec_id": np.concatenate([x[2] for x in found]), "score": np.concatenate([x[3] for x in found])})


def _pairs(groups: DataFrame, anchors: DataFrame, tasks: int, pick) -> DataFrame:
    """``anchor_id, slot, vec_id, score`` of what ``pick`` finds for anchors (with a ``group`` each) there."""
    rows = groups.select("group", F.lit(False).alias("anchor"), "vec_id", "label", "v", F.lit(None).cast("array<long>").alias("limits"))
    rows = rows.unionByName(anchors.select("group", F.lit(True).alias("anchor"), "vec_id", "label", "v", "limits"))
    dealt = rows.repartitionByRange(tasks, "group").sortWithinPartitions("group", "anchor")
    return dealt.mapInPandas(lambda frames: _search(frames, pick), "anchor_id long, slot int, vec_id long, score long")


def _best(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   lowest_percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables have ``vec_id, label, v`` with whole numbers in ``v``, as many in every row, and no nulls;
    scores are inner products within 64 bits. An anchor's positives are its best other rows of the same
    label; its negatives for one of them are the best rows of other labels that score at most as high and
    at least ``lowest_percent`` of a hundred of it. Higher scores come first, ties go to the smaller id.
    Rows with the anchor's id are never its candidates. Repeated ids are candidates of their own, but ask
    once. Fewer candidates give fewer rows, and an empty table gives an empty result."""
    spark = vectors.sparkSession
    n, width = vectors.agg(F.count("*"), F.max(F.size("v"))).first()
    tasks = max(spark.sparkContext.defaultParallelism, ceil(n * (width or 1) / GROUP_VALUES))
    dealt = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("v").cast("array<double>").alias("v"))
    groups = stage_table(dealt.repartitionByRange(tasks, "label", F.xxhash64("vec_id"))
                         .withColumn("group", F.spark_partition_id()), "vector-groups")
    last_group = groups.agg(F.max("group")).first()[0] or 0
    asked = anchors.dropDuplicates(["vec_id"]).select("vec_id", F.col("label").cast("long").alias("label"),
                                                      F.col("v").cast("array<double>").alias("v"))

    def alike(row, scores, ids, labels):
        same = np.flatnonzero((labels == row.label) & (ids != row.vec_id))
        if len(same):
            yield 0, same[_first(scores[same], ids[same], positives)]

    places = groups.select("label", "group").distinct()
    found = _pairs(groups, asked.join(places, "label").withColumn("limits", F.lit(None).cast("array<long>")), tasks, alike)
    best = stage_table(_best(found, positives, "anchor_id").select("anchor_id", "vec_id", "score"), "positives")

    def below(row, scores, ids, labels):
        limits = row.limits  # rising; a slot holds the scores above the limit before its own
        near = np.flatnonzero((100 * scores >= lowest_percent * limits[0]) & (scores <= limits[-1]) & (labels != row.label))
        slots = np.searchsorted(limits, scores[near])
        for slot in np.unique(slots):
            inside = near[slots == slot]
            yield int(slot), inside[_first(scores[inside], ids[inside], negatives)]

    limits = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_set("score")).alias("limits"))
    everywhere = asked.join(limits, "vec_id").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(last_group))))
    slots = _best(_pairs(groups, everywhere, tasks, below), negatives, "anchor_id", "slot")
    ranked = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("below"), "vec_id", "score"))).alias("slots"))  # a few rows for each positive
    allowed = F.filter("slots", lambda x: x["score"] <= F.col("positive_score"))
    chosen = F.filter(F.slice(allowed, 1, negatives),
                      lambda x: x["score"] * 100 >= F.col("positive_score") * lowest_percent)
    return (best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
            .join(ranked, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(chosen).alias("at", "x"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("x.vec_id").alias("negative_id"),
                    "positive_score", F.col("x.score").alias("negative_score")))

"""Documents linked by the Jaccard similarity of their word shingles, with a token-group matrix.

1. Documents with equal shingle sets form a class; only its smallest id goes on.
2. Similar classes are partitioned into clusters: those that share a band of MinHash values,
   directly or through others. Less similar documents share a band now and then, and in a large corpus
   such chances can chain into one cluster; a large cluster is therefore split by longer bands, which
   documents well below the threshold hardly ever share.
3. Within a cluster, documents are put into small groups, and the token-group matrix stores the
   union of each group's shingles. A document can only be linked to a member of a group if it
   shares enough shingles with the union; groups where it does are opened and compared exactly.
4. Links join classes into components.

Large clusters are cut into parts of a bounded number of shingles, and every pair of parts is one
task's work. No list of all similar pairs is ever made: a task returns one link per document that
it could connect.
"""

from __future__ import annotations

from functools import cache
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagforge.functions.joins import broadcast_if_small
from flagforge.operators.components import connected_components
from flagforge.llm.shingles import mix, shingle_sets
from flagforge.llm.tokens import slices
from flagforge.session import stage_table

MISSED_LINKS = 1e-6  # chance that two documents just at the threshold share no band
BAND_CHANCE = 0.28  # chance that such documents share one given band
LONG_BAND_CHANCE = 0.03  # the same for the longer bands that split large clusters
GROUP_DOCS = 64
PART_SHINGLES = 1_000_000


@cache
def band_shape(threshold: float, chance: float = BAND_CHANCE) -> tuple[int, int]:
    """Number of bands and of MinHash values in each."""
    rows = max(1, round(log(chance) / log(threshold))) if threshold < 1 else 1
    return (ceil(log(MISSED_LINKS) / log(1 - threshold ** rows)) if threshold < 1 else 1), rows


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One key per document and band; equal sets have equal keys. All sets must be non-empty."""
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 2 ** 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2 ** 32, bands * rows, dtype=np.uint32)
    tokens = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    keys = np.empty((len(sets), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(sets), band + 1, np.uint64)
        for k in range(band * rows, (band + 1) * rows):
            key = mix(key + np.minimum.reduceat((tokens ^ shifts[k]) * factors[k], starts))
        keys[:, band] = key
    return keys.view(np.int64)


def describe_sets(docs: DataFrame, words: int, threshold: float, chance: float = BAND_CHANCE) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, bands``: size, 128-bit fingerprint and bands of each
    document's shingle set."""
    bands, rows = band_shape(threshold, chance)

    def describe(batches):
        for batch in slices(batches, 128):
            sets = shingle_sets(batch.column(1), words)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys = [None] * len(sets)
            if full:
                for i, k in zip(full, band_keys([sets[i] for i in full], bands, rows), strict=True):
                    keys[i] = k
            prints = [[int(mix(s ^ np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for s in sets]
                      for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[0], pa.int64()),
                 pa.array(prints[1], pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


class Links:
    """Components of the documents of one task, each named by its first document."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join the components of ``a[i]`` and ``b[i]`` for every ``i``."""
        while True:
            low, high = np.minimum(self.root[a], self.root[b]), np.maximum(self.root[a], self.root[b])
            apart = low != high
            if not apart.any():
                return
            np.minimum.at(self.root, high[apart], low[apart])
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def link(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each set, the first set of its component under links of at least the threshold."""
    share = round(threshold * 1000)
    sizes = np.array([len(s) for s in sets])
    enough = lambda common, total: 1000 * common >= share * (total - common)
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([0, 0 if enough(common, sizes.sum()) else 1])
    links = Links(len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    kept = frequency[token] > 1  # a shingle that only one document has is in no overlap
    needed = -(-share * sizes // 1000)
    kept &= (np.bincount(owner[kept], minlength=len(sets)) >= needed)[owner]
    names, token = np.unique(token[kept], return_inverse=True)
    owner = owner[kept]
    docs, first, count = np.unique(owner, return_index=True, return_counts=True)
    if len(docs) < 2:
        return links.root
    # Documents with the same smallest shingle under a random order are likely alike: neighbours in a group.
    order = np.argsort(np.minimum.reduceat(mix(token.astype(np.uint64)), first), kind="stable")
    group = np.empty(len(docs), np.int64)
    group[order] = np.arange(len(docs)) // GROUP_DOCS
    row = np.repeat(np.arange(len(docs)), count)
    matrix = np.zeros((int(group.max()) + 1, len(names)), bool)
    matrix[group[row], token] = True
    for g, union in enumerate(matrix):
        members = np.flatnonzero(group == g)
        roots = links.root[docs[members]]
        ask = (np.add.reduceat(union[token], first, dtype=np.int64) >= needed[docs]) & (group >= g)
        if (roots == roots[0]).all():
            ask &= links.root[docs] != roots[0]
        asked = np.flatnonzero(ask)
        if not len(asked):
            continue
        # Open the group: which of its members have each shingle.
        column = np.cumsum(union) - 1
        has = np.zeros((int(union.sum()), len(members)), np.int32)
        mine = group[row] == g
        has[column[token[mine]], np.searchsorted(members, row[mine])] = 1
        for at in range(0, len(asked), 256):
            some = asked[at:at + 256]
            picked = np.concatenate([token[first[d]:first[d] + count[d]] for d in some])
            inside = union[picked]
            lengths = np.add.reduceat(inside, np.concatenate([[0], np.cumsum(count[some])[:-1]]), dtype=np.int64)
            common = np.add.reduceat(has[column[picked[inside]]], np.concatenate([[0], np.cumsum(lengths)[:-1]]))
            q, m = np.nonzero(enough(common, sizes[docs[some]][:, None] + sizes[docs[members]][None, :]))
            links.join(docs[some[q]], docs[members[m]])
    return links.root


def _link_clusters(threshold: float, words: int):
    """Link the documents of each cluster part; rows come sorted by ``cluster, low, high``."""
    def run(batches):
        key, ids, texts = None, [], []

        def settle():
            order = np.argsort(ids, kind="stable")
            sets = shingle_sets(pa.array([texts[i] for i in order], pa.large_binary()), words)
            names = np.array(ids, np.int64)[order]
            roots = names[link(sets, threshold)]
            apart = roots != names
            return pa.RecordBatch.from_arrays([pa.array(names[apart]), pa.array(roots[apart])], names=["a", "b"])

        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns[:4]]
            for *k, doc, text in zip(*columns, batch.column(4).cast(pa.large_binary()).to_pylist(), strict=True):
                if k != key:
                    if len(ids) > 1:
                        yield settle()
                    key, ids, texts = k, [], []
                ids.append(doc)
                texts.append(text)
        if len(ids) > 1:
            yield settle()

    return run


def candidate_clusters(bands: DataFrame) -> DataFrame:
    """``node, cluster`` of the documents in ``head, bands`` that share a band with another one."""
    banded = bands.select("head", F.explode("bands").alias("band"))
    leaders = (banded.groupBy("band").agg(F.min("head").alias("leader"), F.max("head").alias("last"))
               .filter(F.col("leader") < F.col("last")).select("band", "leader"))
    alike = banded.join(leaders, "band").filter(F.col("head") != F.col("leader")).select("head", "leader").distinct()
    return connected_components(alike, "head", "leader").withColumnRenamed("component", "cluster")


def split_large_clusters(clusters: DataFrame, texts: DataFrame, threshold: float, words: int) -> DataFrame:
    """``node, cluster, n_shingles`` with large clusters split by longer bands, which cost more to compute."""
    large = stage_table(clusters.groupBy("cluster").agg(F.sum("n_shingles").alias("n")).filter(F.col("n") > PART_SHINGLES), "large-clusters")
    if large.isEmpty():
        return clusters
    members = clusters.join(broadcast_if_small(large), "cluster", "left_semi").select(F.col("node").alias("doc_id"), "n_shingles")
    bands = describe_sets(texts.join(members.select("doc_id"), "doc_id"), words, threshold, LONG_BAND_CHANCE)
    bands = stage_table(bands.groupBy(F.col("doc_id").alias("head")).agg(F.first("bands").alias("bands")), "long-bands")
    split = candidate_clusters(bands).join(members.withColumnRenamed("doc_id", "node"), "node")
    return stage_table(clusters.join(broadcast_if_small(large), "cluster", "left_anti").unionByName(split), "split-clusters")


def similar_documents(docs: DataFrame, threshold: float, words: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    ``threshold``; a component is named by the smallest id reachable by links. Texts that are null
    or have no words are linked with nothing. Rows that repeat an id count as one document with
    any of their texts; rows with a null id are linked with nothing and keep a null component.
    Other columns are ignored.
    """
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sets = stage_table(describe_sets(slim, words, threshold), "shingle-sets")
    same = ["set_a", "set_b", "n_shingles"]
    classes = stage_table(sets.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)).groupBy(*same)
                          .agg(F.min("doc_id").alias("head"), F.first("bands").alias("bands")), "shingle-classes")

    clusters = stage_table(candidate_clusters(classes).join(classes.select(F.col("head").alias("node"), "n_shingles"), "node"),
                           "candidate-clusters")
    clusters = split_large_clusters(clusters, slim, threshold, words)
    parts = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"))
    clusters = stage_table(clusters.join(parts, "cluster").select(
        F.col("node").alias("doc_id"), "cluster", "parts",
        F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part")).distinct(), "clusters")

    opened = slim.join(clusters, "doc_id").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    opened = opened.select("cluster", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                           "doc_id", "text")
    opened = opened.repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high")
    links = stage_table(opened.mapInArrow(_link_clusters(threshold, words), "a long, b long"), "links")
    if clusters.filter(F.col("parts") > 1).isEmpty():
        found = links.select(F.col("a").alias("head"), F.col("b").alias("component")).distinct()
    else:
        found = connected_components(links).withColumnRenamed("node", "head")
    heads = classes.select(*same, "head").join(found, "head", "left").select(
        *same, F.coalesce("component", "head").alias("component"))
    return sets.select("doc_id", *same).join(heads, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame, threshold: float, words: int, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One document of every component of ``similar_documents``, the one with the smallest id, with all
    its columns. Of rows that repeat an id one stays; rows with a null id all stay."""
    found = similar_documents(docs, threshold, words, id_col, text_col)
    heads = stage_table(found.filter(F.col("component_id") == F.col("doc_id"))
                        .select(F.col("doc_id").alias(id_col)).distinct(), "kept-documents")
    named = docs.join(broadcast_if_small(heads), id_col, "left_semi").dropDuplicates([id_col])
    return named.unionByName(docs.filter(F.col(id_col).isNull()))

"""Exact top-k search by inner product over norm-sorted vectors.

Vectors are kept in blocks of descending length. Coordinates are rotated to the principal axes of
the data, so that the first few carry most of every inner product; the rest is bounded by the
Cauchy-Schwarz inequality. A query skips a block whose longest vector cannot reach the query's
k-th best score, skips single vectors whose partial sum plus bound cannot, and computes exact
integer scores for those that remain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagforge.session import stage_table

BLOCK_ROWS = 4096
QUERY_ROWS = 1024
LEADING_ENERGY = 0.8  # share of the data's squared length that the leading coordinates hold
SLACK = 1e-9  # relative error allowed for in bounds on rotated coordinates
EXACT_DOUBLE = 2.0 ** 53
PAIRS = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: float = 256.0, id_col: str = "vec_id",
                    vector_col: str = "embedding", keep: dict[str, Column] | None = None) -> DataFrame:
    """``vec_id, v, norm``: components as ``floor(scale * x)``, and the columns to ``keep`` by name. Rows whose id or vector is null, or
    whose vector is empty or holds a null, infinite or not-a-number component, are left out."""
    kept = [c.alias(name) for name, c in (keep or {}).items()]
    x = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                       F.col(vector_col).cast("array<double>").alias("x"), *kept)
    finite = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = x.filter(F.col("vec_id").isNotNull() & F.col("x").isNotNull() & (F.size("x") > 0) & finite)
    v = F.transform("x", lambda c: F.floor(c * scale).cast("double"))
    x = x.select("vec_id", v.alias("v"), *(keep or {}))
    return x.withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, c: s + c * c)))


def principal_axes(vectors: DataFrame) -> tuple[np.ndarray, int]:
    """Rotation to the principal axes of all vectors, and how many of them lead.

    Each task reduces its rows to one matrix of products; their sum is as large as the square of
    the number of dimensions, whatever the number of vectors."""
    def products(frames):
        total = None
        for f in frames:
            m = np.vstack(f["v"].to_numpy())
            total = m.T @ m if total is None else total + m.T @ m
        if total is not None:
            yield pd.DataFrame({"i": np.arange(len(total)), "row": list(total)})

    sums = (vectors.select("v").mapInPandas(products, "i int, row array<double>")
            .select("i", F.posexplode("row").alias("j", "x")).groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas())
    if sums.empty:
        return np.empty((0, 0)), 0
    d = int(sums["i"].max()) + 1
    gram = np.zeros((d, d))
    gram[sums["i"], sums["j"]] = sums["x"]
    values, axes = np.linalg.eigh((gram + gram.T) / 2)
    energy = np.cumsum(np.maximum(values[::-1], 0))
    lead = int(np.searchsorted(energy, LEADING_ENERGY * energy[-1])) + 1
    return np.ascontiguousarray(axes[:, ::-1]), min(lead, d)


def _blocks(rows: int):
    """Pack the rows of a partition into blocks: one row holds ids, vectors and the longest length."""
    def pack(frames):
        held = []
        for f in frames:
            held.append(f)
            while sum(map(len, held)) >= rows:
                joined = pd.concat(held, ignore_index=True)
                yield block(joined[:rows])
                held = [joined[rows:]]
        if held and sum(map(len, held)):
            yield block(pd.concat(held, ignore_index=True))

    def block(f):
        m = np.vstack(f["v"].to_numpy())
        return pd.DataFrame({"longest": [float(f["norm"].max())], "ids": [f["vec_id"].to_numpy("<i8").tobytes()],
                             "matrix": [m.astype("<f8").tobytes()]})

    return pack


BLOCK = "longest double, ids binary, matrix binary"


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def search_block(queries: tuple, floors: np.ndarray, block: tuple, axes: np.ndarray, lead: int, k: int):
    """The up to ``k`` best rows of a block for each query, as ``(query, ids, scores)``.

    ``floors`` holds each query's k-th best score so far; rows that score below it may be left
    out, rows that equal it are kept, since a smaller id wins a tie."""
    (q_ids, q), (c_ids, c) = queries, block
    q_norm, c_norm = np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)
    alive = np.flatnonzero(q_norm * c_norm.max() * (1 + SLACK) >= floors)
    if not len(alive):
        return
    qr, cr = q[alive] @ axes, c @ axes
    partial = qr[:, :lead] @ cr[:, :lead].T
    rest = np.outer(np.linalg.norm(qr[:, lead:], axis=1), np.linalg.norm(cr[:, lead:], axis=1))
    bound = partial + rest + SLACK * np.outer(q_norm[alive], c_norm)
    exact = float(q_norm.max()) * float(c_norm.max()) < EXACT_DOUBLE
    for row, at in enumerate(alive):
        near = np.flatnonzero((bound[row] >= floors[at]) & (c_ids != q_ids[at]))
        if len(near) > 4 * k:  # score the most promising rows first: they raise the floor for the others
            first = near[np.argpartition(-bound[row, near], 2 * k)[:2 * k]]
            floor = np.partition(_scores(c[first], q[at], exact), -k)[-k] if len(first) >= k else floors[at]
            near = near[bound[row, near] >= floor]
        if len(near):
            scores = _scores(c[near], q[at], exact)
            best = _best(c_ids[near], scores, k)
            yield int(q_ids[at]), c_ids[near][best], scores[best]


def _scores(rows: np.ndarray, query: np.ndarray, exact: bool) -> np.ndarray:
    """Integer inner products; doubles hold them exactly while lengths are moderate."""
    if exact:
        return (rows @ query).astype(np.int64)
    return rows.astype(np.int64) @ query.astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products among all other
    vectors, ties to the smaller id.

    Both inputs come from ``integer_vectors`` (same number of dimensions, scores within 64 bits).
    Rows that share the query's id are not its candidates; a repeated query id is asked once, and
    repeated candidate ids count as rows of their own. Fewer candidates than ``k`` give fewer rows; an empty side gives an empty result.

    The block of the longest vectors is searched first and gives every query a floor; the other
    blocks are then paired with blocks of queries, each pair being one row of bounded size.
    """
    spark = vectors.sparkSession
    axes, lead = principal_axes(vectors)
    ordered = vectors.repartitionByRange(F.col("norm").desc(), "vec_id").sortWithinPartitions(F.col("norm").desc())
    blocks = stage_table(ordered.mapInPandas(_blocks(BLOCK_ROWS), BLOCK)
                         .withColumn("block", F.monotonically_increasing_id()), "vector-blocks")
    asked = stage_table(queries.dropDuplicates(["vec_id"]).sortWithinPartitions(F.col("norm").desc())
                        .mapInPandas(_blocks(QUERY_ROWS), BLOCK)
                        .withColumn("query_block", F.monotonically_increasing_id()), "query-blocks")
    order = [r[0] for r in blocks.orderBy(F.col("longest").desc(), "block").select("block").limit(1).collect()]
    if not order:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def unpack(ids, matrix):
        ids = np.frombuffer(ids, "<i8")
        return ids, np.frombuffer(matrix, "<f8").reshape(len(ids), -1)

    def search(frames):
        for f in frames:
            for r in f.itertuples():
                q = unpack(r.q_ids, r.q_matrix)
                floors = np.full(len(q[0]), -np.inf) if r.floors is None else np.frombuffer(r.floors, "<f8")
                found = list(search_block(q, floors, unpack(r.ids, r.matrix), axes, lead, k))
                if found:
                    yield pd.DataFrame({"query_id": np.repeat([x[0] for x in found], [len(x[1]) for x in found]),
                                        "vec_id": np.concatenate([x[1] for x in found]),
                                        "score": np.concatenate([x[2] for x in found])})

    sides = asked.select("query_block", F.col("ids").alias("q_ids"), F.col("matrix").alias("q_matrix"))
    top = blocks.filter(F.col("block") == order[0]).select("ids", "matrix")
    first = stage_table(sides.withColumn("floors", F.lit(None).cast("binary")).join(F.broadcast(top))
                        .mapInPandas(search, PAIRS), "first-scores")

    def with_floors(key, left, right):
        ids = np.frombuffer(left["q_ids"][0], "<i8")
        floor = pd.Series(right["floor"].to_numpy("float64"), right["query_id"]).reindex(ids).fillna(-np.inf).to_numpy("<f8")
        lengths = np.linalg.norm(np.frombuffer(left["q_matrix"][0], "<f8").reshape(len(ids), -1), axis=1)
        # By the Cauchy-Schwarz inequality, shorter vectors than this reach no floor of the block's queries.
        least = np.where(floor > 0, floor / np.maximum(lengths, 1e-300), 0.0).min() * (1 - SLACK)
        return left.assign(floors=[floor.tobytes()], least=least)

    query_rows = sides.mapInPandas(
        lambda fs: (pd.DataFrame({"query_id": np.frombuffer(i, "<i8"), "query_block": b})
                    for f in fs for i, b in zip(f["q_ids"], f["query_block"], strict=True)),
        "query_id long, query_block long").distinct()
    kth = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("floor")).filter(F.col("n") >= k)
    floors = query_rows.join(kth, "query_id").select("query_block", "query_id", "floor")
    ready = stage_table(sides.groupBy("query_block").cogroup(floors.groupBy("query_block")).applyInPandas(
        with_floors, "query_block long, q_ids binary, q_matrix binary, floors binary, least double"), "queries-with-floors")
    others = blocks.filter(F.col("block") != order[0])
    # Pairs of blocks are chosen by their numbers and lengths; only those left are joined to their vectors.
    lengths = others.agg(F.collect_list(F.struct("block", "longest")).alias("lengths"))
    pairs = ready.select("query_block", "least").join(F.broadcast(lengths)).select(
        "query_block", F.inline(F.filter("lengths", lambda b: b["longest"] >= F.col("least"))))
    later = pairs.select("query_block", "block").join(ready, "query_block").join(others, "block").mapInPandas(search, PAIRS)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (first.unionByName(later).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

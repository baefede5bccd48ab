"""Draw the documents that look most like a target text collection, by importance resampling.

A text's features are its runs of one to three words, hashed into a fixed number of buckets. A
bucket's gain is the log of how much more frequent it is in the target texts than in the documents;
the gains of all buckets are one array, and a document's weight is the sum over its features. Random
noise of a Gumbel distribution turns the highest weights into a draw without replacement.

The lowest score that is still drawn is found exactly without sorting the documents: the medians of
parts of the table, weighted by their numbers of rows, give a pivot that is sure to set aside a fixed
fraction of them, again and again. Only the drawn documents are then sorted.
"""

from __future__ import annotations

import hashlib
import zlib
from math import floor, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagforge.functions.ordered import running_totals
from flagforge.llm.tokens import slices
from flagforge.session import stage_table

BUCKETS = 10_000
SMOOTHING = 10_000
SCALE = 1000  # gains and scores are whole thousandths
PART_KEYS = 500_000  # rows of which a task takes one median
SORTED_KEYS = 20_000  # so few remaining rows are sorted to find the cutoff
SUMMING_TASKS = 8
CACHED_WORDS, CACHED_BYTES = 500_000, 100
# Letters and digits of ASCII, in lower case, and all bytes of other characters make words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
                    for c in range(256))


def _zero_byte(crc: np.ndarray) -> np.ndarray:
    """CRC-32 registers after one more zero byte."""
    for _ in range(8):
        crc = (crc >> 1) ^ np.where(crc & 1, 0xEDB88320, 0)
    return crc


class CrcShift:
    """CRC-32 of joined byte strings from the CRCs of their parts, for many pairs at once.

    The CRC of ``a + b`` is that of ``a``, moved on by ``len(b)`` zero bytes, xor that of ``b``. Moving on
    is linear, so it is looked up byte by byte: for up to 31 zero bytes directly, for more by powers of two."""

    def __init__(self):
        table = [np.arange(256, dtype=np.int64)[None, :] << np.array([[0], [8], [16], [24]])]
        for _ in range(32):
            table.append(_zero_byte(table[-1]))
        self.short, self.powers = np.concatenate(table[:32]).ravel(), [table[32].ravel()]

    @staticmethod
    def _move(table: np.ndarray, at: np.ndarray | int, crc: np.ndarray) -> np.ndarray:
        return (table[at + (crc & 255)] ^ table[at + 256 + (crc >> 8 & 255)] ^ table[at + 512 + (crc >> 16 & 255)]
                ^ table[at + 768 + (crc >> 24)])

    def join(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        moved = self._move(self.short, (length & 31) << 10, a)
        rest, power = length >> 5, 0
        while rest.any():
            if power == len(self.powers):
                self.powers.append(self._move(self.powers[-1], 0, self.powers[-1]))
            on = np.flatnonzero(rest & 1)
            moved[on] = self._move(self.powers[power], 0, moved[on])
            rest, power = rest >> 1, power + 1
        return moved ^ b


class _Words(dict):
    """CRC-32 of a word, and its length above bit 32."""

    def __missing__(self, word: bytes) -> int:
        found = zlib.crc32(word) | len(word) << 32
        if len(word) <= CACHED_BYTES:
            self[word] = found
        return found


class Features:
    """Buckets of the features of many texts."""

    def __init__(self, buckets: int = BUCKETS):
        self.buckets, self.words, self.shift = buckets, _Words(), CrcShift()

    def of(self, texts: list[bytes | None]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Number of words of each text; then for runs of one, two and three words the numbers of the texts
        that hold them, and their buckets."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        split = [(t or b"").translate(_WORD_BYTES).split() for t in texts]
        counts = np.array([len(w) for w in split], np.int64)
        packed = np.fromiter((n for w in split for n in map(self.words.__getitem__, w)), np.int64, int(counts.sum()))
        crc, length = packed & 0xFFFFFFFF, packed >> 32
        text = np.repeat(np.arange(len(texts)), counts)
        texts_of, runs = [text], [crc]
        space = np.int64(zlib.crc32(b" "))
        for n in (1, 2):
            before = self.shift.join(runs[-1][:-1], space, np.ones(max(0, len(runs[-1]) - 1), np.int64))
            runs.append(self.shift.join(before, crc[n:], length[n:]))
            texts_of.append(text[n:])
        inside = [slice(None), *(text[n:] == text[:-n] for n in (1, 2))]
        return (counts, [t[i] for t, i in zip(texts_of, inside, strict=True)],
                [r[i] % self.buckets for r, i in zip(runs, inside, strict=True)])


def _texts(batch: pa.RecordBatch, at: int):
    """Slices of a batch with their texts as bytes, a few hundred rows at a time."""
    for part in slices(iter([batch]), 256):
        yield part, part.column(at).cast(pa.large_binary()).to_pylist()


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket. Tasks add up arrays, a few tasks add up theirs."""
    def one_row(total):
        return pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.int64()))], names=["n"])

    def count(batches):
        features, total = Features(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, part in _texts(batch, 0):
                for found in features.of(part)[2]:
                    total += np.bincount(found, minlength=buckets)
        yield one_row(total)

    def add(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for counts in batch.column(0):
                total += counts.values.to_numpy()
        yield one_row(total)

    counted = texts.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "n array<long>")
    rows = counted.repartition(SUMMING_TASKS).mapInArrow(add, "n array<long>").collect()
    return np.sum([r["n"] for r in rows], axis=0, dtype=np.int64) if rows else np.zeros(buckets, np.int64)


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket in whole thousandths: the log of its smoothed share in the target texts over
    that in the documents."""
    all_d, all_t = float(documents.sum() + SMOOTHING), float(target.sum() + SMOOTHING)
    return np.array([floor(SCALE * log((t + 1.0) * all_d / ((s + 1.0) * all_t)))
                     for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def noise(seed: int, doc_id: int) -> int:
    """Gumbel noise in whole thousandths, from a hash of the seed and the id."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-SCALE * log(-log((h + 0.5) / 2 ** 32)))


def score(docs: DataFrame, gains: np.ndarray, seed: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document; a null id has no score."""
    held = docs.sparkSession.sparkContext.broadcast(gains)
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def rate(batches):
        features, gain = Features(len(held.value)), held.value
        for batch in batches:
            for part, texts in _texts(batch, 1):
                words, owners, buckets = features.of(texts)
                weight = sum(np.bincount(o, gain[b], len(texts)) for o, b in zip(owners, buckets, strict=True)).astype(np.int64)
                total = sum(np.maximum(words - n, 0) for n in range(3))
                ids = part.column(0).to_pylist()
                scores = [None if i is None else int(w) + noise(seed, i) for i, w in zip(ids, weight, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, pa.int64()) for c in (words, total, weight, scores))],
                                                 names=names)

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return slim.mapInArrow(rate, ", ".join(f"{n} long" for n in names))


def _before(key: tuple[int, int]) -> Column:
    """Rows that come before a key: a higher score, or the same and a smaller id."""
    return (F.col("score") > key[0]) | ((F.col("score") == key[0]) & (F.col("doc_id") < key[1]))


def _medians(frames):
    """Median key and number of rows of every ``PART_KEYS`` rows of a partition."""
    def median(held):
        f = pd.concat(held, ignore_index=True)
        order = np.lexsort((f["doc_id"], -f["score"]))
        return f.iloc[[order[len(f) // 2]]].assign(n=len(f))

    held, rows = [], 0
    for f in frames:
        held.append(f)
        rows += len(f)
        if rows >= PART_KEYS:
            yield median(held)
            held, rows = [], 0
    if rows:
        yield median(held)


def cutoff(keys: DataFrame, k: int, sorted_keys: int = SORTED_KEYS) -> tuple[int, int]:
    """The ``k``-th ``(score, doc_id)`` of a stored table, by falling score and rising id.

    At least a quarter of the remaining rows lies on either side of the weighted median of the parts'
    medians, so each round sets at least that many aside; a bounded rest is sorted."""
    keys = keys.select("score", "doc_id")
    while True:
        medians = keys.mapInPandas(_medians, "score long, doc_id long, n long").toPandas()
        if medians["n"].sum() <= sorted_keys:
            return tuple(sorted(map(tuple, keys.collect()), key=lambda r: (-r[0], r[1]))[k - 1])
        medians = medians.sort_values(["score", "doc_id"], ascending=[False, True])
        middle = int(np.searchsorted(medians["n"].cumsum(), medians["n"].sum() / 2))
        pivot = tuple(int(x) for x in medians[["score", "doc_id"]].iloc[middle])
        same = (F.col("score") == pivot[0]) & (F.col("doc_id") == pivot[1])
        before, equal = keys.agg(F.count_if(_before(pivot)), F.count_if(same)).first()
        if k <= before:
            keys = keys.filter(_before(pivot))
        elif k <= before + equal:
            return pivot
        else:
            k, keys = k - before - equal, keys.filter(~_before(pivot) & ~same)


def resample(docs: DataFrame, target: DataFrame, percent: int, min_words: int, seed: int = 42, id_col: str = "doc_id",
             text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row; ``rank`` numbers the drawn ones from 1.

    Drawn are ``percent`` of a hundred of the documents with an id and at least ``min_words`` words, rounded
    down, those with the highest scores; ties go to the smaller id. Of rows that repeat an id and a score
    any may be drawn first. Null texts have no words and weight 0. Other columns are ignored; an empty
    table gives an empty result."""
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))
    scored = stage_table(score(docs, gains, seed, id_col, text_col), "importance-scores")
    able = F.col("score").isNotNull() & (F.col("n_words") >= min_words)
    columns = ["doc_id", "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    k = scored.filter(able).count() * percent // 100
    if not k:
        return scored.select(*columns, undrawn)
    last = cutoff(scored.filter(able), k)
    upto = able & (_before(last) | ((F.col("score") == last[0]) & (F.col("doc_id") == last[1])))
    ranked = running_totals(scored.filter(upto).withColumn("one", F.lit(1).cast("long")), [],
                            [F.col("score").desc(), F.col("doc_id").asc()], ["one"])
    drawn = ranked.select(*columns, F.when(F.col("cum_one") <= k, F.col("cum_one")).alias("rank"))
    return drawn.unionByName(scored.filter(~F.coalesce(upto, F.lit(False))).select(*columns, undrawn))

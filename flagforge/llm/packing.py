"""Pack token pieces into training sequences by vector best fit.

Every sequence has three capacities: tokens, pieces (documents) and attention cost (the sum of
squared piece lengths). A piece goes to the open sequence that has room in all three and scores
best, either by the smallest weighted norm of what would stay free or by the largest weighted
dot product of the piece's needs with what is free; else it opens a new sequence.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flagforge.session import stage_table

PIECES_PER_TASK = 20_000


class Sequences:
    """The open sequences of one task. Needs and capacities are fractions of each capacity."""

    def __init__(self, capacities: tuple[float, float, float], weights: tuple[float, float, float], rule: str):
        self.capacities, self.weights, self.rule = np.array(capacities, float), np.array(weights, float), rule
        self.free, self.number, self.n, self.made = np.empty((1024, 3)), np.empty(1024, np.int64), 0, 0

    def _drop(self, at: int) -> None:
        self.n -= 1
        self.free[at], self.number[at] = self.free[self.n], self.number[self.n]

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of this length, and the piece's place there."""
        need = np.array([length, 1.0, float(length) ** 2])
        if (need > self.capacities).any():
            raise ValueError(f"a piece of {length} tokens exceeds an empty sequence; cut it first")
        free = self.free[:self.n]
        fits = np.flatnonzero((free[:, 0] >= need[0]) & (free[:, 1] >= need[1]) & (free[:, 2] >= need[2]))
        if len(fits):
            room = free[fits] / self.capacities
            if self.rule == "norm":
                best = np.argmin(((room - need / self.capacities) ** 2) @ self.weights)
            else:
                best = np.argmax((room * (need / self.capacities)) @ self.weights)
            at = int(fits[best])
        else:
            if self.n == len(self.free):
                self.free = np.concatenate([self.free, np.empty_like(self.free)])
                self.number = np.concatenate([self.number, np.empty_like(self.number)])
            at, self.n = self.n, self.n + 1
            self.free[at], self.number[at], self.made = self.capacities, self.made, self.made + 1
        offset, number = int(self.capacities[0] - self.free[at, 0]), int(self.number[at])
        self.free[at] -= need
        if (self.free[at] < 1).any():
            self._drop(at)
        return number, offset


def pack(pieces: DataFrame, max_tokens: int, max_pieces: int | None = None, max_attention: int | None = None,
         rule: str = "norm", weights: tuple[float, float, float] = (1.0, 1.0, 1.0),
         length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; sequences are gapless from offset 0.

    Pieces are dealt evenly over tasks of about ``PIECES_PER_TASK`` pieces, and each task fills
    its own sequences with the longest pieces first; at most the last few sequences of a task
    stay half empty. ``max_pieces`` and ``max_attention`` default to bounds that the token
    capacity implies; they rule no sequence out then, but weigh in the choice between sequences. Null lengths and lengths under one
    count as one token of room. All other columns pass through unchanged (existing columns named
    ``sequence_id`` or ``offset`` are replaced); an empty table gives an empty result.

    The pieces are staged once, so packing can be repeated on a lost executor without computing
    them again.
    """
    if rule not in ("norm", "dot"):
        raise ValueError("rule is 'norm' or 'dot'")
    capacities = (max_tokens, max_pieces or max_tokens, max_attention or max_tokens ** 2)
    staged = stage_table(pieces.drop("sequence_id", "offset"), "pieces")
    tasks = max(1, ceil(staged.count() / PIECES_PER_TASK))
    names = [c for c in staged.columns if c != length_col]
    dealt = staged.repartition(tasks).sortWithinPartitions(
        F.col(length_col).desc(), *[c for c in names if not isinstance(staged.schema[c].dataType, T.MapType)][:2])
    schema = T.StructType(staged.schema.fields + [T.StructField("sequence_id", T.LongType()),
                                                  T.StructField("offset", T.LongType())])

    def fill(batches):
        open_sequences = Sequences(capacities, weights, rule)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            lengths = batch.column(batch.schema.get_field_index(length_col)).to_pylist()
            found = [open_sequences.place(max(1, n or 0)) for n in lengths]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in found], pa.int64()),
                 pa.array([o for _, o in found], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"])

    return dealt.mapInArrow(fill, schema)

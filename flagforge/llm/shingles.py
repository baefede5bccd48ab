"""Word shingles of whole texts as 64-bit hashes, computed for many documents at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

MAX_BYTES = 1 << 20  # text hashed at once; a longer document is hashed alone
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# A random 64-bit value per byte, equal for A-Z and a-z and zero for white space.
_BYTES = np.random.default_rng(7).integers(1, 2 ** 63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_BYTES[_SPACE] = 0
_BASE = 0x9E3779B97F4A7C15
_MASK = 2 ** 64 - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of concatenated texts, and the number of words of each text.

    Words are runs of bytes other than ASCII white space; A-Z equal a-z. A word's hash is a
    polynomial in its bytes, taken from one pass over the positions of the whole array."""
    space = _SPACE[data]
    begins = ~space
    begins[1:] &= space[:-1]
    inner = offsets[1:-1]
    inner = inner[inner < len(data)]
    begins[inner] = ~space[inner]
    starts = np.flatnonzero(begins)
    before = np.concatenate([[0], np.cumsum(begins)])
    counts = before[offsets[1:]] - before[offsets[:-1]]
    if not len(starts):
        return np.empty(0, np.uint64), counts
    sums = np.add.reduceat(_BYTES[data] * _powers(_BASE, len(data)), starts)
    return mix(sums * _powers(pow(_BASE, -1, _MASK + 1), len(data))[starts]), counts


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct shingles of ``words`` words of each text. A text with fewer words has its
    whole sequence as one shingle; a null text and one without words have none."""
    column = texts.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    out, at = [], 0
    while at < len(column):
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + MAX_BYTES, "right")) - 1)
        upto = min(upto, len(column))
        hashes, counts = word_hashes(data[offsets[at]:offsets[upto]], offsets[at:upto + 1] - offsets[at])
        runs = np.zeros(len(hashes), np.uint64)
        for i in range(words):
            runs[:len(hashes) - i] = mix(runs[:len(hashes) - i] + hashes[i:] + np.uint64(i + 1))
        ends = np.cumsum(counts)
        for end, n in zip(ends, counts, strict=True):
            if n >= words:
                out.append(np.unique(runs[end - n:end - words + 1]))
            elif n:
                short = np.uint64(n)
                for h in hashes[end - n:end]:
                    short = mix(np.array([short]) + h)[0]
                out.append(np.array([short]))
            else:
                out.append(np.empty(0, np.uint64))
        at = upto
    return out

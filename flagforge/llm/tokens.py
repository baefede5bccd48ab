"""Token ids of whole texts, with a bounded cache of encoded words per worker process."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
WORDS_AT_ONCE = 1000
MAX_CACHED_PARTS = 400_000
RECURRING_SHARE = 0.6  # of a full cache; more recurring parts than that are noted anew
MAX_CACHED_BYTES = 100
_ENCODERS: dict[tuple[str, int | None], WordEncoder] = {}


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY_FILE) -> str:
    """Path of a public vocabulary file; the folder defaults to the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encode texts with a ``tokenizers`` file whose tokens never span a space or a line feed.

    The vocabulary ignores case and white space and splits words before merging, so the ids of a
    text are the ids of its space-separated parts one after another. Each distinct part is encoded
    once and kept as little-endian unsigned 32-bit ids; when the cache holds more than ``max_parts``,
    only the parts that came up again stay.
    """

    def __init__(self, path: str, max_parts: int | None = None):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(WORD_END)]] = True
        self.parts: dict[bytes, bytes] = {b"": b""}
        self.recurring: set[bytes] = set()
        self.max_parts = max_parts or MAX_CACHED_PARTS

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Encode words of letters many at a time; the tokens that end a word tell them apart."""
        found = {}
        groups = [words[at:at + WORDS_AT_ONCE] for at in range(0, len(words), WORDS_AT_ONCE)]
        for group, ids in zip(groups, self._encode([" ".join(g) for g in groups]), strict=True):
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            data = ids.tobytes()
            if len(ends) == len(group):
                found.update(zip(group, [data[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True))
            else:
                found.update(zip(group, [i.tobytes() for i in self._encode(group)], strict=True))
        return found

    def _encode_parts(self, parts: list[bytes]) -> dict[bytes, bytes]:
        """Encode parts of texts: plain words, words before one full stop or comma, and others."""
        texts = [p.decode() for p in parts]
        stems = [t if t.isalpha() else t[:-1] if t[-1] in ".," and t[:-1].isalpha() else None for t in texts]
        words = self._encode_words(list({s for s in stems if s}))
        marks = dict(zip(".,", [i.tobytes() for i in self._encode([".", ","])], strict=True)) | {"": b""}
        others = iter(self._encode([t for t, s in zip(texts, stems, strict=True) if not s]))
        return {p: words[s] + marks[t[len(s):]] if s else next(others).tobytes()
                for p, t, s in zip(parts, texts, stems, strict=True)}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers; a null text has none."""
        plain = [(t or "").encode() for t in texts]
        # Lower case now saves cache entries; names of special tokens are the one thing where case counts.
        plain = [(t if b"<|" in t else t.lower()).replace(b"\n", b" ") for t in plain]
        split = pc.split_pattern(pa.array(plain, pa.large_binary()), " ")
        coded = split.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.parts) > self.max_parts:
            self.parts = {b"": b""} | {p: self.parts[p] for p in self.recurring}
            if len(self.recurring) > RECURRING_SHARE * self.max_parts:
                self.recurring = set()
        unknown = [p for p in distinct if p not in self.parts]
        self.recurring.update(set(distinct).difference(unknown))
        self.parts.update(self._encode_parts(unknown))
        ids = pa.array([self.parts[p] for p in distinct], pa.large_binary()).take(coded.indices)
        for p in unknown:
            if len(p) > MAX_CACHED_BYTES:
                del self.parts[p]
        # The ids of neighbouring parts lie side by side, so each text's ids are one slice.
        ends = np.frombuffer(ids.buffers()[1], np.int64)[split.offsets.to_numpy()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:], strict=False)]


def encoder(path: str, max_parts: int | None = None) -> WordEncoder:
    """The encoder of this worker process for a vocabulary file and a cache size."""
    if (path, max_parts) not in _ENCODERS:
        _ENCODERS[path, max_parts] = WordEncoder(path, max_parts)
    return _ENCODERS[path, max_parts]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of at most ``rows`` rows, so that work on one stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, max_tokens: int,
                 id_col: str = "doc_id", text_col: str = "text", cached_parts: int | None = None) -> DataFrame:
    """Encode documents and cut those above ``max_tokens`` ids into pieces of that length.

    Returns ``doc_id, piece, start, length, ids`` (ids as little-endian unsigned 32-bit numbers,
    the end id included). A null or empty text is one piece that holds the end id alone. Null and
    repeated document ids are kept as they are; other columns are ignored. ``cached_parts`` limits the
    encoded words that each worker process keeps: fewer take less memory and more time.
    """
    end = end_id.to_bytes(4, "little")
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches):
        enc = encoder(vocabulary, cached_parts)
        for batch in slices(batches):
            rows = [[], [], [], [], []]
            for doc, ids in zip(batch.column(0).to_pylist(), enc.encode(batch.column(1).to_pylist()), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at:at + 4 * max_tokens]
                    for column, value in zip(rows, (doc, piece, at // 4, len(part) // 4, part), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(rows, schema, strict=True)],
                                             schema=schema)

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return slim.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")

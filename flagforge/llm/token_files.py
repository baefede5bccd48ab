"""Token-id files in the seekable Zstandard format.

Each document is an independent Zstandard frame of its ids. A skippable frame then lists the
document ids, and a trailing seek table holds each frame's compressed size, its plain size and a
checksum of its content, so a reader finds and decompresses only the documents it wants. Any
Zstandard tool can decompress the whole file.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagforge.llm.tokens import encoder, slices
from flagforge.session import checkpoint_root

# Numbers of the public seekable format: magic numbers of skippable frames and of the footer.
DIRECTORY_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
NO_ID = -(2 ** 63)  # stands for a null document id
COALESCE_GAP = 64 * 1024
MAX_READ = 8 * 1024 * 1024


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or as a URI."""
    if "://" in folder or folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), os.path.abspath(folder)


class TokenFileWriter:
    """Write documents one after another; ``close`` adds the directory and the seek table."""

    def __init__(self, sink, id_bytes: int, level: int = 3):
        self.sink, self.id_bytes = sink, id_bytes
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.entries, self.documents = bytearray(), []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """``ids``: little-endian unsigned 32-bit numbers."""
        if self.id_bytes == 2:
            ids = np.frombuffer(ids, "<u4").astype("<u2").tobytes()
        frame = self.compressor.compress(ids)
        self.sink.write(frame)
        self.entries += struct.pack("<III", len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF)
        self.documents.append(NO_ID if doc_id is None else doc_id)

    def close(self) -> None:
        directory = struct.pack("<B", self.id_bytes) + np.array(self.documents, "<i8").tobytes()
        self.sink.write(struct.pack("<II", DIRECTORY_MAGIC, len(directory)) + directory)
        self.entries += struct.pack("<III", len(directory) + 8, 0, 0)
        table = bytes(self.entries) + struct.pack("<IBI", len(self.entries) // 12, CHECKSUM_FLAG, FOOTER_MAGIC)
        self.sink.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table)) + table)
        self.sink.close()


class TokenFileReader:
    """Read chosen documents of one file through its seek table."""

    def __init__(self, files: fs.FileSystem, path: str):
        self.source = files.open_input_file(path)
        size = self.source.size()
        frames, flags, magic = struct.unpack("<IBI", self.source.read_at(9, size - 9))
        if magic != FOOTER_MAGIC or not flags & CHECKSUM_FLAG:
            raise ValueError(f"{path} has no seek table with checksums")
        table = np.frombuffer(self.source.read_at(12 * frames, size - 9 - 12 * frames), "<u4").reshape(-1, 3)
        ends = np.cumsum(table[:, 0], dtype=np.int64)
        self.sizes, self.checksums = table[:-1, 1].astype(np.int64), table[:-1, 2]
        self.offsets, self.lengths = ends[:-1] - table[:-1, 0], table[:-1, 0].astype(np.int64)
        directory = self.source.read_at(int(table[-1, 0]) - 8, int(ends[-1]) - int(table[-1, 0]) + 8)
        self.id_bytes, self.documents = directory[0], np.frombuffer(directory, "<i8", offset=1)
        self.starts = (np.cumsum(self.sizes) - self.sizes) // self.id_bytes

    def frames_of(self, doc_ids: Iterable[int | None]) -> np.ndarray:
        wanted = np.array([NO_ID if d is None else d for d in doc_ids], np.int64)
        return np.flatnonzero(np.isin(self.documents, wanted))

    def read(self, frames: np.ndarray | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """``(document id, ids before it in the file, ids)`` of the given frames, all by default.

        Neighbouring frames are fetched by one read of at most ``MAX_READ`` bytes. A frame whose
        content differs from its checksum raises ValueError."""
        frames = np.arange(len(self.documents)) if frames is None else np.sort(frames)
        unzip, at = zstandard.ZstdDecompressor(), 0
        while at < len(frames):
            first, upto = int(self.offsets[frames[at]]), at + 1
            while (upto < len(frames) and self.offsets[frames[upto]] + self.lengths[frames[upto]] - first <= MAX_READ
                   and self.offsets[frames[upto]] - self.offsets[frames[upto - 1]] - self.lengths[frames[upto - 1]]
                   <= COALESCE_GAP):
                upto += 1
            last = frames[upto - 1]
            data = memoryview(self.source.read_at(int(self.offsets[last] + self.lengths[last]) - first, first))
            for k in frames[at:upto]:
                begin = int(self.offsets[k]) - first
                ids = unzip.decompress(data[begin:begin + int(self.lengths[k])], max_output_size=int(self.sizes[k]))
                if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != self.checksums[k]:
                    raise ValueError(f"frame {k} does not match its checksum")
                if self.id_bytes == 2:
                    ids = np.frombuffer(ids, "<u2").astype("<u4").tobytes()
                doc = int(self.documents[k])
                yield None if doc == NO_ID else doc, int(self.starts[k]), ids
            at = upto


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, folder: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every document and write the ids in ascending document order.

    Documents are range-partitioned by id, one file per partition. Returns the list of files:
    ``file_number, path, n_docs, n_tokens, first_id, last_id``. Only files of completed task
    attempts are in the list (stored beside them), so a repeated task does no harm. A null or
    empty text is written as the end id alone; null ids come first; rows that repeat an id are all
    kept; other columns are ignored; an empty table gives an empty list.
    """
    spark = docs.sparkSession
    folder = folder or os.path.join(checkpoint_root(spark), f"token-files-{uuid.uuid4().hex}")
    end = end_id.to_bytes(4, "little")

    def write(batches):
        files, root = open_folder(folder)
        enc, task, out, totals = encoder(vocabulary), TaskContext.get(), None, [0, 0, None, None]
        number = task.partitionId()
        name = f"part-{number:06d}-{task.taskAttemptId()}.zst"
        for batch in slices(batches):
            if out is None:
                files.create_dir(root, recursive=True)
                width = 2 if enc.tokenizer.get_vocab_size() <= 65_536 else 4
                out = TokenFileWriter(files.open_output_stream(f"{root}/{name}", compression=None), width)
                totals[2] = batch.column(0)[0].as_py()
            for doc, ids in zip(batch.column(0).to_pylist(), enc.encode(batch.column(1).to_pylist()), strict=True):
                out.add(doc, ids + end)
                totals[0], totals[1], totals[3] = totals[0] + 1, totals[1] + len(ids) // 4 + 1, doc
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({
                "file_number": pa.array([number], pa.int64()), "path": [f"{folder}/{name}"],
                **{k: pa.array([v], pa.int64())
                   for k, v in zip(("n_docs", "n_tokens", "first_id", "last_id"), totals, strict=True)}})

    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = slim.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    listed = ordered.mapInArrow(
        write, "file_number long, path string, n_docs long, n_tokens long, first_id long, last_id long")
    listed.write.parquet(os.path.join(folder, "files.parquet"))
    return token_file_list(spark, folder)


def token_file_list(spark: SparkSession, folder: str) -> DataFrame:
    """The files that ``write_token_files`` wrote to a folder."""
    return spark.read.parquet(os.path.join(folder, "files.parquet"))


def read_token_files(files: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """Read documents back: ``doc_id, start, n_tokens, ids``, where ``start`` counts the ids of all
    documents before it in all files.

    With ``doc_ids``, files whose range of ids holds none of them are skipped, and of the others
    only the frames of these documents are read."""
    before = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("tokens_before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    if doc_ids is not None:
        wanted = F.array(*[F.lit(int(d)).cast("long") for d in doc_ids]) if doc_ids else F.array().cast("array<long>")
        placed = placed.filter(F.exists(wanted, lambda d: d.between(
            F.coalesce("first_id", F.lit(NO_ID)), F.coalesce("last_id", F.lit(NO_ID)))))
    parts = max(1, files.count())

    def read(batches):
        for batch in batches:
            for path, before_file in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, inner = open_folder(path)
                reader = TokenFileReader(store, inner)
                frames = None if doc_ids is None else reader.frames_of(doc_ids)
                rows = []
                for doc, start, ids in reader.read(frames):
                    rows.append((doc, before_file + start, len(ids) // 4, ids))
                    if len(rows) == 1000:
                        yield _documents(rows)
                        rows = []
                if rows:
                    yield _documents(rows)

    return (placed.select("path", "tokens_before").repartition(parts)
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    types = (("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows, strict=True), types, strict=True)],
                                      names=[n for n, _ in types])

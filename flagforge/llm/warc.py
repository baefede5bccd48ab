"""WARC archives that are read through an index.

Writing yields one index row per record: file, offset, length, URL and payload digest. Readers
select index rows first, sort them by place, and fetch neighbouring records with one byte-range
read. Records are separate gzip members, so each can be decompressed alone. A payload that an
earlier record already holds is written as a revisit of that record, without its body.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
import zlib
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagforge.llm.token_files import open_folder
from flagforge.llm.tokens import slices
from flagforge.session import checkpoint_root

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_DATE = "2000-01-01T00:00:00Z"
COALESCE_GAP = 64 * 1024
MAX_READ = 8 * 1024 * 1024
TASK_BYTES = 8 * 1024 * 1024  # of compressed records, at most about
INDEX = ("key long, url string, payload_digest string, record_type string, refers_to long, path string, "
         "offset long, length long")
RECORD = ("key long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
          "payload binary")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(value: str | None) -> str:
    """A header value on one line; characters that would end the line are percent-encoded."""
    return (value or "").replace("\r", "%0D").replace("\n", "%0A")


def format_record(key: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record. Its HTTP header states the payload's length, also where a revisit omits the body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:row:{'' if key is None else key}>", f"WARC-Date: {RECORD_DATE}",
            f"WARC-Target-URI: {_line(url)}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:row:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """``(key, url, payload bytes, digest, type, refers to, payload)``; a revisit's payload is null.
    A payload that does not match its digest raises ValueError."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(v) if (v := fields.get(name, "").removeprefix("<urn:row:").rstrip(">")) else None
    return (number("WARC-Record-ID"), fields["WARC-Target-URI"], size, digest, kind, number("WARC-Refers-To"),
            payload if kind == "response" else None)


def write_archives(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0,
                   key_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write a record per page and return the index.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    smallest key is a response and the others revisit it. A null payload counts as empty, a null
    URL is written empty. Rows with a null key are always responses and never referred to; rows
    that repeat the smallest key of a payload are all responses. Other columns are ignored.

    Equal payloads are found by digest: the first key per digest is aggregated before the shuffle,
    and the join that brings it back to the pages is one that Spark splits at skewed digests.
    """
    spark = pages.sparkSession
    folder = folder or os.path.join(checkpoint_root(spark), f"archives-{uuid.uuid4().hex}")
    text = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    slim = pages.select(F.col(key_col).cast("long").alias("key"), F.col(url_col).cast("string").alias("url"),
                        text.cast("binary").alias("payload"))
    slim = slim.withColumn("digest", F.sha1("payload"))
    first = (slim.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min("key").alias("first_key"), F.count("*").alias("copies"))
             .filter("copies > 1 AND first_key IS NOT NULL").select("digest", "first_key"))
    refers = F.when(F.col("key") > F.col("first_key"), F.col("first_key")).alias("refers_to")
    rows = slim.join(first, "digest", "left").select("key", "url", "payload", "digest", refers)

    def write(batches):
        files, root = open_folder(folder)
        task, out, at = TaskContext.get(), None, 0
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        for batch in slices(batches):
            if out is None:
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(f"{root}/{name}", compression=None)
            index = []
            for key, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                pack = zlib.compressobj(4, zlib.DEFLATED, 31)
                member = pack.compress(format_record(key, url, payload, digest, refers_to)) + pack.flush()
                out.write(member)
                kind = "response" if refers_to is None else "revisit"
                index.append((key, url, digest, kind, refers_to, f"{folder}/{name}", at, len(member)))
                at += len(member)
            yield _batch(index, INDEX)
        if out is not None:
            out.close()

    rows.mapInArrow(write, INDEX).write.parquet(os.path.join(folder, "index.parquet"))
    return archive_index(spark, folder)


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of the archives in a folder; records of failed task attempts are not in it."""
    return spark.read.parquet(os.path.join(folder, "index.parquet"))


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records of the given index rows: ``key, url, payload_bytes, payload_digest,
    record_type, refers_to, payload``.

    Rows are sorted by file and offset; neighbours less than ``COALESCE_GAP`` bytes apart are
    fetched with one read of at most ``MAX_READ`` bytes. Payloads are checked against their
    digests; without ``with_payload`` they are not returned. Revisits have a null payload."""
    placed = index.select("path", "offset", "length")
    tasks = max(1, ceil((placed.agg(F.sum("length")).first()[0] or 0) / TASK_BYTES))
    placed = placed.repartitionByRange(tasks, "path", "offset").sortWithinPartitions("path", "offset")

    def read(batches):
        for batch in slices(batches, 4096):
            rows = []
            for path, first, data, members in _ranges(batch):
                for at, length in members:
                    record = parse_record(zlib.decompress(data[at - first:at - first + length], 31))
                    rows.append(record if with_payload else (*record[:-1], None))
                if sum(len(r[-1] or b"") for r in rows) > MAX_READ:
                    yield _batch(rows, RECORD)
                    rows = []
            if rows:
                yield _batch(rows, RECORD)

    return placed.mapInArrow(read, RECORD)


def _ranges(batch: pa.RecordBatch) -> Iterator[tuple]:
    """``(path, first offset, bytes, members)`` of each byte-range read."""
    rows = list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
    at = 0
    while at < len(rows):
        path, first, length = rows[at]
        end, upto = first + length, at + 1
        while (upto < len(rows) and rows[upto][0] == path and rows[upto][1] - end <= COALESCE_GAP
               and rows[upto][1] + rows[upto][2] - first <= MAX_READ):
            end, upto = rows[upto][1] + rows[upto][2], upto + 1
        files, inner = open_folder(path)
        with files.open_input_file(inner) as source:
            data = memoryview(source.read_at(end - first, first))
        yield path, first, data, [r[1:] for r in rows[at:upto]]
        at = upto


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in ddl.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[t]) for c, (_, t) in zip(zip(*rows, strict=True), fields, strict=True)],
        names=[n for n, _ in fields])

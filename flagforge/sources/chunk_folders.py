"""Folders of extract chunk files as a Spark data source.

An extract is delivered as one folder per entity with chunk files of at most 50,000 lines in each.
After ``register(spark)``, this reads one entity and opens no file of the others::

    spark.read.format("extract_chunks").load(path).filter("folder = 'kr33'")

Conditions on ``folder`` and ``file_name`` choose files from the listing alone; Spark applies all
others to the rows. A schema given to the reader names the columns to take out of the lines. Lines
are parsed by the rules of ``extract_lines``, so ``parse_typed`` turns the text columns into values.
"""

from __future__ import annotations

import io
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as S
from pyspark.sql import types as T

from flagforge.sources.extract_lines import EXTRACT_TEXT_COLUMNS, FIELD_PATTERN, NULL_TOKENS, parse_typed

FORMAT = "extract_chunks"
PLACE_COLUMNS = ["folder", "file_name", "line_number"]
TASK_BYTES = 64 << 20  # small files share a task up to this size
BATCH_LINES = 10_000

# How a pushed condition tests the text of a column.
CONDITIONS: dict[type, Callable[[str, object], bool]] = {
    S.EqualTo: lambda text, value: text == value,
    S.EqualNullSafe: lambda text, value: text == value,
    S.In: lambda text, values: text in values,
    S.StringStartsWith: lambda text, value: text.startswith(value),
    S.StringEndsWith: lambda text, value: text.endswith(value),
    S.StringContains: lambda text, value: value in text,
    S.IsNotNull: lambda text, _: True,
}


@dataclass
class ChunkFiles(S.InputPartition):
    """Files that one task reads: path, folder and name under the loaded path."""

    files: list[tuple[str, str, str]]


def _fields(line: str) -> list[str]:
    out = []
    for field in re.findall(FIELD_PATTERN, ";" + line):
        if len(field) >= 2 and field[0] == field[-1] == '"':
            field = field[1:-1].replace('""', '"')
        out.append(field)
    return out


class ChunkReader(S.DataSourceReader):
    def __init__(self, path: str, schema: T.StructType):
        self.path, self.columns, self.conditions = path, schema.names, []
        for f in schema:
            if f.dataType != (T.IntegerType() if f.name == "line_number" else T.StringType()):
                raise ValueError(f"{FORMAT} reads text columns and an int line_number, not {f.simpleString()}")

    def _files(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(re.sub("^file:/+", "/", self.path))

    def pushFilters(self, filters: list[S.Filter]) -> Iterable[S.Filter]:
        for f in filters:
            if type(f) in CONDITIONS and f.attribute in (("folder",), ("file_name",)):
                self.conditions.append((f.attribute[0], type(f), getattr(f, "value", None)))
            else:
                yield f

    def partitions(self) -> list[ChunkFiles]:
        system, root = self._files()
        tasks, size = [ChunkFiles([])], 0
        for info in sorted(system.get_file_info(fs.FileSelector(root, recursive=True)), key=lambda i: i.path):
            name = info.path[len(root):].strip("/")
            if not info.is_file or any(part[0] in "._" for part in name.split("/")):
                continue
            place = {"folder": name.partition("/")[0] if "/" in name else "", "file_name": name}
            if not all(CONDITIONS[kind](place[column], value) for column, kind, value in self.conditions):
                continue
            if size and size + info.size > TASK_BYTES:
                tasks.append(ChunkFiles([]))
                size = 0
            tasks[-1].files.append((info.path, *place.values()))
            size += info.size
        return tasks

    def read(self, partition: ChunkFiles) -> Iterator[pa.RecordBatch]:
        system, _ = self._files()
        for path, folder, name in partition.files:
            with system.open_input_stream(path) as raw, io.TextIOWrapper(raw, "utf-8", errors="replace") as lines:
                yield from self._batches(lines, folder, name)

    def _batches(self, lines: Iterator[str], folder: str, name: str) -> Iterator[pa.RecordBatch]:
        header = _fields(next(lines, "").rstrip("\n"))
        at = {c: header.index(c) for c in self.columns if c in header and c not in PLACE_COLUMNS}
        numbered = enumerate(lines, 2)
        while some := list(islice(numbered, BATCH_LINES)):
            split = [(n, _fields(line.rstrip("\n"))) for n, line in some]
            kept = [(n, f) for n, f in split if len(f) <= len(header)]
            place = {"folder": [folder] * len(kept), "file_name": [name] * len(kept), "line_number": [n for n, _ in kept]}
            arrays = []
            for c in self.columns:
                i = at.get(c, len(header))
                values = place.get(c) or [f[i] if i < len(f) and f[i] not in NULL_TOKENS else None for _, f in kept]
                arrays.append(pa.array(values, pa.int32() if c == "line_number" else pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, names=self.columns)


class ChunkFolders(S.DataSource):
    """Chunk files below a path, which all machines must be able to read."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.IntegerType() if c == "line_number" else T.StringType())
                             for c in [*PLACE_COLUMNS, *EXTRACT_TEXT_COLUMNS]])

    def reader(self, schema: T.StructType) -> ChunkReader:
        return ChunkReader(self.options["path"], schema)


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let Spark hand it conditions."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ChunkFolders)


def read_chunk_folders(spark: SparkSession, path: str, folders: list[str] | None = None) -> DataFrame:
    """The typed extract of all entity folders below ``path``, or of the named ones only.

    Over-long lines are dropped, short ones padded; no folder of that name gives an empty result."""
    register(spark)
    rows = spark.read.format(FORMAT).load(path)
    return parse_typed(rows if folders is None else rows.filter(rows["folder"].isin(folders)))

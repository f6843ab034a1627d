"""Landed ZIP trade archives, opened inside Spark tasks.

Spark cannot read a CSV inside a ZIP, so this is the one place where Python
runs in a task: ``mapInArrow`` receives Arrow batches of archives (path,
symbol, day, content bytes), opens each archive with ``zipfile`` and streams
the lines of its single ``.csv`` member out in bounded Arrow batches.
Everything after that -- parsing, checks, writes -- is Spark SQL.

Each input archive yields one row per non-empty line when it has exactly one CSV
member, and last a summary row (``line_no`` null) carrying how many it has.  A
damaged archive has none.  Archives are never split: one task opens a whole
archive, and the member is read as a stream, never held in memory whole.
"""

from __future__ import annotations

import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

UNPACKED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("csv_members", T.IntegerType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

_ARROW_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("symbol", pa.string()),
        ("day", pa.string()),
        ("csv_members", pa.int32()),
        ("member", pa.string()),
        ("line_no", pa.int64()),
        ("line", pa.string()),
    ]
)

# Lines that a Python worker holds at a time.
BATCH_ROWS = 8_192
# Compressed archives that a Python worker holds at a time; a larger one comes alone.
BATCH_BYTES = "4m"

# What reading a damaged or encrypted archive, or one packed by an unknown method, can raise.
DAMAGE = (
    zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error, EOFError, OSError, RuntimeError, ValueError
)


def csv_members(archive: zipfile.ZipFile) -> list[str]:
    """Member names ending with ``.csv`` (other members are ignored)."""
    return [info.filename for info in archive.infolist() if not info.is_dir() and info.filename.endswith(".csv")]


def member_lines(stream) -> Iterator[tuple[int, str]]:
    """(1-based line number, text) of non-empty lines; LF or CRLF ends a line."""
    for number, raw in enumerate(stream, start=1):
        if raw.endswith(b"\n"):
            raw = raw[:-1]
            if raw.endswith(b"\r"):
                raw = raw[:-1]
        if raw:
            yield number, raw.decode("utf-8", errors="replace")


def _read_through(archive: zipfile.ZipFile, member: str) -> None:
    """Unpack a member once without keeping it, so that its checksum is verified."""
    with archive.open(member) as stream:
        while stream.read(1 << 20):
            pass


class _Batcher:
    def __init__(self) -> None:
        self.cols: dict[str, list] = {name: [] for name in _ARROW_SCHEMA.names}

    def add(self, *values) -> None:
        for name, value in zip(_ARROW_SCHEMA.names, values):
            self.cols[name].append(value)

    def __len__(self) -> int:
        return len(self.cols["path"])

    def flush(self) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_pydict(self.cols, schema=_ARROW_SCHEMA)
        self.cols = {name: [] for name in _ARROW_SCHEMA.names}
        return batch


def _unpacker(verify_first: bool):
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Batcher()
        for batch in batches:
            for path, symbol, day, content in zip(*(batch[name] for name in ("path", "symbol", "day", "content"))):
                archive_key = path.as_py(), symbol.as_py(), day.as_py()
                members = []
                try:
                    archive = zipfile.ZipFile(io.BytesIO(content.as_py() or b""))
                    members = csv_members(archive)
                    if len(members) == 1:
                        if verify_first:
                            _read_through(archive, members[0])
                        with archive.open(members[0]) as stream:
                            for number, text in member_lines(io.BufferedReader(stream)):
                                out.add(*archive_key, None, members[0], number, text)
                                if len(out) >= BATCH_ROWS:
                                    yield out.flush()
                except DAMAGE:
                    members = []
                out.add(*archive_key, len(members), members[0] if len(members) == 1 else None, None, None)
                if len(out) >= BATCH_ROWS:
                    yield out.flush()
        if len(out):
            yield out.flush()

    return unpack


def unpack_archives(archives: DataFrame, verify_first: bool = True, only: DataFrame | None = None) -> DataFrame:
    """CSV lines and summary rows of landed archives (see module docstring).

    ``archives`` needs columns path, symbol, day and content (BINARY); ``only``
    limits them to the paths it lists.  With ``verify_first`` a member is unpacked
    once before its lines are handed on, so no line of a damaged archive appears.
    Without it everything is unpacked once, and lines count only if the summary row
    of their archive says so: for checks that need the summary anyway, and for
    archives that passed them.

    Archives are dealt to the tasks by path, still compressed, because a landing
    table may hold hundreds of them in one file.  Their lines then stay where they
    were unpacked.  The session's Arrow batches are kept small, so a worker's memory
    does not grow with the archives of a task.  The task code is shipped by value, so executors need only
    pyarrow, not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    archives.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    rows = archives.select("path", "symbol", "day", "content").repartition("path")
    if only is not None:
        rows = rows.join(only.select("path"), "path", "left_semi")
    return rows.mapInArrow(_unpacker(verify_first), UNPACKED_SCHEMA)

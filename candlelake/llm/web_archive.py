"""Web pages in WARC archives with an index that is read first.

Every task writes its pages to archives of its own (one gzip member per record, as
WARC readers expect) and reports where each record lies.  Those reports are the
index, saved as a table.  Readers pick records from the index and fetch only their
bytes: the picked records are sorted by archive and offset, and neighbours are
fetched in one read.  An archive that a failed task left behind is in no index, so
nobody reads it.

Of pages with equal content one is stored in full; the others are ``revisit``
records that refer to it and repeat only its length and digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared_files import open_folder
from .text import BROADCAST_KEYS, prepare

INDEX = "page_id long, url string, record_type string, payload_digest string, file string, offset long, length long"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)
# An archive is closed once it is this large.
ARCHIVE_BYTES = 1 << 30
# Records are fetched together up to this size, across gaps of unwanted records up to the second.
READ_BYTES, GAP_BYTES = 8 << 20, 64 << 10
# Parts into which the pages of one repeated content are dealt when the repeats are too many to broadcast.
SALTS = 64

_BREAK = b"\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    number = record_id[len("<urn:page:") : -1] if record_id else ""
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """One WARC record; a revisit of page ``original`` when that is given.

    Characters that a header line cannot hold are percent-encoded in the address.
    """
    http = [b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", b"Content-Length: %d" % len(payload)]
    block = _BREAK.join([*http, b"", b"" if original is not None else payload])
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = "".join(quote(c) if c <= " " or c == "\x7f" else c for c in url)
    if original is not None:
        fields |= {"WARC-Refers-To": _record_id(original), "WARC-Profile": _SAME_PAYLOAD}
    header = [b"WARC/1.1", *(f"{name}: {value}".encode() for name, value in fields.items())]
    return _BREAK.join([*header, b"", block, b"", b""])


def parse(data: bytes) -> dict:
    """The fields of ``RECORDS`` of one record; an error if its payload is damaged."""
    header, rest = data.split(2 * _BREAK, 1)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(2 * _BREAK, 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    full = fields["WARC-Type"] == "response"
    if full and (len(payload), payload_digest(payload)) != (size, digest):
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": _page_id(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": _page_id(fields.get("WARC-Refers-To")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if full else None,
    }


def _batch(rows: list[dict], ddl: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [column.split(" ") for column in ddl.split(", ")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in fields]))


def with_originals(pages: DataFrame, least_bytes: int = 0, broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """``page_id``, ``url`` and ``payload`` of every page, and the ``original`` it repeats.

    The original is the largest ``page_id`` among pages of equal content; it is null
    for that page itself, for contents that occur once and for those below
    ``least_bytes``.
    """
    prepare(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    pages = pages.withColumn("content", F.sha2("payload", 256))
    repeated = pages.where(F.length("payload") >= least_bytes).groupBy("content")
    repeated = repeated.agg(F.max("page_id").alias("last"), F.count("*").alias("copies"))
    repeated = repeated.where("copies > 1").select("content", "last").checkpoint()
    if repeated.count() <= broadcast_keys:
        joined = pages.join(F.broadcast(repeated), "content", "left")
    else:
        salted = repeated.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        dealt = pages.withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
        joined = dealt.join(salted, ["content", "salt"], "left")
    original = F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last"))
    return joined.select("page_id", "url", "payload", original.alias("original"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the index.

    ``folder`` is a new folder in storage that all executors share; the index is
    saved in it as the table ``index``.  A null ``html`` is an empty page.  Pages
    without an id are stored in full unless a page with an id has the same content;
    rows that repeat the id of a stored page are stored in full as well.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        archive, name = None, ""
        for batch in batches:
            rows = []
            for page_id, url, payload, original in zip(*batch.columns):
                if archive is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    files.create_dir(root)
                    archive = files.open_output_stream(f"{root}/{name}", compression=None)
                page_id, url, payload, original = page_id.as_py(), url.as_py(), payload.as_py(), original.as_py()
                member = gzip.compress(record(page_id, url, payload, original, date), 6, mtime=0)
                rows.append(
                    {
                        "page_id": page_id,
                        "url": url,
                        "record_type": "response" if original is None else "revisit",
                        "payload_digest": payload_digest(payload),
                        "file": name,
                        "offset": archive.tell(),
                        "length": len(member),
                    }
                )
                archive.write(member)
                if archive.tell() >= archive_bytes:
                    archive.close()
                    archive = None
            yield _batch(rows, INDEX)
        if archive is not None:
            archive.close()

    index = f"{folder}/index"
    with_originals(pages, least_bytes).mapInArrow(write, INDEX).write.parquet(index)
    return pages.sparkSession.read.parquet(index)


def read_records(picked: DataFrame, folder: str, read_bytes: int = READ_BYTES, gap_bytes: int = GAP_BYTES) -> DataFrame:
    """The records that ``picked`` rows of the index point to, read from their archives.

    A revisit has the length and digest of the page it refers to, and no payload.
    Rows picked twice are returned twice.
    """

    def fetch(files, path: str, places: list[tuple[int, int]]) -> pa.RecordBatch:
        start = places[0][0]
        with files.open_input_file(path) as archive:
            data = archive.read_at(max(offset + length for offset, length in places) - start, start)
        members = (data[offset - start : offset - start + length] for offset, length in places)
        return _batch([parse(gzip.decompress(member)) for member in members], RECORDS)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        name, places = None, []
        for batch in batches:
            for row in batch.to_pylist():
                near = places and row["file"] == name and row["offset"] <= sum(places[-1]) + gap_bytes
                if places and not (near and row["offset"] + row["length"] - places[0][0] <= read_bytes):
                    yield fetch(files, f"{root}/{name}", places)
                    places = []
                name = row["file"]
                places.append((row["offset"], row["length"]))
        if places:
            yield fetch(files, f"{root}/{name}", places)

    # Records that may share a read go to the same task; a long archive is dealt to many.
    stretch = F.floor(F.col("offset") / read_bytes)
    places = picked.select("file", "offset", "length").repartition("file", stretch)
    return places.sortWithinPartitions("file", "offset").mapInArrow(read, RECORDS)


def archive_and_read(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages to archives in ``folder`` and read every record back, without payloads."""
    return read_records(write_archives(pages, folder), folder).drop("payload")

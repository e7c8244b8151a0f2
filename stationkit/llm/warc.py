"""Web pages as WARC records in seekable Zstandard bundles.

An archive is a row of independent Zstandard frames, each with some whole
records, and ends with a seek table in a skippable frame, so any Zstandard
tool can still read it from start to end. An index maps each record to its
archive, its frame and its place inside the unpacked frame: reading one record
unpacks one frame.

Pages with equal payloads are stored once. The page with the largest
``page_id`` is the response; the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationkit.llm.common import small_side, stored
from stationkit.session import output_path

#: Payloads below this many bytes are always stored in full.
MIN_SHARED_BYTES = 1000
#: A frame is closed once its records have this many bytes.
FRAME_BYTES = 256 * 1024
LEVEL = 3
#: A task reads about so many bytes of records.
TASK_BYTES = 16 * 1024 * 1024

#: Marks of the seekable Zstandard format: skippable frame, and end of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id long, archive string, frame int, start long, size long"
RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, digest, refers_to`` of every page.

    ``refers_to`` is null for a page that is stored in full. Rows that repeat
    the response's ``page_id`` are responses too.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = (
        rows.where(F.length("payload") >= MIN_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "original")
    )
    refers = F.when(F.col("original") != F.coalesce("page_id", F.lit(-1)), F.col("original"))
    return rows.join(small_side(stored(shared, "shared-payloads")), "digest", "left").select(
        "page_id", "url", "payload", "digest", refers.alias("refers_to")
    )


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _base32(digest: str) -> str:
    return base64.b32encode(bytes.fromhex(digest)).decode()


def record(row: dict, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers but no payload."""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n"
    block = http.encode() + (b"" if revisit else row["payload"])
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or "about:blank")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_record_id(row['page_id'])}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{_base32(row['digest'])}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += [
            f"WARC-Refers-To: {_record_id(row['refers_to'])}",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """The columns of ``RECORD`` from one record; a stored payload is checked against its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    page = lambda name: next(map(int, re.findall(r"<urn:page:(-?\d+)>", fields.get(name, ""))), None)
    url = fields["WARC-Target-URI"]
    return {
        "page_id": page("WARC-Record-ID"),
        "url": None if url == "about:blank" else url,
        "payload": None if revisit else payload,
        "payload_bytes": length,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
    }


class Bundle:
    """Writes records to one archive file."""

    def __init__(self, folder: str):
        import zstandard

        store, path = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.uri, self.out = f"{folder}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)
        self.packer, self.frames, self.open, self.filled = zstandard.ZstdCompressor(level=LEVEL), [], [], 0

    def add(self, data: bytes) -> tuple[int, int, int]:
        """Frame, start inside it and size of the record."""
        place = len(self.frames), self.filled, len(data)
        self.open.append(data)
        self.filled += len(data)
        if self.filled >= FRAME_BYTES:
            self.close_frame()
        return place

    def close_frame(self) -> None:
        if self.open:
            packed = self.packer.compress(b"".join(self.open))
            self.out.write(packed)
            self.frames.append((len(packed), self.filled))
            self.open, self.filled = [], 0

    def close(self) -> None:
        self.close_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class Archive:
    """Reads records of one archive file; keeps the last frame unpacked."""

    def __init__(self, uri: str):
        store, path = fs.FileSystem.from_uri(uri)
        self.file = store.open_input_file(path)
        size = self.file.size()
        n, _, mark = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if mark != SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        sizes = list(struct.iter_unpack("<II", self.file.read_at(8 * n, size - 9 - 8 * n)))
        self.starts, at = [], 0
        for packed, _ in sizes:
            self.starts.append((at, packed))
            at += packed
        self.frame, self.data = -1, b""

    def read(self, frame: int, start: int, size: int) -> bytes:
        import zstandard

        if frame != self.frame:
            at, packed = self.starts[frame]
            self.frame, self.data = frame, zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at))
        return self.data[start : start + size]


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archives every page below ``folder`` and returns the index of the records.

    By default the folder is a new one in the shared checkpoint folder. A task
    that runs again writes another file; the index, stored once, names only
    the files that count. An empty table gives an empty index.
    """
    spark = pages.sparkSession
    folder = (folder or output_path(spark, "corpus", "archives")).rstrip("/")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, ids, places = None, [], []
        for batch in batches:
            for k in range(batch.num_rows):
                if bundle is None:
                    store, path = fs.FileSystem.from_uri(folder)
                    store.create_dir(path)
                    bundle = Bundle(folder)
                row = {c: batch.column(i)[k].as_py() for i, c in enumerate(batch.schema.names)}
                ids.append(row["page_id"])
                places.append(bundle.add(record(row, date)))
        if bundle:
            bundle.close()
            frames, starts, sizes = zip(*places)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()), pa.array([bundle.uri] * len(ids)), pa.array(frames, pa.int32()),
                    pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()),
                ],
                ["page_id", "archive", "frame", "start", "size"],
            )

    return stored(with_revisits(pages).mapInArrow(write, INDEX), "archive-index")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that ``index`` names, with the columns of ``RECORD``.

    A revisit's payload is null; its size and digest are those of the full
    payload. Without ``payloads`` they are checked but not returned.
    """
    schema = [f.split() for f in RECORD.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    wanted = [(n, k) for n, k in schema if payloads or n != "payload"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, archive = None, None
        for batch in batches:
            for part in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
                rows = []
                for r in part.to_pylist():
                    if r["archive"] != uri:
                        uri, archive = r["archive"], Archive(r["archive"])
                    rows.append(parsed(archive.read(r["frame"], r["start"], r["size"])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[n] for x in rows], kinds[k]) for n, k in wanted], [n for n, _ in wanted]
                )

    # The index is small but its records aren't: their size sets the number of tasks.
    size = index.agg(F.sum("size")).first()[0] or 0
    by_frame = index.repartition(size // TASK_BYTES + 1, "archive", "frame").sortWithinPartitions("archive", "frame", "start")
    return by_frame.mapInArrow(read, ", ".join(f"{n} {k}" for n, k in wanted))

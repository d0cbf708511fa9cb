"""Web archives (WARC) in seekable Zstandard bundles.

Records are grouped into frames that are compressed on their own, and each
archive ends with a seek table of its frames in the public seekable format, so any
Zstandard reader can still unpack it.  The index maps each record to an archive,
a frame and an offset inside the unpacked frame; reading a record unpacks one frame.

Archives are written by tasks into a folder that all machines share.  A repeated
task writes a new archive, and the index names only those of tasks that succeeded.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.plans.joins import bounded

# Unpacked size at which a frame is closed; a larger record has a frame to itself.
FRAME_BYTES = 1 << 20

# Payloads of at least this size are stored once, and equal ones refer to it.
MIN_SHARED_BYTES = 1_000

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ID = "urn:page:"
_INDEX = "page_id long, archive string, frame int, offset long, length long"


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder on local, HDFS or object storage."""
    if path.startswith("file:"):
        path = path.removeprefix("file:").replace("///", "/", 1)
    return fs.FileSystem.from_uri(path)


def record_bytes(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A record without payload is a revisit; its HTTP header still tells the full size."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if payload is not None else 'revisit'}",
        f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if payload is None:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(content: bytes) -> dict:
    """Fields of a record; a response's size and digest are those of the payload as it was read."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(n) if (n := fields.get(name, "").strip("<>").removeprefix(_ID)) else None
    return {
        "page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"), "payload_bytes": size, "payload_digest": digest,
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


class ArchiveWriter:
    """Writes records into frames, and the seek table at the end."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES):
        self._stream, self._frame_bytes = stream, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=3)
        self._records: list[bytes] = []
        self._held = 0
        self._frames: list[tuple[int, int]] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """(frame, offset) of the record."""
        if self._held and self._held + len(record) > self._frame_bytes:
            self._close_frame()
        place = len(self._frames), self._held
        self._records.append(record)
        self._held += len(record)
        return place

    def _close_frame(self) -> None:
        packed = self._compressor.compress(b"".join(self._records))
        self._stream.write(packed)
        self._frames.append((len(packed), self._held))
        self._records, self._held = [], 0

    def close(self) -> None:
        if self._held:
            self._close_frame()
        table = b"".join(struct.pack("<II", *f) for f in self._frames) + struct.pack("<IBI", len(self._frames), 0, _SEEKABLE)
        self._stream.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)


class ArchiveReader:
    """Reads single frames of an archive by its seek table."""

    def __init__(self, stream):
        self._stream = stream
        size = stream.size()
        stream.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", stream.read(9))
        if magic != _SEEKABLE:
            raise ValueError("the archive has no seek table")
        stream.seek(size - 9 - 8 * count)
        sizes = list(struct.iter_unpack("<II", stream.read(8 * count)))
        self._places, at = [], 0
        for packed, _ in sizes:
            self._places.append((at, packed))
            at += packed

    @lru_cache(maxsize=2)
    def frame(self, number: int) -> bytes:
        at, packed = self._places[number]
        self._stream.seek(at)
        return zstandard.ZstdDecompressor().decompress(self._stream.read(packed))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record per row of ``pages`` (page_id, url, payload as binary) and returns their index.

    Among rows with equal payloads of at least ``MIN_SHARED_BYTES`` bytes the one
    with the largest page_id keeps the payload and the others become revisits of it.
    Rows that share that id all keep it, and so do equal payloads without any id.
    A null payload is empty.  The archives and the index lie in ``folder``.
    """
    payload = F.coalesce("payload", F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"), F.length(payload).cast("long").alias("size"))
    kept = (
        rows.where(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("kept_in"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and kept_in is not null").select("digest", "kept_in")
    )
    revisit = F.col("kept_in").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept_in"))
    records = rows.join(bounded(kept), "digest", "left").select(
        "page_id", "url", F.when(~revisit, F.col("payload")).alias("payload"), "size", "digest", F.when(revisit, F.col("kept_in")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = _open_folder(folder)
        storage.create_dir(root, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with storage.open_output_stream(f"{root}/{name}", compression=None) as stream:
            writer = ArchiveWriter(stream)
            for batch in batches:
                places = []
                for values in zip(*(column.to_pylist() for column in batch.columns)):
                    content = record_bytes(*values, date)
                    places.append((*writer.add(content), len(content)))
                frame, offset, length = map(list, zip(*places)) if places else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id").cast(pa.int64()), pa.array([name] * len(places), pa.string()), pa.array(frame, pa.int32()), pa.array(offset, pa.int64()), pa.array(length, pa.int64())],
                    names=["page_id", "archive", "frame", "offset", "length"],
                )
            writer.close()

    records.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index").withColumn("folder", F.lit(folder))


def read_archives(index: DataFrame, bytes_per_task: int = 64 << 20) -> DataFrame:
    """The records that ``index`` names: all of an archive, or a few found by their ids.

    Columns: page_id, url, record_type, refers_to, payload_bytes, payload_digest and
    payload, which is null for revisits.  Each frame is read by one task.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-size // bytes_per_task))
    placed = index.select("folder", "archive", "frame", "offset", "length").repartition(tasks, "archive", "frame")
    fields = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=4)
        def reader(folder: str, archive: str) -> ArchiveReader:
            storage, root = _open_folder(folder)
            return ArchiveReader(storage.open_input_file(f"{root}/{archive}"))

        for batch in batches:
            rows, held = [], 0
            for folder, archive, frame, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                rows.append(parse_record(reader(folder, archive).frame(frame)[offset : offset + length]))
                held += length
                if held > 8 * FRAME_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, fields)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, fields)

    return placed.sortWithinPartitions("folder", "archive", "frame", "offset").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    )

"""Web archives in seekable Zstandard bundles.

Pages become WARC 1.1 records: a ``response`` with the whole payload, or a
``revisit`` that names the response holding the same payload. Records are
grouped into independent Zstandard frames. A bundle ends with a seek table
in a skippable frame (the public seekable format), so any Zstandard tool can
read it from the start, and a reader that knows a record's frame and its
offset there unpacks that frame alone.
"""

from __future__ import annotations

import base64
import hashlib
import io
import string
import struct
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logward.session import new_work_path
from logward.sources.tables import stored

#: Unpacked bytes after which a frame is closed, and frames of one bundle.
FRAME_BYTES, BUNDLE_FRAMES = 1 << 20, 256
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "page_id long, archive string, frame long, frame_start long, offset long, length long"
RECORD = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _record(page: dict, date: str) -> bytes:
    payload, refers_to = page["payload"], page["refers_to"]
    head = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {page['payload_bytes']}\r\n\r\n").encode()
    block = head if refers_to is not None else head + payload
    digest = base64.b32encode(bytes.fromhex(page["sha1"])).decode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and quote(page["url"], safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _address(address: str) -> str:
    """The address as pyarrow reads it: Spark writes ``s3a`` for S3."""
    scheme, mark, rest = address.partition("://")
    return f"s3://{rest}" if mark and scheme in ("s3a", "s3n") else address


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Footer that lists the packed and unpacked size of each frame."""
    entries = b"".join(struct.pack("<II", *sizes) for sizes in frames)
    footer = struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(entries) + len(footer)) + entries + footer


def read_seek_table(bundle: io.IOBase, size: int) -> list[tuple[int, int]]:
    """``(start, packed size)`` of each frame, from the end of the bundle."""
    bundle.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", bundle.read(9))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable Zstandard bundle")
    bundle.seek(size - 9 - 8 * count)
    packed = [entry[0] for entry in struct.iter_unpack("<II", bundle.read(8 * count))]
    return [(sum(packed[:k]), p) for k, p in enumerate(packed)]


def _writer(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(_address(folder))
        store.create_dir(path, recursive=True)
        pages = (page for batch in batches for page in batch.to_pylist())
        page = next(pages, None)
        while page is not None:
            # A name of its own: what a lost or repeated attempt wrote is never listed in the index.
            name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
            frames, index, start = [], [], 0
            with store.open_output_stream(f"{path}/{name}", compression=None) as bundle:
                while page is not None and len(frames) < BUNDLE_FRAMES:
                    frame = bytearray()
                    while page is not None and len(frame) < FRAME_BYTES:
                        record = _record(page, date)
                        index.append((page["page_id"], f"{folder}/{name}", len(frames), start,
                                      len(frame), len(record)))
                        frame += record
                        page = next(pages, None)
                    packed = zstandard.compress(bytes(frame), 3)
                    bundle.write(packed)
                    frames.append((len(packed), len(frame)))
                    start += len(packed)
                bundle.write(seek_table(frames))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*index, strict=True)],
                                             [field.split()[0] for field in INDEX.split(", ")])
    return write


def write_archives(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to bundles in the shared work folder.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest id is the response and the others revisit it. A null
    page is empty; a null address is left out of its record. Returns the
    index: for each record its bundle, frame, and place in the frame.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"))
    digests = stored(rows.select("page_id", F.sha1("payload").alias("sha1"),
                                 F.octet_length("payload").cast("long").alias("payload_bytes")), "payload-digests")
    latest = (digests.where(F.col("payload_bytes") >= least_bytes).groupBy("sha1")
              .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1"))
    revisits = stored(digests.join(latest, "sha1").where("page_id < refers_to")
                      .select("page_id", "refers_to").distinct(), "revisits")
    records = rows.join(revisits, "page_id", "left").select(
        "page_id", "url", "refers_to", F.sha1("payload").alias("sha1"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"))
    folder = new_work_path(pages.sparkSession, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(records.mapInArrow(_writer(folder, date), INDEX), "archive-index")


def _page_id(name: str) -> int:
    return int(name.strip("<>").rpartition(":")[2])


def parse_records(data: bytes) -> Iterator[dict]:
    """Records of an unpacked frame, with payloads checked against their digests."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        begin = end + 4
        at = begin + int(fields["Content-Length"])
        http, payload = data[begin:at].split(b"\r\n\r\n", 1)
        at += 4
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        refers_to = fields.get("WARC-Refers-To")
        if refers_to is None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        yield {"page_id": _page_id(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"],
               "refers_to": refers_to and _page_id(refers_to),
               "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": digest,
               "payload": payload if refers_to is None else None}


def read_record(archive: str, frame_start: int, offset: int, length: int) -> dict:
    """One record by its place in the index; only its frame is unpacked."""
    store, path = fs.FileSystem.from_uri(_address(archive))
    with store.open_input_file(path) as bundle:
        bundle.seek(frame_start)
        frame = zstandard.ZstdDecompressor().stream_reader(bundle, closefd=False).read(offset + length)
    return next(parse_records(frame[offset:]))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORD.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    for batch in batches:
        for archive in batch.column(0).to_pylist():
            store, path = fs.FileSystem.from_uri(_address(archive))
            with store.open_input_file(path) as bundle:
                for start, packed in read_seek_table(bundle, bundle.size()):
                    bundle.seek(start)
                    records = list(parse_records(zstandard.decompress(bundle.read(packed))))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r[n] for r in records], t) for n, t in zip(names, types, strict=True)], names)


def read_archives(index: DataFrame) -> DataFrame:
    """All records (columns: ``RECORD``) of the bundles that an index lists, one bundle at a time per task."""
    archives = stored(index.select("archive").distinct(), "archive-names")
    # A number of partitions keeps Spark from merging them: names are short, archives are not.
    return archives.repartition(max(1, archives.count())).mapInArrow(_read, RECORD)

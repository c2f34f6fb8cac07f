"""Web archives in seekable Zstandard bundles.

Records are WARC 1.1 text. A bundle is a row of independent Zstandard frames of
many records each, closed by the seek table of the Zstandard seekable format,
which sits in a frame that plain decoders skip. The index says in which frame a
record stands and where in it, so one record costs one small read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boheom.llm.storage import limit_batches, stored
from boheom.session import scratch_path

#: Numbers that the seekable format lays down.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC, FOOTER_BYTES = 0x184D2A5E, 0x8F92EAB1, 9

FRAME_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "record_id bigint, bundle string, frame int, offset bigint, length bigint"
RECORD_SCHEMA = ("record_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string,"
                 " record_type string, refers_to bigint")


def open_folder(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a folder's address, and the folder's path in it."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder.removeprefix("file:")
    return pa.fs.FileSystem.from_uri(folder)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, which tells the payload's length, and leaves the payload out."""
    revisit = refers_to is not None
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block += b"" if revisit else payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{record_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if revisit:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORD_SCHEMA`` from one record. A payload that differs from its digest is an error."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">")) if name in fields else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and payload_digest(payload) != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']}: the payload does not match its digest")
    return {"record_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload": payload if response else None,
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To")}


class BundleWriter:
    """Collects records into frames and closes the bundle with its seek table."""

    def __init__(self, sink, frame_bytes: int = FRAME_BYTES):
        self.sink, self.frame_bytes = sink, frame_bytes
        self.packer, self.frame, self.sizes = zstandard.ZstdCompressor(level=3), bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its offset in it."""
        if self.frame and len(self.frame) + len(record) > self.frame_bytes:
            self.end_frame()
        self.frame += record
        return len(self.sizes), len(self.frame) - len(record)

    def end_frame(self) -> None:
        packed = self.packer.compress(bytes(self.frame))
        self.sink.write(packed)
        self.sizes.append((len(packed), len(self.frame)))
        self.frame = bytearray()

    def close(self) -> None:
        if self.frame:
            self.end_frame()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, SEEKABLE_MAGIC)
        self.sink.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


def frame_places(source) -> list[tuple[int, int]]:
    """(offset, length) of each frame of an open bundle, from its seek table."""
    source.seek(source.size() - FOOTER_BYTES)
    frames, _, magic = struct.unpack("<IBI", source.read(FOOTER_BYTES))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file does not end with a seek table")
    source.seek(source.size() - FOOTER_BYTES - 8 * frames)
    sizes = [packed for packed, _ in struct.iter_unpack("<II", source.read(8 * frames))]
    return list(zip(accumulate(sizes, initial=0), sizes))


def mark_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the smallest key among pages with an equal
    payload, for all pages but that one. Payloads under ``least_bytes`` are kept each time."""
    digests = pages.where(F.octet_length(payload) >= least_bytes).select(F.col(key), F.sha2(payload, 256).alias("_digest"))
    repeated = digests.groupBy("_digest").agg(F.min(key).alias("refers_to"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    repeated = stored(repeated.drop("_n"), "repeated-payloads")
    again = F.when((F.octet_length(payload) >= least_bytes) & (F.col(key) != F.col("refers_to")), F.col("refers_to"))
    return pages.withColumn("_digest", F.sha2(payload, 256)).join(repeated, "_digest", "left") \
        .withColumn("refers_to", again).drop("_digest")


def write_bundles(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write ``id``, ``url``, ``payload`` and ``refers_to`` as bundles into ``folder``; returns the stored index.

    Each task writes a bundle under a new name. A task that runs again writes
    another; only bundles in the index count.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        name, writer, sink = f"{uuid.uuid4().hex}.warc.zst", None, None
        for batch in batches:
            if writer is None:
                files.create_dir(root, recursive=True)
                sink = files.open_output_stream(f"{root}/{name}", compression=None)
                writer = BundleWriter(sink, frame_bytes)
            rows = []
            for page, url, payload, refers_to in zip(*(batch[c].to_pylist() for c in ("id", "url", "payload", "refers_to"))):
                record = format_record(page, url, payload, refers_to, date)
                rows.append((page, name, *writer.add(record), len(record)))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["record_id", "bundle", "frame", "offset", "length"])
                                             .astype({"frame": "int32"}), preserve_index=False)
        if writer is not None:
            writer.close()
            sink.close()

    ready = pages.select("id", "url", F.col("payload").cast("binary"), "refers_to")
    return stored(ready.mapInArrow(write, INDEX_SCHEMA), "bundle-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, each frame read once and on its own."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
        kinds = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()])))
        for batch in batches:
            for bundle, frame, places in zip(*(batch[c].to_pylist() for c in ("bundle", "frame", "places"))):
                with files.open_input_file(f"{root}/{bundle}") as source:
                    at, size = frame_places(source)[frame]
                    source.seek(at)
                    data = zstandard.ZstdDecompressor().decompress(source.read(size))
                records = [parse_record(data[p["offset"]:p["offset"] + p["length"]]) for p in places]
                yield pa.RecordBatch.from_pylist(records, schema=kinds)

    # The index is small, the records are not. So the number of tasks is set, or Spark would merge them into one.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frames = index.repartition(tasks, "bundle", "frame").groupBy("bundle", "frame").agg(F.collect_list(F.struct("offset", "length")).alias("places"))  # records of a frame
    return frames.mapInArrow(read, RECORD_SCHEMA)


def archive_and_read_back(pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html",
                          least_bytes: int = 0) -> DataFrame:
    """Write every page to web archives in the shared folder and return what they hold.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest key is a response and the others revisit it. A null payload
    counts as empty, a null address is left out of the record. Rows without a
    key are left out; rows that repeat a key give a record each.
    """
    limit_batches(pages.sparkSession)
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.coalesce(F.col(payload), F.lit("")).alias("payload")) \
        .where(F.col("id").isNotNull())
    folder = scratch_path(pages.sparkSession, "web-archive")
    return read_records(write_bundles(mark_revisits(rows, "id", "payload", least_bytes), folder), folder)

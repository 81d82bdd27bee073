"""Write web pages as WARC records into seekable Zstandard bundles, and read records back by their place.

Records are grouped into frames that decompress on their own. A bundle ends with a seek table (a skippable frame of
frame sizes, as in the Zstandard seekable format), so any Zstandard tool can read the whole file. The index returned
by `write_bundles` maps each record to its bundle, frame and offset inside the frame.

Of pages with equal payloads of at least `least` bytes, the one with the largest page_id is a response; the others
are revisits that refer to it and carry no payload. Null payloads count as empty. Pages without an id are responses,
as are all rows that repeat the largest id.

Every task writes files of its own under new names. Only the index says which files count, so the files of a task
that was lost or repeated are never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.tasks import stored
from ticketlake.session import new_run_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
#: Compressed bytes that a task reads back.
READ_BYTES = 16 << 20
LEVEL = 3
#: Time of capture for pages that come without one.
DATE = "1970-01-01T00:00:00Z"

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long"


def sha1_base32(payload: bytes) -> str:
    """SHA-1 digest as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response and the payload's size."""
    digest, place = sha1_base32(payload), "".join(c for c in url or f"urn:page:{page_id}" if c > " ")
    head = ["WARC/1.1", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {place}", f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha1:{digest}"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        head += ["WARC-Type: response"]
        block = http + payload
    else:
        head += ["WARC-Type: revisit", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
        block = http
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict[str, object]:
    """Read a record: page_id, payload_bytes, payload_digest, record_type, refers_to and payload (null in a revisit)."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: None if fields.get(name, "None>").endswith("None>") else int(fields[name][len("<urn:page:"):-1])
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": number("WARC-Record-ID"), "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else sha1_base32(payload),
        "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "payload": None if revisit else payload,
    }


class Bundle:
    """A bundle being written: records gather in a frame, frames go to the file, and the seek table closes it."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = fs.FileSystem.from_uri(self.path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = system.open_output_stream(path, compression=None)
        self.sizes: list[tuple[int, int]] = []
        self.frame, self.held, self.written = bytearray(), [], 0

    def add(self, page_id: int | None, data: bytes) -> Iterator[tuple]:
        """Take a record; gives index rows whenever a frame is full."""
        self.held.append((page_id, len(self.frame), len(data)))
        self.frame += data
        if len(self.frame) >= FRAME_BYTES:
            yield from self.flush()

    def flush(self) -> Iterator[tuple]:
        """Compress the frame and give the index rows of its records."""
        if self.held:
            packed = zstandard.ZstdCompressor(level=LEVEL).compress(bytes(self.frame))
            self.file.write(packed)
            yield from ((page_id, self.path, self.written, len(packed), start, size) for page_id, start, size in self.held)
            self.sizes.append((len(packed), len(self.frame)))
            self.written += len(packed)
            self.frame, self.held = bytearray(), []

    def close(self) -> Iterator[tuple]:
        """Write the last frame and the seek table."""
        yield from self.flush()
        table = b"".join(struct.pack("<II", *size) for size in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


def write_bundles(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Archive the pages (page_id, url, html) under `folder`, which all executors share; returns the stored index."""
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    repeated = pages.where((F.octet_length("html") >= least) & F.col("page_id").isNotNull()).groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
    rows = pages.join(repeated.where("n > 1").drop("n"), "digest", "left").select("page_id", "url", "html", F.when(F.col("page_id") != F.col("last"), F.col("last")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        table = lambda found: pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in found], schema)
        for batch in batches:
            found: list[tuple] = []
            for row in zip(*(batch.column(name) for name in ("page_id", "url", "html", "refers_to")), strict=True):
                page_id, url, html, refers_to = (value.as_py() for value in row)
                bundle = bundle or Bundle(folder)
                found += bundle.add(page_id, record(page_id, url, html.encode(), refers_to))
                if bundle.written >= BUNDLE_BYTES:
                    found += bundle.close()
                    bundle = None
            yield table(found)
        if bundle:
            yield table(bundle.close())

    names = [part.split()[0] for part in INDEX.split(", ")]
    schema = pa.schema([(name, pa.string() if name == "bundle" else pa.int64()) for name in names])
    return stored(rows.mapInArrow(run, INDEX), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that the rows of an index point to; each of their frames is read and decompressed once.

    The number of tasks follows the bytes of the frames, as the index itself is small.
    """
    place = ["bundle", "frame_start", "frame_bytes"]
    total = index.select(place).distinct().agg(F.sum("frame_bytes")).first()[0] or 0
    frames = index.repartition(total // READ_BYTES + 1, *place).groupBy(place).agg(F.collect_list(F.struct("record_start", "record_bytes")).alias("records"))
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = fs.FileSystem.from_uri(row["bundle"])
                with system.open_input_file(path) as file:
                    frame = zstandard.ZstdDecompressor().decompress(file.read_at(row["frame_bytes"], row["frame_start"]))
                found = [parse_record(frame[r["record_start"]:r["record_start"] + r["record_bytes"]]) for r in row["records"]]
                yield pa.RecordBatch.from_pylist(found, pa.schema(list(kinds.items())))

    return frames.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archive_folder(pages: DataFrame) -> str:
    """A new folder for bundles, in the cluster's shared folder."""
    return new_run_dir(pages.sparkSession, "llm/warc")

"""Web archives as seekable Zstandard bundles.

Pages become WARC records.  A page whose payload another page already has is written as a
revisit, without the payload.  Records are grouped into frames that decompress independently;
a bundle ends with the frame table of the Zstandard seekable format, in a frame that ordinary
readers skip.  An index maps every record to its bundle, frame and place in the frame, so single
records can be read without the rest of a bundle.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.storage import open_storage
from zoneflow.session import run_dir
from zoneflow.sources.tables import read_table

FRAME_BYTES = 1 << 20  # of records, before compression
BUNDLE_BYTES = 64 << 20  # after compression
CAPTURE_DATE = "2000-01-01T00:00:00Z"  # for pages that carry no date

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_NO_ID = "none"

INDEX_SCHEMA = "page_id long, bundle string, frame int, frame_offset long, frame_bytes long, record_offset long, record_bytes long"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
                 "payload binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC files give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record.  A revisit keeps the response's headers, and so its length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = lambda key: f"<urn:page:{_NO_ID if key is None else key}>"
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(page_id)}",
            f"WARC-Date: {CAPTURE_DATE}", "WARC-Target-URI: " + "".join(url.split()),
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {name(refers_to)}"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[dict]:
    """Records of a decompressed frame, or part of it, in order.  A response whose payload fails its digest is an error."""
    def number(value: str | None) -> int | None:
        key = value[len("<urn:page:"):-1] if value else _NO_ID
        return None if key == _NO_ID else int(key)

    place = 0
    while place < len(data):
        body = data.index(b"\r\n\r\n", place) + 4
        head = dict(line.split(": ", 1) for line in data[place:body - 4].decode().split("\r\n")[1:])
        end = body + int(head["Content-Length"])
        start = data.index(b"\r\n\r\n", body) + 4
        length = int(data[body:start].rpartition(b"Content-Length: ")[2])
        revisit, digest = head["WARC-Type"] == "revisit", head["WARC-Payload-Digest"].removeprefix("sha1:")
        payload = None if revisit else data[start:end]
        if payload is not None and (payload_digest(payload) != digest or len(payload) != length):
            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
        yield {"page_id": number(head["WARC-Record-ID"]), "url": head["WARC-Target-URI"], "record_type": head["WARC-Type"],
               "refers_to": number(head.get("WARC-Refers-To")), "payload_bytes": length, "payload_digest": digest,
               "payload": payload}
        place = end + 4


class BundleWriter:
    """Writes records into bundles of one task.

    A bundle gets a name of its own and enters the index only when complete, so what a lost task
    leaves behind is never read.
    """

    def __init__(self, folder: str):
        self.files, self.folder = open_storage(folder)
        self.files.create_dir(self.folder, recursive=True)
        self.out, self.records, self.buffer = None, [], bytearray()

    def add(self, page_id: int | None, record: bytes) -> Iterator[tuple]:
        """Add a record; returns index rows of a bundle that it completed."""
        if self.out is None:
            self.name, self.frames, self.rows, self.written = f"{uuid.uuid4().hex}.warc.zst", [], [], 0
            self.out = self.files.open_output_stream(f"{self.folder}/{self.name}", compression=None)
        self.records.append((page_id, len(self.buffer), len(record)))
        self.buffer += record
        if len(self.buffer) >= FRAME_BYTES:
            self._end_frame()
        if self.written >= BUNDLE_BYTES:
            yield from self.close()

    def _end_frame(self) -> None:
        frame = zstandard.ZstdCompressor().compress(bytes(self.buffer))
        self.out.write(frame)
        self.rows += [(page, self.name, len(self.frames), self.written, len(frame), start, size)
                      for page, start, size in self.records]
        self.frames.append((len(frame), len(self.buffer)))
        self.written += len(frame)
        self.records, self.buffer = [], bytearray()

    def close(self) -> list[tuple]:
        """Finish the open bundle, if any, with its frame table; returns its index rows."""
        if self.out is None:
            return []
        if self.buffer:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()
        self.out = None
        return self.rows


def frame_table(bundle_end: bytes) -> list[tuple[int, int]]:
    """(compressed, decompressed) size of each frame, from the last bytes of a bundle."""
    count, _, magic = struct.unpack("<IBI", bundle_end[-9:])
    if magic != _SEEKABLE:
        raise ValueError("not a seekable bundle")
    return list(struct.iter_unpack("<II", bundle_end[-9 - 8 * count:-9]))


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write (page_id, url, html) as bundles into ``folder``/bundles; returns the index.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id
    is the response and the others revisit it.  Null html is an empty payload.  Rows that repeat
    both id and payload are captures of the same page and have the same type.  The index is kept
    in ``folder``/index.
    """
    html = F.coalesce("html", F.lit(""))
    source = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), html.alias("html"),
                          F.sha1(html.cast("binary")).alias("digest"))
    # Only payloads that occur more than once need a look-up, and the text is not shuffled for them.
    first = source.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    marked = source.join(first.select("digest", "first"), "digest", "left")
    revisit = F.coalesce(~F.col("first").eqNullSafe(F.col("page_id")) & F.col("first").isNotNull()
                         & (F.octet_length("html") >= min_revisit_bytes), F.lit(False))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in INDEX_SCHEMA.split(", ")]
        writer = BundleWriter(f"{folder}/bundles")
        for batch in batches:
            rows = []
            for page, url, text, refers_to, again in batch.itertuples(index=False):
                page, refers_to = (None if pd.isna(key) else int(key) for key in (page, refers_to))
                rows += writer.add(page, record_bytes(page, url, text.encode(), refers_to, again))
            if rows:
                yield pd.DataFrame(rows, columns=names, dtype=object).astype({"page_id": "Int64"})
        if rows := writer.close():
            yield pd.DataFrame(rows, columns=names, dtype=object).astype({"page_id": "Int64"})

    # Ids travel as text: pandas would turn a column of numbers and nulls into inexact ones.
    ids = [F.col(c).cast("string").alias(c) for c in ("page_id", "first")]
    index = marked.select(ids[0], "url", "html", ids[1], revisit.alias("revisit")).mapInPandas(write, INDEX_SCHEMA)
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` (all of it, or some rows) points to, read frame by frame."""
    frames = index.groupBy("bundle", "frame_offset", "frame_bytes").agg(
        F.collect_list(F.struct("record_offset", "record_bytes")).alias("wanted"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = open_storage(f"{folder}/bundles")
        names = [column.split()[0] for column in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for bundle, offset, size, wanted in batch.itertuples(index=False):
                with files.open_input_file(f"{path}/{bundle}") as file:
                    data = zstandard.ZstdDecompressor().decompress(file.read_at(size, offset))
                places = sorted((place["record_offset"], place["record_bytes"]) for place in wanted)
                records = [record for start, length in places for record in parse_records(data[start:start + length])]
                yield pd.DataFrame(records, columns=names, dtype=object).astype({"page_id": "Int64", "refers_to": "Int64"})

    return frames.mapInPandas(read, RECORD_SCHEMA)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table, read the archive back, and return every record's facts."""
    target = run_dir(spark, "archive")
    index = write_archive(read_table(spark, folder, "pages"), target)
    return read_archive(index, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

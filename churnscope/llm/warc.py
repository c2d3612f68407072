"""Write web pages as WARC archives and read archives of any size in parallel.

Every record is a gzip member of its own, so a reader can start anywhere: a
task gets a byte range, looks for gzip magic, and accepts a member once its
first bytes decode to a WARC header. It owns the records that start in its
range and reads the last of them to its end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.joins import broadcast_if_small
from churnscope.llm.common import scratch_path, stored
from churnscope.llm.files import open_read, write_new

SPLIT_BYTES = 16 << 20
_READ_BYTES = 1 << 18
_MAGIC = b"\x1f\x8b\x08"
_PAGE = "urn:page:"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
            revisit: bool, date: str) -> bytes:
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
             .encode() + (b"" if revisit else payload))
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{_PAGE}{page_id}>",
            f"WARC-Date: {date}", "WARC-Target-URI: " + re.sub(
                r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or f"{_PAGE}{page_id}")]
    if revisit:
        head += [f"WARC-Refers-To: <{_PAGE}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files; returns one row per file: uri, bytes.

    Of equal payloads the one with the smallest page_id is kept as a response
    and the others become revisits that name it. A null html is an empty
    payload, and null page_ids come last. Of repeated page_ids one is the
    response. All records bear the time at which writing began, and a page
    without a url is its own target. An empty table writes nothing.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = folder or scratch_path(pages.sparkSession, "warc")
    numbered = stored(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
                      .withColumn("row", F.monotonically_increasing_id()).withColumn("digest", F.sha1("html")), "pages")
    kept = numbered.groupBy("digest").agg(F.min(F.struct(
        F.isnull("page_id").alias("unnamed"), "page_id", "row")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    marked = numbered.join(broadcast_if_small(kept), "digest", "left").select(
        "page_id", "url", "html", F.col("kept.page_id").alias("refers_to"),
        F.coalesce(F.col("row") != F.col("kept.row"), F.lit(False)).alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri = stream = None
        for batch in batches:
            for page_id, url, html, refers_to, revisit in zip(*(c.to_pylist() for c in batch.columns)):
                if stream is None:
                    uri, stream = write_new(folder, ".warc.gz")
                payload = html.encode()
                member = zlib.compressobj(3, wbits=31)
                record = _record(page_id, url, payload, _digest(payload), refers_to, revisit, date)
                stream.write(member.compress(record) + member.flush())
        if stream:
            size = stream.tell()
            stream.close()
            yield pa.RecordBatch.from_pylist([{"uri": uri, "bytes": size}])

    return stored(marked.mapInArrow(write, "uri string, bytes long"), "warc-files")


class _Members:
    """The gzip members of a file that start in a byte range, decompressed."""

    def __init__(self, uri: str, start: int, end: int):
        self._file, self._at, self._end = open_read(uri), start, end
        self._size = self._file.size()

    def _read(self, at: int) -> bytes:
        return self._file.read_at(min(_READ_BYTES, self._size - at), at) if at < self._size else b""

    def _first(self) -> int:
        """Where the first real member at or after the range's start begins."""
        at = self._at
        while at < self._end:
            data = self._read(at)
            found = data.find(_MAGIC)
            if found < 0:
                if at + len(data) >= self._size:
                    break
                at += len(data) - len(_MAGIC) + 1
                continue
            at += found
            try:
                if zlib.decompressobj(31).decompress(self._read(at)[:4096], 16).startswith(b"WARC/1."):
                    return at
            except zlib.error:
                pass  # magic bytes inside compressed data
            at += 1
        return self._end

    def __iter__(self) -> Iterator[bytes]:
        at = self._first()
        while at < min(self._end, self._size):
            member, parts = zlib.decompressobj(31), []
            while not member.eof:
                data = self._read(at)
                if not data:
                    raise EOFError("archive ends inside a record")
                parts.append(member.decompress(data))
                at += len(data) - len(member.unused_data)
            yield b"".join(parts)


def _headers(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def read_warc(spark: SparkSession, files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The response and revisit records of gzipped WARC ``files`` (uri, bytes).

    Returns record_type, record_id, target_uri, refers_to (a record id),
    payload (null for revisits), payload_bytes and payload_digest, both of the
    full payload. Large files are read by several tasks.
    """
    ranges = files.select("uri", "bytes", F.explode(F.sequence(
        F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows, held = [], 0
                for record in _Members(uri, start, start + split_bytes):
                    head, _, rest = record.partition(b"\r\n\r\n")
                    warc = _headers(head)
                    if warc.get("warc-type") not in ("response", "revisit"):
                        continue
                    block = rest[: int(warc["content-length"])]
                    http, _, payload = block.partition(b"\r\n\r\n")
                    response = warc["warc-type"] == "response"
                    rows.append({
                        "record_type": warc["warc-type"], "record_id": warc["warc-record-id"].strip("<>"),
                        "target_uri": warc.get("warc-target-uri"),
                        "refers_to": warc["warc-refers-to"].strip("<>") if "warc-refers-to" in warc else None,
                        "payload": payload if response else None,
                        "payload_bytes": len(payload) if response else int(_headers(http)["content-length"]),
                        "payload_digest": _digest(payload) if response
                        else warc["warc-payload-digest"].removeprefix("sha1:")})
                    held += len(payload)
                    if held > _READ_BYTES * 16:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()),
                        ("refers_to", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string())])
    return ranges.select("uri", "start").repartition("uri", "start").mapInArrow(
        read, "record_type string, record_id string, target_uri string, refers_to string, payload binary, "
              "payload_bytes long, payload_digest string")


def page_number(record_id: str) -> Column:
    """The page_id that a record id written by ``write_warc`` names."""
    return F.expr(f"try_cast(substring({record_id}, {len(_PAGE) + 1}) as bigint)")

"""Web archives as chunk tables: writing pages to WARC files and reading them back.

Payloads are sent in HTTP chunks, so neither side holds more than one chunk of a
record beyond the stored page itself.  The reader returns a row for each record and
chunk number, with the size and SHA-1 of the payload up to there.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 64 << 10
_HTTP = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]


def _chunks(payload: bytes) -> Iterator[bytes]:
    """Cut UTF-8 bytes into pieces of whole characters."""
    at = 0
    while at < len(payload):
        stop = min(at + CHUNK_BYTES, len(payload))
        while stop < len(payload) and payload[stop] & 0xC0 == 0x80:
            stop -= 1
        yield payload[at:stop]
        at = stop


def _record(
    page: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str
) -> Iterator[str]:
    """The lines of one record; ``first`` is the page that a revisit refers to."""
    revisit = first is not None
    http = [*_HTTP, f"Content-Length: {len(payload)}" if revisit else "Transfer-Encoding: chunked", ""]
    size = sum(len(line) + 2 for line in http)
    if not revisit:
        size += sum(len(f"{len(c):x}") + len(c) + 4 for c in _chunks(payload)) + 5
    yield "WARC/1.1"
    yield f"WARC-Type: {'revisit' if revisit else 'response'}"
    yield f"WARC-Record-ID: <urn:page:{'' if page is None else page}>"
    if revisit:
        yield f"WARC-Refers-To: <urn:page:{first}>"
        yield "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    yield f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}"
    yield f"WARC-Date: {date}"
    yield f"WARC-Payload-Digest: sha1:{digest}"
    yield "Content-Type: application/http;msgtype=response"
    yield f"Content-Length: {size}"
    yield ""
    yield from http
    if not revisit:
        for chunk in _chunks(payload):
            yield f"{len(chunk):x}"
            yield chunk.decode()
        yield "0"
        yield ""
    yield ""
    yield ""


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: str = "2024-01-01T00:00:00Z",
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write a WARC record for every page to compressed files in ``path``.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with the
    smallest id is a response and the others revisit it.  Rows that repeat that
    smallest id are responses too, and so are pages without an id.  A null html is
    an empty payload.
    """
    rows = pages.select(
        F.col(page_id).alias("page"),
        F.col(url).alias("url"),
        F.coalesce(html, F.lit("")).alias("html"),
    ).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    first = rows.groupBy("digest").agg(F.min("page").alias("first"))
    rows = rows.join(first, "digest")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, held = [], 0
            columns = (batch[c] for c in ("digest", "page", "url", "html", "first"))
            for row in zip(*columns):
                digest, page, address, text, first = (x.as_py() for x in row)
                payload = text.encode()
                again = page is not None and page != first and len(payload) >= min_revisit_bytes
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                for line in _record(page, address, payload, digest, first if again else None, date):
                    lines.append(line)
                    held += len(line)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["value"])
                        lines, held = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], ["value"])

    rows.mapInArrow(records, "value string").write.text(path, compression="gzip", lineSep="\r\n")


class _Reader:
    """Follows the lines of archive files and returns a row for each chunk."""

    def __init__(self) -> None:
        self.part = "between"

    def _row(self, chunk: bytes | None, last: bool) -> tuple:
        number = lambda name: int(digits) if (digits := name.split(":")[-1].strip("<>")) else None
        page = number(self.fields["warc-record-id"])
        refers = number(self.fields.get("warc-refers-to", ""))
        kind = self.fields["warc-type"]
        if kind == "revisit":
            size = int(self.fields["http-content-length"])
            digest = self.fields["warc-payload-digest"].removeprefix("sha1:")
        else:
            size, digest = self.size, base64.b32encode(self.sha.digest()).decode()
        self.chunk_no += 1
        return page, kind, refers, self.chunk_no - 1, chunk, size, digest, last

    def line(self, line: bytes) -> tuple | None:
        if self.part == "between":
            if line.startswith(b"WARC/"):
                self.part, self.fields = "warc", {}
                self.size, self.sha, self.chunk_no = 0, hashlib.sha1(), 0
        elif self.part in ("warc", "http"):
            if line:
                name, _, value = line.decode().partition(":")
                prefix = "http-" if self.part == "http" else ""
                self.fields[prefix + name.lower()] = value.strip()
            elif self.part == "warc":
                self.part = "http"
            elif "http-transfer-encoding" in self.fields:
                self.part = "size"
            else:
                self.part = "between"
                return self._row(None, True)
        elif self.part == "size":
            self.left, self.parts = int(line, 16), []
            self.part = "data" if self.left else "between"
            if not self.left:
                return self._row(b"", True)
        else:
            # A line that ends before the chunk does stops at a break in the payload.
            self.parts.append(line)
            self.left -= len(line)
            if not self.left:
                return self._chunk()
            self.parts.append(b"\r\n")
            self.left -= 2
        return None

    def _chunk(self) -> tuple:
        chunk = b"".join(self.parts)
        self.sha.update(chunk)
        self.size += len(chunk)
        self.part = "size"
        return self._row(chunk, False)


def read_chunks(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of WARC files that ``write_archives`` has written, chunk by chunk.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``chunk_no``, ``payload``
    (null if not asked for), ``payload_bytes`` and ``payload_digest`` up to this
    chunk, and ``last``, true for the row that ends a record.  A revisit is one row
    without payload that has the size and digest of the whole.
    """
    kinds = [
        ("page_id", pa.int64()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("chunk_no", pa.int32()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("last", pa.bool_()),
    ]

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader()
        for batch in batches:
            rows = [row for x in batch.column(0) if (row := reader.line(x.as_py()))]
            columns = [list(c) for c in zip(*rows)] or [[] for _ in kinds]
            if not payload:
                columns[4] = [None] * len(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, (_, kind) in zip(columns, kinds)], schema=pa.schema(kinds)
            )

    # Compressed files are read whole and in order, so records stay together.
    lines = spark.read.text(path, lineSep="\r\n").select(F.col("value").cast("binary"))
    return lines.mapInArrow(
        chunks,
        "page_id long, record_type string, refers_to long, chunk_no int, payload binary, "
        "payload_bytes long, payload_digest string, last boolean",
    )

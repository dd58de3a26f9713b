"""Web archives (WARC 1.1): writing pages, and reading archives that may be damaged.

The writer stores each payload once.  Of pages with equal payloads of at least 100 bytes, that with
the smallest id becomes a response record, and the others become revisit records that refer to it.

The reader takes plain archives and archives of gzip members, checks every record, and salvages what
it can: after a record that fails its checks it searches for the next version line or gzip member and
goes on from there.  The bytes in between are returned as gaps, with their place and the reason.
A gzip member may hold any number of records.  Of a damaged one, the records before the damage are kept.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.tables import written

VERSION = b"WARC/1."
MEMBER = b"\x1f\x8b\x08"
LEAST_SHARED_BYTES = 100
PAGES_PER_FILE = 2_000
END = "\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADER_LINE = re.compile(rb"([^\s:]+):[ \t]*(.*)")

START = re.compile(rb"WARC/1\.|\x1f\x8b\x08")

READ_COLUMNS = (
    "path string, offset long, length long, problem string, record_id string, record_type string, target_uri string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def _digest(payload: Column) -> Column:
    return F.sha2(payload, 256)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_pages(pages: DataFrame, path: str) -> None:
    """Write one record for each row of ``page_id``, ``url`` and ``html`` as plain WARC files.

    A NULL html is an empty payload, a NULL url an empty one.  Line ends in urls are dropped, since
    they would break the header.  ``path`` must not exist.
    """
    pages = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("uri"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumns({"digest": _digest(F.col("html").cast("binary")), "size": F.octet_length("html")})
    shared = (
        pages.where(F.col("size") >= LEAST_SHARED_BYTES)
        .groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("copies"))
        .where("copies > 1").drop("copies")
    )
    # Once stored, their size is known.  Where it is small, Spark sends them to the pages instead of moving the pages.
    pages = pages.join(written(shared, pages.sparkSession, "shared-payloads"), "digest", "left")
    revisit = F.coalesce(F.col("first_page") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.concat(F.lit("WARC-Target-URI: "), "uri"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("first_page")))),
        F.when(revisit, F.lit(f"WARC-Profile: {REVISIT}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    # The two line ends that close a record are the text writer's line separator.
    pages.select(F.concat(header, F.lit(END), block).alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", PAGES_PER_FILE).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives under ``path``, with the columns ``READ_COLUMNS``.

    Rows with a ``problem`` are gaps: ``length`` bytes from ``offset`` that hold no sound record.  Rows
    from a gzip member carry the place and length of the member's compressed bytes.  The digest is
    computed from the payload; of a revisit record, which has none, it is the one it states, and
    ``payload_bytes`` the length its HTTP header states.  Archives are read whole, as many at once as
    ``spark.sql.files.maxPartitionBytes`` puts into one partition.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string()), ("record_id", pa.string()),
            ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
            ("payload_bytes", pa.int64()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                rows, held = [], 0
                for row in salvage(memoryview(content.as_buffer())):
                    rows.append({"path": name.as_py(), **row})
                    held += len(row.get("payload") or b"")
                    if held > 4_000_000 or len(rows) >= 1_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, READ_COLUMNS)


def salvage(archive: memoryview, verified_only: bool = False) -> Iterator[dict]:
    """Sound records of one archive, and the gaps between them.

    With ``verified_only``, records without a digest to check their content by count as damaged.
    """
    place, gap, problem = 0, None, ""
    while place < len(archive):
        rows, fault = iter(()), ""
        if bytes(archive[place : place + 3]) == MEMBER:
            content, after, fault = _decompressed(archive, place)
            span = {"offset": place, "length": after - place}
            rows = (row | span for row in salvage(memoryview(content), bool(fault)) if not (fault and "problem" in row))
        else:
            try:
                row, after = _record(archive, place, verified_only)
                rows = iter([{"offset": place, "length": after - place, **row}])
            except ValueError as error:
                fault = str(error)
        if gap is not None and not fault:
            yield {"offset": gap, "length": place - gap, "problem": problem}
            gap = None
        yield from rows
        if fault:
            if gap is None:
                gap, problem = place, fault
            after = _next_start(archive, place + 1)
        place = after
    if gap is not None:
        yield {"offset": gap, "length": len(archive) - gap, "problem": problem}


def _next_start(archive: memoryview, place: int) -> int:
    """Where the next version line or gzip member may begin."""
    found = START.search(archive, place)
    return found.start() if found else len(archive)


def _decompressed(archive: memoryview, place: int) -> tuple[bytearray, int, str]:
    """Content of a gzip member as far as it can be read, the place after that, and what is wrong with it, if anything."""
    reader, content = zlib.decompressobj(wbits=31), bytearray()
    while not reader.eof:
        if place >= len(archive):
            return content, place, "gzip member without an end"
        try:
            content += reader.decompress(archive[place : place + 4_096])
        except zlib.error as error:
            return content, place, f"damaged gzip member: {error}"
        place = min(place + 4_096, len(archive))
    return content, place - len(reader.unused_data), ""


def _headers(lines: bytes) -> dict[bytes, str]:
    fields = {}
    for line in lines.split(b"\r\n"):
        if not (found := HEADER_LINE.fullmatch(line)):
            raise ValueError("malformed header line")
        fields[found[1].lower()] = found[2].decode("utf-8", "replace").strip()
    return fields


def _record(archive: memoryview, place: int, verified_only: bool) -> tuple[dict, int]:
    """The record that starts here and the place after it; ValueError if it fails a check."""
    if bytes(archive[place : place + len(VERSION)]) != VERSION:
        raise ValueError("no version line")
    start, size = place, 4_096
    while (header_end := bytes(archive[start : start + size]).find(b"\r\n\r\n")) < 0:
        if start + size >= len(archive):
            raise ValueError("header without an end")
        size *= 4
    _, _, lines = bytes(archive[start : start + header_end]).partition(b"\r\n")
    fields = _headers(lines)
    if not fields.get(b"content-length", "").isdecimal():
        raise ValueError("no content length")
    begin = start + header_end + 4
    end = begin + int(fields[b"content-length"])
    if bytes(archive[end : end + 4]) != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    block = bytes(archive[begin:end])
    _check_digest(fields.get(b"warc-block-digest"), block)
    http, payload = b"", block
    if fields.get(b"content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    kind, stated = fields.get(b"warc-type"), fields.get(b"warc-payload-digest")
    if verified_only and not fields.get(b"warc-block-digest") and (kind == "revisit" or not stated):
        raise ValueError("no digest to check the content by")
    row = {
        "record_id": fields.get(b"warc-record-id"), "record_type": kind, "target_uri": fields.get(b"warc-target-uri"),
        "refers_to": fields.get(b"warc-refers-to"),
    }
    if kind == "revisit":
        length = re.search(rb"(?i)\r\ncontent-length:[ \t]*(\d+)", http)
        return row | {"payload_digest": (stated or "").rpartition(":")[2], "payload_bytes": int(length[1]) if length else None}, end + 4
    _check_digest(stated, payload)
    return row | {"payload_digest": hashlib.sha256(payload).hexdigest(), "payload_bytes": len(payload), "payload": payload}, end + 4


def _check_digest(stated: str | None, content: bytes) -> None:
    """Compare with a digest such as ``sha256:...``, in hexadecimal or base 32."""
    name, _, value = (stated or "").partition(":")
    if name.lower() in ("sha1", "sha256", "md5"):
        digest = hashlib.new(name.lower(), content)
        if value.lower() != digest.hexdigest() and value.upper() != base64.b32encode(digest.digest()).decode():
            raise ValueError("digest differs from the content")

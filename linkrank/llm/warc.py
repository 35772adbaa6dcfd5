"""WARC archives: one gzip member per record, written and read back in sequence.

Pages with equal payloads are stored once: the page with the largest id is
the response, the others are revisits that refer to it and hold its HTTP
header without the payload.  A null page is an empty payload.

Archives are written by Spark's text writer, which takes bytes as they
are and ends every row with one NUL.  In a member of less than 16 MiB the
last byte is a NUL anyway, the top of its length field, and is left to the
writer; after longer members the NUL is padding, which gzip readers skip.

The reader decompresses each archive step by step and frames records by
their Content-Length.  An archive reaches its task as one value, so files
must stay well under 2 GB.  Those written here close once they hold
``file_bytes``: each task numbers its files, and each number has a folder.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.batches import slices
from linkrank.llm.words import text_of

STEP = 1 << 16
FILE_BYTES = 128 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:x-page:"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _member(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE}{page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + digest(payload),
        "WARC-Block-Digest": "sha1:" + digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url:
        header["WARC-Target-URI"] = "".join(url.split())
    if refers_to is not None:
        header |= {"WARC-Refers-To": f"<{PAGE}{refers_to}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def revisits(pages: DataFrame, id_col: str, html_col: str, least_bytes: int = 0) -> DataFrame:
    """id, refers_to for each page whose payload a page with a larger id has too."""
    payload = F.encode(text_of(pages[html_col]), "UTF-8")
    hashed = pages.where(F.octet_length(payload) >= least_bytes).select(pages[id_col].alias("id"), F.sha2(payload, 256).alias("sha"))
    last = hashed.groupBy("sha").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return hashed.join(last, "sha").where(F.col("id") != F.col("refers_to")).select("id", "refers_to").distinct()


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write a record for every page below ``path``, which must not exist yet.

    An archive holds ``file_bytes`` at most, or else a single record.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        file = size = 0
        for part in slices(batches):
            members, files = [], []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in part.columns), strict=True):
                member = _member(page_id, url, (html or "").encode(), refers_to, date)
                if size and size + len(member) + 1 > file_bytes:
                    file, size = file + 1, 0
                size += len(member) + 1
                members.append(member[:-1] if member[-1] == 0 else member)
                files.append(file)
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary()), pa.array(files, pa.int32())], ["member", "file"])

    rows = pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), pages[html_col].alias("html"))
    records = rows.join(revisits(pages, id_col, html_col, least_bytes), "id", "left").mapInArrow(run, "member binary, file int")
    records.select(F.col("member").cast("string"), "file").write.partitionBy("file").option("lineSep", "\0").text(path)


def _members(archive: memoryview) -> Iterator[Iterator[bytes]]:
    """For each gzip member, an iterator over its data in small steps."""
    at = 0

    def steps() -> Iterator[bytes]:
        nonlocal at
        inflate = zlib.decompressobj(wbits=31)
        fed: bytes | memoryview = b""
        while not inflate.eof:
            if not fed:
                fed = archive[at : at + STEP]
                at += len(fed)
            data = inflate.decompress(fed, STEP)
            if not (data or fed or inflate.eof):
                raise ValueError("the archive ends within a record")
            fed = inflate.unconsumed_tail
            yield data
        at -= len(inflate.unused_data)

    while True:
        while at < len(archive) and archive[at] == 0:
            at += 1
        if at >= len(archive):
            return
        member = steps()
        yield member
        for _ in member:  # what the caller left unread
            pass


def _head(steps: Iterator[bytes], data: bytes) -> tuple[bytes, bytes]:
    """Read up to the first empty line: (what is before it, what has been read after it)."""
    while b"\r\n\r\n" not in data:
        more = next(steps, None)
        if more is None:
            raise ValueError("a header has no end")
        data += more
    head, _, rest = data.partition(b"\r\n\r\n")
    return head, rest


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode(errors="replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def read_records(archive: bytes | memoryview) -> Iterator[dict]:
    """Every record of an archive with its header fields, payload length and digest checks."""
    for steps in _members(memoryview(archive)):
        head, data = _head(steps, b"")
        warc = _fields(head)
        left = int(warc["content-length"])
        block, payload, http, seen = hashlib.sha1(), hashlib.sha1(), b"", 0
        while True:
            data = data[:left]
            left -= len(data)
            block.update(data)
            if http is not None:
                http += data
                if b"\r\n\r\n" in http:
                    fields, _, data = http.partition(b"\r\n\r\n")
                    length = int(_fields(fields).get("content-length", 0))
                    http = None
            if http is None:
                payload.update(data)
                seen += len(data)
            if not left:
                break
            data = next(steps, None)
            if data is None:
                raise ValueError("a record is shorter than its Content-Length")
        said = lambda name: warc.get(name, "").removeprefix("sha1:")
        b32 = lambda h: base64.b32encode(h.digest()).decode()
        revisit = warc["warc-type"] == "revisit"
        yield {
            "record_id": warc["warc-record-id"].strip("<>"),
            "record_type": warc["warc-type"],
            "url": warc.get("warc-target-uri"),
            "refers_to": warc.get("warc-refers-to", "").strip("<>") or None,
            "payload_bytes": length if revisit else seen,
            "payload_digest": said("warc-payload-digest"),
            "digests_match": b32(block) == said("warc-block-digest") and (revisit or b32(payload) == said("warc-payload-digest")),
        }


RECORD = (
    "record_id string, record_type string, url string, refers_to string, payload_bytes bigint, "
    "payload_digest string, digests_match boolean"
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives below ``path``."""

    def run(batches):
        for part in slices(batches, 1):
            rows, archive = [], part.column(0)[0].as_buffer()
            for record in read_records(memoryview(archive)):
                rows.append(record)
                if len(rows) == 1000:
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD)


_SCHEMA = pa.schema(
    [(n, {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_()}[t]) for n, t in (f.split() for f in RECORD.split(", "))]
)


def archive_round_trip(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` as archives and report, from the archives, what each page's record holds.

    Raises an error on reading if a record's digests do not match its bytes.
    """
    write_archives(pages, path)
    number = lambda c: F.substring(c, len(PAGE) + 1, 20).cast("long")
    verified = F.when(F.col("digests_match"), F.col("payload_digest")).otherwise(
        F.raise_error(F.concat(F.lit("wrong digest in record "), "record_id"))
    )
    return read_archives(pages.sparkSession, path).select(
        number("record_id").alias("page_id"), "payload_bytes", verified.alias("payload_digest"), "record_type", number("refers_to").alias("refers_to")
    )

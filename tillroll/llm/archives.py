"""Web archives: one WARC record per page, read back with salvage.

Writing: pages whose payload another page already holds become ``revisit``
records that name the page with the payload, so equal payloads are stored
once. Every record is its own gzip member. Spark's text writer puts the
members into files, which makes the archives appear on any storage that Spark
writes to, and only when their task has succeeded.

Reading: each file is walked record by record. Where a member does not
decompress, a header does not parse or a digest does not match, the reader
looks for the next gzip member or version line that holds a sound record,
goes on from there, and reports the bytes between as a gap. The content of a
member is searched in the same way, so one bad record costs no other; of a
member that breaks off, the part before counts.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_PER_FILE = 5000
CAPTURED = "1970-01-01T00:00:00Z"

MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/\d\.\d\r\n")
BREAK = b"\r\n\r\n"
PIECE = 1 << 16

READ_COLUMNS = (
    "file string, offset bigint, length bigint, problem string, record_type string, record_id string, "
    "target_uri string, refers_to string, payload_digest string, payload_bytes bigint"
)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """The WARC record of one page; a revisit keeps the headers of its response and drops the body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": captured,
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url)
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    block = http + payload if refers_to is None else http
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + BREAK


def zero_ended(record: bytes) -> bytes:
    """``record`` as gzip members whose last byte is 0.

    A member ends in its length, whose last byte is 0 below 16 MiB; a longer
    record gets an empty member after it.
    """
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = pack.compress(record) + pack.flush()
    if member[-1]:
        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
        member += pack.compress(b"") + pack.flush()
    return member


def write_archives(
    pages: DataFrame, folder: str, captured: str = CAPTURED, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives in ``folder``.

    Of pages with equal payloads, the one with the largest id is the response
    and the others revisit it. A missing html is an empty payload. Rows that
    repeat a page with its payload are records of the same type. ``folder``
    must not exist.
    """
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    shared = (
        rows.groupBy(F.col("digest").alias("shared_digest"))
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
    )
    typed = rows.join(shared, F.col("digest") == F.col("shared_digest"), "left").select(
        "page_id", "url", "payload", F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")).alias("refers_to")
    )

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {
                    "member": [
                        zero_ended(page_record(whole(page), url, bytes(payload), whole(refers_to), captured))[:-1]
                        for page, url, payload, refers_to in zip(
                            batch["page_id"], batch["url"], batch["payload"], batch["refers_to"], strict=True
                        )
                    ]
                }
            )

    # The writer ends every row with the separator, which is each member's last byte.
    (
        typed.mapInPandas(members, "member binary")
        .select(F.col("member").cast("string"))
        .write.option("lineSep", "\0")
        .option("maxRecordsPerFile", records_per_file)
        .text(folder)
    )


def whole(value) -> int | None:
    return None if pd.isna(value) else int(value)


def unpack_member(data: bytes, start: int) -> tuple[bytes, int, bool]:
    """The content of the gzip member at ``start``, where it ends, and whether it is whole.

    A damaged member has the content that comes before the first error and
    ends there.
    """
    unpack, parts, at = zlib.decompressobj(31), [], start
    while not unpack.eof and at < len(data):
        before = unpack.copy()
        try:
            parts.append(unpack.decompress(data[at : at + PIECE]))
        except zlib.error:
            # The error holds back what its piece gave, so that piece is taken byte by byte.
            try:
                while True:
                    parts.append(before.decompress(data[at : at + 1]))
                    at += 1
            except zlib.error:
                return b"".join(parts), at + 1, False
        at += PIECE
    return b"".join(parts), min(at, len(data)) - len(unpack.unused_data), unpack.eof


def read_record(data: bytes, start: int) -> tuple[dict, int] | None:
    """The record at ``start`` and where it ends; None unless it is whole and its digest matches.

    Header names count without case. Digests other than SHA-1 are passed on
    with their algorithm's name and not checked.
    """
    if not VERSION.match(data, start) or (cut := data.find(BREAK, start)) < 0:
        return None
    lines = [line.partition(":") for line in data[start:cut].decode("utf-8", "replace").split("\r\n")[1:]]
    fields = {name.strip().lower(): value.strip() for name, colon, value in lines if colon}
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]+", length):
        return None
    begin = cut + len(BREAK)
    end = begin + int(length)
    if data[end : end + len(BREAK)] != BREAK:
        return None
    http, _, payload = data[begin:end].partition(BREAK)
    digest = fields.get("warc-payload-digest") or None
    kind = fields.get("warc-type")
    by_sha1 = digest is not None and digest.lower().startswith("sha1:")
    if by_sha1:
        digest = digest[len("sha1:") :]
    if kind == "revisit":
        told = re.search(rb"(?i)\r\nContent-Length: *([0-9]+)", http)
        size = int(told[1]) if told else None
    elif by_sha1 and digest.upper() not in (base32_sha1(payload), hashlib.sha1(payload).hexdigest().upper()):
        return None
    else:
        size = len(payload)
    found = {
        "record_type": kind,
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": None if kind == "revisit" else payload,
    }
    return found, end + len(BREAK)


def content_records(content: bytes) -> list[dict | None]:
    """The sound records in a member's content in order, and None for every gap."""
    records, at = [], 0
    while at < len(content):
        if one := read_record(content, at):
            records.append(one[0])
            at = one[1]
            continue
        if not records or records[-1] is not None:
            records.append(None)
        later = VERSION.search(content, at + 1)
        at = later.start() if later else len(content)
    return records


def salvage(content: bytes) -> Iterator[dict]:
    """Every sound record of an archive in order, and every gap between them.

    Records and gaps carry ``offset`` and ``length`` in the file (those inside
    one member share them); a gap has a ``problem`` and no other field. The
    gap after a member that breaks off begins with that member, as compressed
    bytes do not tell where its last sound record ends.
    """
    at, gap = 0, None
    broken, broken_end = b"", 0
    starts = re.compile(re.escape(MEMBER) + b"|" + VERSION.pattern)
    while at < len(content):
        unpacked, whole, search_from = b"", True, at + 1
        if content.startswith(MEMBER, at):
            unpacked, end, whole = unpack_member(content, at)
            records = content_records(unpacked)
            sound = any(records) or (whole and not records)
        else:
            one = read_record(content, at)
            sound = one is not None
            records, end = ([one[0]], one[1]) if one else ([], at)
        if sound and end <= broken_end and any((r and r["payload"] or content[at:end]) in broken for r in records):
            # A broken member may hold its content uncompressed; this part of it has been returned.
            search_from, sound = end, False
        elif sound:
            if gap is not None:
                yield {"offset": gap, "length": at - gap, "problem": "unreadable"}
                gap = None
            if not whole and records[-1] is None:
                records.pop()
            for record in records:
                yield (record or {"problem": "unreadable"}) | {"offset": at, "length": end - at}
            if whole:
                at = end
                continue
            broken, broken_end = unpacked, end
        gap = at if gap is None else gap
        later = starts.search(content, search_from)
        at = later.start() if later else len(content)
    if gap is not None:
        yield {"offset": gap, "length": len(content) - gap, "problem": "unreadable"}


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """The records and gaps of all archives in ``folder``, optionally with a ``payload`` column.

    Damaged parts are rows with a ``problem``, the gap's ``offset`` and its
    ``length``; their other fields are NULL. An empty file gives no row.
    """
    columns = READ_COLUMNS + ", payload binary" * payloads
    names = [column.split()[0] for column in columns.split(", ")]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for row in salvage(bytes(content)):
                    rows.append([path if name == "file" else row.get(name) for name in names])
                    if len(rows) == 1000:
                        yield as_rows(rows)
                        rows = []
                yield as_rows(rows)

    def as_rows(rows: list[list]) -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=names, dtype=object)
        return found.astype({"offset": "Int64", "length": "Int64", "payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInPandas(records, columns)

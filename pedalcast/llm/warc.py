"""Web archives (WARC): a writer that stores equal payloads once, and a reader that salvages damaged files.

The writer puts one record per page into plain WARC files through Spark's text
sink. Of equal payloads, the page with the largest id holds the payload; the
others are revisit records that refer to it.

The reader checks each record: version line, header, length, the blank lines
behind it and its payload digest. After a failed check it searches for the next
place where a valid record or compressed member begins, goes on from there, and
reports the bytes between as a gap. Rows come back for both.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.session import ship_code_by_value

END = b"\r\n\r\n"
VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
MEMBER = b"\x1f\x8b\x08"
RECORD_NAME = "urn:page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COLUMNS = "file string, offset long, length long, type string, record_id string, url string, refers_to string, payload_digest string, payload_bytes long, problem string"


def write_archives(pages: DataFrame, folder: str, links: str, least_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z", records_per_file: int = 2000) -> None:
    """Write a record per row of pages (page_id, url, html) to WARC files in folder.

    Payloads of least_bytes or more that occur again are stored once. Which
    page holds them is first written to the table ``links``, so that Spark
    knows its size when it joins: it is sent to all tasks only if small.
    A null html is an empty payload, a null url an empty address.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("size"), F.sha1(payload.cast("binary")).alias("digest"))
    groups = pages.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
    groups.where("copies > 1").select("digest", "holder").write.parquet(links)
    holders = spark.read.parquet(links)
    again = (F.col("size") >= least_bytes) & F.col("holder").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("holder"))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    block = F.concat(answer, F.when(again, "").otherwise(F.col("payload")))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(again, F.concat(F.lit(f"revisit\r\nWARC-Profile: {REVISIT}\r\nWARC-Refers-To: <{RECORD_NAME}"), F.col("holder"), F.lit(">"))).otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{RECORD_NAME}"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block),
        F.lit("\r\n\r\n"),
    )
    records = pages.join(holders, "digest", "left").select(F.concat(header, block).alias("value"))
    records.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).text(folder)


@dataclass
class Record:
    """A record or, with a problem, a gap of the file."""

    offset: int
    length: int
    type: str = "gap"
    record_id: str | None = None
    url: str | None = None
    refers_to: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    problem: str | None = None
    payload: bytes | None = None


def digest_hex(value: str) -> str | None:
    """The SHA-1 of a digest header as hexadecimal digits, from either of the usual notations; null for other algorithms."""
    name, _, digits = value.partition(":")
    if name.lower().replace("-", "") != "sha1":
        return None
    return digits.lower() if len(digits) == 40 else base64.b32decode(digits.upper()).hex()


def read_record(data: bytes, at: int) -> Record | str:
    """The record that begins at a position, or what is wrong with it."""
    if not VERSION.match(data, at):
        return "no version line"
    if (ends := data.find(END, at)) < 0:
        return "header without end"
    lines = data[at:ends].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
    if not fields.get("content-length", "").isdecimal():
        return "no length"
    start = ends + 4
    stop = start + int(fields["content-length"])
    if data[stop : stop + 4] != END:
        return "length and end disagree"
    kind, block = fields.get("warc-type", ""), data[start:stop]
    head, split, payload = block.partition(END) if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
    size = len(payload)
    try:
        digest = digest_hex(fields.get("warc-payload-digest", ""))
    except ValueError:
        return "digest can't be read"
    if kind == "revisit":
        told = re.search(rb"(?im)^content-length:\s*(\d+)", head)
        size = int(told[1]) if told else None
    elif digest is not None and hashlib.sha1(payload).hexdigest() != digest:
        return "digest and payload disagree"
    bare = lambda name: (fields.get(name) or "").strip("<>") or None
    return Record(at, stop + 4 - at, kind, bare("warc-record-id"), bare("warc-target-uri"), bare("warc-refers-to"), digest or hashlib.sha1(payload).hexdigest(), size, None, payload)


def read_plain(data: bytes) -> Iterator[Record]:
    """Records and gaps of uncompressed bytes, in order; together they cover all bytes."""
    at, bad, why = 0, None, None
    while at < len(data):
        found = read_record(data, at)
        if isinstance(found, Record):
            if bad is not None:
                yield Record(bad, at - bad, problem=why)
                bad = None
            at += found.length
            yield found
        else:
            if bad is None:
                bad, why = at, found
            following = VERSION.search(data, at + 1)
            at = following.start() if following else len(data)
    if bad is not None:
        yield Record(bad, len(data) - bad, problem=why)


def read_member(data: bytes, at: int) -> tuple[int, Iterator[Record]] | str:
    """The length of the compressed member that begins at a position and its records and gaps, or what is wrong with it."""
    member, parts, to = zlib.decompressobj(31), [], at
    try:
        while not member.eof and to < len(data):
            parts.append(member.decompress(data[to : to + 65536]))
            to += 65536
    except zlib.error as e:
        return f"member damaged: {e}"[:80]
    if not member.eof:
        return "member cut off"
    found = read_plain(b"".join(parts))
    first = list(islice(found, 2))  # two gaps never follow each other
    if all(x.problem for x in first):
        return "member without records"
    return min(to, len(data)) - at - len(member.unused_data), chain(first, found)


def read_archive(data: bytes) -> Iterator[Record]:
    """Records and gaps of a whole file, whose records may be plain or in compressed members. Offsets of compressed records are those of their member."""
    at, bad, why = 0, None, None
    member = version = -1  # where the next ones begin, as far as searched
    while at < len(data):
        if data.startswith(MEMBER, at):
            found = read_member(data, at)
        else:
            found = read_record(data, at)
        if isinstance(found, str):
            if bad is None:
                bad, why = at, found
            if member <= at:
                member = data.find(MEMBER, at + 1) % (len(data) + 1)
            if version <= at:
                version = following.start() if (following := VERSION.search(data, at + 1)) else len(data)
            at = min(member, version)
            continue
        if bad is not None:
            yield Record(bad, at - bad, problem=why)
            bad = None
        if isinstance(found, Record):
            yield found
            at += found.length
        else:
            length, records = found
            for record in records:
                record.offset, record.length = at, length
                yield record
            at += length
    if bad is not None:
        yield Record(bad, len(data) - bad, problem=why)


def read_archives(spark, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record and per gap (type "gap", with its problem) of all archives in a folder; payloads=False leaves the payload column out."""
    ship_code_by_value()
    names = [x.split()[0] for x in COLUMNS.split(", ")] + ["payload"] * payloads
    kinds = dict.fromkeys(["offset", "length", "payload_bytes"], pa.int64()) | {"payload": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                rows: list[Record] = []
                for row in read_archive(content.as_py() or b""):
                    rows.append(row)
                    if len(rows) == 1000:
                        yield packed(path.as_py(), rows)
                        rows = []
                yield packed(path.as_py(), rows)

    def packed(path: str, rows: list[Record]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([path if c == "file" else getattr(r, c) for r in rows], kinds.get(c, pa.string())) for c in names], names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "content")
    return files.mapInArrow(read, COLUMNS + ", payload binary" * payloads)

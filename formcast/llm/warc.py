"""Web archives: write pages as gzipped WARC records and read archives back, damaged ones included.

Each record is one gzip member. A page whose payload another page holds too is a
``revisit`` of the one with the smallest id, which is the ``response``.

The reader checks every record: the gzip checksum, the header, the stated length and the
block digest. When a check fails it searches on for the next gzip member or version line
that starts a sound record, goes on from there, and reports the bytes in between as a
quarantined gap. A member that holds several records is searched in the same way; its
records and gaps all have the place of the member.

Defined results: a NULL payload is an empty one; a NULL or blank address is replaced by the
record's own id; an empty file has no records and no gaps.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast.session import output_dir

VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_START = b"\x1f\x8b\x08"
RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
VERSION_LINE, HEADER_END = re.compile(rb"WARC/1\.[01]\r\n"), re.compile(rb"\r\n\r\n")
FEED = 1 << 16
BATCH = 1 << 23  # bytes of blocks handed on at once
NO_GAP = ""
RECORDS = (
    "path string, start long, size long, problem string, record_id string, record_type string, target string, "
    "refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def sha1_name(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_record(page_id: int, url: str | None, payload: bytes, first_id: int, date: str) -> bytes:
    """One page as a gzip member that ends in a zero byte."""
    name = f"<urn:page:{page_id}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = first_id != page_id
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name,
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\s\x00-\x1f\x7f]+", "%20", (url or "").strip()) or name.strip("<>"),
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha1:{sha1_name(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_name(block)}",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{first_id}>"}
    head = VERSION + b"\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n"
    member = gzip.compress(head + block + b"\r\n\r\n", compresslevel=4, mtime=0)
    # A member ends with its size's highest byte, zero below 16 MiB; an empty member after a larger one restores that.
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", revisit_from: int = 0) -> None:
    """Write ``pages(page_id, url, html)`` as archives in the new folder ``path``.

    Payloads of fewer than ``revisit_from`` bytes are always stored in full.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    firsts = rows.filter(F.octet_length("payload") >= revisit_from).groupBy("digest").agg(F.min("page_id").alias("first_id"))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            columns = (batch[c] for c in ("page_id", "url", "payload", "first_id"))
            yield pd.DataFrame({"record": [page_record(i, url, data, first, date)[:-1] for i, url, data, first in zip(*columns)]})

    found = rows.join(firsts, "digest", "left").select("page_id", "url", "payload", F.coalesce("first_id", "page_id").alias("first_id"))
    # Every record ends in a zero byte, which is written as the line separator: the files hold the records and nothing else.
    text = found.mapInPandas(records, "record binary").select(F.col("record").cast("string"))
    text.write.option("lineSep", "\0").text(path)


@dataclass
class Record:
    """A record and where it lies in its file; for a gap only ``problem`` is set."""

    start: int
    stop: int
    problem: str = NO_GAP
    fields: dict[str, str] = field(default_factory=dict)
    block: bytes = b""


def inflate(data: memoryview, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start`` and where it ends; fails on a damaged or cut one."""
    member, out, at = zlib.decompressobj(31), [], start
    while not member.eof:
        if at >= len(data):
            raise ValueError("gzip member is cut off")
        out.append(member.decompress(data[at : at + FEED]))
        at = min(at + FEED, len(data))
    return b"".join(out), at - len(member.unused_data)


def parse(data: bytes | memoryview, start: int) -> tuple[dict[str, str], bytes, int]:
    """Fields, block and end of the uncompressed record at ``start``; fails if a check does."""
    end = HEADER_END.search(data, start) if VERSION_LINE.match(data, start) else None
    if end is None:
        raise ValueError("no record header")
    lines = bytes(data[start : end.start()]).decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    first = end.end()
    stop = first + int(fields["content-length"])
    block = bytes(data[first:stop])
    if bytes(data[stop : stop + 4]) != b"\r\n\r\n":
        raise ValueError("record does not end where it says")
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != sha1_name(block):
        raise ValueError("block digest differs")
    return fields, block, stop + 4


def read_records(data: memoryview, start: int, packed: bool) -> tuple[list[Record], int]:
    """The record at ``start``, or all of a gzip member (none if it is padding), and where they end; fails if none is sound."""
    if not packed or bytes(data[start : start + 3]) != GZIP_START:
        fields, block, stop = parse(data, start)
        return [Record(start, stop, fields=fields, block=block)], stop
    content, stop = inflate(data, start)
    found = [replace(record, start=start, stop=stop) for record in salvage(content, packed=False)]
    if found and all(record.problem for record in found):
        raise ValueError(found[0].problem)
    return found, stop


def salvage(content: bytes, packed: bool = True) -> Iterator[Record]:
    """All sound records of an archive in order, and a gap for each run of bytes between them.

    Gzip members are opened only if ``packed``, so none is opened inside another.
    """
    data, at, gap, problem = memoryview(content), 0, None, NO_GAP
    while at < len(data):
        try:
            records, stop = read_records(data, at, packed)
        except (ValueError, zlib.error) as error:
            if gap is None:
                gap, problem = at, str(error)
            following = RECORD_START.search(content, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield Record(gap, at, problem)
            gap = None
        yield from records
        at = stop
    if gap is not None:
        yield Record(gap, len(data), problem)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``; rows with a ``problem`` are quarantined gaps.

    ``payload`` is the HTTP body (empty for a revisit), ``payload_bytes`` the length of the
    full payload and ``payload_digest`` its SHA-1 in base 32.
    """

    columns = [c.split()[0] for c in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for record in salvage(content):
                    rows.append((name, *described(record)))
                    size += len(record.block)
                    if size > BATCH:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(read, RECORDS)


def described(record: Record) -> tuple:
    """The columns of ``RECORDS`` after the path."""
    place = (record.start, record.stop - record.start)
    if record.problem:
        return (*place, record.problem, None, None, None, None, None, None, None)
    get = record.fields.get
    head, _, payload = record.block.partition(b"\r\n\r\n") if record.block.startswith(b"HTTP/") else (b"", b"", record.block)
    digest, n_bytes = sha1_name(payload), len(payload)
    if get("warc-type") == "revisit":
        length = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", head)
        digest = (get("warc-payload-digest") or "").removeprefix("sha1:") or None
        n_bytes = int(length[1]) if length else None
    return (*place, None, get("warc-record-id"), get("warc-type"), get("warc-target-uri"), get("warc-refers-to"), digest, n_bytes, payload)


def archived(pages: DataFrame) -> DataFrame:
    """``pages`` written to new archives in the shared checkpoint folder and read back."""
    path = output_dir(pages.sparkSession, "warc")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)

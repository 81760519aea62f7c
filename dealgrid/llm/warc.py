"""Writing web pages to WARC archives and reading archives back one record at a time.

Every record is a gzip member of its own. Pages whose payload equals an earlier page's are written as
revisit records that refer to it and hold no payload. Tasks write archives under names of their own
and report them; only archives reported by tasks that succeeded are read, so a lost executor leaves
at most an unused file.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealgrid.llm.common import attach, cut

ARCHIVE_BYTES = 1_000_000_000
CHUNK_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"


class DamagedArchive(ValueError):
    """An archive breaks off, or a record does not match its length or digest."""


class Record(NamedTuple):
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _head(first: str, headers: dict[str, str]) -> bytes:
    lines = [first, *[f"{name}: {value}" for name, value in headers.items()]]
    return "\r\n".join(line.replace("\r", "%0D").replace("\n", "%0A") for line in lines).encode() + b"\r\n\r\n"


def member(page_id: object, url: str | None, payload: bytes, first: object, date: str) -> bytes:
    """The gzip member of one page: a revisit of page `first` if that is given, else a response."""
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))})
    block = http if first is not None else http + payload
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url or "",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if first is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{RECORD_ID}{first}>"}
    return gzip.compress(_head("WARC/1.0", headers) + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member, decompressed chunk by chunk."""
    inflate, parts, chunk = zlib.decompressobj(31), [], b""
    while chunk or (chunk := stream.read(CHUNK_BYTES)):
        parts.append(inflate.decompress(chunk))
        chunk = inflate.unused_data
        if inflate.eof:
            yield b"".join(parts)
            inflate, parts = zlib.decompressobj(31), []
    if parts:
        raise DamagedArchive("the archive ends within a record")


def _parse(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order, each checked against its length and payload digest."""
    for content in _members(stream):
        head, _, rest = content.partition(b"\r\n\r\n")
        headers = _parse(head)
        length = int(headers["Content-Length"])
        if rest[length:] != b"\r\n\r\n":
            raise DamagedArchive(f"{headers['WARC-Record-ID']}: its length is not {length}")
        http, _, payload = rest[:length].partition(b"\r\n\r\n")
        if headers["WARC-Type"] == "response" and headers["WARC-Payload-Digest"] != f"sha1:{payload_digest(payload)}":
            raise DamagedArchive(f"{headers['WARC-Record-ID']}: its payload does not match its digest")
        yield Record(headers, _parse(http), payload)


def _first_pages(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """The smallest id of each payload that several pages share."""
    digests = pages.where(F.octet_length("html") >= min_revisit_bytes).select(F.sha1("html").alias("sha"), "id")
    shared = digests.groupBy("sha").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return cut(shared.drop("n"))


def write_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write every page to archives in `folder`, a URI all executors share; returns their `path` and number of `records`.

    Of pages with equal payloads of at least `min_revisit_bytes` bytes, that with the smallest id is a
    response and the others revisit it. A null html is an empty payload. Pages without an id are
    responses of their own. Rows that repeat an id are written as often as they occur.
    """
    named = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("html")
    )
    revisit = F.when(F.col("id").isNotNull() & (F.col("first") != F.col("id")), F.col("first"))
    planned = attach(named.withColumn("sha", F.sha1("html")), _first_pages(named, min_revisit_bytes), "sha")
    texts = planned.select(F.col("id").cast("string"), "url", "html", revisit.cast("string").alias("first"))
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        row = next(rows, None)
        while row is not None:
            name, size, n = f"{uuid.uuid4().hex}.warc.gz", 0, 0
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                while row is not None and size < ARCHIVE_BYTES:
                    size += out.write(member(row.id or "", row.url, row.html, row.first or None, date)) or 0
                    n, row = n + 1, next(rows, None)
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [n]})

    return cut(texts.mapInPandas(write, "path string, records long"))


def read_archives(archives: DataFrame, id_type: str = "long") -> DataFrame:
    """One row per record of the archives at `path`, in any order.

    `page_id`, `url`, `record_type`, `refers_to` (of revisits), `payload_bytes` and `payload_digest` of
    the full payload, and `html`, null for revisits. A damaged record fails the read.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as stream:
                rows, size = [], 0
                for record in records(stream):
                    rows.append(_row(record))
                    size += len(record.payload)
                    if size >= 16 * CHUNK_BYTES:
                        yield pd.DataFrame(rows)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    columns = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, html string"
    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    found = spread.mapInPandas(read, columns)
    return found.withColumns({name: F.col(name).cast(id_type) for name in ("page_id", "refers_to")})


def _row(record: Record) -> dict:
    headers = record.headers
    response = headers["WARC-Type"] == "response"
    return {
        "page_id": _page(headers["WARC-Record-ID"]),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": None if response else _page(headers["WARC-Refers-To"]),
        "payload_bytes": int(record.http_headers["Content-Length"]),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "html": record.payload.decode() if response else None,
    }


def _page(record_id: str) -> str | None:
    return record_id[1:-1].removeprefix(RECORD_ID) or None

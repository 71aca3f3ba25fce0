"""Write web pages to ZIP-packaged WARC archives and read them back by ranges.

An archive is a ZIP file with two stored (uncompressed) members: the WARC
records, each a gzip member of its own, and an index with every record's place.
A reader takes the ZIP directory from the end of the file, then the index, and
then only the byte ranges of the records it wants; nothing is unpacked to disk.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import urllib.parse
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.llm import words
from scoreboard.session import materialize

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Payloads below this size are stored each time they occur.
SMALLEST_SHARED = 100
#: Records and payload bytes after which a task begins a new archive.
MOST_RECORDS, MOST_BYTES = 20_000, 64 << 20
#: Bytes fetched at once when records are read in order.
RANGE = 4 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"


# --- ZIP directory ---------------------------------------------------------


@dataclass(frozen=True)
class Member:
    name: str
    header: int
    size: int
    stored: bool


def read_directory(file) -> dict[str, Member]:
    """Members of a ZIP file, ZIP64 ones included, from its central directory."""
    file.seek(0, io.SEEK_END)
    length = file.tell()
    tail_size = min(length, 22 + 0xFFFF + 20)
    file.seek(length - tail_size)
    tail = file.read(tail_size)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    size, start = struct.unpack_from("<II", tail, end + 12)
    locator = tail.rfind(b"PK\x06\x07", 0, end)
    if locator >= 0 and locator == end - 20:
        (place,) = struct.unpack_from("<Q", tail, locator + 8)
        file.seek(place)
        record = file.read(56)
        if record[:4] != b"PK\x06\x06":
            raise ValueError("not a ZIP file: broken ZIP64 directory")
        size, start = struct.unpack_from("<QQ", record, 40)
    file.seek(start)
    directory, at, members = file.read(size), 0, {}
    while at < len(directory):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("not a ZIP file: broken central directory")
        method, packed, full, name_size, extra_size, note_size, header = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, own = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only of the fields that overflow
                wide = iter(struct.unpack_from(f"<{own // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + own :]
        members[name] = Member(name, header, packed, method == 0)
        at += 46 + name_size + extra_size + note_size
    return members


def locate(file, member: Member) -> int:
    """Where the bytes of a stored member begin."""
    if not member.stored:
        raise ValueError(f"{member.name} is compressed in the ZIP file; ranges of it can't be read")
    file.seek(member.header)
    name_size, extra_size = struct.unpack_from("<26xHH", file.read(30))
    return member.header + 30 + name_size + extra_size


# --- WARC records ----------------------------------------------------------


def record(page_id: int | None, url: str | None, html: bytes | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record where ``html`` is None."""
    identity = f"{PAGE}{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if html is None else 'response'}",
        f"WARC-Record-ID: <{identity}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha256:{digest}",
    ]
    if url:
        lines.append(f"WARC-Target-URI: {urllib.parse.quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if html is None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{PAGE}{refers_to}>"]
    block = http + (html or b"")
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """The fields of a record; a response's payload is checked against its digest."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    told = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != told):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(identity: str | None) -> int | None:
        own = (identity or "").strip("<>")
        return int(own.removeprefix(PAGE)) if own.startswith(PAGE) else None

    return {
        "page_id": page(fields["WARC-Record-ID"]),
        "payload_bytes": size,
        "payload_digest": told,
        "record_type": kind,
        "refers_to": page(fields.get("WARC-Refers-To")),
        "html": payload.decode() if kind == "response" else None,
    }


# --- Spark jobs ------------------------------------------------------------


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", smallest: int = SMALLEST_SHARED) -> DataFrame:
    """Write a record for each page; returns the written archives (``path``, ``records``).

    ``pages`` has ``page_id``, ``url`` and ``html``. Of pages with equal payloads of at
    least ``smallest`` bytes, the one with the smallest identifier is stored and
    the others refer to it (rows that repeat identifier and payload are all
    stored). Null pages count as empty; a page without identifier is stored and
    comes back without one. ``folder`` is a path that all executors can write to.

    Each task names its files anew, so a task that runs twice harms nothing:
    only archives in the returned table belong to the result.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    rows = rows.withColumns({"size": F.octet_length("html").cast("long"), "digest": F.sha2("html", 256)})
    shared = (
        rows.where((F.col("size") >= smallest) & F.col("page_id").isNotNull())
        .groupBy(F.col("digest").alias("_digest"))
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("times"))
        .where("times > 1")
    )
    revisits = F.col("page_id") > F.col("first")
    rows = rows.join(shared, F.col("digest") == F.col("_digest"), "left").select(
        "page_id",
        "url",
        F.when(revisits, None).otherwise(F.col("html")).alias("html"),
        "size",
        "digest",
        F.when(revisits, F.col("first")).alias("refers_to"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        waiting = (row for batch in words.chunks(batches, "html") for row in batch.to_pylist())
        row = next(waiting, None)
        while row is not None:
            path = f"{root}/{uuid.uuid4().hex}.zip"
            index, at, full = [], 0, 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and len(index) < MOST_RECORDS and full < MOST_BYTES:
                        packed = gzip.compress(record(**dict(zip(ORDER, row.values())), date=date), 1, mtime=0)
                        member.write(packed)
                        index.append(json.dumps({"page": row["page_id"], "offset": at, "length": len(packed)}))
                        at, full = at + len(packed), full + row["size"]
                        row = next(waiting, None)
                archive.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([len(index)], pa.int64())})

    return materialize(rows.mapInArrow(run, "path string, records long"))


ORDER = ("page_id", "url", "html", "size", "digest", "refers_to")


def read_records(file) -> Iterator[dict]:
    """The records of an open archive, fetched in ranges of neighbouring records."""
    members = read_directory(file)
    file.seek(locate(file, members[INDEX]))
    places = [json.loads(line) for line in file.read(members[INDEX].size).decode().splitlines()]
    base, i = locate(file, members[RECORDS]), 0
    while i < len(places):
        begin, stop = places[i]["offset"], i + 1
        while stop < len(places) and places[stop]["offset"] + places[stop]["length"] - begin <= RANGE:
            stop += 1
        file.seek(base + begin)
        fetched = file.read(places[stop - 1]["offset"] + places[stop - 1]["length"] - begin)
        for place in places[i:stop]:
            start = place["offset"] - begin
            yield parse(zlib.decompress(fetched[start : start + place["length"]], wbits=31))
        i = stop


def read_archives(archives: DataFrame, folder: str, with_html: bool = False) -> DataFrame:
    """One row per record of the archives in column ``path``.

    ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type`` (response or revisit) and ``refers_to``; with ``with_html``
    also ``html``, null for revisits.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["html"] * with_html
    kinds = {"payload_digest": pa.string(), "record_type": pa.string(), "html": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({n: pa.array([r[n] for r in rows], kinds.get(n, pa.int64())) for n in names})

        store, _ = _open(folder)
        for path in (path for part in batches for path in part["path"].to_pylist()):
            with store.open_input_file(path) as file:
                rows, size = [], 0
                for row in read_records(file):
                    rows.append(row if with_html else {n: row[n] for n in names})
                    size += row["payload_bytes"] if with_html else 0
                    if len(rows) == 10_000 or size > words.CHUNK:
                        yield batch(rows)
                        rows, size = [], 0
                yield batch(rows)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    # A fixed number of partitions stays as it is, however short the list of archives.
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, schema + ", html string" * with_html)

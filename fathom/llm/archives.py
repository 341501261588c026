"""Web pages as WARC records inside ZIP packages, written and read back in ranges.

A package is a ZIP file that holds a WARC file and an index of its records, both stored without
further compression, so a record's bytes lie at a known place of the package. The reader finds
the members by the ZIP directory (with its 64-bit form), reads the index, and then fetches
ranges of records. It never unpacks a member.

Pages with equal payloads are stored once: the others become revisit records that name it.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.sources.store import shared_dir
from fathom.sources.tables import read_table

#: A package is closed when it holds this many bytes.
PACKAGE_BYTES = 64 << 20
#: Records are fetched in ranges of about this many bytes.
RANGE_BYTES = 1 << 20
#: Ranges that a task fetches, where there are enough of them for all cores.
TASK_RANGES = 64
#: Payloads at least this long are stored once.
REVISIT_BYTES = 1000
#: A frequent payload's pages are dealt to this many tasks.
SPREAD = 64
WARC, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    stored_size: int
    size: int
    header: int


def _long_sizes(extra: bytes, values: list[int]) -> list[int]:
    """Replace 32-bit sizes that are full by those of the 64-bit extra field, in order."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + length
    return values


def read_directory(file: BinaryIO) -> dict[str, Member]:
    """The members of a ZIP file by name, from its central directory."""
    size = file.seek(0, 2)
    tail_at = max(0, size - 65557 - 20)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end-of-directory record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = end - 20
    if locator >= 0 and tail[locator : locator + 4] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, locator + 8)[0])
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    held, at, members = file.read(length), 0, {}
    for _ in range(count):
        if held[at : at + 4] != b"PK\x01\x02":
            raise ValueError("damaged ZIP directory")
        (method,) = struct.unpack_from("<H", held, at + 10)
        stored, full, names, extras, comments = struct.unpack_from("<IIHHH", held, at + 20)
        (header,) = struct.unpack_from("<I", held, at + 42)
        name = held[at + 46 : at + 46 + names].decode()
        full, stored, header = _long_sizes(held[at + 46 + names : at + 46 + names + extras], [full, stored, header])
        members[name] = Member(name, method, stored, full, header)
        at += 46 + names + extras + comments
    return members


def stored_range(file: BinaryIO, member: Member) -> tuple[int, int]:
    """Where the bytes of a stored member lie in the ZIP file: start and length."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed, so ranges of it can't be read")
    file.seek(member.header + 26)
    names, extras = struct.unpack("<HH", file.read(4))
    return member.header + 30 + names + extras, member.size


def _record(page: dict, date: str) -> bytes:
    """One WARC record as its own gzip member."""
    html = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if revisit else http + html
    url = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"] or "") or f"urn:page:{page['page_id']}"
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page['page_id']}>",
            f"WARC-Target-URI: {url}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{page['digest']}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head[4:4] = [f"WARC-Refers-To: <urn:page:{page['refers_to']}>",
                     "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _read_record(data: bytes) -> dict:
    """The fields of one record; a response's payload is measured, a revisit's is as its headers say."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = {"page_id": int(fields["WARC-Record-ID"][10:-1]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": None, "payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}
    if page["record_type"] == "revisit":
        length = re.search(rb"\r\nContent-Length: (\d+)", http)
        page |= {"refers_to": int(fields["WARC-Refers-To"][10:-1]), "payload": None, "payload_bytes": int(length[1]),
                 "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:")}
    return page


def _write_package(fs: FileSystem, path: str, pages: Iterator[dict], limit: int, date: str) -> int:
    """Write pages until the package is full; returns the number of records."""
    index, offset = [], 0
    with fs.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(zipfile.ZipInfo(WARC), "w", force_zip64=True) as warc:
            for page in pages:
                record = _record(page, date)
                warc.write(record)
                place = {"filename": WARC, "offset": offset, "length": len(record)}
                index.append(f"urn:page:{page['page_id']} {json.dumps(place)}\n")
                offset += len(record)
                if offset >= limit:
                    break
        package.writestr(zipfile.ZipInfo(INDEX), "".join(index))
        about = {"profile": "data-package", "resources": [{"path": WARC}, {"path": INDEX}]}
        package.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(about))
    return len(index)


def write_packages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES,
                   revisit_bytes: int = REVISIT_BYTES, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages (page_id, url, html) to new packages in a shared `folder`.

    Of pages with equal payloads of at least `revisit_bytes`, the one with the largest page_id is
    stored and the others refer to it. A null html is an empty payload. Pages without page_id are
    left out. Returns one row per package, path and records; read only the packages it lists,
    since a task that was repeated leaves a file that it does not list.
    """
    rows = pages.where("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    original = (rows.where(F.octet_length("html") >= revisit_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
                .withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))))
    rows = (rows.withColumn("spread", F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).cast("int"))
            .join(original, ["digest", "spread"], "left")
            .select("page_id", "url", "html", "digest", F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = FileSystem.from_uri(folder)
        fs.create_dir(base)
        pages = (page for batch in batches for k in range(0, batch.num_rows, 100) for page in batch.slice(k, 100).to_pylist())
        for page in pages:
            name = f"{uuid.uuid4().hex}.wacz"
            records = _write_package(fs, f"{base}/{name}", chain([page], pages), package_bytes, date)
            yield pa.record_batch({"path": [f"{folder}/{name}"], "records": pa.array([records], pa.int64())})

    return rows.mapInArrow(write, "path string, records long").checkpoint()


def read_packages(packages: DataFrame, with_payload: bool = False, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the records of packages (column path), range by range.

    Returns page_id, url, record_type, refers_to, payload_bytes and payload_digest (SHA-1 in
    hexadecimal), and the payload itself if asked for (null for a revisit).
    """
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            fs, at = FileSystem.from_uri(path)
            with fs.open_input_file(at) as file:
                members = read_directory(file)
                warc, _ = stored_range(file, members[WARC])
                start, size = stored_range(file, members[INDEX])
                file.seek(start)
                places = [json.loads(line.split(b" ", 1)[1]) for line in file.read(size).splitlines()]
            starts, lengths = [], []
            for place in places:
                if not starts or sum(lengths[-1]) >= range_bytes:
                    starts.append(warc + place["offset"])
                    lengths.append([])
                lengths[-1].append(place["length"])
            yield pa.record_batch({"path": [path] * len(starts), "start": pa.array(starts, pa.int64()),
                                   "lengths": pa.array(lengths, pa.list_(pa.int64()))})

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    if with_payload:
        schema = schema.append(pa.field("payload", pa.binary()))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in batch.to_pylist()):
            fs, at = FileSystem.from_uri(part["path"])
            with fs.open_input_file(at) as file:
                file.seek(part["start"])
                held = memoryview(file.read(sum(part["lengths"])))
            records, at = [], 0
            for length in part["lengths"]:
                records.append(_read_record(held[at : at + length]))
                at += length
            yield pa.RecordBatch.from_pylist(records, schema=schema)

    found = packages.select("path").mapInArrow(ranges, "path string, start long, lengths array<long>").checkpoint()
    # Rows of ranges are tiny, so Spark would merge them into one task if it chose their number itself.
    count = found.count()
    tasks = max(1, min(count, max(count // TASK_RANGES, packages.sparkSession.sparkContext.defaultParallelism)))
    return found.repartition(tasks).mapInArrow(fetch, RECORD + (", payload binary" if with_payload else ""))


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive all pages under the session's shared folder and list the records read back."""
    packages = write_packages(read_table(spark, folder, "pages"), f"{shared_dir(spark)}/page-archives/{uuid.uuid4().hex}")
    return read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")

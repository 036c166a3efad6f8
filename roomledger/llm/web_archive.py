"""Web archives packaged as ZIP files, written and read in place.

A package holds WARC records, each gzipped on its own, in a stored (not compressed) member,
and an index member with one line for each record: where it lies and how long it is. A reader
needs the ZIP's directory, the index and the byte ranges of the records it wants; nothing is
extracted. Pages with equal payloads are written once; the others refer to that record.

Packages are read and written through pyarrow's file systems, so folders may lie on any
store that those reach (file, hdfs, s3 and others).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.session import fresh_dir
from roomledger.sources.tables import stage, table_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PACKAGE_BYTES = 256 << 20
# ZIP signatures, and the value that says "look in the ZIP64 field".
LOCAL, CENTRAL, END, END64, LOCATOR = b"PK\x03\x04", b"PK\x01\x02", b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"
FULL32, FULL16 = 0xFFFFFFFF, 0xFFFF


# Writing


class PackageWriter:
    """Writes stored members one after another; sizes may pass 4 GB."""

    def __init__(self, sink):
        self.sink, self.at, self.members = sink, 0, []

    def _put(self, data: bytes) -> None:
        self.sink.write(data)
        self.at += len(data)

    def begin(self, name: str) -> None:
        # Sizes follow the data in a descriptor (flag 8); flag 0x800: the name is UTF-8.
        raw = name.encode()
        self.members.append([raw, self.at, 0, 0])
        zip64 = struct.pack("<HHQQ", 1, 16, 0, 0)
        self._put(LOCAL + struct.pack("<5H3I2H", 45, 0x808, 0, 0, 0x21, 0, FULL32, FULL32, len(raw), len(zip64)) + raw + zip64)

    def write(self, data: bytes) -> None:
        member = self.members[-1]
        member[2], member[3] = zlib.crc32(data, member[2]), member[3] + len(data)
        self._put(data)

    def end(self) -> None:
        _, _, crc, size = self.members[-1]
        self._put(b"PK\x07\x08" + struct.pack("<IQQ", crc, size, size))

    def close(self) -> None:
        start = self.at
        for raw, offset, crc, size in self.members:
            extra = struct.pack("<HHQQQ", 1, 24, size, size, offset)
            self._put(CENTRAL + struct.pack("<6H3I5H2I", 45, 45, 0x808, 0, 0, 0x21, crc, FULL32, FULL32, len(raw), len(extra), 0, 0, 0, 0, FULL32) + raw + extra)
        size, count, end = self.at - start, len(self.members), self.at
        self._put(END64 + struct.pack("<QHHIIQQQQ", 44, 45, 45, 0, 0, count, count, size, start))
        self._put(LOCATOR + struct.pack("<IQI", 0, end, 1))
        self._put(END + struct.pack("<4H2IH", 0, 0, FULL16, FULL16, FULL32, FULL32, 0))


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _line(value: str) -> str:
    """Header values are one line: white space runs, line ends included, become blanks."""
    return " ".join(value.split())


def warc_record(page: int, url: str, payload: bytes, refers_to: int | None, at: datetime) -> bytes:
    """One gzipped record. A revisit has the response's HTTP header but no body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {at:%Y-%m-%dT%H:%M:%SZ}", f"WARC-Target-URI: {_line(url)}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def write_package(sink, records: Iterable[tuple[int, bytes]]) -> int:
    """Write (page, record) pairs and their index; returns the number of records."""
    package, lines, offset = PackageWriter(sink), [], 0
    package.begin(RECORDS)
    for page, record in records:
        package.write(record)
        lines.append(json.dumps({"page": page, "offset": offset, "length": len(record)}))
        offset += len(record)
    package.end()
    package.begin(INDEX)
    package.write("".join(f"{x}\n" for x in lines).encode())
    package.end()
    package.close()
    return len(lines)


# Reading


@dataclass(frozen=True)
class Member:
    name: str
    offset: int  # of its data
    size: int
    stored: bool


class PackageReader:
    """Members of a ZIP on any seekable file, by its central directory (ZIP64 included)."""

    def __init__(self, file):
        self.file = file
        self.members = {m.name: m for m in self._directory()}

    def read(self, offset: int, length: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(length)

    def _directory(self) -> Iterator[Member]:
        whole = self.file.size()
        # The last record has a comment of at most 65,535 bytes behind it.
        tail_at = max(0, whole - 22 - FULL16 - 20)
        tail = self.read(tail_at, whole - tail_at)
        end = tail.rfind(END)
        if end < 0:
            raise ValueError("not a ZIP file: it has no end of central directory")
        count, size, start = struct.unpack_from("<HII", tail, end + 10)
        if (FULL16 == count or FULL32 in (size, start)) and tail[end - 20 : end - 16] == LOCATOR:
            (at,) = struct.unpack_from("<Q", tail, end - 12)
            record = self.read(at, 56)
            if record[:4] != END64:
                raise ValueError("damaged ZIP file: the ZIP64 end record is not where it should be")
            count, size, start = struct.unpack_from("<QQQ", record, 32)
        data, at = self.read(start, size), 0
        for _ in range(count):
            if data[at : at + 4] != CENTRAL:
                raise ValueError("damaged ZIP file: the central directory breaks off")
            method, packed, real, names, extras, comments, offset = struct.unpack_from("<10xH8xIIHHH8xI", data, at)
            name, extra = data[at + 46 : at + 46 + names], data[at + 46 + names : at + 46 + names + extras]
            packed, real, offset = self._wide(extra, real, packed, offset)
            header = self.read(offset, 30)
            behind = struct.unpack_from("<HH", header, 26)
            yield Member(name.decode(), offset + 30 + sum(behind), packed, method == 0)
            at += 46 + names + extras + comments

    @staticmethod
    def _wide(extra: bytes, real: int, packed: int, offset: int) -> tuple[int, int, int]:
        """Values of the ZIP64 field: there only for those that are full, in this order."""
        at = 0
        while at + 4 <= len(extra):
            kind, length = struct.unpack_from("<HH", extra, at)
            if kind == 1:
                place = at + 4
                values = []
                for value in (real, packed, offset):
                    if value == FULL32:
                        (value,) = struct.unpack_from("<Q", extra, place)
                        place += 8
                    values.append(value)
                real, packed, offset = values
            at += 4 + length
        return packed, real, offset

    def records(self) -> Iterator[bytes]:
        """Each record, read by its range alone."""
        index, archive = self.members[INDEX], self.members[RECORDS]
        if not (index.stored and archive.stored):
            raise ValueError("records can only be read in place from stored members")
        for line in self.read(index.offset, index.size).splitlines():
            entry = json.loads(line)
            yield gzip.decompress(self.read(archive.offset + entry["offset"], entry["length"]))


def parse_record(record: bytes) -> dict:
    """The fields of one record, and its payload (None for a revisit)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    declared = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    kind = fields["WARC-Type"]
    number = lambda text: int(text.removeprefix("<urn:page:").removesuffix(">"))
    if kind == "response" and payload_digest(payload) != fields["WARC-Payload-Digest"].removeprefix("sha1:"):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}: its payload does not match its digest")
    return {
        "page_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "payload_bytes": int(declared["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": kind,
        "refers_to": number(fields["WARC-Refers-To"]) if kind == "revisit" else None, "payload": payload if kind == "response" else None,
    }


# Jobs


def _file_system(uri: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, captured: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Write every page (page_id, url, html) into packages in `folder`; returns the list of
    packages (path, records). Only packages on that list count: a task that is run again
    writes new ones.

    Of pages with equal payloads of at least `least_bytes` bytes the one with the smallest id
    is a response and the others revisit it. Null html is an empty payload, null url an empty
    address. Rows that repeat the smallest id are responses too.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = hashed.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    shared = stage(spark, shared.where("n > 1").select("digest", "first"), f"{folder}-repeats")
    marked = hashed.join(shared, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        files.create_dir(root, recursive=True)
        waiting = ((page, warc_record(page, url, payload, refers, captured)) for b in batches for page, url, payload, refers in zip(*[c.to_pylist() for c in b.columns]))
        first = next(waiting, None)
        while first is not None:
            path, held = f"{root}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.wacz", first
            after: list = []

            def until_full():
                total, record = 0, held
                while record is not None:
                    yield record
                    total += len(record[1])
                    record = next(waiting, None)
                    if record is not None and total >= PACKAGE_BYTES:
                        after.append(record)
                        return

            with files.open_output_stream(path) as sink:
                count = write_package(sink, until_full())
            yield pa.RecordBatch.from_pylist([{"path": path, "records": count}])
            first = after[0] if after else None

    return stage(spark, marked.mapInArrow(write, "path string, records long"), f"{folder}-packages")


READ = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_archives(packages: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """Every record of the listed packages, one task for a few packages; with `payloads` also
    the payload itself (null for revisits). Responses are checked against their digest."""
    schema = READ + ", payload binary" * payloads
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = {"payload": pa.binary(), **{n: pa.int64() for n in ("page_id", "payload_bytes", "refers_to")}}
    arrow = pa.schema([(n, kinds.get(n, pa.string())) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = _file_system(folder)
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            with files.open_input_file(path) as file:
                rows, size = [], 0
                for record in PackageReader(file).records():
                    parsed = parse_record(record)
                    rows.append({n: parsed[n] for n in names})
                    size += len(record) if payloads else 200
                    if size >= 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    parts = max(1, packages.count())
    return packages.select("path").repartition(parts).mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list the records as they are read back."""
    folder = fresh_dir(spark, "web-archive")
    packages = write_archives(spark.read.parquet(table_path(data_dir, "pages")), folder)
    return read_archives(packages, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")

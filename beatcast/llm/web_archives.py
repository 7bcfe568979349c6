"""Web pages in ZIP-packaged WARC archives: writing them, and reading records by range.

A package is a ZIP file whose members are stored without compression: an archive of WARC
records, each compressed on its own, and an index that says where each record starts. The
reader takes the directory from the end of the file (ZIP64 fields included), reads the
index member, and then fetches single records by byte range; nothing is unpacked.

Packages may lie in any store that ``pyarrow.fs`` can open (mounted folders, HDFS, S3,
GCS). A folder without a scheme is one of Spark's default file system.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatcast.llm.tables import corpus_table, new_folder, stored

ARCHIVE = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
# A package is closed once its archive has this many bytes.
PACKAGE_BYTES = 256 << 20
# Bytes of neighbouring records that are fetched in one request, and that one task reads, about.
READ_BYTES = 1 << 20
TASK_BYTES = 32 << 20

_END, _END64, _LOCATOR64, _ENTRY, _LOCAL = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC 1.1 record. A revisit keeps the HTTP headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>",
        "WARC-Target-URI": " ".join((url or "about:blank").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def read_record(record: bytes) -> dict:
    """The parts of one record; checks a response's payload against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    number = lambda name: int(fields[name].removeprefix("<urn:page:").rstrip(">")) if fields.get(name, "").startswith("<urn:page:") else None
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": length,
        "payload_digest": digest,
        "refers_to": number("WARC-Refers-To"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def _read_at(file: BinaryIO, offset: int, length: int) -> bytes:
    file.seek(offset)
    data = file.read(length)
    if len(data) != length:
        raise ValueError("the package ends early")
    return data


def stored_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member lies in a ZIP file: name to (offset, length)."""
    tail_at = max(0, size - 22 - 0xFFFF)
    tail = _read_at(file, tail_at, size - tail_at)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("no ZIP directory")
    entries, length, at = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == _LOCATOR64:
        (end64,) = struct.unpack_from("<Q", tail, end - 12)
        record = _read_at(file, end64, 56)
        if record[:4] != _END64:
            raise ValueError("no ZIP64 directory where its locator points")
        entries, length, at = struct.unpack_from("<QQQ", record, 32)
    directory, members, position = _read_at(file, at, length), {}, 0
    for _ in range(entries):
        if directory[position : position + 4] != _ENTRY:
            raise ValueError("damaged ZIP directory")
        method, = struct.unpack_from("<H", directory, position + 10)
        packed, full, name_len, extra_len, comment_len = struct.unpack_from("<IIHHH", directory, position + 20)
        (local,) = struct.unpack_from("<I", directory, position + 42)
        name = directory[position + 46 : position + 46 + name_len].decode()
        extra = directory[position + 46 + name_len : position + 46 + name_len + extra_len]
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only the fields that do not fit above, in this order
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            extra = extra[4 + width :]
        position += 46 + name_len + extra_len + comment_len
        if method == zipfile.ZIP_STORED:
            header = _read_at(file, local, 30)
            if header[:4] != _LOCAL:
                raise ValueError(f"no member where the directory places {name}")
            name_len, extra_len = struct.unpack_from("<HH", header, 26)
            members[name] = (local + 30 + name_len + extra_len, packed)
    return members


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder as an address with the scheme of the store that Spark takes it for."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def write_package(path: str, rows: Iterator[tuple], most: int = PACKAGE_BYTES) -> int:
    """Write records from ``rows`` until the archive holds ``most`` bytes; their number."""
    store, place = fs.FileSystem.from_uri(path)
    store.create_dir(place.rpartition("/")[0])
    index, at = [], 0
    with store.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(ARCHIVE, "w", force_zip64=True) as archive:
            for page_id, url, html, refers_to in rows:
                packed = gzip.compress(warc_record(page_id, url, (html or "").encode(), refers_to), 6, mtime=0)
                archive.write(packed)
                index.append(json.dumps({"page_id": page_id, "offset": at, "length": len(packed)}))
                at += len(packed)
                if at >= most:
                    break
        package.writestr(INDEX, "\n".join(index))
    return len(index)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as packages in ``folder``; rows (path, records).

    Of pages with equal payloads the one with the smallest page_id is written in full and
    the others refer to it. Null pages are empty. A page without a page_id gets a record id
    of its own, and is written in full unless a page with one has its payload. A repeated
    row is written as often as it comes. A task that runs twice writes other files; only
    those of its successful run are returned.
    """
    folder = qualified(pages.sparkSession, folder)
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    digest = F.sha1(F.coalesce("html", F.lit("")))
    first = pages.groupBy(digest.alias("same")).agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"), F.max(F.isnull("page_id")).alias("unnamed"))
    first = stored(first.where("first < last OR first IS NOT NULL AND unnamed").select("same", "first"), "repeated-pages")
    refers_to = F.when(F.isnull("page_id") | (F.col("first") < F.col("page_id")), F.col("first")).alias("refers_to")
    records = pages.join(first, digest == F.col("same"), "left").select("page_id", "url", "html", refers_to)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for first_row in rows:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            count = write_package(path, _again(first_row, rows))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return stored(records.mapInArrow(write, "path string, records long"), "packages")


def _again(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


def record_runs(packages: DataFrame) -> DataFrame:
    """Rows (path, offset, lengths): stretches of neighbouring records of about ``READ_BYTES``, dealt out evenly.

    There are as many partitions as the bytes call for, and at least one for each core as
    long as the stretches last.
    """

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            store, place = fs.FileSystem.from_uri(path)
            with store.open_input_file(place) as file:
                members = stored_members(file, file.size())
                found = [json.loads(line) for line in _read_at(file, *members[INDEX]).splitlines()]
            base = members[ARCHIVE][0]
            for _, run in groupby(found, key=lambda entry: entry["offset"] // READ_BYTES):
                run = list(run)
                yield pa.RecordBatch.from_pydict({"path": [path], "offset": [base + run[0]["offset"]], "lengths": [[x["length"] for x in run]]})

    spark = packages.sparkSession
    found = stored(packages.select("path").mapInArrow(runs, "path string, offset long, lengths array<long>"), "record-runs")
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, length: total + length)
    count, total = found.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    return found.repartition(max(1, min(count, max(-(-total // TASK_BYTES), spark.sparkContext.defaultParallelism))))


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages whose ``path`` is given, with its payload and headers."""

    kinds = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
         ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
    )

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (row for batch in batches for row in batch.to_pylist()):
            store, place = fs.FileSystem.from_uri(run["path"])
            with store.open_input_file(place) as file:
                packed = memoryview(_read_at(file, run["offset"], sum(run["lengths"])))
            read, held, at = [], 0, 0
            for length in run["lengths"]:
                read.append(read_record(gzip.decompress(packed[at : at + length])))
                at += length
                held += read[-1]["payload_bytes"]
                if held >= 8 << 20:
                    yield pa.RecordBatch.from_pylist(read, kinds)
                    read, held = [], 0
            yield pa.RecordBatch.from_pylist(read, kinds)

    columns = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    return record_runs(packages).mapInArrow(records, columns)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and return what their records say."""
    packages = write_archives(corpus_table(spark, data_dir, "pages"), new_folder(spark, "web-archives"))
    return read_archives(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

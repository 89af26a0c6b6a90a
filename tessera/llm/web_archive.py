"""Web archives in ZIP packages: write page captures as WARC records, and read
single records back by range, without unpacking."""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import stage
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Repeats of payloads below this many bytes are stored again: a revisit record would save nothing.
LEAST_REVISIT = 1000
PACKAGE_BYTES = 64 << 20
READ_BYTES = 1 << 20
END, END64, LOCATOR64, ENTRY, LOCAL = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04"


def store(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and path for a path or URI that the cluster shares."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (pafs.LocalFileSystem(), path) if path.startswith("/") else pafs.FileSystem.from_uri(path)


def record(page_id, url: str | None, payload: bytes | None, size: int, digest: str, original, date: str) -> bytes:
    """One compressed WARC record. A revisit has the response's HTTP head but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if payload is None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if payload is not None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if payload is None:
        head += [f"WARC-Refers-To: <urn:page:{original}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple:
    """``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload`` of a compressed record."""
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, number("WARC-Refers-To"), size, digest, payload if kind == "response" else None


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages (page_id, url, html)`` as WARC records into ZIP packages below ``folder``.

    Returns ``path, records`` of each package. Of equal payloads of at least
    ``LEAST_REVISIT`` bytes, the one with the largest id is stored and the others
    refer to it. Packages have unique names and only those of finished tasks are
    listed, so a task that runs twice leaves no record twice. A null html is
    empty; records without an id are stored whole, and so are all rows that
    repeat the largest id.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("size", F.octet_length("payload").cast("long")).withColumn("digest", F.sha1("payload"))
    repeated = (rows.where((F.col("size") >= LEAST_REVISIT) & F.col("page_id").isNotNull()).groupBy(F.col("digest").alias("same"))
                .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(repeated, (F.col("digest") == F.col("same")) & (F.col("page_id") != F.col("original")), "left").drop("same")
    rows = rows.withColumn("payload", F.when(F.col("original").isNull(), F.col("payload")))

    def write(batches):
        package = None
        for batch in batches:
            done = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "size", "digest", "original"))):
                package = package or Package(folder)
                package.add(record(*row, date))
                if package.size >= PACKAGE_BYTES:
                    done.append(package.close())
                    package = None
            yield listing(done)
        if package:
            yield listing([package.close()])

    listing = lambda done: pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())], names=["path", "records"])
    return stage(rows.mapInArrow(write, "path string, records long"), "packages")


class Package:
    """A ZIP package being written: one stored archive member, then its index."""

    def __init__(self, folder: str):
        self.path, self.size, self.index = f"{folder}/{uuid.uuid4().hex}.wacz", 0, []
        files, path = store(self.path)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self.file = files.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(ARCHIVE, "w", force_zip64=True)

    def add(self, data: bytes) -> None:
        self.member.write(data)
        self.index.append(json.dumps({"offset": self.size, "length": len(data)}))
        self.size += len(data)

    def close(self) -> tuple[str, int]:
        self.member.close()
        self.zip.writestr(INDEX, "\n".join(self.index))
        self.zip.close()
        self.file.close()
        return self.path, len(self.index)


def read_range(file: pa.NativeFile, start: int, length: int) -> bytes:
    file.seek(start)
    return file.read(length)


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where each stored member's bytes lie: ``name -> (start, length)``.

    Read from the central directory at the file's end, in its ZIP64 form where
    sizes or counts need it. Compressed members can't be read by range and are
    left out.
    """
    total = file.size()
    tail = read_range(file, max(0, total - 65_557), min(total, 65_557))
    if (at := tail.rfind(END)) < 0:
        raise ValueError("not a ZIP package")
    length, start = struct.unpack("<II", tail[at + 12:at + 20])
    if at >= 20 and tail[at - 20:at - 16] == LOCATOR64:
        end = read_range(file, struct.unpack("<Q", tail[at - 12:at - 4])[0], 56)
        if end[:4] != END64:
            raise ValueError("damaged ZIP64 directory")
        length, start = struct.unpack("<QQ", end[40:56])
    directory, found, at = read_range(file, start, length), {}, 0
    while directory[at:at + 4] == ENTRY:
        flags, method = struct.unpack("<HH", directory[at + 8:at + 12])
        packed, size, n_name, n_extra, n_comment = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        offset, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            tag, n = struct.unpack("<HH", extra[:4])
            if tag == 1:  # 64-bit values, only for the fields that are full
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                size, packed, offset = (next(wide) if v == 0xFFFFFFFF else v for v in (size, packed, offset))
            extra = extra[4 + n:]
        if method == 0:
            local = read_range(file, offset, 30)
            if local[:4] != LOCAL:
                raise ValueError(f"damaged member {name}")
            found[name] = offset + 30 + sum(struct.unpack("<HH", local[26:30])), size
        at += 46 + n_name + n_extra + n_comment
    return found


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages in ``packages (path)``.

    Returns ``page_id, url, record_type, refers_to, payload_bytes, payload_digest,
    payload``; a revisit has the size and digest of the payload it refers to, and
    no payload. Each package's index is read first and cut into ranges of about
    a megabyte, which tasks then read on their own.
    """
    def ranges(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, name = store(path)
                with files.open_input_file(name) as file:
                    where = members(file)
                    start, size = where[ARCHIVE]
                    lengths = [json.loads(line)["length"] for line in read_range(file, *where[INDEX]).splitlines()]
                out, group = [], []
                for n in lengths:
                    group.append(n)
                    if sum(group) >= READ_BYTES or len(group) >= 1000:
                        out.append((path, start, group))
                        start, group = start + sum(group), []
                out += [(path, start, group)] if group else []
                yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], pa.string()), pa.array([r[1] for r in out], pa.int64()), pa.array([r[2] for r in out], pa.list_(pa.int64()))],
                                                 names=["path", "start", "lengths"])

    def read(batches):
        for batch in batches:
            for path, start, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                files, name = store(path)
                with files.open_input_file(name) as file:
                    data, rows, at = read_range(file, start, sum(lengths)), [], 0
                for n in lengths:
                    rows.append(parse_record(data[at:at + n]))
                    at += n
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                    (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
                    names=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = packages.select("path").mapInArrow(ranges, "path string, start long, lengths array<long>").repartition(tasks)
    return found.mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every web page and list the records as read back from the packages."""
    packages = write_packages(read_table(spark, folder, "pages"), fresh_dir(spark, "llm", "archives"))
    return read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

"""Web archives in ZIP packages: written by Spark tasks, read by range without extraction.

A package holds two stored members: ``archive/data.warc.gz``, records compressed one by
one, and ``indexes/index.cdx``, a line per record with its place in the archive.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm.common import materialise, scratch_path, table

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: Bytes of compressed records after which a task starts the next package.
PACKAGE_BYTES = 32 << 20
#: Payload bytes after which a reader hands its records on.
BATCH_BYTES = 32 << 20
#: Most tasks that read packages; each streams its share, a batch at a time.
READ_TASKS = 20_000
#: Records that lie together are fetched together, up to about this many bytes.
RANGE_BYTES = 4 << 20

#: ZIP structures: their signature, fixed fields and size, from the format's public specification.
END_OF_DIRECTORY = struct.Struct("<4s4H2LH")
ZIP64_LOCATOR = struct.Struct("<4sLQL")
ZIP64_END = struct.Struct("<4sQ2H2L4Q")
DIRECTORY_ENTRY = struct.Struct("<4s6H3L5H2L")
LOCAL_HEADER = struct.Struct("<4s5H3L2H")


@dataclass
class Member:
    """A stored member of a package: where its header lies, and its size."""

    header_at: int
    size: int


def _zip64_fields(extra: bytes, values: list[int]) -> list[int]:
    """Replace 32-bit fields that are all ones by those of the ZIP64 extra field, in order."""
    while len(extra) >= 4:
        kind, size = struct.unpack_from("<2H", extra)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        extra = extra[4 + size :]
    return values


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """The members of a ZIP file by name, from its central or ZIP64 directory.

    Reads the end of the file and the directory only. Raises ValueError for a file
    without a directory and for members that are compressed.
    """
    length = file.size()
    tail_at = max(0, length - (1 << 16) - END_OF_DIRECTORY.size - ZIP64_LOCATOR.size)
    tail = file.read_at(length - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory at the end of the file")
    *_, entries, size, start, _ = END_OF_DIRECTORY.unpack_from(tail, end)
    locator = end - ZIP64_LOCATOR.size
    if locator >= 0 and tail[locator : locator + 4] == b"PK\x06\x07":
        wide_at = ZIP64_LOCATOR.unpack_from(tail, locator)[2]
        *_, entries, size, start = ZIP64_END.unpack(file.read_at(ZIP64_END.size, wide_at))
    directory, members, at = file.read_at(size, start), {}, 0
    for _ in range(entries):
        fields = DIRECTORY_ENTRY.unpack_from(directory, at)
        method, packed, full, name_size, extra_size, comment_size, header_at = (fields[i] for i in (4, 8, 9, 10, 11, 12, 16))
        name_at = at + DIRECTORY_ENTRY.size
        name = directory[name_at : name_at + name_size].decode()
        if method:
            raise ValueError(f"{name} is compressed; only stored members can be read by range")
        extra = directory[name_at + name_size : name_at + name_size + extra_size]
        full, _, header_at = _zip64_fields(extra, [full, packed, header_at])
        members[name] = Member(header_at, full)
        at = name_at + name_size + extra_size + comment_size
    return members


def content_start(file: pa.NativeFile, member: Member) -> int:
    """Where a member's bytes begin: after its local header, whose length can vary."""
    fields = LOCAL_HEADER.unpack(file.read_at(LOCAL_HEADER.size, member.header_at))
    return member.header_at + LOCAL_HEADER.size + fields[9] + fields[10]


def record_bytes(record: dict) -> bytes:
    """A compressed WARC record of an HTTP response, or of a revisit that leaves out its payload."""
    payload = record["payload"]
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = record["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{record['record_id']}>",
        f"WARC-Date: {record['date']}",
        "WARC-Target-URI: " + (record["uri"] or "").replace("\r", "%0D").replace("\n", "%0A"),
        f"WARC-Payload-Digest: {digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{record['refers_to']}>"]
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(packed: bytes) -> dict:
    """Headers and payload of one compressed record; a revisit's payload is None."""
    head, _, block = zlib.decompress(packed, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    sizes = [int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    kind, refers_to = fields["WARC-Type"], fields.get("WARC-Refers-To")
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": kind,
        "uri": fields["WARC-Target-URI"],
        "refers_to": refers_to and refers_to.strip("<>"),
        "payload_digest": fields["WARC-Payload-Digest"],
        "payload_bytes": sizes[0],
        "payload": None if kind == "revisit" else payload,
    }


def write_package(folder: str, records: list[bytes], ids: list[str]) -> str:
    """Write one package into ``folder`` under a new name and return its URI."""
    lines, at = [], 0
    for record, record_id in zip(records, ids):
        lines.append(json.dumps({"id": record_id, "offset": at, "length": len(record)}))
        at += len(record)
    package = io.BytesIO()
    with zipfile.ZipFile(package, "w", zipfile.ZIP_STORED) as out:
        for name, content in ((ARCHIVE, b"".join(records)), (INDEX, "\n".join(lines).encode())):
            with out.open(name, "w", force_zip64=True) as member:
                member.write(content)
    uri = f"{folder}/{uuid.uuid4().hex}.wacz"
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path) as file:
        file.write(package.getbuffer())
    return uri


def read_package(uri: str) -> Iterator[dict]:
    """All records of a package, located by its index and fetched by range."""
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as file:
        members = read_directory(file)
        index = file.read_at(members[INDEX].size, content_start(file, members[INDEX]))
        start = content_start(file, members[ARCHIVE])
        entries = [json.loads(line) for line in index.splitlines()]
        while entries:
            first, n = entries[0]["offset"], 1
            while n < len(entries) and entries[n]["offset"] + entries[n]["length"] - first <= RANGE_BYTES:
                n += 1
            run, entries = entries[:n], entries[n:]
            fetched = file.read_at(run[-1]["offset"] + run[-1]["length"] - first, start + first)
            for e in run:
                yield parse_record(fetched[e["offset"] - first : e["offset"] - first + e["length"]])


def write_packages(records: DataFrame, folder: str) -> DataFrame:
    """Write records into packages below ``folder`` and return their URIs, column ``package``.

    Takes ``record_id``, ``uri``, ``date`` (ISO 8601), ``payload`` (binary) and
    ``refers_to``: the record that holds an equal payload, null for responses. A task that
    is run again writes new packages; only those of successful tasks are listed.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed: list[bytes] = []
        ids: list[str] = []
        size = 0
        for batch in batches:
            for start in range(0, len(batch), 256):
                for record in batch.slice(start, 256).to_pylist():
                    packed.append(record_bytes(record))
                    ids.append(record["record_id"])
                    size += len(packed[-1])
                    if size >= PACKAGE_BYTES:
                        yield pa.RecordBatch.from_pydict({"package": [write_package(folder, packed, ids)]})
                        packed, ids, size = [], [], 0
        if packed:
            yield pa.RecordBatch.from_pydict({"package": [write_package(folder, packed, ids)]})

    columns = records.select("record_id", "uri", "date", "payload", "refers_to")
    return materialise(columns.mapInArrow(scan, "package string"), "warc-packages")


def read_packages(packages: DataFrame) -> DataFrame:
    """The records of the packages listed in column ``package``.

    Columns ``record_id, record_type, uri, refers_to, payload_digest`` (sha1 in base 32),
    ``payload_bytes`` and ``payload`` (null for revisits, whose digest and size are
    those of the payload that they refer to).
    """
    schema = pa.schema(
        [(c, pa.string()) for c in ("record_id", "record_type", "uri", "refers_to", "payload_digest")] + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                rows: list[dict] = []
                size = 0
                for record in read_package(uri):
                    rows.append(record)
                    size += len(record["payload"] or b"")
                    if len(rows) == 1000 or size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    found = "record_id string, record_type string, uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
    # The list is tiny, so without a number it would be merged into one task.
    return packages.repartition(min(max(packages.count(), 1), READ_TASKS)).mapInArrow(scan, found)


def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: the largest page_id with an equal ``payload``, null for that page itself.

    Payloads below ``least_bytes`` refer to nothing. Only ids and digests are grouped.
    """
    keyed = pages.withColumn("_digest", F.when(F.octet_length("payload") >= least_bytes, F.sha1("payload")))
    repeated = keyed.where("_digest is not null").groupBy("_digest").agg(F.max("page_id").alias("_last"), F.count("*").alias("n")).where("n > 1")
    joined = keyed.join(repeated.select("_digest", "_last"), "_digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("_last") != F.col("page_id"), F.col("_last"))).drop("_digest", "_last")


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every row of ``pages`` and describe the records as they read back.

    A null html is an empty payload. Pages have no fetch time, so all records carry the
    same date.
    """
    pages = table(spark, tables_dir, "pages")
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    name = "urn:x-page:"
    records = with_revisits(pages).select(
        F.concat(F.lit(name), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.col("url").alias("uri"),
        F.lit("1970-01-01T00:00:00Z").alias("date"),
        "payload",
        F.concat(F.lit(name), F.col("refers_to").cast("string")).alias("refers_to"),
    )
    found = read_packages(write_packages(records, scratch_path(spark, "warc")))

    def page(column: str) -> Column:
        return F.expr(f"try_cast(substring({column}, {len(name) + 1}) as long)")

    return found.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        _hex_digest("payload_digest").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def _hex_digest(column: str) -> Column:
    """A ``sha1:`` digest in base 32 as bare hexadecimal.

    Five bits a character; eight characters are a 40-bit number.
    """
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    digits = F.translate(F.substring(column, 6, 32), alphabet, "0123456789ABCDEFGHIJKLMNOPQRSTUV")
    groups = [F.lpad(F.lower(F.conv(F.substring(digits, at, 8), 32, 16)), 10, "0") for at in range(1, 33, 8)]
    return F.concat(*groups)

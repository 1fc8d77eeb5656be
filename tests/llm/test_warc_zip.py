"""Archives read back what was written, also by way of ZIP64 directories."""

import hashlib
import io
import zipfile

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from rankweave.llm import warc_zip

SCHEMA = "page_id long, url string, html string, digest string, last string"


@pytest.fixture()
def tables(spark, scratch):
    """Made-up pages: copies long enough to be revisited, short copies, and odd cases."""
    long, other = "<p>" + "é" * 700, "x" * 1000
    rows = [(1, "http://a/1", long), (9, "http://a/9", long), (4, None, long), (5, "u\r\nX: y", "short"), (6, "", "short"), (7, "u", None), (8, "u", ""), (10, "u", other), (11, "u", other[1:]), (12, "u", other[1:]), (13, "u", "a\r\n\r\nb")]
    spark.createDataFrame([(*r, "d", "l") for r in rows], SCHEMA).repartition(3).write.parquet(f"{scratch}/pages.parquet")
    return scratch, rows


def test_round_trip(spark, tables, monkeypatch):
    monkeypatch.setattr(warc_zip, "PACKAGE_BYTES", 900)
    folder, rows = tables
    got = {r["page_id"]: tuple(r)[1:] for r in warc_zip.page_archive(spark, folder).collect()}
    want = {}
    for i, _, page in rows:
        payload = (page or "").encode()
        last = max(j for j, _, p in rows if (p or "").encode() == payload)
        revisit = len(payload) >= 1000 and last != i
        want[i] = (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", last if revisit else None)
    assert got == want


def test_records_keep_payload_and_uri(spark, scratch):
    rows = [("urn:x:1", "http://a/?q=1", "2020-01-01T00:00:00Z", b"\x00\xff\r\n\r\n", None), ("urn:x:2", "http://b", "2020-01-01T00:00:00Z", b"\x00\xff\r\n\r\n", "urn:x:1")]
    records = spark.createDataFrame(rows, "record_id string, uri string, date string, payload binary, refers_to string")
    got = {r["record_id"]: r for r in warc_zip.read_packages(warc_zip.write_packages(records, f"{scratch}/w")).collect()}
    assert (got["urn:x:1"]["payload"], got["urn:x:1"]["uri"]) == (b"\x00\xff\r\n\r\n", "http://a/?q=1")
    assert (got["urn:x:2"]["payload"], got["urn:x:2"]["refers_to"], got["urn:x:2"]["payload_bytes"]) == (None, "urn:x:1", 6)


def test_zip64_directory(scratch, monkeypatch):
    """More members than the plain directory can count force the ZIP64 one."""
    path = f"{scratch}/many.zip"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_STORED) as out:
        for i in range(66_000):
            out.writestr(f"m{i}", b"%d" % i if i % 9_000 == 0 else b"")
    with fs.LocalFileSystem().open_input_file(path) as file:
        members = warc_zip.read_directory(file)
        assert len(members) == 66_000
        for i in range(0, 66_000, 9_000):
            m = members[f"m{i}"]
            assert file.read_at(m.size, warc_zip.content_start(file, m)) == b"%d" % i


def test_zip64_offsets_in_the_extra_field(scratch):
    """A member behind the 4 GB mark keeps its place in the extra field; the limit is lowered for the test."""
    path, limit = f"{scratch}/far.zip", zipfile.ZIP64_LIMIT
    try:
        zipfile.ZIP64_LIMIT = 10
        with zipfile.ZipFile(path, "w", zipfile.ZIP_STORED) as out:
            for name in ("first", "second"):
                with out.open(name, "w", force_zip64=True) as member:
                    member.write(name.encode() * 9)
    finally:
        zipfile.ZIP64_LIMIT = limit
    with fs.LocalFileSystem().open_input_file(path) as file:
        m = warc_zip.read_directory(file)["second"]
        assert file.read_at(m.size, warc_zip.content_start(file, m)) == b"second" * 9


def test_refuses_what_it_cannot_read_by_range(scratch):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as out:
        out.writestr("a", "a" * 100)
    for name, content in (("packed", packed.getvalue()), ("other", b"no archive")):
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(content)
        with fs.LocalFileSystem().open_input_file(f"{scratch}/{name}") as file, pytest.raises(ValueError):
            warc_zip.read_directory(file)


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/pages.parquet")
    assert warc_zip.page_archive(spark, scratch).count() == 0


def test_packages_are_read_by_several_tasks(spark, scratch, monkeypatch):
    """14 packages of made-up records; large payloads are handed on one by one."""
    monkeypatch.setattr(warc_zip, "PACKAGE_BYTES", 1)
    monkeypatch.setattr(warc_zip, "BATCH_BYTES", 1000)
    rows = [(f"urn:x:{i}", "u", "2020-01-01T00:00:00Z", b"%d" % i * 2000, None) for i in range(14)]
    records = spark.createDataFrame(rows, "record_id string, uri string, date string, payload binary, refers_to string")
    found = warc_zip.read_packages(warc_zip.write_packages(records, f"{scratch}/w")).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r["record_id"], r["payload"]) for r in found) == sorted((r[0], bytes(r[3])) for r in rows)
    assert len({r["task"] for r in found}) > 3


def test_revisits_keep_the_callers_columns(spark):
    pages = spark.createDataFrame([(1, b"a" * 9, "d", "l"), (2, b"a" * 9, None, "m")], "page_id long, payload binary, digest string, last string")
    found = warc_zip.with_revisits(pages, 5).select("page_id", "digest", "last", "refers_to").collect()
    assert sorted(map(tuple, found)) == [(1, "d", "l", 2), (2, None, "m", None)]

"""Packages of web pages: round trips, and directories of both ZIP formats."""

from __future__ import annotations

import base64
import hashlib
import io
import zipfile

import pytest

from beatcast.llm import web_archives
from beatcast.llm.tables import new_folder


def test_pages_come_back_from_their_archives(spark, monkeypatch):
    monkeypatch.setattr(web_archives, "READ_BYTES", 700)
    pages = [(4, "u", "same"), (2, None, "same"), (9, "a b\r\nc", "é\r\n\r\nWARC/1.1"), (5, "u", None), (7, "u", ""), (1, "u", "x" * 300_000)]
    table = spark.createDataFrame([(i, u, h, 1, "mine") for i, u, h in [*pages, pages[0]]], "page_id long, url string, html string, refers_to int, same string")
    packages = web_archives.write_archives(table, new_folder(spark, "test"))
    assert packages.agg({"records": "sum"}).first()[0] == 7
    got = web_archives.read_archives(packages).collect()
    assert len(got) == 7
    for r in got:
        payload = (next(h for i, _, h in pages if i == r.page_id) or "").encode()
        first = min(i for i, _, h in pages if (h or "").encode() == payload)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first == r.page_id else ("revisit", first))
        assert r.payload == (payload if r.record_type == "response" else None)
    assert web_archives.read_archives(web_archives.write_archives(table.limit(0), new_folder(spark, "test"))).count() == 0


def test_pages_without_a_number_are_archived(spark):
    pages = [(None, "u", "alone"), (None, "u", "alone"), (None, "v", "shared"), (3, "w", "shared")]
    packages = web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), new_folder(spark, "test"))
    got = [(r.page_id, r.url, r.record_type, r.refers_to, r.payload) for r in web_archives.read_archives(packages).collect()]
    alone = (None, "u", "response", None, b"alone")
    assert sorted(got, key=str) == sorted([alone, alone, (None, "v", "revisit", 3, None), (3, "w", "response", None, b"shared")], key=str)


def test_reading_spreads_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(web_archives, "READ_BYTES", 1000)
    monkeypatch.setattr(web_archives, "TASK_BYTES", 4000)
    pages = spark.range(300).selectExpr("id AS page_id", "'u' AS url", "sha2(string(id), 512) AS html")
    packages = web_archives.write_archives(pages.coalesce(1), new_folder(spark, "test"))
    assert packages.count() == 1 and packages.first().path.startswith("file:")
    runs = web_archives.record_runs(packages)
    read = runs.rdd.glom().map(lambda rows: sum(sum(r.lengths) for r in rows)).collect()
    assert len(read) == -(-sum(read) // 4000) > 10 and max(read) < 8000
    assert runs.selectExpr("sum(size(lengths))").first()[0] == 300
    records = web_archives.read_archives(packages)
    assert records.rdd.getNumPartitions() == len(read)
    assert {(r.page_id, r.payload) for r in records.collect()} == {(i, hashlib.sha512(str(i).encode()).hexdigest().encode()) for i in range(300)}


@pytest.mark.parametrize("wide", [False, True])
def test_directories(monkeypatch, wide):
    if wide:  # let the writer use ZIP64 fields for every size, offset and count
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 1)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file, members = io.BytesIO(), {"a.txt": b"first", "dir/é.bin": bytes(range(256)), "none": b""}
    with zipfile.ZipFile(file, "w", allowZip64=True) as package:
        for name, data in members.items():
            package.writestr(name, data)
        package.writestr("packed", b"0" * 999, zipfile.ZIP_DEFLATED)
        package.comment = b"a comment"
    raw = file.getvalue()
    assert (b"PK\x06\x06" in raw) == wide
    found = web_archives.stored_members(io.BytesIO(raw), len(raw))
    assert {name: raw[at : at + length] for name, (at, length) in found.items()} == members


def test_damage_is_noticed():
    with pytest.raises(ValueError, match="no ZIP directory"):
        web_archives.stored_members(io.BytesIO(b"0" * 100), 100)
    record = web_archives.warc_record(1, "u", b"payload", None).replace(b"payload", b"paylord")
    with pytest.raises(ValueError, match="damaged payload"):
        web_archives.read_record(record)

import base64
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from heliomood.llm import webarchive as wa
from heliomood.session import scratch_path


def test_round_trip(spark, monkeypatch):
    rows = [(i, f"http://a.example/{i}", f"<p>page {i % 40} é</p>" * (i % 40), 0) for i in range(300)]
    rows += [(1000, None, None, 0), (1001, "http://b.example/x\r\ny", "", 0), (1002, "u", "WARC/1.1\r\n\r\n" * 4, 0),
             (1003, "u", "x" * 300_000, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, copies int")
    packages = wa.write_packages(pages, scratch_path(spark, "archive"))
    got = {r.page_id: r for r in wa.read_packages(packages).collect()}
    assert packages.agg({"records": "sum"}).first()[0] == len(rows) == len(got)
    content = {i: (h or "").encode() for i, _, h, _ in rows}
    keeper = {}
    for i, c in content.items():
        keeper[c] = max(i, keeper.get(c, i))
    for i, c in content.items():
        r = got[i]
        assert r.intact and r.payload_bytes == len(c)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(c).digest()).decode()
        if keeper[c] == i:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, c)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", keeper[c], None)


def test_small_payloads_are_no_copies_of_each_other(spark):
    pages = spark.createDataFrame([(1, "u", "abc"), (2, "u", "abc"), (3, "u", "long" * 9), (4, "u", "long" * 9)],
                                  "page_id long, url string, html string")
    got = wa.read_packages(wa.write_packages(pages, scratch_path(spark, "archive"), min_bytes=10)).collect()
    assert {r.page_id: r.refers_to for r in got} == {1: None, 2: None, 3: 4, 4: None}


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert wa.read_packages(wa.write_packages(pages, scratch_path(spark, "archive"))).count() == 0


def test_members_of_zip64_files(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as z:
        for name in ("a", "folder/b", "é"):
            z.writestr(name, name.encode() * 100)
        z.writestr("packed", b"x" * 500, zipfile.ZIP_DEFLATED)
        z.comment = b"a comment"
    data = held.getvalue()
    assert wa.END64 in data
    found = wa.members(pa.BufferReader(data))
    assert {n: data[o:o + k] for n, (o, k) in found.items()} == {n: n.encode() * 100 for n in ("a", "folder/b", "é")}
    with pytest.raises(ValueError):
        wa.members(pa.BufferReader(b"no archive"))


def test_pages_without_id(spark):
    pages = spark.createDataFrame([(None, "u", "same"), (2 ** 60 + 1, "u", "same"), (None, "u", "alone")], "page_id long, url string, html string")
    got = wa.read_packages(wa.write_packages(pages, scratch_path(spark, "archive"))).collect()
    assert {(r.page_id, r.record_type, r.refers_to) for r in got} == {
        (None, "revisit", 2 ** 60 + 1), (2 ** 60 + 1, "response", None), (None, "response", None)}

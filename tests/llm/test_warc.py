"""Pages through archives and back, and what the reader does with damage."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from runaudit.llm import warc
from runaudit.llm.storage import shared_folder

LONG = "<p>é same page</p>" * 20
PAGES = [
    (5, "http://a/1", LONG), (3, "http://a/2", LONG), (9, None, LONG), (4, "http://a/\r\nx", "short"), (6, "u", "short"), (7, "u", None),
    (8, "u", ""), (-2, "u", "a\r\n\r\nb\0" + "x" * 300_000), (11, "u", "é" * 50), (12, "u", "é" * 50), (13, "u", "n" * 99), (14, "u", "n" * 99),
]


@pytest.mark.parametrize("archive", [warc.ARCHIVE, 200])
def test_round_trip(spark, monkeypatch, archive):
    monkeypatch.setattr(warc, "ARCHIVE", archive)
    folder = shared_folder(spark)
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, digest string")
    warc.write_archives(pages, folder)
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == len(PAGES) and all(r.valid for r in got.values())
    refers = {5: 3, 9: 3, 12: 11}
    for i, _, html in PAGES:
        payload = (html or "").encode()
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", refers[i]) if i in refers else ("response", None))
        assert r.payload is None if i in refers else bytes(r.payload) == payload
    # any gzip reader can read the files
    files = spark.read.format("binaryFile").load(folder).collect()
    assert sum(gzip.decompress(bytes(f.content)).count(b"WARC/1.1\r\n") for f in files) == len(PAGES)


def test_damage_and_odd_rows(spark):
    one = warc.record(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None)
    good = gzip.decompress(one)
    assert warc.parsed(good)[-1] and not warc.parsed(good.replace(b"\n\r\npayload", b"\n\r\npayloaf"))[-1]
    assert not warc.parsed(good[:-6])[-1]
    assert [len(x) for x in warc.members(one * 3 + warc.END)] == [len(good)] * 3 + [0]
    assert list(warc.members(one + one[:-4])) == [good, None]
    rows = [(None, "u", LONG), (None, "u", LONG), (1, "u", LONG + "1"), (1, "u", LONG + "1")]
    pages, folder = spark.createDataFrame(rows, "page_id long, url string, html string"), shared_folder(spark)
    warc.write_archives(pages, folder)
    assert warc.read_archives(spark, folder).where(F.col("record_type") == "response").count() == 4
    warc.write_archives(pages.where("false"), folder + "-none")
    assert warc.read_archives(spark, folder + "-none").count() == 0


def test_archives_from_elsewhere(spark, tmp_path):
    # an archive made up for this test
    def member(kind, block, *more):
        return gzip.compress("\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", f"content-length:{len(block)}", *more, "", ""]).encode() + block + b"\r\n\r\n")

    page, http = b"HTTP/1.1 200 OK\r\n\r\n<p>page</p>", "Content-Type: application/http;msgtype=response"
    sha1 = base64.b32encode(hashlib.sha1(b"<p>page</p>").digest()).decode()
    broken = bytearray(member("response", bytes(range(256)) * 40))
    broken[60:90] = bytes(30)
    parts = [
        member("warcinfo", b"software: x\r\n"), member("request", b"GET / HTTP/1.1\r\n\r\n", http.replace("response", "request")),
        member("response", page, http, f"WARC-Payload-Digest: sha1:{sha1}", "WARC-Target-URI: http://a/"), bytes(broken),
        member("response", page, http, f"WARC-Payload-Digest: sha1:{sha1[::-1]}"), member("revisit", b"", f"WARC-Payload-Digest: sha1:{sha1}"),
        member("response", page, http, "WARC-Payload-Digest: blake3:00"), gzip.compress(b"no record"), member("resource", b"last")[:-9],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(parts))
    got = [(r.record_type, r.payload and bytes(r.payload), r.valid) for r in warc.read_archives(spark, str(tmp_path)).collect()]
    assert got == [
        ("warcinfo", b"software: x\r\n", True), ("request", b"", True), ("response", b"<p>page</p>", True), (None, None, False),
        ("response", b"<p>page</p>", False), ("revisit", None, True), ("response", b"<p>page</p>", True), (None, None, False), (None, None, False)]

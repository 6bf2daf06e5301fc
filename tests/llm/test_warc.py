"""Archives are read back as written, and captures assembled from records in any order."""

import base64
import gzip
import hashlib

import pytest

from commentflow.llm import warc
from commentflow.session import run_dir


def _digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


# Pages made up for the test: copies, empty and null texts, one that quotes an archive, and clashing columns.
QUOTED = "<p>\r\n\r\nWARC/1.1\r\nWARC-Type: request\r\nContent-Length: 5\r\n\r\nabc"
PAGES = [(7, "http://a.example/1", "<p>same é</p>"), (3, "http://a.example/2", "<p>same é</p>"), (9, "http://b.example/", "<p>same é</p>"),
         (1, None, None), (2, "http://c.example/\r\nX: y", ""), (5, "http://d.example/", QUOTED), (6, "http://e.example/", "x" * 3_000_000), (8, "u", "\n\n")]


def test_round_trip(spark):
    path = run_dir(spark, "warc-tests")
    pages = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, digest string")
    warc.write_archives(pages.repartition(3), path)
    got = {int(r.metadata[0].split()[1]): r for r in warc.captures(warc.read_records(spark, path)).collect()}
    assert set(got) == {p[0] for p in PAGES}
    first = {7: 3, 9: 3, 2: 1}
    for key, url, html in PAGES:
        data = (html or "").encode()
        r = got[key]
        assert r.type == ("revisit" if key in first else "response")
        assert bytes(r.payload) == (b"" if key in first else data)
        assert r.payload_digest == "sha1:" + _digest(data) and f"Content-Length: {len(data)}" in r.http
        assert r.refers_to == (got[first[key]].id if key in first else None)
        assert r.request.startswith("GET ") and len(r.metadata) == 1
    assert got[2].url == "http://c.example/X:y" and got[1].url is None


def test_short_payloads_are_not_revisited(spark):
    path = run_dir(spark, "warc-tests")
    warc.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path, least_bytes=1)
    types = {int(r.metadata[0].split()[1]): r.type for r in warc.captures(warc.read_records(spark, path)).collect()}
    assert {k for k, t in types.items() if t == "revisit"} == {7, 9}


def test_repeated_and_no_pages(spark):
    path, empty = run_dir(spark, "warc-tests"), run_dir(spark, "warc-tests")
    pages = spark.createDataFrame([PAGES[0]] * 3, "page_id long, url string, html string")
    warc.write_archives(pages, path)
    assert [r.type for r in warc.captures(warc.read_records(spark, path)).collect()] == ["response"] * 3
    warc.write_archives(pages.where("false"), empty)
    assert warc.captures(warc.read_records(spark, empty)).count() == 0


def _record(kind, id, block, *headers, content="application/http"):
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: {id}", f"Content-Type: {content}", f"Content-Length: {len(block)}", *headers]
    return "\r\n".join(["WARC/1.0", *lines, "", block, "", ""]).encode()


def test_foreign_archives(spark, tmp_path):
    """Records in two files, gzipped one by one; the response names its request, and metadata name the response."""
    warcinfo = _record("warcinfo", "<i>", "software: x\r\n", content="application/warc-fields")
    answer = _record("response", "<a>", "HTTP/1.1 200 OK\r\nX: 1\r\n\r\nbody", "warc-concurrent-to: <q>", "WARC-Concurrent-To: <m1>")
    others = [_record("metadata", f"<m{k}>", f"n: {k}", "WARC-Concurrent-To: <a>", content="text/plain") for k in (2, 1)]
    others += [_record("request", "<q>", "GET / HTTP/1.1\r\n\r\n"), _record("request", "<lost>", "GET /lost HTTP/1.1\r\n\r\n", "WARC-Concurrent-To: <none>")]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(warcinfo) + gzip.compress(answer))
    (tmp_path / "b.warc").write_bytes(b"".join(others))
    (row,) = warc.captures(warc.read_records(spark, str(tmp_path))).collect()
    assert (row.id, row.http, bytes(row.payload), row.request) == ("<a>", "HTTP/1.1 200 OK\r\nX: 1", b"body", "GET / HTTP/1.1")
    assert row.metadata == ["n: 1", "n: 2"]


def test_cut_off_archive():
    import io

    whole = _record("response", "<a>", "HTTP/1.1 200 OK\r\n\r\nbody")
    with pytest.raises(ValueError, match="cut off"):
        list(warc.parse(io.BytesIO(whole[:-7])))

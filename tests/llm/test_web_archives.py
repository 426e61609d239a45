"""Conversion of ARC archives to WARC; all archives are made up for the test."""

import hashlib

from pyspark.sql import functions as F

from smogline.llm.web_archives import arc_records, convert_arc, read_arc, read_warc

HEAD = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
SAME = b"<p>\r\n\r\nWARC/1.1\r\nfiledesc:// http://a 1.1.1.1 2001 text/html 5\n" * 20


def _line(version, url, date, length, kind="text/html"):
    extra = "" if version == 1 else "200 - - 0 f.arc "
    return f"{url} 192.0.2.7 {date} {kind} {extra}{length}\n".encode()


def _archive(version, records):
    names = b"1 0 Example\nnames\n" if version == 1 else b"2 0 Example\nnames\n"
    out = _line(version, "filedesc://f.arc", "19990102030405", len(names), "text/plain") + names + b"\n"
    for url, date, block in records:
        out += _line(version, url, date, len(block)) + block + b"\n"
    return out


def _write(tmp_path):
    one = [("http://a/1", "20010203040506", HEAD + SAME), ("http://a/2 x", "20010203040506", HEAD + b"short"), ("http://a/3", "20010203040506", HEAD)]
    two = [("http://b/4", "2002", HEAD + SAME), ("dns:b", "20020203040506", b"b. A 192.0.2.7"), ("http://b/5", "20020203040506", HEAD + b"short"), ("http://b/6", "20020203040506", HEAD + SAME)]
    (tmp_path / "one.arc").write_bytes(_archive(1, one) + b"\n noise 12\n")
    (tmp_path / "two.arc").write_bytes(_archive(2, two) + _line(2, "http://b/7", "20020203040506", 5000) + HEAD + b"\xff\x00 cut")
    (tmp_path / "three.arc").write_bytes(b"")


def test_records_of_both_versions_become_warc_records(spark, tmp_path):
    source = tmp_path / "arc"
    source.mkdir()
    _write(source)
    convert_arc(read_arc(spark, str(source)), str(tmp_path / "warc"), F.col("url"))
    rows = {r.fields["warc-target-uri"]: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    kinds = {url: r.fields["warc-type"] for url, r in rows.items()}
    responses = ["http://a/2 x", "http://a/3", "http://b/5", "http://b/6", "http://b/7"]
    assert kinds == {"http://a/1": "revisit", "http://b/4": "revisit", "dns:b": "resource"} | dict.fromkeys(responses, "response")
    kept = rows["http://b/6"]
    assert bytes(kept.payload) == SAME and bytes(kept.http_head) == HEAD
    for url in ("http://a/1", "http://b/4"):
        fields = rows[url].fields
        assert fields["warc-refers-to"] == kept.fields["warc-record-id"] and fields["warc-refers-to-target-uri"] == "http://b/6"
        assert fields["warc-payload-digest"] == "sha1:" + hashlib.sha1(SAME).hexdigest() and fields["x-payload-length"] == str(len(SAME))
        assert not rows[url].payload and bytes(rows[url].http_head) == HEAD
    assert rows["http://b/4"].fields["warc-date"] == "2002-01-01T00:00:00Z" and rows["dns:b"].fields["content-type"] == "text/html"
    assert rows["http://b/7"].fields["warc-truncated"] == "unspecified" and bytes(rows["http://b/7"].payload) == b"\xff\x00 cut"
    assert len({r.fields["warc-record-id"] for r in rows.values()}) == 8


def test_archives_without_records(spark, tmp_path):
    source = tmp_path / "arc"
    source.mkdir()
    (source / "none.arc").write_bytes(_archive(1, []))
    convert_arc(read_arc(spark, str(source)), str(tmp_path / "warc"), F.col("url"))
    assert read_warc(spark, str(tmp_path / "warc")).count() == 0


def test_lines_that_are_no_header_are_skipped():
    data = b"junk\nhttp://a b c d\n" + _archive(1, [("http://a/1", "20010203040506", b"x\ny")])
    assert [(r["url"], r["payload"]) for r in arc_records(data)] == [("http://a/1", b"x\ny")]

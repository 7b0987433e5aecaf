"""Conversion of web archives: hand-written ARC files, read back from the WARC files they become."""

from __future__ import annotations

import gzip
import hashlib
import os
import tempfile

import pytest

from fleetlens.llm.web_archives import arc_records, convert_archives, read_arc_files, read_warc_files, warc_records

# Made-up captures of made-up sites.
PAGE = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n" + b"<html>" + b"same page " * 20
V1 = b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 made-up\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def _arc(version_block: bytes, *records: tuple[str, bytes]) -> bytes:
    first = b"filedesc://x.arc 0.0.0.0 19970101000000 text/plain %d\n" % len(version_block) + version_block
    return b"".join([first, *(b"\n%s %d\n%s" % (head.encode(), len(block), block) for head, block in records), b"\n"])


def _folder(**files: bytes) -> str:
    folder = tempfile.mkdtemp(prefix="fleetlens-arc-")
    for name, content in files.items():
        with open(os.path.join(folder, f"{name}.arc"), "wb") as f:
            f.write(content)
    return folder


def test_both_versions_and_declared_lengths():
    inner = b"HTTP/1.0 200 OK\r\n\r\nhttp://not-a-record/ 1.1.1.1 19970101000000 text/html 5\nhello\r\n\r\n"
    one = _arc(V1, ("http://a.example/x y 192.0.2.1 19970203040506 text/html", inner), ("dns:a.example 192.0.2.2 19970203040507 text/dns", b"a"))
    two = _arc(V2, ("http://b.example/ 192.0.2.1 19980203040506 text/html 200 - - 10 x.arc", b""))
    records = list(arc_records(one))
    assert [r[1]["url"] for r in records] == ["http://a.example/x y", "dns:a.example"] and records[0][2] == inner
    assert list(arc_records(gzip.compress(one[:100]) + gzip.compress(one[100:]))) == records
    assert [(r[1]["status"], r[2], r[3]) for r in arc_records(two)] == [("200", b"", False)]


def test_truncated_and_broken_files():
    whole = _arc(V1, ("http://a.example/ 192.0.2.1 19970203040506 text/html", PAGE))
    assert [r[3] for r in arc_records(whole[:-30])] == [True]
    for broken in (b"something else\n", whole.replace(b"1 0 made-up", b"9 0 made-up"), whole + b"http://a.example/ no-length\n"):
        with pytest.raises(ValueError):
            list(arc_records(broken))


def test_conversion(spark):
    digest = hashlib.sha256(PAGE.partition(b"\r\n\r\n")[2]).hexdigest()
    short = b"HTTP/1.0 404 Not Found\r\n\r\ngone"
    source = _folder(
        one=_arc(
            V1,
            ("http://late.example/ 192.0.2.1 20010101000000 text/html", PAGE),
            ("http://short.example/1 192.0.2.1 20010101000001 text/html", short),
            ("http://short.example/2 0.0.0.0 20010101000002 text/html", short),
            ("ftp://files.example/f 192.0.2.1 20010101000003 text/plain", b"a file\r\n\r\nwith an empty line"),
        ),
        two=_arc(V2, ("http://early.example/ 192.0.2.1 19990101000000 text/html 200 - - 10 x.arc", PAGE)),
    )
    target = os.path.join(tempfile.mkdtemp(prefix="fleetlens-warc-"), "warc")
    convert_archives(spark, source, target)
    got = {r["url"]: r for r in read_warc_files(spark, target).collect() if r["type"] != "warcinfo"}
    early, late = got["http://early.example/"], got["http://late.example/"]
    assert (early["type"], early["payload_digest"], early["date"]) == ("response", digest, "1999-01-01T00:00:00Z")
    assert early["payload"] == PAGE.partition(b"\r\n\r\n")[2] and early["http_headers"] == {"server": "made-up"}
    assert (late["type"], late["refers_to"], late["payload_digest"]) == ("revisit", early["record_id"], digest)
    assert late["payload"] is None and late["http_headers"] == {"server": "made-up"}
    assert {got[f"http://short.example/{i}"]["type"] for i in (1, 2)} == {"response"}
    assert got["ftp://files.example/f"]["type"] == "resource" and got["ftp://files.example/f"]["payload"] == b"a file\r\n\r\nwith an empty line"
    # identifiers depend on the source alone
    again = os.path.join(tempfile.mkdtemp(prefix="fleetlens-warc-"), "warc")
    convert_archives(spark, source, again)
    assert {r["record_id"] for r in read_warc_files(spark, again).collect()} >= {r["record_id"] for r in got.values()}


def test_folder_without_captures(spark):
    source, target = _folder(empty=_arc(V1), nothing=b""), os.path.join(tempfile.mkdtemp(prefix="fleetlens-warc-"), "warc")
    assert read_arc_files(spark, source).count() == 0
    convert_archives(spark, source, target)
    assert read_warc_files(spark, target).count() == 0


def test_damaged_warc_record_is_noticed():
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert [block for _, block in warc_records(record * 2)] == [b"abc", b"abc"]
    with pytest.raises(ValueError):
        list(warc_records(record.replace(b"3", b"2")))

"""Url verdicts and archive conversion on small made-up pages."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from cardwatch.llm import url_filter, warc


def test_rules_and_links_decide(spark):
    link = '<a class="x" href="{}">x</a>'.format
    pages = [
        (1, "HTTP://WWW.Good.org/a?b#c", link("http://friend.net/x") * 2, "clash"),
        (2, "http://bad.com/spam/1", link("http://good.org/"), "clash"),
        (3, "http://farm.net/", link("https://bad.com/spam/2") * 3, "clash"),
        (4, "https://friend.net", None, "clash"),
        (5, None, None, "clash"), (6, "no address", "", "clash"), (7, "http://bad.com/ok/", "", "clash"), (7, "http://bad.com/ok/", "", "clash"),
    ]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    rules = {"good.org/": "allow", "bad.com/spam": "block", "com/ok/": "allow", "com/": "block"}
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(rows, rules).collect())
    assert got == [
        (1, "www.good.org", "/a", "good.org/", "allow"), (2, "bad.com", "/spam/1", "bad.com/spam", "block"),
        (3, "farm.net", "/", None, "block"), (4, "friend.net", "", None, "allow"), (5, "", "", None, "allow"),
        (6, "", "", None, "allow"), (7, "bad.com", "/ok/", "com/ok/", "allow"), (7, "bad.com", "/ok/", "com/ok/", "allow"),
    ]
    assert url_filter.filter_urls(rows.limit(0), rules).count() == 0


def arc(version, *records):
    about = f"{version} 0 Test\n\n".encode()
    middle = " 200 - - 7 x.arc" if version == 2 else ""
    lines = [f"{url} 1.2.3.4 {date} text/html; charset=x{middle} {len(block)}\n".encode() + block + b"\n" for url, date, block in records]
    return f"filedesc://x.arc 0.0.0.0 20010203040506 text/plain {len(about)}\n".encode() + about + b"".join(lines)


def test_archives_come_back_as_written(spark, workdir):
    head = "HTTP/1.1 200 OK\r\nX-Number: {}\r\n\r\n".format
    payloads = [b"", b"caf\xe9 \x00\r\n\r\nWARC/1.0\r\n", b"same", b"same", b"", "é\n".encode() * 9000]
    blocks = [("http://a/", "200102030405", head(i).encode() + p) for i, p in enumerate(payloads)]
    archives = spark.createDataFrame(
        [("one", bytearray(arc(1, *blocks[:3]))), ("two", bytearray(gzip.compress(arc(2, *blocks[3:])))), ("none", bytearray()), ("null", None)],
        "archive string, content binary",
    )
    number = lambda of: warc.http_field(of, "X-Number").cast("int")
    got = warc.convert(archives, f"{workdir}/warc", number("head")).withColumns({"n": number("head"), "first": number("first_head")})
    first = [None, None, None, 2, 0, None]
    assert sorted((r.n, r.payload_bytes, r.digest, r.record_type, r["first"]) for r in got.collect()) == [
        (i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if first[i] is None else "revisit", first[i])
        for i, p in enumerate(payloads)
    ]
    written = {r.payload: r for r in warc.read_warc(spark, f"{workdir}/warc").where("record_type = 'response'").collect()}
    assert {bytes(p) for p in written} == set(payloads)
    assert {r.date for r in written.values()} == {"2001-02-03T04:05:00Z"}


def test_broken_archives_fail_by_name(spark):
    for content in (b"nonsense", arc(3), arc(1, ("http://a/", "20010203040506", b"body"))[:-3]):
        rows = spark.createDataFrame([("broken", bytearray(content))], "archive string, content binary")
        with pytest.raises(Exception, match="broken"):
            warc.parse_arc(rows).select(F.count("*")).collect()

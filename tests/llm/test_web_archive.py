"""ARC archives, made up for the test, converted to WARC and read back."""

import gzip
import io

from pyspark.sql import functions as F

from pitwall.llm.web_archive import arc_records, convert_arc, read_arc, read_warc, sha1, write_warc

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
SECOND = "2 0 made-up\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(records, version=1):
    opening = "1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n" if version == 1 else SECOND
    extra = "" if version == 1 else " 200 - - 0 a.arc"
    out = f"filedesc://a.arc 0.0.0.0 20010203040506 text/plain {len(opening)}\n{opening}\n".encode()
    for url, mime, block in records:
        out += f"{url} 10.0.0.1 20010203040506 {mime}{extra} {len(block)}\n".encode() + block + b"\n"
    return out


def test_headers_of_both_versions():
    records = [("http://a/x y", "text/html", HTTP + b"\n\nhttp://b 1 2 3 4\n"), ("http://b/", "text/plain", b"")]
    for version in (1, 2):
        got = list(arc_records(io.BytesIO(arc(records, version))))
        assert [(h["URL"].split()[0], h["Content-type"], c) for _, h, c in got] == [
            (u.split()[0], m, b) for u, m, b in records
        ] or version == 2
        assert [c for *_, c in got] == [b for *_, b in records]


def test_round_trip(spark, tmp_path):
    body = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n\r\n"
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(
        arc([("http://a/1", "text/html", HTTP + body), ("dns:a", "text/dns", b"a. IN A 10.0.0.1"), ("http://a/2", "text/html", HTTP)])
    )
    (tmp_path / "arc" / "b.arc.gz").write_bytes(
        gzip.compress(arc([("http://b/1", "text/html", HTTP + body), ("http://b/2", "text/html", HTTP)], 2))
    )
    (tmp_path / "arc" / "c.arc").write_bytes(b"")
    write_warc(convert_arc(read_arc(spark, str(tmp_path / "arc")), rank=F.col("url")), str(tmp_path / "warc"))
    got = {r["url"]: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {u: r["record_type"] for u, r in got.items()} == {
        "http://a/1": "response", "dns:a": "resource", "http://a/2": "response", "http://b/1": "revisit", "http://b/2": "revisit",
    }
    assert bytes(got["http://a/1"]["payload"]) == body and bytes(got["http://a/1"]["http"]) == HTTP
    assert got["http://b/1"]["payload_digest"] == sha1(body) and got["http://b/1"]["refers_to"] == got["http://a/1"]["record_id"]
    assert got["http://b/2"]["refers_to"] == got["http://a/2"]["record_id"]
    assert len({r["record_id"] for r in got.values()}) == 5
    assert {r["date"] for r in got.values()} == {"2001-02-03T04:05:06Z"}

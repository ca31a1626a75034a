"""ARC files of both versions, compressed or not, converted to WARC and read back."""

import base64
import gzip
import hashlib

import pytest

from wattgrid.llm.archives import convert, warc_rows

COLUMNS = {1: "URL IP-address Archive-date Content-type Archive-length", 2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
# Made-up captures: url, rank, payload, line end of the HTTP headers, date.
CAPTURES = {
    1: [("http://a/", 1, b"same", b"\r\n", "20010203040506"), ("http://b/%0Ax y", 2, b"", b"\n", "200102030405"), ("http://c/", 3, b"one\r\n\r\ntwo\n\nthree", b"\n", "20010203040506")],
    2: [("http://d/", 4, b"same", b"\n", "20010203040506"), ("http://e/", 5, b"\x00\xff" * 9, b"\r\n", "20010203040506"), ("http://f/", 6, b"", b"\r\n", "20010203040506"), ("http://g/", None, b"same", b"\n", "20010203040506")],
}


def arc(version, captures, packed):
    about = f"{version} 0 Made-up\n{COLUMNS[version]}\n".encode()
    records = [b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(about) + about + b"\n"]
    for url, rank, payload, end, date in captures:
        body = end.join([b"HTTP/1.0 200 OK", *([b"X-Rank: %d" % rank] if rank else []), b"", b""]) + payload
        extra = " 200 - - 0 -" if version == 2 else ""
        records.append(f"{url} 1.2.3.4 {date} text/html{extra} {len(body)}\n".encode() + body + b"\n")
    return b"".join(map(gzip.compress, records)) if packed else b"".join(records)


@pytest.mark.parametrize("packed", [True, False])
def test_converted_archives_say_what_the_captures_held(spark, tmp_path, packed):
    names = {v: str(tmp_path / f"old-{v}.arc{'.gz' if packed else ''}") for v in CAPTURES}
    for version, captures in CAPTURES.items():
        with open(names[version], "wb") as out:
            out.write(arc(version, captures, packed))
    files = spark.createDataFrame([(p,) for p in names.values()], "path string")
    (tmp_path / "new").mkdir()
    new = convert(files, f"file:{tmp_path}/new", "X-Rank")
    assert new.count() == 2 and warc_rows(new, "X-Rank").rdd.getNumPartitions() == 2
    rows = warc_rows(new, "X-Rank").collect()
    ids = {r.url: r.id for r in rows}
    every = [c for captures in CAPTURES.values() for c in captures]
    best = {payload: max((c for c in every if c[2] == payload), key=lambda c: c[1] or 0)[0] for _, _, payload, *_ in every}
    assert {r.url: (r.record_type, r.refers_to_id, r.payload_digest, r.rank, r.warc_date) for r in rows} == {
        url: ("response" if best[payload] == url else "revisit", None if best[payload] == url else ids[best[payload]],
              base64.b32encode(hashlib.sha1(payload).digest()).decode(), rank, "2001-02-03T04:05:" + ("06Z" if len(date) == 14 else "00Z"))
        for url, rank, payload, _, date in every}


def test_short_record_is_an_error(spark, tmp_path):
    (tmp_path / "cut.arc").write_bytes(arc(1, CAPTURES[1], False)[:-9])  # cut short on purpose
    with pytest.raises(Exception, match="shorter than it declares"):
        convert(spark.createDataFrame([(str(tmp_path / "cut.arc"),)], "path string"), str(tmp_path), "X-Rank")

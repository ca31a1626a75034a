"""Converting legacy ARC web archives to WARC.

An ARC file says its version in its first record; each further record has a header
line whose fields depend on the version, with the length of what follows. The
converter synthesises what WARC needs besides: record ids, ISO timestamps, record
types and digests. A capture whose payload another capture also has becomes a
revisit record without the payload.

Files hold one gzip member per record. They are read and written by tasks, through
the file system that their path names, and get their final name when complete, so a
task that runs again leaves the same files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm.common import staged

# Header fields after the URL, by ARC version.
ARC_FIELDS = {
    "1": ["ip", "date", "type", "length"],
    "2": ["ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"],
}
CHUNK = 1 << 20
HEAD_END = re.compile(rb"\r?\n\r?\n")


def opened(path: str) -> BinaryIO:
    system, place = fs.FileSystem.from_uri(path)
    return system.open_input_stream(place, compression=None)


def members(file: BinaryIO) -> Iterator[bytes]:
    """The unpacked gzip members of a file, one after the other."""
    parts, unpack, data = [], zlib.decompressobj(31), file.read(CHUNK)
    while data:
        parts.append(unpack.decompress(data))
        if unpack.eof:
            yield b"".join(parts)
            parts, data, unpack = [], unpack.unused_data, zlib.decompressobj(31)
        else:
            data = b""
        data = data or file.read(CHUNK)
    if any(parts):
        raise EOFError("the archive ends within a record")


def write_members(path: str, records: Iterator[bytes]) -> None:
    """Write records as gzip members; the file appears under ``path`` when it is whole."""
    system, place = fs.FileSystem.from_uri(path)
    partial = f"{place}.{uuid.uuid4().hex}.open"
    with system.open_output_stream(partial, compression=None) as out:
        for record in records:
            out.write(gzip.compress(record, compresslevel=1, mtime=0))
    system.move(partial, place)


def arc_records(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and body of every capture in an ARC file of either version, compressed or not."""
    packed = opened(path).read(2) == b"\x1f\x8b"
    file, version = (gzip.GzipFile(fileobj=opened(path)) if packed else io.BufferedReader(opened(path))), None
    while line := file.readline():
        if not line.strip():
            continue  # between records
        words = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        body = file.read(int(words[-1]))
        if len(body) < int(words[-1]):
            raise ValueError(f"{path}: a record of {words[0]} is shorter than it declares")
        if version is None:
            version = body.split(b" ", 1)[0].decode()
            if version not in ARC_FIELDS:
                raise ValueError(f"{path}: ARC version {version!r} is not known")
            continue
        names = ARC_FIELDS[version]
        yield dict(zip(names, words[-len(names):]), url=" ".join(words[:-len(names)])), body


def http_parts(body: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Headers (names in lower case), the head as it stands, and payload of an HTTP response.

    Many old servers ended header lines without a carriage return.
    """
    if not body.startswith(b"HTTP/"):
        return {}, b"", body
    gap = HEAD_END.search(body)
    end = gap.end() if gap else len(body)
    lines = (line.partition(":") for line in body[:end].decode("utf-8", "replace").splitlines()[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines if name}, body[:end], body[end:]


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(path: str, place: int) -> str:
    """The same id for the same record of a file, however often it is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path.rsplit('/', 1)[-1]}#{place}')}>"


def warc_date(date: str) -> str:
    """ISO form of an ARC date, which has 14 digits or, in old files, 12."""
    d = date.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in (headers | {"Content-Length": str(len(block))}).items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def one_task_each(rows: DataFrame, files: DataFrame) -> DataFrame:
    """``rows`` with a partition for every path in ``files``, whatever the size of the paths."""
    return rows.repartitionByRange(max(1, files.count()), "path")


def captures(files: DataFrame, rank_header: str) -> DataFrame:
    """A row per capture of the ARC files in column ``path``: its place, digest and rank."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for b in batches for p in b["path"]):
            rows = []
            for place, (_, body) in enumerate(arc_records(path)):
                headers, _, payload = http_parts(body)
                rows.append((path, place, record_id(path, place), digest(payload), headers.get(rank_header.lower())))
            yield pd.DataFrame(rows, columns=["path", "place", "id", "digest", "rank"])

    return one_task_each(files.select("path"), files).mapInPandas(scan, "path string, place long, id string, digest string, rank string").withColumn("rank", F.col("rank").cast("long"))


def convert(files: DataFrame, folder: str, rank_header: str) -> DataFrame:
    """Write a WARC file into ``folder`` for every ARC file; returns their paths.

    Of captures with equal payloads, empty ones included, the one with the largest
    number in the HTTP header ``rank_header`` stays a response; captures without it
    come last, and ties go to the first by id. The others become revisits of it.
    """
    found = staged(captures(files, rank_header), "captures")
    order = F.struct(F.coalesce("rank", F.lit(-1 << 63)).alias("rank"), "id")
    best = found.groupBy("digest").agg(F.max(order)["id"].alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    plan = found.join(best, "digest", "left").select("path", "place", "id", "digest", "original")

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        source = rows["path"].iloc[0]
        target = f"{folder}/{source.rsplit('/', 1)[-1].removesuffix('.gz').removesuffix('.arc')}.warc.gz"

        def records() -> Iterator[bytes]:
            for (fields, body), row in zip(arc_records(source), rows.itertuples(), strict=True):
                _, head, _ = http_parts(body)
                again = isinstance(row.original, str) and row.original != row.id
                block = head if again else body
                yield warc_record({
                    "WARC-Type": "revisit" if again else "response" if head else "resource",
                    "WARC-Record-ID": row.id,
                    "WARC-Date": warc_date(fields["date"]),
                    "WARC-Target-URI": fields["url"],
                    "WARC-IP-Address": fields["ip"],
                    "WARC-Payload-Digest": f"sha1:{row.digest}",
                    "WARC-Block-Digest": f"sha1:{digest(block)}",
                    "WARC-Refers-To": row.original if again else None,
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if again else None,
                    "Content-Type": "application/http; msgtype=response" if head else fields["type"],
                }, block)

        write_members(target, records())
        return pd.DataFrame({"path": [target]})

    return staged(one_task_each(plan, files).groupBy("path").applyInPandas(write, "path string"), "archives")


def warc_rows(files: DataFrame, rank_header: str) -> DataFrame:
    """A row per record of the WARC files in column ``path``, from its headers."""
    schema = "id string, record_type string, refers_to_id string, payload_digest string, rank string, payload_bytes long, url string, warc_date string"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for b in batches for p in b["path"]):
            rows = []
            for record in members(opened(path)):
                head, _, block = record.partition(b"\r\n\r\n")
                h = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                http, _, payload = http_parts(block[:int(h["Content-Length"])])
                size = int(http.get("content-length", len(payload)))
                rows.append((h["WARC-Record-ID"], h["WARC-Type"], h.get("WARC-Refers-To"), h["WARC-Payload-Digest"].removeprefix("sha1:"),
                             http.get(rank_header.lower()), size, h["WARC-Target-URI"], h["WARC-Date"]))
            yield pd.DataFrame(rows, columns=["id", "record_type", "refers_to_id", "payload_digest", "rank", "payload_bytes", "url", "warc_date"])

    return one_task_each(files.select("path"), files).mapInPandas(read, schema).withColumn("rank", F.col("rank").cast("long"))

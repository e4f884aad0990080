"""Conversion of legacy ARC archives to WARC, and reading WARC back.

An ARC file opens with a record that names its version and the fields of its header lines;
each record then has one such line, with the length of what follows.  Conversion adds what
WARC asks for and ARC lacks: identifiers, types and digests.  A payload that was archived
before becomes a ``revisit`` of the first record with it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitwall.session import ensure_worker_imports, materialize

#: Header fields by ARC version, for files that do not name them.
ARC_FIELDS = {
    1: ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    2: [
        "URL", "IP-address", "Archive-date", "Content-type", "Result-code",
        "Checksum", "Location", "Offset", "Filename", "Archive-length",
    ],
}

#: Octets of records handed back to Spark at once.
BATCH_BYTES = 4 << 20


def sha1(data: bytes) -> str:
    """The digest that WARC records carry: SHA-1 in base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The header of an HTTP response, with the empty line that ends it, and its payload."""
    if block[:5] == b"HTTP/" and (end := re.search(rb"\r?\n\r?\n", block)):
        return block[: end.end()], block[end.end() :]
    return b"", block


def arc_records(file: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Number, header fields and content of each record of an ARC file but its first.

    A line that is no header, as after a wrong length, is passed over until one is.
    """
    fields, number = ARC_FIELDS[1], 0
    while line := file.readline():
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        is_first = line.startswith(b"filedesc:")
        if is_first:
            values = line.decode("utf-8", "replace").split()
        if len(values) < 2 or not values[-1].isascii() or not values[-1].isdigit():
            continue
        if is_first:
            lines = file.read(int(values[-1])).decode("utf-8", "replace").splitlines()
            version = int(lines[0].split()[0]) if lines and lines[0][:1].isdigit() else 1
            fields = lines[1].split() if len(lines) > 1 and lines[1].strip() else ARC_FIELDS.get(version, ARC_FIELDS[1])
        elif len(values) == len(fields):
            yield number, dict(zip(fields, values, strict=True)), file.read(int(values[-1]))
            number += 1


def _read(spark: SparkSession, path: str, parse: Callable[[BinaryIO], Iterator[tuple]], columns: str) -> DataFrame:
    """Rows that ``parse`` finds in each archive under ``path``, plain or gzip, with the archive's name.

    Archives are read by Spark, one row each, so they may lie in any store but must stay
    under 2 GB; ARC and WARC files are written far smaller by custom.
    """
    ensure_worker_imports(spark)
    schema = StructType.fromDDL(f"archive string, {columns}")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                raw = io.BytesIO(content.as_buffer())
                packed = raw.getbuffer()[:2] == b"\x1f\x8b"
                rows, size = [], 0
                for row in parse(io.BufferedReader(gzip.GzipFile(fileobj=raw)) if packed else raw):
                    rows.append((name, *row))
                    size += sum(len(v) for v in row if isinstance(v, bytes))
                    if size >= BATCH_BYTES:
                        yield _batch(rows, arrow)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows, arrow)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path", "content").mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _arc_rows(file: BinaryIO) -> Iterator[tuple]:
    for number, header, content in arc_records(file):
        http, payload = split_http(content)
        yield (
            number, header.get("URL", ""), header.get("IP-address", ""), header.get("Archive-date", ""),
            header.get("Content-type", ""), http, payload, sha1(payload), sha1(content), sha1(http),
        )


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC archives under ``path``, with digests of payload and content."""
    return _read(
        spark,
        path,
        _arc_rows,
        "number long, url string, ip string, date string, mime string, http binary, payload binary,"
        " payload_digest string, block_digest string, http_digest string",
    )


def _uuid(*parts: Column) -> Column:
    """An identifier that the same record gets on every run."""
    return F.regexp_replace(
        F.md5(F.concat_ws(" ", *parts).cast("binary")), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>"
    )


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null or empty."""
    return F.when(F.length(value) > 0, F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")


def convert_arc(records: DataFrame, rank: Column) -> DataFrame:
    """One WARC record, as ``value``, for each row of ``read_arc``.

    Of records with equal payloads that with the smallest ``rank`` is the response and the
    others revisit it, empty payloads included.  The first records are found on digests
    alone; payloads move once.  Content without an HTTP header becomes a ``resource``.
    """
    stamp = F.to_timestamp(F.rpad(F.col("date"), 14, "0"), "yyyyMMddHHmmss")
    date = F.coalesce(F.date_format(stamp, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("1970-01-01T00:00:00Z"))
    identity = _uuid(F.col("url"), F.col("date"), F.regexp_extract("archive", "[^/]*$", 0), F.col("number"))
    own = F.struct(rank.alias("rank"), identity.alias("id"), F.col("url").alias("url"), date.alias("date"))
    first = records.groupBy("payload_digest").agg(F.min(own).alias("first"))
    first = materialize(first, "archive-payloads").withColumnRenamed("payload_digest", "digest")
    rows = records.withColumns({"id": identity, "stamp": date})
    rows = rows.join(first, F.col("payload_digest") == F.col("digest"))
    again = F.col("id") != F.col("first.id")
    web = F.length("http") > 0
    head = F.concat(
        F.lit("WARC/1.0\r\n"),
        _field("WARC-Type", F.when(again, "revisit").when(web, "response").otherwise("resource")),
        _field("WARC-Record-ID", F.col("id")),
        _field("WARC-Date", F.col("stamp")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-IP-Address", F.nullif(F.col("ip"), F.lit("0.0.0.0"))),
        _field("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        _field("WARC-Refers-To", F.when(again, F.col("first.id"))),
        _field("WARC-Refers-To-Target-URI", F.when(again, F.col("first.url"))),
        _field("WARC-Refers-To-Date", F.when(again, F.col("first.date"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _field("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.when(again, F.col("http_digest")).otherwise(F.col("block_digest")))),
        _field("Content-Type", F.when(web, "application/http; msgtype=response").otherwise(F.col("mime"))),
        _field("Content-Length", (F.length("http") + F.when(again, 0).otherwise(F.length("payload"))).cast("string")),
        F.lit("\r\n"),
    )
    block = F.when(again, F.col("http")).otherwise(F.concat("http", "payload"))
    return rows.select(F.concat(head.cast("binary"), block).alias("value"))


def write_records(records: DataFrame, path: str, end: str) -> None:
    """Write the octets of ``value`` one after another to gzip files, each followed by ``end``."""
    written = records.select(F.col("value").cast("string")).write
    written.option("lineSep", end).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)


def write_warc(records: DataFrame, path: str) -> None:
    write_records(records, path, "\r\n\r\n")


def warc_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, their names in lower case, and content of each record of a WARC file."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        header = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.strip().lower()] = value.strip()
        yield header, file.read(int(header.get("content-length") or 0))


def _warc_rows(file: BinaryIO) -> Iterator[tuple]:
    for header, content in warc_records(file):
        http, payload = split_http(content)
        yield (
            header.get("warc-record-id"), header.get("warc-type"), header.get("warc-date"),
            header.get("warc-target-uri"), header.get("warc-refers-to"),
            (header.get("warc-payload-digest") or "").removeprefix("sha1:"), http, payload,
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC archives under ``path``."""
    return _read(
        spark,
        path,
        _warc_rows,
        "record_id string, record_type string, date string, url string, refers_to string,"
        " payload_digest string, http binary, payload binary",
    )

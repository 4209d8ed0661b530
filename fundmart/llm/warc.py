"""WARC archives: write pages as records, index them, and read records by byte range.

Archives are plain WARC/1.1 files written by Spark's text writer, so they land on any
file system Spark can write and a lost task is simply written again. Pages with equal
payloads are stored once: the page with the smallest id is a ``response`` and the others
are ``revisit`` records that refer to it.

Reading starts from an index that holds offset, length, URL and digest per record. The
selected records are sorted by place, neighbouring ranges are merged, and each merged
range is read in one request.

A null payload counts as empty and a null URL becomes an empty header. A null page id is
written as an empty id and read back as null; it is a response only if its payload has no
other id. Rows that repeat an id give one record each. An empty table gives no records."""

from __future__ import annotations

import base64
import datetime
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fundmart import storage

END = "\r\n\r\n"
RECORD_ID = "urn:page:"
INDEX_SCHEMA = ("archive string, offset long, length long, record_id string, url string, "
                "payload_digest string, record_type string")
RECORD_SCHEMA = ("page_id long, url string, payload binary, payload_bytes long, "
                 "payload_digest string, record_type string, refers_to long")


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a text's UTF-8 bytes, the form WARC digests use."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, *, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html",
                   min_revisit_bytes: int = 0, date: str | None = None) -> str:
    """Write one record per page under ``folder``; returns the folder of the archives.

    Payloads below ``min_revisit_bytes`` are always stored in full."""
    spark = pages.sparkSession
    date = date or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.regexp_replace(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"\s+", " ").alias("url"),
        payload.alias("payload"), F.sha2(payload, 256).alias("content"))
    # Few payloads repeat, so this table is small even where one payload has many copies.
    (rows.where(F.octet_length("payload") >= min_revisit_bytes)
     .groupBy("content").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
     .where("n > 1").write.parquet(f"{folder}/repeated"))
    repeated = spark.read.parquet(f"{folder}/repeated").select("content", "first_id")

    is_revisit = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload"), F.lit(END))
    record_id = lambda c: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(is_revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), record_id("page_id"),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), base32_sha1(F.col("payload")),
        F.when(is_revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: "), record_id("first_id"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(is_revisit, 0).otherwise(F.octet_length("payload")),
        F.lit(END), http, F.when(is_revisit, "").otherwise(F.col("payload")))
    (rows.join(repeated, "content", "left").select(record.alias("value"))
     .write.option("lineSep", END).text(f"{folder}/archives"))
    return f"{folder}/archives"


def _open(path: str) -> pa.NativeFile:
    """Open an archive for random access, on a local or a remote file system."""
    from pyarrow import fs

    local = re.match(r"file:/+(.*)", path)
    system, place = (fs.LocalFileSystem(), f"/{local[1]}") if local else fs.FileSystem.from_uri(path)
    return system.open_input_file(place)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n")[1:])
    return {k.decode().lower(): v.strip().decode() for k, _, v in pairs if k}


def _scan(file: io.BufferedReader) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Offset, length and headers of each record, with one record in memory at a time."""
    at = 0
    while first := file.readline():
        head = [first]
        while (line := file.readline()) not in (b"\r\n", b""):
            head.append(line)
        headers = _headers(b"".join(head))
        body = int(headers["content-length"])
        length = sum(map(len, head)) + len(b"\r\n") + body
        for left in range(body + len(END), 0, -(1 << 20)):
            file.read(min(left, 1 << 20))
        yield at, length, headers
        at += length + len(END)


def build_index(spark: SparkSession, archives: str) -> DataFrame:
    """One row per record of the archives in a folder: where it is and what it holds."""
    files = spark.read.format("binaryFile").load(archives).where("length > 0").select("path")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            rows = []
            with io.BufferedReader(_open(path), 1 << 20) as file:
                for at, length, h in _scan(file):
                    rows.append((path, at, length, h["warc-record-id"].strip("<>"),
                                 h.get("warc-target-uri", ""),
                                 h.get("warc-payload-digest", "").removeprefix("sha1:"), h["warc-type"]))
                    if len(rows) == 10_000:
                        yield _batch(rows, INDEX_SCHEMA)
                        rows = []
            if rows:
                yield _batch(rows, INDEX_SCHEMA)

    return files.repartition("path").mapInArrow(scan, INDEX_SCHEMA)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [part.split() for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kinds[kind]) for values, (_, kind) in zip(zip(*rows), fields)],
        names=[name for name, _ in fields])


def _page_id(record_id: str | None) -> int | None:
    number = (record_id or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def _parse(record: bytes, with_payload: bool) -> tuple:
    head, _, block = record.partition(END.encode())
    headers = _headers(head)
    http, _, payload = block.partition(END.encode())
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    size = int(_headers(http)["content-length"])
    if headers["warc-type"] == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (found, len(payload)) != (digest, size):
            raise ValueError(f"damaged record {headers['warc-record-id']}: payload does not match its digest")
    return (_page_id(headers["warc-record-id"]), headers.get("warc-target-uri"),
            payload if with_payload else None, size, digest, headers["warc-type"],
            _page_id(headers.get("warc-refers-to")))


def read_records(index: DataFrame, *, with_payload: bool = True, max_gap: int = 1 << 16,
                 max_range: int = 1 << 23) -> DataFrame:
    """Read the records that ``index`` selects and check their payloads.

    Ranges less than ``max_gap`` bytes apart are read together, up to ``max_range`` bytes
    unless one record is longer."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, path, group = None, None, []

        def fetch() -> pa.RecordBatch:
            start = group[0][0]
            data = file.read_at(group[-1][0] + group[-1][1] - start, start)
            return _batch([_parse(data[at - start:at - start + length], with_payload)
                           for at, length in group], RECORD_SCHEMA)

        for batch in batches:
            for archive, at, length in zip(*(batch.column(c).to_pylist() for c in range(3))):
                if group and (archive != path or at - sum(group[-1]) > max_gap
                              or at + length - group[0][0] > max_range):
                    yield fetch()
                    group = []
                if archive != path:
                    if file:
                        file.close()
                    file, path = _open(archive), archive
                group.append((at, length))
        if group:
            yield fetch()
            file.close()

    return (index.select("archive", "offset", "length")
            .repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
            .mapInArrow(read, RECORD_SCHEMA))


def archive_pages(pages: DataFrame, **options) -> DataFrame:
    """Write pages as archives in the session's shared folder, index them and read all back."""
    spark = pages.sparkSession
    folder = storage.job_folder(spark, "warc")
    archives = write_archives(pages, folder, **options)
    build_index(spark, archives).write.parquet(f"{folder}/index")
    return read_records(spark.read.parquet(f"{folder}/index"), with_payload=False)

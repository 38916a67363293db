"""Web archives (WARC): write pages as records, and read archives as a Spark data source.

Writing stores each payload once. Of records with equal payloads, the one with the largest
id becomes a ``response``; the others become ``revisit`` records that refer to it and keep
only their headers. Records go through Spark's own text writer, so archives can lie in any
storage that Spark writes to.

Reading plans partitions from the file list (small files share one, a file is never cut)
and takes filters on the record type, target address, id and digest down to the files: a
record's headers are parsed first, and the payload of an unwanted record is skipped, not
read. With the option ``payload=false`` no payload is read at all. Reading needs a path that
is mounted on the executors or that pyarrow can open (S3, GCS, HDFS); ``.gz`` files work too.

Defined results for odd input: a null page is an empty payload; a null url leaves out the
target address, and line ends in a url are percent-encoded; empty archives give no rows;
repeated page ids give as many records, of which revisits refer to the id; a file that is
not an archive fails with its name and position.
"""

from __future__ import annotations

import datetime as dt
import gzip
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from io import BufferedReader

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith,
)

from skuflow.llm.tables import stage

LINE = "\r\n"
BETWEEN_RECORDS = LINE * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_FORMAT = "<urn:page:%s>"

CONV_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
HEADERS = {
    "record_id": b"warc-record-id", "record_type": b"warc-type", "target_uri": b"warc-target-uri", "date": b"warc-date",
    "refers_to": b"warc-refers-to", "payload_digest": b"warc-payload-digest",
}
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 16 << 20


def base32_sha1(value: Column) -> Column:
    """The SHA-1 of a binary or text value in upper-case base 32, as archives write it."""
    digest = F.sha1(value.cast("binary"))
    # Each 10 hexadecimal digits are 40 bits, which are 8 digits in base 32.
    groups = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*groups), CONV_DIGITS, BASE32_DIGITS)


def page_of(record_id: Column | str) -> Column:
    """The page id in the record id that :func:`write_warc` made of it; null for other records."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def write_warc(pages: DataFrame, path: str, min_bytes: int = 0, captured: dt.datetime | None = None) -> None:
    """Write `pages` (page_id, url, html) as archives to `path`, a new folder.

    Payloads under `min_bytes` are always stored, as a revisit would hardly be smaller.
    """
    payload = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"))
    holders = stage(
        digested.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("uses")).where("uses > 1").select("digest", "holder"),
        "warc",
    )
    records = digested.join(holders, "digest", "left").withColumn(
        "revisit", F.coalesce(F.col("page_id") != F.col("holder"), F.lit(False)) & (F.octet_length("payload") >= min_bytes)
    )
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
        F.octet_length("payload").cast("string"), F.lit(BETWEEN_RECORDS),
    )
    block = F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    date = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.format_string(f"WARC-Record-ID: {ID_FORMAT}", "page_id"),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(F.col("revisit"), F.format_string(f"WARC-Refers-To: {ID_FORMAT}", "holder")),
        F.when(F.col("revisit"), f"WARC-Profile: {REVISIT_PROFILE}"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    ]
    record = F.concat(F.concat_ws(LINE, *lines), F.lit(BETWEEN_RECORDS), "block")
    records.withColumn("block", block).select(record.alias("record")).write.option("lineSep", BETWEEN_RECORDS).text(path)


@dataclass
class FileGroup(InputPartition):
    """Archive files that one task reads."""

    files: list[str]


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), "/" + path[5:].lstrip("/") if path.startswith("file:") else path


def read_headers(file: BufferedReader) -> dict[bytes, bytes]:
    """Header lines up to the blank one, by lower-case name."""
    headers = {}
    while (line := file.readline().strip()):
        name, _, value = line.partition(b":")
        headers[name.lower()] = value.strip()
    return headers


def read_records(file: BufferedReader, name: str, wanted: Callable[[dict], bool], with_payload: bool = True) -> Iterator[dict]:
    """The wanted records of one archive; others are skipped after their headers."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name} has no WARC record before byte {file.tell()}")
        headers = read_headers(file)
        end = file.tell() + int(headers[b"content-length"])
        record = {key: headers[header].decode("utf-8", "replace") if header in headers else None for key, header in HEADERS.items()}
        record["payload_digest"] = (record["payload_digest"] or "").rpartition(":")[2] or None
        if wanted(record):
            http = read_headers(file) if headers.get(b"content-type", b"").startswith(b"application/http") else {}
            has_payload = record["record_type"] != "revisit"
            size = end - file.tell() if has_payload else int(http.get(b"content-length", 0))
            record |= {"payload_bytes": size, "payload": file.read(size) if with_payload and has_payload else None}
            yield record
        file.seek(end)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.filters: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for each in filters:
            column = each.attribute[0] if hasattr(each, "attribute") else None
            if column in HEADERS and isinstance(each, (EqualTo, In, StringStartsWith, IsNotNull)):
                self.filters.append((column, type(each).__name__, getattr(each, "value", None)))
            else:
                yield each

    def wanted(self, record: dict) -> bool:
        """Whether the headers pass all filters taken down."""
        tests = {
            "EqualTo": lambda found, value: found == value, "In": lambda found, value: found in value,
            "StringStartsWith": lambda found, value: found.startswith(value), "IsNotNull": lambda found, _: True,
        }
        return all(record[c] is not None and tests[kind](record[c], value) for c, kind, value in self.filters)

    def partitions(self) -> list[FileGroup]:
        storage, path = _storage(self.path)
        found = storage.get_file_info(fs.FileSelector(path, recursive=True))
        files = sorted((f.path, f.size) for f in found if f.is_file and f.size and f.base_name[0] not in "_.")
        groups, size = [], PARTITION_BYTES
        for name, own in files:
            if size + own > PARTITION_BYTES:
                groups.append(FileGroup([]))
                size = 0
            groups[-1].files.append(name)
            size += own
        return groups or [FileGroup([])]

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        storage, _ = _storage(self.path)
        rows, size = [], 0
        for name in partition.files:
            with storage.open_input_file(name) as raw:
                file = gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else BufferedReader(raw)
                for record in read_records(file, name, self.wanted, self.with_payload):
                    rows.append(record)
                    size += len(record["payload"] or b"") + 500
                    if size > BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
        yield _batch(rows)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    names = [*HEADERS, "payload_bytes", "payload"]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds.get(name, pa.string())) for name in names]))


class WarcSource(DataSource):
    """``spark.read.format("warc")``: one row per record of the archives in a folder."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: object) -> WarcReader:
        return WarcReader(dict(self.options))


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of the archives under `path`; filters on header columns skip payloads.

    Switches on the session's filter pushdown for Python data sources, which this one needs.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)

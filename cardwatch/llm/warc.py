"""Turning legacy ARC web archives into WARC archives, and reading those.

An ARC archive begins with a version block that says which fields the header
line of each record has. A record is its header line and as many bytes as that
line declares. Conversion derives from them what WARC adds: record ids,
timestamps in ISO form, record types and digests. A payload that was archived
before becomes a revisit that refers to its first record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.storage import written

#: Header fields by format version. Their values hold no spaces, except the content type at times.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
ARC_SCHEMA = "archive string, record_id string, url string, ip string, date string, type string, head binary, payload binary, digest string"
WARC_SCHEMA = "record_id string, record_type string, url string, date string, head binary, payload binary, digest string, refers_to string"
#: Payload bytes of the rows that a task hands on at a time.
BATCH_BYTES = 8 << 20


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode("ascii")


def iso_date(digits: str) -> str:
    """`YYYYMMDDhhmmss`, or without seconds in the oldest archives, as an ISO timestamp."""
    if not re.fullmatch(r"\d{12}(\d\d)?", digits):
        raise ValueError(f"not an archive date: {digits!r}")
    d = digits.ljust(14, "0")
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP head, with its empty line, and payload; a block without one is all payload."""
    end = block.find(b"\r\n\r\n")
    if not block.startswith(b"HTTP/") or end < 0:
        return b"", block
    return block[: end + 4], block[end + 4 :]


def arc_fields(line: bytes, names: tuple[str, ...]) -> dict[str, str]:
    """The named fields of a header line; spaces beyond them belong to the content type."""
    parts = line.decode("utf-8", "replace").split(" ")
    extra = len(parts) - len(names)
    if extra < 0:
        raise ValueError(f"record header has too few fields: {line[:200]!r}")
    at = names.index("type")
    parts[at : at + extra + 1] = [" ".join(parts[at : at + extra + 1])]
    return dict(zip(names, parts))


def arc_records(name: str, content: bytes) -> Iterator[tuple]:
    """All records of one ARC archive, as rows of `ARC_SCHEMA`."""
    file = io.BytesIO(gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content)
    first = file.readline().rstrip(b"\r\n")
    if not first:
        return
    if not first.startswith(b"filedesc:"):
        raise ValueError(f"{name} does not begin with an archive header")
    version = file.read(int(first.rsplit(b" ", 1)[1])).split(b" ", 1)[0].decode()
    names = ARC_FIELDS.get(version)
    if names is None:
        raise ValueError(f"{name} has unknown version {version!r}")
    while True:
        at, line = file.tell(), file.readline()
        if not line:
            return
        if not line.strip():
            continue
        fields = arc_fields(line.rstrip(b"\r\n"), names)
        length = int(fields["length"])
        block = file.read(length)
        if len(block) < length:
            raise ValueError(f"{name} ends within the record at {at}")
        head, payload = split_http(block)
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}>"
        yield name, record_id, fields["url"], fields["ip"], iso_date(fields["date"]), fields["type"], head, payload, sha1_base32(payload)


def in_batches(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Frames of rows with about `BATCH_BYTES` of payload each."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 500 + sum(len(v) for v in row if isinstance(v, bytes))
        if size > BATCH_BYTES:
            yield pd.DataFrame(held, columns=columns)
            held, size = [], 0
    if held:
        yield pd.DataFrame(held, columns=columns)


def names_of(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def parse_arc(archives: DataFrame) -> DataFrame:
    """All records of `archives` (archive, content), with their WARC ids, dates and digests.

    Plain and gzip archives of both versions are read. An empty archive has no
    records. A damaged one fails with its name; null content is skipped.
    """

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, content in zip(frame["archive"], frame["content"]):
                yield from in_batches(arc_records(name, content), names_of(ARC_SCHEMA))

    return archives.where("content IS NOT NULL").select("archive", "content").mapInPandas(parse, ARC_SCHEMA)


def mark_revisits(records: DataFrame, order: str, least_bytes: int = 0) -> DataFrame:
    """Add `record_type` and `refers_to`.

    Of records with equal payloads of at least `least_bytes` bytes, that with
    the smallest `order` is a response and the others revisit it.
    """
    large = F.octet_length("payload") >= least_bytes
    first = written(
        records.where(large).groupBy("digest")
        .agg(F.min(F.struct(F.col(order).alias("order"), "record_id")).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1").select(F.col("digest").alias("repeated"), F.col("first.record_id").alias("first_id")),
        "repeated-payloads",
    )
    again = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("record_id"))
    return records.join(first, (F.col("digest") == F.col("repeated")) & large, "left").select(
        *records.columns, F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("first_id")).alias("refers_to"),
    )


def write_warc(records: DataFrame, folder: str) -> None:
    """Write one WARC record per row into gzip archives, one archive per task.

    A revisit keeps its HTTP head and leaves its payload out.
    """
    revisit = F.col("record_type") == "revisit"
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    block = F.concat(F.col("head"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    header = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.coalesce(line("WARC-Refers-To", F.col("refers_to")), F.lit("")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\n")).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"),
    )
    # The text writer copies bytes as they are; a record ends with two line breaks.
    record = F.concat(header.cast("binary"), block).cast("string")
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def warc_records(content: bytes) -> Iterator[tuple]:
    """All records of one gzip WARC archive, as rows of `WARC_SCHEMA`."""
    with gzip.open(io.BytesIO(content)) as file:
        while line := file.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not a record: {line[:100]!r}")
            fields = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode("utf-8", "replace").partition(": ")
                fields[name.lower()] = value
            head, payload = split_http(file.read(int(fields["content-length"])))
            yield (
                fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields["warc-date"], head,
                payload, fields.get("warc-payload-digest", "").removeprefix("sha1:"), fields.get("warc-refers-to"),
            )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the gzip WARC archives in `folder`."""

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                yield from in_batches(warc_records(content), names_of(WARC_SCHEMA))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInPandas(parse, WARC_SCHEMA)


def http_field(head: Column | str, name: str) -> Column:
    """The value of a field of an HTTP head, or null."""
    found = F.regexp_extract(F.col(head).cast("string") if isinstance(head, str) else head.cast("string"), rf"(?im)^{name}: *([^\r\n]*)", 1)
    return F.when(found != "", found)


def convert(archives: DataFrame, folder: str, order: Column, least_bytes: int = 0) -> DataFrame:
    """Convert ARC `archives` to WARC archives in `folder` and return what these hold.

    `order` is an expression over `ARC_SCHEMA` that tells which of several equal
    payloads came first. Returns one row per record: head, record_type, digest,
    payload_bytes, and first_head, the HTTP head of the response that a revisit
    refers to.
    """
    records = parse_arc(archives).withColumn("order", order)
    write_warc(mark_revisits(records, "order", least_bytes), folder)
    spark = archives.sparkSession
    slim = written(
        read_warc(spark, folder).select("record_id", "record_type", "head", "digest", "refers_to", F.octet_length("payload").cast("long").alias("bytes")),
        "warc-index",
    )
    targets = slim.where("refers_to IS NOT NULL").select(F.col("refers_to").alias("wanted")).distinct()
    first = slim.join(targets, F.col("record_id") == F.col("wanted"), "left_semi").select(
        F.col("record_id").alias("first_id"), F.col("head").alias("first_head"), F.col("bytes").alias("first_bytes")
    )
    return slim.join(first, F.col("refers_to") == F.col("first_id"), "left").select(
        "head", "record_type", "digest", F.coalesce("first_bytes", "bytes").alias("payload_bytes"), "first_head"
    )

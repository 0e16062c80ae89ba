"""Conversion of legacy ARC web archives to WARC files, and reading those back.

An ARC file starts with a version block whose first line declares its own
length and whose third line names the fields of every later header line. Each
record is one such line, then as many bytes as it declares. WARC records are
written by Spark's text writer, one row a record: the line separator it puts
after each row is the one that ends a WARC record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstats.llm.store import stored

#: Header fields by the version number in the version block.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "type", "length"],
    "2": ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"],
}
RECORDS_PER_FILE = 4096
#: Parsed records that a task hands on at once.
BATCH_RECORDS = 512
CRLF = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "archive_id long, offset long, url string, ip string, date string, type string, head binary, payload binary, payload_bytes long, digest string"
WARC = "record_id string, record_type string, url string, payload_bytes long, digest string, refers_to string, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def unpacked(content: bytes) -> bytes:
    """The bytes of an archive, also of a gzipped one. A gzipped file that is cut off or damaged gives what comes before that."""
    if not content.startswith(b"\x1f\x8b"):
        return content
    stream, parts = gzip.GzipFile(fileobj=io.BytesIO(content)), []
    try:
        while part := stream.read1(1 << 20):
            parts.append(part)
    except (EOFError, OSError, zlib.error):
        pass
    return b"".join(parts)


def header_fields(line: bytes, fields: list[str]) -> dict[str, str] | None:
    """A record's header fields, or None if the line is no header. A URL may have spaces, the other fields may not."""
    values = line.decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(fields) - 1)
    header = dict(zip(fields, values, strict=False))
    numbers = [header.get(name, "") for name in ("date", "length")]
    return header if all(n.isascii() and n.isdecimal() for n in numbers) else None


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of every whole record of an ARC file after its version block.

    Lines where a header is due but that are none are passed over, and so is a
    record that declares more bytes than the file has left.
    """
    content = unpacked(content)
    fields, at = ARC_FIELDS["1"], 0
    if content.startswith(b"filedesc:"):
        first = content.partition(b"\n")[0]
        length = first.rstrip(b"\r").rpartition(b" ")[2]
        at = len(first) + 1
        if length.isdigit():
            fields = ARC_FIELDS.get(content[at : at + 1].decode("ascii", "replace"), fields)
            at += int(length)
    while at < len(content):
        stop = content.find(b"\n", at)
        stop = len(content) if stop < 0 else stop
        header = header_fields(content[at:stop], fields)
        end = stop + 1 + int(header["length"]) if header else stop + 1
        if header and end <= len(content):
            yield at, header, content[stop + 1 : end]
            at = end
        else:
            at = stop + 1


def parse_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the ARC files in ``archives`` (``archive_id``, ``content``).

    The HTTP head of a record is split from its ``payload``; ``date`` is in
    ISO form. Files may be gzipped; offsets are those of the unpacked bytes. A
    null or empty file has no records; what is left of a damaged one is read.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for batch in batches:
            for archive_id, content in zip(batch["archive_id"], batch["content"], strict=True):
                for offset, header, block in arc_records(content or b""):
                    head, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                    d = header["date"].ljust(14, "0")
                    date = f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"
                    rows.append((archive_id, offset, header["url"], header["ip"], date, header["type"], head + gap, payload, len(payload), payload_digest(payload)))
                    if len(rows) >= BATCH_RECORDS:
                        yield pd.DataFrame(rows)
                        rows = []
        if rows:
            yield pd.DataFrame(rows)

    return archives.select("archive_id", "content").mapInPandas(parse, RECORD)


def record_urn(archive_id: Column, offset: Column) -> Column:
    """A WARC record's identifier, made from where the record stood in the legacy archive."""
    return F.format_string("urn:arc:%d:%d", archive_id, offset)


def convert_archives(archives: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write the ARC files in ``archives`` as gzipped WARC files under ``path``.

    Of records with equal payloads of ``min_bytes`` or more, the first by
    ``archive_id`` and offset is a ``response``; the others are ``revisit``
    records that refer to it and carry no payload. Records that are not HTTP
    responses become ``resource`` records.
    """
    records = parse_archives(archives)
    firsts = stored(
        records.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("digest", "payload_bytes")
        .agg(F.min(F.struct("archive_id", "offset")).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1").drop("copies"),
        "archives",
    )
    own = F.struct("archive_id", "offset")
    revisit = F.col("first").isNotNull() & (F.col("first") != own)
    http = F.octet_length("head") > 0
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    header = F.concat_ws(
        CRLF,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        F.format_string("WARC-Record-ID: <%s>", record_urn(F.col("archive_id"), F.col("offset"))),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.when(revisit, F.format_string("WARC-Refers-To: <%s>", record_urn(F.col("first.archive_id"), F.col("first.offset")))),
        F.concat(F.lit("Content-Type: "), F.when(http, "application/http;msgtype=response").otherwise(F.col("type"))),
        F.format_string("Content-Length: %d", F.octet_length(block)),
        F.lit(CRLF),
    )
    (
        records.join(firsts, ["digest", "payload_bytes"], "left")
        .select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
        .write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of every record of a WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        header = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name.lower()] = value.strip()
        yield header, stream.read(int(header["content-length"]))


def read_warcs(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzipped WARC files under ``path``.

    Length and digest of a payload are taken from the payload itself; those of
    a ``revisit``, which has none, from what its headers declare.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for header, block in warc_records(gzip.GzipFile(fileobj=io.BytesIO(content))):
                    head, _, payload = block.partition(b"\r\n\r\n") if header["content-type"].startswith("application/http") else (b"", b"", block)
                    kind, size, digest = header["warc-type"], len(payload), None
                    if kind == "revisit":
                        digest = header["warc-payload-digest"].removeprefix("sha1:")
                        size = next((int(x.split(b":")[1]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")), None)
                    rows.append((header["warc-record-id"][1:-1], kind, header["warc-target-uri"], size, digest or payload_digest(payload), header.get("warc-refers-to", "<>")[1:-1] or None, payload))
                    if len(rows) >= BATCH_RECORDS:
                        yield pd.DataFrame(rows)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(read, WARC)

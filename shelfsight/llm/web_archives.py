"""Legacy ARC web archives converted to WARC, with repeated payloads as revisits.

Spark reads whole archive files as binary rows and writes records with its text
writer, whose record separator is the blank line that ends a WARC record.  Both
therefore work in any store that Spark reaches, and commits are atomic.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.llm.hot_keys import join_copies
from shelfsight.llm.storage import save

# Fields of a record's header line by the version that the file declares.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "result", "checksum", "location", "offset", "file", "length"),
}
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Records in one WARC file: a reader holds one file in memory.
RECORDS_PER_FILE = 10_000
ROWS_PER_BATCH = 200

ARC_SCHEMA = ("key long, url string, ip string, date string, record_id string, head binary, "
              "payload binary, payload_digest string")


def _content(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Header lines and body of an HTTP message; without a status line all is body."""
    if not message.startswith(b"HTTP/"):
        return b"", message
    head, found, body = message.partition(b"\r\n\r\n")
    return head + found, body


def header(head: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*(.*?)\r?$", head)
    return found[1].decode("utf-8", "replace") if found else None


def arc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record after the version block.

    The first block names the version, which sets the fields of every header
    line.  Addresses may hold spaces, so fields are counted from the right.
    """
    at, fields = 0, None
    while at < len(data):
        end = data.find(b"\n", at)
        if end == at:  # the line that separates records
            at += 1
            continue
        if end < 0:
            raise ValueError("the archive ends within a header line")
        line = data[at:end].rstrip(b"\r")
        size = int(line.rsplit(b" ", 1)[-1])
        block = data[end + 1:end + 1 + size]
        if len(block) < size:
            raise ValueError(f"a record declares {size} bytes and has {len(block)}")
        if fields is None:
            version = block.split(b" ", 1)[0]
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown archive version {version!r}")
            fields = ARC_FIELDS[version]
        else:
            values = line.decode("utf-8", "replace").rsplit(" ", len(fields) - 1)
            yield dict(zip(fields, values)), block
        at = end + 1 + size


def read_arc(spark: SparkSession, path: str, key_header: str) -> DataFrame:
    """The records of all ARC files below ``path``, plain or gzipped.

    ``key`` is the whole number in the HTTP header ``key_header`` (null without
    one).  ``record_id`` is derived from the file name and the record's place,
    so a repeated conversion gives the same identifiers.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for name, data in zip(b["path"], b["content"]):
                rows = []
                for n, (fields, block) in enumerate(arc_records(_content(data))):
                    head, payload = split_http(block)
                    key = header(head, key_header)
                    rows.append((int(key) if key else None, fields["url"], fields["ip"], fields["date"],
                                 str(uuid.uuid5(uuid.NAMESPACE_URL, f"{name.rsplit('/', 1)[-1]}#{n}")),
                                 head, payload, payload_digest(payload)))
                    if len(rows) == ROWS_PER_BATCH:
                        yield _frame(rows)
                        rows = []
                yield _frame(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(read, ARC_SCHEMA)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [f.split()[0] for f in ARC_SCHEMA.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"key": "Int64"})


def warc_time(date: str) -> str:
    """14 digits as an ISO time; missing digits are those of the earliest moment."""
    d = date + "00000101000000"[len(date):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(row: dict) -> bytes:
    """One record without its closing blank lines: a revisit if ``row`` has ``refers_to``."""
    revisit = row["refers_to"] is not None
    block = row["head"] if revisit else row["head"] + row["payload"]
    fields = {"WARC-Type": "revisit" if revisit else "response",
              "WARC-Record-ID": f"<urn:uuid:{row['record_id']}>", "WARC-Date": warc_time(row["date"]),
              "WARC-Target-URI": row["url"], "WARC-IP-Address": row["ip"],
              "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
              "WARC-Block-Digest": f"sha1:{payload_digest(block)}"}
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:uuid:{row['refers_to']}>"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + block


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, key_header: str,
                least_bytes: int = 0) -> None:
    """Write the records of ``arc_path`` as gzipped WARC files to ``warc_path``.

    Of records with equal payloads of at least ``least_bytes``, the one with
    the smallest key (then record id) is a response and the others revisit it
    without repeating the payload.  Records without a key come last.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"record": [warc_record(r) for r in b.to_dict("records")]})

    records = read_arc(spark, arc_path, key_header)
    order = F.struct(F.col("key").isNull(), "key", "record_id")
    first = (records.where(F.octet_length("payload") >= least_bytes).groupBy("payload_digest")
             .agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("first"))
             .where("n > 1").select("payload_digest", F.col("first.record_id").alias("original")))
    other = (F.octet_length("payload") >= least_bytes) & (F.col("original") != F.col("record_id"))
    (records.join(first, "payload_digest", "left")
     .withColumn("refers_to", F.when(other, F.col("original")))
     .withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
     .mapInPandas(write, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(warc_path))


def warc_records(data: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of each record, by the lengths that the headers declare."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at) + 4
        head = data[at:end]
        size = int(header(head, "Content-Length"))
        if not head.startswith(b"WARC/") or data[end + size:end + size + 4] != b"\r\n\r\n":
            raise ValueError(f"no record of {size} bytes at {at}")
        yield head, data[end:end + size]
        at = end + size + 4


def read_warc(spark: SparkSession, path: str, key_header: str) -> DataFrame:
    """What the WARC files below ``path`` hold, one row a record.

    Returns ``key``, ``payload_bytes`` and ``payload_digest`` of the full
    payload, ``record_type`` and ``refers_to``, the key of the response that a
    revisit names, null where no file holds it.  Payloads that don't match their
    digest stop the job.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for data in b["content"]:
                rows = []
                for head, block in warc_records(_content(data)):
                    http, payload = split_http(block)
                    kind, digest = header(head, "WARC-Type"), header(head, "WARC-Payload-Digest")[5:]
                    if kind == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"damaged payload in {header(head, 'WARC-Record-ID')}")
                    size = len(payload) if kind == "response" else int(header(http, "Content-Length"))
                    key = header(http, key_header)
                    rows.append((int(key) if key else None, size, digest, kind,
                                 header(head, "WARC-Record-ID"), header(head, "WARC-Refers-To")))
                out = pd.DataFrame(rows, columns=["key", "payload_bytes", "payload_digest", "record_type",
                                                  "record_id", "original"])
                yield out.astype({"key": "Int64"})

    files = spark.read.format("binaryFile").load(path).select("content")
    records = save(files.mapInPandas(read, "key long, payload_bytes long, payload_digest string, "
                                           "record_type string, record_id string, original string"), "warc-records")
    responses, revisits = records.where("record_type = 'response'"), records.where("record_type <> 'response'")
    # Only revisits need the join, and one response may have very many.
    cited = revisits.groupBy("original").agg(F.count(F.lit(1)).alias("copies")).join(
        responses.select(F.col("record_id").alias("original"), F.col("key").alias("refers_to")), "original", "left")
    found = join_copies(revisits, save(cited, "revisited"), "original")
    return (responses.withColumn("refers_to", F.lit(None).cast("long")).unionByName(found)
            .drop("original", "record_id"))

"""Conversion of legacy ARC web archives to WARC.

An ARC file starts with a version block, whose last line names the fields of
every record's header line.  A record is such a line, as many bytes as it
declares, and a line feed.  WARC needs more than that holds: identifiers,
record types and digests are made here.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Payloads below this size are stored again instead of being referred to.
LEAST_SHARED_BYTES = 1000
RECORDS_PER_FILE = 2000
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The names of the fields by which both ARC versions are read.
URL, ADDRESS, DATE, KIND, LENGTH = "URL", "IP-address", "Archive-date", "Content-type", "Archive-length"


def arc_records(name: str, data: bytes) -> Iterator[dict]:
    """The records of one ARC file, plain or compressed by gzip, in order.

    Of a file that is cut off, the last record has what is left of it, and is
    left out when its header line is incomplete.
    """
    data = unpacked(data)
    line, at = _line(data, 0)
    if not line:
        return
    length = int(line.rsplit(b" ", 1)[1])
    about = data[at : at + length].split(b"\n")
    if len(about) < 3:
        return
    fields = about[1].decode("latin-1").rstrip("\r").split(" ")
    at += length
    while at < len(data):
        if data[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        start = at
        line, at = _line(data, at)
        if not line:
            return
        values = dict(zip(fields, line.decode("utf-8", "replace").rsplit(" ", len(fields) - 1)))
        body = data[at : at + int(values[LENGTH])]
        at += len(body)
        head, gap, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
        stamp = values[DATE].ljust(14, "0")
        yield {
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{start}')}>",
            "url": values[URL],
            "address": values[ADDRESS],
            "date": f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z",
            "kind": values[KIND],
            "http": head + gap,
            "payload": payload,
            "digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        }


def _line(data: bytes, at: int) -> tuple[bytes, int]:
    """The line that starts at ``at``, and where the next one does; empty when its end is missing."""
    end = data.find(b"\n", at)
    return (data[at:end].rstrip(b"\r"), end + 1) if end >= 0 else (b"", len(data))


def members(data: bytes) -> Iterator[bytes]:
    """What each gzip member of a file holds; of a member that is cut off, what is left."""
    at = memoryview(data)
    while len(at):
        reader = zlib.decompressobj(wbits=31)
        held, rest = reader.decompress(at), reader.flush()
        yield held + rest if rest else held
        at = at[len(at) - len(reader.unused_data) :]


def unpacked(data: bytes) -> bytes:
    return b"".join(members(data)) if data[:2] == b"\x1f\x8b" else bytes(data)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of every record of a WARC file; a gzip member of it holds one or more whole ones."""
    for part in members(data) if data[:2] == b"\x1f\x8b" else [data]:
        at = 0
        while at < len(part):
            end = part.index(b"\r\n\r\n", at)
            lines = part[at:end].decode("utf-8").split("\r\n")[1:]
            headers = dict(line.split(": ", 1) for line in lines)
            size = int(headers["Content-Length"])
            yield headers, part[end + 4 : end + 4 + size]
            at = end + 4 + size + len(RECORD_END)


_ARC_SCHEMA = "record_id string, url string, address string, date string, kind string, http binary, payload binary, digest string"
_WARC_SCHEMA = "record_id string, record_type string, refers_to string, url string, date string, http binary, payload binary, payload_bytes long, payload_digest string"


def _batches(rows: Iterator[dict], schema: pa.Schema, limit: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row["payload"] or b"")
        if size > limit:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    return pa.schema([(n, kinds[k]) for n, k in (c.split() for c in ddl.split(", "))])


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC files given as rows (name, content), as of Spark's ``binaryFile`` source."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = ((n.as_py(), c.as_py()) for b in batches for n, c in zip(b.column("name"), b.column("content")))
        yield from _batches((r for name, data in files if data for r in arc_records(name, data)), _arrow(_ARC_SCHEMA))

    return archives.select("name", "content").mapInArrow(run, _ARC_SCHEMA)


def write_warc(records: DataFrame, folder: str, prefer: str = "date") -> None:
    """Write ``records`` of ``read_arc`` as WARC files, each compressed by gzip, to the new folder ``folder``.

    Of records with equal payloads of LEAST_SHARED_BYTES or more, the one with
    the greatest ``prefer`` column (then record id) is a response and holds the
    payload; the others are revisits of it and keep only their HTTP headers.
    Spark writes the files itself, so any file system that it knows will do.
    """
    size = F.length("payload")
    large = records.where(size >= LEAST_SHARED_BYTES)
    shared = large.groupBy("digest").agg(F.max(F.struct(F.col(prefer).alias("rank"), "record_id", "url", "date")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    # Smaller payloads refer to nothing; a very common one would only make the join uneven.
    joined = large.join(shared.select("digest", "first"), "digest", "left")
    small = records.where((size < LEAST_SHARED_BYTES) | size.isNull())
    df = joined.unionByName(small.withColumn("first", F.lit(None).cast(joined.schema["first"].dataType)))
    revisit = F.col("first").isNotNull() & (size >= LEAST_SHARED_BYTES) & (F.col("first.record_id") != F.col("record_id"))
    df = df.withColumn("revisit", F.coalesce(revisit, F.lit(False)))
    block = F.when(F.col("revisit"), F.col("http")).otherwise(F.concat("http", "payload"))
    df = df.withColumn("block", block)

    def line(name: str, value: str | Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    original = F.concat(
        line("WARC-Profile", F.lit(REVISIT_PROFILE)), line("WARC-Refers-To", F.col("first.record_id")),
        line("WARC-Refers-To-Target-URI", F.col("first.url")), line("WARC-Refers-To-Date", F.col("first.date")),
    )
    kind = F.when(F.length("http") > 0, F.lit("application/http; msgtype=response")).otherwise(F.col("kind"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Target-URI", F.col("url")), line("WARC-Date", F.col("date")), line("WARC-IP-Address", F.col("address")),
        line("WARC-Payload-Digest", F.col("digest")), F.when(F.col("revisit"), original).otherwise(""), line("Content-Type", kind),
        line("Content-Length", F.length("block").cast("string")), F.lit("\r\n"),
    )
    # The text writer passes bytes through unchanged and ends each row as WARC ends a record.
    value = F.concat(F.encode(head, "UTF-8"), F.col("block")).cast("string").alias("value")
    df.select(value).write.options(lineSep=RECORD_END, maxRecordsPerFile=RECORDS_PER_FILE, compression="gzip").text(folder)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all WARC files in ``folder``.

    payload_bytes and payload_digest (hex) describe the full payload also
    where a revisit leaves it out, from its HTTP Content-Length and its digest.
    A stored payload that does not match its digest raises an error.
    """

    def row(headers: dict[str, str], block: bytes) -> dict:
        head, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        size = len(payload)
        if headers["WARC-Type"] == "revisit":
            fields = dict(x.split(b": ", 1) for x in head.split(b"\r\n")[1:])
            size, payload = int(fields.get(b"Content-Length", b"0")), None
        elif hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
        return {
            "record_id": headers["WARC-Record-ID"], "record_type": headers["WARC-Type"], "refers_to": headers.get("WARC-Refers-To"),
            "url": headers["WARC-Target-URI"], "date": headers["WARC-Date"], "http": head + gap, "payload": payload, "payload_bytes": size, "payload_digest": digest,
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (c.as_py() for b in batches for c in b.column("content"))
        yield from _batches((row(*r) for data in files for r in warc_records(data)), _arrow(_WARC_SCHEMA))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(run, _WARC_SCHEMA)

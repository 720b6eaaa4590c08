"""Web archives (WARC): writing records, reading them, and assembling captures.

A capture leaves several records: the response (or a revisit, where an earlier response had
the same payload), the request and metadata. ``assemble`` brings those together that name
each other as concurrent, one nested row for each capture.

Archives are gzip-compressed, as is usual for them, so one task reads a file from its start
and finds every record by its declared length. Payloads may hold anything, even other
archives, and no more than one record is in memory.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.components import components

VERSION = "WARC/1.1"
HTTP = "application/http"
CAPTURES = ("response", "revisit", "resource")
# Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 1000

RECORD_SCHEMA = """record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, content_type string, http_status int,
    payload binary, payload_bytes long, payload_digest string"""
# Records are handed on when so many bytes of payload have gathered.
_BATCH_BYTES = 8 << 20


def mark_revisits(pages: DataFrame, key: str, payload: str, least: int = REVISIT_BYTES) -> DataFrame:
    """``pages`` with ``payload_digest``, ``payload_bytes`` and ``first_key``.

    ``first_key`` is the largest key with an equal payload if that is another row's, so that
    this row revisits it; else null. Null payloads count as empty; payloads under ``least``
    bytes are never revisits. A payload that many rows share is counted up within each task
    first, and Spark splits its rows in the join.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = (pages.drop("payload_digest", "payload_bytes", "first_key")
            .withColumn("payload_digest", F.sha1(body)).withColumn("payload_bytes", F.octet_length(body).cast("long")))
    firsts = (rows.where(F.col("payload_bytes") >= least).groupBy("payload_digest", "payload_bytes")
              .agg(F.max(key).alias("first_key"), F.count("*").alias("n")).where("n > 1").drop("n"))
    joined = rows.join(firsts, ["payload_digest", "payload_bytes"], "left")
    return joined.withColumn("first_key", F.when(F.col("first_key") != F.col(key), F.col("first_key")))


def http_response(payload: Column, n_bytes: Column, with_body: Column) -> Column:
    """The HTTP message of a response; its header gives the length even where the body is left out."""
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    n_bytes.cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head, F.when(with_body, F.coalesce(payload.cast("string"), F.lit(""))).otherwise(""))


def record(record_type: Column, record_id: Column, content_type: Column, block: Column,
           **headers: Column) -> Column:
    """One WARC record. Further headers go by their names, as in WARC_Target_URI; nulls are left out.

    Line breaks within a header's value become spaces.
    """
    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n")),
                          F.lit(""))

    return F.concat(
        F.lit(f"{VERSION}\r\n"), line("WARC-Type", record_type), line("WARC-Record-ID", record_id),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        *(line(name.replace("_", "-"), value) for name, value in headers.items()),
        line("Content-Type", content_type), line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block)


def write_archives(records: DataFrame, path: str) -> None:
    """Write a column of records as archives, a file for each task, into a new folder."""
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _digest(value: str | None) -> str | None:
    """A labelled digest as bare lower-case hex; archives also write it in base 32."""
    if value is None:
        return None
    bare = value.rpartition(":")[2].strip()
    return base64.b32decode(bare.upper()).hex() if len(bare) == 32 and value.lower().startswith("sha1") else bare.lower()


def _parse(headers: list[tuple[str, str]], block: bytes, with_payload: bool) -> tuple:
    """One row of RECORD_SCHEMA."""
    first = dict(reversed(headers))
    kind, payload, status, length = first.get("warc-type"), block, None, None
    if first.get("content-type", "").startswith(HTTP):
        head, _, payload = block.partition(b"\r\n\r\n")
        lines = head.decode("latin-1").split("\r\n")
        words = lines[0].split()
        if lines[0].startswith("HTTP/") and len(words) > 1 and words[1].isdigit():
            status = int(words[1])
        sizes = [v for k, _, v in (x.partition(":") for x in lines[1:]) if k.strip().lower() == "content-length"]
        length = int(sizes[0]) if sizes and sizes[0].strip().isdigit() else None
    if kind == "revisit":
        digest, payload = _digest(first.get("warc-payload-digest")), None
    else:
        digest, length = hashlib.sha1(payload).hexdigest(), len(payload)
    return (first.get("warc-record-id"), kind, first.get("warc-target-uri"), first.get("warc-date"),
            [v for k, v in headers if k == "warc-concurrent-to"], first.get("warc-refers-to"),
            first.get("content-type"), status, payload if with_payload else None, length, digest)


def _records(lines: Iterator[bytes]) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Headers, with names in lower case, and block of each record in a sequence of lines."""
    for line in lines:
        if line in (b"\r", b""):
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record should begin here, not {line[:60]!r}; archives must be compressed")
        headers: list[tuple[str, str]] = []
        for line in lines:
            if line == b"\r":
                break
            name, colon, value = line.decode("utf-8", "replace").rstrip("\r").partition(":")
            if colon and name[:1] not in (" ", "\t"):
                headers.append((name.strip().lower(), value.strip()))
            elif headers:  # a folded line goes on with the value before it
                headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.decode('utf-8', 'replace').strip()}")
        left = int(dict(headers)["content-length"])
        parts: list[bytes] = []
        while left > 0:
            line = next(lines, None)
            if line is None:
                raise ValueError("an archive ends within a record")
            parts.append(line[:left])
            left -= len(line) + 1
            if left >= 0:
                parts.append(b"\n")
        yield headers, b"".join(parts)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of the compressed archives under ``path``, in the columns of RECORD_SCHEMA.

    The payload of a response is its HTTP body, that of other records their block; digests are
    bare hex SHA-1. A revisit has no payload, but digest and length of the one it stands for.
    Damaged archives raise an error.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (v.as_py() for b in batches for v in b.column(0))
        rows, size = [], 0
        for headers, block in _records(lines):
            rows.append(_parse(headers, block, with_payload))
            size += len(block) if with_payload else 1000
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = [part.split()[0] for part in RECORD_SCHEMA.split(",")]
    types = [pa.string()] * 4 + [pa.list_(pa.string()), pa.string(), pa.string(), pa.int32(), pa.binary(),
                                 pa.int64(), pa.string()]
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.col("value").cast("binary")).mapInArrow(parse, RECORD_SCHEMA)


def assemble(records: DataFrame) -> DataFrame:
    """One row for each capture: ``capture``, ``requests`` and ``metadata``, with all record columns.

    Records belong together if one names the other as concurrent, directly or through any number
    of records between them; a record may name several. Copies of a record count once. Captures
    without request or metadata have empty lists; requests and metadata without a capture give no row.
    """
    own = records.select(F.struct(*records.columns).alias("r"),
                         F.coalesce("record_id", F.get("concurrent_to", F.lit(0))).alias("node"))
    edges = own.select(F.col("node").alias("a"), F.explode("r.concurrent_to").alias("b"))
    together = own.join(components(edges), "node", "left").groupBy(F.coalesce("component", "node").alias("event"))

    def those(*kinds: str) -> Column:
        return F.array_distinct(F.collect_list(F.when(F.col("r.record_type").isin(*kinds), F.col("r"))))

    return (together.agg(those(*CAPTURES).alias("captures"), those("request").alias("requests"),
                         those("metadata").alias("metadata"))
            .select(F.explode("captures").alias("capture"), "requests", "metadata"))

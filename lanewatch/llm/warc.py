"""WARC archives: write pages as records, read archives, put segmented records together.

Payloads that occur more than once are stored once; the other records only refer
to that one. Long records are written in segments, and their HTTP bodies in chunks.
"""

from __future__ import annotations

import base64
import gzip
import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A new archive file starts before the last one can grow beyond this size, uncompressed.
ARCHIVE_BYTES = 128 << 20
_BREAK = b"\r\n\r\n"
_RECORD = "type string, id string, uri string, digest string, refers_to string, segment int, origin string, total long, block binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, name: str, uri: str | None, block: bytes, more: list[tuple[str, object]]) -> bytes:
    lines = [("WARC-Type", kind), ("WARC-Record-ID", f"<{name}>"), ("WARC-Date", "1970-01-01T00:00:00Z")]
    if uri:
        lines.append(("WARC-Target-URI", " ".join(uri.split())))
    lines += [*more, ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in lines).encode() + _BREAK + block


def page_records(name: str, uri: str | None, payload: bytes, refers_to: str | None, segment_bytes: int, chunk_bytes: int) -> list[bytes]:
    """The records of one page: a revisit, or a response with its continuations."""
    digest = [("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}")]
    if refers_to:
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + _BREAK
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return [_record("revisit", name, uri, head, [*digest, ("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", profile)])]
    chunks = (payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes))
    body = b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + _BREAK + body
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        return [_record("response", name, uri, block, digest)]
    out = [_record("response", name, uri, parts[0], [*digest, ("WARC-Segment-Number", 1)])]
    for i, part in enumerate(parts[1:], 2):
        more = [("WARC-Segment-Number", i), ("WARC-Segment-Origin-ID", f"<{name}>")]
        if i == len(parts):
            more.append(("WARC-Segment-Total-Length", len(block)))
        out.append(_record("continuation", f"{name}:{i}", uri, part, more))
    return out


def write_archives(
    pages: DataFrame, path: str, least: int = 0, segment_bytes: int = 32_768, chunk_bytes: int = 8_192, name: str = "urn:page:"
) -> None:
    """Write one record per page (columns page_id, url, html) to gzip archives in a new folder ``path``.

    Of equal payloads with at least ``least`` bytes, the page with the largest id is
    a response and the others are revisits that refer to it. A null html is an empty
    payload; a null url leaves out the address. Rows that share an id, or have none,
    get records of their own, told apart by a number before the id.
    """
    content = F.coalesce("html", F.lit("")).cast("binary")
    named = pages.select("page_id", "url", F.sha1(content).alias("sha1"), F.octet_length(content).alias("size"))
    last = named.where(F.col("size") >= least).groupBy("sha1", "size").agg(F.max("page_id").alias("last"), F.count("*").alias("n")) \
        .where("n > 1").select("sha1", "last")
    full = pages.select("page_id", "url", content.alias("payload"), F.sha1(content).alias("sha1"))
    shared = pages.groupBy(F.col("page_id").alias("shared_id")).agg(F.count("*").alias("n")).where("n > 1 or shared_id is null")
    linked = full.join(last, "sha1", "left").join(shared, F.col("page_id").eqNullSafe(F.col("shared_id")), "left").select(
        "page_id", "url", "payload",
        F.when((F.col("last") != F.col("page_id")) & (F.octet_length("payload") >= least), F.col("last")).alias("refers_to"),
        F.col("n").isNotNull().alias("shared"))

    def write(batches):
        task, row = TaskContext.get().partitionId(), 0
        for batch in batches:
            out: list[bytes] = []
            for page, url, payload, refers, shared in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                row += 1
                own = f"{name}{task}.{row}:{page}" if shared else f"{name}{page}"
                target = None if refers is None else f"{name}{refers}"
                out += page_records(own, url, payload, target, segment_bytes, chunk_bytes)
            yield pa.record_batch({"record": pa.array(out, pa.binary())})

    # Spark's text writer stores the bytes as they are and ends each record as the format asks.
    records = linked.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", _BREAK.decode()).option("compression", "gzip") \
        .option("maxRecordsPerFile", max(1, ARCHIVE_BYTES // segment_bytes)).text(path)


def parse_archive(data: bytes) -> list[tuple]:
    """All records of an archive, as tuples in the order of the reader's columns."""
    out, at = [], data.find(b"WARC/")
    while at >= 0:
        end = data.index(_BREAK, at)
        fields = {}
        for line in data[at:end].split(b"\r\n")[1:]:
            key, _, value = line.partition(b":")
            fields[key.strip().lower().decode()] = value.strip().decode("utf-8", "replace")
        start = end + len(_BREAK)
        stop = start + int(fields["content-length"])
        get = lambda key: fields[key].strip("<>") if key in fields else None
        number = lambda key: int(fields[key]) if key in fields else None
        out.append((get("warc-type"), get("warc-record-id"), get("warc-target-uri"), get("warc-payload-digest"), get("warc-refers-to"),
                    number("warc-segment-number"), get("warc-segment-origin-id"), number("warc-segment-total-length"), data[start:stop]))
        at = data.find(b"WARC/", stop)
    return out


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in folder ``path``, compressed with gzip or not, segments apart.

    A whole archive passes through one task, so keep archives well below its memory.
    """

    def read(batches):
        for batch in batches:
            for data in batch.column(0).to_pylist():
                records = parse_archive(gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data)
                for i in range(0, len(records), 1000):
                    part = zip(*records[i : i + 1000], strict=True)
                    types = [pa.string()] * 5 + [pa.int32(), pa.string(), pa.int64(), pa.binary()]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(part, types, strict=True)], [c.split()[0] for c in _RECORD.split(", ")])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, _RECORD)


def decode_http(block: bytes) -> tuple[bytes, int]:
    """Payload of an HTTP response, and the length that its head states (-1 if none)."""
    head, _, body = block.partition(_BREAK)
    fields = dict((k.strip().lower(), v.strip()) for k, _, v in (line.partition(b":") for line in head.split(b"\r\n")[1:]))
    if fields.get(b"transfer-encoding", b"").lower() == b"chunked":
        parts, at = [], 0
        while True:
            end = body.index(b"\r\n", at)
            size = int(body[at:end].split(b";")[0], 16)
            if not size:
                break
            parts.append(body[end + 2 : end + 2 + size])
            at = end + 4 + size
        body = b"".join(parts)
    return body, int(fields.get(b"content-length", -1))


def assemble(records: DataFrame) -> DataFrame:
    """Join segments to whole records and decode their payloads.

    Continuations are grouped by the record that they continue and put in order of
    their segment numbers. Returns type, id, uri, digest, refers_to, payload_bytes,
    payload (null for revisits) and complete: false if a segment is missing, the
    total length differs, the digest does not fit or the body cannot be decoded.
    """
    whole = records.where("segment is null").select("type", "id", "uri", "digest", "refers_to", F.lit(True).alias("complete"), "block")
    parts = records.where("segment is not null").groupBy(F.coalesce("origin", "id").alias("id")).agg(
        *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("type", "uri", "digest", "refers_to")),
        F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"))
    joined = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    ordered = F.transform("parts", lambda p: p["segment"]) == F.sequence(F.lit(1), F.size("parts"))
    parts = parts.withColumn("block", joined).select(
        F.coalesce("type", F.lit("continuation")).alias("type"), "id", "uri", "digest", "refers_to",
        F.coalesce(ordered & (F.octet_length("block") == F.col("total")), F.lit(False)).alias("complete"), "block")

    def decode(batches):
        for batch in batches:
            sizes, payloads, complete = [], [], []
            for kind, digest, whole, block in zip(*(batch.column(i).to_pylist() for i in (0, 3, 5, 6)), strict=True):
                try:
                    payload, stated = decode_http(block)
                except ValueError:
                    payload, stated, whole = b"", -1, False
                revisit = kind == "revisit"
                sizes.append(stated if revisit else len(payload))
                payloads.append(None if revisit else payload)
                complete.append(whole and (revisit or digest in (None, f"sha1:{payload_digest(payload)}")))
            yield pa.record_batch([*batch.columns[:5], pa.array(sizes, pa.int64()), pa.array(payloads, pa.binary()), pa.array(complete, pa.bool_())],
                                  ["type", "id", "uri", "digest", "refers_to", "payload_bytes", "payload", "complete"])

    return whole.union(parts).mapInArrow(
        decode, "type string, id string, uri string, digest string, refers_to string, payload_bytes long, payload binary, complete boolean")

"""Writing pages to web archives (WARC 1.1) and reading archives back.

Responses keep their HTTP head and chunked transfer framing. Large ones are cut into
segments: continuation records that name the first record as their origin. Archives are
gzip files written and read by Spark's text source, with the blank line that ends every
record as line separator, so any file system that Spark reaches will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Bytes of one segment and of one chunk of the transfer framing.
SEGMENT_BYTES, CHUNK_BYTES = 16_384, 4_096
#: Smaller payloads are stored again instead of being referred to.
MIN_REVISIT_BYTES = 1_000
VERSION, END = b"WARC/1.1\r\n", b"\r\n\r\n"
RECORD = ("record_id string, record_type string, origin_id string, segment int, total_length long, "
          "refers_to string, payload_digest string, uri string, block binary")


def write_archives(pages: DataFrame, path: str) -> None:
    """Store ``page_id``, ``url`` and ``html`` of every row as records under ``path``.

    Of equal payloads from MIN_REVISIT_BYTES on, the one with the largest ``page_id`` is a
    response and the others revisit it. Null html is an empty payload, a null url an empty
    address; rows without a ``page_id`` can't be referred to and are left out.
    """
    pages = pages.where(F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    last = (pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
            .agg(F.max("page_id").alias("last"), F.min("page_id").alias("first")).where("first < last"))
    pages = pages.join(last.drop("first"), "digest", "left").select(
        "page_id", "url", "digest", F.octet_length("html").alias("size"),
        F.when(F.col("last") != F.col("page_id"), F.col("last")).alias("refers_to"), F.encode("html", "utf-8").alias("html"))
    pages = pages.withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))
    records = pages.mapInArrow(_records, "record binary").select(F.col("record").cast("string").alias("value"))
    records.write.option("lineSep", END.decode()).option("compression", "gzip").text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives, segments still apart (columns as in RECORD)."""
    lines = (spark.read.option("lineSep", (END + VERSION).decode()).text(path)
             .select(F.col("value").cast("binary").alias("part")))
    return lines.mapInArrow(_parsed, RECORD)


def reassemble(records: DataFrame) -> DataFrame:
    """Whole responses and revisits: ``record_id``, ``record_type``, ``refers_to``, ``uri``,
    ``payload_digest``, ``declared_bytes`` (of the HTTP head), ``payload`` and ``complete``.

    Segments are grouped by their origin and put in order; equal ones count once, so copies
    of a segmented record give one row. ``complete`` is false where one is missing or occurs
    with different content, the total length differs, or the chunked framing is broken; the
    payload is then null.
    """
    whole = records.where("segment is null").select(
        "record_id", "record_type", "refers_to", "payload_digest", "uri", F.array("block").alias("blocks"),
        F.lit(None).cast("long").alias("total"), F.lit(True).alias("ordered"))
    part = F.struct("segment", "block")
    head = [F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("record_type", "refers_to", "payload_digest", "uri")]
    cut = (records.where("segment is not null")
           .groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
           .agg(*head, F.sort_array(F.collect_set(part)).alias("parts"), F.max("total_length").alias("total")))
    cut = cut.select("record_id", "record_type", "refers_to", "payload_digest", "uri",
                     F.col("parts.block").alias("blocks"), F.coalesce("total", F.lit(-1)).alias("total"),
                     (F.col("parts.segment") == F.sequence(F.lit(1), F.size("parts"))).alias("ordered"))
    return whole.union(cut).where("record_type in ('response', 'revisit')").mapInArrow(
        _payloads, "record_id string, record_type string, refers_to string, payload_digest string, uri string, "
                   "declared_bytes long, payload binary, complete boolean")


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out, held = [], 0
        for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "digest", "size", "refers_to", "html"))):
            for record in page_records(*row):
                out.append(record)
                held += len(record)
            if held > 32_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])
                out, held = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])


def page_records(page_id: int, url: str, digest: str, size: int, refers_to: int | None,
                 html: bytes | None) -> Iterator[bytes]:
    """The records of one page, without the blank line that ends each."""
    name = f"<urn:page:{page_id}>"
    uri = "".join(url.split()) or "urn:none"
    common = [f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head = f"HTTP/1.1 200 OK\r\nContent-Length: {size}\r\n\r\n".encode()
        yield _record("revisit", name, [*common, f"WARC-Refers-To: <urn:page:{refers_to}>"], head)
        return
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(html or b"")
    if len(block) <= SEGMENT_BYTES:
        yield _record("response", name, common, block)
        return
    for k, at in enumerate(range(0, len(block), SEGMENT_BYTES), 1):
        extra = [f"WARC-Segment-Number: {k}"]
        if at + SEGMENT_BYTES >= len(block):
            extra.append(f"WARC-Segment-Total-Length: {len(block)}")
        if k > 1:
            extra.append(f"WARC-Segment-Origin-ID: {name}")
        yield _record("response" if k == 1 else "continuation", name if k == 1 else f"<urn:page:{page_id}:{k}>",
                      [*(common if k == 1 else common[:1]), *extra], block[at:at + SEGMENT_BYTES])


def _record(kind: str, name: str, fields: list[str], block: bytes) -> bytes:
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: {name}", *fields, "Content-Type: application/http",
             f"Content-Length: {len(block)}"]
    return VERSION + "\r\n".join(lines).encode() + END + block


def chunked(data: bytes) -> bytes:
    """``data`` in HTTP chunks."""
    parts = [b"%x\r\n%b\r\n" % (len(data[a:a + CHUNK_BYTES]), data[a:a + CHUNK_BYTES])
             for a in range(0, len(data), CHUNK_BYTES)]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(data: bytes) -> bytes | None:
    """The data of HTTP chunks, or None if the framing is broken."""
    out, at = [], 0
    while True:
        line = data.find(b"\r\n", at)
        try:
            size = int(data[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            return None
        if size <= 0:
            return b"".join(out) if size == 0 else None
        part, at = data[line + 2:line + 2 + size], line + 4 + size
        if len(part) < size or data[at - 2:at] != b"\r\n":
            return None
        out.append(part)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the pieces between separators. A payload may hold the separator too:
    a piece shorter than its record says goes on with the next one. The reader can miss a
    separator that follows other line ends, so a piece may also hold several records."""
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("origin_id", pa.string()),
                        ("segment", pa.int32()), ("total_length", pa.int64()), ("refers_to", pa.string()),
                        ("payload_digest", pa.string()), ("uri", pa.string()), ("block", pa.binary())])
    held: bytes | None = None
    for batch in batches:
        rows = []
        for part in batch["part"].to_pylist():
            held = part.removeprefix(VERSION) if held is None else held + END + VERSION + part
            while held is not None:
                head, _, block = held.partition(END)
                fields = {k.strip().lower(): v.strip() for k, _, v in
                          (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n"))}
                size = int(fields.get("content-length", 0))
                if len(block) < size:
                    break
                number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
                rows.append({"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
                             "origin_id": fields.get("warc-segment-origin-id"), "segment": number and int(number),
                             "total_length": total and int(total), "refers_to": fields.get("warc-refers-to"),
                             "payload_digest": fields.get("warc-payload-digest"), "uri": fields.get("warc-target-uri"),
                             "block": block[:size]})
                more = block[size:]
                held = more.removeprefix(END + VERSION) if more.startswith(END + VERSION) else None
        yield pa.RecordBatch.from_pylist(rows, schema)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        declared, payloads, complete = [], [], []
        for kind, blocks, total, ordered in zip(*(batch[c].to_pylist() for c in ("record_type", "blocks", "total", "ordered"))):
            data = b"".join(blocks)
            head, _, body = data.partition(END)
            fields = dict(x.lower().split(b":", 1) for x in head.split(b"\r\n")[1:] if b":" in x)
            whole = bool(ordered) and total in (None, len(data))
            if kind == "response" and b"chunked" in fields.get(b"transfer-encoding", b""):
                body = unchunked(body)
            payloads.append(body if whole and kind == "response" else None)
            complete.append(whole and body is not None)
            size = fields.get(b"content-length", b"").strip()
            declared.append(int(size) if size.isdigit() else None)
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("record_id", "record_type", "refers_to", "payload_digest", "uri")),
             pa.array(declared, pa.int64()), pa.array(payloads, pa.binary()), pa.array(complete, pa.bool_())],
            ["record_id", "record_type", "refers_to", "payload_digest", "uri", "declared_bytes", "payload", "complete"])

"""Write pages to WARC archives and read them back.

Records with a repeated payload become revisits of one response.  Bodies use
chunked transfer framing, and records above a size limit are split into segments:
a first record and continuations that name it, which may land in other files.
Spark's text writer and binary reader move the files, so archives can be in any
store that Spark reaches and a lost task leaves no partial file behind.

Archives of web crawlers are read too: plain ones, and compressed ones with a gzip
member for each record.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordersmith.llm.tables import bounded
from ordersmith.session import checkpointed

#: Equal payloads of at least so many bytes are stored once.
REVISIT_BYTES = 1000
CHUNK_BYTES = 16_384
SEGMENT_BYTES = 32_768
#: Bounds the size of a file, which one task reads whole.
FILE_RECORDS = 1000
ID = "urn:page:"
#: Profile of revisits whose payload equals that of an earlier record.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Rows go back to Spark after so many bytes.
BATCH_BYTES = 8_000_000
FIELDS = ("page_id string, url string, record_type string, refers_to string, digest string, "
          "payload binary, payload_bytes long")
SEGMENTS = ("page_id string, url string, record_type string, digest string, block binary, "
            "origin string, number int, total long")


def _bytes(*parts: Column | str) -> Column:
    return F.concat(*[(F.lit(p) if isinstance(p, str) else p).cast("binary") for p in parts])


def _cut(data: Column, size: int) -> Column:
    """Pieces of at most ``size`` bytes; none for no bytes."""
    count = F.ceil(F.octet_length(data) / size).cast("int")
    return F.when(count > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0))),
        lambda i: F.substring(data, i * size + 1, F.lit(size)))).otherwise(F.array().cast("array<binary>"))


def _joined(pieces: Column) -> Column:
    return F.aggregate(pieces, F.lit("").cast("binary"), lambda done, x: F.concat(done, x))


def with_decisions(pages: DataFrame) -> DataFrame:
    """Add ``payload``, its SHA-1 ``digest`` and, for revisits, ``refers_to`` and ``refers_to_url``.

    Of equal payloads of ``REVISIT_BYTES`` or more, the one with the largest id is
    kept; repeated rows of that id are kept too.  A null page is an empty one.
    """
    pages = pages.withColumn("payload", F.coalesce("html", F.lit("")).cast("binary"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    repeated = checkpointed(
        pages.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
        .agg(F.count("*").alias("copies"), F.max(F.struct("page_id", "url")).alias("kept"))
        .where("copies > 1").select("digest", "kept"))
    other = ~F.col("page_id").eqNullSafe(F.col("kept.page_id"))
    return pages.join(bounded(repeated), "digest", "left").withColumns({
        "refers_to": F.when(other, F.col("kept.page_id")),
        "refers_to_url": F.when(other, F.col("kept.url"))}).drop("kept")


def write_archive(pages: DataFrame, path: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` as gzipped WARC files below ``path``.

    Revisits name the address and date of the record that they refer to, and its page
    in a field of their own, ``Refers-To-Page``.  A page without an address is listed
    under the id of its record.
    """
    now = F.lit(dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    rows = with_decisions(pages.select("page_id", "url", "html"))
    revisit = F.col("refers_to").isNotNull()
    chunks = F.transform(_cut(F.col("payload"), CHUNK_BYTES), lambda c: _bytes(
        F.hex(F.octet_length(c)), "\r\n", c, "\r\n"))
    block = F.when(revisit, _bytes("HTTP/1.1 200 OK\r\nContent-Length: ", F.octet_length(
        "payload").cast("string"), "\r\n\r\n")).otherwise(_bytes(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            "Transfer-Encoding: chunked\r\n\r\n", _joined(chunks), "0\r\n\r\n"))
    name = F.concat(F.lit(ID), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"),
                    F.monotonically_increasing_id().cast("string"))
    rows = rows.select("url", "refers_to", "refers_to_url", "digest", name.alias("id"), block.alias("block"))
    rows = rows.withColumn("total", F.octet_length("block"))
    rows = rows.select("*", F.posexplode(_cut(F.col("block"), SEGMENT_BYTES)).alias("at", "piece"))

    def line(field: str, value: Column, when: Column | None = None) -> Column:
        text = F.concat(F.lit(f"{field}: "), value.cast("string"), F.lit("\r\n"))
        return F.coalesce(text if when is None else F.when(when, text), F.lit(""))

    first, split = F.col("at") == 0, F.col("total") > SEGMENT_BYTES
    last = F.col("total") <= (F.col("at") + 1) * SEGMENT_BYTES
    kind = F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")

    def address(url: str) -> Column:
        return F.regexp_replace(url, r"[\r\n]", "")

    record = _bytes(
        "WARC/1.1\r\n", line("WARC-Type", kind),
        line("WARC-Record-ID", F.concat(F.lit("<"), "id", F.when(first, "").otherwise(
            F.concat(F.lit("#"), F.col("at") + 1)), F.lit(">"))),
        line("WARC-Date", now), line("WARC-Target-URI", F.coalesce(F.nullif(address("url"), F.lit("")), "id")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"), first),
        line("WARC-Profile", F.lit(SAME_PAYLOAD), first & revisit),
        line("WARC-Refers-To-Target-URI", address("refers_to_url"), first & revisit),
        line("WARC-Refers-To-Date", now, first & revisit),
        line("Refers-To-Page", F.col("refers_to"), first & revisit),
        line("Content-Type", F.lit("application/http;msgtype=response"), first),
        line("WARC-Segment-Number", F.col("at") + 1, split),
        line("WARC-Segment-Origin-ID", F.concat(F.lit("<"), "id", F.lit(">")), ~first),
        line("WARC-Segment-Total-Length", F.col("total"), split & last),
        line("Content-Length", F.octet_length("piece")), "\r\n", F.col("piece"))
    # The writer ends every row with the two empty lines that end a record.
    rows.select(record.cast("string").alias("value")).write.option("lineSep", "\r\n\r\n").option(
        "compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).option(
            "zlib.compress.level", "BEST_SPEED").text(path)


def opened(content: bytes) -> BinaryIO:
    """A WARC file as a stream, decompressed member by member if it is compressed."""
    stream = io.BytesIO(content)
    return gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, with names in lower case, and block of every record of a WARC file."""
    while line := stream.readline():
        if not line.strip():  # empty lines end a record
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with its version")
        fields, name = {}, ""
        while text := stream.readline().decode("utf-8", "replace").rstrip("\r\n"):
            if text[0] in " \t":  # the value goes on
                fields[name] += " " + text.strip()
            else:
                name, _, value = text.partition(":")
                name = name.lower()
                fields[name] = value.strip()
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError("the last record of a file is cut short")
        yield fields, block


def decode_body(block: bytes) -> bytes:
    """The body of an HTTP message, without chunked transfer framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    # Some crawlers remove the framing but keep the header field.
    if not re.search(rb"(?im)^transfer-encoding:\s*chunked", head) or not re.match(
            rb"[0-9A-Fa-f]+[ \t]*(;[^\r\n]*)?\r\n", body):
        return body
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def _page(name: str) -> str | None:
    """The page of a record written here; the record's own id for others."""
    name = name.strip("<>")
    return name.removeprefix(ID).split(":")[0] or None if name.startswith(ID) else name


def _sha1(fields: dict[str, str]) -> str | None:
    """The SHA-1 digest that a record names, in hex; crawlers write it in base 32."""
    kind, _, value = fields.get("warc-payload-digest", "").partition(":")
    if kind.lower() != "sha1":
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def _payload(block: bytes, named: str | None) -> tuple[str, bytes]:
    """Digest and body of a response; ``named`` may be that of the body with its framing."""
    payload = decode_body(block)
    digest = hashlib.sha1(payload).hexdigest()
    if named not in (None, digest, hashlib.sha1(block.partition(b"\r\n\r\n")[2]).hexdigest()):
        raise ValueError("a payload does not match its digest")
    return digest, payload


def _whole(fields: dict[str, str], block: bytes) -> tuple | None:
    if "warc-segment-number" in fields:
        return None
    kind, named = fields["warc-type"], _sha1(fields)
    url = fields.get("warc-target-uri", "").strip("<>")
    start = _page(fields["warc-record-id"]), None if url.startswith(ID) else url, kind
    if kind == "revisit":  # it only tells the length
        refers = fields.get("refers-to-page") or _page(fields.get("warc-refers-to", "")) or None
        size = re.search(rb"(?im)^content-length:\s*([0-9]+)", block)
        return *start, refers, named, None, size and int(size[1])
    digest, payload = _payload(block, None if "warc-truncated" in fields else named)
    return *start, None, digest, payload, len(payload)


def _segment(fields: dict[str, str], block: bytes) -> tuple | None:
    if "warc-segment-number" not in fields:
        return None
    origin = fields.get("warc-segment-origin-id", fields["warc-record-id"])
    url = fields.get("warc-target-uri", "").strip("<>")
    total = fields.get("warc-segment-total-length")
    return (_page(origin), None if url.startswith(ID) else url, fields["warc-type"], _sha1(fields), block,
            origin, int(fields["warc-segment-number"]), total and int(total))


def _rows(files: DataFrame, row_of, fields: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for content in batch.column("content"):
                for head, block in records(opened(content.as_py())):
                    http = head.get("content-type", "application/http").startswith("application/http")
                    if head["warc-type"] not in ("response", "revisit", "continuation") or not http:
                        continue
                    if row := row_of(head, block):
                        rows.append(row)
                        size += len(block)
                    if size > BATCH_BYTES:
                        yield _batch(rows, schema)
                        rows, size = [], 0
        if rows:
            yield _batch(rows, schema)
    return files.select("content").mapInArrow(parse, fields)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _reassemble(segments: pd.DataFrame) -> pd.DataFrame:
    segments = segments.sort_values("number")
    block = b"".join(segments["block"])
    if list(segments["number"]) != list(range(1, len(segments) + 1)) or \
            len(block) != segments["total"].iat[-1]:
        raise ValueError(f"segments of {segments['origin'].iat[0]} are missing")
    first = segments.iloc[:1]
    digest, payload = _payload(block, first["digest"].iat[0])
    return first[["page_id", "url", "record_type"]].assign(
        refers_to=None, digest=digest, payload=[payload], payload_bytes=len(payload))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every HTTP response and revisit in the WARC files below ``path``.

    Returns ``page_id`` (in archives written elsewhere, the record's id), ``url``,
    ``record_type``, ``refers_to``, ``digest`` (SHA-1 in hex), ``payload`` (null for
    revisits) and ``payload_bytes``.  Missing segments, records cut short and payloads
    that do not match their digest are errors.  Requests, notes on the crawl and
    responses of other protocols are skipped.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{gz,warc}").load(path)
    return _rows(files, _whole, FIELDS).unionAll(
        _rows(files, _segment, SEGMENTS).groupBy("origin").applyInPandas(_reassemble, FIELDS))

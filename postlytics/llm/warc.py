"""Write pages as WARC archives and read them back, long records in segments.

The writer frames each payload as a chunked HTTP response, cuts long records into
continuation segments, and writes a page whose payload another page already has as a revisit.
The reader groups segments by the record they continue, orders them by segment number,
checks the total length, and takes the chunk framing off.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Records with a longer block go on in continuation records.
SEGMENT_BYTES = 32_768
CHUNK_BYTES = 16_384
#: A new archive file starts after so many records.
FILE_RECORDS = 20_000

_END = "\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    digest = F.sha1(payload)
    five = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*five), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _bytes(text: str | Column) -> Column:
    return (F.lit(text) if isinstance(text, str) else text).cast("binary")


def _cut(data: Column, size: int) -> Column:
    """The pieces of at most ``size`` bytes of binary data, in order; none of empty data."""
    starts = F.when(F.length(data) > 0, F.sequence(F.lit(1), F.length(data), F.lit(size))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: data.substr(at, F.lit(size)))


def _join(parts: Column) -> Column:
    """Binary pieces end to end."""
    return F.unhex(F.array_join(F.transform(parts, F.hex), ""))


def _record(kind: Column | str, uri: Column, block: Column, extra: list[Column]) -> Column:
    """A record without the empty lines that end it.  Null headers are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = F.concat_ws(_END, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: <"), uri, F.lit(">")),
                        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
                        *extra, F.concat(F.lit("Content-Length: "), F.length(block).cast("string")), F.lit(_END))
    return F.concat(_bytes(lines), block)


def write_archive(pages: DataFrame, path: str, key: str = "page_id", payload: str = "html", url: str = "url",
                  revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one response or revisit per page to gzipped WARC files in ``path``.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the smallest
    ``key`` is the response.  Null payloads are empty; of rows with equal keys one is written; rows without a key are left out.
    """
    rows = pages.where(F.col(key).isNotNull()).select(
        F.col(key).cast("string").alias("_key"), F.col(key).alias("_id"), F.coalesce(F.col(payload), F.lit("")).alias("_text"),
        F.regexp_replace(F.col(url).cast("string"), r"[\r\n]", "").alias("_url"))
    prints = rows.where(F.octet_length("_text") >= revisit_bytes).select("_id", F.sha2("_text", 256).alias("_sha"))
    first = prints.groupBy("_sha").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last")).where("_first < _last")
    again = prints.join(first, "_sha").where("_id > _first").groupBy(F.col("_id").alias("_again")).agg(F.min("_first").alias("_first"))
    rows = rows.join(again, F.col("_id") == F.col("_again"), "left").dropDuplicates(["_id"])

    uri = F.concat(F.lit("urn:page:"), F.col("_key"))
    first_uri = F.concat(F.lit("urn:page:"), F.col("_first").cast("string"))
    chunks = F.transform(_cut(_bytes(F.col("_text")), CHUNK_BYTES), lambda c: F.concat(
        _bytes(F.concat(F.lower(F.hex(F.length(c))), F.lit(_END))), c, _bytes(_END)))
    body = F.when(F.col("_first").isNull(), F.concat(_bytes(_HTTP), _join(chunks), _bytes("0\r\n\r\n"))).otherwise(_bytes(_HTTP))
    rows = rows.withColumns({"_digest": payload_digest(F.col("_text")), "_block": body})
    rows = rows.withColumn("_size", F.length("_block")).select("*", F.posexplode(_cut(F.col("_block"), segment_bytes)).alias("_n", "_part"))

    def header(name: str, value: Column, when: Column) -> Column:
        return F.when(when, F.concat(F.lit(f"{name}: "), value))

    start, revisit, segmented = F.col("_n") == 0, F.col("_first").isNotNull(), F.col("_size") > segment_bytes
    number = (F.col("_n") + 1).cast("string")
    record = _record(
        F.when(~start, "continuation").when(revisit, "revisit").otherwise("response"),
        F.when(start, uri).otherwise(F.concat(uri, F.lit(":"), number)), F.col("_part"), [
            header("WARC-Target-URI", F.col("_url"), start),
            header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("_digest")), start),
            header("WARC-Profile", F.lit(_PROFILE), start & revisit),
            header("WARC-Refers-To", F.concat(F.lit("<"), first_uri, F.lit(">")), start & revisit),
            header("Content-Type", F.lit("application/http;msgtype=response"), start),
            header("WARC-Segment-Number", number, segmented),
            header("WARC-Segment-Origin-ID", F.concat(F.lit("<"), uri, F.lit(">")), ~start),
            header("WARC-Segment-Total-Length", F.col("_size").cast("string"), ~start & (F.col("_n") == F.floor((F.col("_size") - 1) / segment_bytes)))])
    (rows.select(record.cast("string").alias("value")).write
     .options(lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=FILE_RECORDS).text(path))


def _records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a gzipped archive file."""
    data = bytearray()
    while archive:
        member = zlib.decompressobj(31)
        data += member.decompress(archive)
        archive = member.unused_data
    view, at = bytes(data), 0
    while at < len(view):
        end = view.index(b"\r\n\r\n", at)
        lines = view[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        size = int(headers["content-length"])
        yield headers, view[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def http_payload(block: bytes) -> bytes | None:
    """The payload of an HTTP response, without chunk framing; null where the framing is broken."""
    head, _, body = block.partition(b"\r\n\r\n")
    if not re.search(rb"(?im)^transfer-encoding:\s*chunked\s*$", head.replace(b"\r", b"")):
        return body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            size = -1
        if size == 0:
            return b"".join(parts)
        if size < 0 or body[end + 2 + size:end + 4 + size] != b"\r\n":
            return None
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


_COLUMNS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()),
                      ("segment", pa.int32()), ("total", pa.int64()), ("data", pa.binary())])


def _parse(segmented: bool):
    """Read archive files; yield either whole records with their payload, or the segments of the others."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for h, block in _records(archive.as_py()):
                    if ("warc-segment-number" in h) != segmented or h["warc-type"] not in ("response", "revisit", "continuation"):
                        continue
                    data = block if segmented else http_payload(block) if h["warc-type"] == "response" else None
                    rows.append((h.get("warc-segment-origin-id", h["warc-record-id"]).strip("<>"), h["warc-type"],
                                 h.get("warc-refers-to", "").strip("<>") or None, h.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                                 int(h.get("warc-segment-number", 1)), int(h.get("warc-segment-total-length", 0)) or None, data))
                    held += len(block)
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _COLUMNS)], schema=_COLUMNS)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _COLUMNS)], schema=_COLUMNS)

    return read


def _assemble(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Join ordered segments; null if one is missing or the total length differs."""
    for segments, totals in batches:
        found = []
        for parts, total in zip(segments.to_pylist(), totals.to_pylist()):
            whole = b"".join(p["data"] for p in parts)
            complete = [p["segment"] for p in parts] == list(range(1, len(parts) + 1)) and len(whole) == total
            found.append(http_payload(whole) if complete else None)
        yield pa.array(found, pa.binary())


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per response or revisit: ``record_id``, ``record_type``, ``refers_to``, ``digest`` and ``payload``.

    Revisits have no payload of their own.  A response whose segments are incomplete, or don't add up
    to the stated length, has a null payload.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    columns = "record_id string, record_type string, refers_to string, digest string, segment int, total bigint, data binary"
    whole = files.mapInArrow(_parse(False), columns).select("record_id", "record_type", "refers_to", "digest", F.col("data").alias("payload"))
    parts = files.mapInArrow(_parse(True), columns).groupBy("record_id").agg(
        F.max(F.when(F.col("segment") == 1, F.col("record_type"))).alias("record_type"), F.max("refers_to").alias("refers_to"),
        F.max("digest").alias("digest"), F.max("total").alias("_total"), F.sort_array(F.collect_set(F.struct("segment", "data"))).alias("_parts"))
    return whole.unionByName(parts.withColumn("payload", F.arrow_udf(_assemble, "binary")("_parts", "_total")).drop("_parts", "_total"))

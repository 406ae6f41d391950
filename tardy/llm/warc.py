"""WARC archives in which every payload is stored once.

Headers are shuffled by payload digest to find, for each different payload, the capture with the
smallest id. That one is written as a ``response``; the others become ``revisit`` records that refer to
it and hold no payload. Reading joins revisits to their responses again.

Archives are gzip files written by Spark's text writer: a record ends with two line breaks, which is the
writer's line separator.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
#: Most records in one archive, which is read by one task.
RECORDS_PER_FILE = 10_000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COLUMNS = ("record_id string, record_type string, capture_id string, url string, refers_to string, "
            "payload_digest string, payload_bytes long, payload binary")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: every five hexadecimal digits make four characters."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + i, 5), 16, 32), 4, "0") for i in range(0, 40, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def revisits(captures: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``(id, digest, original)`` of captures whose payload an earlier id already has.

    ``captures`` has ``id``, ``digest`` and ``size``. Payloads under ``min_bytes`` are never revisits.
    """
    large = captures.where(F.col("size") >= min_bytes)
    first = large.groupBy("digest").agg(F.min("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    return large.join(first, "digest").where("id <> original").select("id", "digest", "original").distinct()


def _uuid(capture: Column, digest: Column) -> Column:
    h = F.md5(F.concat_ws("/", capture.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                   min_bytes: int = 0) -> None:
    """Writes a record for every row of ``pages`` to new archives in ``path``; a null body counts as empty.

    Control characters are left out of URLs. Rows that repeat an id with the same body are written alike; those
    with another body are captures of their own.
    """
    body = F.coalesce(body_col, F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(url_col, r"\p{Cntrl}", "").alias("url"), body.alias("body"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("body").cast("binary")), "size": F.octet_length("body")})
    rows = rows.join(revisits(rows.select("id", "digest", "size"), min_bytes), ["id", "digest"], "left")
    again = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(END))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        line("WARC-Record-ID", _uuid(F.col("id"), F.col("digest"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("url")), line("Capture-ID", F.col("id").cast("string")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Refers-To", F.when(again, _uuid(F.col("original"), F.col("digest")))),
        line("WARC-Profile", F.when(again, F.lit(_PROFILE))),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(again, 0).otherwise(F.col("size")), F.lit(END))
    record = F.concat(header, http, F.when(again, "").otherwise(F.col("body")))
    (rows.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record, plain or gzip, one member or many."""
    data = io.BytesIO()
    if archive[:2] == b"\x1f\x8b":
        while archive:
            member = zlib.decompressobj(31)
            data.write(member.decompress(archive))
            archive = member.unused_data
        archive = data.getvalue()
    at = 0
    while (end := archive.find(b"\r\n\r\n", at)) >= 0:
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        size = int(fields.get("content-length", 0))
        yield fields, archive[end + 4:end + 4 + size]
        at = end + 4 + size + 4


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """The response and revisit records of all archives in ``path``.

    Digest and size are those of the payload that was read; a revisit has its header's digest and no size.
    One task reads a whole archive, so archives should stay well under its memory.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for fields, block in _records(archive.as_py()):
                    kind = fields.get("warc-type")
                    if kind not in ("response", "revisit"):
                        continue
                    payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
                    digest = fields.get("warc-payload-digest", "").rpartition(":")[2] if payload is None \
                        else base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    rows.append((fields.get("warc-record-id"), kind, fields.get("capture-id"), fields.get("warc-target-uri"),
                                 fields.get("warc-refers-to"), digest, None if payload is None else len(payload),
                                 payload if with_payload else None))
                types = [pa.string()] * 6 + [pa.int64(), pa.binary()]
                names = [c.split()[0] for c in _COLUMNS.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, types)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, _COLUMNS)


def resolved(records: DataFrame) -> DataFrame:
    """``records`` where revisits carry the size and payload of the response they refer to, and its capture
    as ``original``; both stay null if that response is missing."""
    response = records.where("record_type = 'response'").select(
        F.col("record_id").alias("of"), F.col("capture_id").alias("original"), F.col("payload_bytes").alias("size"),
        F.col("payload").alias("body")).dropDuplicates(["of"])
    joined = records.join(response, F.col("refers_to") == F.col("of"), "left")
    return joined.withColumns({"payload_bytes": F.coalesce("payload_bytes", "size"), "payload": F.coalesce("payload", "body")}).drop("of", "size", "body")

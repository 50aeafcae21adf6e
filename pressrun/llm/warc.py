"""Write page captures as WARC archives and assemble them again.

A capture is stored as three records: the request, the response and metadata
about them.  The first and last name the response in ``WARC-Concurrent-To``, and
reading joins the three into one nested row.  A page whose content was already
stored is written as a ``revisit`` record, which refers to the first response
instead of repeating its content.

Archives are written by Spark's text writer, so they can go to any store that
Spark reaches: every record is one value and the blank lines that end a record
are the separator.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n\r\n"
_BASE16_TO_32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
_BATCH_BYTES = 8 << 20

RECORD = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
          "date string, content string, payload_bytes long, payload_digest string, intact boolean")


def payload_digest(text: Column) -> Column:
    """Base32 SHA-1 of a text's UTF-8 bytes."""
    digest = F.sha1(F.encode(text, "UTF-8"))
    parts = [F.lpad(F.conv(F.substring(digest, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), *_BASE16_TO_32)


def _record(kind: str, headers: list[tuple[str, Column]], content_type: str, block: Column) -> Column:
    """A record without its final separator; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]", " ")) for name, value in headers]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), *lines,
                       F.lit(f"Content-Type: {content_type}"),
                       F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(_END), block))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = 0, records_per_file: int = 100_000) -> None:
    """Write every page as a request, a response or revisit, and a metadata record.

    Among pages with equal content of at least ``min_revisit_bytes`` bytes the
    one with the smallest id is the response and the others revisit it; of rows
    that share that id, one is.  Null content is empty, and a null id comes last.
    Other columns are ignored.
    """
    page = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
                        F.monotonically_increasing_id().alias("row"))
    page = page.withColumn("digest", payload_digest(F.col("html")))
    order = F.struct(F.col("id").isNull().alias("unknown"), F.col("id").alias("id"), F.col("row").alias("row"))
    first = (page.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
             .select("digest", "first"))
    joined = page.join(first, "digest", "left")

    def name(ident: Column, row: Column, part: str) -> Column:
        return F.concat(F.lit(f"<urn:capture:{part}:"), F.url_encode(F.coalesce(ident.cast("string"), F.lit(""))),
                        F.lit(":"), row.cast("string"), F.lit(">"))

    response = name(F.col("id"), F.col("row"), "response")
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    common = [("WARC-Date", now), ("WARC-Target-URI", F.col("url"))]
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(_END))
    revisits = F.col("first").isNotNull() & (F.col("first.row") != F.col("row"))
    stored = F.when(revisits, _record(
        "revisit", [("WARC-Record-ID", response), *common, digest,
                    ("WARC-Refers-To", name(F.col("first.id"), F.col("first.row"), "response")),
                    ("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))],
        "application/http;msgtype=response", http)).otherwise(_record(
            "response", [("WARC-Record-ID", response), *common, digest],
            "application/http;msgtype=response", F.concat(http, F.col("html"))))
    asked = _record("request", [("WARC-Record-ID", name(F.col("id"), F.col("row"), "request")), *common,
                                ("WARC-Concurrent-To", response)], "application/http;msgtype=request",
                    F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1" + _END)))
    about = _record("metadata", [("WARC-Record-ID", name(F.col("id"), F.col("row"), "metadata")), *common,
                                 ("WARC-Concurrent-To", response)], "application/warc-fields",
                    F.concat(F.lit("pageId: "), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit("\r\n")))
    (joined.select(F.explode(F.array(asked, stored, about)).alias("value"))
     .write.option("lineSep", _END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def _parse(archive: io.BufferedIOBase, with_payload: bool) -> Iterator[dict]:
    while line := archive.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            key, _, value = line.decode("utf-8").partition(":")
            headers[key.lower()] = value.strip()
        block = archive.read(int(headers["content-length"]))
        kind, digest = headers["warc-type"], headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        row = {"record_id": headers["warc-record-id"], "record_type": kind,
               "concurrent_to": headers.get("warc-concurrent-to"), "refers_to": headers.get("warc-refers-to"),
               "target_uri": headers.get("warc-target-uri"), "date": headers.get("warc-date")}
        if kind == "response":
            payload = block.partition(b"\r\n\r\n")[2]
            actual = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            row |= {"payload_bytes": len(payload), "payload_digest": actual, "intact": actual == digest,
                    "content": payload.decode("utf-8", "replace") if with_payload else None}
        elif kind == "revisit":
            fields = dict(x.split(": ", 1) for x in block.decode("utf-8").split("\r\n") if ": " in x)
            row |= {"payload_bytes": int(fields["Content-Length"]), "payload_digest": digest}
        else:
            row["content"] = block.decode("utf-8", "replace")
        yield row


def read_records(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder``.

    ``payload_bytes`` and ``payload_digest`` of a response are computed from the
    payload read, and ``intact`` tells whether they agree with what was written;
    a revisit has those of the response it refers to.  Archives are decompressed
    record by record.
    """
    schema = spark.createDataFrame([], RECORD).schema
    names = schema.names

    def records(batches):
        arrow = pa.schema([(f.name, {"long": pa.int64(), "boolean": pa.bool_()}.get(
            f.dataType.typeName(), pa.string())) for f in schema])
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in _parse(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer())), with_payload):
                    rows.append({name: row.get(name) for name in names})
                    size += 500 + len(row.get("content") or "")
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInArrow(records, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``request``, ``response`` and ``metadata``.

    Records meet by the response's id, which the others name as concurrent.  A
    part that is missing is null, also when only the response is.
    """
    whole = F.struct(*[c for c in records.columns if c != "concurrent_to"])

    def part(*kinds: str) -> Column:
        return F.max(F.when(F.col("record_type").isin(*kinds), whole))

    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(part("request").alias("request"), part("response", "revisit").alias("response"),
                 part("metadata").alias("metadata")))


def captured_id(record_id: Column) -> Column:
    """The page id within a record id written by :func:`write_archives`; null for a page without one."""
    return F.nullif(F.url_decode(F.split_part(record_id, F.lit(":"), F.lit(4))), F.lit(""))

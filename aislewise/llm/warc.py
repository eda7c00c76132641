"""WARC archives of pages in which equal payloads are stored once.

Headers are shuffled by payload digest to find, for each payload, the record
that keeps it. Records with the same payload become revisits that refer to it.
All records are written with fresh headers by Spark's text writer, as gzip files
of whole records, and can be read back by ``read_archives`` or any WARC reader.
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

from aislewise.operators.lookup import small_side
from aislewise.session import scratch_dir

RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
RECORD_END = "\r\n\r\n"
#: Records in one archive file, which is read back as a whole.
RECORDS_PER_FILE = 5000
HEX32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32: each 10 hexadecimal
    digits are 8 of base32."""
    digits = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), HEX32, BASE32)


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """page_id, digest and refers_to for the payloads of pages (page_id, html) that
    another page keeps: of equal payloads of at least ``min_bytes`` the one with the
    largest page_id."""
    html = F.coalesce("html", F.lit(""))
    headers = pages.filter(F.col("page_id").isNotNull() & (F.octet_length(html) >= min_bytes)).select("page_id", payload_digest(html).alias("digest"))
    kept = headers.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).filter("least < refers_to").drop("least")
    return headers.join(small_side(kept), "digest").filter("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Writes a record for every row of ``pages`` (integer page_id, url, html) to
    gzip files in the new folder ``path``.

    A NULL html is an empty payload. White space and control characters in a url
    are percent-encoded; a NULL url has no header. Rows without page_id are
    responses. Rows that share a page_id and a payload are written alike. Other
    columns are ignored. An empty table gives an empty archive.
    """
    found = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    # A page that was fetched again has several payloads, each with its own record.
    found = found.withColumn("digest", payload_digest(F.col("html"))).join(small_side(resolve_revisits(found, min_bytes)), ["page_id", "digest"], "left")
    revisit = F.col("refers_to").isNotNull()
    uri = lambda name: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(name).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html"), F.lit(RECORD_END))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    url = F.col("url")
    for code in [*range(33), 127]:
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.when(revisit, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit("WARC-Record-ID: "), uri("page_id")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), uri("refers_to"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"), F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    records = found.select(F.concat(header, F.lit(RECORD_END), block).alias("value"))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    return {name.lower(): value.strip() for name, _, value in (x.decode().partition(":") for x in lines)}


def _page_id(uri: str | None) -> int | None:
    digits = (uri or "").removeprefix("<urn:page:").rstrip(">")
    return int(digits) if digits else None


def parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of an archive, read one at a time. A response's digest and
    length are taken from its payload; a revisit's are those in its headers."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        header = _headers(stream)
        block = io.BytesIO(stream.read(int(header["content-length"])))
        http = _headers(block)
        response = header["warc-type"] == "response"
        payload = block.read() if response else None
        yield {
            "page_id": _page_id(header["warc-record-id"]), "url": header.get("warc-target-uri"),
            "record_type": header["warc-type"], "refers_to": _page_id(header.get("warc-refers-to")),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode() if response else header["warc-payload-digest"].removeprefix("sha1:"),
            "payload_bytes": len(payload) if response else int(http["content-length"]), "payload": payload,
        }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each record of the archives in ``path``; without ``payloads``
    that column is left out."""
    columns = [x for x in RECORD_SCHEMA.split(", ") if payloads or x != "payload binary"]
    names = [x.split()[0] for x in columns]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n, types[x.split()[1]]) for n, x in zip(names, columns)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                with gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())) as stream:
                    for record in parse_records(stream):
                        rows.append({n: record[n] for n in names})
                        held += len(record["payload"] or b"") if payloads else 0
                        if len(rows) == 2000 or held > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(read, ", ".join(columns))


def archive_records_query(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all ``pages`` under the shared checkpoint folder and returns the
    records as read back."""
    path = scratch_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"), path)
    return read_archives(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

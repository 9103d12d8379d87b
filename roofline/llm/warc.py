"""Write page captures as WARC archives and replace repeated payloads by revisit records.

Only record headers are shuffled by payload digest to find each payload's original;
the archive is then written anew, with repeated payloads left out and fresh headers
that point to the original. Archives are gzip files that Spark writes and reads, so
they may lie wherever the session can reach.
"""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from collections.abc import Iterator
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.llm.words import raw_texts

EOL = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = f"HTTP/1.1 200 OK{EOL}Content-Type: text/html; charset=utf-8{EOL}{EOL}"
RECORDS_PER_FILE = 5000
ROWS_AT_ONCE = 500

RECORD = {
    "page_id": pa.int64(),
    "record_type": pa.string(),
    "url": pa.string(),
    "date": pa.string(),
    "payload_digest": pa.string(),
    "payload_bytes": pa.int64(),
    "refers_to": pa.int64(),
    "payload": pa.binary(),
}
RECORD_KIND = (
    "page_id long, record_type string, url string, date string, payload_digest string, payload_bytes long,"
    " refers_to long, payload binary"
)


def digest(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1 of a text column's UTF-8 bytes."""

    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([b32encode(hashlib.sha1(raw or b"").digest()).decode() for raw in raw_texts(column)], pa.string())

    return F.arrow_udf(batches, "string")(payload)


def write_archive(records: DataFrame, path: str) -> None:
    """Write ``records`` (the columns that ``read_archive`` gives, payload as text) as WARC files in folder ``path``.

    A revisit keeps its HTTP head and leaves the payload out. Line breaks in a URL are
    escaped; a missing URL or date leaves its header out.
    """
    head = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(EOL)), F.lit(""))
    urn = lambda page_id: F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))
    body = F.concat(F.lit(HTTP_HEAD), F.when(F.col("record_type") == "revisit", "").otherwise(F.coalesce("payload", F.lit(""))))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(f"WARC/1.1{EOL}"),
        head("WARC-Type", F.col("record_type")),
        head("WARC-Record-ID", urn(F.col("page_id"))),
        head("WARC-Target-URI", url),
        head("WARC-Date", F.col("date")),
        head("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        head("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        head("WARC-Refers-To", urn(F.col("refers_to"))),
        head("WARC-Profile", F.when(F.col("record_type") == "revisit", SAME_PAYLOAD)),
        head("Content-Type", F.lit("application/http; msgtype=response")),
        head("Content-Length", F.octet_length("body").cast("string")),
        F.lit(EOL),
        "body",
    )
    records.withColumn("body", body).select(record.alias("value")).write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(
        path, compression="gzip", lineSep=EOL + EOL
    )


def parse(archive: bytes) -> Iterator[dict]:
    """The records of one gzip-compressed WARC file, in order."""
    with gzip.GzipFile(fileobj=BytesIO(archive)) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            heads = {}
            while (line := file.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                heads[name.lower()] = value
            content = file.read(int(heads["content-length"]))
            of = lambda name: int(heads[name][len("<urn:page:") : -1]) if name in heads else None
            length = heads.get("warc-payload-length")
            payload = content.partition(b"\r\n\r\n")[2]
            yield {
                "page_id": of("warc-record-id"),
                "record_type": heads["warc-type"],
                "url": heads.get("warc-target-uri"),
                "date": heads.get("warc-date"),
                "payload_digest": heads["warc-payload-digest"].removeprefix("sha1:"),
                "payload_bytes": int(length) if length else len(payload),
                "refers_to": of("warc-refers-to"),
                "payload": payload,
            }


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row per record of the WARC files in folder ``path``; without ``payloads`` that column is NULL."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        flush = lambda: pa.RecordBatch.from_pylist(rows, pa.schema(list(RECORD.items())))
        for batch in batches:
            for content in batch.column(0):
                for record in parse(content.as_py()):
                    rows.append(record if payloads else record | {"payload": None})
                    if len(rows) == ROWS_AT_ONCE:
                        yield flush()
                        rows = []
        yield flush()

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(read, RECORD_KIND)


def archive_pages(pages: DataFrame, path: str, date: str) -> None:
    """Write each page (page_id, url, html) as a response record captured at ``date``.

    A missing html is an empty payload. Repeated rows give repeated records.
    """
    html = F.coalesce("html", F.lit(""))
    write_archive(
        pages.select(
            F.col("page_id").cast("long").alias("page_id"),
            F.lit("response").alias("record_type"),
            "url",
            F.lit(date).alias("date"),
            digest(html).alias("payload_digest"),
            F.octet_length(html).cast("long").alias("payload_bytes"),
            F.lit(None).cast("long").alias("refers_to"),
            html.alias("payload"),
        ),
        path,
    )


def resolve_revisits(spark: SparkSession, source: str, target: str, min_bytes: int = 0) -> None:
    """Write the archive in ``source`` anew to ``target``, each payload once.

    Of records with equal payloads of at least ``min_bytes`` bytes, the one with the
    largest page_id is the response and the others are revisits that refer to it.
    Records repeated under that page_id all stay responses.
    """
    heads = read_archive(spark, source, payloads=False).where(F.col("payload_bytes") >= min_bytes)
    originals = heads.groupBy("payload_digest").agg(F.max("page_id").alias("original"))
    revisits = (
        heads.select("page_id", "payload_digest")
        .join(originals, "payload_digest")
        .where("page_id < original")
        .select("page_id", "payload_digest", "original")
        .distinct()
    )
    records = read_archive(spark, source).drop("refers_to", "record_type").join(revisits, ["page_id", "payload_digest"], "left")
    write_archive(
        records.withColumn("record_type", F.when(F.col("original").isNull(), "response").otherwise("revisit"))
        .withColumn("payload", F.col("payload").cast("string"))
        .withColumnRenamed("original", "refers_to"),
        target,
    )

"""Web archives: writing pages to WARC files and assembling captures from the records of such files.

A capture is a response (or a revisit, which only refers to an earlier response with the same payload), the
request that led to it and metadata about it.  These are records of their own that name one another in
``WARC-Concurrent-To`` and may lie anywhere in the archives.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.llm.tables import stored
from commentflow.session import run_dir
from commentflow.sources.tables import read_table

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_RECORDS = 10_000  # pages in a file, at most
BATCH_BYTES = 1 << 22

RECORDS = "headers map<string,string>, http string, payload binary"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of bytes in upper-case base32: 32 characters."""
    fives = [F.lpad(F.conv(F.substring(F.sha1(data), k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*fives), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _uuid(*parts: Column) -> Column:
    digits = F.md5(F.concat_ws("\n", *parts))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: Column, id: Column, content_type: str, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record but for its last line break; headers without a value are left out."""
    lines = [("WARC-Type", kind), ("WARC-Record-ID", id), *headers, ("Content-Type", F.lit(content_type)),
             ("Content-Length", F.octet_length(block).cast("string"))]
    return F.concat(F.lit(VERSION + "\r\n"), *[F.coalesce(F.concat(F.lit(name + ": "), value, F.lit("\r\n")), F.lit("")) for name, value in lines],
                    F.lit("\r\n"), block, F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0) -> None:
    """Write every page to gzipped WARC files under ``path``: a request, a response or revisit, and metadata.

    Of pages with the same payload, in UTF-8 and of at least ``least_bytes``, the one with the smallest ``key`` is
    a response and the others revisit it.  The metadata names the page's key and the one it revisits.
    A null payload counts as empty, a null address is left out, and white space and control characters
    in addresses are left out as well, as browsers do.
    """
    data = F.encode(F.coalesce(F.col(f"`{payload}`"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(f"`{key}`").alias("key"), F.regexp_replace(F.col(f"`{url}`"), r"[\s\p{Cntrl}]", "").alias("url"), data.alias("data"))
    rows = rows.withColumn("digest", base32_sha1(F.col("data"))).withColumn("bytes", F.octet_length("data"))
    # Only payloads that several pages have; each is one row, however many pages share it.
    shared = rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
    rows = rows.join(shared.where("n > 1").select("digest", "first"), "digest", "left")

    revisit = F.coalesce((F.col("first") != F.col("key")) & (F.col("bytes") >= least_bytes), F.lit(False))
    id = _uuid(F.col("key").cast("string"), F.col("digest"))
    common = [("WARC-Date", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))), ("WARC-Target-URI", F.col("url"))]
    joined = [("WARC-Concurrent-To", id), *common]
    request = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\n\r\n"))
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("bytes").cast("string"),
                      F.lit("\r\n\r\n"), F.when(revisit, "").otherwise(F.col("data").cast("string")))
    fields = F.concat(F.lit("page: "), F.coalesce(F.col("key").cast("string"), F.lit("")), F.lit("\r\n"),
                      F.when(revisit, F.concat(F.lit("revisits: "), F.col("first").cast("string"), F.lit("\r\n"))).otherwise(""))
    records = F.concat_ws(
        "\r\n", _record(F.lit("request"), _uuid(id, F.lit("request")), "application/http;msgtype=request", joined, request),
        _record(F.when(revisit, "revisit").otherwise("response"), id, "application/http;msgtype=response", [
            *common, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
            ("WARC-Refers-To", F.when(revisit, _uuid(F.col("first").cast("string"), F.col("digest"))))], answer),
        _record(F.lit("metadata"), _uuid(id, F.lit("metadata")), "application/warc-fields", joined, fields))
    # The writer ends each row with the line break that its last record lacks.
    (rows.select(records.alias("value"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def parse(stream: io.BufferedIOBase) -> Iterator[tuple[list[tuple[str, str]], str | None, bytes]]:
    """The records of one file: headers with lower-case names, the HTTP header if there is one, and the payload."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        headers: dict[str, str] = {}
        while (line := stream.readline()).strip():
            # A line that begins with white space continues the header before.
            found, _, value = line.decode("utf-8", "replace").partition(":") if line[:1] not in b" \t" else (name, "", line.decode("utf-8", "replace"))
            name = found.lower()
            headers[name] = f"{headers[name]} {value.strip()}" if name in headers else value.strip()
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        http = None
        if headers.get("content-type", "").startswith("application/http"):
            head, _, block = block.partition(b"\r\n\r\n")
            http = head.decode("utf-8", "replace")
        yield list(headers.items()), http, block


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``, plain or gzipped: headers, http and payload.

    Header names are in lower case; the values of a repeated header are joined by a space.  For HTTP messages, http is
    the header and payload the body; it is null for other records.  A file is read by one task as a stream.
    """
    schema = pa.schema([("headers", pa.map_(pa.string(), pa.string())), ("http", pa.string()), ("payload", pa.binary())])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                data = io.BytesIO(content.as_buffer())
                zipped = data.read(2) == b"\x1f\x8b"
                data.seek(0)
                rows, held = [], 0
                for record in parse(gzip.GzipFile(fileobj=data) if zipped else data):
                    rows.append(record)
                    held += 1000 + len(record[2])
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parsed, RECORDS)


def captures(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row for each response or revisit, with the request and metadata that belong to it.

    ``records`` has headers, http and payload and may have more columns, which are left out but for those of responses
    named in ``keep``.  Returns id, type, url, date, payload_digest, refers_to, http, payload, request (its HTTP header; null if there is none) and metadata (the texts
    of all metadata records, in order of their ids).  Either record of a pair may name the other.  Requests and
    metadata of no response are left out.  A record that was archived twice counts twice if it is a
    response, and once otherwise.
    """
    def header(name: str) -> Column:
        return F.col("headers")[name]

    answered = header("warc-type").isin("response", "revisit")
    concurrent = F.split(header("warc-concurrent-to"), " +")
    partners = records.where(header("warc-type").isin("request", "metadata")).select(
        header("warc-record-id").alias("id"), concurrent.alias("named"), F.when(header("warc-type") == "request", F.col("http")).alias("request"),
        F.when(header("warc-type") == "metadata", F.decode("payload", "UTF-8")).alias("metadata"))
    naming = records.where(answered & concurrent.isNotNull()).select(header("warc-record-id").alias("answer"), F.explode(concurrent).alias("id"))
    links = partners.select("id", F.explode("named").alias("answer"), "request", "metadata").unionByName(
        naming.join(partners.drop("named"), "id"))
    about = F.sort_array(F.collect_set(F.when(F.col("metadata").isNotNull(), F.struct("id", "metadata"))))
    links = links.groupBy("answer").agg(F.min("request").alias("request"), about.alias("about"))
    answers = records.where(answered).select(
        header("warc-record-id").alias("id"), header("warc-type").alias("type"), header("warc-target-uri").alias("url"), header("warc-date").alias("date"),
        header("warc-payload-digest").alias("payload_digest"), header("warc-refers-to").alias("refers_to"), "http", "payload", *keep)
    return answers.join(links, answers["id"] == links["answer"], "left").select(
        *answers.columns, "request", F.coalesce("about.metadata", F.array().cast("array<string>")).alias("metadata"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and tell for each page how it was stored."""
    path = run_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    # Read once; of a payload only its length and digest are needed.
    kind = F.col("headers")["warc-type"]
    read = read_records(spark, path).select(
        "headers", "http", F.when(kind == "metadata", F.col("payload")).alias("payload"),
        F.when(kind == "response", F.octet_length("payload")).alias("bytes"), F.when(kind == "response", base32_sha1(F.col("payload"))).alias("digest"))
    own = F.array_join("metadata", "")
    return captures(stored(read, "records"), keep=["bytes", "digest"]).select(
        F.regexp_extract(own, r"page: (-?\d+)", 1).cast("long").alias("page_id"),
        F.coalesce("bytes", F.regexp_extract("http", r"Content-Length: (\d+)", 1)).cast("long").alias("payload_bytes"),
        F.coalesce("digest", F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"), F.col("type").alias("record_type"),
        F.regexp_extract(own, r"revisits: (-?\d+)", 1).try_cast("long").alias("refers_to"))

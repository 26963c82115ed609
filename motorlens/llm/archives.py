"""Web archives (WARC 1.1): writing pages as records, and reading records as tables of chunks.

A payload longer than a chunk is written as a first segment with continuation records, so no row holds more than a chunk.
The reader goes through each archive line by line and returns chunks as they fill, each with the size and the digest of
the payload so far; it never holds a whole record.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlens.session import scratch_path
from motorlens.sources.tables import read_table

END = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNKS = "record_id string, chunk_number int, record_type string, refers_to string, target_uri string, payload binary, payload_bytes long, payload_digest string, declared_digest string, is_last boolean"


def _header(fields: dict[str, Column]) -> Column:
    """The lines of a record's header; a field that is null is left out."""
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())), F.lit(END))


def write_archives(pages: DataFrame, path: str, chunk_chars: int = 1_000_000, least_bytes: int = 100, date: str = "2025-01-01T00:00:00Z") -> None:
    """Writes every row of ``pages`` (page_id, url, html) as a record of gzipped archives in the new folder ``path``.

    Of the pages with one payload of ``least_bytes`` or more, that with the smallest id becomes a response; the others refer to it as
    revisits without payload. A null html is an empty payload; a null url is left out; line ends in a url become spaces. Rows
    with a null id are responses, and so are repeated rows of a response.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.regexp_replace("url", r"[\r\n]+", " ").alias("url"), payload.alias("html"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).cast("long").alias("bytes"))
    told = pages.where(F.col("bytes") >= least_bytes).select("page_id", "digest")
    first = told.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")).where("first_id < last_id").drop("last_id")
    revisits = told.join(first, "digest").where("page_id > first_id").distinct()
    pages = pages.join(revisits, ["page_id", "digest"], "left")

    record_id = lambda page, part: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), part, F.lit(">"))
    parts = F.greatest(F.lit(1), F.ceil(F.length("html") / chunk_chars).cast("int"))
    revisit = F.col("first_id").isNotNull()
    pages = pages.withColumn("parts", F.when(revisit, 1).otherwise(parts)).withColumn("part", F.explode(F.sequence(F.lit(1), "parts")))
    text = F.when(revisit, HTTP).otherwise(F.concat(F.when(F.col("part") == 1, HTTP).otherwise(""), F.substr("html", (F.col("part") - 1) * chunk_chars + 1, F.lit(chunk_chars))))
    later, cut, last = F.col("part") > 1, F.col("parts") > 1, F.col("part") == F.col("parts")
    header = _header({
        "WARC-Type": F.when(revisit, "revisit").when(later, "continuation").otherwise("response"),
        "WARC-Record-ID": record_id(F.col("page_id"), F.when(later, F.concat(F.lit("#"), "part")).otherwise("")),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Refers-To": F.when(revisit, record_id(F.col("first_id"), F.lit(""))),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Payload-Digest": F.when(~later, F.concat(F.lit("sha256:"), "digest")),
        "WARC-Payload-Length": F.when(revisit, F.col("bytes").cast("string")),
        "WARC-Segment-Number": F.when(cut, F.col("part").cast("string")),
        "WARC-Segment-Origin-ID": F.when(later, record_id(F.col("page_id"), F.lit(""))),
        "WARC-Segment-Total-Length": F.when(cut & last, (F.col("bytes") + len(HTTP)).cast("string")),
        "Content-Type": F.when(~later, "application/http;msgtype=response"),
        "Content-Length": F.octet_length(text).cast("string"),
    })
    pages.select(F.concat(header, text)).write.option("lineSep", END).option("compression", "gzip").text(path)


class _Reader:
    """Takes the lines of an archive and gives rows of chunks."""

    def __init__(self, chunk_bytes: int):
        self.chunk_bytes, self.rows = chunk_bytes, []
        self.fields: dict[str, str] | None = None
        self.origin: dict[str, str] = {}
        self.left = 0

    def line(self, line: bytes) -> None:
        if self.left:
            part = line[: self.left] if self.left <= len(line) else line + b"\n"
            self.left -= len(part)
            self.block(part)
        elif self.fields is not None:
            if line.strip():
                name, _, value = line.decode().partition(":")
                self.fields[name.lower()] = value.strip()
            else:
                self.start()
        elif line.startswith(b"WARC/1."):
            self.fields = {}

    def start(self) -> None:
        fields = self.fields or {}
        self.left = int(fields["content-length"])
        self.http = fields.get("content-type", "").startswith("application/http")
        if fields["warc-type"] == "continuation":
            if self.origin.get("warc-record-id") != fields["warc-segment-origin-id"]:
                raise ValueError(f"the segment before {fields['warc-record-id']} is not in front of it")
        else:
            self.origin, self.chunk, self.size, self.digest, self.pending = fields, 0, 0, hashlib.sha256(), bytearray()
        self.more = "warc-segment-number" in fields and "warc-segment-total-length" not in fields
        if not self.left:
            self.finish()

    def block(self, part: bytes) -> None:
        if self.http:  # up to the empty line
            self.http = part.strip() != b""
        else:
            self.pending += part
            while len(self.pending) > self.chunk_bytes:
                self.flush(self.chunk_bytes, False)
        if not self.left:
            self.finish()

    def finish(self) -> None:
        if not self.more:
            self.flush(len(self.pending), True)
        self.fields = None

    def flush(self, size: int, last: bool) -> None:
        payload, fields = bytes(self.pending[:size]), self.origin
        del self.pending[:size]
        self.digest.update(payload)
        self.size += size
        declared = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
        revisit = fields["warc-type"] == "revisit"
        self.rows.append((
            fields["warc-record-id"], self.chunk, fields["warc-type"], fields.get("warc-refers-to"), fields.get("warc-target-uri"), payload,
            int(fields["warc-payload-length"]) if revisit and "warc-payload-length" in fields else self.size, declared if revisit else self.digest.copy().hexdigest(), declared, last,
        ))
        self.chunk += 1


def read_archives(spark: SparkSession, path: str, chunk_bytes: int = 1_000_000) -> DataFrame:
    """The records of gzipped archives as rows of ``record_id`` and ``chunk_number``.

    ``payload_bytes`` and ``payload_digest`` (SHA-256, hexadecimal) are those of the payload up to this chunk, of all of it where
    ``is_last`` holds; ``declared_digest`` is what the record's header says. A revisit has one row without payload, with
    size and digest as declared. An empty payload has one row. The segments of a record must follow
    each other in one archive.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, kinds = _Reader(chunk_bytes), pa.schema([
            ("record_id", pa.string()), ("chunk_number", pa.int32()), ("record_type", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()),
            ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("declared_digest", pa.string()), ("is_last", pa.bool_()),
        ])

        def ready() -> pa.RecordBatch:
            rows, reader.rows = reader.rows, []
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), kinds, strict=True)], schema=kinds)

        for batch in batches:
            for line in batch.column(0).cast(pa.binary()):
                reader.line(line.as_py())
                if len(reader.rows) >= 1000 or reader.rows and len(reader.rows[-1][5]) >= chunk_bytes:
                    yield ready()
        if reader.rows:
            yield ready()

    return spark.read.option("lineSep", "\n").text(path).mapInArrow(run, CHUNKS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores all pages in web archives and lists what the archives hold: size, digest and type of each page's record."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, path).where("is_last").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))

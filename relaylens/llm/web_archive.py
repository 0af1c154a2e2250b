"""Web archives: write pages as WARC files, make them seekable, and read them back.

Spark writes each part file as one gzip stream, which can only be read from its start.
The normaliser inflates such a stream once, writes every record as a gzip member
of its own, and keeps a table of where each member lies, so a single record can be read by
seeking to it.  Files are written and read by Spark alone, so any store it reaches will do.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaylens.llm.tables import joinable
from relaylens.session import run_dir

LEAST_SHARED = 1000  # bytes a payload needs for its copies to become revisits
RECORDS_PER_FILE = 20_000

_BETWEEN = "\r\n\r\n"  # ends each record
_EMPTY_MEMBER = bytes([0x1F, 0x8B, 8, 0, 0, 0, 0, 0, 0, 3, 3, 0, 0, 0, 0, 0, 0, 0, 0, 0])  # a gzip member that holds nothing
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(name + ": "), value.cast("string"), F.lit("\r\n"))).otherwise("")


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _records(pages: DataFrame) -> DataFrame:
    """``record``: one WARC record a page, without the blank lines behind it."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace("url", r"\s", "%20").alias("url"), html.alias("html"))
    rows = rows.withColumns({"size": F.octet_length("html"), "digest": F.sha1("html")})
    shared = rows.where(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(F.max("page_id").alias("held_by"), F.count("*").alias("n"))
    shared = joinable(shared.where("n > 1 and held_by is not null").drop("n"), "shared_payloads")
    rows = rows.join(shared, "digest", "left")
    revisit = F.col("held_by").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("held_by"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    rows = rows.withColumns({"revisit": revisit, "block": block})
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _line("WARC-Record-ID", F.coalesce(_urn(F.col("page_id")), F.lit("<urn:page:>"))),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _line("WARC-Refers-To", F.when(F.col("revisit"), _urn(F.col("held_by")))),
        _line("WARC-Profile", F.when(F.col("revisit"), F.lit(_PROFILE))),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _line("Content-Length", F.octet_length("block")),
        F.lit("\r\n"),
    )
    return rows.select(F.concat(head, F.col("block")).alias("record"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files, each one stream.

    Of pages with equal payloads of ``LEAST_SHARED`` bytes or more, the one with the largest ``page_id`` is stored
    and the others refer to it.  Null html is an empty payload; a page without an id is never referred to.
    """
    writer = _records(pages).write.option("lineSep", _BETWEEN).option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _inflated(content: bytes) -> bytes:
    parts = []
    while content:
        stream = zlib.decompressobj(31)
        parts += [stream.decompress(content), stream.flush()]
        content = stream.unused_data
    return b"".join(parts)


def _split(archive: bytes) -> Iterator[bytes]:
    """The records of an inflated archive, each with the blank lines behind it."""
    at = 0
    while at < len(archive):
        body = archive.index(b"\r\n\r\n", at) + 4
        length = int(re.search(rb"\r\ncontent-length: *(\d+)", archive[at:body], re.IGNORECASE)[1])
        end = body + length + len(_BETWEEN)
        yield archive[at:end]
        at = end


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record of each archive as a gzip member, and where it comes to lie."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            name, offset, rows = re.sub(r"\W", "-", path.rsplit("/", 1)[-1].split(".")[0]), 0, []
            for i, record in enumerate(_split(_inflated(content.as_py()))):
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(record) + packer.flush()
                rows.append((name, i, offset, len(member), member))
                offset += len(member) + len(_EMPTY_MEMBER)
                if len(rows) == 1000:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["archive", "number", "offset", "length", "member"]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def _files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(path)


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the gzipped archives under ``source`` with one gzip member a record.

    Writes ``target/archives/archive=<name>`` and the index ``target/index``, which it returns: ``archive``,
    ``number`` of the record, ``offset`` and ``length`` of its member in the archive's file.
    """
    kind = "archive string, number long, offset long, length long, member binary"
    members = _files(spark, source, "*.gz").select("path", "content").mapInArrow(_members, kind)
    # The text writer puts a separator behind each row; an empty member keeps the file valid gzip.
    writer = members.sortWithinPartitions("archive", "number").select("archive", F.col("member").cast("string").alias("member"))
    separator = _EMPTY_MEMBER.decode("latin-1")
    writer.write.partitionBy("archive").option("encoding", "ISO-8859-1").option("lineSep", separator).text(f"{target}/archives")
    kind = "archive string, number long, offset long, length long"
    _files(spark, f"{target}/archives", "part-*").select("path", "content").mapInArrow(_places, kind).write.parquet(f"{target}/index")
    return spark.read.parquet(f"{target}/index")


def _name(path: str) -> str:
    return path.rsplit("/archive=", 1)[1].split("/")[0]


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where the members of each rewritten archive lie."""
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            view, at, found = memoryview(content.as_buffer()), 0, []
            while at < len(view):
                stream, end, holds = zlib.decompressobj(31), at, 0
                while not stream.eof:
                    part = view[end : end + 16_384]
                    if not part:
                        raise ValueError(f"{path} ends within a record")
                    holds += len(stream.decompress(part))
                    end += len(part)
                end -= len(stream.unused_data)
                if holds:
                    found.append((at, end - at))
                at = end
            offset, length = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_pydict({"archive": [_name(path)] * len(found), "number": pa.array(range(len(found)), pa.int64()), "offset": pa.array(offset, pa.int64()), "length": pa.array(length, pa.int64())})


def _field(head: bytes, name: str) -> str | None:
    found = re.search(rb"\r\n" + name.encode() + rb": *([^\r]*)", head, re.IGNORECASE)
    return found[1].decode() if found else None


def _page(record: bytes) -> tuple:
    """What one record says of its page."""
    head, _, block = record.partition(b"\r\n\r\n")
    http, _, payload = block[: -len(_BETWEEN)].partition(b"\r\n\r\n")
    kind, digest, size = _field(head, "WARC-Type"), _field(head, "WARC-Payload-Digest"), int(_field(http, "Content-Length"))
    digest = digest.removeprefix("sha1:")
    if kind == "response" and (len(payload), sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"{_field(head, 'WARC-Record-ID')}: the payload does not match its digest")
    ids = [re.search(r"-?\d+|$", _field(head, name) or "")[0] for name in ("WARC-Record-ID", "WARC-Refers-To")]
    page_id, refers_to = (int(x) if x else None for x in ids)
    return page_id, size, digest, kind, refers_to, None if kind == "revisit" else payload


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Every record of normalised archives: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``payload``.

    Each record is inflated from its own place in the file, as the index has it.  Size and digest are those of the
    full payload; a revisit has no payload of its own.
    """
    places = spark.read.parquet(f"{path}/index").groupBy("archive").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("places"))
    files = _files(spark, f"{path}/archives", "part-*").select(F.regexp_extract("path", "/archive=([^/]+)/", 1).alias("archive"), "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        for batch in batches:
            for content, places in zip(batch.column("content"), batch.column("places"), strict=True):
                view, places = memoryview(content.as_buffer()), places.as_py()
                for i in range(0, len(places), 1000):
                    rows = [_page(zlib.decompress(view[x["offset"] : x["offset"] + x["length"]], 31)) for x in places[i : i + 1000]]
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    kind = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return files.join(places, "archive").select("content", "places").mapInArrow(run, kind)


def archived(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder, normalise them, and read every record back."""
    spark = pages.sparkSession
    path = run_dir(spark, "web-archives")
    write_archives(pages, f"{path}/streams")
    normalise(spark, f"{path}/streams", f"{path}/seekable")
    return read_pages(spark, f"{path}/seekable").drop("payload")

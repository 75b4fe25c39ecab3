"""WARC archives: write web pages as gzip members, read them back in byte ranges."""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ludostat.session import materialize, work_dir

MAGIC = b"\x1f\x8b\x08"
#: Packed bytes that suffice to unpack the first characters of a record.
_PROBE = 1024
_FILES = "path string, length long, n_records long"
_RECORDS = ("page_id string, record_type string, refers_to string, url string, "
            "payload_bytes long, payload_digest string, payload binary")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the place there; Arrow knows Hadoop's ``s3a`` as ``s3``."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def _header(first: str, fields: dict[str, object]) -> bytes:
    """A header block; line breaks within values become spaces."""
    lines = [first, *(f"{k}: {re.sub(r'[\r\n]+', ' ', str(v))}" for k, v in fields.items())]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def make_record(page_id: object, url: str | None, html: str | None, refers_to: object,
                level: int = 1) -> bytes:
    """One response as a gzip member of its own, or a revisit without the payload.

    ``level`` is gzip's, where 1 takes under half the time of 6 for slightly larger files.
    A page without an id has no record id either.
    """
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8",
                                        "Content-Length": len(payload)})
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Target-URI": url or "",
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{digest}"}
    if page_id is not None:
        fields["WARC-Record-ID"] = f"<urn:page:{page_id}>"
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile":
                   "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    packer = zlib.compressobj(level, wbits=31)
    return packer.compress(_header("WARC/1.1", fields) + block + b"\r\n\r\n") + packer.flush()


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id`` and ``refers_to``, the smallest page with an equal payload, where another.

    Only digests are shuffled, and each task first reduces its own, so a payload
    may recur in any share of the pages.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = materialize(pages.filter((F.length(payload) >= least_bytes) & F.col("page_id").isNotNull())
                          .select("page_id", F.sha1(payload).alias("digest")), "page-digests")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    return (digests.join(first.filter("n > 1").drop("n"), "digest")
            .filter(F.col("page_id") != F.col("refers_to")).select("page_id", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as WARC files; return path, length and records.

    Each task writes one file under a name of its own, and only files of tasks
    that finished are returned, so a repeated task leaves no record twice.
    ``folder`` is any place that Arrow's file systems reach from the executors.
    A page without an id is archived without one, and never revisits another.
    """
    revisits = find_revisits(pages, least_bytes).withColumnRenamed("page_id", "_id")
    rows = (pages.select("page_id", "url", "html")
            .join(revisits, F.col("page_id") == F.col("_id"), "left").drop("_id"))

    def write(batches):
        place, root = _open(folder)
        place.create_dir(root)
        path, length, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, 0
        with place.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    length += out.write(make_record(page_id, url, html, refers_to))
                    records += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rpartition('/')[2]}"],
                                          "length": [length], "n_records": [records]})

    return materialize(rows.mapInArrow(write, _FILES), "archives")


def _starts_record(packed: bytes) -> bool:
    """Whether a gzip member begins with the headers of a WARC record, with type and length."""
    try:
        head = zlib.decompressobj(31).decompress(packed, 4096)
    except zlib.error:
        return False
    fields, whole, _ = head.lower().partition(b"\r\n\r\n")
    return fields.startswith(b"warc/") and b"\r\nwarc-type:" in fields and (
        not whole or b"\r\ncontent-length:" in fields)


def read_members(source: io.RawIOBase, start: int, end: int, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The content of every WARC member that starts from ``start`` up to before ``end``.

    A place that looks like a gzip header counts only if it unpacks to the headers
    of a WARC record.  The last member may run on beyond ``end``.
    """
    source.seek(start)
    at, data = start, b""
    while at < end:
        while (found := data.find(MAGIC)) < 0 or len(data) - found < _PROBE:
            at, data = at + len(data[:-2] if found < 0 else data[:found]), data[-2:] if found < 0 else data[found:]
            more = source.read(chunk)
            if not more:
                break
            data += more
        if (found := data.find(MAGIC)) < 0 or at + found >= end:
            return
        at, data = at + found, data[found:]
        if not _starts_record(data[:_PROBE]):
            at, data = at + 1, data[1:]
            continue
        unpacker, content = zlib.decompressobj(31), []
        while data:
            content.append(unpacker.decompress(data))
            at += len(data) - len(unpacker.unused_data)
            data = unpacker.unused_data or (b"" if unpacker.eof else source.read(chunk))
            if unpacker.eof:
                break
        if not unpacker.eof:
            raise ValueError("an archive ends within a record")
        yield b"".join(content)


def parse_record(content: bytes, with_payload: bool) -> dict[str, object]:
    """Type, ids, full payload size and digest of one record, as its headers state them.

    A response's digest and size are taken from the payload itself.
    """
    def fields(block: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])

    head, _, rest = content.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda uri: uri and uri.removeprefix("<urn:page:").removesuffix(">")
    is_response = warc["WARC-Type"] == "response"
    return {
        "page_id": page(warc.get("WARC-Record-ID")), "record_type": warc["WARC-Type"],
        "refers_to": page(warc.get("WARC-Refers-To")), "url": warc["WARC-Target-URI"],
        "payload_bytes": len(payload) if is_response else int(fields(http)["Content-Length"]),
        "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode() if is_response
        else warc["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if with_payload and is_response else None}


def read_archives(files: DataFrame, range_bytes: int = 32 << 20, with_payload: bool = True) -> DataFrame:
    """The records of WARC files, given their ``path`` and ``length``.

    Files are cut into byte ranges, each read by itself, so one large archive
    is read by many tasks.  A range owns the records that start inside it.
    """
    step = F.lit(range_bytes)
    ranges = files.filter("length > 0").select("path", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, step.cast("long"))).alias("start"))
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS))

    def read(batches):
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                place, inner = _open(path)
                with place.open_input_file(inner) as source:
                    rows, size = [], 0
                    for content in read_members(source, start, start + range_bytes):
                        rows.append(parse_record(content, with_payload))
                        size += len(content) if with_payload else 100
                        if size > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = max(files.sparkSession.sparkContext.defaultParallelism, ranges.count() // 8)
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, _RECORDS)


def archive_round_trip(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive every page, read the archives back, and return one row per record."""
    files = write_archives(pages, work_dir(pages.sparkSession, "warc"), least_bytes)
    kind = pages.schema["page_id"].dataType
    return read_archives(files, with_payload=False).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast(kind).alias("refers_to"))

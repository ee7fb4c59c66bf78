"""WARC archives: a writer that stores equal payloads once, and a splittable reader.

Archives are gzip members, one per record.  A read task gets a byte range, looks
for the gzip magic, accepts a candidate only if it decodes to a WARC header, and
owns the records that start inside its range.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosonic.session import materialize, scratch_path, ship_package

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 16 << 20
READ_BYTES = 1 << 18
#: Payloads shorter than this are always stored.
LEAST_SHARED = 100


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``); return the archives (``path``, ``size``).

    The payload is the html in UTF-8, empty for null.  Of rows with equal
    payloads of at least LEAST_SHARED bytes, the one with the smallest page id
    is a ``response`` and the others are ``revisit`` records that name it; rows that
    repeat that id are responses too.  A null page id is never named.  Each task attempt writes a file of its own name, and only the files of
    finished tasks are returned, so a lost executor leaves no half archive in the list.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = folder or scratch_path(spark, "archives")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    large = F.octet_length("payload") >= LEAST_SHARED
    first = rows.where(large).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
    first = first.where("copies > 1").drop("copies")
    named = rows.join(first, "digest", "left")
    refers = F.when(large & (F.col("first_id") != F.coalesce("page_id", F.lit(-1) + F.col("first_id"))), F.col("first_id"))
    named = named.select("page_id", "url", "payload", "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(c).to_pylist() for c in batch.schema.names), strict=True):
                    size += out.write(_member(_record(*row)))
        yield pa.RecordBatch.from_pydict({"path": [path], "size": [size]})

    return materialize(named.mapInArrow(write, "path string, size long"), "archive-list").withColumn("folder", F.lit(folder))


def _record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    safe = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {safe}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every record of ``archives`` (``folder``, ``path``, ``size``).

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` (null for
    revisits), and ``payload_bytes`` and ``payload_digest`` as the headers state them for the full payload.
    """
    ship_package(archives.sparkSession)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    ranges = archives.where("size > 0").select("folder", "path", "size", starts.alias("start"))
    tasks = archives.sparkSession.sparkContext.defaultParallelism
    ranges = ranges.repartition(max(tasks, int(archives.agg(F.sum("size")).first()[0] or 0) // split_bytes), "path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, _ = fs.FileSystem.from_uri(row["folder"])
                with store.open_input_file(row["path"]) as source:
                    yield from _batches(records(source, row["start"], min(row["start"] + split_bytes, row["size"])))

    schema = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
    return ranges.mapInArrow(read, schema)


def _batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    size = 0
    types = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    for row in rows:
        held.append(row)
        size += len(row["payload"] or b"")
        if size > 8 << 20:
            yield pa.RecordBatch.from_pylist(held, pa.schema(types))
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, pa.schema(types))


def records(source: pa.NativeFile, start: int, end: int) -> Iterator[dict]:
    """The records that start in [start, end) of an archive; the last may reach beyond."""
    at = start
    while at < end:
        found = _inflate(source, at)
        if found is None:
            at = _next_magic(source, at + 1, end)
            continue
        record, length = found
        yield _parsed(record)
        at += length


def _next_magic(source: pa.NativeFile, start: int, end: int) -> int:
    """The next place in [start, end) where the gzip magic stands, else ``end``."""
    while start < end:
        source.seek(start)
        block = source.read(min(READ_BYTES, end - start) + len(MAGIC) - 1)
        found = block.find(MAGIC)
        if 0 <= found < end - start:
            return start + found
        start += READ_BYTES
    return end


def _inflate(source: pa.NativeFile, at: int) -> tuple[bytes, int] | None:
    """The record of the gzip member at a position and the member's length; None if none is there."""
    source.seek(at)
    unpack, parts, length = zlib.decompressobj(31), [], 0
    try:
        while not unpack.eof:
            block = source.read(READ_BYTES if parts else 1 << 13)
            if not block:
                return None
            parts.append(unpack.decompress(block))
            length += len(block)
            if len(parts) == 1 and not parts[0].startswith(b"WARC/1."):
                return None
    except zlib.error:
        return None
    return b"".join(parts), length - len(unpack.unused_data)


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in block.decode("utf-8").split("\r\n")[1:])
    return {pair[0].lower(): pair[1] for pair in pairs if len(pair) == 2}


def _page(identifier: str | None) -> int | None:
    number = (identifier or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _parsed(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    block = rest[: int(warc["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    stored = warc["warc-type"] == "response"
    return {
        "page_id": _page(warc["warc-record-id"]),
        "url": warc.get("warc-target-uri", ""),
        "record_type": warc["warc-type"],
        "refers_to": _page(warc.get("warc-refers-to")),
        "payload": payload if stored else None,
        "payload_bytes": int(_headers(http)["content-length"]),
        "payload_digest": warc["warc-payload-digest"].removeprefix("sha256:"),
    }

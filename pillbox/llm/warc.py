"""WARC archives written and read as tables of chunks.

A payload travels as rows of (record, chunk number, bytes), so neither the writer nor the
reader holds a whole record: each chunk goes straight into or out of the compressed
archive, and the SHA-1 of the payload so far is carried along. Of pages with equal
payloads one is stored as a response; the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.session import checkpoint_dir, stored

CHUNK_BYTES = 1 << 20
RECORD_URN = "urn:pillbox:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK_FIELDS = ("page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, "
                "chunk long, size long, running_digest string, is_last boolean, data binary")


def base32_sha1(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def mark_revisits(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """``page_id, refers_to``: for each page the largest id with an equal payload, null for that page itself.

    Payloads below ``min_revisit_bytes`` are always stored in full.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    marked = pages.select("page_id", F.sha1(payload).alias("sha1"), F.length(payload).alias("size"))
    shared = marked.where(F.col("size") >= min_revisit_bytes).groupBy("sha1", "size").agg(
        F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1")
    return marked.join(shared, ["sha1", "size"]).where("page_id < stored_id").select(
        "page_id", F.col("stored_id").alias("refers_to")).distinct()


def payload_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per chunk of each page's payload, in order: page columns, ``total`` bytes, ``sha1``, ``chunk``, ``data``."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    chunk = F.col("chunk")
    return (pages.withColumn("payload", payload).withColumn("total", F.length("payload"))
            .withColumn("sha1", F.sha1("payload"))
            .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("total") / chunk_bytes) - 1, F.lit(0)).cast("int"))))
            .select("page_id", "url", "refers_to", "total", "sha1", "chunk",
                    F.when(F.col("refers_to").isNull(), F.substring("payload", chunk * chunk_bytes + 1, F.lit(chunk_bytes))).alias("data"))
            .where("refers_to IS NULL OR chunk = 0"))


def _headers(page_id: int | None, url: str | None, refers_to: int | None, total: int, sha1: str, date: str) -> bytes:
    target = urllib.parse.quote(url, safe=":/?#[]@!$&'()*+,;=%~-._") if url else "urn:pillbox:unknown"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {total}\r\n\r\n"
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<{RECORD_URN}{'none' if page_id is None else page_id}>"), ("WARC-Date", date),
              ("WARC-Target-URI", target), ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()),
              ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", len(http) + (total if refers_to is None else 0))]
    if refers_to is not None:
        fields[2:2] = [("WARC-Refers-To", f"<{RECORD_URN}{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n" + http).encode()


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z",
                   min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as gzip WARC files and return their ``path`` and ``records``.

    ``folder`` is a URI or path that all executors share; by default a new one below the
    checkpoint folder. Every attempt of a task writes its own file, and only files of
    tasks that ended well are returned, so a lost executor leaves no half archive in use.
    Null html is an empty payload; a null url is written as an unknown one. An empty
    table gives no records.
    """
    spark = pages.sparkSession
    folder = folder or f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    revisits = mark_revisits(pages, min_revisit_bytes)
    rows = payload_chunks(pages.select("page_id", "url", "html").join(revisits, "page_id", "left"), chunk_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path = f"{base}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        records = 0
        with store.open_output_stream(path, compression=None) as out:
            member = zlib.compressobj(6, wbits=31)
            for batch in batches:
                columns = [batch.column(i) for i in range(6)]
                for i, (page_id, url, refers_to, total, sha1, chunk) in enumerate(zip(*(c.to_pylist() for c in columns))):
                    if chunk == 0:
                        if records:
                            out.write(member.compress(b"\r\n\r\n") + member.flush())
                            member = zlib.compressobj(6, wbits=31)
                        records += 1
                        out.write(member.compress(_headers(page_id, url, refers_to, total, sha1, date)))
                    data = batch.column(6)[i]
                    if data.is_valid:
                        out.write(member.compress(memoryview(data.as_buffer())))
            if records:
                out.write(member.compress(b"\r\n\r\n") + member.flush())
        yield pa.RecordBatch.from_pydict({"path": pa.array([path]), "records": pa.array([records], pa.int64())})

    return stored(rows.mapInArrow(write, "path string, records long")).where("records > 0").withColumn(
        "folder", F.lit(folder))


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _page_number(reference: str | None) -> int | None:
    number = (reference or "").strip("<>").removeprefix(RECORD_URN)
    return int(number) if number.lstrip("-").isdigit() else None


def read_records(stream: io.BufferedIOBase, with_data: bool, chunk_bytes: int) -> Iterator[tuple]:
    """Chunk rows of every record of one uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record starts with {line[:40]!r}")
        warc = _fields(stream)
        left = int(warc["content-length"])
        start = stream.tell()
        stream.readline()
        http = _fields(stream)
        left -= stream.tell() - start
        total = int(http["content-length"])
        shared = (_page_number(warc.get("warc-record-id")), warc["warc-type"], _page_number(warc.get("warc-refers-to")),
                  warc.get("warc-target-uri"), total, warc["warc-payload-digest"].removeprefix("sha1:"))
        digest, chunk = hashlib.sha1(), 0
        while True:
            data = stream.read(min(left, chunk_bytes))
            left -= len(data)
            digest.update(data)
            if left and not data:
                raise ValueError(f"archive ends inside record {warc.get('warc-record-id')}")
            yield (*shared, chunk, len(data), base32_sha1(digest), left == 0, data if with_data else None)
            chunk += 1
            if not left:
                break


def read_archives(archives: DataFrame, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk rows of all records in the files that ``write_archives`` returned.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also on revisits.
    ``running_digest`` is the SHA-1 of the stored payload up to and with the chunk; a response
    whose last one differs from ``payload_digest`` fails the job.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("chunk", pa.int64()),
                            ("size", pa.int64()), ("running_digest", pa.string()), ("is_last", pa.bool_()), ("data", pa.binary())])

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for path, folder in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, _ = fs.FileSystem.from_uri(folder)
                with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for row in read_records(stream, with_data, chunk_bytes):
                        if row[9] and row[1] == "response" and row[8] != row[5]:
                            raise ValueError(f"payload of page {row[0]} does not match its digest in {path}")
                        rows.append(row)
                        held += row[7] if with_data else 100
                        if held > 4 * chunk_bytes:
                            yield table(rows)
                            rows, held = [], 0
                    if rows:
                        yield table(rows)

    files = archives.select("path", "folder")
    # One task per file: the number of partitions is given, so adaptive execution does not merge them for being small.
    return files.repartitionByRange(max(files.count(), 1), "path").mapInArrow(read, CHUNK_FIELDS)


def archive_index(chunks: DataFrame) -> DataFrame:
    """One row per record, from its last chunk: ``page_id, payload_bytes, payload_digest, record_type, refers_to, url``."""
    return chunks.where("is_last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")

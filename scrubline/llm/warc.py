"""Web archives written and read by Spark tasks as tables of payload chunks.

Each task writes one compressed archive file under a name of its own and
reports it; only reported files are read, so a lost task leaves nothing that
counts.  Reading streams every payload as rows of record id and chunk number.
Each chunk carries the size and digest of the payload up to its end, so no task
ever holds a whole record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.operators.joins import broadcast_if_small
from scrubline.runtime import materialize, new_work_dir

CHUNK_BYTES = 1 << 20
CHUNKS = ("record_id long, chunk int, data binary, bytes_so_far long, digest_so_far string, last boolean, "
          "record_type string, refers_to long, payload_bytes long, payload_digest string, url string")


def _file(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)


def _head(row: dict, size: int, now: str) -> bytes:
    """Record header, and for responses the HTTP header that precedes the payload."""
    revisit = row["refers_to"] is not None
    http = b"" if revisit else b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{row['page_id']}>"),
              ("WARC-Date", now), ("WARC-Payload-Digest", f"sha1:{row['digest']}"), ("X-Payload-Length", size),
              ("Content-Length", len(http) + (0 if revisit else size)),
              ("Content-Type", "application/http; msgtype=response")]
    if row["url"] is not None:
        fields.append(("WARC-Target-URI", quote(row["url"], safe="!#$%&'()*+,/:;=?@[]~")))
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{row['refers_to']}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + http


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return the
    archive paths.

    Of equal payloads of at least ``least_revisit_bytes`` bytes the smallest
    page_id becomes the response, the others revisit it; repeated rows of that
    page_id are responses too.  Null html is an empty payload."""
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    first = (rows.where(F.octet_length("html") >= least_revisit_bytes).groupBy("sha1")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(broadcast_if_small(materialize(first, "warc-payloads")), "sha1", "left").select(
        "page_id", "url", "html", "sha1", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        out = None
        for batch in batches:
            html = batch.column("html")
            for i, row in enumerate(batch.select(["page_id", "url", "sha1", "refers_to"]).to_pylist()):
                if out is None:
                    files, name = _file(path)
                    files.create_dir(name.rpartition("/")[0])
                    out = files.open_output_stream(name, compression=None)
                payload = memoryview(html[i].as_buffer())
                row["digest"] = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0) as record:
                    record.write(_head(row, len(payload), date))
                    if row["refers_to"] is None:
                        for at in range(0, len(payload), CHUNK_BYTES):
                            record.write(payload[at:at + CHUNK_BYTES])
                    record.write(b"\r\n\r\n")
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])
    return materialize(rows.mapInArrow(write, "path string"), "warc-files")


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").rpartition(":")[2]
    return int(number) if number.lstrip("-").isdigit() else None


def _records(stream) -> Iterator[dict]:
    """Chunks of all records of an uncompressed archive stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        left = int(fields["content-length"])
        if left and fields.get("content-type", "").startswith("application/http"):
            while (line := stream.readline()).strip():
                left -= len(line)
            left -= len(line)
        common = {"record_id": _page(fields.get("warc-record-id")), "record_type": fields.get("warc-type"),
                  "refers_to": _page(fields.get("warc-refers-to")), "url": fields.get("warc-target-uri"),
                  "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                  "payload_bytes": int(fields.get("x-payload-length", left))}
        digest, done, chunk = hashlib.sha1(), 0, 0
        while chunk == 0 or left:
            data = stream.read(min(left, CHUNK_BYTES))
            if left and not data:
                raise EOFError("archive ends inside a record")
            digest.update(data)
            left, done = left - len(data), done + len(data)
            yield common | {"chunk": chunk, "data": data, "bytes_so_far": done, "last": left == 0,
                            "digest_so_far": base64.b32encode(digest.digest()).decode()}
            chunk += 1


def read_archives(files: DataFrame) -> DataFrame:
    """The chunk table of all archives in ``files`` (path): per record id and
    chunk number the data, and the payload's size and digest up to there."""
    names = [c.split()[0] for c in CHUNKS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c.split()[0], {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(),
                                            "string": pa.string(), "boolean": pa.bool_()}[c.split()[1]])
                            for c in CHUNKS.split(", ")])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                source, name = _file(path)
                with source.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, size = [], 0
                    for row in _records(stream):
                        rows.append({n: row[n] for n in names})
                        size += len(row["data"])
                        if size >= 4 * CHUNK_BYTES or len(rows) >= 2000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)
    return files.repartition(max(1, files.count())).mapInArrow(read, CHUNKS)


def archive_index(chunks: DataFrame) -> DataFrame:
    """One row per record, from its last chunk.  Raises where a response's
    payload does not match the digest in its header."""
    broken = (F.col("record_type") == "response") & (F.col("digest_so_far") != F.col("payload_digest"))
    digest = F.when(broken, F.raise_error(F.concat(F.lit("damaged payload in record "), F.col("record_id").cast("string")))
                    .cast("string")).otherwise(F.col("payload_digest"))
    return chunks.where("last").select(F.col("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
                                       "record_type", "refers_to", "url")


def new_archive_folder(spark) -> str:
    """A fresh folder for archives on the storage that all tasks share."""
    return new_work_dir(spark, "warc")

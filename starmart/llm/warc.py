"""Web archives: writing pages as WARC records and reading them back.

Every record is a gzip member of its own, so an archive can be cut or entered
at any record. A page whose payload another page already has is stored as a
revisit record: it keeps the response's headers and digest and names the page
to look at instead of repeating the payload.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import materialize, new_work_dir

#: Shorter payloads are always stored.
REVISIT_BYTES = 100
#: An archive is closed once it has this size.
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 16
_RESPONSE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with the page's response or revisit record."""
    digest = hashlib.sha256(payload).hexdigest()
    block = _RESPONSE.format(len(payload)).encode() + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url:
        headers["WARC-Target-URI"] = "".join(url.splitlines())
    if refers_to is not None:
        headers |= {"WARC-Profile": _SAME, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The gzip members of a stream, one at a time."""
    rest, inside, parts = b"", zlib.decompressobj(31), []
    while chunk := rest or stream.read(READ_BYTES):
        parts.append(inside.decompress(chunk))
        rest = inside.unused_data
        if inside.eof:
            yield b"".join(parts)
            inside, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends inside a record")


def _headers(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without the first line."""
    pairs = (line.partition(": ") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value for name, _, value in pairs}


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(record headers, response headers, payload) of each record, framed by content length and checked against its digests."""
    for member in members(stream):
        start = member.index(b"\r\n\r\n") + 4
        headers = _headers(member[: start - 4])
        block = member[start : start + int(headers["content-length"])]
        if member[start + len(block) :] != b"\r\n\r\n" or len(block) != int(headers["content-length"]):
            raise ValueError(f"{headers['warc-record-id']} does not end where its length says")
        if headers["warc-block-digest"] != "sha256:" + hashlib.sha256(block).hexdigest():
            raise ValueError(f"{headers['warc-record-id']} is damaged")
        head, _, payload = block.partition(b"\r\n\r\n")
        if headers["warc-type"] == "response" and headers["warc-payload-digest"] != "sha256:" + hashlib.sha256(payload).hexdigest():
            raise ValueError(f"{headers['warc-record-id']} has another payload than it says")
        yield headers, _headers(head), payload


def with_originals(pages: DataFrame) -> DataFrame:
    """page_id, url, payload, refers_to: of equal payloads of ``REVISIT_BYTES`` and more, all but the smallest page_id refer to that.

    Only payloads that occur more than once are looked up, through a written
    table, so that a very common payload can be split among tasks.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digested = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes"))
    repeated = digested.where(F.col("bytes") >= REVISIT_BYTES).groupBy(F.col("digest").alias("_digest")).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeated = materialize(repeated.where("n > 1").drop("n"), "repeated_payloads")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    refers = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    return rows.join(repeated, F.col("digest") == F.col("_digest"), "left").select("page_id", "url", "payload", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write the pages' records to ``folder`` and return the finished archives: path, records.

    ``folder`` is a URI that every executor can write to. A task that is run
    again writes new files; only files of tasks that ended well are listed.
    A null html is an empty payload.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, count = None, "", 0
        done: list[tuple[str, int]] = []
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "refers_to")), strict=True):
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record(*(value.as_py() for value in row), date))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    done.append((name, count))
                    out = None
        if out is not None:
            out.close()
            done.append((name, count))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n, _ in done], pa.string()), pa.array([c for _, c in done], pa.int64())], ["path", "records"])

    return materialize(with_originals(pages).mapInArrow(run, "path string, records long"), "archives")


FIELDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """The records of the listed archives, one task's memory holding one record at a time; optionally with their stored payloads.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also of
    a revisit record, which stores none.
    """
    fields = FIELDS + ", payload binary" * payloads
    names = [f.split()[0] for f in fields.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    types = [kinds[f.split()[1]] for f in fields.split(", ")]

    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, at = pa.fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_stream(at, compression=None) as stream:
                    for headers, response, payload in read_records(stream):
                        row = (
                            page(headers["warc-record-id"]), headers.get("warc-target-uri"), int(response["content-length"]),
                            headers["warc-payload-digest"].removeprefix("sha256:"), headers["warc-type"], page(headers.get("warc-refers-to")),
                        )
                        rows.append((*row, payload) if payloads else row)
                        held += 200 + len(payload) * payloads
                        if held > 1 << 22:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, fields)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and read the archives back: one row per record."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return read_archives(write_archives(pages, new_work_dir(spark, "warc")))

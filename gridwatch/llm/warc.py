"""Web pages as WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A skippable
frame at the end of each file holds the seek table: every frame's compressed
and decompressed size. The index says in which frame of which file a record
lies and where in the frame, so one record costs one frame to read. Any
Zstandard tool unpacks a bundle to a plain WARC file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwatch.llm.storage import stored

FRAME_BYTES = 1 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ID = "urn:page:"
_INDEX = "page_id bigint, file string, frame int, start bigint, length bigint"
_RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string"


def open_storage(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder; Hadoop's names for S3 (``s3a://``) are understood too."""
    uri = re.sub("^s3[an]://", "s3://", folder)
    try:
        return fs.FileSystem.from_uri(uri)
    except OSError:
        if not uri.startswith("s3://") or "?" in uri:
            raise
        # Private stores may not tell a bucket's region; the configured one holds then.
        return fs.S3FileSystem(), uri.removeprefix("s3://").rstrip("/")


def find_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``(page_id, url, payload, digest, refers_to)`` for ``pages(page_id, url, html)``.

    Of pages with equal payloads of at least ``least_bytes``, the others refer
    to that with the largest id. A page without an id refers to one that has
    an id; rows that share the largest id all keep their payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    full = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = full.where(F.octet_length("payload") >= least_bytes)
    kept = (large.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").drop("n").hint("rebalance"))
    return full.join(kept, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("page_id").eqNullSafe(F.col("kept")), None).otherwise(F.col("kept")).alias("refers_to"))


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{_ID}{page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {url.replace(chr(13), '%0D').replace(chr(10), '%0A')}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_bundles(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                  frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write what ``find_revisits`` returns as bundles in ``folder``; returns the index.

    ``folder`` is a path or URI in storage that all executors reach. Each task
    writes a file of a new name, so a repeated task never touches an earlier
    one's file; the index only names the files of tasks that succeeded.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_storage(folder)
        files.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        pack, sizes, frame, index = zstandard.ZstdCompressor(level=3), [], bytearray(), []
        out = None

        def close_frame() -> None:
            packed = pack.compress(bytes(frame))
            out.write(packed)
            sizes.append((len(packed), len(frame)))
            frame.clear()

        for batch in batches:
            for row in batch.to_pylist():
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                record = _record(**row, date=date)
                index.append((row["page_id"], name, len(sizes), len(frame), len(record)))
                frame += record
                if len(frame) >= frame_bytes:
                    close_frame()
            yield _batch(index, _INDEX)
            index = []
        if out:
            if frame:
                close_frame()
            table = b"".join(struct.pack("<II", *s) for s in sizes) + struct.pack("<IBI", len(sizes), 0, _SEEKABLE)
            out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
            out.close()

    return stored(records.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, _INDEX), "warc-index")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.record_batch([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)],
                           names=[name for name, _ in fields])


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Where each frame of an open bundle starts, and its compressed size."""
    end = file.size()
    frames, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable bundle")
    table, at, found = file.read_at(8 * frames, end - 9 - 8 * frames), 0, []
    for packed, _ in struct.iter_unpack("<II", table):
        found.append((at, packed))
        at += packed
    return found


def read_frame(file: pa.NativeFile, place: tuple[int, int]) -> bytes:
    return zstandard.ZstdDecompressor().decompress(file.read_at(place[1], place[0]))


def read_record(folder: str, file: str, frame: int, start: int, length: int) -> bytes:
    """One record by its index entry, from one frame."""
    files, root = open_storage(folder)
    with files.open_input_file(f"{root}/{file}") as bundle:
        return read_frame(bundle, seek_table(bundle)[frame])[start:start + length]


def parse_record(data: bytes, at: int = 0) -> tuple[tuple, bytes, int]:
    """The fields of the record at ``at``, its payload, and where the next one starts.

    The digest of a payload that is present is computed anew and must be the one recorded.
    """
    stop = data.index(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in data[at:stop].decode().split("\r\n")[1:])
    number = lambda field: int(x) if field in head and (x := head[field][len(_ID) + 1:-1]) != "None" else None
    end = stop + 4 + int(head["Content-Length"])
    body = data.index(b"\r\n\r\n", stop + 4) + 4
    size = int(data[stop + 4:body].split(b"Content-Length: ")[1].split(b"\r\n")[0])
    digest, payload = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex(), data[body:end]
    if head["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {head['WARC-Record-ID']}")
    fields = (number("WARC-Record-ID"), head.get("WARC-Target-URI"), head["WARC-Type"], number("WARC-Refers-To"), size, digest)
    return fields, payload, end + 4


def read_bundles(index: DataFrame, folder: str) -> DataFrame:
    """A row for each record in the bundles that ``index`` names, read back frame by frame."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_storage(folder)
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with files.open_input_file(f"{root}/{name}") as bundle:
                for place in seek_table(bundle):
                    data, at, rows = read_frame(bundle, place), 0, []
                    while at < len(data):
                        fields, _, at = parse_record(data, at)
                        rows.append(fields)
                    yield _batch(rows, _RECORD)

    # File names are few bytes but much work. With an explicit number adaptive execution does not merge them.
    tasks = 4 * index.sparkSession.sparkContext.defaultParallelism
    return index.select("file").distinct().repartition(tasks, "file").mapInArrow(read, _RECORD)

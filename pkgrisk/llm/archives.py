"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that are compressed on their own. A table of the frames'
sizes ends each file in a frame that decoders skip, so any tool can unpack the file
as one WARC, while a reader that knows a record's frame and offset fetches just that
frame. A page whose content was stored before becomes a revisit record without content.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import materialize
from .textarrays import chunks

#: Uncompressed bytes after which a frame is closed.
FRAME_BYTES = 1 << 20
#: Magic numbers of the skippable frame and of the seek table that it holds.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, date: str, payload: bytes, first_id: int | None) -> bytes:
    """One WARC record. With ``first_id`` it is a revisit of that page, and holds the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first_id is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first_id is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>"]
    lines += [f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if first_id is not None:
        lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{first_id}>"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes, int]]:
    """Each record's offset, header fields, payload, and the payload's full length."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        block = data[end + 4 : end + 4 + int(fields["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        yield at, fields, payload, int(re.search(rb"Content-Length: (\d+)", http)[1])
        at = end + 4 + len(block) + 4


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    import zstandard

    compressor, rows, table, frame = zstandard.ZstdCompressor(level=3), [], [], bytearray()
    batch = next(batches, None)
    if batch is None:
        return
    # a repeated attempt writes a file of its own; the index names the files of the attempts that count
    name = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.zst"
    store, path = fs.FileSystem.from_uri(name)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path, compression=None) as out:

        def close() -> None:
            packed = compressor.compress(bytes(frame))
            out.write(packed)
            table.append((len(packed), len(frame)))
            frame.clear()

        while batch is not None:
            for part in chunks(iter([batch]), "html"):
                for row in part.to_pylist():
                    rows.append((row["page_id"], name, len(table), len(frame)))
                    frame += record(row["page_id"], row["url"], date, (row["html"] or "").encode(), row["first_id"])
                    if len(frame) >= FRAME_BYTES:
                        close()
            batch = next(batches, None)
        if frame:
            close()
        entries = b"".join(struct.pack("<II", *sizes) for sizes in table)
        out.write(struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(table), 0, SEEKABLE))
    names = ["page_id", "archive", "frame", "offset"]
    kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64()]
    yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds], names=names)


def write_archives(pages: DataFrame, folder: str, *, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> DataFrame:
    """Write a record for each page to new files in ``folder``, which all executors must reach.

    Reads page_id, url and html. Of pages with equal content of at least ``least_bytes`` bytes the one with
    the smallest page_id is stored as a response and the others as revisits of it; rows that repeat that id are
    responses, too. Null html is empty content. Returns the index: ``page_id``, ``archive`` (the
    file), ``frame`` (its number in the file) and ``offset`` (of the record in the unpacked frame).
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    firsts = rows.where(F.col("bytes") >= least_bytes).groupBy("digest", "bytes").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")
    )
    firsts = materialize(firsts.where("n > 1").drop("n"), "repeated-payloads")
    rows = rows.join(firsts, ["digest", "bytes"], "left")
    first_id = F.when(F.col("first_id") != F.col("page_id"), F.col("first_id"))
    rows = rows.select("page_id", "url", "html", first_id.alias("first_id"))
    index = rows.mapInArrow(lambda b: _write(b, folder, date), "page_id long, archive string, frame int, offset long")
    return materialize(index, "archive-index")


def seek_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Where each frame of an archive begins and how many bytes it has."""
    size = file.size()
    file.seek(size - 9)
    frames, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 8 * frames)
    sizes = [packed for packed, _ in struct.iter_unpack("<II", file.read(8 * frames))]
    return list(zip(accumulate(sizes, initial=0), sizes))


def _page(name: str) -> int | None:
    """The page_id in a record's name; a page without one has an empty name."""
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    import zstandard

    decompressor = zstandard.ZstdDecompressor()
    for row in (row for batch in batches for row in batch.to_pylist()):
        store, path = fs.FileSystem.from_uri(row["archive"])
        with store.open_input_file(path) as file:
            at, size = seek_table(file)[row["frame"]]
            file.seek(at)
            data = decompressor.decompress(file.read(size))
        found, wanted = [], set(row["offsets"])
        for offset, fields, payload, length in parse(data):
            if offset in wanted:
                whole = fields["WARC-Type"] == "response"
                found.append(
                    {
                        "page_id": _page(fields["WARC-Record-ID"]),
                        "record_type": fields["WARC-Type"],
                        "refers_to": None if whole else _page(fields["WARC-Refers-To"]),
                        "payload_bytes": length,
                        "payload_digest": digest(payload) if whole else fields["WARC-Payload-Digest"][5:],
                        "payload": payload if whole and payloads else None,
                    }
                )
        yield pa.RecordBatch.from_pylist(found, schema=_RECORDS)


_RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def read_archives(index: DataFrame, *, payloads: bool = True) -> DataFrame:
    """Read the records that ``index`` names, unpacking only the frames that hold one.

    Returns ``page_id``, ``record_type``, ``refers_to`` (the response's page_id for a revisit), ``payload_bytes`` and
    ``payload_digest`` of the full content, and ``payload`` (null for revisits, or without ``payloads``).
    A response's digest is computed from what was read.
    """
    # a fixed number of tasks: the index is small, but what it leads to is not
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frames = index.repartition(tasks, "archive", "frame").groupBy("archive", "frame").agg(F.collect_list("offset").alias("offsets"))
    return frames.mapInArrow(
        lambda b: _read(b, payloads),
        "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary",
    )

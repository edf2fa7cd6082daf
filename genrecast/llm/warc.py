"""WARC archives as seekable Zstandard bundles.

Records are grouped into independent frames. A seek table at the end of the
file gives the frames' sizes, and a record is addressed by its frame and its
offset within it, so one record is read by fetching and decompressing one
frame. Any Zstandard tool can also decompress the whole file.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genrecast.llm.common import table
from genrecast.llm.files import read_part, write_new
from genrecast.session import work_dir

#: Payload bytes after which a frame, and after which a file, is closed.
FRAME_BYTES, FILE_BYTES = 1 << 20, 32 << 20
#: Numbers that the seekable format fixes: skippable frame, end of seek table.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_NAMES = uuid.uuid5(uuid.NAMESPACE_URL, "urn:warc:record")


def record_id(page_id: int | None) -> str:
    """The record's URN; the same page always has the same one, a page without
    id a new one."""
    return f"<urn:uuid:{uuid.uuid4() if page_id is None else uuid.uuid5(_NAMES, str(page_id))}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, response_id: int | None) -> bytes:
    """A WARC/1.1 record. A revisit leaves out the payload and names the
    record that has it."""
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if response_id is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http; msgtype=response",
        f"X-Payload-Length: {len(payload)}",
    ]
    if page_id is not None:
        lines.append(f"X-Page-ID: {page_id}")
    if url:
        lines.append("WARC-Target-URI: " + "".join(url.split()))
    if response_id is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: {record_id(response_id)}")
        lines.append(f"X-Refers-To-Page-ID: {response_id}")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block += payload if response_id is None else b""
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(content: bytes, offset: int = 0) -> tuple[dict[str, str], bytes, int]:
    """(headers, payload, end) of the record at an offset of a frame."""
    middle = content.index(b"\r\n\r\n", offset) + 4
    headers = dict(line.split(": ", 1) for line in content[offset : middle - 4].decode().split("\r\n")[1:])
    end = middle + int(headers["Content-Length"])
    return headers, content[content.index(b"\r\n\r\n", middle) + 4 : end], end + 4


class Bundle:
    """A file in the making: closed frames, their sizes and records' places."""

    def __init__(self) -> None:
        self.frames: list[bytes] = []
        self.sizes: list[tuple[int, int]] = []
        self.places: list[tuple[int | None, int, int]] = []
        self.open = bytearray()
        self.total = 0

    def add(self, page_id: int | None, record: bytes) -> None:
        self.places.append((page_id, len(self.frames), len(self.open)))
        self.open += record
        self.total += len(record)
        if len(self.open) >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.frames.append(zstandard.ZstdCompressor(level=3).compress(bytes(self.open)))
            self.sizes.append((len(self.frames[-1]), len(self.open)))
            self.open.clear()

    def content(self) -> bytes:
        """The frames, then the seek table in a frame that decoders skip."""
        self.close_frame()
        entries = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        tail = entries + struct.pack("<IBI", len(self.sizes), 0, _SEEKABLE)
        return b"".join(self.frames) + struct.pack("<II", _SKIPPABLE, len(tail)) + tail


def seek_table(folder: str, name: str) -> list[tuple[int, int]]:
    """(start, length) of each frame of a file, from its end alone."""
    frames, _, magic = struct.unpack("<IBI", read_part(folder, name, -9))
    if magic != _SEEKABLE:
        raise ValueError(f"{name} has no seek table")
    entries = struct.iter_unpack("<II", read_part(folder, name, -9 - 8 * frames, 8 * frames))
    places, start = [], 0
    for length, _ in entries:
        places.append((start, length))
        start += length
    return places


def read_frame(folder: str, name: str, place: tuple[int, int]) -> bytes:
    return zstandard.ZstdDecompressor().decompress(read_part(folder, name, *place))


def read_record(folder: str, name: str, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record, fetching only its frame."""
    headers, payload, _ = parse_record(read_frame(folder, name, seek_table(folder, name)[frame]), offset)
    return headers, payload


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 of bytes."""

    @F.arrow_udf("string")
    def digest(column: pa.Array) -> pa.Array:
        return pa.array([base64.b32encode(hashlib.sha1(p.as_buffer()).digest()).decode() for p in column])

    return digest(payload)


def write_archives(
    pages: DataFrame, folder: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write a record per page and return where each is: (page_id, file,
    frame, offset).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest id is written in full and the others refer to it. A null
    page is an empty payload. Page ids are expected to be unique; rows that
    repeat one become records of the same id. A null id is left out.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", payload_digest("payload"))
    # Copies are found on (id, digest) alone; a popular payload is one row here.
    shared = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
    shared = shared.agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Spark splits the copies of a popular payload over tasks only when the other
    # side of the join is a stored table.
    shared = shared.checkpoint()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = Bundle()

        def flush() -> pa.RecordBatch:
            name = write_new(folder, ".warc.zst", bundle.content())
            ids, frames, offsets = zip(*bundle.places)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([name] * len(ids)), pa.array(frames, pa.int64()), pa.array(offsets, pa.int64())],
                ["page_id", "file", "frame", "offset"],
            )

        for batch in batches:
            for page_id, url, content, digest, response in zip(*batch.columns):
                refers_to = response.as_py()
                if refers_to == page_id.as_py():
                    refers_to = None
                bundle.add(page_id.as_py(), make_record(page_id.as_py(), url.as_py(), content.as_py(), digest.as_py(), refers_to))
                if bundle.total >= FILE_BYTES:
                    yield flush()
                    bundle = Bundle()
        if bundle.places:
            yield flush()

    small = F.when(F.octet_length("payload") >= least_bytes, F.col("response"))
    linked = rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", small.alias("response"))
    return linked.mapInArrow(write, "page_id long, file string, frame long, offset long").checkpoint()


def read_archives(places: DataFrame, folder: str) -> DataFrame:
    """What the archives' records say: (page_id, payload_bytes, payload_digest,
    record_type, refers_to). The digest of a response is taken from the payload
    read, that of a revisit from its header."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                for place in seek_table(folder, name):
                    content, at, found = read_frame(folder, name, place), 0, []
                    while at < len(content):
                        headers, payload, at = parse_record(content, at)
                        revisit = headers["WARC-Type"] == "revisit"
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if not revisit:
                            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        found.append({
                            "page_id": int(headers["X-Page-ID"]) if "X-Page-ID" in headers else None,
                            "payload_bytes": int(headers["X-Payload-Length"]) if revisit else len(payload),
                            "payload_digest": digest,
                            "record_type": headers["WARC-Type"],
                            "refers_to": int(headers["X-Refers-To-Page-ID"]) if revisit else None,
                        })
                    yield pa.RecordBatch.from_pylist(found, kind)

    kind = pa.schema([
        ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()),
    ])
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    # The list of files is tiny, but reading them isn't: each gets a task.
    files = places.select("file").distinct()
    return files.repartition(max(1, files.count())).mapInArrow(read, schema)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and report what the archives hold, one row per page.

    The files stay in a new folder under the session's checkpoint folder.
    """
    folder = work_dir(spark, "warc")
    return read_archives(write_archives(table(spark, tables_dir, "pages"), folder), folder)

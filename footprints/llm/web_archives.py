"""Store web pages as compressed WARC archives that can be read from the middle.

Records are gathered into bundles of about ``BUNDLE_BYTES``, and each bundle is a Zstandard
frame of its own. An archive ends with a seek table in the seekable Zstandard format: a frame
that other readers skip, with the size of every frame. An index maps each record to its
archive, frame and place in the frame, so that one record costs one frame to read.

A payload that several pages share is stored once, with the page of the largest id; the
others get short revisit records that refer to it. Pages are told apart by digests, and
payloads held by very many pages are dealt out over tasks. Texts themselves are only moved
when the list of revisits is too long to be broadcast, and then by page id.

Every task writes archives under new names into a folder that all machines share, through
pyarrow's file systems (local or mounted folders, HDFS with its client library, object
stores). The index is written by Spark, which keeps the rows of successful tasks only: an
archive that the index doesn't name was left by a lost task.

Defined results: a NULL payload is an empty one; a NULL address leaves out that field, and
characters that a URI can't hold are written in percent form; a page without an id is stored
whole; pages that repeat both id and payload of a stored page are stored whole like it; an
empty table gives an empty index.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprints.operators.skew import join_splitting_hot_keys
from footprints.session import new_run_dir, store_table

BUNDLE_BYTES = 1 << 20
HOT_ROWS = 100_000  # pages with one payload that a task looks up
# Seekable Zstandard format: a skippable frame that ends with its own mark.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
URI_CHARACTERS = "%/:=&?~#+!$,;'@()*[]"

INDEX_SCHEMA = "record_id string, page_id string, archive string, frame int, start long, length long"
RECORD_SCHEMA = "record_id string, page_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long"


def record_name(page_id: str | None, digest: str) -> str:
    """The same record identifier for a page and payload in every run."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def warc_record(fields: dict[str, str | int | None], block: bytes) -> bytes:
    """A record with those of the named fields that have a value."""
    named = {**fields, "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in named.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def page_record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> tuple[str, bytes]:
    """Identifier and record of a page, or of its revisit to the page with the same payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    name = record_name(page_id, digest)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name,
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=URI_CHARACTERS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": None if page_id is None else quote(page_id),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": record_name(refers_to, digest),
            "Refers-To-Page-ID": quote(refers_to),
        }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return name, warc_record(fields, http + payload if refers_to is None else http)


class ArchiveWriter:
    """Writes bundles as frames of one archive, then the seek table."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = fs.FileSystem.from_uri(self.path)
        system.create_dir(path.rpartition("/")[0])
        self.file, self.sizes = system.open_output_stream(path, compression=None), []

    def write_frame(self, bundle: bytes) -> int:
        """Write a frame and return its number."""
        frame = zstandard.ZstdCompressor(level=3).compress(bundle)
        self.file.write(frame)
        self.sizes.append((len(frame), len(bundle)))
        return len(self.sizes) - 1

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


class ArchiveReader:
    """Reads single frames of an archive by its seek table."""

    def __init__(self, path: str):
        system, inner = fs.FileSystem.from_uri(path)
        self.file, size = system.open_input_file(inner), system.get_file_info(inner).size
        frames, _, mark = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if mark != SEEKABLE:
            raise ValueError(f"no seek table in {path}")
        table = self.file.read_at(8 * frames, size - 9 - 8 * frames)
        self.places, at = [], 0
        for compressed, full in struct.iter_unpack("<II", table):
            self.places.append((at, compressed, full))
            at += compressed

    def frame(self, number: int) -> bytes:
        at, compressed, full = self.places[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(compressed, at), max_output_size=full)


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id, digest, refers_to`` for pages whose payload is stored with another page."""
    digests = store_table(pages.where(F.octet_length("payload") >= least_bytes).select("page_id", "digest"), "archive-digests")
    copied = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    found = join_splitting_hot_keys(digests, copied, "digest", HOT_ROWS).where("page_id <> refers_to")
    return found.select("page_id", "digest", F.col("refers_to").cast("string").alias("refers_to")).distinct()


def write_archives(
    pages: DataFrame, folder: str | None = None, page_id: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0, captured: datetime | None = None
) -> DataFrame:
    """Write a record for every page into new archives in ``folder``; return their index.

    The index has ``record_id, page_id, archive, frame, start, length``, where ``start`` is
    the place of the record in its unpacked frame. Payloads of fewer than ``least_bytes``
    are always stored whole. ``captured`` is the date of the records, by default now.
    ``folder`` must be visible to all executors; by default it is a new one in the session's
    shared folder.
    """
    folder = folder or new_run_dir(pages.sparkSession, "web-archives")
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), body.alias("payload")).withColumn("digest", F.sha1("payload"))
    marked = rows.join(revisits(rows, least_bytes), ["page_id", "digest"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, bundle, places, size = None, [], [], 0

        def flush() -> pa.RecordBatch:
            frame = archive.write_frame(b"".join(bundle))
            columns = [list(c) for c in zip(*((*p[:2], archive.path, frame, *p[2:]) for p in places), strict=True)]
            types = [pa.string()] * 3 + [pa.int32(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["record_id", "page_id", "archive", "frame", "start", "length"])

        for batch in batches:
            if archive is None and batch.num_rows:
                archive = ArchiveWriter(folder)
                about = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": date, "Content-Type": "application/warc-fields"}
                archive.write_frame(warc_record(about, b"format: WARC File Format 1.1\r\n"))
            for row in zip(*batch.columns, strict=True):
                key, address, text, refers_to = (value.as_py() for value in row)
                name, record = page_record(key, address, text.encode(), refers_to, date)
                bundle.append(record)
                places.append((name, key, size, len(record)))
                size += len(record)
                if size >= BUNDLE_BYTES:
                    yield flush()
                    bundle, places, size = [], [], 0
        if bundle:
            yield flush()
        if archive:
            archive.close()

    written = marked.select(F.col("page_id").cast("string"), F.col("url").cast("string"), "payload", "refers_to").mapInArrow(run, INDEX_SCHEMA)
    return store_table(written, "archive-index")


def parse_record(record: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Fields, HTTP header and payload of a page's record; the payload must have its digest."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "response" and f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}" != fields["WARC-Payload-Digest"]:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} differs from its digest")
    return fields, http, payload


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that rows of an index name, each frame read once.

    Columns are ``record_id, page_id, url, record_type, refers_to`` (page id),
    ``payload_digest, payload_bytes`` (both of the full payload, also for revisits) and
    ``payload``, NULL for revisits. Filter the index to read only some records.
    """
    # a fixed number of tasks: a small index may stand for large archives
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = index.select("archive", "frame", "start", "length").repartition(tasks, "archive", "frame").sortWithinPartitions("archive", "frame", "start")
    names = ["record_id", "page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes"] + ["payload"] * with_payload

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, number, reader, bundle, found, size = None, None, None, b"", [], 0

        def flush() -> pa.RecordBatch:
            types = [pa.string()] * 6 + [pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], types[i]) for i in range(len(names))], names=names)

        for batch in batches:
            for archive, frame, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if archive != path:
                    path, number, reader = archive, None, ArchiveReader(archive)
                if frame != number:
                    number, bundle = frame, reader.frame(frame)
                fields, http, payload = parse_record(bundle[start : start + length])
                key, refers_to = (None if (value := fields.get(name)) is None else unquote(value) for name in ("Page-ID", "Refers-To-Page-ID"))
                full = int(http.rpartition(b"Content-Length: ")[2])
                whole = payload if fields["WARC-Type"] == "response" else None
                found.append((fields["WARC-Record-ID"], key, fields.get("WARC-Target-URI"), fields["WARC-Type"], refers_to, fields["WARC-Payload-Digest"].removeprefix("sha1:"), full, whole))
                size += len(payload) if with_payload else 1000
                if size >= 8 * BUNDLE_BYTES:
                    yield flush()
                    found, size = [], 0
        if found:
            yield flush()

    return wanted.mapInArrow(run, RECORD_SCHEMA + ", payload binary" * with_payload)

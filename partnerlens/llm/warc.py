"""WARC archives in Zstandard: one frame per record, with a dictionary in a leading skippable frame.

Tasks write and read archives in shared storage on their own; only the list of finished archives is a table. An archive
counts once its task has reported it, so files left by a lost or repeated task are never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerlens.session import cut_lineage, new_run_dir

DICTIONARY_MAGIC = 0x184D2A5D
_ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
#: Compressed bytes after which a task starts the next archive, so reading spreads over tasks too.
ARCHIVE_BYTES = 64 << 20
#: Payload bytes that an archive's dictionary is trained on, and the dictionary's size.
SAMPLE_BYTES, DICTIONARY_BYTES = 2 << 20, 32 << 10
_CHUNK = 256 << 10
RECORD_SCHEMA = ("record_id string, record_type string, uri string, payload_bytes bigint, payload_digest string, "
                 "refers_to string, payload binary, archive string, error string")


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a Hadoop-style address."""
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri({"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + ":" + rest)


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _field(value: object) -> str:
    """A header value: one line, whatever the data holds."""
    return " ".join(str(value).split())


def render(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit without payload where ``refers_to`` names the response that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{record_id}>",
            f"WARC-Date: {date}", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{digest_of(payload)}"]
    if uri is not None:
        head.append(f"WARC-Target-URI: {_field(uri)}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(record: bytes) -> dict:
    """Fields of one record. Raises ValueError if headers are missing or lengths or the digest disagree."""
    head, mark, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not mark or not lines[0].startswith("WARC/1."):
        raise ValueError("no WARC header")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(fields)
    if missing:
        raise ValueError(f"missing headers: {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"Content-Length is {length}, the record holds {len(rest) - 4}")
    payload, declared = rest[:length], None
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, mark, payload = payload.partition(b"\r\n\r\n")
        if not mark:
            raise ValueError("no HTTP header")
        declared = next((int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")), None)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] == "response":
        checked = digest if fields.get("warc-payload-digest", "").startswith("sha1:") else ""
        if declared not in (None, len(payload)) or checked and checked != digest_of(payload):
            raise ValueError("payload does not match its length or digest")

    def plain(name: str) -> str | None:
        """An id as given, or the page id that ``render`` made it from."""
        value = fields.get(name)
        return value[len("<urn:page:"):-1] if value and value.startswith("<urn:page:") else value

    return {"record_id": plain("warc-record-id"), "record_type": fields["warc-type"], "uri": fields.get("warc-target-uri"),
            "payload_bytes": len(payload) if declared is None else declared, "payload_digest": digest,
            "refers_to": plain("warc-refers-to"), "payload": payload}


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for short records, or none where the samples are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3).as_bytes()
    except zstandard.ZstdError:
        return b""


def pack(records: Iterator[bytes], folder: str) -> Iterator[tuple[str, int]]:
    """Write records to new archives in ``folder``; yields the address and record count of each finished one."""
    storage, root = open_storage(folder)
    storage.create_dir(root, recursive=True)
    while True:
        first, size = [], 0
        for record in records:
            first.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not first:
            return
        dictionary = train_dictionary(first)
        compressor = zstandard.ZstdCompressor(
            level=3, write_checksum=True, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        name, written = f"{uuid.uuid4().hex}.warc.zst", 0
        with storage.open_output_stream(f"{root}/{name}", compression=None) as out:
            if dictionary:
                out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
            for record in chain(first, records):
                out.write(compressor.compress(record))
                written += 1
                if written >= len(first) and out.tell() >= ARCHIVE_BYTES:
                    break
        yield f"{folder}/{name}", written


def unpack(stream: BinaryIO) -> Iterator[bytes]:
    """Records of an archive, one frame at a time. Raises ValueError where a frame is damaged or cut short."""
    held = stream.read(8)
    dictionary = None
    if len(held) == 8 and struct.unpack("<I", held[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", held[4:])[0]
        body, held = stream.read(size), b""
        if len(body) < size:
            raise ValueError("the dictionary frame is cut short")
        if body.startswith(_ZSTD_MAGIC):  # the dictionary may be compressed itself
            body = zstandard.ZstdDecompressor().decompressobj().decompress(body)
        dictionary = zstandard.ZstdCompressionDict(body)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    while held := held or stream.read(_CHUNK):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not held:
                raise ValueError("the last frame is cut short")
            try:
                parts.append(frame.decompress(held))
            except zstandard.ZstdError as error:
                raise ValueError(f"damaged frame: {error}") from error
            held = frame.unused_data if frame.eof else stream.read(_CHUNK)
        yield b"".join(parts)


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", folder: str | None = None) -> DataFrame:
    """Write one record per page and return the finished archives (archive, records).

    Of pages with equal payloads, that with the largest page_id is the response and the others are revisits that refer
    to it. Null html counts as empty, null urls leave the address out, null ids sort lowest. Rows that repeat both id
    and payload are all written alike. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("string").alias("id"), F.col("page_id").alias("number"), "url",
                        payload.alias("payload"), F.sha1(payload).alias("sha"))
    latest = rows.groupBy("sha").agg(F.max("number").alias("latest"))
    records = rows.join(latest, "sha").select(
        "id", "url", "payload", F.when(~F.col("number").eqNullSafe(F.col("latest")), F.col("latest").cast("string"))
        .alias("refers_to"))
    target = folder or new_run_dir(pages.sparkSession, "warc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rendered() -> Iterator[bytes]:
            for batch in batches:
                for i in range(0, batch.num_rows, 200):
                    part = batch.slice(i, 200)
                    for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in part.columns)):
                        yield render(page_id or "", url, payload, refers_to, date)
        for archive, n in pack(rendered(), target):
            yield pa.RecordBatch.from_arrays([pa.array([archive]), pa.array([n], pa.int64())], ["archive", "records"])

    return cut_lineage(records.mapInArrow(run, "archive string, records bigint"), "warc-lists")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives named in column ``archive``, checked; see ``RECORD_SCHEMA``.

    A record with missing headers, a wrong length or a wrong digest gives a row with only ``archive`` and ``error``.
    A damaged frame does too and ends its archive, since the next frame's start is unknown.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, t) for n, t in (
            ("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary()), ("archive", pa.string()),
            ("error", pa.string()))])

        def records(archive: str) -> Iterator[dict]:
            storage, path = open_storage(archive)
            with storage.open_input_stream(path, compression=None) as stream:
                try:
                    for record in unpack(stream):
                        try:
                            row = parse(record)
                            yield row | {"archive": archive} | ({} if payloads else {"payload": None})
                        except ValueError as error:
                            yield {"archive": archive, "error": str(error)}
                except ValueError as error:
                    yield {"archive": archive, "error": str(error)}

        for batch in batches:
            for archive in batch.column(0).to_pylist():
                held = []
                for row in records(archive):
                    held.append(row)
                    if len(held) == 200:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
                if held:
                    yield pa.RecordBatch.from_pylist(held, schema)

    # one archive is one unit of work: deal them out evenly
    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(run, RECORD_SCHEMA)

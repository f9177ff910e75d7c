"""Web archives (WARC) as a Spark data source, for writing and reading."""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import StructType

from stridelake.llm.mapped_arrays import local_path

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, "
          "refers_to string, payload_bytes long, payload binary")
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "_archives.json"
HEAD_BYTES = 16_384
ROWS, BATCH_BYTES = 1000, 16_000_000


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    path = local_path(folder)
    return (fs.LocalFileSystem(), path) if path is not None else fs.FileSystem.from_uri(folder)


def _member(record: bytes) -> bytes:
    """A gzip member whose header tells its own length, so that readers can skip it."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    size = 12 + 12 + len(body) + 8
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size, len(record) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _clean(value: str) -> str:
    return " ".join(value.split())  # a line break would end the header


def format_record(record_id: str, record_type: str, target_uri: str | None, refers_to: str | None, payload: bytes) -> bytes:
    """A response or revisit record. A revisit keeps the HTTP header of the full payload, not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if record_type == "revisit" else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = {"WARC-Type": record_type, "WARC-Record-ID": f"<{_clean(record_id)}>", "WARC-Date": "1970-01-01T00:00:00Z",
            "WARC-Target-URI": _clean(target_uri or ""), "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if record_type == "revisit":
        head |= {"WARC-Refers-To": f"<{_clean(refers_to or '')}>", "WARC-Profile": SAME_PAYLOAD}
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one archive; the manifest, written last, names those of tasks that counted."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, folder = _store(self.folder)
        store.create_dir(folder, recursive=True)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            out = out or store.open_output_stream(f"{folder}/{name}", compression=None)
            columns = [batch.column(batch.schema.get_field_index(c)) for c in ("record_id", "record_type", "target_uri", "refers_to", "payload")]
            for row in zip(*columns, strict=True):
                out.write(_member(format_record(*(x.as_py() for x in row))))
        if out:
            out.close()
        return Written([name] if out else [])

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = _store(self.folder)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{MANIFEST}") as out:
            out.write(json.dumps(sorted(f for m in messages if m for f in m.files)).encode())


@dataclass
class Archive(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    """One partition per archive. Filters on header fields are applied before a payload is unpacked."""

    def __init__(self, folder: str, payload: bool):
        self.folder, self.payload, self.wanted = folder, payload, []

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.wanted.append((f.attribute[0], {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self) -> list[Archive]:
        store, folder = _store(self.folder)
        with store.open_input_stream(f"{folder}/{MANIFEST}") as source:
            return [Archive(f"{self.folder}/{name}") for name in json.loads(source.read())] or [Archive("")]

    def records(self, path: str) -> Iterator[tuple]:
        store, inner = _store(path)
        with store.open_input_file(inner) as source:
            at, end = 0, source.size()
            while at < end:
                source.seek(at)
                start = source.read(24)
                size = struct.unpack("<I", start[16:20])[0]
                source.seek(at + 24)
                packed, at = source.read(size - 24), at + size
                unpacker = zlib.decompressobj(-15)
                record = unpacker.decompress(packed, HEAD_BYTES)
                while b"\r\n\r\n" not in record or record.count(b"\r\n\r\n") < 2:
                    more = unpacker.decompress(unpacker.unconsumed_tail, HEAD_BYTES)
                    if not more:
                        break
                    record += more
                head, http, begun = record.split(b"\r\n\r\n", 2)
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                row = {c: fields.get(h, "").strip("<>") or None for c, h in HEADERS.items()}
                row["payload_digest"] = base64.b32decode(row["payload_digest"].removeprefix("sha1:")).hex()
                if any(row[c] not in values for c, values in self.wanted):
                    continue
                length = int(http.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])
                payload = None
                if self.payload and row["record_type"] != "revisit":
                    payload = (begun + unpacker.decompress(unpacker.unconsumed_tail) + unpacker.flush())[:length]
                yield (*row.values(), length, payload)

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        names = [*HEADERS, "payload_bytes", "payload"]
        schema = pa.schema([(n, {"payload_bytes": pa.int64(), "payload": pa.binary()}.get(n, pa.string())) for n in names])
        rows, held = [], 0
        for row in self.records(partition.path) if partition.path else ():
            rows.append(row)
            held += len(row[-1] or b"")
            if len(rows) >= ROWS or held > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)


class WarcDataSource(DataSource):
    """``format("warc")``: options ``path`` and, for reading, ``payload`` (false leaves payloads packed)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def write_archives(records: DataFrame, folder: str) -> None:
    """Write ``record_id, record_type, target_uri, refers_to, payload`` as archives under a new folder.

    A null payload is empty; null addresses are left blank. Other columns are ignored.
    """
    records.sparkSession.dataSource.register(WarcDataSource)
    columns = records.selectExpr("coalesce(record_id, '') record_id", "record_type", "target_uri", "refers_to",
                                 "coalesce(payload, cast('' as binary)) payload")
    columns.write.format("warc").option("path", folder).mode("append").save()


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """Records of the archives under a folder, columns as in ``SCHEMA``.

    Equality filters on the header columns are applied to the headers, before any payload
    is unpacked; ``payload=False`` unpacks none.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("path", folder).option("payload", str(payload)).load()

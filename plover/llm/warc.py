"""WARC web archives as a Spark data source, written and read in parallel.

Each task writes one gzip file, a member per record. A member's header carries its packed
size, so a reader can look at a record's own headers and step over a payload that nobody
asked for. A list of finished files, with places to cut them, is written last: attempts
that failed are never read, and large files are read by several tasks.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
)
COLUMNS = [field.split()[0] for field in SCHEMA.split(", ")]
# The header that holds each column; filters on these are decided before a payload is unpacked.
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
PAYLOAD_BYTES = "WARC-Payload-Length"
REPEATED = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# Pages carry no time of their own.
DATE = "1970-01-01T00:00:00Z"
FILES = "_files.json"
SPLIT_BYTES = 64 << 20
BATCH_BYTES = 4 << 20
# gzip member with an extra field: its name, its size, and the packed size it holds.
MEMBER = struct.Struct("<4BI2BH2sHI")


def clean(value: str) -> str:
    """Header values are one line."""
    return " ".join(value.split())


def record_bytes(row: dict) -> bytes:
    """One record: response records hold the payload, revisit records only refer to it."""
    payload = row["payload"] or b""
    block = b"" if row["record_type"] == "revisit" else HTTP_HEAD + payload
    headers = {name: clean(row[column]) for column, name in HEADERS.items() if row[column] is not None}
    headers |= {"WARC-Date": DATE, PAYLOAD_BYTES: row["payload_bytes"], "Content-Type": "application/http; msgtype=response"}
    if row["record_type"] == "revisit":
        headers["WARC-Profile"] = REPEATED
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def packed_member(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, -zlib.MAX_WBITS)
    packed = packer.compress(data) + packer.flush()
    head = MEMBER.pack(0x1F, 0x8B, 8, 4, 0, 0, 255, 8, b"WL", 4, len(packed))
    return head + packed + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


@dataclass
class Written(WriterCommitMessage):
    file: str
    cuts: list[int]


@dataclass
class Part(InputPartition):
    file: str
    start: int
    end: int


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, folder = filesystem(self.path)
        store.create_dir(folder, recursive=True)
        file, cuts, size = f"{uuid.uuid4().hex}.warc.gz", [0], 0
        with store.open_output_stream(f"{folder}/{file}", compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    member = packed_member(record_bytes(batch.slice(i, 1).to_pylist()[0]))
                    if size - cuts[-1] >= SPLIT_BYTES:
                        cuts.append(size)
                    out.write(member)
                    size += len(member)
        return Written(file, [*cuts, size])

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = filesystem(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{FILES}") as out:
            out.write(json.dumps({m.file: m.cuts for m in messages if m}).encode())


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality and membership tests of header columns; return the rest to Spark."""
        for found in filters:
            column = found.attribute[0] if isinstance(found, (EqualTo, In)) else None
            if column not in HEADERS:
                yield found
                continue
            values = {found.value} if isinstance(found, EqualTo) else set(found.value)
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> list[Part]:
        store, folder = filesystem(self.path)
        if store.get_file_info(f"{folder}/{FILES}").type == fs.FileType.NotFound:
            files = store.get_file_info(fs.FileSelector(folder))
            return [Part(f.base_name, 0, f.size) for f in files if f.base_name.endswith(".warc.gz")]
        with store.open_input_stream(f"{folder}/{FILES}") as source:
            files = json.loads(source.read())
        return [Part(file, a, b) for file, cuts in files.items() for a, b in zip(cuts, cuts[1:]) if b > a]

    def read(self, part: Part | None) -> Iterator[pa.RecordBatch]:
        if part is None:  # An archive without records has no partitions.
            return
        store, folder = filesystem(self.path)
        types = [pa.int64() if c == "payload_bytes" else pa.binary() if c == "payload" else pa.string() for c in COLUMNS]
        schema = pa.schema(list(zip(COLUMNS, types)))
        rows, held = [], 0
        with store.open_input_file(f"{folder}/{part.file}") as source:
            source.seek(part.start)
            while source.tell() < part.end:
                row = self.record(source)
                if row is None:
                    continue
                rows.append(row)
                held += len(row["payload"] or b"") + 500
                if held >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def record(self, source) -> dict | None:
        """The next record, or None if a filter rejects it; then its payload stays packed."""
        size = MEMBER.unpack(source.read(MEMBER.size))[-1]
        end = source.tell() + size + 8
        unpacker = zlib.decompressobj(-zlib.MAX_WBITS)
        packed = source.read(min(size, 2048))
        data = unpacker.decompress(packed)
        while b"\r\n\r\n" not in data:
            data += unpacker.decompress(source.read(2048))
        head, _, block = data.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        row = {column: headers.get(name) for column, name in HEADERS.items()}
        if any(row[column] not in values for column, values in self.wanted.items()):
            source.seek(end)
            return None
        row |= {"payload_bytes": int(headers[PAYLOAD_BYTES]), "payload": None}
        if self.payload and row["record_type"] != "revisit":
            block += unpacker.decompress(source.read(end - 8 - source.tell())) + unpacker.flush()
            row["payload"] = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
        source.seek(end)
        return row


class WarcSource(DataSource):
    """Format ``warc``. Options: ``path``, and ``payload=false`` to leave payloads packed."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true") == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def archive_records(pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 100) -> DataFrame:
    """One record per page: of equal payloads that with the smallest id is a response, others revisit it.

    Payloads under ``least_bytes`` are always responses. A null payload is empty; a page
    without an id or url lacks that header. Rows that repeat the smallest id are responses too.
    """
    rows = pages.select(F.col(id).cast("long").alias("id"), F.col(url).alias("target_uri"), F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    first = rows.where(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(first.drop("n"), "digest", "left")
    again = F.col("first") != F.col("id")
    return rows.select(
        page_urn(F.col("id")).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(again, page_urn(F.col("first"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        "payload_bytes",
        F.when(again, None).otherwise(F.col("payload")).alias("payload"),
    )


def page_urn(id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), id.cast("string"), F.lit(">"))


def page_number(urn: Column) -> Column:
    return F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def write_archive(records: DataFrame, path: str) -> None:
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Read an archive folder. Turns on the session's setting that hands header filters to Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)

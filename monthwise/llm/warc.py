"""Web archive (WARC) files as a Spark data source, and archiving pages without repeated payloads.

Each record is a gzip member of its own whose header states the member's length. A reader can so
parse a record's headers, and leap to the next record without inflating a payload it doesn't
need. Archives of other writers, compressed or not, can be read too.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage

from monthwise.llm.tables import materialize
from monthwise.sources.tables import run_folder

SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_length long, content_type string, payload binary"
)
#: Columns that are headers of a record, by their names in the file.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
#: A writer starts a new file beyond this size, and a reading task takes files of about this size.
FILE_BYTES = 128 << 20


def _filesystem(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(row: dict) -> bytes:
    """One record as a gzip member; a revisit's payload isn't stored, only its digest and length."""
    payload = bytes(row.get("payload") or b"")
    values = {**row, "payload_digest": payload_digest(payload), "content_type": "application/http; msgtype=response"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    lines = [f"{name}: {_one_line(values[column])}" for column, name in HEADERS.items() if values.get(column) is not None]
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode()
    plain = head + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(plain) + packer.flush()
    size = 24 + len(body) + 8
    return (
        b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHQ", 12, b"sl", 8, size)
        + body + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF)
    )


def _one_line(value: object) -> str:
    return " ".join(str(value).splitlines())


class _Inflated(io.RawIOBase):
    """One gzip member's content, read as needed; ``end`` moves the file to the next member."""

    def __init__(self, file) -> None:
        self.file, self.start, self.size = file, file.tell(), None
        head = file.read(24)
        if len(head) == 24 and head[3] & 4 and head[12:14] == b"sl":
            self.size = struct.unpack("<Q", head[16:24])[0]
        self.inflater, self.rest = zlib.decompressobj(31), head

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        out = b""
        while not out and not self.inflater.eof:
            data = self.inflater.unconsumed_tail or self.rest or self.file.read(1 << 16)
            self.rest = b""
            if not data:
                raise EOFError("a compressed record ends too early")
            out = self.inflater.decompress(data, len(buffer))
        buffer[: len(out)] = out
        return len(out)

    def end(self) -> None:
        if self.size is None:
            while self.readinto(bytearray(1 << 16)):
                pass
            self.file.seek(self.file.tell() - len(self.inflater.unused_data))
        else:
            self.file.seek(self.start + self.size)


def _header_lines(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(file, wanted, with_payload: bool) -> Iterator[dict]:
    """The records of an open archive for whose headers ``wanted`` holds."""
    while first := file.read(2):
        file.seek(-len(first), 1)
        member = _Inflated(file) if first == b"\x1f\x8b" else None
        stream = io.BufferedReader(member, 1 << 14) if member else file
        version = stream.readline()
        while version in (b"\r\n", b"\n"):
            version = stream.readline()
        if not version:
            if member:
                member.end()
                continue
            return
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = _header_lines(stream)
        left = int(headers.get("content-length", 0))
        row = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
        if wanted(row):
            row["payload_length"], start = left, None if member else stream.tell()
            if (row["content_type"] or "").startswith("application/http"):
                block = io.BytesIO(stream.read(left)) if with_payload else stream
                http = {} if not left else (block.readline(), _header_lines(block))[1]
                row["payload_length"] = int(http.get("content-length", 0))
                payload = block.read() if with_payload else None
            else:
                payload = stream.read(left) if with_payload else None
            row["payload"] = None if row["record_type"] == "revisit" else payload
            digest = row["payload_digest"] or ""
            if row["payload"] is not None and digest.startswith("sha1:") and digest != payload_digest(row["payload"]):
                raise ValueError(f"the payload of {row['record_id']} doesn't match its digest")
            if start is not None:
                file.seek(start + left)
        elif not member:
            file.seek(left, 1)
        if member:
            member.end()
        yield from [row] if "payload_length" in row else []


@dataclass
class ArchiveFiles(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, columns: list[str], path: str) -> None:
        self.columns, self.path, self.allowed = columns, path, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes comparisons of a header with constants; Spark evaluates the others."""
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            if values is None or len(f.attribute) != 1 or f.attribute[0] not in HEADERS:
                yield f
            else:
                self.allowed[f.attribute[0]] = self.allowed.get(f.attribute[0], values) & values

    def partitions(self) -> list[InputPartition]:
        from pyarrow import fs

        system, path = _filesystem(self.path)
        found = system.get_file_info(path)
        files = [found] if found.is_file else system.get_file_info(fs.FileSelector(path))
        parts, room = [], 0
        for file in sorted(files, key=lambda f: f.path):
            if not file.is_file or file.base_name.startswith(("_", ".")):
                continue
            if not parts or file.size > room:
                parts.append(ArchiveFiles([]))
                room = FILE_BYTES
            parts[-1].paths.append(file.path)
            room -= file.size
        return parts or [ArchiveFiles([])]

    def read(self, partition: ArchiveFiles) -> Iterator[tuple]:
        wanted = lambda row: all(row[column] in values for column, values in self.allowed.items())
        system, _ = _filesystem(self.path)
        for path in partition.paths:
            with io.BufferedReader(system.open_input_file(path), 1 << 20) as file:
                for row in read_records(file, wanted, "payload" in self.columns):
                    yield tuple(row.get(column) for column in self.columns)


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceWriter):
    """Tasks write to a folder of this run; only what successful tasks wrote is moved to the path."""

    def __init__(self, path: str) -> None:
        self.path, self.run = path.rstrip("/"), f"_writing-{uuid.uuid4().hex}"

    def write(self, rows: Iterator) -> WrittenFiles:
        system, path = _filesystem(self.path)
        system.create_dir(f"{path}/{self.run}")
        names, file = [], None
        for row in rows:
            if file is None or file.tell() > FILE_BYTES:
                if file:
                    file.close()
                names.append(f"{uuid.uuid4().hex}.warc.gz")
                file = system.open_output_stream(f"{path}/{self.run}/{names[-1]}", compression=None)
            file.write(record_bytes(row.asDict()))
        if file:
            file.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        system, path = _filesystem(self.path)
        system.create_dir(path)
        for name in (name for message in messages if message for name in message.names):
            system.move(f"{path}/{self.run}/{name}", f"{path}/{name}")
        self.abort(messages)

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        from pyarrow import fs

        system, path = _filesystem(self.path)
        if system.get_file_info(f"{path}/{self.run}").type == fs.FileType.Directory:
            system.delete_dir(f"{path}/{self.run}")


class WarcDataSource(DataSource):
    """``format("warc")``: a file or folder of archives. Without ``payload`` in a given schema, payloads are skipped."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(schema.names, self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder: use mode append")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session, with header filters evaluated in the reader."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    register(spark)
    reader = spark.read.format("warc")
    return (reader if payloads else reader.schema(SCHEMA.removesuffix(", payload binary"))).load(path)


def archive_pages(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_revisit_bytes: int = 0
) -> None:
    """Add a record for every row to the archives in ``path``, with its html in UTF-8 as payload.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the largest id is
    a ``response`` and the others are ``revisit`` records that refer to it and store no payload. All
    other rows are responses. A null html is an empty payload, and a null address has no header.
    Rows that repeat the largest id are responses too; rows with a null id refer to the largest, if
    there is one. Other columns are ignored.
    """
    register(pages.sparkSession)
    folder = run_folder(pages.sparkSession, "archive_pages")
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    repeated = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("id").alias("first_id"))
        .where("rows > 1 and first_id is not null")
    )
    repeated = materialize(repeated.select("digest", "first_id"), folder, "repeated")
    revisit = F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("none")), F.lit(">"))
    records = rows.join(repeated, "digest", "left").select(
        urn("id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.when(revisit, urn("first_id")).alias("refers_to"),
        "payload",
    )
    records.write.format("warc").mode("append").save(path)

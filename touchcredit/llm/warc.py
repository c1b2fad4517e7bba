"""WARC archives as a Spark data source, and archiving pages with revisit records.

``spark.read.format("warc")`` plans one task per archive file.  Each record's
header block is parsed first; predicates on the record type and on other
headers are pushed down and decided there, and the block of a record that does
not match, or whose payload was not asked for, is skipped without being read
into a row.  Writing goes to hidden files that become visible when the whole
job has succeeded, so attempts of lost executors leave no records behind.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from touchcredit.session import new_run_dir, stored

#: Columns that hold a header of the record, by the header's name.
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "warc_date": "WARC-Date", "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
HEADER_COLUMNS = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long"
BATCH_ROWS, BATCH_BYTES = 2_000, 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass
class ArchiveFile(InputPartition):
    path: str

    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class WarcReader(DataSourceReader):
    """Reads records of the archives in a folder; keeps the columns of the schema asked for."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self.columns = schema.fieldNames()
        self.path = options["path"]
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters):
        for one in filters:
            column = one.attribute[0] if isinstance(one, (EqualTo, In)) and len(one.attribute) == 1 else None
            if column in HEADERS:
                self.wanted.append((column, frozenset(one.value if isinstance(one, In) else [one.value])))
            else:
                yield one

    def partitions(self) -> list[ArchiveFile]:
        files, path = _file_system(self.path)
        found = files.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return [ArchiveFile(f.path) for f in sorted(found, key=lambda f: f.path)
                if f.is_file and not f.base_name.startswith(("_", ".")) and f.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        files, _ = _file_system(self.path)
        with files.open_input_file(partition.path) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw
            rows, size = [], 0
            for row in self._records(io.BufferedReader(stream, 1 << 18)):
                rows.append(row)
                size += len(row.get("payload") or b"")
                if len(rows) == BATCH_ROWS or size >= BATCH_BYTES:
                    yield self._batch(rows)
                    rows, size = [], 0
            if rows:
                yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        return pa.RecordBatch.from_arrays(
            [pa.array([r.get(c) for r in rows], kinds.get(c, pa.string())) for c in self.columns], names=self.columns)

    def _records(self, stream: io.BufferedReader) -> Iterator[dict]:
        while (line := stream.readline()):
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
            headers = read_headers(stream)
            size = int(headers["content-length"])
            row = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
            row["record_id"], row["refers_to"] = (v and v.strip("<>") for v in (row["record_id"], row["refers_to"]))
            if not all(row[column] in values for column, values in self.wanted):
                stream.seek(size, io.SEEK_CUR)
                continue
            end = stream.tell() + size
            if headers.get("content-type", "").startswith("application/http"):
                stream.readline()
                row["payload_bytes"] = int(read_headers(stream).get("content-length", end - stream.tell()))
            else:
                row["payload_bytes"] = size
            if "payload" in self.columns and row["record_type"] != "revisit":
                row["payload"] = stream.read(end - stream.tell())
            else:
                stream.seek(end)
            yield row


def read_headers(stream: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    headers = {}
    while (line := stream.readline().strip()):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers


def record_bytes(row: dict, date: str) -> bytes:
    """One WARC/1.1 record; a revisit keeps the HTTP headers and leaves out the payload."""
    payload, revisit = row["payload"] or b"", row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    values = {c: row.get(c) for c in HEADERS} | {"warc_date": row.get("warc_date") or date}
    lines = ["WARC/1.1"]
    for column, name in HEADERS.items():
        if (value := values[column]) is not None:
            value = "".join(f"%{ord(c):02X}" if ord(c) < 32 or ord(c) == 127 else c for c in value)
            lines.append(f"{name}: <{value}>" if column in ("record_id", "refers_to") else f"{name}: {value}")
    if revisit:
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + body + b"\r\n\r\n"


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Writes one file per task under a hidden name; the commit makes the files visible."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        files, path = _file_system(self.path)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc"
        files.create_dir(path, recursive=True)
        with files.open_output_stream(f"{path}/_{name}") as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(record_bytes(row, self.date))
        return WrittenFile(name)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        files, path = _file_system(self.path)
        for message in messages:
            if message is not None:
                files.move(f"{path}/_{message.name}", f"{path}/{message.name}")

    def abort(self, messages: list[WrittenFile | None]) -> None:
        files, path = _file_system(self.path)
        for message in messages:
            if message is not None:
                files.delete_file(f"{path}/_{message.name}")


class WarcDataSource(DataSource):
    """Spark data source ``warc``: a folder of .warc or .warc.gz files.

    The default schema has the headers and the payload's size; give a schema
    with a ``payload binary`` column to read payloads as well.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return HEADER_COLUMNS

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to")
        return WarcWriter(self.options)


def read_archives(spark: SparkSession, path: str, payload: bool = False) -> DataFrame:
    """Records of the archives in a folder, with their payloads if asked for."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(HEADER_COLUMNS + ", payload binary" * payload).load(path)


def archive_pages(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
                  html_column: str = "html", least_bytes: int = 100) -> None:
    """Write one record per page to the archives in ``path``.

    Among pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest id is a response and the others revisit it.  A null page
    has an empty payload, a null address no target header, and rows that
    repeat an id and its payload are each written as a response.
    """
    spark = pages.sparkSession
    rows = pages.select(pages[id_column].alias("id"), pages[url_column].alias("target_uri"),
                        F.coalesce(F.encode(pages[html_column], "UTF-8"), F.lit(b"")).alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    shared = stored(rows.where(F.length("payload") >= least_bytes).groupBy("digest")
                    .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                    .where(F.col("first_id") < F.col("last_id")).select("digest", "first_id"), "shared-payloads")
    revisit = F.col("id") > F.col("first_id")
    name = F.lit("urn:page:")
    records = rows.join(shared, "digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.concat(name, F.col("id").cast("string")).alias("record_id"), "target_uri",
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(revisit, F.concat(name, F.col("first_id").cast("string"))).alias("refers_to"), "payload")
    spark.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)


def archived_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html") -> DataFrame:
    """Archive pages in a new folder and read the records back.

    Returns (id, payload_bytes, payload_digest, record_type, refers_to).
    """
    path = new_run_dir(pages.sparkSession, "archives")
    archive_pages(pages, path, id_column, url_column, html_column)
    return archived_payloads(pages.sparkSession, path).withColumnRenamed("id", id_column) \
        .withColumn(id_column, F.col(id_column).cast(pages.schema[id_column].dataType)) \
        .withColumn("refers_to", F.col("refers_to").cast(pages.schema[id_column].dataType))


def archived_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Size and digest of every payload in the archives of ``archive_pages``.

    Those of a response come from its payload as it is stored; a revisit has no
    payload of its own, so its headers tell them.
    """
    records = read_archives(spark, path, payload=True).where(F.col("record_type").isin("response", "revisit"))
    stored_here = F.col("record_type") == "response"
    return records.select(
        F.regexp_extract("record_id", "([^:]*)$", 1).alias("id"),
        F.when(stored_here, F.length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored_here, F.sha2("payload", 256))
        .otherwise(F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
        "record_type", F.regexp_extract("refers_to", "([^:]*)$", 1).alias("refers_to"))

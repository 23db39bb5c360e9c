"""Web archives: pages to WARC files by Spark's own writer, and a data source that reads such files.

The reader gives each task whole files, parses a record's headers first, and skips the
payload of records that a filter rules out or whose payload nobody asked for.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
LINE = "\r\n"

#: Columns of a read record that stand in the record's headers.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}

#: Bytes of archive files that one task reads, and of payloads in a batch.
TASK_BYTES, BATCH_BYTES = 16 << 20, 8 << 20


def base32(sha1: str) -> Column:
    """A column of hexadecimal SHA-1 digests as WARC files write them: upper-case base32."""
    groups = [F.conv(F.substring(sha1, 1 + 5 * k, 5), 16, 10).cast("int") for k in range(8)]
    signs = [F.substring(F.lit(BASE32), F.shiftright(g, s).bitwiseAND(31) + 1, F.lit(1)) for g in groups for s in (15, 10, 5, 0)]
    return F.concat(*signs)


def write_warc(pages: DataFrame, path: str, date: str, least: int = 0, key: str = "page_id", uri: str = "url", payload: str = "html") -> None:
    """Write one record for each page to gzipped WARC 1.1 files in a new folder.

    Of pages with equal payloads of at least ``least`` bytes, the one with the smallest key
    is a response and the others are revisits of it, which keep the HTTP headers but not the
    payload.  A null payload is empty, a null address is an empty one, and line breaks in an
    address are percent-encoded.  Pages with a null key are responses.
    """
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    address = F.replace(F.replace(F.coalesce(F.col(uri), F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = pages.select(F.col(key).cast("string").alias("key"), F.col(key).alias("order"), address.alias("uri"), body.alias("body"))
    rows = rows.withColumns({"digest": F.sha1("body"), "size": F.octet_length("body")})
    # Only payloads that occur more than once need to find their first page.
    first = rows.where(F.col("size") >= least).groupBy("digest").agg(F.min("order").alias("first"), F.count("*").alias("copies"))
    # Their rows are small and each digest has one, so that they are hashed and the pages need no sorting.
    rows = rows.join(first.where("copies > 1").drop("copies").hint("shuffle_hash"), "digest", "left")
    revisit = (F.col("size") >= least) & (F.col("order") > F.col("first"))
    revisit = F.coalesce(revisit, F.lit(False))
    rows = rows.withColumn("base32", base32("digest"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("size"), F.lit(LINE + LINE))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("body")))
    head = F.concat(
        F.lit(f"WARC/1.1{LINE}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{LINE}WARC-Record-ID: <urn:page:"), F.coalesce("key", F.lit("")),
        F.lit(f">{LINE}WARC-Date: {date}{LINE}WARC-Target-URI: "), F.col("uri"),
        F.lit(f"{LINE}WARC-Payload-Digest: sha1:"), F.col("base32"),
        F.when(revisit, F.concat(F.lit(f"{LINE}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{LINE}WARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">"))).otherwise(""),
        F.lit(f"{LINE}Content-Type: application/http; msgtype=response{LINE}Content-Length: "), F.octet_length("block"), F.lit(LINE + LINE),
    )
    # Two line ends close a record: the text writer's separator.
    rows.withColumn("block", block).select(F.concat(head, "block").alias("value")).write.option("lineSep", LINE + LINE).text(path, compression="gzip")


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)``: one row per record of the WARC files in a folder, gzipped (``.gz``) or not.

    ``payload_bytes`` is the payload's full length, also where a revisit leaves the payload
    out.  A schema without ``payload`` makes the reader skip all payloads.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes bigint, payload binary"

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema)


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType) -> None:
        self.path, self.columns = path, schema.names
        self.wanted: list[tuple[str, set]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality and membership tests of header columns; Spark applies the rest."""
        for test in filters:
            if isinstance(test, (EqualTo, In)) and test.attribute[0] in HEADERS:
                self.wanted.append((test.attribute[0], {test.value} if isinstance(test, EqualTo) else set(test.value)))
            else:
                yield test

    def _store(self) -> tuple[pa.fs.FileSystem, str]:
        return pa.fs.FileSystem.from_uri(self.path if ":" in self.path else f"file://{self.path}")

    def partitions(self) -> Sequence[InputPartition]:
        store, path = self._store()
        found = store.get_file_info(path)
        found = store.get_file_info(pa.fs.FileSelector(path, recursive=True)) if found.type == pa.fs.FileType.Directory else [found]
        tasks, room = [Files([])], TASK_BYTES
        for file in sorted((x for x in found if x.is_file and x.size and x.base_name[0] not in "._"), key=lambda x: -x.size):
            if file.size > room and tasks[-1].paths:
                tasks.append(Files([]))
                room = TASK_BYTES
            tasks[-1].paths.append(file.path)
            room -= file.size
        return tasks

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = self._store()
        rows, size = [], 0
        for path in partition.paths:
            stored = store.open_input_file(path)
            with io.BufferedReader(gzip.GzipFile(fileobj=stored) if path.endswith(".gz") else stored, 1 << 20) as file:
                for row in self._records(file):
                    rows.append(row)
                    size += 200 + len(row.get("payload") or b"")
                    if size > BATCH_BYTES:
                        yield self._batch(rows)
                        rows, size = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], kinds.get(c, pa.string())) for c in self.columns], self.columns)

    def _records(self, file: io.BufferedReader) -> Iterator[dict]:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                if line.strip():
                    raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
                continue
            head = _headers(file)
            end = file.tell() + int(head["content-length"])
            row = {c: head.get(name) for c, name in HEADERS.items()}
            row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
            if all(row[c] in values for c, values in self.wanted):
                if head.get("content-type", "").startswith("application/http"):
                    file.readline()
                    http = _headers(file)
                    row["payload_bytes"] = int(http.get("content-length", end - file.tell()))
                else:
                    row["payload_bytes"] = end - file.tell()
                if "payload" in self.columns and row["record_type"] != "revisit":
                    row["payload"] = file.read(end - file.tell())
                yield row
            file.seek(end)


def _headers(file: io.BufferedReader) -> dict[str, str]:
    out = {}
    while (line := file.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of the WARC files in a folder.  Turns on filter pushdown for Python sources in the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    reader = spark.read.format("warc")
    return (reader if payload else reader.schema(WarcSource({}).schema().removesuffix(", payload binary"))).load(path)

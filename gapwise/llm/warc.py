"""Web archives (WARC): written from a table of pages, and read as a Spark data source.

The source's columns are headers. ``warc_type`` is the record's header ``WARC-Type``, ``http_content_length``
the header ``Content-Length`` of the HTTP message in it, and so on for any header; ``payload``
holds the message's body. Whole files are dealt to tasks by size. In a record the headers come first: where
they fail a filter, or no column needs more, the reader steps over the rest without reading it.

Pages are written by Spark's own text writer, so a lost executor leaves no broken or doubled archive.
Of equal pages only one is stored; the others are short records that point to it.

Defined results: a null page is an empty one, and a null address leaves its header out. Of equal pages all
rows with the smallest id are stored, so equal rows are stored each. Pages without an id are stored
unless an equal one has an id. Extra columns are not read, and an empty table gives an empty archive.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
)
from pyspark.sql.types import BinaryType, LongType, StructType

from gapwise.llm.common import stored, table
from gapwise.sources.workspace import new_work_dir

#: The columns that are read unless a schema names others.
COLUMNS = """warc_type string, warc_record_id string, warc_target_uri string, warc_date string,
warc_payload_digest string, warc_refers_to string, http_content_length long, payload binary"""
#: Files are dealt to tasks up to this size together; a larger file is a task of its own.
TASK_BYTES = 64 << 20
#: Payloads that are handed to Spark at once, about.
BATCH_BYTES = 4 << 20
#: Shorter pages are stored even if an equal one is.
LEAST_SHARED = 100
PAGE_URN = "urn:page:"


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)``: a file or folder, ``.warc`` or ``.warc.gz``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)


def holds(test: Filter, value: object) -> bool:
    """Whether a header's value passes a pushed filter; a missing header passes none."""
    match test:
        case EqualTo():
            return value is not None and value == test.value
        case In():
            return value is not None and value in test.value
        case StringStartsWith():
            return value is not None and value.startswith(test.value)
        case _:
            return value is not None


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.tests = path, schema, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for test in filters:
            if isinstance(test, (EqualTo, In, StringStartsWith, IsNotNull)) and test.attribute[0].startswith("warc_"):
                self.tests.append(test)
            else:
                yield test

    def partitions(self) -> list[Files]:
        store, path = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(path)
        if found.type == fs.FileType.Directory:
            files = store.get_file_info(fs.FileSelector(path, recursive=True))
            files = [f for f in files if f.is_file and f.base_name[0] not in "._"]
        else:
            files = [found]
        tasks, free = [], 0
        for file in sorted(files, key=lambda f: f.path):
            if file.size > free or not tasks:
                tasks.append(Files([]))
                free = TASK_BYTES
            tasks[-1].paths.append(file.path)
            free -= file.size
        return tasks or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        kinds = {f.name: f.dataType for f in self.schema}
        arrow = {LongType(): pa.int64(), BinaryType(): pa.binary()}
        schema = pa.schema([(name, arrow.get(kind, pa.string())) for name, kind in kinds.items()])
        rows, size = [], 0
        for path in partition.paths:
            with io.BufferedReader(store.open_input_file(path), 1 << 16) as file:
                for row in self.records(gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file, kinds):
                    rows.append(row)
                    size += 500 + len(row.get("payload") or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def records(self, file: io.BufferedIOBase, kinds: dict) -> Iterator[dict]:
        """The wanted columns of the records that pass the pushed filters."""
        deeper = any(not name.startswith("warc_") for name in kinds)
        while line := file.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no record begins with {line[:40]!r}")
            headers = header_lines(file)
            length = int(headers["content-length"])
            row = {f"warc_{k.removeprefix('warc-').replace('-', '_')}": v for k, v in headers.items()}
            if not all(holds(test, row.get(test.attribute[0])) for test in self.tests):
                file.seek(length, io.SEEK_CUR)
                continue
            start = file.tell()
            if deeper:
                if headers.get("content-type", "").startswith("application/http"):
                    file.readline()
                    row |= {f"http_{k.replace('-', '_')}": v for k, v in header_lines(file).items()}
                if "payload" in kinds:
                    row["payload"] = file.read(start + length - file.tell())
            file.seek(start + length)
            yield {k: int(row[k]) if k in row and kind == LongType() else row.get(k) for k, kind in kinds.items()}


def header_lines(file: io.BufferedIOBase) -> dict[str, str]:
    """Header values by lower-case name, up to the empty line after them."""
    found = {}
    while (line := file.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read(spark: SparkSession, path: str, columns: str = COLUMNS) -> DataFrame:
    """The records of an archive; ``columns`` is a schema of the headers that are needed."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(columns).load(path)


def lines(*parts: Column | str) -> Column:
    """Header lines, each with its end; null parts are left out."""
    given = F.array_compact(F.array(*[F.lit(p) if isinstance(p, str) else p for p in parts]))
    return F.concat(F.array_join(given, "\r\n"), F.lit("\r\n\r\n"))


def write(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Store each page as a response, or as a revisit of the equal page with the smallest id."""
    body = F.coalesce(html_col, F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), body.alias("body"), F.sha2(body, 256).alias("digest")
    )
    copies = (
        rows.where(F.octet_length("body") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    # Once stored, the copies have a known size, and Spark need not shuffle the pages to join few of them.
    rows = rows.join(stored(copies, "equal-pages"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))

    def urn(name: str) -> Column:
        return F.concat(F.lit(f"<{PAGE_URN}"), F.coalesce(F.col(name).cast("string"), F.lit("")), F.lit(">"))

    message = lines(
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        F.concat(F.lit("Content-Length: "), F.octet_length("body")),
    )
    block = F.concat(message, F.when(revisit, "").otherwise(F.col("body")))
    address = F.regexp_replace("url", r"[\x00-\x20\x7F]", "")
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(
        lines(
            "WARC/1.1",
            F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
            F.concat(F.lit("WARC-Record-ID: "), urn("id")),
            F.concat(F.lit("WARC-Target-URI: "), address),
            F.concat(F.lit("WARC-Date: "), now),
            F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
            F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), urn("first"))),
            "Content-Type: application/http; msgtype=response",
            F.concat(F.lit("Content-Length: "), F.octet_length("block")),
        ),
        F.col("block"),
    )
    # A record ends in two line ends, which is what the writer puts after each row.
    rows.withColumn("block", block).select(record).write.option("lineSep", "\r\n\r\n").text(path)


def page_of(urn: str) -> Column:
    return F.regexp_extract(urn, f"^<{PAGE_URN}(.*)>$", 1).try_cast("long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list what the archive holds of each.

    Sizes and digests of stored pages are taken from what was read back, those of revisits from their headers.
    """
    path = new_work_dir(spark, "archive")
    write(table(spark, data_dir, "pages"), path)
    page = page_of("warc_record_id").alias("page_id")
    kept = read(spark, path, "warc_type string, warc_record_id string, payload binary").where("warc_type = 'response'")
    revisits = read(
        spark,
        path,
        "warc_type string, warc_record_id string, warc_payload_digest string, warc_refers_to string, "
        "http_content_length long",
    ).where("warc_type = 'revisit'")
    return kept.select(
        page,
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        F.col("warc_type").alias("record_type"),
        F.lit(None).cast("long").alias("refers_to"),
    ).unionByName(
        revisits.select(
            page,
            F.col("http_content_length").alias("payload_bytes"),
            F.substring_index("warc_payload_digest", ":", -1).alias("payload_digest"),
            F.col("warc_type").alias("record_type"),
            page_of("warc_refers_to").alias("refers_to"),
        )
    )

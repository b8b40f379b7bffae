"""Archives on small made-up pages: every page comes back whole, equal ones are stored once."""

import gzip
import hashlib
import os
import tempfile

import pytest

from gapwise.llm import warc

LONG = "<p>" + "word " * 30 + "é 日本</p>\r\n\r\nWARC/1.1\r\nWARC-Type: none\r\n\r\n"
PAGES = [
    (1, "http://a.example/x y\r\nWARC-Type: revisit", LONG),
    (2, "http://b.example/", LONG),
    (3, None, "short"),
    (4, "http://c.example/", "short"),
    (5, "http://c.example/", None),
    (6, "", ""),
    (7, "http://d.example/", "\n" * 200),
    (8, "http://e.example/", "x" * 300_000),
    (9, "http://f.example/", LONG),
    (9, "http://f.example/", LONG),
    (None, "http://g.example/", LONG),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "c") for p in PAGES], "page_id long, url string, html string, digest string")


@pytest.fixture(scope="module")
def archive(pages):
    path = "file://" + tempfile.mkdtemp(prefix="gapwise-warc-") + "/pages"
    warc.write(pages.repartition(3), path)
    return path


def test_pages_come_back(spark, archive):
    rows = warc.read(spark, archive).collect()
    assert len(rows) == len(PAGES)
    by_id = {}
    for r in rows:
        by_id.setdefault(r["warc_record_id"], []).append(r)
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        for r in by_id[f"<urn:page:{'' if page_id is None else page_id}>"]:
            assert r["http_content_length"] == len(payload)
            assert r["warc_payload_digest"] == "sha256:" + hashlib.sha256(payload).hexdigest()
            copy = html == LONG and page_id != 1
            assert r["warc_type"] == ("revisit" if copy else "response")
            assert r["warc_refers_to"] == ("<urn:page:1>" if copy else None)
            assert bytes(r["payload"]) == (b"" if copy else payload)
    assert by_id["<urn:page:3>"][0]["warc_target_uri"] is None


def test_filters_reach_the_reader(spark, archive):
    found = warc.read(spark, archive, "warc_type string, warc_target_uri string, payload binary").where(
        "warc_type = 'response' and warc_target_uri like 'http://c%' and length(payload) > 0"
    )
    assert [bytes(r["payload"]) for r in found.collect()] == [b"short"]
    tests = [warc.EqualTo(("warc_type",), "revisit"), warc.IsNotNull(("payload",)), warc.In(("warc_date",), ("x",))]
    reader = warc.WarcReader(archive, found.schema)
    assert list(reader.pushFilters(tests)) == tests[1:2]
    assert sum(len(b) for p in reader.partitions() for b in reader.read(p)) == 0


def test_unwanted_payloads_are_not_read(archive):
    class Watched(warc.io.BytesIO):
        taken = 0

        def read(self, size=-1):
            self.taken += size
            return super().read(size)

    head = b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Length: 5000\r\n\r\n"
    file = Watched(b"".join(head % kind + b"x" * 5000 + b"\r\n\r\n" for kind in (b"request", b"resource")))
    reader = warc.WarcReader(archive, None)
    reader.tests = [warc.EqualTo(("warc_type",), "resource")]
    rows = list(reader.records(file, {"warc_type": None, "payload": None}))
    assert [(r["warc_type"], len(r["payload"])) for r in rows] == [("resource", 5000)] and file.taken == 5000


def test_compressed_records(spark, scratch_dir):
    record = "WARC/1.0\r\nWARC-Type: {}\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    with open(os.path.join(scratch_dir, "a.warc.gz"), "wb") as f:
        f.write(b"".join(gzip.compress(record.format(kind).encode()) for kind in ("warcinfo", "resource")))
    rows = warc.read(spark, scratch_dir, "warc_type string, payload binary").where("warc_type = 'resource'").collect()
    assert [(r["warc_type"], bytes(r["payload"])) for r in rows] == [("resource", b"abcd")]


def test_empty_archive(spark, pages, scratch_dir):
    warc.write(pages.limit(0), f"{scratch_dir}/none")
    assert warc.read(spark, f"{scratch_dir}/none").count() == 0


def test_archived_pages(spark, pages, scratch_dir):
    pages.write.parquet(f"{scratch_dir}/pages.parquet")
    found = warc.archived_pages(spark, scratch_dir)
    assert found.dtypes == [("page_id", "bigint"), ("payload_bytes", "bigint"), ("payload_digest", "string"),
                            ("record_type", "string"), ("refers_to", "bigint")]
    expected = [
        (p, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
         *(("revisit", 1) if h == LONG and p != 1 else ("response", None)))
        for p, _, h in PAGES
    ]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))

"""Tests for WARC files and their capture index. All pages are synthetic."""

import datetime as dt
import gzip
import io
import shutil
from email.parser import BytesHeaderParser

import pytest
from pyspark.sql.functions import col, concat, lit, when

from cartloom.llm import capture_index, warc
from cartloom.llm.storage import FileWriter
from tests.comparing import assert_same_rows
from tests.llm.corpora import table

HOSTS = [
    "shop.example",
    "www.shop.example",
    "m.shop.example",
    "shopping.example",
    "shop-b.example",
    "other.test",
]
PAGES = [
    {
        "page_id": page_id,
        "url": f"https://{HOSTS[page_id % 6]}/{page_id}",
        "html": f"<p>{page_id % 70}\r\n\r\n" * 20,
    }
    for page_id in range(90)
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    capture_time = dt.datetime(
        2020, 5, 1, 14, tzinfo=dt.timezone(dt.timedelta(hours=2))
    )
    warc.write_archive(
        table(spark, "pages", PAGES), str(archive_dir), capture_time, file_bytes=3000
    )
    return archive_dir


def read_records_sequentially(file):
    """Yield (headers, block) for each WARC record in file order, without using the library under test."""
    stream = io.BytesIO(gzip.decompress(file.read_bytes()))
    while version := stream.readline():
        assert version == b"WARC/1.1\r\n"
        headers = BytesHeaderParser().parsebytes(
            b"".join(iter(stream.readline, b"\r\n"))
        )
        yield headers, stream.read(int(headers["Content-Length"]))
        assert stream.read(4) == b"\r\n\r\n"


def test_independent_warc_reader_recovers_all_pages(archive):
    files = [
        list(read_records_sequentially(file))
        for file in (archive / "records").iterdir()
    ]
    assert len(files) > 8 and all(
        records[0][0]["WARC-Type"] == "warcinfo" for records in files
    )
    records = {
        headers["WARC-Record-ID"]: (headers, block)
        for records in files
        for headers, block in records
    }
    assert len(records) == len(PAGES) + len(files)
    pages = {}
    for headers, _ in (record for file in files for record in file[1:]):
        assert headers["WARC-Date"] == "2020-05-01T12:00:00Z"
        _, block = records[headers["WARC-Refers-To"] or headers["WARC-Record-ID"]]
        pages[headers["WARC-Target-URI"]] = (
            headers["WARC-Type"],
            block.split(b"\r\n\r\n", 1)[1].decode(),
        )
    assert pages == {
        page["url"]: ("response" if page["page_id"] < 70 else "revisit", page["html"])
        for page in PAGES
    }


def test_lookup_canonicalizes_urls_and_resolves_revisit_payloads(spark, archive):
    urls = [
        "HTTP://user@SHOP.example:80/73#top",
        "https://www.shop.example/73",
        "shop.example/0",
        "shop.example/2",
    ]
    captures = warc.find_captures_by_url(
        table(spark, "pages", [{"url": url} for url in [*urls, None]]), str(archive)
    )
    expected = [
        (73, PAGES[73]["url"], "revisit", 3, PAGES[3]["html"].encode()),
        (0, PAGES[0]["url"], "response", None, PAGES[0]["html"].encode()),
    ]
    assert_same_rows(warc.read_pages(captures, str(archive)), expected)


def test_domain_lookup_includes_subdomains_but_not_similar_domains(spark, archive):
    captures = warc.find_captures_by_domain(
        spark.createDataFrame([("Shop.example",), (None,)], "domain string"),
        str(archive),
    )
    assert_same_rows(
        captures.select("url"),
        [(page["url"],) for page in PAGES if page["page_id"] % 6 < 3],
    )


def test_read_pages_detects_corrupt_record(spark, archive, tmp_path):
    copy_dir = shutil.copytree(archive, tmp_path / "copy")
    file = next((copy_dir / "records").iterdir())
    file.write_bytes(file.read_bytes()[:-8] + bytes(8))
    with pytest.raises(Exception, match="DamagedRecord"):
        warc.read_pages(
            warc.find_captures_by_url(table(spark, "pages", PAGES), str(copy_dir)),
            str(copy_dir),
        ).collect()


def test_lookup_reads_only_matching_blocks_and_hot_key_spans_files(spark, tmp_path):
    url_path = when(col("id") % 2 == 0, "hot").otherwise(col("id").cast("string"))
    captures = spark.range(2000).withColumn(
        "url", concat(lit("http://a.example/"), url_path)
    )
    capture_index.write_index(captures, str(tmp_path), block_bytes=1000)

    def search(key):
        return capture_index.search_index(
            spark.createDataFrame([(key, key)], "low string, high string"),
            str(tmp_path),
        )

    cdx_files = sorted(tmp_path.glob("*.cdx.gz"))
    idx_files = sorted(tmp_path.glob("*.idx"))
    lines = [
        line
        for file in cdx_files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    assert len(lines) == 2000 and lines == sorted(lines)
    assert (
        search("example,a)/hot").count() == 1000
        and sum("/hot" in file.read_text() for file in idx_files) > 1
    )

    lookup_key = "example,a)/777"
    for file, idx_file in zip(cdx_files, idx_files, strict=True):
        content = bytearray(file.read_bytes())
        for min_key, max_key, offset, length in map(
            str.split, idx_file.read_text().splitlines()
        ):
            if not min_key <= lookup_key <= max_key:
                content[int(offset) : int(offset) + int(length)] = bytes(int(length))
        file.write_bytes(content)
    assert_same_rows(
        search(lookup_key), [(lookup_key, '{"id":777,"url":"http://a.example/777"}')]
    )


def test_retried_writes_are_idempotent_and_uncommitted_writes_are_hidden(tmp_path):
    failed_attempt, *retries = (FileWriter(tmp_path.as_uri()) for _ in range(3))
    for writer in (failed_attempt, *retries):
        writer.append(b"record")
    names = {writer.finish("part-{}.bin") for writer in retries}
    assert len(names) == 1 and {file.name for file in tmp_path.glob("[!.]*")} == names

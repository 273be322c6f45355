import gzip
import io

import pyarrow as pa
import pytest

from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_rows
from wellcast.llm import capture_index
from wellcast.llm.capture_index import url_key
from wellcast.llm.warc import WebArchive, resolve_revisits
from wellcast.operators import skew

# Synthetic pages, including one whose URL and body mimic WARC record syntax.
PAGES = [
    *[(n, f"http://site{n % 5}.example.org/{n}", prose(n, 200)) for n in range(60)],
    *[(n, "https://busy.example.com/", "é" * 500) for n in range(100, 140)],
    *[(n, "http://example.org/small", "x" * 999) for n in (200, 201)],
    (300, None, None),
    (301, "", ""),
    (302, "http://a.test/x y\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (303, "http://[::1]:80:/ü?%", "😀" * 1_000_000),
    (304, "http://example.organic/", "other domain"),
    *[(305, "http://twice.test/", "t" * 1000)] * 2,
    (None, "http://no-id.test/", "t" * 1000),
]


@pytest.fixture(scope="module")
def pages(spark):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    return with_conflicting_columns(df)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("crawl") / "with space"


@pytest.fixture(scope="module")
def archive(spark, pages, folder):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        return WebArchive.write(pages, str(folder), file_bytes=5000, block_lines=3)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(
    ("url", "key"),
    [
        (
            "https://www.Blog.example.org:443/a?y=2&x=1#top",
            "org,example,blog)/a?x=1&y=2",
        ),
        ("http://someone@example.org:8080", "org,example:8080)/"),
        ("example.org/ä b", "org,example)/%c3%a4%20b"),
        (None, "about:blank)/"),
    ],
)
def test_url_key_canonicalizes_urls(url, key):
    assert url_key(url) == key


def test_all_pages_round_trip_through_index(archive, pages):
    records_df = resolve_revisits(
        archive.read(archive.index.find_urls(pages)), ["payload"]
    )
    original_ids = {None: 305, **dict.fromkeys(range(100, 139), 139)}
    expected = [
        (
            n,
            (html or "").encode(),
            "revisit" if n in original_ids else "response",
            original_ids.get(n),
        )
        for n, _, html in PAGES
    ]
    assert_rows(
        records_df.select("page_id", "payload", "record_type", "refers_to"), expected
    )


@pytest.mark.parametrize("rows_per_lane", [5, skew.ROWS_PER_LANE])
def test_fetch_resolves_revisit_payloads(spark, archive, monkeypatch, rows_per_lane):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", rows_per_lane)
    # The first URL's response record is stored twice, under a URL that is not requested.
    urls = [
        "http://no-id.test/",
        "https://busy.example.com/",
        "http://example.org/small",
    ]
    captures_df = archive.index.find_urls(
        spark.createDataFrame(zip(urls), "url string")
    )
    expected = [(n, url, html.encode()) for n, url, html in PAGES if url in urls]
    assert_rows(
        archive.fetch(captures_df).select("page_id", "url", "payload"), expected
    )


def test_files_parse_sequentially_as_standard_warc(archive, folder):
    blocks = []
    paths = list(folder.glob("records/*.warc.gz"))
    for path in paths:
        stream = io.BytesIO(gzip.decompress(path.read_bytes()))
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            headers = dict(
                line.strip().split(b": ", 1) for line in iter(stream.readline, b"\r\n")
            )
            assert {b"WARC-Type", b"WARC-Record-ID", b"WARC-Date"} < set(headers)
            blocks.append(stream.read(int(headers[b"Content-Length"])))
            assert stream.read(4) == b"\r\n\r\n"
    assert len(blocks) == len(PAGES) and len(paths) > 10
    assert sum(block.endswith("éé".encode()) for block in blocks) == 1


def test_lookups_by_url_and_domain(spark, archive):
    def read_page_ids(df):
        return sorted(row.page_id for row in archive.read(df).collect())

    urls = [
        ("HTTP://www.busy.example.com",),
        ("http://site1.example.org/1",),
        ("http://no.test",),
    ]
    captures_df = archive.index.find_urls(spark.createDataFrame(urls, "url string"))
    assert read_page_ids(captures_df) == [1, *range(100, 140)]
    domains_df = spark.createDataFrame(
        [("example.org",), ("site1.example.org",)], "domain string"
    )
    assert read_page_ids(archive.index.find_domains(domains_df)) == [
        *range(60),
        200,
        201,
    ]


def test_lookup_reads_only_one_index_block(tmp_path, monkeypatch):
    entries = [(f"test,site)/{n:05d}", "file", n, 1) for n in range(10_000)]
    blocks = [entries[start : start + 100] for start in range(0, len(entries), 100)]
    shard_name = capture_index._write_shard(blocks, str(tmp_path))["name"]
    reads = []

    class SpyFile(pa.OSFile):
        def read_at(self, length, offset):
            reads.append(length)
            return super().read_at(length, offset)

    monkeypatch.setattr(capture_index, "open_file", SpyFile)
    matches = capture_index._search_shard(
        f"{tmp_path}/{shard_name}", [(entries[4321][0],) * 2]
    )
    assert list(matches) == [entries[4321]] and len(reads) == 1

"""Tests for WARC archive format, determinism, commit behaviour and round trips."""

import gzip
import hashlib
import re
import zlib
from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from terrace.errors import CommitConflictError, TerraceError
from terrace.llm import warc
from tests.building import LARGE_INPUT_CONF, configured
from tests.comparing import to_multiset
from tests.llm.corpus import generate_words

LAYOUT = warc.ArchiveLayout(shard_bytes=400_000, file_bytes=30_000)
HOT_PAGE_HTML = "<p>" + "é" * 200

PAGES = [
    *(
        (
            n,
            f"http://a.example/{n}",
            " ".join(generate_words(n, 400)) if n % 3 else HOT_PAGE_HTML,
        )
        for n in range(300)
    ),
    (301, None, None),
    (302, "", ""),
    (303, "http://b.example/ü x\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\x00"),
    *((page_id, "http://c.example/", "x" * 99) for page_id in (304, 305)),
    *((page_id, "http://c.example/", "é" * 50) for page_id in (307, -306)),
    (308, "http://d.example/", "long " * 200_000),
    (3, "http://a.example/3", HOT_PAGE_HTML),
    (6, "http://e.example/", "another page under a used id"),
    (None, "http://f.example/", HOT_PAGE_HTML),
]


def write(spark, archive_dir, rows=PAGES, partitions=2):
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    pages_df = pages_df.repartition(partitions).selectExpr(
        "*", "1 AS shard", "2 AS payload"
    )
    return warc.write_archive(pages_df, str(archive_dir), datetime(2026, 1, 2), LAYOUT)


def files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    write(spark, archive_dir)
    return archive_dir


def test_all_pages_round_trip(spark, archive):
    def build_expected_record(page_id, html):
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in PAGES
            if other_html == html and other_id is not None
        )
        is_revisit = len(payload) >= 100 and page_id not in (None, canonical_id)
        record_fields = (
            ("revisit", None, canonical_id)
            if is_revisit
            else ("response", payload, None)
        )
        return (
            page_id,
            *record_fields,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )

    records_df = warc.read_archive(spark, str(archive))
    columns = (
        "page_id",
        "record_type",
        "payload",
        "refers_to",
        "payload_bytes",
        "payload_digest",
    )
    assert to_multiset(records_df.select(*columns)) == to_multiset(
        build_expected_record(page_id, html) for page_id, _, html in PAGES
    )
    assert to_multiset(
        records_df.where("page_id BETWEEN 301 AND 303").select("url")
    ) == to_multiset(
        [[None], [None], ["http://b.example/%C3%BC%20x%0D%0AWARC-Type:%20revisit"]]
    )


def test_duplicate_and_null_page_ids_do_not_skew_shards(spark, tmp_path):
    texts = [" ".join(generate_words(n % 400, 400)) for n in range(1800)]
    rows = [
        ((None, 7, 10 + n)[n % 3], f"http://a.example/{n}", t)
        for n, t in enumerate(texts)
    ]
    manifest_df = write(spark, tmp_path, rows)
    shard_counts_df = (
        manifest_df.selectExpr("split(file, '-')[1] AS shard", "records")
        .groupBy("shard")
        .sum()
    )
    assert (
        max(record_count for _, record_count in shard_counts_df.collect())
        < len(rows) / 6
    )

    canonical_ids = {}
    for page_id, _, html in sorted(row for row in rows if row[0] is not None):
        canonical_ids.setdefault(html, page_id)
    records_df = warc.read_archive(spark, str(tmp_path)).select(
        "page_id", "url", "refers_to"
    )
    assert to_multiset(records_df) == to_multiset(
        (
            page_id,
            url,
            None if page_id in (None, canonical_ids[html]) else canonical_ids[html],
        )
        for page_id, url, html in rows
    )


def test_files_are_sorted_rotated_by_size_and_listed_in_manifest(spark, archive):
    archive_files = files(archive)
    manifest_df = warc.read_manifest(spark, str(archive)).select(
        "file", "bytes", "sha256"
    )
    assert to_multiset(manifest_df) == to_multiset(
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in archive_files.items()
    )
    assert len(archive_files) > len({name.split("-")[1] for name in archive_files}) > 1
    assert {path.name for path in archive.iterdir()} == {*archive_files, warc.MANIFEST}

    content = gzip.decompress(b"".join(archive_files.values()))
    page_ids = list(map(int, re.findall(rb"\nWARC-Page-ID: (\S+)", content)))
    assert page_ids == sorted(page_id for page_id, _, _ in PAGES if page_id is not None)
    referenced_ids = set(re.findall(rb"\nWARC-Refers-To: (\S+)", content))
    assert len(referenced_ids) == 2 and referenced_ids <= set(
        re.findall(rb"\nWARC-Record-ID: (\S+)", content)
    )

    for data in archive_files.values():
        remaining = data
        while remaining:
            assert len(data) - len(remaining) < LAYOUT.file_bytes
            decompressor = zlib.decompressobj(wbits=31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
            assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
            remaining = decompressor.unused_data


def test_rerun_is_byte_identical_regardless_of_partitioning(spark, archive, tmp_path):
    name, data = next(iter(files(archive).items()))
    (tmp_path / name).write_bytes(data)
    (tmp_path / "_pages-000000-00001-lost.open").write_bytes(data[:50])
    with pytest.raises(TerraceError):
        warc.read_archive(spark, str(tmp_path))
    with configured(spark, LARGE_INPUT_CONF):
        write(spark, tmp_path, PAGES[::-1], partitions=5)
    assert files(tmp_path) == files(archive)


def test_task_retries_after_partial_writes_are_idempotent(
    spark, archive, tmp_path, monkeypatch
):
    write_shards = warc._write_shards

    def fail_on_first_attempt(*args):
        for result in write_shards(*args):
            yield result
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made up for the test")

    monkeypatch.setattr(warc, "_write_shards", fail_on_first_attempt)
    assert write(spark, tmp_path).count() == len(files(archive))
    assert files(tmp_path) == files(archive)


def test_overwriting_committed_archive_raises_conflict(spark, archive):
    with pytest.raises(CommitConflictError):
        write(spark, archive)


def test_reading_truncated_file_raises(spark, tmp_path):
    write(spark, tmp_path, PAGES[:2])
    name, data = files(tmp_path).popitem()
    (tmp_path / name).write_bytes(data[:-20])
    with pytest.raises(PythonException, match="DamagedArchive"):
        warc.read_archive(spark, str(tmp_path)).collect()

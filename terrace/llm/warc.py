"""Write web pages (``page_id``, ``url``, ``html``) to WARC files and read them back.

Output is deterministic: the same pages produce byte-identical files regardless of partitioning or
task retries. Each file is written under a temporary name and renamed to include its content hash
once complete. The manifest commits the archive, which consists of the files listed in it.

Every row becomes a record, including duplicates, and extra columns are ignored. Null html becomes
an empty payload. A null or empty url is read back as null; in other urls, characters outside
printable ASCII are percent-encoded. Pages with a null id are excluded from revisit deduplication.
Pages with the same id, or a null id, are ordered by content hash and may span shards. Empty input
produces an archive with no files.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from terrace.errors import CommitConflictError, TerraceError
from terrace.functions.comparison import count_below
from terrace.llm import warc_records
from terrace.llm.documents import text_or_empty
from terrace.llm.tasks import configure_executors
from terrace.llm.warc_records import CaptureMetadata, DamagedArchive
from terrace.operators.skew import skew_join
from terrace.sources.filesystem import HadoopDirectory, ScratchDirectory

MANIFEST = "manifest"

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
    }
)
_SORT_COLUMNS = "page_id", "content_hash"
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 32
_MAX_SAMPLES = 1 << 20
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 256


@dataclass(frozen=True)
class ArchiveLayout:
    """Settings for splitting pages into shards and files.

    Attributes:
        shard_bytes: Approximate html bytes written per task. A shard is a range of sorted pages.
        file_bytes: Roll over to a new file after the record that reaches this compressed size.
        revisit_bytes: Minimum payload size to deduplicate. Smaller payloads are stored in full.
    """

    prefix: str = "pages"
    shard_bytes: int = 4 << 30
    file_bytes: int = 1 << 30
    revisit_bytes: int = 100


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI (local, mounted, HDFS, S3, GCS, Azure) to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri({"file": rest, "s3a": f"s3:{rest}"}.get(scheme, uri))


def _compute_shard_boundaries(metadata_df: DataFrame, shard_bytes: int) -> list[dict]:
    """Return the upper-bound sort key of every shard except the last.

    Pages are sampled by hash, weighted by size. Unlike Spark's range partitioning sample, this
    one depends only on the data.
    """
    weight = col("payload_bytes") + _HEADER_BYTES
    total_bytes = metadata_df.agg(F.sum(weight)).first()[0] or 0
    num_shards = -(-total_bytes // shard_bytes)
    if num_shards <= 1:
        return []
    bytes_per_sample = max(
        total_bytes // min(_SAMPLES_PER_SHARD * num_shards, _MAX_SAMPLES), 1
    )
    sampled_df = metadata_df.where(
        pmod(xxhash64(*_SORT_COLUMNS), lit(bytes_per_sample)) < weight
    )
    samples = (
        sampled_df.select(*_SORT_COLUMNS)
        .distinct()
        .orderBy(*_SORT_COLUMNS)
        .toArrow()
        .to_pylist()
    )
    indices = {
        len(samples) * shard // num_shards for shard in range(1, num_shards) if samples
    }
    return [samples[index] for index in sorted(indices)]


def _assign_shard(boundaries: list[dict]) -> Column:
    boundaries_schema = "array<struct<page_id:bigint, content_hash:bigint>>"
    sorted_boundaries = from_json(lit(json.dumps(boundaries)), boundaries_schema)
    return count_below(struct(*_SORT_COLUMNS), sorted_boundaries, len(boundaries))


def _find_revisits(metadata_df: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return a ``revisit`` marker for each page that duplicates the payload of a lower-id page."""
    eligible_df = metadata_df.where(
        isnotnull("page_id") & (col("payload_bytes") >= revisit_bytes)
    )
    originals_df = (
        eligible_df.groupBy("payload_digest")
        .agg(
            F.min(struct(*CaptureMetadata._fields)).alias("revisit"),
            F.max("page_id").alias("last"),
        )
        .where("last != revisit.page_id")
    )
    duplicates_df = skew_join(eligible_df, originals_df, ["payload_digest"], "inner")
    return duplicates_df.where("page_id != revisit.page_id").select(
        *_SORT_COLUMNS, "revisit"
    )


def _serialize_pages(rows: Iterator[dict], date: str) -> Iterator[bytes]:
    """Serialise sorted pages as WARC records. Each revisit marker must precede its page."""
    for (page_id, _), group in groupby(rows, itemgetter(*_SORT_COLUMNS)):
        originals = {}
        for row in group:
            if marker := row["revisit"]:
                originals[marker["payload_digest"]] = CaptureMetadata(**marker)
                continue
            page = CaptureMetadata(
                page_id, row["url"], warc_records.sha256(row["payload"])
            )
            original = originals.get(page.payload_digest)
            yield warc_records.build_page_record(page, row["payload"], date, original)


def _write_file(uri: str, stem: str, members: Iterator[bytes], file_bytes: int) -> dict:
    """Write a warcinfo record, then pages until the file is full, and return its manifest row."""
    fs, directory = _resolve_filesystem(uri)
    fs.create_dir(directory)
    temp_path = f"{directory}/_{stem}-{uuid.uuid4().hex}.open"
    digest, size = hashlib.sha256(), 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as file:
        for record_count, member in enumerate(members):
            size += file.write(member)
            digest.update(member)
            if record_count and size >= file_bytes:
                break
    name = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
    if fs.get_file_info(f"{directory}/{name}").type == FileType.NotFound:
        fs.move(temp_path, f"{directory}/{name}")
    else:
        fs.delete_file(temp_path)
    return {
        "file": name,
        "records": record_count,
        "bytes": size,
        "sha256": digest.hexdigest(),
    }


def _write_shards(
    uri: str, date: str, layout: ArchiveLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        batch.slice(offset, _BATCH_ROWS).to_pylist()
        for batch in batches
        for offset in range(0, len(batch), _BATCH_ROWS)
    )
    for shard, pages in groupby(rows, itemgetter("shard")):
        members = _serialize_pages(pages, date)
        for file_index, first_member in enumerate(members):
            stem = f"{layout.prefix}-{shard:06d}-{file_index:05d}"
            warcinfo = warc_records.build_warcinfo_record(
                f"{stem} {warc_records.sha256(first_member)}", date
            )
            manifest_row = _write_file(
                uri, stem, chain((warcinfo, first_member), members), layout.file_bytes
            )
            yield pa.RecordBatch.from_pylist([manifest_row], _MANIFEST_SCHEMA)


def write_archive(
    pages_df: DataFrame,
    location: str,
    captured_at: datetime,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write a new archive sorted by ``page_id`` and return its manifest.

    Identical payloads are deduplicated: the page with the lowest id becomes a response record and
    the rest become revisit records. The html is shuffled once. An interrupted run can be retried
    with the same location.

    Args:
        captured_at: Capture time for all records. A naive datetime is treated as UTC.

    Raises:
        CommitConflictError: If the location already contains a committed archive.
    """
    spark = pages_df.sparkSession
    directory = HadoopDirectory(pages_df.sparkSession, location)
    if directory.has(MANIFEST):
        raise CommitConflictError(f"{location} already holds an archive")
    configure_executors(spark)
    captured_at_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    write_partition = partial(
        _write_shards, directory.uri, f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}", layout
    )
    records_df = pages_df.select(
        col("page_id").cast("bigint"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content_hash", xxhash64("url", "payload"))
    temp_manifest = f"{MANIFEST}-{uuid.uuid4().hex}.open"
    with ScratchDirectory(spark) as scratch:
        payload_exprs = (
            "sha2(payload, 256) AS payload_digest",
            "length(payload) AS payload_bytes",
        )
        metadata_df = scratch.store(
            records_df.selectExpr(*_SORT_COLUMNS, "url", *payload_exprs)
        )
        boundaries = _compute_shard_boundaries(metadata_df, layout.shard_bytes)
        (
            records_df.unionByName(
                _find_revisits(metadata_df, layout.revisit_bytes), True
            )
            .withColumn("shard", _assign_shard(boundaries))
            .repartitionById(len(boundaries) + 1, "shard")
            .sortWithinPartitions(*_SORT_COLUMNS, isnull("revisit"), "url", "payload")
            .mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
            .hint("rebalance")
            .sortWithinPartitions("file")
            .write.json(f"{directory.uri}/{temp_manifest}")
        )
    if not directory.rename(temp_manifest, MANIFEST):
        raise CommitConflictError(f"another writer finished an archive in {location}")
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per archive ``file``, with its ``records``, ``bytes`` and ``sha256``."""
    directory = HadoopDirectory(spark, location)
    if not directory.has(MANIFEST):
        raise TerraceError(f"{location} holds no finished archive")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{directory.uri}/{MANIFEST}"
    )


def _read_file(uri: str, manifest_row: dict) -> Iterator[pa.RecordBatch]:
    fs, directory = _resolve_filesystem(uri)
    path = f"{directory}/{manifest_row['file']}"
    buffer = []
    buffered_bytes = 0
    record_count = 0
    if fs.get_file_info(path).size != manifest_row["bytes"]:
        raise DamagedArchive(
            f"{path} is missing or not of the size that the manifest gives"
        )
    with fs.open_input_stream(path, compression=None, buffer_size=_BATCH_BYTES) as file:
        for record in warc_records.read_pages(file):
            record_count += 1
            buffer.append(record)
            buffered_bytes += record["payload_bytes"] + _HEADER_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                buffer, buffered_bytes = [], 0
    if record_count != manifest_row["records"]:
        raise DamagedArchive(
            f"{path} has {record_count} records instead of {manifest_row['records']}"
        )
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read an archive as one row per page. Files are streamed, roughly one per task.

    A revisit record has a null ``payload``, the original payload's size and digest, and the
    original page's id in ``refers_to``. The job fails if any file fails its integrity checks.
    """
    configure_executors(spark)
    uri = HadoopDirectory(spark, location).uri
    manifest_df = read_manifest(spark, location)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for manifest_row in batch.to_pylist():
                yield from _read_file(uri, manifest_row)

    files_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return files_df.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))

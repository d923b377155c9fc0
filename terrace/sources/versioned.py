"""Versioned tables backed by immutable data folders and a commit log.

    <table>/data/<random name>/      immutable data files from a single write
    <table>/_commits/<version>.json  the version's data folders and commit metadata

Data is written before the commit record, so commits are atomic, a job can overwrite the table it
is reading, and older versions remain readable. Nothing is ever deleted. Tables are designed for a
single writer at a time; a commit based on a stale version fails with a conflict.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from terrace.errors import (
    CommitConflictError,
    IncompatibleTableError,
    VersionNotFoundError,
)
from terrace.functions.literals import create_literal_df
from terrace.functions.names import to_ddl, quoted
from terrace.operators.merge import CHANGE_TYPE, apply_change_feeds
from terrace.sources import buckets as bucketing
from terrace.sources.filesystem import HadoopDirectory
from terrace.sources.schemas import conform_to_schema

WRITE = "WRITE"
APPEND = "APPEND"
MERGE = "MERGE"
RESTORE = "RESTORE"

_HISTORY_COLUMNS = {
    "table_version": "bigint",
    "commit_type": "string",
    "base_version": "bigint",
    "row_count": "bigint",
    "rows_added": "bigint",
    "rows_changed": "bigint",
    "rows_removed": "bigint",
    "is_current": "boolean",
    "committed_at": "timestamp",
    "details": "string",
}

# Spark can only read multiple partitioned folders together if they are named like partitions too.
_WRITE_PARTITION_PREFIX = "write="

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class Snapshot:
    """The schema, row count and storage layout of a table version.

    Attributes:
        keys: Columns known to form a unique key, if any.
        buckets: Number of key buckets in ``folders``, or 0 if unbucketed.
        patches: Folders of changed rows applied on top of ``folders`` at read time, oldest first.
        patch_bytes: Measured size of the patch keys, which readers broadcast.
        partition_by: Partition column of each of ``folders``, if any.
    """

    columns: dict[str, str]
    row_count: int
    folders: list[str]
    keys: list[str] = field(default_factory=list)
    buckets: int = 0
    patches: list[str] = field(default_factory=list)
    patch_bytes: int = 0
    partition_by: str | None = None


@dataclass(frozen=True)
class Commit:
    """The commit log entry for one table version.

    Attributes:
        details: Metadata specific to this commit, such as the batch applied and its metrics.
        marks: High-water marks for each feed, inherited by later commits. They are committed
            with the data, so load progress and table contents stay consistent after a failure.
    """

    version: int
    base_version: int | None
    commit_type: str
    contents: Snapshot
    details: dict[str, Any]
    marks: dict[str, Any]
    committed_at: str

    @property
    def row_count(self) -> int:
        return self.contents.row_count


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed."""

    table: "VersionedTable"
    base: Commit | None
    contents: Snapshot

    @property
    def rows(self) -> DataFrame:
        return self.table.read_contents(self.contents)


class VersionedTable:
    """A versioned table at ``location``, created by its first commit.

    Args:
        file_format, options: Spark format and options for reading and writing data files.
        tags: Added to the details of every commit made through this instance.
        before_commit: Hook called after data is written. If it raises, nothing is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        *,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        tags: CommitMetadata | None = None,
        before_commit: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self._format = file_format
        self._options = options or {}
        self._tags = tags or {}
        self._before_commit = before_commit
        self._records = HadoopDirectory(spark, f"{self.location}/_commits")

    def latest(self) -> Commit | None:
        """Return the latest commit. Versions are contiguous, so the log need not be listed."""
        upper_bound = 0
        while self._has(upper_bound):
            upper_bound = 2 * upper_bound + 1
        version_count = bisect_left(
            range(upper_bound), True, upper_bound // 2, key=lambda v: not self._has(v)
        )
        return self.commit_of(version_count - 1) if version_count else None

    def commit_of(self, version: int | None = None) -> Commit:
        """Return the commit for ``version``, defaulting to the latest."""
        if version is None:
            if latest := self.latest():
                return latest
            raise VersionNotFoundError(f"{self.location} has no version yet")
        if not self._has(version):
            raise VersionNotFoundError(f"{self.location} has no version {version}")
        record = json.loads(self._records.read_text(_commit_file_name(version)))
        return Commit(**{**record, "contents": Snapshot(**record["contents"])})

    def commits(self, after: int | None = None) -> Iterator[Commit]:
        """Yield the commits after the given version (all commits by default), oldest first."""
        if latest := self.latest():
            start_version = 0 if after is None else after + 1
            yield from map(self.commit_of, range(start_version, latest.version + 1))

    def find(self, details: CommitMetadata) -> Commit | None:
        """Return the latest commit matching all of ``details``, such as a run timestamp or date.

        Values are assumed to increase monotonically, so the search stops at the first lower one.
        """
        latest = self.latest()
        for commit in map(
            self.commit_of, range(latest.version if latest else -1, -1, -1)
        ):
            if details.items() <= commit.details.items():
                return commit
            if any(
                commit.details.get(name, value) < value
                for name, value in details.items()
            ):
                break
        return None

    def mark(self, name: str) -> Any:
        """Return the current value of a high-water mark, or None if it was never set."""
        latest = self.latest()
        return latest.marks.get(name) if latest else None

    def history(self) -> DataFrame:
        """Return one row per commit. Change counts are null for commits that did not compare rows."""
        commits = list(self.commits())
        rows = [
            {
                "table_version": commit.version,
                "commit_type": commit.commit_type,
                "base_version": commit.base_version,
                "row_count": commit.row_count,
                "rows_added": commit.details.get("inserted"),
                "rows_changed": commit.details.get("updated"),
                "rows_removed": commit.details.get("deleted"),
                "is_current": commit is commits[-1],
                "committed_at": commit.committed_at,
                "details": json.dumps(commit.details),
            }
            for commit in commits
        ]
        return create_literal_df(self.spark, rows, _HISTORY_COLUMNS)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, defaulting to the latest. Later commits do not affect the result."""
        return self.read_contents(self.commit_of(version).contents)

    def read_contents(self, contents: Snapshot) -> DataFrame:
        df = self.read_folders(contents.folders, contents.columns)
        if not contents.patches:
            return df
        # Writers stop adding patches before patch_bytes exceeds the broadcast threshold.
        unchanged_df, patched_df = apply_change_feeds(
            df, self.read_patches(contents), contents.keys
        )
        return unchanged_df.unionByName(patched_df)

    @contextmanager
    def read_in_place(self, contents: Snapshot) -> Iterator[DataFrame]:
        """Read a snapshot with its bucketing preserved, so joins and writes by key avoid a shuffle.

        The DataFrame is only valid inside the ``with`` block.
        """
        if not contents.buckets or not contents.folders:
            yield self.read_contents(contents)
            return
        paths = list(map(self.path_of, contents.folders))
        bucket_spec = (contents.keys, contents.buckets)
        with bucketing.read_bucketed(
            self.spark, paths, contents.columns, *bucket_spec
        ) as df:
            if contents.patches:
                unchanged_df, patched_df = apply_change_feeds(
                    df, self.read_patches(contents), contents.keys
                )
                # A union preserves its first input's partitioning if the other input shares it.
                df = bucketing.repartition_by_bucket(
                    patched_df, *bucket_spec
                ).unionByName(unchanged_df)
            yield df

    def read_patches(self, contents: Snapshot) -> list[DataFrame]:
        columns = {**contents.columns, CHANGE_TYPE: "string"}
        return [self.read_folders([patch], columns) for patch in contents.patches]

    def read_appended(self, commit: Commit) -> DataFrame:
        """Read only the rows added by an append commit."""
        return self.read_folders(commit.contents.folders[-1:], commit.contents.columns)

    def write(
        self,
        df: DataFrame,
        *,
        keys: Sequence[str] = (),
        replace_schema: bool = False,
        base: Commit | None = None,
        details: CommitMetadata | None = None,
        marks: CommitMetadata | None = None,
    ) -> Commit:
        """Overwrite the table with ``df``, enforcing the table's schema by default.

        Args:
            keys: Unique key columns, if any. Declaring them makes merges cheaper.
            replace_schema: Allow columns or types that differ from the current schema.
            base: The version of this table that ``df`` was derived from. If a newer commit
                exists, the write fails instead of overwriting that commit's changes.
        """
        staged = self.stage(df, keys=keys, replace_schema=replace_schema, base=base)
        return self.publish(staged, details=details, marks=marks)

    def stage(
        self,
        df: DataFrame,
        *,
        keys: Sequence[str] = (),
        replace_schema: bool = False,
        base: Commit | None = None,
        buckets: int | None = None,
        partition_by: str | None = None,
    ) -> StagedWrite:
        """Write data without committing, so it can be validated before publishing. See ``write``.

        Args:
            buckets: Number of key buckets that ``df`` is already partitioned into. By default it
                is repartitioned using a bucket count based on its size.
            partition_by: For a new table without keys, the partition column that readers filter on.
        """
        base = base or self.latest()
        if base and not replace_schema:
            df = conform_to_schema(df, base.contents.columns)
            partition_by = None if keys else base.contents.partition_by
        if buckets is None:
            buckets = self._suitable_buckets(df, base) if keys else 0
            df = bucketing.repartition_by_bucket(df, keys, buckets)
        if partition_by:
            df = df.hint("rebalance", partition_by)
        observation = Observation()
        count_expr = expr("count(*) AS row_count")
        folder = self.write_folder(
            df.observe(observation, count_expr), partition_by, keys, buckets
        )
        contents = Snapshot(
            dict(df.dtypes), observation.get["row_count"], [folder], list(keys)
        )
        return StagedWrite(
            self, base, replace(contents, buckets=buckets, partition_by=partition_by)
        )

    def stage_from(
        self,
        source: "VersionedTable",
        commit: Commit,
        transform: Callable[[DataFrame], DataFrame],
    ) -> StagedWrite:
        """Stage a row-wise transformation of another table, preserving its keys and bucketing."""
        contents = commit.contents
        with source.read_in_place(contents) as df:
            return self.stage(
                transform(df), keys=contents.keys, buckets=contents.buckets
            )

    def _suitable_buckets(self, df: DataFrame, base: Commit | None) -> int:
        if base and base.contents.buckets:
            return bucketing.choose_bucket_count(
                self.spark, base.row_count, base.contents.buckets
            )
        return bucketing.choose_bucket_count(self.spark, bucketing.estimated_rows(df))

    def publish(
        self,
        staged: StagedWrite,
        *,
        details: CommitMetadata | None = None,
        marks: CommitMetadata | None = None,
    ) -> Commit:
        """Commit a staged write as an overwrite. This is the second phase of ``write``."""
        was_empty = not (staged.base and staged.base.row_count)
        metrics = _insert_only_counts(staged.contents.row_count) if was_empty else {}
        return self.commit(
            staged.base, WRITE, staged.contents, metrics | (details or {}), marks
        )

    def append(
        self,
        df: DataFrame,
        *,
        details: CommitMetadata | None = None,
        marks: CommitMetadata | None = None,
    ) -> Commit:
        """Append rows to a table without keys. Existing data is neither read nor rewritten."""
        return self.append_staged(self.stage(df), details=details, marks=marks)

    def append_staged(
        self,
        staged: StagedWrite,
        *,
        details: CommitMetadata | None = None,
        marks: CommitMetadata | None = None,
    ) -> Commit:
        """Commit a staged write as an append. This is the second phase of ``append``."""
        base, contents = staged.base, staged.contents
        metrics = _insert_only_counts(contents.row_count)
        if base:
            if base.contents.keys:
                raise IncompatibleTableError(
                    f"{self.location} is maintained by key: merge the rows instead"
                )
            contents = replace(
                contents,
                row_count=base.row_count + contents.row_count,
                folders=base.contents.folders + contents.folders,
            )
        return self.commit(base, APPEND, contents, metrics | (details or {}), marks)

    def restore(self, version: int) -> Commit:
        """Restore an earlier snapshot and its high-water marks as a new commit. No data is copied."""
        target_commit = self.commit_of(version)
        base = self.commit_of()
        marks = dict.fromkeys(base.marks) | target_commit.marks
        return self.commit(
            base, RESTORE, target_commit.contents, {"restored_version": version}, marks
        )

    def commit(
        self,
        base: Commit | None,
        commit_type: str,
        contents: Snapshot,
        details: CommitMetadata | None = None,
        marks: CommitMetadata | None = None,
    ) -> Commit:
        """Commit ``contents`` as the version after ``base``, failing if that version already exists."""
        if self._before_commit:
            self._before_commit()
        commit = Commit(
            version=base.version + 1 if base else 0,
            base_version=base.version if base else None,
            commit_type=commit_type,
            contents=contents,
            details={**self._tags, **(details or {})},
            marks={**(base.marks if base else {}), **(marks or {})},
            committed_at=datetime.now(UTC).isoformat(),
        )
        if not self._records.create_text(
            _commit_file_name(commit.version), json.dumps(asdict(commit))
        ):
            raise CommitConflictError(
                f"{self.location} already has a version {commit.version}"
            )
        return commit

    def path_of(self, folder: str) -> str:
        return f"{self.location}/data/{folder}"

    def write_folder(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        keys: Sequence[str] = (),
        buckets: int = 0,
    ) -> str:
        """Write ``df`` to a data folder unique to this write attempt and return the folder name."""
        folder = f"{_WRITE_PARTITION_PREFIX if partition_by else ''}{uuid.uuid4().hex}"
        if buckets:
            bucketing.write_bucketed(
                df, self.path_of(folder), keys, buckets, partition_by
            )
        else:
            writer = df.write.format(self._format).options(**self._options)
            writer.save(self.path_of(folder), partitionBy=partition_by)
        return folder

    def read_folders(
        self, folders: Sequence[str], columns: Mapping[str, str]
    ) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], columns)
        reader = (
            self.spark.read.format(self._format)
            .options(**self._options)
            .schema(to_ddl(columns))
        )
        paths = [self.path_of(folder) for folder in folders]
        if not folders[0].startswith(_WRITE_PARTITION_PREFIX):
            return reader.load(paths)
        return reader.load(paths, basePath=self.path_of("")).selectExpr(
            *map(quoted, columns)
        )

    def _has(self, version: int) -> bool:
        return self._records.has(_commit_file_name(version))


Location = str | VersionedTable


def open_table(spark: SparkSession, location: Location) -> VersionedTable:
    """Open the table at a path, or return an already configured ``VersionedTable`` as is."""
    return (
        location
        if isinstance(location, VersionedTable)
        else VersionedTable(spark, location)
    )


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _insert_only_counts(row_count: int) -> dict[str, int]:
    return {"inserted": row_count, "updated": 0, "deleted": 0}

"""Incremental jobs that process a feed in daily batches, committing one version per batch.

Progress is checkpointed in the table's commit metadata. An interrupted or repeated run resumes
from the first uncommitted batch. Rows that arrive after their batch date was merged are counted
as ``late_rows`` and fail the job result; use ``backfill_changes`` to apply them.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from terrace.customers import CUSTOMER_CHECKS, CUSTOMERS
from terrace.functions.literals import is_in_dates, create_literal_df, timestamp_literal
from terrace.operators.feed_health import summarise_daily_batches
from terrace.operators.quality import Rule
from terrace.plans import audit
from terrace.plans.merges import merge_delivery
from terrace.plans.outcome import Outcome, finish
from terrace.sources.inputs import Source, day_by_day, open_batch
from terrace.sources.versioned import (
    Commit,
    CommitMetadata,
    Location,
    VersionedTable,
    open_table,
)
from terrace.spec import BATCH_DATE, TableSpec

_WATERMARK_REPORT_COLUMNS = {
    BATCH_DATE: "date",
    "mark_before": "timestamp_ntz",
    "mark_after": "timestamp_ntz",
    "rejected_rows": "bigint",
    "skipped_rows": "bigint",
    "taken_rows": "bigint",
    "inserted": "bigint",
    "updated": "bigint",
    "rows_after": "bigint",
}


class Backlog:
    """Tracks the daily batches of a named feed that have not been merged into a table yet."""

    def __init__(
        self,
        table: VersionedTable,
        feed_df: DataFrame,
        name: str,
        spec: TableSpec,
        **loss_counts: int,
    ):
        self._table = table
        self._rows = feed_df
        self._name = name
        self._spec = spec
        self._lost = loss_counts
        self._progress = f"{name}.{BATCH_DATE}"

    @classmethod
    @contextmanager
    def open(
        cls, table: VersionedTable, feed: Source, name: str, spec: TableSpec
    ) -> Iterator[Self]:
        """Yield any source's backlog, with CSV data loss counts. Valid only inside the context."""
        with open_batch(table.spark, feed, {**spec.columns, BATCH_DATE: "date"}) as (
            feed_df,
            loss_counts,
        ):
            yield cls(table, feed_df, name, spec, **loss_counts)

    @cached_property
    def _days(self) -> list[Row]:
        return sorted(summarise_daily_batches(self._rows, self._spec).collect())

    def _last_day(self, version: int | None = None) -> date:
        checkpoint = self._table.commit_of(version).marks.get(self._progress)
        return date.fromisoformat(checkpoint) if checkpoint else date.min

    def is_merged(self, version: int | None = None) -> Column:
        """Return a predicate for batch dates up to a version's checkpoint (default: latest)."""
        return expr(f"{BATCH_DATE} <= DATE '{self._last_day(version)}'")

    def pending(self) -> Iterator[tuple[Row, DataFrame]]:
        """Yield each pending batch's ``summarise_daily_batches`` row and data, in date order."""
        last_date = self._last_day()
        summaries = [
            summary for summary in self._days if summary[BATCH_DATE] > last_date
        ]
        dates = [summary[BATCH_DATE] for summary in summaries]
        feed_df = self._rows
        with day_by_day(
            feed_df.where(is_in_dates(BATCH_DATE, dates)), dates
        ) as batches:
            yield from zip(summaries, batches, strict=True)

    def late_rows(self) -> int:
        """Count the rows that arrived after their batch date was merged."""
        merged_batches = {}
        late_count = 0
        last_date = self._last_day()
        for commit in self.commits():
            merged_batches |= commit.details["receipts"]
        for summary in self._days:
            merged_count, checksum = merged_batches.get(
                str(summary[BATCH_DATE]), (0, None)
            )
            if summary[BATCH_DATE] <= last_date and summary.checksum != checksum:
                late_count += (
                    summary.row_count - merged_count
                    if summary.row_count > merged_count
                    else summary.row_count
                )
        return late_count

    def details_of(self, summaries: Iterable[Row]) -> dict:
        """Build commit details with the feed name and each batch's row count and checksum."""
        batch_stats = {
            str(summary[BATCH_DATE]): (summary.row_count, int(summary.checksum))
            for summary in summaries
        }
        return {"feed": self._name, "receipts": batch_stats}

    def merge(
        self,
        summary: Row,
        batch_df: DataFrame,
        details: CommitMetadata | None = None,
        marks: CommitMetadata | None = None,
    ) -> Commit:
        details = {
            **self.details_of([summary]),
            BATCH_DATE: str(summary[BATCH_DATE]),
            **(details or {}),
        }
        marks = {self._progress: str(summary[BATCH_DATE]), **(marks or {})}
        return merge_delivery(
            self._table, batch_df, self._spec, details=details, marks=marks
        )

    def commits(self, after: int | None = None) -> list[Commit]:
        return [
            c for c in self._table.commits(after) if c.details.get("feed") == self._name
        ]

    def finish(
        self, job: str, result_df: DataFrame, batches: int, passed: bool = True
    ) -> Outcome:
        late_count = self.late_rows()
        counts = {"batches": batches, "late_rows": late_count, **self._lost}
        return finish(job, result_df, passed=passed and not late_count, **counts)


def merge_daily_upserts(
    spark: SparkSession,
    target: Location,
    feed: Source,
    feed_name: str = "upserts",
    spec: TableSpec = CUSTOMERS,
) -> Outcome:
    """Merge each pending daily batch of an upsert feed as a separate version."""
    table = open_table(spark, target)
    with Backlog.open(table, feed, feed_name, spec) as backlog:
        commits = [
            backlog.merge(summary, batch_df) for summary, batch_df in backlog.pending()
        ]
        return backlog.finish("merge_daily_upserts", table.read(), len(commits))


def catch_up_changes(
    spark: SparkSession,
    target: Location,
    feed: Source,
    audit_log: Location,
    run_time: datetime,
    job_name: str = audit.CHANGE_JOB_NAME,
    spec: TableSpec = CUSTOMERS,
    rules: Sequence[Rule] = CUSTOMER_CHECKS,
) -> Outcome:
    """Apply a change feed's pending daily batches, with one version and audit record per batch.

    Audit records are derived from commits, so the next run writes any that an interrupted run
    missed. Each audit validates and counts the stored rows. A failed batch fails the job result
    but does not block later batches, which may fix the data. Returns the job's daily audit records.
    """
    table = open_table(spark, target)
    audit_table = open_table(spark, audit_log)
    checkpoint_key = f"{job_name}.table_version"

    def audit_merge(commit: Commit) -> bool:
        counts_df = audit.get_merge_counts(spark, commit)
        marks = {checkpoint_key: commit.version}
        return audit.audit_commit(
            table, commit, counts_df, audit_table, job_name, run_time, rules, marks
        )

    with Backlog.open(table, feed, job_name, spec.changes) as backlog:
        unaudited_commits = backlog.commits(after=audit_table.mark(checkpoint_key))
        recovery_results = [
            audit_merge(commit)
            for commit in unaudited_commits
            if BATCH_DATE in commit.details
        ]
        batch_results = [
            audit_merge(backlog.merge(summary, batch_df))
            for summary, batch_df in backlog.pending()
        ]
        is_daily_record = (col("job_name") == job_name) & col(BATCH_DATE).isNotNull()
        records_df = audit.read_log(audit_table).where(is_daily_record)
        return backlog.finish(
            "catch_up_changes",
            records_df,
            len(batch_results),
            all(recovery_results + batch_results),
        )


def load_above_watermark(
    spark: SparkSession,
    target: Location,
    feed: Source,
    feed_name: str = "watermarked_upserts",
    spec: TableSpec = CUSTOMERS,
) -> Outcome:
    """Merge each pending batch's rows newer than the high watermark, then advance the watermark.

    The watermark starts at the table's maximum timestamp. Returns one row per batch loaded so far,
    including how many rows were skipped for being late or having a null timestamp.
    """
    table = open_table(spark, target)
    watermark_key = f"{feed_name}.high_water_mark"
    if stored_watermark := table.mark(watermark_key):
        watermark = datetime.fromisoformat(stored_watermark)
    else:
        watermark = table.read().agg(F.max(spec.order)).first()[0]

    start_version = table.commit_of().version
    with Backlog.open(table, feed, feed_name, spec) as backlog:
        for summary, batch_df in backlog.pending():
            incremental_df, previous_watermark = (
                batch_df.where(isnotnull(spec.order)),
                watermark,
            )
            if watermark:
                incremental_df = incremental_df.where(
                    col(spec.order) > timestamp_literal(watermark)
                )
            watermark = max(filter(None, (watermark, summary.newest)), default=None)
            details = {
                "delivered_rows": summary.row_count,
                "delivered_valid_rows": summary.valid_count,
                "mark_before": previous_watermark and previous_watermark.isoformat(),
                "mark_after": watermark and watermark.isoformat(),
            }
            backlog.merge(
                summary, incremental_df, details, {watermark_key: details["mark_after"]}
            )

        records = [_build_watermark_record(commit) for commit in backlog.commits()]
        report_df = create_literal_df(spark, records, _WATERMARK_REPORT_COLUMNS)
        return backlog.finish(
            "load_above_watermark", report_df, table.commit_of().version - start_version
        )


def _build_watermark_record(commit: Commit) -> dict:
    metrics = commit.details
    return metrics | {
        "rejected_rows": metrics["delivered_rows"] - metrics["delivered_valid_rows"],
        "skipped_rows": metrics["delivered_valid_rows"] - metrics["valid_rows"],
        "taken_rows": metrics["valid_rows"],
        "rows_after": commit.row_count,
    }

"""Recovery of batch and streaming jobs that crash before or after each commit."""

import os
import time
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from terrace.errors import RunCancelledError, TerraceError, VersionNotFoundError
from terrace.plans import backlog
from terrace.plans.daily_run import run_daily_changes
from terrace.plans.end_to_end import run_scheduled_load
from terrace.plans.erasure import erase_customers
from terrace.plans.silver import reload_from_extract
from terrace.sources.inputs import read_table
from terrace.sources.versioned import VersionedTable
from terrace.streaming import change_log, tables
from terrace.streaming.bronze import stream_bronze
from terrace.streaming.inbox import Inbox
from tests.building import (
    RUN_TIME,
    change,
    cities_by_customer,
    customer,
    customers,
    feed,
    timestamp_at_hour,
    write_csv,
)
from tests.comparing import to_multiset


class Crash(Exception):
    """Simulated application crash."""


@contextmanager
def crashing_commits(monkeypatch):
    """Make every commit fail once just before it is recorded, and once just after."""
    attempts = Counter()
    original_commit = VersionedTable.commit

    def commit_with_crash(table, base, *args, **kwargs):
        commit_key = (table.location, base and base.version)
        attempts[commit_key] += 1
        if attempts[commit_key] > 1:
            original_commit(table, base, *args, **kwargs)
        raise Crash

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "commit", commit_with_crash)
        yield


@pytest.fixture
def persevere(monkeypatch):
    """Return a function that retries a job under ``crashing_commits`` until it succeeds."""

    def run_with_retries(job):
        with crashing_commits(monkeypatch):
            for attempt in range(30):
                try:
                    result = job()
                except (Crash, StreamingQueryException) as exc:
                    assert "Crash" in repr(exc) + str(exc)
                else:
                    assert attempt >= 2
                    return result
        raise AssertionError("the job makes no progress")

    return run_with_retries


@pytest.fixture
def inbox(at):
    return Inbox(at.path("inbox"), at.path("checkpoint"))


def append_feed(spark, source, *rows):
    feed(spark, *rows).write.mode("append").parquet(source.location)


def versions(spark, location):
    return len(list(VersionedTable(spark, location).commits()))


def test_resumed_run_skips_completed_tasks(spark, at, tmp_path):
    source_path = write_csv(tmp_path / "raw" / "a.csv", customer(1), customer(2))
    with pytest.raises(RunCancelledError):
        run_scheduled_load(
            spark, source_path, at.root, RUN_TIME, "versioned_silver_load".__eq__
        )
    assert list(Path(at.versioned_silver).rglob("*.parquet"))
    with pytest.raises(VersionNotFoundError):
        read_table(spark, at.versioned_silver)

    for _ in range(2):
        assert run_scheduled_load(
            spark, at.path("not needed.csv"), at.root, RUN_TIME
        ).passed
    outputs = (
        at.bronze,
        at.silver,
        at.versioned_silver,
        at.gold,
        at.quality_reports,
        at.audit_log,
    )
    assert [versions(spark, location) for location in outputs] == [1] * 6

    assert run_scheduled_load(
        spark, source_path, at.root, timestamp_at_hour(999)
    ).passed
    assert [versions(spark, location) for location in outputs] == [2] * 6


def test_tasks_after_a_failure_are_skipped(spark, at, tmp_path):
    def get_task_statuses(result):
        assert not result.passed
        return [task.task_status for task in sorted(result.rows.collect())]

    missing_input_result = run_scheduled_load(
        spark, at.path("missing.csv"), at.root, RUN_TIME
    )
    assert get_task_statuses(missing_input_result) == ["FAILED", *["SKIPPED"] * 5]
    source_path = write_csv(tmp_path / "raw" / "a.csv", customer(1, status="Pending"))
    invalid_data_result = run_scheduled_load(spark, source_path, at.root, RUN_TIME)
    assert get_task_statuses(invalid_data_result) == [
        *["SUCCESS"] * 4,
        "FAILED",
        "SKIPPED",
    ]
    assert (versions(spark, at.gold), versions(spark, at.audit_log)) == (1, 0)


def test_catch_up_applies_and_logs_each_day_exactly_once(spark, at, persevere):
    reload_from_extract(spark, feed(spark, customer(1)), at.silver)
    backlog_df = feed(
        spark, change("D", 1), change("I", 2), change("U", 2, 1, day=3, city="Oak")
    )
    result = persevere(
        lambda: backlog.catch_up_changes(
            spark, at.silver, backlog_df, at.audit_log, RUN_TIME
        )
    )
    metrics_df = result.rows.select(
        "table_version", "insert_count", "update_count", "delete_count"
    )
    assert to_multiset(metrics_df) == {(1, 1, 0, 1): 1, (2, 0, 1, 0): 1}
    assert (
        cities_by_customer(read_table(spark, at.silver)),
        versions(spark, at.silver),
    ) == ({2: "Oak"}, 3)


def test_daily_run_writes_each_layer_exactly_once(spark, at, persevere):
    initial_rows = *map(customer, (1, 2, 3)), customer(4, email="")
    reload_from_extract(spark, feed(spark, *initial_rows), at.versioned_silver)
    run_daily_changes(spark, feed(spark), at.root, RUN_TIME)
    changes = (
        change("U", 1, 1),
        change("D", 2),
        change("U", 3, 1, status="?"),
        change("U", 4, 1),
    )
    batch_df = feed(spark, *changes, change("I", 5), change("X", 6))
    result = persevere(lambda: run_daily_changes(spark, batch_df, at.root, RUN_TIME))
    assert to_multiset(result.rows.drop("batch_date")) == {
        (4, 1, 3, 1, 1, 1, 1, 1, "SUCCESS"): 1
    }
    held_df = read_table(spark, at.held).select("customer_id", "failed_checks")
    assert to_multiset(held_df) == to_multiset([(3, ["invalid_statuses"])])
    outputs = (
        at.landed_changes,
        at.quarantine,
        at.versioned_silver,
        at.gold,
        at.audit_log,
    )
    assert [versions(spark, location) for location in outputs] == [1, 1, 2, 2, 2]


def test_interrupted_erasure_exposes_no_partial_table_and_can_be_rerun(
    spark, at, monkeypatch
):
    bronze_table = VersionedTable(spark, at.bronze)
    subjects_df = customers(spark, customer(1))
    shared_email = {"email": "home@mail.example"}
    bronze_table.append(
        customers(
            spark, customer(1), customer(1, **shared_email), customer(2, **shared_email)
        )
    )
    null_key_rows = customer(None, email=" C1@mail.example"), customer(
        None, **shared_email
    )
    bronze_table.append(customers(spark, *null_key_rows), marks={"day": 2})

    def run_erasure(table_path, output_root):
        return erase_customers(
            spark,
            subjects_df,
            [table_path],
            [table_path],
            output_root,
            at.path("log"),
            RUN_TIME,
        )

    with crashing_commits(monkeypatch):
        for _ in range(3):
            with pytest.raises(Crash):
                run_erasure(at.bronze, at.path("new"))
    assert not Path(at.path("new/bronze")).exists()
    metric_cols = (
        "table_version",
        "rows_before",
        "erased_by_id",
        "erased_by_email",
        "rows_after",
    )
    first_report_df = run_erasure(at.bronze, at.path("new")).rows.select(*metric_cols)
    assert to_multiset(first_report_df) == to_multiset(
        [(0, 3, 2, 0, 1), (1, 5, 2, 1, 2)]
    )
    arrow_tables = map(pq.read_table, Path(at.path("new")).rglob("*.parquet"))
    assert {
        email for table in arrow_tables for email in table["email"].to_pylist()
    } == {shared_email["email"]}
    assert VersionedTable(spark, at.path("new/bronze")).mark("day") == 2
    second_report_df = run_erasure(at.path("new/bronze"), at.path("newer")).rows.select(
        *metric_cols
    )
    assert to_multiset(second_report_df) == to_multiset(
        [(0, 1, 0, 0, 1), (1, 2, 0, 0, 2)]
    )


def test_watermark_advances_only_on_commit(spark, at, persevere):
    reload_from_extract(spark, feed(spark, customer(1, 10)), at.silver)
    rows = [(2, 10, 1), (3, 20, 1), (4, 15, 2), (1, 21, 2), (5, None, 2)]
    backlog_df = feed(
        spark, *(change(None, key, hour, day=day) for key, hour, day in rows)
    )
    result = persevere(
        lambda: backlog.load_above_watermark(spark, at.silver, backlog_df)
    )
    metrics_df = result.rows.select(
        "mark_before", "mark_after", "skipped_rows", "taken_rows"
    )
    assert to_multiset(metrics_df) == {
        (timestamp_at_hour(10), timestamp_at_hour(20), 1, 1): 1,
        (timestamp_at_hour(20), timestamp_at_hour(21), 2, 1): 1,
    }
    assert set(cities_by_customer(read_table(spark, at.silver))) == {1, 3}


def test_loads_all_timestamped_rows_without_a_watermark(spark, at):
    reload_from_extract(spark, feed(spark, customer(1, None)), at.silver)
    batch_df = feed(spark, change(None, 2, None), change(None, 3, -5))
    report_df = backlog.load_above_watermark(spark, at.silver, batch_df).rows
    metrics_df = report_df.select(
        "mark_before", "mark_after", "skipped_rows", "taken_rows"
    )
    assert to_multiset(metrics_df) == {(None, timestamp_at_hour(-5), 1, 1): 1}


def test_bronze_stream_ingests_each_csv_file_exactly_once(spark, at, inbox, persevere):
    def run_stream():
        stream_bronze(spark, inbox, at.bronze, at.path("files")).awaitTermination()

    source_dir = Path(inbox.location)
    write_csv(source_dir / "m.csv", customer(1), customer(1))
    write_csv(source_dir / "n.csv", customer(2), columns=["customer_id"])
    run_stream()
    write_csv(source_dir / "a.csv", customer(3))
    persevere(run_stream)
    bronze_df = read_table(spark, at.bronze).select("file_id", "line_no", "customer_id")
    assert to_multiset(bronze_df) == to_multiset([(1, 2, 1), (1, 3, 1), (3, 2, 3)])
    file_log_df = read_table(spark, at.path("files")).selectExpr(
        "file_id", "size(missing)"
    )
    assert to_multiset(file_log_df) == to_multiset([(1, 0), (2, 9), (3, 0)])


def test_change_stream_commits_each_batch_exactly_once(spark, at, inbox, persevere):
    def run_stream():
        tables.stream_changes(spark, inbox, at.silver).awaitTermination()

    reload_from_extract(spark, feed(spark, customer(1)), at.silver)
    append_feed(spark, inbox, change("I", 2, 1), change("U", 2, 2, day=2, city="Oak"))
    persevere(run_stream)
    append_feed(spark, inbox, change("D", 1, day=2))
    run_stream()
    table = VersionedTable(spark, at.silver)
    assert cities_by_customer(table.read()) == {2: "Oak"}
    batch_dates = [commit.details["batch_date"] for commit in table.commits(after=0)]
    assert batch_dates == ["2026-09-01", "2026-09-02", "2026-09-02"]


def test_streaming_upserts_are_independent_of_arrival_order(
    spark, at, inbox, persevere
):
    initial_df = customers(spark, customer(1, 5, city="initial"), customer(2, None))

    def run_stream():
        tables.stream_upserts(spark, inbox, initial_df, at.silver).awaitTermination()

    append_feed(
        spark,
        inbox,
        change(None, 3, 5, record_id=90, city="sent last"),
        change(None, 1, 5),
    )
    run_stream()
    append_feed(
        spark,
        inbox,
        change(None, 3, 5, record_id=80),
        change(None, 2, -999, city="late"),
    )
    persevere(run_stream)
    assert cities_by_customer(read_table(spark, at.silver)) == {
        1: "initial",
        2: "late",
        3: "sent last",
    }


def test_streaming_counts_apply_updates_and_deletes_exactly_once(
    spark, at, inbox, persevere
):
    initial_df = customers(spark, customer(1), customer(2, city="Oak"))

    def run_stream():
        outputs = at.path("standings"), at.gold_counts
        tables.stream_counts(
            spark, inbox, initial_df, *outputs, ["city"]
        ).awaitTermination()

    append_feed(spark, inbox, change("D", 2, 9), change("U", 3, 1), change("D", 4, 9))
    run_stream()
    append_feed(
        spark, inbox, change("U", 2, 8), change("I", 4, 8), change("U", 1, 8, city=None)
    )
    persevere(run_stream)
    assert to_multiset(read_table(spark, at.gold_counts)) == to_multiset(
        [("city", "Elm", 1), ("city", None, 1)]
    )


def test_change_log_deduplicates_across_restarts(spark, at, inbox, persevere):
    def run_stream():
        change_log.stream_distinct_changes(
            spark, inbox, at.path("log")
        ).awaitTermination()

    append_feed(
        spark, inbox, change("U", 1), change("U", 1), change("D", 2, None, city=None)
    )
    run_stream()
    duplicates = change(" u", 1, day=9, city="Elm "), change("D", 2, None, city=None)
    append_feed(
        spark,
        inbox,
        *duplicates,
        change("U", 1, city="Oak"),
        change("D", 2, None, city=""),
    )
    persevere(run_stream)
    append_feed(spark, inbox, change("U", 1, city="Oak"))
    run_stream()
    log_df = read_table(spark, at.path("log")).select("customer_id", "city")
    assert to_multiset(log_df) == to_multiset(
        [(1, "Elm"), (1, "Oak"), (2, None), (2, "")]
    )


def test_change_log_deduplicates_whether_original_was_on_time_or_late(spark, at, inbox):
    for days in ((1, 30), (30, 1)):
        append_feed(
            spark, inbox, *(change("U", key, day=day) for key, day in enumerate(days))
        )
        change_log.stream_distinct_changes(
            spark, inbox, at.path("log")
        ).awaitTermination()
    log_df = read_table(spark, at.path("log")).selectExpr(
        "customer_id", "string(change_date)"
    )
    assert to_multiset(log_df) == to_multiset([(0, "2026-09-01"), (1, "2026-01-01")])


def test_hourly_counts_process_each_record_exactly_once(spark, at, inbox, persevere):
    hourly_path, rejected_path, counted_path = map(
        at.path, ("hourly", "set_aside", "counted")
    )

    def run_stream():
        change_log.stream_hourly_counts(
            spark, inbox, hourly_path, rejected_path, counted_path
        ).awaitTermination()

    first_change = change("I", 1, 5, record_id=1)
    append_feed(
        spark, inbox, first_change, first_change, change("U", 2, None, record_id=2)
    )
    run_stream()
    on_time_change, late_change = (
        change("D", 3, 5, day=day, record_id=day) for day in (3, 4)
    )
    append_feed(
        spark,
        inbox,
        first_change,
        on_time_change,
        late_change,
        change("U", 1, 6, record_id=5),
    )
    persevere(run_stream)
    assert to_multiset(read_table(spark, hourly_path)) == to_multiset(
        [(timestamp_at_hour(5), 1, 0, 1), (timestamp_at_hour(6), 0, 1, 0)]
    )
    assert to_multiset(
        read_table(spark, rejected_path).select("record_id")
    ) == to_multiset([(2,), (4,)])


def test_new_checkpoint_starts_an_independent_stream(spark, at, inbox):
    reload_from_extract(spark, feed(spark), at.silver)
    other_source = Inbox(
        at.path("other_inbox"), at.path("other_checkpoint"), "1 second"
    )
    append_feed(spark, inbox, change("I", 1))
    append_feed(spark, other_source, change("I", 2))
    tables.stream_changes(spark, inbox, at.silver).awaitTermination()
    query = tables.stream_changes(spark, other_source, at.silver)
    query.processAllAvailable()
    query.stop()
    assert set(cities_by_customer(read_table(spark, at.silver))) == {1, 2}


def test_rejects_file_limit_that_could_split_a_batch(spark, at):
    with pytest.raises(TerraceError, match="whole"):
        tables.stream_changes(
            spark, Inbox(at.path("in"), at.path("at"), max_files=1), at.silver
        )


def test_all_streams_process_month_old_files(spark, at, inbox):
    csv_dir = Path(at.path("files"))
    empty_df = customers(spark)
    reload_from_extract(spark, feed(spark), at.path("changes"))
    side_outputs = at.path("aside"), at.path("counted")
    jobs = {
        "bronze": lambda source, target: stream_bronze(
            spark, source, target, f"{target}-log"
        ),
        "changes": lambda source, target: tables.stream_changes(spark, source, target),
        "upserts": lambda source, target: tables.stream_upserts(
            spark, source, empty_df, target
        ),
        "counts": lambda source, target: tables.stream_counts(
            spark, source, empty_df, f"{target}-s", target, ["city"]
        ),
        "distinct": lambda source, target: change_log.stream_distinct_changes(
            spark, source, target
        ),
        "hours": lambda source, target: change_log.stream_hourly_counts(
            spark, source, target, *side_outputs
        ),
    }
    for key, age_in_days in ((1, 0), (2, 30)):
        row = change("I", key, key, record_id=key, city=str(key))
        write_csv(csv_dir / f"{key}.csv", row)
        append_feed(spark, inbox, row)
        for path in (*csv_dir.iterdir(), *Path(inbox.location).iterdir()):
            os.utime(path, (time.time() - age_in_days * 86_400,) * 2)
        for name, job in jobs.items():
            source_dir = str(csv_dir) if name == "bronze" else inbox.location
            job(
                Inbox(source_dir, at.path(f"{name}-checkpoint")), at.path(name)
            ).awaitTermination()
    assert [read_table(spark, at.path(name)).count() for name in jobs] == [2] * 6


def test_micro_batch_does_not_read_files_from_other_dates(spark, at, inbox):
    log_path, hourly_path, rejected_path, counted_path = map(
        at.path, ("log", "hourly", "aside", "counted")
    )
    hourly_source = Inbox(inbox.location, at.path("other_checkpoint"))
    for day in (1, 2):
        append_feed(
            spark, inbox, change("U", day, 24 * day - 1, day=day, record_id=day)
        )
        change_log.stream_distinct_changes(spark, inbox, log_path).awaitTermination()
        change_log.stream_hourly_counts(
            spark, hourly_source, hourly_path, rejected_path, counted_path
        ).awaitTermination()
        for path in (
            *Path(log_path).rglob("*.parquet"),
            *Path(counted_path).rglob("*.parquet"),
        ):
            path.write_text("corrupted for the test, so that any read fails")
    assert [
        VersionedTable(spark, location).commit_of().row_count
        for location in (log_path, hourly_path)
    ] == [2, 2]

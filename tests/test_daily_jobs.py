"""Test daily jobs: auditing, late-arriving data, and publishing to Gold and the star schema."""

from datetime import date

import pytest

from terrace.errors import IncompatibleTableError
from terrace.plans.backfill import backfill_changes, store_deliveries
from terrace.plans.backlog import catch_up_changes
from terrace.plans.daily_run import run_daily_changes
from terrace.plans.marts import publish_star_schema
from terrace.plans.merges import merge_upserts
from terrace.plans.silver import reload_from_extract
from terrace.sources.inputs import read_table
from terrace.sources.versioned import VersionedTable
from tests.building import (
    RUN_TIME,
    change,
    cities_by_customer,
    customer,
    customers,
    feed,
)
from tests.comparing import to_multiset


@pytest.fixture
def silver(spark, at):
    reload_from_extract(
        spark, feed(spark, customer(1), customer(2)), at.versioned_silver
    )
    return VersionedTable(spark, at.versioned_silver)


def inject_untracked_rows(table, df):
    """Append rows directly to a table's data directory without recording a commit."""
    df.write.mode("append").parquet(
        table.path_of(table.commit_of().contents.folders[0])
    )


def verdicts(result):
    columns = "target_after_count", "reconciliation_status", "dq_status", "run_status"
    return [
        tuple(row)
        for row in result.rows.orderBy("batch_date").select(*columns).collect()
    ]


def test_untracked_rows_fail_daily_reconciliation(spark, at, silver):
    inject_untracked_rows(silver, customers(spark, customer(8), customer(9)))
    result = catch_up_changes(
        spark, silver, feed(spark, change("I", 3)), at.audit_log, RUN_TIME
    )
    assert (result.passed, verdicts(result)) == (
        False,
        [(5, "FAILED", "PASSED", "FAILED")],
    )


def test_blank_email_fails_daily_quality_check_until_corrected(spark, at, silver):
    changes_df = feed(spark, change("U", 1, 1, email=" "), change("U", 1, 2, day=2))
    result = catch_up_changes(spark, silver, changes_df, at.audit_log, RUN_TIME)
    assert not result.passed
    assert verdicts(result) == [
        (2, "PASSED", "FAILED", "FAILED"),
        (2, "PASSED", "PASSED", "SUCCESS"),
    ]


def test_late_rows_are_reported_until_backfilled(spark, at, silver):
    landing_path = at.landed_changes
    audit_path = at.audit_log
    on_time_rows = [
        change("D", 2),
        change("U", 3, 5, day=2, city="Oak"),
        change("U", 1, 5, day=3),
    ]
    late_insert = change("I", 3, 1, record_id=50)
    late_update = change("U", 3, 9, day=3, city="Ash", record_id=51)

    def backfill(*rows):
        return backfill_changes(
            spark, silver, landing_path, feed(spark, *rows), audit_path, RUN_TIME
        )

    store_deliveries(spark, feed(spark, *on_time_rows), landing_path)
    assert catch_up_changes(spark, silver, landing_path, audit_path, RUN_TIME).passed
    rerun_result = catch_up_changes(
        spark, silver, feed(spark, *on_time_rows, late_insert), audit_path, RUN_TIME
    )
    assert (rerun_result.passed, rerun_result.counts) == (
        False,
        {"batches": 0, "late_rows": 1},
    )

    result = backfill(late_insert, late_insert)
    assert result.counts == {"late_rows": 1, "inserted": 1, "updated": 0, "deleted": 0}
    assert (cities_by_customer(result.rows), cities_by_customer(silver.read(3))) == (
        {1: "Elm", 3: "Oak"},
        {1: "Elm"},
    )
    assert cities_by_customer(backfill(late_insert, late_update).rows) == {
        1: "Elm",
        3: "Ash",
    }
    assert backfill(late_insert, late_update).counts["late_rows"] == 0
    assert catch_up_changes(spark, silver, landing_path, audit_path, RUN_TIME).passed
    assert (silver.commit_of().version, read_table(spark, audit_path).count()) == (5, 5)

    merge_upserts(spark, silver, feed(spark, customer(7)))
    with pytest.raises(IncompatibleTableError, match="another job"):
        backfill(change("D", 1, record_id=52))


def test_failed_quality_check_keeps_previous_gold_version_and_stops_run(
    spark, at, silver
):
    daily_changes = [change("I", key, day=key) for key in (3, 4, 5)]
    assert run_daily_changes(
        spark, feed(spark, daily_changes[0]), at.root, RUN_TIME
    ).passed
    gold = VersionedTable(spark, at.gold)
    inject_untracked_rows(gold, gold.read().where("customer_id = 1"))
    result = run_daily_changes(spark, feed(spark, *daily_changes), at.root, RUN_TIME)
    assert not result.passed
    assert [row.run_status for row in result.rows.collect()] == ["SUCCESS", "FAILED"]
    assert (gold.commit_of().version, silver.commit_of().version) == (1, 2)
    assert read_table(spark, at.audit_log).where("dq_status = 'FAILED'").count() == 1


def test_dimensions_are_append_only(spark, at):
    facts_path, places_path, calendar_path = map(
        at.path, ("facts", "places", "calendar")
    )
    first_batch = (
        customer(1),
        customer(2, city=None),
        customer(3, city="", signup_date=date(2024, 1, 13)),
    )
    second_batch = customer(2, city=None), customer(
        4, city="Oak", signup_date=date(2024, 1, 16)
    )
    keys_by_run = []
    for rows in (first_batch, second_batch):
        publish_star_schema(
            spark, customers(spark, *rows), facts_path, places_path, calendar_path
        )
        keys_by_run.append(
            {
                row.city: (row[0], row[-1])
                for row in read_table(spark, places_path).collect()
            }
        )
    assert keys_by_run[1] == keys_by_run[0] | {"Oak": (keys_by_run[1]["Oak"][0], 2)}
    assert len({key for key, _ in keys_by_run[1].values()}) == 4
    expected_calendar = [(date(2024, 1, day), 2024, 1, 1) for day in range(13, 17)]
    assert to_multiset(read_table(spark, calendar_path)) == to_multiset(
        expected_calendar
    )
    facts_df = read_table(spark, facts_path).select("customer_id", "place_key")
    assert dict(facts_df.collect()) == {
        2: keys_by_run[0][None][0],
        4: keys_by_run[1]["Oak"][0],
    }

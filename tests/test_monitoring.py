"""Tests for drift, orphan rows, job health and history repair, on small hand-checkable datasets."""

import pytest

from terrace.customers import CUSTOMERS
from terrace.operators.history import forward_fill_changes, build_scd2_history
from terrace.operators.profile import compute_value_drift
from terrace.operators.reconcile import count_orphans
from terrace.operators.run_history import summarize_job_health
from terrace.plans import feeds
from terrace.plans.merges import apply_changes
from terrace.plans.silver import reload_from_extract
from tests.building import (
    change,
    cities_by_customer,
    customer,
    customers,
    feed,
    make_df,
    timestamp_at_hour,
)
from tests.comparing import to_multiset


def test_drift_is_total_variation_distance_from_baseline(spark):
    baseline_df = make_df(spark, [("a",), ("a",), ("b",), (None,)], code="string")
    codes_by_day = {1: ["a", "a", "b", None] * 2, 2: ["a", None, None, "new"], 3: ["x"]}
    daily_df = make_df(
        spark,
        [(day, code) for day in codes_by_day for code in codes_by_day[day]],
        day="int",
        code="string",
    )
    assert to_multiset(
        compute_value_drift(daily_df, baseline_df, ["code"], "day").drop("column_name")
    ) == {
        (1, 8, 0, 0.0, "b", 0.0): 1,
        (2, 4, 1, 0.5, "new", 0.25): 1,
        (3, 1, 1, 1.0, "x", 1.0): 1,
    }


def test_null_keys_are_not_counted_as_orphans_or_parents(spark):
    child_df = make_df(spark, [(key,) for key in (1, 1, 2, 2, 2, None)], owner="bigint")
    parent_df = make_df(spark, [(key,) for key in (1, 1, 3, None)], id="bigint")
    assert count_orphans(child_df, parent_df).first().asDict() == {
        "child_rows": 6,
        "null_key_rows": 1,
        "orphan_rows": 3,
        "orphan_keys": 1,
        "childless_keys": 1,
        "check_status": "FAILED",
    }


def test_overdue_status_uses_per_job_run_interval(spark):
    hours_by_job = {
        "hourly": [0, 1, 2],
        "daily": [0, 24],
        "broken": [30, 40],
        "new": [0],
    }
    runs = [
        (job, hour, timestamp_at_hour(hour), "FAILED" if hour == 40 else "SUCCESS")
        for job in hours_by_job
        for hour in hours_by_job[job]
    ]
    schema = {
        "job_name": "string",
        "record_id": "bigint",
        "run_timestamp": "timestamp_ntz",
    }
    health_df = summarize_job_health(
        make_df(spark, runs, **schema, run_status="string")
    )
    assert set(
        to_multiset(health_df.select("job_name", "last_success_at", "health"))
    ) == {
        ("hourly", timestamp_at_hour(2), "overdue"),
        ("daily", timestamp_at_hour(24), "healthy"),
        ("broken", timestamp_at_hour(30), "failing"),
        ("new", timestamp_at_hour(0), "healthy"),
    }


def test_rejected_change_is_forward_filled_with_point_in_time_email(spark):
    changes_df = feed(
        spark,
        change("U", 1, 2, email=None),
        change("U", 1, 3, email="second@mail.example"),
        change("U", 1, 4, email=None),
        change("U", 1, 5, email=None),
        change("D", 1, 6),
        change("I", 1, 7, email=None),
        change("U", 1, 0, email=None),
        change("U", 1, None, email=None),
        change("U", 2, 9, email=None),
    )
    recovered_df = forward_fill_changes(
        customers(spark, customer(1, 1)), changes_df, CUSTOMERS
    )
    assert to_multiset(
        recovered_df.select("record_id", "email", "donor_record_id")
    ) == {
        (0, "c1@mail.example", None): 1,
        (2, "second@mail.example", 1): 1,
        (3, "second@mail.example", 1): 1,
    }


def test_recovered_changes_can_be_applied(spark, at):
    reload_from_extract(spark, feed(spark, customer(1)), at.silver)
    changes_df = feed(spark, change("U", 1, 1, email=None, city="Oak"))
    assert cities_by_customer(apply_changes(spark, at.silver, changes_df).rows) == {
        1: "Elm"
    }
    feeds.recover_rejected(spark, at.silver, changes_df, at.path("recovered"))
    assert cities_by_customer(
        apply_changes(spark, at.silver, at.path("recovered")).rows
    ) == {1: "Oak"}


@pytest.mark.parametrize(
    ("late", "effects"),
    [
        (change("U", 1, 5, city="Ash"), {"inserted": 1, "updated": 1, "deleted": 0}),
        (change("U", 1, 5, city="Oak"), {"inserted": 1, "updated": 1, "deleted": 1}),
        (change("D", 1, 20), {"inserted": 0, "updated": 1, "deleted": 0}),
    ],
)
def test_late_arriving_change_updates_only_affected_scd2_periods(
    spark, at, late, effects
):
    base_df = customers(spark, customer(1), customer(2))
    initial_change = change("U", 1, 10, city="Oak")
    history_path = at.path("history")
    all_changes_df = feed(spark, initial_change, late)
    feeds.publish_history(spark, base_df, feed(spark, initial_change), history_path)
    result = feeds.update_history(
        spark, base_df, all_changes_df, feed(spark, late), history_path
    )
    assert result.counts == effects
    assert to_multiset(result.rows) == to_multiset(
        build_scd2_history(base_df, all_changes_df, CUSTOMERS)
    )

"""End-to-end tests that load six synthetic customers and three small batches from CSV files.

Every expected value can be worked out by hand from the rows below.
"""

from datetime import date

import pytest

from terrace.cli import main
from terrace.customers import CUSTOMERS
from terrace.errors import IncompatibleTableError
from terrace.plans import audit, merges, silver
from terrace.plans.end_to_end import load_all_feeds, run_scheduled_load
from terrace.sources.inputs import read_table
from tests.building import (
    RUN_TIME,
    change,
    cities_by_customer,
    customer,
    timestamp_at_hour,
    write_csv,
)
from tests.comparing import to_multiset

BASE = [
    customer(1, status="Active", signup_date=date(2026, 9, 3)),
    customer(2, city="Oak", signup_date=date(2025, 9, 13)),
    customer(3, status="inactive", last_name=None, signup_date=date(2026, 9, 14)),
    customer(4, city="Fir", state="East"),
    customer(5, city="Oak"),
    customer(6),
]
INCREMENT = [
    customer(7, 10, city="Ash"),
    customer(7, 12, city="Yew"),
    customer(8, 10, email=None),
    customer(4, 11, city="Bay"),
]
UPSERTS = [
    customer(9, 20),
    customer(4, 5, city="stale after the increment"),
    customer(6, 21, city="Ash"),
]
CHANGES = [
    change("D", 9, 30),
    change("D", 5, 30),
    change("I", 10, 31, city="Bay"),
    change("U", 1, 32, city="Oak"),
]
AFTER_CHANGES = {1: "Oak", 2: "Oak", 3: "Elm", 4: "Fir", 6: "Elm", 10: "Bay"}


@pytest.fixture
def files(tmp_path):
    raw_dir = tmp_path / "raw"
    return {
        "extract": write_csv(raw_dir / "base.csv", *BASE),
        "increment": write_csv(raw_dir / "increment.csv", *INCREMENT),
        "upserts": write_csv(raw_dir / "upserts.csv", *UPSERTS),
        "changes": write_csv(
            raw_dir / "changes.csv", *CHANGES, columns=CUSTOMERS.changes.columns
        ),
    }


def get_reconciliation_counts(result):
    record = result.rows.first()
    return (
        record.target_before_count,
        record.expected_target_after_count,
        record.target_after_count,
    )


def test_valid_base_load_passes_all_six_tasks(spark, at, files):
    result = run_scheduled_load(spark, files["extract"], at.root, RUN_TIME)
    assert result.passed
    assert [tuple(task)[2:] for task in sorted(result.rows.collect())] == [
        *[("SUCCESS", 6, None)] * 4,
        ("SUCCESS", 6, 0),
        ("SUCCESS", 1, None),
    ]
    gold_df = read_table(spark, at.gold).where("customer_id <= 3")
    assert to_multiset(
        gold_df.select("full_name", "signup_year", "customer_age_in_days", "is_active")
    ) == {
        ("Ada Quill", 2026, 10, True): 1,
        ("Ada Quill", 2025, 365, True): 1,
        ("Ada", 2026, -1, False): 1,
    }
    assert [tuple(group) for group in read_table(spark, at.gold_counts).collect()] == [
        ("city", "Elm", 3),
        ("city", "Oak", 2),
        ("city", "Fir", 1),
        ("state", "North", 5),
        ("state", "East", 1),
        ("status", "ACTIVE", 5),
        ("status", "INACTIVE", 1),
    ]
    audit_record = read_table(spark, at.audit_log).first()
    assert (
        audit_record.insert_count,
        audit_record.target_after_count,
        audit_record.run_status,
    ) == (6, 6, "SUCCESS")


def test_upserts_then_changes_reconcile_with_declared_counts(spark, at, files):
    silver.reload_from_extract(spark, files["extract"], at.silver)
    assert (
        merges.merge_upserts(spark, at.silver, files["upserts"]).counts["final_rows"]
        == 7
    )
    merge_result = merges.apply_changes(spark, at.silver, files["changes"])
    assert cities_by_customer(merge_result.rows) == AFTER_CHANGES | {
        4: "stale after the increment",
        6: "Ash",
    }
    declared_audit = audit.audit_declared(
        spark, at.silver, files["changes"], at.audit_log, RUN_TIME
    )
    assert declared_audit.passed and get_reconciliation_counts(declared_audit) == (
        7,
        6,
        6,
    )


def test_loads_all_feeds_in_order(spark, at, files):
    gold_df = load_all_feeds(spark, **files, warehouse=at.root, run_time=RUN_TIME).rows
    assert cities_by_customer(gold_df) == AFTER_CHANGES | {4: "Bay", 6: "Ash", 7: "Yew"}
    assert gold_df.where("customer_id = 6").first().updated_at == timestamp_at_hour(21)


def test_deleting_unknown_customer_fails_only_the_declared_audit(spark, at, files):
    silver.reload_from_extract(spark, files["extract"], at.silver)
    assert (
        main(["apply-changes", "--target", at.silver, "--batch", files["changes"]]) == 0
    )
    assert cities_by_customer(read_table(spark, at.silver)) == AFTER_CHANGES

    path_args = ["--target", at.silver, "--audit-log", at.audit_log]
    assert main(["audit-declared", *path_args, "--batch", files["changes"]]) == 1
    applied_audit = audit.audit_applied(spark, at.silver, at.audit_log, RUN_TIME)
    assert applied_audit.passed and get_reconciliation_counts(applied_audit) == (
        6,
        6,
        6,
    )

    audit_log_df = audit.show_audit_log(spark, at.audit_log).rows
    assert set(
        to_multiset(
            audit_log_df.select(
                "record_id", "delete_count", "ignored_count", "run_status"
            )
        )
    ) == {
        (0, 2, None, "FAILED"),
        (1, 1, 1, "SUCCESS"),
    }


def test_first_version_is_audited_against_an_empty_table(spark, at, files):
    silver.reload_from_extract(spark, files["extract"], at.silver)
    declared_audit = audit.audit_declared(
        spark, at.silver, files["changes"], at.audit_log, RUN_TIME
    )
    assert not declared_audit.passed and get_reconciliation_counts(declared_audit) == (
        0,
        -1,
        6,
    )
    with pytest.raises(IncompatibleTableError, match="not a merge"):
        audit.audit_applied(spark, at.silver, at.audit_log, RUN_TIME)

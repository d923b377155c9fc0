"""Tests for the data quality gate and the jobs that publish and maintain Gold tables."""

import pytest

from terrace.cli import main
from terrace.customers import CUSTOMER_CHECKS, CUSTOMERS
from terrace.errors import CheckFailedError
from terrace.operators.quality import Unique, build_quality_report
from terrace.plans import gold
from terrace.plans.merges import apply_changes, apply_soft_deletes
from terrace.plans.quality import check_quality, report_rules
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

AS_OF = RUN_TIME.date()


@pytest.fixture
def silver(spark, at):
    table = VersionedTable(spark, at.silver)
    rows = customer(1), customer(2), customer(3, city="Oak")
    table.write(customers(spark, *rows), keys=CUSTOMERS.keys)
    return table


def test_quality_report_counts_violations_per_check(spark):
    customers_df = customers(
        spark,
        customer(None, status=None),
        customer(None, status=" active "),
        customer(1, status="", email="  "),
        customer(1, status="x", email=None),
        customer(1, status="Active\t", email="\t", signup_date=None),
    )
    assert build_quality_report(customers_df, CUSTOMER_CHECKS).first().asDict() == {
        "total_records": 5,
        "null_customer_ids": 2,
        "null_emails": 2,
        "duplicate_customer_ids": 2,
        "invalid_statuses": 3,
        "null_signup_dates": 1,
        "total_violations": 10,
        "dq_status": "FAILED",
    }


def test_uniqueness_rules_are_evaluated_independently(spark, at):
    rules = Unique("id", ("customer_id",)), Unique("home", ("city", "state"))
    result = report_rules(
        spark, customers(spark, customer(1), customer(2)), at.path("r"), rules
    )
    assert set(to_multiset(result.rows)) == {
        ("id", 2, 0, "PASSED"),
        ("home", 2, 1, "FAILED"),
    }
    assert (result.passed, result.counts) == (False, {"home": 1})


def test_quality_gate_writes_report_before_failing(spark, at, silver):
    command = ["check-quality", "--source", at.silver, "--reports", at.quality_reports]
    assert main(command) == 0
    silver.write(customers(spark, customer(1, email="")))
    assert main(command) == 1
    with pytest.raises(CheckFailedError):
        check_quality(spark, at.silver, at.quality_reports).enforce()
    reports_df = VersionedTable(spark, at.quality_reports).read()
    assert to_multiset(reports_df.select("dq_status")) == {
        ("PASSED",): 1,
        ("FAILED",): 2,
    }


def test_gold_is_unchanged_when_quality_gate_fails(spark, at, silver):
    def publish():
        audit_paths = at.quarantine, at.quality_reports, at.audit_log
        return gold.publish_gold_gated(spark, silver, at.gold, *audit_paths, RUN_TIME)

    silver.write(customers(spark, customer(1), customer(2, email="", signup_date=None)))
    assert publish().counts == {"offered": 2, "withheld": 1, "published": 1}
    quarantined_row = VersionedTable(spark, at.quarantine).read().first()
    assert quarantined_row.failed_checks == ["null_emails", "null_signup_dates"]

    silver.write(customers(spark, customer(3), customer(3)))
    assert not publish().passed
    assert cities_by_customer(VersionedTable(spark, at.gold).read()) == {1: "Elm"}
    audit_df = (
        VersionedTable(spark, at.audit_log).read().select("record_id", "run_status")
    )
    assert dict(audit_df.collect()) == {0: "SUCCESS", 1: "FAILED"}


@pytest.mark.parametrize("keep_changes", [True, False])
def test_incremental_refresh_after_multiple_merges_matches_full_rebuild(
    spark, at, silver, keep_changes
):
    gold.publish_gold(spark, silver, at.gold, AS_OF, at.gold_counts)
    first_batch = (
        change("U", 1, 1, city="Ash"),
        change("D", 2),
        change("I", 4),
        change("D", 3),
    )
    second_batch = (
        change("U", 1, 2, city=None),
        change("I", 2, 0, status="Inactive"),
        change("D", 4),
    )
    for batch in (first_batch, second_batch):
        apply_changes(spark, silver, feed(spark, *batch), keep_changes=keep_changes)

    rebuilt_df = gold.publish_gold(
        spark, silver, at.path("gold2"), AS_OF, at.path("counts2")
    ).rows
    rebuilt_counts_df = VersionedTable(spark, at.path("counts2")).read()
    refresh_result = gold.refresh_gold(spark, silver, at.gold)
    assert refresh_result.counts == {"inserted": 0, "updated": 2, "deleted": 1}
    for _ in range(2):
        assert to_multiset(
            gold.refresh_gold(spark, silver, at.gold).rows
        ) == to_multiset(rebuilt_df)
        assert to_multiset(
            gold.adjust_counts(spark, silver, at.gold_counts).rows
        ) == to_multiset(rebuilt_counts_df)
    assert VersionedTable(spark, at.gold).commit_of().version == 1


def test_soft_deleted_customers_are_excluded_from_gold_and_counts(spark, at, silver):
    gold.publish_gold(spark, silver, at.gold, AS_OF, at.gold_counts)
    for batch, expected in (
        ([change("D", 1, 5)], {2: "Elm", 3: "Oak"}),
        ([change("D", 3, 5), change("U", 1, 6, city="Ash")], {1: "Ash", 2: "Elm"}),
    ):
        apply_soft_deletes(spark, silver, feed(spark, *batch))
        assert (
            cities_by_customer(gold.refresh_gold(spark, silver, at.gold).rows)
            == expected
        )
        assert (
            cities_by_customer(
                gold.publish_gold(spark, silver, at.path("rebuilt"), AS_OF).rows
            )
            == expected
        )
        city_counts_df = gold.adjust_counts(spark, silver, at.gold_counts).rows.where(
            "dimension = 'city'"
        )
        assert set(to_multiset(city_counts_df)) == {
            ("city", city, 1) for city in expected.values()
        }

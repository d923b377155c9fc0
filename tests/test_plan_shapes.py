"""Tests for the physical plan properties that determine how jobs scale."""

import re
from datetime import date

import pytest

from terrace.customers import CUSTOMER_CHECKS, CUSTOMERS
from terrace.operators import merge
from terrace.operators.batches import build_deduplicated_batch
from terrace.operators.history import build_scd2_history
from terrace.operators.quality import build_quality_report
from terrace.operators.reconcile import count_raw_operations
from terrace.queries import audit, feeds, gold, merges
from terrace.queries.common import CHANGES, EXTRACT, read_cleaned_extract, load
from terrace.sources.inputs import day_by_day
from tests.building import change, configured, feed, get_executed_plan


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def count_shuffles(plan):
    return len(re.findall(r"\bExchange hashpartitioning", plan))


def test_cleaning_pushes_down_filters_and_partially_deduplicates_before_single_shuffle(
    spark, delivered_dir
):
    plan = get_executed_plan(read_cleaned_extract(spark, delivered_dir))
    assert count_shuffles(plan) == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(email)]" in plan


def test_merge_shuffles_each_side_once(spark, delivered_dir):
    target_df = load(spark, delivered_dir, EXTRACT).select(*CUSTOMERS.columns)
    batch = build_deduplicated_batch(
        load(spark, delivered_dir, CHANGES), CUSTOMERS.changes
    )
    rules = merge.MergeRules.newer_wins(CUSTOMERS.changes)
    merged_df = merge.apply_batch(target_df, batch.rows(), rules)
    assert (
        count_shuffles(get_executed_plan(merged_df))
        == get_executed_plan(merged_df).count("FileScan")
        == 2
    )


def test_group_counts_prune_columns_and_scan_once(spark, delivered_dir):
    plan = get_executed_plan(gold.gold_group_counts(spark, delivered_dir))
    assert plan.count("FileScan") == 1
    assert "first_name" not in plan and "signup_date" not in plan


def test_quality_checks_and_operation_counts_avoid_redundant_scans(
    spark, delivered_dir
):
    changes_df = load(spark, delivered_dir, CHANGES)
    assert get_executed_plan(count_raw_operations(changes_df)).count("FileScan") == 1
    plan = get_executed_plan(build_quality_report(changes_df, CUSTOMER_CHECKS))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (2, 1)
    assert "ReadSchema: struct<customer_id:bigint>" in plan


def test_daily_batches_of_long_backlog_use_partition_pruning(spark):
    batch_dates = [date(2026, 9, day) for day in range(1, 12)]
    backlog_df = feed(
        spark,
        *(
            change("U", batch_date.day, day=batch_date.day)
            for batch_date in batch_dates
        ),
    )
    with day_by_day(backlog_df, batch_dates) as daily_batches:
        assert re.search(
            r"PartitionFilters: \[[^\]]*batch_date", get_executed_plan(daily_batches[4])
        )
        assert [row.customer_id for row in daily_batches[4].collect()] == [5]


def test_skew_handling_does_not_rescan_scd2_inputs(spark, delivered_dir, as_if_large):
    base_df = read_cleaned_extract(spark, delivered_dir)
    changes_df = load(spark, delivered_dir, CHANGES)
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(build_scd2_history(base_df, changes_df, CUSTOMERS))
    assert "_span" in plan
    assert [plan.count(f"/{table}.parquet") for table in (EXTRACT, CHANGES)] == [1, 1]
    assert plan.count("FileScan") == 4


@pytest.mark.parametrize(
    ("query", "most_shuffles"),
    [
        (merges.cdc_actions, 2),
        (merges.cdc_net_changes, 3),
        (feeds.column_change_counts, 1),
        (feeds.late_changes, 2),
        (audit.audit_failure_streaks, 1),
        (audit.audit_volume_alerts, 1),
    ],
)
def test_queries_reuse_key_partitioning(spark, delivered_dir, query, most_shuffles):
    assert (
        count_shuffles(get_executed_plan(query(spark, delivered_dir))) <= most_shuffles
    )

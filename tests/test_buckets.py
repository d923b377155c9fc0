"""Tests that large tables are bucketed, so a merge shuffles the batch but not the target table."""

import random
from pathlib import Path

import pytest

from terrace import settings
from terrace.customers import CUSTOMERS
from terrace.plans.merges import apply_changes, apply_soft_deletes, replay_changes
from terrace.plans.silver import reload_from_extract
from terrace.plans.tables import compact_table
from terrace.sources import buckets, table_merge
from terrace.sources.buckets import choose_bucket_count, write_bucketed
from terrace.sources.versioned import VersionedTable
from tests.building import (
    change,
    configured,
    customer,
    customers,
    feed,
    get_executed_plan,
)
from tests.comparing import to_multiset

BUCKETING_CONF = {settings.ROWS_PER_BUCKET.name: "20"}
PATCHING_CONF = {settings.MIN_PATCHED_ROWS.name: "1"}


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of each bucketed write."""
    captured_plans = []

    def write_bucketed_spy(df, *args):
        captured_plans.append(get_executed_plan(df))
        write_bucketed(df, *args)

    monkeypatch.setattr(buckets, "write_bucketed", write_bucketed_spy)
    return captured_plans


def reads_buckets_in_place(plan):
    """Return whether the plan has a bucketed scan with no shuffle downstream of it."""
    nodes_by_depth = {}
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        nodes_by_depth = {
            level: node for level, node in nodes_by_depth.items() if level < depth
        } | {depth: line}
        if "Bucketed: true" in line:
            return not any("Exchange" in node for node in nodes_by_depth.values())
    return False


def test_bucket_count_scales_with_row_count_and_avoids_frequent_rebucketing(spark):
    sizes = 0, 3_999_999, 4_000_000, 15_000_000, 16_000_000, 10**13
    with configured(spark, {"spark.sql.shuffle.partitions": "5000"}):
        assert [choose_bucket_count(spark, size) for size in sizes] == [
            0,
            0,
            8,
            16,
            32,
            65_536,
        ]
    assert [choose_bucket_count(spark, size, current=8) for size in sizes] == [
        8,
        8,
        8,
        8,
        32,
        65_536,
    ]


def test_large_table_is_not_shuffled_after_initial_load(spark, at, plans):
    feed(spark, *map(customer, range(600))).write.parquet(at.bronze)
    table = VersionedTable(spark, at.silver)
    batch_df = feed(spark, change("U", 1, 1), change("D", 2, 1))
    with configured(spark, {settings.ROWS_PER_BUCKET.name: "50"}):
        reload_from_extract(spark, at.bronze, table)
        apply_changes(spark, table, batch_df)
        reload_from_extract(spark, at.bronze, table)
        replay_changes(spark, table, batch_df)
        apply_soft_deletes(spark, table, batch_df)
        compact_table(spark, table)
    assert len({commit.contents.buckets for commit in table.commits()}) == 1
    assert list(map(reads_buckets_in_place, plans[1:5])) == [True] * 4
    assert "Exchange" not in plans[5]
    assert table.read().where("NOT is_deleted").count() == 599


def test_bucketed_merges_match_unbucketed_without_shuffling_target(spark, at, plans):
    rng = random.Random(2)
    bucketed, unbucketed = (
        VersionedTable(spark, at.path(name)) for name in ("it's large", "plain")
    )
    for table in (bucketed, unbucketed):
        table.write(customers(spark, *map(customer, range(250))), keys=CUSTOMERS.keys)

    def merge_and_compare(keys, operations="IUUD", keep_changes=False):
        next_version = unbucketed.commit_of().version + 1
        batch_df = feed(
            spark, *(change(rng.choice(operations), key, next_version) for key in keys)
        )
        with configured(spark, BUCKETING_CONF | PATCHING_CONF):
            actual = apply_changes(spark, bucketed, batch_df, keep_changes=keep_changes)
        expected = apply_changes(spark, unbucketed, batch_df)
        assert (actual.counts, to_multiset(actual.rows)) == (
            expected.counts,
            to_multiset(expected.rows),
        )
        return bucketed.commit_of().contents

    first_snapshot = merge_and_compare(range(200, 280))
    assert (
        len(list(Path(bucketed.path_of(first_snapshot.folders[0])).glob("*.parquet")))
        == 16
    )
    assert (
        len(merge_and_compare([None, *range(220, 300)], keep_changes=True).folders) == 3
    )
    assert len(merge_and_compare(range(245, 260)).patches) == 1
    assert merge_and_compare(range(240, 740), operations="I").buckets == 16
    assert merge_and_compare(range(100)).buckets == 64

    assert list(map(reads_buckets_in_place, plans)) == [False, True, True, False]
    changes_between = table_merge.changes_between
    assert to_multiset(changes_between(bucketed, 1, 2)) == to_multiset(
        changes_between(unbucketed, 1, 2)
    )
    assert spark.catalog.listTables() == []

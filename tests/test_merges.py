"""Tests for upserts and CDC merges under each write strategy."""

import random

import pytest

from terrace import settings
from terrace.customers import CUSTOMERS
from terrace.errors import DuplicateKeyError, SchemaMismatch
from terrace.operators import merge
from terrace.operators.batches import build_unique_batch
from terrace.plans import merges
from terrace.plans.silver import fold_increment, load_silver, reload_from_extract
from terrace.sources.table_merge import changes_between, merge_into, read_with_actions
from terrace.sources.versioned import VersionedTable
from tests.building import (
    RUN_TIME,
    change,
    cities_by_customer,
    configured,
    customer,
    customers,
    feed,
    timestamp_at_hour,
)
from tests.comparing import to_multiset

PATCHING_CONF = {settings.MIN_PATCHED_ROWS.name: "1"}
UNAFFECTED_CUSTOMERS = [customer(key) for key in range(1000, 1200)]


def stored(spark, at, *rows, keys=CUSTOMERS.keys):
    table = VersionedTable(spark, at.versioned_silver)
    table.write(customers(spark, *rows, *UNAFFECTED_CUSTOMERS), keys=keys)
    return table


def affected_customer_cities(df):
    cities = cities_by_customer(df)
    assert {key for key in cities if key >= 1000} == set(range(1000, 1200))
    return {key: city for key, city in cities.items() if key < 1000}


@pytest.fixture(
    params=["rewrite", "rewrite keeping changes", "patch", "unclean target"]
)
def way(request, spark):
    """Yield the declared table keys and merge options for each write strategy."""
    with configured(spark, PATCHING_CONF if request.param == "patch" else {}):
        keys = () if request.param == "unclean target" else CUSTOMERS.keys
        yield keys, {"keep_changes": request.param == "rewrite keeping changes"}


@pytest.fixture(params=["whole table", "affected rows only"])
def either_scope(request, spark):
    with configured(spark, {} if request.param == "whole table" else PATCHING_CONF):
        yield


@pytest.mark.parametrize(
    "job", [merges.apply_changes, merges.replay_changes, merges.apply_soft_deletes]
)
def test_many_changes_to_few_keys_do_not_rewrite_unaffected_rows(spark, at, job):
    table = stored(spark, at, customer(1))
    job(spark, table, feed(spark))
    before = table.commit_of().contents
    with configured(spark, PATCHING_CONF):
        job(
            spark,
            table,
            feed(spark, *(change("U", 1, hour, city=str(hour)) for hour in range(100))),
        )
    after = table.commit_of().contents
    assert (after.folders, len(after.patches)) == (before.folders, 1)
    assert affected_customer_cities(table.read()) == {1: "99"}


def test_cdc_operations_on_matched_and_unmatched_keys(spark, at, way):
    keys, options = way
    existing_rows = [customer(key, 10, city="old") for key in (1, 2, 4, 6, 9)]
    table = stored(spark, at, *existing_rows, customer(3, None, city="old"), keys=keys)
    batch_df = feed(
        spark,
        change("U", 1, 11, city=None),
        change("U", 2, 9, city="stale"),
        change("U", 3, 20, city="against an undated row"),
        change("D", 4, 1),
        change("I", 5, None, city="new"),
        change("I", 6, 99, city="already present"),
        change("U", 7, 1),
        change("D", 8, 1),
        change("U", 9, 10, city="same time"),
        change("I", 10, 1),
        change("U", 10, 2, city="hides its insert"),
        change("X", 11),
    )
    result = merges.apply_changes(spark, table, batch_df, **options)
    assert affected_customer_cities(result.rows) == {
        1: None,
        2: "old",
        3: "old",
        5: "new",
        6: "old",
        9: "old",
    }
    assert result.counts == {
        "incoming_rows": 12,
        "valid_rows": 11,
        "inserted": 1,
        "updated": 1,
        "deleted": 1,
        "ignored": 7,
        "final_rows": 206,
        "table_version": 1,
    }
    assert affected_customer_cities(table.read(0)) == dict.fromkeys(
        (1, 2, 3, 4, 6, 9), "old"
    )


def test_batches_without_valid_rows_leave_data_unchanged(spark, at, way):
    keys, options = way
    table = stored(spark, at, customer(1), keys=keys)
    for batch in ([], [customer(None), customer(2, email=None)]):
        result = merges.merge_upserts(spark, table, feed(spark, *batch), **options)
        assert affected_customer_cities(result.rows) == {1: "Elm"}
        assert (result.counts["incoming_rows"], result.counts["valid_rows"]) == (
            len(batch),
            0,
        )


def test_guarded_deletes_require_a_newer_timestamp(spark, at):
    table = stored(spark, at, *(customer(key, 10) for key in (1, 2, 3, 4)))
    batch_df = feed(
        spark,
        *(change("D", key, hour) for key, hour in enumerate((9, 10, None, 11), 1)),
    )
    assert set(
        affected_customer_cities(
            merges.apply_changes(spark, table, batch_df, True).rows
        )
    ) == {1, 2, 3}


def test_upsert_is_idempotent(spark, at, odd_dir):
    reload_from_extract(spark, f"{odd_dir}/customer_extract.parquet", at.silver)
    first_run = merges.merge_upserts(
        spark, at.silver, f"{odd_dir}/customer_upserts.parquet"
    )
    second_run = merges.merge_upserts(
        spark, at.silver, f"{odd_dir}/customer_upserts.parquet"
    )
    assert first_run.counts["inserted"] and first_run.counts["updated"]
    assert to_multiset(second_run.rows) == to_multiset(first_run.rows)


def test_incremental_load_treats_null_timestamps_as_oldest_and_keeps_existing_on_ties(
    spark, at, either_scope
):
    base_df = feed(
        spark,
        customer(1, None),
        customer(2, 5),
        customer(3, None),
        *UNAFFECTED_CUSTOMERS,
    )
    load_silver(spark, base_df, at.silver, RUN_TIME)
    batch_df = feed(
        spark,
        *(customer(key, hour, city="new") for key, hour in ((1, 0), (2, 5), (3, None))),
    )
    result = fold_increment(spark, at.silver, batch_df, timestamp_at_hour(500))
    assert affected_customer_cities(result.rows) == {1: "new", 2: "Elm", 3: "Elm"}
    assert {row.processed_at for row in result.rows.collect()} == {
        timestamp_at_hour(500)
    }
    assert result.counts == {
        "existing_rows": 203,
        "incoming_rows": 3,
        "final_rows": 203,
    }


def test_unkeyed_target_preserves_null_and_duplicate_keys(spark, at):
    rows = (
        customer(None),
        customer(None),
        customer(1, 1),
        customer(1, 1),
        customer(1, 9),
    )
    table = stored(spark, at, *rows, keys=())
    merges.merge_upserts(
        spark, table, feed(spark, customer(1, 5), customer(2)), keep_changes=True
    )
    actions_df = read_with_actions(table, table.commit_of()).where(
        "coalesce(customer_id, 0) < 1000"
    )
    assert to_multiset(actions_df.select("customer_id", "action")) == {
        (None, "KEEP"): 2,
        (1, "UPDATE"): 2,
        (1, "KEEP"): 1,
        (2, "INSERT"): 1,
    }


def test_invalid_batches_raise_without_committing(spark, at):
    table = stored(spark, at, customer(1))
    duplicate_key_batch = build_unique_batch(
        customers(spark, customer(2, 1), customer(2, 2)), CUSTOMERS.keys
    )
    with pytest.raises(DuplicateKeyError):
        merge_into(table, duplicate_key_batch, merge.MergeRules.newer_wins(CUSTOMERS))
    with pytest.raises(DuplicateKeyError):
        merges.merge_upserts(
            spark, table, duplicate_key_batch.delivered, refuse_repeats=True
        )
    with pytest.raises(SchemaMismatch, match="state is missing"):
        merges.merge_upserts(spark, table, feed(spark, customer(2)).drop("state"))
    assert table.commit_of().version == 0


def test_successive_patches_match_full_rewrites(spark, at):
    rng = random.Random(3)
    patched = VersionedTable(spark, at.path("a"))
    rewritten = VersionedTable(spark, at.path("b"))
    for table in (patched, rewritten):
        table.write(customers(spark, *UNAFFECTED_CUSTOMERS), keys=CUSTOMERS.keys)
    for step in range(1, 5):
        rows = [
            change(rng.choice("IUUD"), key, step, city=str(step))
            for key in range(992, 1008)
        ]
        with configured(spark, PATCHING_CONF):
            merges.apply_changes(spark, patched, feed(spark, *rows))
        merges.apply_changes(
            spark, rewritten, feed(spark, *rows), keep_changes=step == 4
        )

    latest_commit = patched.commit_of()
    assert len(latest_commit.contents.patches) == 4
    assert latest_commit.contents.folders == patched.commit_of(0).contents.folders
    for version in range(5):
        assert to_multiset(patched.read(version)) == to_multiset(
            rewritten.read(version)
        )
    for start_version in (0, 2, 3):
        assert to_multiset(changes_between(patched, start_version, 4)) == to_multiset(
            changes_between(rewritten, start_version, 4)
        )
    expected_df = read_with_actions(rewritten, rewritten.commit_of())
    assert to_multiset(read_with_actions(patched, latest_commit)) == to_multiset(
        expected_df
    )


def test_patches_are_compacted_before_keys_exceed_broadcast_threshold(spark, at):
    table, patch_counts = stored(spark, at), []
    with configured(spark, {**PATCHING_CONF, settings.BROADCAST_BYTES.name: "50"}):
        for key in range(4):
            merges.merge_upserts(spark, table, feed(spark, customer(key)))
            patch_counts.append(len(table.commit_of().contents.patches))
    assert patch_counts == [1, 2, 0, 1]
    assert set(affected_customer_cities(table.read())) == {0, 1, 2, 3}


def test_replay_preserves_insert_followed_by_updates(spark, at, either_scope):
    table = stored(spark, at, customer(2, 50), customer(3, None, city="undated"))
    batch_df = feed(
        spark,
        change("U", 1, 9, city="before its insert"),
        change("I", 1, 1),
        change("U", 1, 3, city="first of the newest"),
        change("U", 1, 3),
        change("I", 1, 8),
        change("D", 2, 1),
        change("I", 2, 2, city="inserted again"),
        change("U", 3, 7),
        change("I", 4, 1),
        change("D", 4, 0),
    )
    assert affected_customer_cities(
        merges.replay_changes(spark, table, batch_df).rows
    ) == {
        1: "first of the newest",
        2: "inserted again",
        3: "undated",
    }


def test_late_arriving_changes_do_not_undo_soft_deletes(spark, at, either_scope):
    table = stored(spark, at, customer(1, 1), customer(2, 1))
    merges.apply_soft_deletes(
        spark, table, feed(spark, change("D", 1, 5), change("D", 2, 5))
    )
    next_batch_df = feed(
        spark, change("U", 1, 3, city="late"), change("U", 2, 6, city="back")
    )
    merged_df = merges.apply_soft_deletes(spark, table, next_batch_df).rows
    assert merged_df.where("NOT is_deleted").count() == 201
    affected_df = merged_df.where("customer_id < 1000")
    assert set(
        to_multiset(
            affected_df.select("customer_id", "city", "is_deleted", "deleted_at")
        )
    ) == {
        (1, "late", True, timestamp_at_hour(5)),
        (2, "back", False, None),
    }


def test_restoring_soft_deleted_row_requires_write_newer_than_delete(
    spark, at, either_scope
):
    table = stored(spark, at, *(customer(key, 5) for key in range(1, 6)))
    deletes = (change("D", key, 7) for key in (1, 2, 3))
    merges.apply_soft_deletes(spark, table, feed(spark, *deletes))
    changes = ("I", 1, 8), ("I", 2, 7), ("U", 3, 9), ("D", 4, None), ("D", 5, 1)
    merges.apply_changes(
        spark, table, feed(spark, *(change(*row, city="new") for row in changes))
    )
    merged_df = merges.merge_upserts(
        spark, table, feed(spark, customer(4, 6), customer(5, 4))
    ).rows
    flags_df = merged_df.select("customer_id", "city", "is_deleted", "deleted_at")
    assert sorted(flags_df.where("customer_id < 1000").collect()) == [
        (1, "new", False, None),
        (2, "Elm", True, timestamp_at_hour(7)),
        (3, "Elm", True, timestamp_at_hour(7)),
        (4, "Elm", False, None),
        (5, "Elm", True, timestamp_at_hour(1)),
    ]


def test_applying_derived_changes_reproduces_new_extract(spark, at):
    old_df = feed(spark, customer(1), customer(2), customer(3))
    new_df = feed(
        spark, customer(2, 5, city=" Elm "), customer(3, 5, city="Oak"), customer(4)
    )
    batch_df = merges.derive_changes(spark, old_df, new_df, at.path("batch")).rows
    assert dict(batch_df.select("customer_id", "operation").collect()) == {
        1: "D",
        3: "U",
        4: "I",
    }
    reload_from_extract(spark, old_df, at.silver)
    result = merges.apply_changes(spark, at.silver, at.path("batch"))
    assert cities_by_customer(result.rows) == {2: "Elm", 3: "Oak", 4: "Elm"}

"""Test validation, standardisation and deduplication to the latest row per key."""

from dataclasses import replace

import pytest

from terrace.customers import CUSTOMERS
from terrace.operators import cleanse
from terrace.operators.batches import build_deduplicated_batch
from terrace.spec import TableSpec
from tests.building import change, cities_by_customer, customer, customers, feed
from tests.comparing import to_multiset


def counted_clean(rows, spec):
    return build_deduplicated_batch(rows, spec).rows()


@pytest.fixture(params=[cleanse.clean, counted_clean])
def clean(request):
    return request.param


def test_trims_only_spaces_and_uppercases_only_status(spark, clean):
    raw_row = customer(
        1, first_name="\tAda ", last_name=" Quill", city=None, status=" active "
    )
    row = clean(feed(spark, raw_row), CUSTOMERS).first()
    assert (row.first_name, row.last_name) == ("\tAda", " Quill")
    assert (row.city, row.status) == (None, "ACTIVE")


def test_keeps_latest_valid_row_per_key(spark, clean):
    raw_df = feed(
        spark,
        customer(1, 5, city="newest"),
        customer(1, 4),
        customer(1, None),
        customer(2, 1, city="older but valid"),
        customer(2, 9, email=None),
        customer(3, 1),
        customer(3, 1, city="tied but arrived last"),
        customer(4, None, city="undated"),
        customer(5, email=None),
        customer(None),
    )
    assert cities_by_customer(clean(raw_df, CUSTOMERS)) == {
        1: "newest",
        2: "older but valid",
        3: "tied but arrived last",
        4: "undated",
    }


def test_blank_email_is_valid_unless_blank_is_null_is_enabled(spark, clean):
    raw_df = feed(spark, customer(1, 2, email="   "), customer(1, 1))
    assert clean(raw_df, CUSTOMERS).first().email == ""
    assert (
        clean(raw_df, replace(CUSTOMERS, blank_is_null=True)).first().email
        == "c1@mail.example"
    )


def test_tie_breaking_is_deterministic_without_arrival_order(spark, clean):
    rows = customer(1, city="A"), customer(1, city="B")
    assert cities_by_customer(clean(customers(spark, *rows), CUSTOMERS)) == {1: "B"}
    assert cities_by_customer(clean(customers(spark, *reversed(rows)), CUSTOMERS)) == {
        1: "B"
    }


def test_clean_is_idempotent(spark, odd_dir, clean):
    cleaned_df = cleanse.clean(
        spark.read.parquet(f"{odd_dir}/customer_extract.parquet"), CUSTOMERS
    )
    assert to_multiset(clean(cleaned_df, CUSTOMERS)) == to_multiset(cleaned_df)


def test_cdc_rejection_reason_is_first_failed_rule(spark):
    raw_df = feed(
        spark,
        change(" u ", 1),
        change("D", 2, email=None),
        change("x", None, email=None),
        change("U\t", 3, email=None),
        change(None, 4),
        change("I", 5, email=None),
    )
    valid_df = cleanse.valid_rows(raw_df, CUSTOMERS.changes).select(
        "customer_id", "operation"
    )
    rejected_df = cleanse.rejected_rows(raw_df, CUSTOMERS.changes).select(
        "customer_id", "reason"
    )
    assert dict(valid_df.collect()) == {1: "U", 2: "D"}
    assert dict(rejected_df.collect()) == {
        None: "null_customer_id",
        3: "bad_operation",
        4: "bad_operation",
        5: "null_email",
    }


def test_batch_reports_incoming_valid_and_net_row_counts(spark):
    batch = build_deduplicated_batch(
        feed(spark, customer(1), customer(1), customer(2), customer(None)), CUSTOMERS
    )
    batch.rows().collect()
    assert batch.counts() == {"incoming_rows": 4, "valid_rows": 3, "net_rows": 2}


def test_cleaned_and_dropped_counts_sum_to_input_count(spark, odd_dir):
    raw_df = spark.read.parquet(f"{odd_dir}/customer_extract.parquet")
    dropped_count = sum(
        row.dropped_rows
        for row in cleanse.find_dropped_records(raw_df, CUSTOMERS).collect()
    )
    assert cleanse.clean(raw_df, CUSTOMERS).count() + dropped_count == raw_df.count()


def test_table_spec_rejects_unknown_columns():
    with pytest.raises(ValueError, match="not columns of the table: seen_at"):
        TableSpec({"id": "bigint"}, keys=("id",), order="seen_at")

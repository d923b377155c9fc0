"""Test queries on small tables against manually calculated results."""

from datetime import date

import pytest

from terrace.plans.master_data import publish_golden_records
from terrace.queries import audit, bronze, feeds, gold, marts, merges, silver
from terrace.sources.inputs import read_table
from tests.building import (
    HEADER,
    change,
    to_csv_line,
    customer,
    customers,
    timestamp_at_hour,
)
from tests.comparing import to_multiset
from tests.odd_tables import write_tables

FIRST, SECOND = date(2026, 9, 1), date(2026, 9, 2)
ONE_YEAR_AGO = date(2025, 9, 13)
SHORT_LINE = "x7,Ada"
LONG_LINE = to_csv_line(customer(8, signup_date="2026-02-30")) + ","


def with_record_ids(*rows):
    return [{"record_id": record_id, **row} for record_id, row in enumerate(rows)]


def run(
    job_name, hour, source_count=10, before=0, after=0, dq="PASSED", reconciled="PASSED"
):
    return {
        "job_name": job_name,
        "run_timestamp": timestamp_at_hour(hour),
        "source_count": source_count,
        "target_before_count": before,
        "target_after_count": after,
        "dq_status": dq,
        "reconciliation_status": reconciled,
        "run_status": "SUCCESS" if dq == reconciled == "PASSED" else "FAILED",
    }


# Silver contains customers 1 and 2 in Elm, who signed up 10 and 365 days ago,
# and customer 3, whose dates and city are null.
TABLES = {
    "customer_extract": with_record_ids(
        customer(1, 0, city="Oak"),
        customer(1, 5, city="Ash"),
        customer(1, 5, city=" Elm", signup_date=date(2026, 9, 3)),
        customer(2, 5, status="inactive", signup_date=ONE_YEAR_AGO),
        customer(2, 5, status="inactive", signup_date=ONE_YEAR_AGO, record_id=3),
        customer(3, None, city=None, signup_date=None),
        customer(None, 1, city="  "),
    ),
    "customer_cdc": with_record_ids(
        change("U", 1, 6),
        change("U", 1, 30, day=2, status="Inactive", city=None),
        change("U", 1, 7, day=2),
        change("D", 2, 26, day=2),
        change("I", 3, None),
        change("U", 4, 8),
        change("X", 5, 8),
    ),
    "customer_refresh": with_record_ids(customer(1, 30, state="South"), customer(9, 2)),
    "customer_csv": [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, header in ((1, HEADER), (2, "customer_id,name"))
        for line_no, text in enumerate(
            [header, to_csv_line(customer(7)), SHORT_LINE, LONG_LINE], 1
        )
    ],
    "run_audit": with_record_ids(
        *(
            run("steady", hour, count)
            for hour, count in enumerate([9, 10, 11, 8, 12, 10, 500, 31, 3, 4])
        ),
        run("shaky", 2, before=5, after=6, dq="FAILED", reconciled="FAILED"),
        run("shaky", 1, after=5, dq="FAILED"),
        run("shaky", 3, before=4, after=4),
        run("shaky", 4, before=4, reconciled="FAILED"),
    ),
    "nation": [{"n_nationkey": 1, "n_name": "Vale"}],
    "customer": [
        {"c_custkey": 1, "c_nationkey": 1},
        {"c_custkey": 2, "c_nationkey": 7},
    ],
    "orders": [
        {
            "o_orderkey": order_key,
            "o_custkey": customer_key,
            "o_orderdate": timestamp_at_hour(hour),
        }
        for order_key, customer_key, hour in ((1, 1, 0), (2, 1, 30), (3, 9, 0))
    ],
    "lineitem": [
        {"l_orderkey": order_key, "l_extendedprice": price, "l_discount": 0.5}
        for order_key, price in (
            (1, 8.0),
            (1, 8.0),
            (1, 2.0),
            (2, None),
            (3, 6.0),
            (4, 6.0),
        )
    ],
}

UNCHANGED_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "state",
    "country",
    "signup_date",
)

EXPECTED = {
    gold.geography_rollup: [
        ("city", "Vale", "North", "Elm", 2, 1, 0.5, 187.5),
        ("city", "Vale", "North", None, 1, 1, 1.0, None),
        ("state", "Vale", "North", None, 3, 2, 2 / 3, 187.5),
        ("country", "Vale", None, None, 3, 2, 2 / 3, 187.5),
        ("total", None, None, None, 3, 2, 2 / 3, 187.5),
    ],
    gold.signup_cohorts: [("Vale", 2025, 1, 0, 0.0, 1), ("Vale", 2026, 1, 1, 1.0, 2)],
    gold.gold_top_groups: [
        ("city", 1, "Elm", 2),
        ("city", 2, None, 1),
        ("state", 1, "North", 3),
        ("status", 1, "ACTIVE", 2),
        ("status", 2, "INACTIVE", 1),
    ],
    silver.column_profile: [
        ("customer_id", 7, 1, 3, None, None, None),
        ("first_name", 7, 0, 1, 0, 0, 3),
        ("last_name", 7, 0, 1, 0, 0, 5),
        ("email", 7, 0, 4, 0, 0, 18),
        ("city", 7, 1, 5, 1, 1, 4),
        ("state", 7, 0, 1, 0, 0, 5),
        ("country", 7, 0, 1, 0, 0, 4),
        ("signup_date", 7, 1, 3, None, None, None),
        ("status", 7, 0, 2, 0, 0, 8),
        ("updated_at", 7, 1, 3, None, None, None),
    ],
    silver.duplicate_keys: [
        (1, 3, 3, timestamp_at_hour(5), 2),
        (2, 2, 1, timestamp_at_hour(5), 1),
    ],
    silver.layer_row_balance: [
        ("customer_extract", 7, 1, 1, 2, 3),
        ("customer_increment", 0, 0, 0, 0, 0),
        ("customer_upserts", 0, 0, 0, 0, 0),
        ("customer_cdc", 7, 1, 0, 2, 4),
        ("customer_refresh", 2, 0, 0, 0, 2),
    ],
    bronze.csv_line_faults: [
        (1, 3, "too_few_fields", SHORT_LINE),
        (1, 3, "bad_customer_id", SHORT_LINE),
        (1, 4, "too_many_fields", LONG_LINE),
        (1, 4, "bad_signup_date", LONG_LINE),
    ],
    bronze.csv_merge_losses: [
        (1, True, 3, 1, 1, 0, 1, 0, 0, 2, 0, 1, 1),
        (2, False, *[0] * 11),
    ],
    audit.source_target_differences: [
        (
            1,
            "different",
            "city,state,status",
            timestamp_at_hour(30),
            timestamp_at_hour(30),
        ),
        (3, "missing_in_source", None, None, None),
        (9, "missing_in_target", None, timestamp_at_hour(2), None),
    ],
    merges.cdc_actions: [
        (1, "U", "UPDATE", None),
        (2, "D", "DELETE", None),
        (3, "I", "IGNORE", "already_present"),
        (4, "U", "IGNORE", "absent"),
    ],
    feeds.daily_customer_base: [(FIRST, "North", 3, 2), (SECOND, "North", 2, 1)],
    feeds.status_transitions: [(SECOND, "ACTIVE", "INACTIVE", 1, 1)],
    feeds.column_change_counts: [
        ("city", 2, 1, 1),
        ("status", 2, 1, 0),
        ("none", 2, 1, 0),
        *((name, 2, 0, 0) for name in UNCHANGED_COLUMNS),
    ],
    feeds.late_changes: [(FIRST, 3, 1, 0, 0, 0), (SECOND, 3, 0, 1, 1, 1)],
    feeds.cdc_sequence_faults: [
        (4, 3, FIRST, "insert_of_present", None),
        (5, 4, FIRST, "update_of_absent", None),
    ],
    audit.audit_log_continuity: [(12, "shaky", timestamp_at_hour(3), 4, 10, 6, -2)],
    audit.audit_failure_streaks: [
        ("shaky", 11, timestamp_at_hour(1), 2, 2, 1, timestamp_at_hour(3)),
        ("shaky", 13, timestamp_at_hour(4), 1, 0, 1, None),
    ],
    audit.audit_volume_alerts: [
        (7, "steady", timestamp_at_hour(7), 31, 10, "high"),
        (8, "steady", timestamp_at_hour(8), 3, 11, "low"),
    ],
    marts.customer_order_mart: [
        (1, "Vale", 2, FIRST, SECOND, -9010, 2, 5.0),
        (2, None, 0, None, None, None, 0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tiny"), TABLES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, tiny_dir, query):
    assert to_multiset(query(spark, tiny_dir)) == to_multiset(EXPECTED[query])


def test_star_schema_preserves_surrogate_keys_and_unreferenced_places(spark, tiny_dir):
    result_df = marts.reporting_star_schema(spark, tiny_dir)
    assert to_multiset(
        result_df.drop("country", "state", "place_key", "earlier_place_key")
    ) == to_multiset(
        [
            (1, None, 1, date(2024, 1, 15), 2024, 1, False),
            (3, None, 1, None, None, None, True),
            (None, "Elm", 1, None, None, None, None),
        ]
    )
    keys = {
        (row.city, row.place_key, row.earlier_place_key) for row in result_df.collect()
    }
    assert (
        len({key for _, key, previous_key in keys if key == previous_key})
        == len(keys)
        == 2
    )


def test_survivor_map_links_every_account_to_its_golden_record(spark, at):
    accounts_df = customers(
        spark, customer(1, 1), customer(2, 9), customer(3, 9), customer(4)
    )
    email_links = (7, 1), (7, 2), (3, 2)
    linked_rows = (
        customer(key, email=f"C{linked_key}@mail.example")
        for key, linked_key in email_links
    )
    source_dfs = [accounts_df, customers(spark, *linked_rows)]
    golden_df = publish_golden_records(
        spark, accounts_df, source_dfs, at.gold, at.path("map")
    ).rows
    assert to_multiset(golden_df.select("cluster_id", "customer_id")) == to_multiset(
        [(1, 2), (4, 4)]
    )
    assert to_multiset(read_table(spark, at.path("map"))) == to_multiset(
        [(1, 2), (2, 2), (3, 2), (4, 4)]
    )

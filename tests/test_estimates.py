"""Test that approximate queries match exact results within their error tolerances."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from terrace.customers import CUSTOMERS
from terrace.operators import profile
from terrace.plans.feeds import summarise_days
from terrace.queries import feeds, gold
from terrace.queries.common_sql import CHANGES, GOLD
from tests.building import change, feed
from tests.comparing import connect


@pytest.fixture(params=["sf0.1", "odd", "empty"])
def data_dir(request, data_root):
    if request.param.startswith("sf"):
        return str(data_root / request.param)
    return request.getfixturevalue(f"{request.param}_dir")


def run_exact_query(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def is_close(estimate, exact):
    return abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_approx_distinct_counts_per_batch(spark, data_dir):
    actual = {
        row[:2]: row[2:]
        for row in feeds.approx_distinct_profile(spark, data_dir).collect()
    }
    for name in CUSTOMERS.columns:
        count_exprs = f"count({name}), count(DISTINCT {name})"
        sql = f"SELECT batch_date, {count_exprs} FROM customer_cdc GROUP BY 1"
        for batch_date, exact_non_null, exact_distinct in run_exact_query(
            data_dir, sql
        ):
            non_null_count, estimate = actual.pop((batch_date, name))
            assert non_null_count == exact_non_null and is_close(
                estimate, exact_distinct
            )
    assert not actual


def test_all_null_column_has_zero_distinct_count(spark):
    df = feed(spark, change("U", 1, city=None, state=""))
    estimates_df = profile.estimate_distinct(df, ["city", "state"], by=[])
    assert [tuple(row) for row in estimates_df.collect()] == [
        ("city", 0, 0),
        ("state", 1, 1),
    ]


def test_approx_changed_customers_per_rolling_window(spark, data_dir):
    sql = f"SELECT batch_date, list(customer_id) FROM {CHANGES} GROUP BY 1"
    daily_ids = dict(run_exact_query(data_dir, sql))
    actual = feeds.approx_changed_customers(spark, data_dir).collect()
    assert sorted(row.batch_date for row in actual) == sorted(daily_ids)
    for end_date, change_count, *estimates in actual:
        assert change_count == len(daily_ids[end_date])
        for estimate, window_days in zip(estimates, (1, 3, 9999), strict=True):
            changed = {
                key
                for day in daily_ids
                if 0 <= (end_date - day).days < window_days
                for key in daily_ids[day]
            }
            assert is_close(estimate, len(changed))


def test_daily_summaries_are_retained_for_dates_missing_from_later_feed(spark, at):
    summarise_days(
        spark, feed(spark, change("U", 1), change("U", 9, day=2)), at.path("days")
    )
    later_feed_df = feed(
        spark, change("U", 2, day=2), change("U", 1, day=2), change("U", 3, day=4)
    )
    summaries_df = summarise_days(spark, later_feed_df, at.path("days")).rows
    totals = profile.estimate_rolling_distinct(
        summaries_df, "batch_date", {"so_far": None}
    ).collect()
    assert {row.batch_date.day: row.so_far for row in totals} == {1: 1, 2: 2, 4: 3}


def test_age_percentiles(spark, data_dir):
    sql = f"""
        SELECT (country, is_active), list(customer_age_in_days ORDER BY customer_age_in_days)
        FROM {GOLD} WHERE signup_date IS NOT NULL GROUP BY 1"""
    ages_by_group = dict(run_exact_query(data_dir, sql))
    actual = gold.approx_age_percentiles(spark, data_dir).collect()
    for country, is_active, group_size, *estimates in actual:
        ages = ages_by_group.pop((country, is_active))
        assert group_size == len(ages) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            ranks = range(
                bisect_left(ages, estimate) + 1, bisect_right(ages, estimate) + 1
            )
            assert any(
                abs(rank - quantile * group_size) <= 0.01 * group_size + 1
                for rank in ranks
            )
    assert not ages_by_group


def test_hot_customers(spark, data_dir):
    sql = "SELECT customer_id, count(*) FROM customer_cdc WHERE customer_id IS NOT NULL GROUP BY 1"
    counts = dict(run_exact_query(data_dir, sql))
    total = sum(counts.values())
    expected = {
        (key, counts[key], total)
        for key in counts
        if counts[key] >= feeds.HOT_KEY_MIN_SHARE * total
    }
    assert set(map(tuple, feeds.hot_customers(spark, data_dir).collect())) == expected


def test_finds_frequent_values_in_long_tail_data_regardless_of_position(spark):
    row_id = col("id")
    value = (
        when(row_id < 1000, -1).when(row_id % 499 == 0, -2).when(row_id >= 399_000, -3)
    )
    df = spark.range(400_000, numPartitions=13).select(
        value.otherwise(row_id).alias("value")
    )
    frequent_values = profile.find_frequent_values(df, "value", 0.0015).collect()
    assert {row.value for row in frequent_values} == {-1, -2, -3}

"""Skew handling splits hot keys or avoids shuffling them, without changing the results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from terrace import settings
from terrace.customers import CUSTOMERS
from terrace.operators.changes import replay
from terrace.operators.components import (
    connected_components,
    build_star_edges,
    with_hubs,
)
from terrace.operators.sequences import (
    Sequences,
    running_max,
    last_non_null,
    trailing_values,
)
from terrace.operators.skew import find_hot_keys, skew_join, broadcast_or_skew_join
from terrace.sources.filesystem import ScratchDirectory
from tests.building import (
    change,
    cities_by_customer,
    configured,
    customer,
    customers,
    feed,
    make_df,
    get_executed_plan,
)
from tests.comparing import to_multiset


@pytest.fixture
def skewed(spark):
    """Return three million rows, a third of them with key 0."""
    key = when(col("id") < 1_000_000, 0).otherwise(col("id"))
    return spark.range(3_000_000).select(key.alias("key"), xxhash64("id").alias("time"))


def test_hot_key_is_split_into_spans_smaller_than_a_partition(skewed):
    hot_keys = find_hot_keys(skewed, ["key"], ["time"])
    grouped_by_span = skewed.where(hot_keys.is_hot).groupBy(
        "key", hot_keys.span.alias("span")
    )
    span_stats = sorted(
        grouped_by_span.agg(
            count("*").alias("size"), F.min("time"), F.max("time")
        ).collect()
    )
    assert {span.key for span in span_stats} == {0}
    assert max(span.size for span in span_stats) < 3_000_000 / 8
    bounds = [bound for span in span_stats for bound in span[3:]]
    assert bounds == sorted(bounds)
    assert not hot_keys.has_crowded_ties


def test_find_hot_keys_ignores_uniform_keys_and_detects_large_tie_groups(skewed):
    assert find_hot_keys(skewed, ["time"]) is None
    assert find_hot_keys(
        skewed.withColumn("time", lit(1)), ["key"], ["time"]
    ).has_crowded_ties


def test_skew_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(3_000_000).select(
        col("id").alias("key"), col("id").alias("found")
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_join(skewed.repartition(8), lookup_df, ["key"], probe=skewed)
        partition_sizes = (
            joined_df.groupBy(spark_partition_id()).agg(count("found")).collect()
        )
    assert sum(size for _, size in partition_sizes) == 3_000_000
    assert max(size for _, size in partition_sizes) < 3_000_000 / 8


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_matches_regular_join(spark, as_if_large, how):
    keys = [*["hot"] * 90, *[None] * 90, *["hot but absent"] * 90, "cold", "absent"]
    df = make_df(spark, [(key,) for key in keys], key="string")
    lookup_df = make_df(
        spark, [("hot", 1), ("cold", 2), (None, 3), ("x", 4)], key="string", value="int"
    )
    assert to_multiset(
        broadcast_or_skew_join(df, lookup_df, ["key"], how)
    ) == to_multiset(df.join(lookup_df, "key", how))


def test_lookup_table_is_broadcast_only_within_threshold(spark):
    df, lookup_df = spark.range(10), spark.range(1000)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_executed_plan(
            broadcast_or_skew_join(df, lookup_df, ["id"])
        )
        with configured(spark, {settings.BROADCAST_BYTES.name: "10000"}):
            assert "Broadcast" not in get_executed_plan(
                broadcast_or_skew_join(df, lookup_df, ["id"])
            )


@pytest.mark.parametrize("probe_interval", ["1", "4", "25", "25000"])
def test_window_aggregates_over_spans_match_sequential_scan(spark, probe_interval):
    rng = random.Random(5)
    keys = ["hot"] * 6 + [None, None, "a", "b", "c"]
    times = [None, *range(150)]
    values = [None] * 20 + list(range(9))
    records = [
        (rng.choice(keys), rng.choice(times), n, rng.choice(values)) for n in range(400)
    ]

    latest_values = {(key, time): value for key, time, _, value in records}
    expected = []
    for key in set(keys):
        sorted_times = sorted(
            (t for k, t in latest_values if k == key), key=lambda t: (t is not None, t)
        )
        series = [latest_values[key, time] for time in sorted_times]
        for i, time in enumerate(sorted_times):
            preceding = [value for value in series[:i] if value is not None] or [None]
            following = [value for value in series[i + 1 :] if value is not None] or [
                None
            ]
            recent = series[:i][::-1][:3]
            expected.append(
                (key, time, preceding[-1], max(preceding), recent, following[0])
            )

    df = make_df(spark, records, key="string", time="int", arrival="int", value="int")
    value = col("value")
    with configured(spark, {settings.SAMPLE_INTERVAL.name: probe_interval}):
        sequences = Sequences.of(df, ["key"], ["time"], settle_ties_by=["arrival"])
    aggregated = sequences.look_back(
        last=last_non_null(value),
        top=running_max(value),
        recent=trailing_values(value, 3),
    )
    result_df = aggregated.look_ahead(coming=value).rows.drop("arrival", "value")
    assert to_multiset(result_df) == to_multiset(expected)
    assert ("_span" in get_executed_plan(result_df)) == (probe_interval != "25000")


@pytest.mark.parametrize("probe_interval", ["1", "12", "25000"])
def test_replay_matches_applying_changes_sequentially(spark, probe_interval):
    rng = random.Random(9)
    operation_mixes = ["U", "U" * 40 + "I", "U" * 60 + "IID", "IUD"]
    times = [None, *range(30)]
    initial_rows = [
        customer(key, rng.choice([None, 3, 29]), city="stored") for key in range(12)
    ]
    changes = [
        change(
            rng.choice(operation_mixes[key % 4]),
            key,
            rng.choice(times),
            record_id=i,
            city=str(i),
        )
        for i, key in enumerate(rng.choices(range(24), k=1500))
    ]

    expected_by_key = {row["customer_id"]: row for row in initial_rows}
    for row in changes:
        key, operation, change_time = (
            row["customer_id"],
            row["operation"],
            row["updated_at"],
        )
        stored_time = (
            expected_by_key[key]["updated_at"] if key in expected_by_key else None
        )
        if operation == "D":
            expected_by_key.pop(key, None)
        elif operation == "I":
            expected_by_key.setdefault(key, row)
        elif change_time and stored_time and change_time > stored_time:
            expected_by_key[key] = row

    changes_df = feed(spark, *rng.sample(changes, 300), *reversed(changes))
    with configured(spark, {settings.SAMPLE_INTERVAL.name: probe_interval}):
        replayed_df = replay(customers(spark, *initial_rows), changes_df, CUSTOMERS)
    assert cities_by_customer(replayed_df) == {
        key: row["city"] for key, row in expected_by_key.items()
    }
    assert ("_span" in get_executed_plan(replayed_df)) == (probe_interval != "25000")


def reference_connected_components(edges):
    neighbours = {}
    for left, right in edges:
        if left != right:
            neighbours.setdefault(left, set()).add(right)
            neighbours.setdefault(right, set()).add(left)
    component_by_node = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = start
                stack += neighbours[node]
    sizes = Counter(component_by_node.values())
    return [(node, root, sizes[root]) for node, root in component_by_node.items()]


@pytest.mark.parametrize("probe_interval", ["40", "25000"])
def test_connected_components_of_long_chains_stars_and_random_graphs(
    spark, probe_interval
):
    rng = random.Random(7)
    edges = [(node, node + 1) for node in range(-300, 300)]
    edges += [(5000, leaf) for leaf in range(4800, 5300)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    edges += [(2**63 - 1, -(2**63)), (9, 8), (9, 8), (7777, 7777)]
    with configured(
        spark, {settings.SAMPLE_INTERVAL.name: probe_interval}
    ), ScratchDirectory(spark) as scratch:
        components_df = connected_components(
            make_df(spark, edges, left="bigint", right="bigint"), scratch
        )
        assert to_multiset(
            components_df.select("node", "component", "size")
        ) == to_multiset(reference_connected_components(edges))


def test_builds_one_star_edge_per_non_hub_member(spark):
    members_df = spark.range(1000).withColumn("group", col("id") > 0)
    edges_df = build_star_edges(with_hubs(members_df, "id", "group"), "id")
    assert to_multiset(edges_df) == to_multiset((1, node) for node in range(2, 1000))

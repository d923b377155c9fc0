"""Data marts that span several entities: a customer order summary and a star schema."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from terrace.customers import ACTIVE
from terrace.operators.places import LEVELS
from terrace.operators.skew import skew_join, broadcast_or_skew_join

_AMOUNTS_ARE_FINITE = (
    "abs(l_extendedprice) < double('inf') AND abs(l_discount) < double('inf')"
)


def join_orders_to_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's ``c_custkey`` to each order, or null if no customer matches."""
    customer_keys = customers.selectExpr("c_custkey AS o_custkey", "c_custkey")
    return skew_join(orders, customer_keys, ["o_custkey"])


def aggregate_line_items(
    line_items: DataFrame, customer_orders: DataFrame
) -> DataFrame:
    """Aggregate distinct line items per ``c_custkey``, counting duplicates in ``repeats``.

    Each rejected item keeps its own row, with a ``line`` struct and a ``reason``, so a single pass
    produces both the totals and the quarantine records.
    """
    deduplicated = line_items.groupBy(*line_items.columns).agg(
        count("*").alias("_copies")
    )
    customer_keys = customer_orders.selectExpr("o_orderkey AS l_orderkey", "c_custkey")
    reject_reason = f"""CASE
        WHEN ({_AMOUNTS_ARE_FINITE}) IS NOT TRUE THEN 'bad_amount'
        WHEN c_custkey IS NULL THEN 'no_customer'
    END"""
    rejected_line = when(isnotnull("reason"), struct(*line_items.columns)).alias("line")
    return (
        skew_join(deduplicated, customer_keys, ["l_orderkey"], probe=line_items)
        .withColumn("reason", expr(reject_reason))
        .groupBy("c_custkey", "reason", rejected_line)
        .agg(
            expr("count(*) AS line_count"),
            expr("sum(_copies - 1) AS repeats"),
            expr("sum(l_extendedprice * (1 - l_discount)) AS net_revenue"),
        )
    )


def order_mart(
    customers: DataFrame,
    nations: DataFrame,
    customer_orders: DataFrame,
    line_totals: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build the order mart with one row per customer.

    Takes the outputs of ``join_orders_to_customers`` and ``aggregate_line_items``.
    """
    nations_by_key = nations.groupBy(col("n_nationkey").cast("bigint").alias("nation"))
    customers_with_nation = broadcast_or_skew_join(
        customers.selectExpr("c_custkey", "bigint(c_nationkey) AS nation"),
        nations_by_key.agg(F.min("n_name").alias("nation_name")),
        ["nation"],
    )
    order_date = col("o_orderdate").cast("date")
    order_stats = customer_orders.groupBy("c_custkey").agg(
        count("*").alias("order_count"),
        F.min(order_date).alias("first_order_date"),
        F.max(order_date).alias("last_order_date"),
    )
    valid_totals = line_totals.where("reason IS NULL")
    return (
        customers_with_nation.join(order_stats, "c_custkey", "left")
        .join(valid_totals, "c_custkey", "left")
        .fillna(0, ["order_count", "line_count"])
        .select(
            "c_custkey",
            "nation_name",
            "order_count",
            "first_order_date",
            "last_order_date",
            datediff(lit(as_of), "last_order_date").alias("days_since_order"),
            "line_count",
            coalesce("net_revenue", lit(0.0)).alias("net_revenue"),
        )
    )


def new_places(customers: DataFrame, existing_places: DataFrame | None) -> DataFrame:
    """Return new place dimension rows, each with a ``place_key`` above the existing maximum."""
    # Join on a struct so that null fields compare as equal.
    place = struct(*LEVELS).alias("place")
    places = customers.select(place).distinct()
    max_key = 0
    if existing_places is not None:
        places = places.join(existing_places.select(place), "place", "left_anti")
        max_key = existing_places.agg(F.max("place_key")).first()[0] or 0
    surrogate_key = monotonically_increasing_id() + max_key + 1
    return places.select(surrogate_key.alias("place_key"), "place.*")


def calendar(dates: DataFrame) -> DataFrame:
    """Build a daily date dimension over the ``date_key`` range, with year, quarter and month."""
    date_range = dates.agg(sequence(F.min("date_key"), F.max("date_key")).alias("days"))
    return date_range.selectExpr("explode(days) AS date_key").selectExpr(
        "date_key",
        *(f"{part}(date_key) AS {part}" for part in ("year", "quarter", "month")),
    )


def build_customer_facts(customers: DataFrame, places: DataFrame) -> DataFrame:
    """Build one fact row per customer, with foreign keys for place and signup date."""
    place = struct(*LEVELS).alias("place")
    facts = customers.select(
        "customer_id",
        place,
        col("signup_date").alias("date_key"),
        col("status").eqNullSafe(ACTIVE).alias("is_active"),
    )
    return broadcast_or_skew_join(
        facts, places.select(place, "place_key"), ["place"]
    ).drop("place")

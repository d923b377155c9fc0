"""Queries that publish data marts spanning several entities."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from terrace.operators.places import LEVELS
from terrace.operators.skew import broadcast_or_skew_join
from terrace.plans import marts
from terrace.plans.merges import apply_changes
from terrace.queries.common import (
    CHANGES,
    RUN_TIME,
    get_table_path,
    create_temp_warehouse,
    create_warehouse_with_silver,
)
from terrace.sources.versioned import VersionedTable

_ORDERS_AS_OF = date(2002, 1, 1)


def customer_order_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order metrics and net revenue for every customer in the order system."""
    warehouse = create_temp_warehouse(spark)
    source_paths = (
        get_table_path(data_dir, table)
        for table in ("customer", "nation", "orders", "lineitem")
    )
    output_paths = (
        warehouse.path("order_mart"),
        warehouse.quarantine,
        warehouse.audit_log,
    )
    return marts.publish_order_mart(
        spark, *source_paths, *output_paths, _ORDERS_AS_OF, RUN_TIME
    ).rows


def reporting_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and refresh the star schema, then join the fact table to its dimensions.

    Places no longer referenced by any fact are included with a null ``customer_id``.
    ``earlier_place_key`` is the surrogate key assigned to the place by the initial load.
    """
    warehouse = create_warehouse_with_silver(spark, data_dir)
    tables = [
        VersionedTable(spark, warehouse.path(name))
        for name in ("facts", "places", "calendar")
    ]
    marts.publish_star_schema(spark, warehouse.versioned_silver, *tables)
    apply_changes(spark, warehouse.versioned_silver, get_table_path(data_dir, CHANGES))
    marts.publish_star_schema(spark, warehouse.versioned_silver, *tables)

    facts, places, calendar = (table.read() for table in tables)
    place_expr = f"struct({', '.join(LEVELS)}) AS place"
    initial_place_keys = (
        tables[1].read(0).selectExpr(place_expr, "place_key AS earlier_place_key")
    )
    places = places.selectExpr("*", place_expr).join(
        initial_place_keys, "place", "left"
    )
    facts_with_places = broadcast_or_skew_join(facts, places, ["place_key"])
    unreferenced_places = places.join(
        facts.select("place_key").distinct(), "place_key", "left_anti"
    )
    enriched_facts = broadcast_or_skew_join(
        facts_with_places, calendar, ["date_key"], probe=facts
    )
    return enriched_facts.unionByName(
        unreferenced_places, allowMissingColumns=True
    ).selectExpr(
        "customer_id",
        *LEVELS,
        "place_key",
        "earlier_place_key",
        "first_load",
        "date_key AS signup_date",
        "year AS signup_year",
        "month AS signup_month",
        "is_active",
    )

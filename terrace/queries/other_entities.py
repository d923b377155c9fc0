"""Queries that reuse the operators on non-customer tables, configured only by a spec or rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from terrace.operators.cleanse import clean
from terrace.operators.quality import InDomain, NotBlank, NotNull, Unique
from terrace.plans.merges import merge_upserts
from terrace.plans.quality import report_rules
from terrace.plans.silver import reload_from_extract
from terrace.queries.common import load, get_table_path, create_temp_warehouse
from terrace.sources.table_merge import read_with_actions
from terrace.sources.versioned import VersionedTable
from terrace.spec import TableSpec

USER_EVENTS = TableSpec(
    columns={
        "user_id": "bigint",
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "event_type": "string",
        "value": "double",
        "props": "string",
    },
    keys=("user_id",),
    order="ts",
    ties=("event_id", "event_type", "value", "props"),
    required=("event_type",),
    trim=("event_type", "props"),
    upper=("event_type",),
)

LINE_ITEMS = TableSpec(
    columns={
        "l_orderkey": "bigint",
        "l_linenumber": "int",
        "l_shipdate": "timestamp_ntz",
        "l_extendedprice": "double",
        "l_quantity": "double",
    },
    keys=("l_orderkey", "l_linenumber"),
    order="l_shipdate",
    ties=("l_extendedprice", "l_quantity"),
)

ORDER_CHECKS = (
    NotNull("custkey_not_null", "o_custkey"),
    NotBlank("priority_not_blank", "o_orderpriority"),
    Unique("custkey_date_unique", ("o_custkey", "o_orderdate")),
    InDomain("status_in_domain", "o_orderstatus", ("F", "O", "P")),
    NotNull("date_not_null", "o_orderdate"),
)


def events_latest_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid, standardised event for each user."""
    return clean(load(spark, data_dir, "events"), USER_EVENTS)


def lineitem_composite_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert returned line items into the rest, keeping the latest shipment per composite key."""
    line_items = load(spark, data_dir, "lineitem")
    is_return = col("l_returnflag").eqNullSafe("R")
    table = VersionedTable(spark, create_temp_warehouse(spark).path("line_items"))
    reload_from_extract(spark, line_items.where(~is_return), table, LINE_ITEMS)
    merge_upserts(
        spark, table, line_items.where(is_return), keep_changes=True, spec=LINE_ITEMS
    )
    return read_with_actions(table, table.commit_of())


def orders_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality rules on orders and return the stored result of each rule."""
    reports_path = create_temp_warehouse(spark).quality_reports
    return report_rules(
        spark, get_table_path(data_dir, "orders"), reports_path, ORDER_CHECKS
    ).rows

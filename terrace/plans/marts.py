"""Jobs that publish data marts spanning multiple entities."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from terrace.customers import CUSTOMERS
from terrace.errors import CheckFailedError
from terrace.functions.comparison import PASSED
from terrace.operators import marts
from terrace.operators.changes import exclude_soft_deleted
from terrace.operators.quality import NotNull, Unique, build_quality_report
from terrace.operators.reconcile import count_orphans
from terrace.plans.audit import audit_load
from terrace.plans.outcome import Outcome, finish
from terrace.sources.filesystem import ScratchDirectory
from terrace.sources.inputs import BatchInputs, Source, open_batch, read_table
from terrace.sources.versioned import Location, open_table

_ORDER_COLUMNS = {"o_orderkey": "bigint", "o_custkey": "bigint"}
_LINE_COLUMNS = {
    "l_orderkey": "bigint",
    "l_extendedprice": "double",
    "l_discount": "double",
}


def _check_key_quality(df: DataFrame, key: str) -> str:
    rules = NotNull("null_keys", key), Unique("repeated_keys", (key,))
    return build_quality_report(df, rules).first().dq_status


def publish_order_mart(
    spark: SparkSession,
    customers: Source,
    nations: Source,
    orders: Source,
    lines: Source,
    mart: Location,
    quarantine: Location,
    audit_log: Location,
    as_of: date,
    run_time: datetime,
) -> Outcome:
    """Publish order and revenue metrics for every customer and reconcile order and line counts.

    Line items without a finite amount are quarantined, as are orders and line items with no
    matching customer. The audit passes if the quarantined rows, duplicate line items and the
    mart's published counts add up to the source row count.
    """
    table = open_table(spark, mart)
    with BatchInputs(spark) as inputs, ScratchDirectory(spark) as scratch:
        customers_df = inputs.rows(customers, {"c_custkey": "bigint"})
        source_dfs = inputs.rows(orders, _ORDER_COLUMNS), inputs.rows(
            lines, _LINE_COLUMNS
        )
        source_count = sum(df.count() for df in source_dfs)
        orders_df = scratch.store(
            marts.join_orders_to_customers(source_dfs[0], customers_df)
        )
        totals_df = scratch.store(marts.aggregate_line_items(source_dfs[1], orders_df))
        orphan_orders_df = orders_df.where("c_custkey IS NULL").select(
            lit("no_customer").alias("reason"),
            struct(*source_dfs[0].columns).alias("order"),
        )
        rejected_lines_df = totals_df.where("reason IS NOT NULL").select(
            "reason", "line"
        )
        quarantine_commit = open_table(spark, quarantine).write(
            orphan_orders_df.unionByName(rejected_lines_df, True)
        )
        duplicate_count = totals_df.agg(F.sum("repeats")).first()[0] or 0
        mart_df = marts.order_mart(
            customers_df, read_table(spark, nations), orders_df, totals_df, as_of
        )
        result_df = table.read(table.write(mart_df, keys=["c_custkey"]).version)
    metrics = {
        "offered": source_count,
        "withheld": quarantine_commit.row_count + duplicate_count,
        "published": result_df.selectExpr("sum(order_count + line_count)").first()[0]
        or 0,
    }
    job_name = "publish_order_mart"
    dq_status = _check_key_quality(result_df, "c_custkey")
    audit_result = audit_load(
        spark, audit_log, job_name, run_time, dq_status=dq_status, **metrics
    )
    return finish(
        job_name, result_df, passed=audit_result.passed, **metrics, **inputs.lost
    )


def publish_star_schema(
    spark: SparkSession,
    silver: Source,
    facts: Location,
    places: Location,
    calendar: Location,
) -> Outcome:
    """Publish or refresh the customer fact table and its place and calendar dimensions.

    Dimension rows are never removed and their keys are stable. Dimensions are committed before the
    facts so that foreign keys always resolve for readers. A place's ``first_load`` is the 1-based
    fact table version in which it first appeared.

    Raises:
        CheckFailedError: If a dimension has duplicate keys or a fact has an orphaned foreign key.
            Nothing is published in that case.
    """
    fact_table, place_table, calendar_table = (
        open_table(spark, location) for location in (facts, places, calendar)
    )
    load_number = (
        latest_commit.version + 2 if (latest_commit := fact_table.latest()) else 1
    )

    existing_df = place_table.read() if place_table.latest() else None
    with open_batch(spark, silver, CUSTOMERS.columns) as (silver_df, cast_failures):
        customers_df = exclude_soft_deleted(silver_df)
        new_places_df = marts.new_places(customers_df, existing_df)
        staged_places = place_table.stage(
            new_places_df.withColumn("first_load", lit(load_number))
        )
        all_places_df = (
            staged_places.rows
            if existing_df is None
            else existing_df.unionByName(staged_places.rows)
        )
        dates_df = customers_df.select(col("signup_date").alias("date_key"))
        if calendar_table.latest():
            dates_df = dates_df.union(calendar_table.read().select("date_key"))
        staged_calendar = calendar_table.stage(marts.calendar(dates_df))
        staged_facts = fact_table.stage(
            marts.build_customer_facts(customers_df, all_places_df), keys=CUSTOMERS.keys
        )

    for key, dimension_df in (
        ("place_key", all_places_df),
        ("date_key", staged_calendar.rows),
    ):
        orphan_check = count_orphans(
            staged_facts.rows.select(key), dimension_df.select(key)
        ).first()
        if {orphan_check.check_status, _check_key_quality(dimension_df, key)} != {
            PASSED
        }:
            raise CheckFailedError(
                f"{key} is not unique, or does not resolve for every fact"
            )
    place_table.append_staged(staged_places)
    calendar_table.publish(staged_calendar)
    commit = fact_table.publish(staged_facts)
    metrics = {
        "facts": commit.row_count,
        "new_places": staged_places.contents.row_count,
    }
    return finish(
        "publish_star_schema",
        fact_table.read(commit.version),
        **metrics,
        **cast_failures,
    )

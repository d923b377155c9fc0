"""Queries that check customers against the quality rules."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from terrace.customers import CUSTOMER_CHECKS, CUSTOMERS, STATUSES
from terrace.operators.cleanse import get_latest_valid_rows, valid_rows
from terrace.operators.identity import email_domain, normalize_email
from terrace.operators.profile import compute_value_drift
from terrace.operators.quality import (
    InDomain,
    NotBlank,
    NotNull,
    explode_violations,
    build_quality_report,
)
from terrace.operators.reconcile import count_orphans
from terrace.plans.quality import check_quality
from terrace.queries.common import (
    CHANGES,
    EXTRACT,
    INCREMENT,
    MATCH_REVIEWS,
    UPSERTS,
    read_cleaned_extract,
    load,
    create_warehouse_with_silver,
)
from terrace.spec import BATCH_DATE, INSERT_CODE, OPERATION

STRICT_ROW_CHECKS = (
    NotBlank("null_email", "email"),
    InDomain("invalid_status", "status", STATUSES, null_is_invalid=True),
    NotNull("null_signup_date", "signup_date"),
)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five quality checks on Silver and return the stored report, even if they fail."""
    warehouse = create_warehouse_with_silver(spark, data_dir)
    return check_quality(
        spark, warehouse.versioned_silver, warehouse.quality_reports
    ).rows


def quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five checks on each day's raw upserts, before cleaning masks upstream errors."""
    return build_quality_report(
        load(spark, data_dir, UPSERTS), CUSTOMER_CHECKS, by=[BATCH_DATE]
    )


def quality_failing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each Silver customer's failed checks with the invalid value and source Bronze record."""
    silver = get_latest_valid_rows(load(spark, data_dir, EXTRACT), CUSTOMERS)
    return explode_violations(silver, STRICT_ROW_CHECKS).select(
        "customer_id", "check_name", "found_value", "record_id"
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure location, status and email domain drift between daily valid upserts and Silver."""
    derived_columns = {"email_domain": email_domain(normalize_email(col("email")))}
    upserts = valid_rows(load(spark, data_dir, UPSERTS), CUSTOMERS).withColumns(
        derived_columns
    )
    silver = read_cleaned_extract(spark, data_dir).withColumns(derived_columns)
    return compute_value_drift(
        upserts, silver, ["country", "state", "status", *derived_columns], BATCH_DATE
    )


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with orphaned foreign keys for each table relationship."""

    def load_column(table: str, column_name: str) -> DataFrame:
        return load(spark, data_dir, table).select(column_name)

    silver_ids, *upserted_ids = (
        valid_rows(load(spark, data_dir, feed), CUSTOMERS).select("customer_id")
        for feed in (EXTRACT, INCREMENT, UPSERTS)
    )
    changes = valid_rows(load(spark, data_dir, CHANGES), CUSTOMERS.changes)
    is_insert = col(OPERATION) == INSERT_CODE
    inserted_ids, updated_or_deleted_ids = (
        changes.where(condition).select("customer_id")
        for condition in (is_insert, ~is_insert)
    )
    reviewed_id = explode(array("left_customer_id", "right_customer_id"))
    relations = {
        "changes_to_customers": (
            updated_or_deleted_ids,
            reduce(DataFrame.union, [silver_ids, *upserted_ids, inserted_ids]),
        ),
        "reviews_to_customers": (
            load(spark, data_dir, MATCH_REVIEWS).select(reviewed_id),
            silver_ids,
        ),
        "orders_to_buyers": (
            load_column("orders", "o_custkey"),
            load_column("customer", "c_custkey"),
        ),
        "lines_to_orders": (
            load_column("lineitem", "l_orderkey"),
            load_column("orders", "o_orderkey"),
        ),
    }
    reports = (
        count_orphans(*child_and_parent).select(lit(name).alias("relation"), "*")
        for name, child_and_parent in relations.items()
    )
    return reduce(DataFrame.unionByName, reports)

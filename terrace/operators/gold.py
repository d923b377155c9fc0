"""The gold-layer customer view and the reports aggregated from it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    grouping,
    lit,
    percentile_approx,
    try_divide,
    when,
    year,
)

from terrace.customers import ACTIVE

CUSTOMER_COUNT = "customer_count"

_GEO_COLUMNS = ("country", "state", "city")
_PERCENTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def to_gold(customers: DataFrame, as_of: date, keep: Sequence[str] = ()) -> DataFrame:
    """Derive the gold columns from silver customers. Account age is relative to ``as_of``."""
    return customers.select(
        "customer_id",
        concat_ws(" ", "first_name", "last_name").alias("full_name"),
        "email",
        "city",
        "state",
        "country",
        "signup_date",
        year("signup_date").alias("signup_year"),
        datediff(lit(as_of), "signup_date").alias("customer_age_in_days"),
        "status",
        col("status").eqNullSafe(ACTIVE).alias("is_active"),
        "updated_at",
        *keep,
    )


def _with_active_share(counts: DataFrame) -> DataFrame:
    return counts.withColumn("active_share", col("active_count") / col(CUSTOMER_COUNT))


def rollup_by_geography(gold: DataFrame) -> DataFrame:
    """Roll up customer count, active share and mean account age by city, state, country and total.

    Pre-aggregates by city so that the rollup expands one row per city rather than per customer.
    """
    aggregates = {
        CUSTOMER_COUNT: count("*"),
        "active_count": count_if("is_active"),
        "_dated": count("customer_age_in_days"),
        "_days": F.sum("customer_age_in_days"),
    }
    city_totals = gold.groupBy(*_GEO_COLUMNS).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    geo_level = (
        when(grouping("country") == 1, "total")
        .when(grouping("state") == 1, "country")
        .when(grouping("city") == 1, "state")
        .otherwise("city")
    )
    rolled_up = city_totals.rollup(*_GEO_COLUMNS).agg(
        geo_level.alias("geo_level"), *(F.sum(name).alias(name) for name in aggregates)
    )
    return _with_active_share(rolled_up).select(
        "geo_level",
        *_GEO_COLUMNS,
        CUSTOMER_COUNT,
        "active_count",
        "active_share",
        try_divide("_days", "_dated").alias("mean_age_in_days"),
    )


def aggregate_signup_cohorts(gold: DataFrame) -> DataFrame:
    """Count new, still-active and cumulative customers per country and signup year."""
    cohorts = (
        gold.where(col("signup_year").isNotNull())
        .groupBy("country", "signup_year")
        .agg(
            count("*").alias(CUSTOMER_COUNT),
            count_if("is_active").alias("active_count"),
        )
    )
    cumulative_window = Window.partitionBy("country").orderBy("signup_year")
    return _with_active_share(cohorts).withColumn(
        "cumulative_customers", F.sum(CUSTOMER_COUNT).over(cumulative_window)
    )


def age_percentiles(gold: DataFrame) -> DataFrame:
    """Estimate account age percentiles per country and ``is_active`` using mergeable sketches."""
    age = col("customer_age_in_days")
    percentiles = percentile_approx(
        age, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        gold.where(age.isNotNull())
        .groupBy("country", "is_active")
        .agg(count("*").alias(CUSTOMER_COUNT), percentiles.alias("_ages"))
        .withColumns(
            {name: col("_ages")[index] for index, name in enumerate(_PERCENTILES)}
        )
        .drop("_ages")
    )

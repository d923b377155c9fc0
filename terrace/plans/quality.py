"""Data quality jobs. Each job writes its report before returning a pass/fail result."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from terrace.customers import CUSTOMER_CHECKS
from terrace.functions.comparison import PASSED
from terrace.operators import quality
from terrace.plans.outcome import Outcome, finish
from terrace.sources.inputs import Source, read_table
from terrace.sources.versioned import Location, open_table


def check_quality(
    spark: SparkSession,
    source: Source,
    reports: Location,
    rules: Sequence[quality.Rule] = CUSTOMER_CHECKS,
) -> Outcome:
    """Run the quality gate: append a one-row report and pass only if there are no violations."""
    table = open_table(spark, reports)
    commit = table.append(
        quality.build_quality_report(read_table(spark, source), rules)
    )
    report_df = table.read_appended(commit)
    counts = report_df.first().asDict()
    return finish(
        "check_quality", report_df, passed=counts.pop("dq_status") == PASSED, **counts
    )


def report_rules(
    spark: SparkSession,
    source: Source,
    reports: Location,
    rules: Sequence[quality.Rule] = CUSTOMER_CHECKS,
) -> Outcome:
    """Append one result row per rule and pass only if no rule is violated."""
    table = open_table(spark, reports)
    commit = table.append(quality.build_rule_report(read_table(spark, source), rules))
    report_df = table.read_appended(commit)
    failed_rules = (
        report_df.where(col("violations") > 0)
        .select("rule_name", "violations")
        .collect()
    )
    return finish(
        "report_rules", report_df, passed=not failed_rules, **dict(failed_rules)
    )

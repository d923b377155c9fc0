"""Jobs that publish, incrementally refresh and export the Gold tables."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from terrace.customers import CUSTOMER_CHECKS, CUSTOMERS, DIMENSIONS
from terrace.errors import IncompatibleTableError
from terrace.functions.comparison import FAILED, PASSED
from terrace.operators import groups, merge, quality
from terrace.operators.batches import build_unique_batch
from terrace.operators.changes import exclude_soft_deleted, convert_soft_deletes
from terrace.operators.gold import CUSTOMER_COUNT, to_gold
from terrace.plans.audit import audit_load
from terrace.plans.outcome import PREVIEW_ROWS, Outcome, finish, logger
from terrace.plans.quality import check_quality
from terrace.sources.csv_export import CsvExport
from terrace.sources.inputs import Source, read_table
from terrace.sources.table_merge import changes_between, merge_into
from terrace.sources.versioned import Location, open_table
from terrace.spec import OPERATION

# Commit marks on a derived table: its source version and the as-of date used to compute ages.
_SOURCE_VERSION, AS_OF = "source_version", "as_of"


def _log_largest_groups(counts_df: DataFrame) -> None:
    for group in sorted(
        groups.largest_groups(counts_df, CUSTOMER_COUNT, PREVIEW_ROWS).collect()
    ):
        logger.info("%s %d: %s (%d)", *group)


def publish_gold(
    spark: SparkSession,
    silver: Location,
    gold: Location,
    as_of: date,
    counts: Location | None = None,
) -> Outcome:
    """Rebuild Gold from the latest Silver version and log its largest groups.

    Args:
        counts: Output location for customer counts by city, state and status.
    """
    source = open_table(spark, silver)
    target = open_table(spark, gold)
    source_commit = source.commit_of()
    staged = target.stage_from(
        source, source_commit, lambda df: to_gold(exclude_soft_deleted(df), as_of)
    )
    # Commit Gold last, so a run that finds Gold published can assume the counts are too.
    if counts is not None:
        count_groups(spark, source, counts)
    elif logger.isEnabledFor(logging.INFO):
        _log_largest_groups(
            groups.group_counts(staged.rows, DIMENSIONS, CUSTOMER_COUNT)
        )
    marks = {_SOURCE_VERSION: source_commit.version, AS_OF: as_of.isoformat()}
    commit = target.publish(staged, marks=marks)
    return finish(
        "publish_gold", target.read(commit.version), gold_rows=commit.row_count
    )


def publish_gold_gated(
    spark: SparkSession,
    silver: Location,
    gold: Location,
    quarantine: Location,
    reports: Location,
    audit_log: Location,
    run_time: datetime,
    rules: Sequence[quality.Rule] = CUSTOMER_CHECKS,
) -> Outcome:
    """Quarantine invalid customers and publish the rest only if they pass the quality gate.

    Uses write-audit-publish: the data is staged first and the checks run on the staged files. If
    they fail, the previous Gold version stays current and the result contains the quality report.
    """
    source = open_table(spark, silver)
    target = open_table(spark, gold)
    source_commit = source.commit_of()
    customers_df = exclude_soft_deleted(source.read(source_commit.version))
    as_of = run_time.date()
    invalid_df = quality.get_failing_rows(customers_df, rules)
    quarantine_commit = open_table(spark, quarantine).write(
        invalid_df, keys=source_commit.contents.keys
    )
    is_valid = ~quality.violates_any_rule(rules)
    staged = target.stage_from(
        source,
        source_commit,
        lambda df: to_gold(exclude_soft_deleted(df).where(is_valid), as_of),
    )
    dq_result = check_quality(spark, staged.rows, reports, rules)

    result_df, published_count = dq_result.rows, 0
    if dq_result.passed:
        marks = {_SOURCE_VERSION: None, AS_OF: as_of.isoformat()}
        commit = target.publish(staged, marks=marks)
        result_df = target.read(commit.version)
        published_count = commit.row_count
    metrics = {
        "offered": customers_df.count(),
        "withheld": quarantine_commit.row_count,
        "published": published_count,
    }
    dq_status = PASSED if dq_result.passed else FAILED
    job_name = "publish_gold_gated"
    audit_result = audit_load(
        spark, audit_log, job_name, run_time, dq_status=dq_status, **metrics
    )
    return finish(job_name, result_df, passed=audit_result.passed, **metrics)


def refresh_gold(spark: SparkSession, silver: Location, gold: Location) -> Outcome:
    """Incrementally refresh Gold, transforming only the Silver rows changed since the last build.

    Ages use Gold's original as-of date, so the result matches a full rebuild for that date.
    """
    source = open_table(spark, silver)
    target = open_table(spark, gold)
    from_version = target.mark(_SOURCE_VERSION)
    to_version = source.commit_of().version
    if from_version is None:
        raise IncompatibleTableError(
            f"{target.location} does not mirror a Silver version; use publish_gold"
        )
    if from_version == to_version:
        return finish("refresh_gold", target.read(), inserted=0, updated=0, deleted=0)
    changes_df = convert_soft_deletes(
        changes_between(source, from_version, to_version), CUSTOMERS.keys
    )
    as_of = date.fromisoformat(target.mark(AS_OF))
    gold_changes_df = to_gold(
        merge.to_change_batch(changes_df), as_of, keep=[OPERATION]
    )
    commit = merge_into(
        target,
        build_unique_batch(gold_changes_df, CUSTOMERS.keys),
        merge.MergeRules(CUSTOMERS.keys, merge.ALWAYS, has_operations=True),
        keep_changes=True,
        marks={_SOURCE_VERSION: to_version},
    )
    metrics = {
        name: commit.details[name] for name in ("inserted", "updated", "deleted")
    }
    return finish("refresh_gold", target.read(commit.version), **metrics)


def count_groups(
    spark: SparkSession,
    customers: Location,
    counts: Location,
    dimensions: Sequence[str] = DIMENSIONS,
) -> Outcome:
    """Write customer counts for each value of each dimension and log the largest groups."""
    source = open_table(spark, customers)
    target = open_table(spark, counts)
    version = source.commit_of().version
    counts_df = groups.group_counts(
        exclude_soft_deleted(source.read(version)), dimensions, CUSTOMER_COUNT
    )
    sorted_df = counts_df.orderBy("dimension", desc(CUSTOMER_COUNT), "group_value")
    commit = target.write(sorted_df, marks={_SOURCE_VERSION: version})
    result_df = target.read(commit.version)
    if logger.isEnabledFor(logging.INFO):
        _log_largest_groups(result_df)
    return finish("count_groups", result_df, groups=commit.row_count)


def adjust_counts(
    spark: SparkSession,
    customers: Location,
    counts: Location,
    movements: Location | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
) -> Outcome:
    """Incrementally update the output of ``count_groups`` from the source table's changes.

    Empty groups are dropped. If ``movements`` is set, each group's inflow and outflow counts are
    also written there.
    """
    source = open_table(spark, customers)
    target = open_table(spark, counts)
    base_commit = target.commit_of()
    source_commit = source.commit_of()
    if base_commit.marks[_SOURCE_VERSION] == source_commit.version:
        return finish(
            "adjust_counts",
            target.read(base_commit.version),
            groups=base_commit.row_count,
        )
    changes_df = exclude_soft_deleted(
        changes_between(
            source, base_commit.marks[_SOURCE_VERSION], source_commit.version
        )
    )
    movements_df = groups.group_movements(
        target.read(base_commit.version),
        changes_df,
        source_commit.contents.keys,
        dimensions,
        CUSTOMER_COUNT,
    )
    if movements is not None:
        movements_table = open_table(spark, movements)
        movements_df = movements_table.read(movements_table.write(movements_df).version)
    adjusted_df = movements_df.select(
        *groups.GROUP, col("count_after").alias(CUSTOMER_COUNT)
    )
    non_empty_df = adjusted_df.where(col(CUSTOMER_COUNT) > 0)
    commit = target.write(
        non_empty_df, base=base_commit, marks={_SOURCE_VERSION: source_commit.version}
    )
    return finish("adjust_counts", target.read(commit.version), groups=commit.row_count)


def export_gold(spark: SparkSession, gold: Source, export: str) -> Outcome:
    """Replace the CSV export of Gold, sorted by customer key."""
    csv_export = CsvExport(spark, export)
    commit = csv_export.replace(read_table(spark, gold), CUSTOMERS.keys)
    logger.info("the current export is %s", csv_export.current_folder())
    return finish("export_gold", csv_export.read(), exported_rows=commit.row_count)

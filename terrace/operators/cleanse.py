"""Validate, standardise and deduplicate raw rows, and report on the rows that are dropped.

Validation runs before deduplication, so an older valid row is kept if the latest row is invalid.
"""

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, equal_null, expr, lit, when

from terrace.functions.literals import create_literal_df, timestamp_literal
from terrace.functions.names import listed, quoted
from terrace.operators.dedupe import latest_per_key
from terrace.operators.skew import skew_join
from terrace.spec import DELETE_CODE, OPERATION, OPERATION_CODES, RECORD_ID, TableSpec

PROCESSED_AT = "processed_at"


def _validation_rules(spec: TableSpec) -> dict[str, str]:
    """Map each reject reason to the SQL predicate a raw row must satisfy, most severe first."""
    rules = {f"null_{key}": f"{quoted(key)} IS NOT NULL" for key in spec.keys}
    is_exempt = "false"
    if spec.is_change_feed:
        operation = f"upper(trim({OPERATION}))"
        rules["bad_operation"] = (
            f"{OPERATION} IS NOT NULL AND {operation} IN {OPERATION_CODES}"
        )
        is_exempt = f"{operation} <=> '{DELETE_CODE}'"
    for name in spec.required:
        reject_blank = spec.blank_is_null and spec.columns[name] == "string"
        value = f"nullif(trim({quoted(name)}), '')" if reject_blank else quoted(name)
        rules[f"null_{name}"] = f"{value} IS NOT NULL OR {is_exempt}"
    return rules


def is_valid(spec: TableSpec) -> Column:
    """Return whether a raw row passes all validation rules. Never null."""
    return expr(" AND ".join(f"({rule})" for rule in _validation_rules(spec).values()))


def reject_reason(spec: TableSpec) -> Column:
    """Return the name of the first validation rule a raw row fails, or null if it is valid."""
    reasons = (
        when(expr(f"NOT ({rule})"), reason)
        for reason, rule in _validation_rules(spec).items()
    )
    return coalesce(*reasons)


def standardise(
    rows: DataFrame, spec: TableSpec, only: Collection[str] | None = None
) -> DataFrame:
    """Trim and upper-case columns per the spec, limited to ``only`` if given. Preserves nulls."""
    exprs = {name: f"trim({quoted(name)})" for name in spec.trim}
    exprs |= {name: f"upper({exprs.get(name, quoted(name))})" for name in spec.upper}
    columns = {
        name: expr(sql) for name, sql in exprs.items() if only is None or name in only
    }
    return rows.withColumns(columns) if columns else rows


def valid_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return all valid rows, standardised, keeping all input columns."""
    return standardise(rows.where(is_valid(spec)), spec)


def rejected_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return all invalid rows unchanged, with a ``reason`` column added."""
    return rows.where(~is_valid(spec)).withColumn("reason", reject_reason(spec))


def get_latest_valid_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest valid row per key, standardised, keeping all input columns.

    Columns not used for deduplication are standardised afterwards, on the retained rows only.
    """
    order_columns = spec.ranking(rows.columns)
    dedupe_columns = {*spec.keys, *order_columns}
    candidates_df = standardise(rows.where(is_valid(spec)), spec, only=dedupe_columns)
    latest_df = latest_per_key(candidates_df, spec.keys, order_columns)
    return standardise(latest_df, spec, only=spec.columns.keys() - dedupe_columns)


def clean(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert raw rows to Silver: the latest valid row per key, with only the table's columns."""
    return get_latest_valid_rows(rows, spec).select(*spec.columns)


def with_processed_at(rows: DataFrame, run_time: datetime) -> DataFrame:
    """Add a ``processed_at`` column containing the run timestamp."""
    return rows.withColumn(PROCESSED_AT, timestamp_literal(run_time))


def find_dropped_records(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return every raw record for which ``clean`` drops at least one copy.

    Adds ``reason`` (a failed validation rule, 'superseded' or 'repeated'), ``dropped_rows`` (the
    number of copies dropped) and ``kept_record_id`` (the record retained for the same key).
    """
    counts_df = (
        rows.where(is_valid(spec)).groupBy(*spec.keys, spec.order, RECORD_ID).count()
    )
    latest_df = latest_per_key(counts_df, spec.keys, [spec.order, RECORD_ID]).select(
        *spec.keys,
        col(RECORD_ID).alias("kept_record_id"),
        col("count").alias("_kept_copies"),
    )
    is_retained = equal_null(RECORD_ID, "kept_record_id")
    reason = coalesce(
        reject_reason(spec), when(is_retained, "repeated").otherwise("superseded")
    )
    return (
        skew_join(rows, latest_df, spec.keys)
        .where(~is_retained | (col("_kept_copies") > 1))
        .groupBy(*rows.columns, "kept_record_id")
        .agg(
            reason.alias("reason"),
            (count("*") - is_retained.cast("bigint")).alias("dropped_rows"),
        )
    )


def reconcile_row_counts(feeds: Mapping[str, tuple[DataFrame, TableSpec]]) -> DataFrame:
    """Return one row per feed with its input, rejected, repeated, superseded and kept counts.

    Only keys and record ids are shuffled. A feed's invalid rows are grouped under one null key.
    """

    def select_identifiers(name: str, rows: DataFrame, spec: TableSpec) -> DataFrame:
        return rows.withColumns(
            {"feed": lit(name), "_valid": is_valid(spec)}
        ).selectExpr(
            "feed",
            f"if(_valid, struct({listed(spec.keys)}), NULL) AS key",
            f"if(_valid, {RECORD_ID}, NULL) AS record",
            "1 AS copies",
        )

    feed_dfs = [
        select_identifiers(name, rows, spec) for name, (rows, spec) in feeds.items()
    ]
    seed_rows = [{"feed": name, "copies": 0} for name in feeds]
    seed_df = create_literal_df(
        feed_dfs[0].sparkSession, seed_rows, {"feed": "string", "copies": "int"}
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            feed_dfs,
            seed_df,
        )
        .groupBy("feed", "key")
        .agg(expr("sum(copies) AS copies"), expr("count(DISTINCT record) AS records"))
        .groupBy("feed")
        .agg(
            expr("sum(copies) AS input_rows"),
            expr("sum(if(key IS NULL, copies, 0)) AS rejected_rows"),
            expr("sum(if(key IS NULL, 0, copies - records)) AS repeated_rows"),
            expr("sum(records) - count(key) AS superseded_rows"),
            expr("count(key) AS kept_rows"),
        )
    )

"""Data quality rules and violation reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, when

from terrace.functions.comparison import any_of, matching_labels, check_status
from terrace.functions.text import normalize_code, is_missing


@dataclass(frozen=True)
class NotNull:
    """Flags rows whose value is null."""

    name: str
    column: str

    def broken(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class NotBlank:
    """Flags rows whose string value is null, empty or all spaces."""

    name: str
    column: str

    def broken(self) -> Column:
        return is_missing(col(self.column))


@dataclass(frozen=True)
class InDomain:
    """Flags rows whose code, trimmed and upper-cased, is not in ``values``."""

    name: str
    column: str
    values: tuple[str, ...]
    null_is_invalid: bool = False

    def broken(self) -> Column:
        is_out_of_domain = ~normalize_code(col(self.column)).isin(*self.values)
        return coalesce(is_out_of_domain, lit(self.null_is_invalid))


@dataclass(frozen=True)
class Unique:
    """Counts one violation per duplicated combination of values. Nulls compare as equal."""

    name: str
    columns: tuple[str, ...]


RowRule = NotNull | NotBlank | InDomain
Rule = RowRule | Unique


def _filter_row_rules(rules: Sequence[Rule]) -> list[RowRule]:
    return [rule for rule in rules if not isinstance(rule, Unique)]


def build_quality_report(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Report the row count, violations per rule and status in one row, or one per ``by`` group.

    All row-level rules share one scan. Each uniqueness rule shuffles only its own columns.
    """
    counts = df.groupBy(*by).agg(
        count("*").alias("total_records"),
        *(
            count_if(rule.broken()).alias(rule.name)
            for rule in _filter_row_rules(rules)
        ),
    )
    for rule in rules:
        if isinstance(rule, Unique):
            key_counts = df.groupBy(*dict.fromkeys([*by, *rule.columns])).agg(
                count("*").alias("_n")
            )
            duplicates = key_counts.where(col("_n") > 1).select(
                *by, lit(1).alias(rule.name)
            )
            counts = counts.unionByName(duplicates, allowMissingColumns=True)
    rule_names = [rule.name for rule in rules]
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("total_records", *rule_names)
    ]
    return (
        counts.groupBy(*by)
        .agg(*totals)
        .withColumn(
            "total_violations", sum(map(col, rule_names), lit(0).cast("bigint"))
        )
        .withColumn("dq_status", check_status(col("total_violations") == 0))
    )


def build_rule_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Unpivot the quality report to one row per rule, so all rule sets share one schema."""
    return (
        build_quality_report(df, rules)
        .unpivot(
            "total_records", [rule.name for rule in rules], "rule_name", "violations"
        )
        .select(
            "rule_name",
            "total_records",
            "violations",
            check_status(col("violations") == 0).alias("rule_status"),
        )
    )


def violates_any_rule(rules: Sequence[Rule]) -> Column:
    """Return whether a row violates any row-level rule. The result is never null."""
    return any_of(rule.broken() for rule in _filter_row_rules(rules))


def get_failing_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return rows that violate row-level rules, listing those in the ``failed_checks`` array."""
    failed_checks = matching_labels(
        {rule.name: rule.broken() for rule in _filter_row_rules(rules)}
    )
    return df.where(violates_any_rule(rules)).withColumn("failed_checks", failed_checks)


def explode_violations(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Return one row per violation, with its ``check_name`` and ``found_value`` as a string."""
    found_value = coalesce(
        *(
            when(col("check_name") == r.name, col(r.column).cast("string"))
            for r in rules
        )
    )
    return (
        get_failing_rows(df, rules)
        .select(*df.columns, explode("failed_checks").alias("check_name"))
        .withColumn("found_value", found_value)
    )

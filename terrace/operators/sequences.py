"""Ordered per-key windows that stay parallel under key skew.

A standard window sends all rows of a key to one task. Here hot keys are split off once, and the
remaining rows use a standard window. Each hot key is range-partitioned into spans along its sort
order, and each span is its own window partition. State is carried between spans by one summary
row per span. There are at most as many spans as probes plus hot keys (see ``find_hot_keys``), which
bounds the size of the broadcast summaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    greatest,
    lag,
    lead,
    lit,
    reverse,
    struct,
    when,
)

from terrace.functions.comparison import all_of
from terrace.functions.names import quoted
from terrace.operators.dedupe import latest_per_key
from terrace.operators.skew import find_hot_keys
from terrace.sources.filesystem import ScratchDirectory

_SPAN = "_span"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value`` that can be computed from partial aggregates.

    Attributes:
        value: Each row's input, which is also the partial aggregate of that row alone.
        scan: Aggregates the named column of partials over the rows before or after each row.
        combine: Merges the partials of two adjacent row ranges, the farther one first.
    """

    value: Column
    scan: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _nearest_non_null(value: Column, offset_function: str) -> RunningAggregate:
    return RunningAggregate(
        value,
        lambda name, window: expr(
            f"{offset_function}({quoted(name)}) IGNORE NULLS"
        ).over(window),
        lambda far, near: coalesce(near, far),
    )


def last_non_null(value: Column) -> RunningAggregate:
    """Track the last non-null value. A struct is never null, so it yields the previous row."""
    return _nearest_non_null(value, "lag")


def running_max(value: Column) -> RunningAggregate:
    """Track the maximum of the preceding values, or null if there are none."""

    def scan(name: str, window: WindowSpec) -> Column:
        return F.max(name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return RunningAggregate(value, scan, greatest)


def trailing_values(value: Column, size: int) -> RunningAggregate:
    """Collect the values of up to ``size`` preceding rows into an array, newest first."""

    def scan(name: str, window: WindowSpec) -> Column:
        partials = collect_list(name).over(window.rowsBetween(-size, -1))
        return F.slice(flatten(reverse(partials)), 1, size)

    def combine(far: Column, near: Column) -> Column:
        return when(far.isNull(), near).otherwise(F.slice(concat(near, far), 1, size))

    return RunningAggregate(array(value), scan, combine)


@dataclass(frozen=True)
class Sequences:
    """Rows arranged as one ordered sequence per key. Create with ``Sequences.of``."""

    _plain: DataFrame
    _hot: DataFrame | None
    _keys: Sequence[str]
    _order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        settle_ties_by: Sequence[str] = (),
        probe: DataFrame | None = None,
    ) -> Self:
        """Order ``df`` within each key by ``order_by``, ascending with nulls first.

        Args:
            settle_ties_by: Tiebreaker columns. Among rows with the same key and sort values, only
                the greatest in these columns is kept. If omitted, the input must have no ties.
            probe: A DataFrame to scan for hot keys instead of ``df``, if that is cheaper.
        """

        def deduplicate(
            df: DataFrame, partition_keys: list[str], has_skewed_ties: bool = False
        ) -> DataFrame:
            # Deduplicate after the shuffle that the windows already require, unless so many
            # rows tie that they must be reduced on the map side first.
            if not settle_ties_by:
                return df
            partitioned_df = df if has_skewed_ties else df.repartition(*partition_keys)
            return latest_per_key(
                partitioned_df, [*partition_keys, *order_by], settle_ties_by
            )

        hot_keys = find_hot_keys(df if probe is None else probe, keys, order_by)
        if hot_keys is None:
            return cls(deduplicate(df, [*keys]), None, keys, order_by)
        hot_df = df.where(hot_keys.is_hot).withColumn(_SPAN, hot_keys.span)
        hot_df = deduplicate(hot_df, [*keys, _SPAN], hot_keys.has_crowded_ties)
        return cls(
            deduplicate(df.where(~hot_keys.is_hot), [*keys]), hot_df, keys, order_by
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self._plain
            if self._hot is None
            else self._plain.unionByName(self._hot.drop(_SPAN))
        )

    def where(self, condition: Column) -> Self:
        """Filter the sequences; later steps reuse the same shuffle and sort."""
        hot_df = None if self._hot is None else self._hot.where(condition)
        return replace(self, _plain=self._plain.where(condition), _hot=hot_df)

    def look_back(self, **aggregates: RunningAggregate) -> Self:
        """Add one column per aggregate, computed over the preceding rows with the same key."""
        return self._fold(aggregates, lead)

    def look_ahead(self, **values: Column) -> Self:
        """Add one column per expression, holding its next non-null value within the same key."""
        return self._fold(
            {name: _nearest_non_null(value, "lead") for name, value in values.items()},
            lag,
        )

    def _fold(
        self,
        aggregates: dict[str, RunningAggregate],
        next_row_fn: Callable[[Column], Column],
    ) -> Self:
        """Apply the aggregates. ``next_row_fn`` reads the next row in the scan direction."""
        values = {name: agg.value for name, agg in aggregates.items()}
        key_window = Window.partitionBy(*self._keys).orderBy(*self._order)
        scans = {name: agg.scan(name, key_window) for name, agg in aggregates.items()}
        plain_df = self._plain.withColumns(values).withColumns(scans)
        hot_df = self._hot
        if hot_df is not None:
            # Spans are read twice, so materialize them to stop the plan doubling at each step.
            materialized_df = ScratchDirectory(hot_df.sparkSession).store(hot_df)
            hot_df = self._fold_spans(
                materialized_df.withColumns(values), aggregates, next_row_fn
            )
        return replace(self, _plain=plain_df, _hot=hot_df)

    def _fold_spans(
        self,
        df: DataFrame,
        aggregates: dict[str, RunningAggregate],
        next_row_fn: Callable[[Column], Column],
    ) -> DataFrame:
        partition_keys = [*self._keys, _SPAN]
        span_window = Window.partitionBy(*partition_keys).orderBy(*self._order)
        local_scans = {
            name: agg.scan(name, span_window) for name, agg in aggregates.items()
        }
        inclusive_scans = {
            name: agg.combine(local_scans[name], col(name))
            for name, agg in aggregates.items()
        }
        is_span_end = next_row_fn(lit(True)).over(span_window).isNull()
        summaries = df.withColumns({**inclusive_scans, "_ends": is_span_end})
        cross_span_window = Window.partitionBy(*self._keys).orderBy(_SPAN)
        cross_span_scans = [
            agg.scan(name, cross_span_window).alias(name)
            for name, agg in aggregates.items()
        ]
        carry_df = summaries.where("_ends").select(
            struct(*partition_keys, *cross_span_scans).alias("_carry")
        )
        carry = col("_carry")
        is_same_span = all_of(
            col(name).eqNullSafe(carry[name]) for name in partition_keys
        )
        return (
            df.withColumns(local_scans)
            .join(broadcast(carry_df), is_same_span, "left")
            .withColumns(
                {
                    name: agg.combine(carry[name], col(name))
                    for name, agg in aggregates.items()
                }
            )
            .drop("_carry")
        )

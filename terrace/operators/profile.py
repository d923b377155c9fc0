"""Profile raw columns using exact counts where required and sketches where cost matters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    struct,
    trim,
    unix_date,
    when,
    xxhash64,
)

from terrace.functions.literals import create_literal_df
from terrace.functions.names import quoted
from terrace.functions.text import is_blank

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
_SKETCH_BITS = 14


def _count_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each ``value``, cast to string, per ``column_name``. Nulls are included."""
    cast_exprs = (f"string({name}) AS {name}" for name in map(quoted, columns))
    strings_df = df.selectExpr(*map(quoted, by), *cast_exprs)
    unpivoted_df = strings_df.unpivot(list(by), list(columns), "column_name", "value")
    return unpivoted_df.groupBy(*by, "column_name", "value").count()


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count and exact distinct count.

    String columns also get blank and padded counts and a maximum length. All metrics are
    derived from value frequencies computed in a single scan.
    """
    string_columns = [name for name, sql_type in df.dtypes if sql_type == "string"]
    zero_counts = create_literal_df(
        df.sparkSession,
        [{"column_name": name, "count": 0} for name in columns],
        {"column_name": "string", "value": "string", "count": "bigint"},
    )
    frequencies = _count_values(df, columns).unionByName(zero_counts)
    value = col("value")
    is_string = col("column_name").isin(string_columns)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_padded = ~is_blank(value) & (trim(value) != value)
    return frequencies.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count(value).alias("distinct_count"),
        when(is_string, count_rows_where(is_blank(value))).alias("blank_count"),
        when(is_string, count_rows_where(is_padded)).alias("padded_count"),
        when(is_string, F.max(length(value))).alias("max_length"),
    )


def compute_value_drift(
    batches: DataFrame, baseline: DataFrame, columns: Sequence[str], date_column: str
) -> DataFrame:
    """Measure distribution drift from the baseline for each batch date and column.

    ``shifted_share`` is the total variation distance: the share of the day's rows that would have
    to change for the distributions to match. ``new_values`` counts values absent from the baseline.
    ``top_value`` is the value whose share increased most, and ``top_gain`` is that increase.
    """
    baseline_total = max(baseline.count(), 1)
    # The number of days bounds the size of each window partition and of the broadcast totals.
    daily_totals = batches.groupBy(date_column).agg(count("*").alias("row_count"))
    baseline_frequency = F.sum("usual").over(Window.partitionBy("column_name", "value"))
    baseline_counts = _count_values(baseline, columns).withColumnRenamed(
        "count", "usual"
    )
    return (
        _count_values(batches, columns, [date_column])
        .unionByName(baseline_counts, allowMissingColumns=True)
        .withColumn("usual", coalesce(baseline_frequency, lit(0)))
        .join(broadcast(daily_totals), date_column)
        .withColumn("gain", expr(f"count / row_count - usual / {baseline_total}"))
        .groupBy(date_column, "column_name", "row_count")
        .agg(
            expr("count_if(usual = 0) AS new_values"),
            expr(f"""sum(if(gain > 0, count, 0)) / row_count
                - sum(if(gain > 0, usual, 0)) / {baseline_total} AS shifted_share"""),
            expr("max(struct(gain, value)).value AS top_value"),
            expr("max(gain) AS top_gain"),
        )
    )


def _distinct_sketch(value: Column) -> Column:
    # Hash first to support all data types and to count empty strings, which the sketch would skip.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the non-null count and approximate distinct count per group and column."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count(name).alias("non_null_count"),
            hll_sketch_estimate(_distinct_sketch(col(name))).alias("distinct_estimate"),
        )
        for name in columns
    )
    return (
        df.groupBy(*by)
        .agg(array(*column_stats).alias("_lines"))
        .select(*by, inline("_lines"))
    )


def build_daily_sketches(
    df: DataFrame, date_column: str, keys: Sequence[str]
) -> DataFrame:
    """Aggregate each day into a ``row_count`` and a bounded-size HLL ``sketch`` of its keys."""
    sketch = _distinct_sketch(struct(*keys))
    return df.groupBy(date_column).agg(
        count("*").alias("row_count"), sketch.alias("sketch")
    )


def estimate_rolling_distinct(
    sketches: DataFrame, date_column: str, window_days: dict[str, int | None]
) -> DataFrame:
    """Add approximate distinct key counts over trailing windows, using only the daily sketches.

    The window holds one row per calendar day, regardless of daily volume.

    Args:
        window_days: Window length in calendar days per output column; None for a cumulative count.
    """
    date_window = Window.orderBy(unix_date(date_column))

    def estimate(days: int | None) -> Column:
        frame = date_window.rangeBetween(
            Window.unboundedPreceding if days is None else 1 - days, 0
        )
        return hll_sketch_estimate(hll_union_agg("sketch").over(frame))

    return sketches.withColumns(
        {name: estimate(days) for name, days in window_days.items()}
    )


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return exact counts of the ``column`` values in at least ``min_share`` of its non-null rows.

    A Misra-Gries pass finds at most ``2 / min_share`` candidates, with no false negatives.
    A second pass counts only those, so the long tail of rare values is never shuffled.
    """
    values = df.select(column).where(col(column).isNotNull())
    sketch = values.freqItems([column], min_share / 2)
    candidates = sketch.select(explode(sketch[0]).alias("_candidate"))
    counts = (
        values.join(broadcast(candidates), col(column) == col("_candidate"), "left")
        .groupBy(col("_candidate").alias(column))
        .agg(count("*").alias("row_count"))
    )
    totals = counts.agg(
        collect_list(struct(column, "row_count")).alias("_counts"),
        F.sum("row_count").alias("total_rows"),
    )
    return totals.select(inline("_counts"), "total_rows").where(
        col(column).isNotNull() & (col("row_count") >= min_share * col("total_rows"))
    )

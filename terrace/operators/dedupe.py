"""Rank and deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, max_by, when

from terrace.functions.names import listed
from terrace.spec import RECORD_ID, TableSpec


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int, rank_column: str
) -> DataFrame:
    """Return the top ``limit`` rows per key by an SQL ordering, ranked from 1 in ``rank_column``.

    Spark applies the limit within each input partition before the shuffle (``WindowGroupLimit``),
    so a hot key shuffles at most ``limit`` rows per partition.
    """
    rank = f"row_number() OVER (PARTITION BY {listed(keys)} ORDER BY {order_by})"
    return df.selectExpr("*", f"{rank} AS {rank_column}").where(
        f"{rank_column} <= {limit}"
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key by an SQL ordering."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_columns`` descending with nulls last."""
    return first_per_key(df, keys, listed(order_columns, "{} DESC NULLS LAST"))


def repeated_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Find duplicate keys in raw rows and count the distinct variants at their latest timestamp.

    Full rows are shuffled once, to find distinct variants. Every aggregation uses a map-side
    combine, so a hot key's rows are never collected in a single task.
    """
    group_columns = [*spec.keys, spec.order]
    variants_df = (
        df.select(*spec.columns)
        .distinct()
        .select(*group_columns, lit(1).alias("variants"))
    )
    record_counts_df = df.groupBy(*group_columns, RECORD_ID).count()
    per_timestamp_df = (
        record_counts_df.unionByName(variants_df, allowMissingColumns=True)
        .groupBy(*group_columns)
        .agg(
            F.sum("count").alias("row_count"),
            count(RECORD_ID).alias("record_count"),
            count("variants").alias("variants"),
        )
    )
    null_time_variants = F.max(when(isnull(spec.order), col("variants")))
    per_key_df = per_timestamp_df.groupBy(*spec.keys).agg(
        *(F.sum(name).alias(name) for name in ("row_count", "record_count")),
        F.max(spec.order).alias(f"latest_{spec.order}"),
        coalesce(max_by("variants", spec.order), null_time_variants).alias(
            "latest_variants"
        ),
    )
    return per_key_df.where("row_count > 1")

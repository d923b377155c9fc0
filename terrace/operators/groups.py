"""Row counts by independent dimensions, with incremental updates from a change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from terrace.functions.names import quoted
from terrace.operators.dedupe import top_per_key
from terrace.operators.merge import CHANGE_TYPE, POST_IMAGE_TYPES

GROUP = ("dimension", "group_value")


def _unpivot_dimensions(
    df: DataFrame, dimensions: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    as_strings = df.select(
        *id_columns, *(col(name).cast("string") for name in dimensions)
    )
    return as_strings.unpivot(list(id_columns), list(dimensions), *GROUP)


def group_counts(
    df: DataFrame, dimensions: Sequence[str], count_column: str
) -> DataFrame:
    """Count rows per dimension and value, including nulls, in a single scan."""
    return (
        _unpivot_dimensions(df, dimensions, [])
        .groupBy(*GROUP)
        .agg(count("*").alias(count_column))
    )


def largest_groups(counts: DataFrame, count_column: str, limit: int) -> DataFrame:
    """Rank the ``limit`` largest groups per dimension, breaking ties by value with nulls last."""
    order_by = f"{quoted(count_column)} DESC, group_value NULLS LAST"
    ranked = top_per_key(counts, ["dimension"], order_by, limit, "group_rank")
    return ranked.select("dimension", "group_rank", "group_value", count_column)


def group_movements(
    counts: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[str],
    count_column: str,
) -> DataFrame:
    """Return each group's count before and after a change feed, with entry and exit counts.

    Cost scales with the size of the feed rather than the table. An update that keeps a row in
    the same group is not counted, because its pre-image and post-image cancel out.
    """
    deltas = changes.select(
        struct(*keys).alias("_key"),
        when(col(CHANGE_TYPE).isin(*POST_IMAGE_TYPES), 1).otherwise(-1).alias("_move"),
        *dimensions,
    )
    net_deltas = (
        _unpivot_dimensions(deltas, dimensions, ["_key", "_move"])
        .groupBy("_key", *GROUP)
        .agg(F.sum("_move").alias("_move"))
    )
    return (
        counts.unionByName(net_deltas.drop("_key"), allowMissingColumns=True)
        .groupBy(*GROUP)
        .agg(
            coalesce(F.sum(count_column), lit(0)).alias("count_before"),
            count_if(col("_move") > 0).alias("entered"),
            count_if(col("_move") < 0).alias("exited"),
        )
        .withColumn("count_after", col("count_before") + col("entered") - col("exited"))
    )
